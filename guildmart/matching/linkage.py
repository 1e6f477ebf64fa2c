"""Unsupervised probabilistic record linkage (Fellegi and Sunter, 1969).

An agreement pattern holds the agreement level of each field for a pair of records. The usual approach
compares candidate pairs, which grow quadratically for common values. This module instead groups both
sides by the values a pattern requires and multiplies the group sizes. That gives exact pattern
frequencies over all pairs, and each source customer's best match, without generating any pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guildmart.functions.columns import all_not_null, alias_columns, union_by_name
from guildmart.functions.text import normalise_text_or_null
from guildmart.operators.joins import lookup_join
from guildmart.operators.ranking import max_row_per_key
from guildmart.sources.scratch import materialize

# Agreement levels per field. Each level implies the previous ones; missing values count as different.
AGREEMENT_LEVELS = {
    "name": ("different", "sounds_alike", "equal"),
    "email": ("different", "equal"),
    "address": ("different", "equal"),
    "birthday": ("different", "equal"),
}
EM_STEPS = 200

_AGREEMENT_SHAPE = tuple(len(levels) for levels in AGREEMENT_LEVELS.values())
_AGREEMENT_PATTERNS = list(np.ndindex(_AGREEMENT_SHAPE))
_GROUP_KEYS = ("shared_values", "pattern")


@dataclass(frozen=True)
class LinkageModel:
    """Per-field agreement level probabilities for matches (m, ``same``) and non-matches (u, ``other``)."""

    match_rate: float
    same: list[np.ndarray]
    other: list[np.ndarray]

    @classmethod
    def fit(cls, pair_counts: np.ndarray, expected_matches: float) -> LinkageModel:
        """Fit by expectation maximisation on the pair counts per pattern, with one array axis per field."""
        initial_m_probs = [
            np.append(np.full(num_levels - 1, 0.1 / (num_levels - 1)), 0.9)
            for num_levels in pair_counts.shape
        ]
        model = cls(
            (expected_matches + 0.5) / (pair_counts.sum() + 1),
            initial_m_probs,
            _estimate_level_probabilities(pair_counts),
        )
        for _ in range(EM_STEPS):
            match_counts = pair_counts * model.probabilities()
            match_rate = (match_counts.sum() + 0.5) / (pair_counts.sum() + 1)
            model = cls(
                match_rate,
                _estimate_level_probabilities(match_counts),
                _estimate_level_probabilities(pair_counts - match_counts),
            )
        return model

    def field_weights(self) -> list[np.ndarray]:
        """Return each level's log2 match weight, constrained to be non-decreasing with closer agreement."""
        log_ratios = (
            np.log2(m_probs / u_probs)
            for m_probs, u_probs in zip(self.same, self.other, strict=True)
        )
        return [np.maximum.accumulate(log_ratio) for log_ratio in log_ratios]

    def weights(self) -> np.ndarray:
        """Return the total log2 match weight of each pattern."""
        return sum(np.ix_(*self.field_weights()))

    def probabilities(self) -> np.ndarray:
        """Return the posterior match probability of each pattern."""
        odds = self.match_rate / (1 - self.match_rate) * np.exp2(self.weights())
        return odds / (1 + odds)

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the model parameters as a DataFrame with one row per field and level."""
        fields = zip(
            AGREEMENT_LEVELS.items(),
            self.same,
            self.other,
            self.field_weights(),
            strict=True,
        )
        rows = [
            (
                field,
                level,
                float(m_probs[i]),
                float(u_probs[i]),
                float(weights[i]),
                float(self.match_rate),
            )
            for (field, levels), m_probs, u_probs, weights in fields
            for i, level in enumerate(levels)
        ]
        shares_ddl = "share_of_matches double, share_of_others double"
        return spark.createDataFrame(
            rows,
            f"field string, level string, {shares_ddl}, weight double, match_rate double",
        )


def link_customers(
    source: DataFrame, warehouse: DataFrame
) -> tuple[DataFrame, LinkageModel]:
    """Fit the model and link each source customer id to the warehouse customer with the highest match weight.

    Among ``tied_candidates`` with the same pattern, the smallest id is selected. Source customers that
    share no value with any warehouse customer get a null ``warehouse_id``.
    """
    source_hashes = _hash_comparison_fields(
        source.where("customer_id IS NOT NULL"), "source_id"
    ).distinct()
    warehouse_hashes = _hash_comparison_fields(warehouse, "warehouse_id")
    agg_exprs = alias_columns(
        sources="count(source_id)",
        tied_candidates="count(warehouse_id)",
        warehouse_id="min(warehouse_id)",
    )
    groups = (
        _explode_patterns(union_by_name([source_hashes, warehouse_hashes]))
        .groupBy(*_GROUP_KEYS)
        .agg(*agg_exprs)
    )
    groups = materialize(groups.where("sources > 0 AND tied_candidates > 0"))

    model = LinkageModel.fit(*_count_pairs_by_pattern(groups))

    def lookup_by_pattern(values: list) -> Column:
        return F.lit(values)[F.col("pattern")]

    candidates = lookup_join(
        _explode_patterns(source_hashes), groups.where("pattern > 0"), _GROUP_KEYS
    )
    scored = candidates.where("warehouse_id IS NOT NULL OR pattern = 0").withColumn(
        "match_weight", lookup_by_pattern(model.weights().ravel().tolist())
    )
    best_matches = max_row_per_key(
        scored,
        ["source_id"],
        ["match_weight", "pattern", "warehouse_id", "tied_candidates"],
    )
    agreement_columns = {
        f"{field}_agreement": lookup_by_pattern(
            [levels[pattern[axis]] for pattern in _AGREEMENT_PATTERNS]
        )
        for axis, (field, levels) in enumerate(AGREEMENT_LEVELS.items())
    }
    probability = F.when(F.isnull("warehouse_id"), 0.0).otherwise(
        lookup_by_pattern(model.probabilities().ravel().tolist())
    )
    links = best_matches.select(
        "source_id",
        "warehouse_id",
        *alias_columns(**agreement_columns),
        "match_weight",
        *alias_columns(
            match_probability=probability,
            is_match=probability >= 0.5,
            tied_candidates="nvl(tied_candidates, 0)",
        ),
    )
    return links, model


def _hash_comparison_fields(customers: DataFrame, id_alias: str) -> DataFrame:
    """Hash each record's comparison value for every field and agreement level. Missing fields stay null."""
    name = normalise_text_or_null("customer_name")
    values = {
        "name_sounds_alike": F.array_sort(
            F.transform(F.split(name, " +"), lambda word: F.soundex(word))
        ),
        "name_equal": name,
        "email_equal": normalise_text_or_null("customer_email"),
        "address_equal": normalise_text_or_null("customer_address"),
        "birthday_equal": F.col("customer_birthday"),
    }
    hashes = {
        level: F.when(value.isNotNull(), F.xxhash64(F.lit(level), value))
        for level, value in values.items()
    }
    return customers.select(
        F.col("customer_id").alias(id_alias), *alias_columns(**hashes)
    )


def _explode_patterns(records: DataFrame) -> DataFrame:
    """Emit one row per record and pattern whose required values are non-null, with a hash of those values."""

    def build_hash_expr(pattern: tuple[int, ...]) -> str:
        fields = zip(AGREEMENT_LEVELS.items(), pattern, strict=True)
        return " ^ ".join(
            [
                "0L",
                *(
                    f"{field}_{levels[level]}"
                    for (field, levels), level in fields
                    if level
                ),
            ]
        )

    stack_args = ", ".join(
        f"{build_hash_expr(pattern)}, {index}"
        for index, pattern in enumerate(_AGREEMENT_PATTERNS)
    )
    id_columns = [column for column in records.columns if column.endswith("_id")]
    return records.selectExpr(
        *id_columns,
        f"stack({len(_AGREEMENT_PATTERNS)}, {stack_args}) AS ({', '.join(_GROUP_KEYS)})",
    ).where(all_not_null(_GROUP_KEYS))


def _count_pairs_by_pattern(groups: DataFrame) -> tuple[np.ndarray, float]:
    """Return the pair count for each exact pattern and an initial estimate of the number of matches."""
    totals = groups.groupBy("pattern").agg(
        *alias_columns(
            pairs="sum(CAST(sources AS decimal(18)) * tied_candidates)",
            size="max(least(sources, tied_candidates))",
        )
    )
    pair_counts = np.zeros(_AGREEMENT_SHAPE, dtype=object)
    smaller_side_size = 0
    for row in totals.collect():
        pair_counts[_AGREEMENT_PATTERNS[row.pattern]], smaller_side_size = int(
            row.pairs
        ), max(smaller_side_size, row.size)
    # Counts are cumulative (pairs agreeing at least this closely), so difference each axis to get exact counts.
    for axis in range(pair_counts.ndim):
        pair_counts = -np.diff(pair_counts, axis=axis, append=0)
    return pair_counts.astype(float), smaller_side_size / 2


def _estimate_level_probabilities(pair_counts: np.ndarray) -> list[np.ndarray]:
    """Return each field's marginal distribution over levels, with additive smoothing to avoid zeros."""
    axes = set(range(pair_counts.ndim))
    marginals = (
        pair_counts.sum(axis=tuple(axes - {axis})) + 0.5 for axis in sorted(axes)
    )
    return [counts / counts.sum() for counts in marginals]
