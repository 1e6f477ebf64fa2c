"""Toxicity scoring with weak supervision.

Noisy labeling functions vote on every text: the supplied lexicons and patterns, plus lexicons mined from any
available labels. A generative label model, fitted to vote counts over the whole corpus, converts each text's
votes into a posterior label. A logistic regression trained on those labels then learns per-term weights,
including for terms that no labeling function covers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guildmart.llm.batches import list_array, make_text_udf
from guildmart.llm.corpus import (
    aggregate_labels,
    stored,
    sample_training_data,
    whole_text,
)
from guildmart.llm.label_model import LabelModel
from guildmart.llm.learning import Adam, sigmoid
from guildmart.llm.voters import (
    LEXICONS,
    PATTERNS,
    LabelingFunctions,
    find_feature_matches,
    terms_of,
)
from guildmart.operators.joins import lookup_join
from guildmart.sources.scratch import scratch_scope

THRESHOLD = 0.3
# Counts for every vote combination are collected to the driver, which limits the number of labeling functions.
MAX_VOTERS = 20

_MINED_LEXICONS = 8
_TERMS_PER_TEXT = 12
_SLICE_BYTES = 2 << 20
_STEPS, _PENALTY = 300, 0.1


class ToxicityClassifier(NamedTuple):
    """Logistic regression with one weight per term and pattern, one for log text length, and a bias."""

    terms: list[str]
    patterns: list[str]
    weights: np.ndarray

    def cues(self, texts: pa.Array) -> pa.Array:
        """Return the feature ids of the terms and patterns found in each text."""
        row_indices, feature_ids = find_feature_matches(
            texts, self.terms, self.patterns
        )
        return list_array(
            feature_ids.astype(np.int32),
            row_indices.searchsorted(np.arange(len(texts) + 1)),
        )

    def probabilities(self, texts: pa.Array) -> pa.Array:
        row_indices, feature_ids = find_feature_matches(
            texts, self.terms, self.patterns
        )
        return pa.array(
            self._predict(
                row_indices,
                feature_ids,
                _log_scale_length(pc.binary_length(texts).to_numpy()),
            )
        )

    def learn(
        self, feature_lists: pa.Array, n_bytes: np.ndarray, targets: np.ndarray
    ) -> None:
        """Fit the weights to probabilistic labels."""
        row_indices = np.arange(len(targets)).repeat(feature_lists.value_lengths())
        # Centre the lengths; otherwise their weight would act as the bias and score any very long text as non-toxic.
        mean_log_length = _log_scale_length(n_bytes).sum() / max(len(n_bytes), 1)
        feature_ids = feature_lists.flatten().to_numpy()
        log_lengths = _log_scale_length(n_bytes) - mean_log_length
        optimiser = Adam([self.weights], 0.2, _STEPS)
        for _ in range(_STEPS):
            errors = self._predict(row_indices, feature_ids, log_lengths) - targets
            feature_gradients = np.bincount(
                feature_ids, errors[row_indices], len(self.weights) - 2
            )
            optimiser.step(
                [
                    np.append(feature_gradients, [errors @ log_lengths, errors.sum()])
                    + _PENALTY * self.weights
                ]
            )
        self.weights[-1] -= self.weights[-2] * mean_log_length

    def _predict(
        self, row_indices: np.ndarray, feature_ids: np.ndarray, log_lengths: np.ndarray
    ) -> np.ndarray:
        return sigmoid(
            np.bincount(row_indices, self.weights[feature_ids], len(log_lengths))
            + self.weights[-2] * log_lengths
            + self.weights[-1]
        )


class ToxicityModel(NamedTuple):
    """The scoring classifier, plus the labeling functions and fitted label model for inspection."""

    voters: LabelingFunctions
    label_model: LabelModel
    classifier: ToxicityClassifier


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    lexicons: Mapping[str, Sequence[str]] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    max_rows: int = 20_000,
    max_text_bytes: int = 1 << 20,
) -> ToxicityModel:
    """Fit a model to ``docs`` and a possibly empty ``labels`` table (``doc_id``, and ``label`` 1 for toxic).

    The label model uses vote counts from every row. Term mining and the classifier each use a sample of at most
    ``max_rows`` full texts of up to ``max_text_bytes``, which also bounds the vocabulary size.
    Null texts are treated as empty, null ids and labels as unlabelled, and conflicting labels are resolved by
    majority vote. An empty corpus produces a model that predicts 0.5.
    """
    if len(lexicons) + len(patterns) + _MINED_LEXICONS > MAX_VOTERS:
        raise ValueError(
            f"at most {MAX_VOTERS - _MINED_LEXICONS} lexicons and patterns can be given"
        )

    def sample_docs(ids: DataFrame) -> DataFrame:
        return sample_training_data(docs, ids, max_rows, max_text_bytes)

    with scratch_scope():
        known_labels = stored(
            aggregate_labels(labels).withColumn("label", F.round("label"))
        )
        mined_terms = _mine_toxic_terms(stored(sample_docs(known_labels)), 0.8)
        mined_lexicons = {
            f"mined_{i}": mined_terms[i::_MINED_LEXICONS]
            for i in range(_MINED_LEXICONS)
        }
        labeling_functions = LabelingFunctions({**lexicons, **mined_lexicons}, patterns)
        label_model = _fit_label_model(docs, known_labels, labeling_functions)

        def predict_posterior(texts: pa.Array) -> pa.Array:
            return pa.array(
                label_model.posterior(
                    labeling_functions.unpacked(
                        labeling_functions.votes(texts).to_numpy()
                    )
                )
            )

        sample = sample_docs(
            docs.select("doc_id").distinct().join(known_labels, "doc_id", "left")
        )
        weak_label = make_text_udf(predict_posterior, "double", _SLICE_BYTES)("text")
        sample = stored(sample.withColumn("label", F.coalesce("label", weak_label)))
        terms = sorted({*labeling_functions.terms, *_mine_toxic_terms(sample, 0.6)})
        return ToxicityModel(
            labeling_functions,
            label_model,
            _fit_classifier(sample, terms, list(patterns.values())),
        )


def toxicity_score(model: ToxicityModel) -> Column:
    """Return the probability that ``text`` is toxic, based only on its full content. Null is scored as empty."""
    return make_text_udf(model.classifier.probabilities, "double", _SLICE_BYTES)(
        whole_text()
    )


def _mine_toxic_terms(sample: DataFrame, min_precision: float) -> list[str]:
    """Return the terms significantly associated with toxic texts, strongest first.

    Each toxic text contributes only its top few terms. Otherwise a heavily duplicated text would add all its rare words.
    """
    base_rate = sample.selectExpr(
        "(coalesce(sum(label), 0) + 1) / (count(*) + 2)"
    ).first()[0]
    terms = make_text_udf(terms_of, "array<string>", _SLICE_BYTES)("text")
    occurrences = stored(
        sample.select("doc_id", "label", F.explode(terms).alias("term"))
    )
    counts = occurrences.groupBy("term").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("texts")
    )
    # Test a 90% toxicity rate against the base rate.
    log_likelihood_ratio = F.expr(
        f"toxic * ln(0.9 / {base_rate}D) + (texts - toxic) * ln(0.1 / (1 - {base_rate}D))"
    )
    candidates = counts.where(
        F.col("toxic") >= min_precision * F.col("texts")
    ).withColumn("evidence", log_likelihood_ratio)
    significant_terms = stored(
        candidates.where("evidence >= 8").select(
            "term", F.round("evidence", 6).alias("evidence")
        )
    )

    term_rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("evidence"), "term")
    )
    top_terms = lookup_join(
        occurrences.where("label > 0.5"), significant_terms, "term", "inner"
    ).withColumn("place", term_rank)
    top_terms = (
        top_terms.where(F.col("place") <= _TERMS_PER_TEXT)
        .select(-F.col("evidence"), "term")
        .distinct()
    )
    return [term for _, term in sorted(top_terms.collect())]


def _fit_label_model(
    docs: DataFrame, known_labels: DataFrame, labeling_functions: LabelingFunctions
) -> LabelModel:
    votes = docs.select(
        "doc_id",
        make_text_udf(labeling_functions.votes, "bigint", _SLICE_BYTES)(
            whole_text()
        ).alias("votes"),
    )
    counts = (
        lookup_join(votes, known_labels, "doc_id", keys_from=docs)
        .groupBy("votes", "label")
        .count()
        .toArrow()
    )
    votes, labels, counts = (
        column.to_numpy() for column in counts.sort_by([("votes", "ascending")]).columns
    )
    return LabelModel.fit(labeling_functions.unpacked(votes), counts, labels)


def _fit_classifier(
    sample: DataFrame, terms: list[str], patterns: list[str]
) -> ToxicityClassifier:
    classifier = ToxicityClassifier(
        terms, patterns, np.zeros(len(terms) + len(patterns) + 2)
    )
    features = make_text_udf(classifier.cues, "array<int>", _SLICE_BYTES)("text")
    features, n_bytes, targets = (
        sample.select(features, F.octet_length("text"), "label").toArrow().columns
    )
    classifier.learn(features.combine_chunks(), n_bytes.to_numpy(), targets.to_numpy())
    return classifier


def _log_scale_length(n_bytes: np.ndarray) -> np.ndarray:
    return np.log1p(n_bytes / 2000)
