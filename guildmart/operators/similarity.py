"""An exact edit-distance join that avoids all-pairs comparison within a block.

Each string is split into segments. Any ``k`` edits modify at most ``k`` segments and shift the rest by
small, known offsets. Strings are therefore joined on signatures that omit ``k`` segments, and only the
resulting candidate pairs are compared (a refinement of the segment filter of Li et al., 2011).
"""

from __future__ import annotations

from itertools import accumulate, combinations, pairwise, product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildmart.session import get_shuffle_partitions

# Candidates must match on two thirds of the string, so sharing only a first name is not enough.
SEGMENTS_PER_EDIT = 3


class _EditPattern(NamedTuple):
    """A combination of edited segments and the offsets they cause.

    Unedited spans lie strictly between consecutive ``bounds``, which are segment indices. Each span is
    offset by its entry in ``shifts``; the last entry is also the net change in string length.
    """

    bounds: tuple[int, ...]
    shifts: tuple[int, ...]


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    blocking_key: str,
    text_column: str,
    max_edits: int,
) -> DataFrame:
    """Return distinct (``blocking_key``, ``left_text``, ``right_text``) matches within ``max_edits`` code point edits.

    Null blocking keys and strings never match. ``left`` is expanded the most, so it should be the smaller input.
    """
    if not 1 <= max_edits <= 3:
        raise ValueError(f"max_edits must be 1, 2 or 3, not {max_edits}")

    def get_distinct_texts(df: DataFrame, alias: str) -> DataFrame:
        # Spark would size partitions by the input strings, ignoring their expansion into many signatures.
        distinct_df = (
            df.select(blocking_key, F.col(text_column).alias(alias)).dropna().distinct()
        )
        return distinct_df.repartition(
            get_shuffle_partitions(df.sparkSession), F.xxhash64(blocking_key, alias)
        )

    patterns = _enumerate_edit_patterns(max_edits)
    probes = _with_signatures(
        get_distinct_texts(left, "left_text"), "left_text", patterns
    )
    unshifted_patterns = [pattern for pattern in patterns if not any(pattern.shifts)]
    index = _with_signatures(
        get_distinct_texts(right, "right_text"), "right_text", unshifted_patterns
    )
    # Prevent a broadcast join: the planner's size estimates ignore the expansion into signatures.
    candidates = probes.hint("merge").join(index, ["signature", blocking_key])
    return (
        candidates.where(F.levenshtein("left_text", "right_text", max_edits) >= 0)
        .drop("signature")
        .distinct()
    )


def _enumerate_edit_patterns(num_edits: int) -> list[_EditPattern]:
    """Enumerate all combinations of ``num_edits`` segments, each changing in length by at most one.

    Multiple edits in one segment are covered by attributing them to adjacent segments.
    """
    num_segments = SEGMENTS_PER_EDIT * num_edits
    patterns = set()
    for edited_segments, length_deltas in product(
        combinations(range(num_segments), num_edits),
        product((-1, 0, 1), repeat=num_edits),
    ):
        bounds = (-1, *edited_segments, num_segments)
        shifts = list(accumulate(length_deltas, initial=0))
        for span_index, (lower, upper) in enumerate(pairwise(bounds[:-1])):
            if upper == lower + 1:
                shifts[span_index] = 0
        patterns.add(_EditPattern(bounds, tuple(shifts)))
    return sorted(patterns)


def _with_signatures(
    df: DataFrame, text_column: str, patterns: list[_EditPattern]
) -> DataFrame:
    """Emit one row per string and edit pattern, with a ``signature`` hashing its pre-edit length and unedited spans."""
    original_length = f"(length({text_column}) - element_at(shifts, -1))"

    def build_span_sql(span_index: int) -> str:
        start_segment = f"(bounds[{span_index}] + 1)"
        end_segment = f"bounds[{span_index + 1}]"
        start, end = (
            f"int({segment} * {original_length} div element_at(bounds, -1))"
            for segment in (start_segment, end_segment)
        )
        return f"substring({text_column}, {start} + shifts[{span_index}] + 1, {end} - {start})"

    patterns_sql = ", ".join(
        f"struct(array{pattern.bounds}, array{pattern.shifts})" for pattern in patterns
    )
    spans_sql = ", ".join(map(build_span_sql, range(len(patterns[0].shifts))))
    exploded = df.selectExpr("*", f"inline(array({patterns_sql})) AS (bounds, shifts)")
    return exploded.selectExpr(
        *df.columns, f"xxhash64({original_length}, bounds, {spans_sql}) AS signature"
    )
