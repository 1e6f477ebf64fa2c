"""Substring deduplication: remove near-duplicate paragraphs (MinHash LSH) and exact duplicate passages.

Paragraphs (long lines, or runs of short ones) with colliding bands are verified by the exact Jaccard similarity
of their five-word shingles. Verified pairs form connected components, and only the first paragraph of each is kept.

Paragraph matching misses passages embedded in other text, so every *window* of ``min_words`` words that also
occurs earlier is removed too. To avoid one row per window, adjacent windows with the same *seed* (their
minimizer, the n-gram with the smallest hash) are merged into one *excerpt*. Duplicate excerpts are removed in
full. Equal windows have equal seeds, so only distinct excerpts that share a seed are compared window by window.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guildmart.functions.columns import union_by_name
from guildmart.llm.batches import (
    changes,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    sliding_minima,
    struct_array,
    make_text_udf,
    find_true_runs,
)
from guildmart.llm.corpus import row_key, stored, whole_text
from guildmart.llm.linking import (
    GROUP_WEIGHT,
    cluster_candidates,
    find_candidate_buckets,
)
from guildmart.llm.shingles import SHINGLE_WORDS, Banding, Shingles, jaccard_matrix
from guildmart.operators.joins import lookup_join
from guildmart.sources.scratch import scratch_scope

# A dedup unit is a paragraph (with bands) or an excerpt (with a seed), covering the word range [first, end).
_UNITS_TYPE = "array<struct<node: bigint, first: int, end: int, bands: array<bigint>, seed: bigint>>"
_RESULT_TYPE = (
    "struct<n_words: bigint, n_removed_words: bigint, n_spans: bigint, text: string>"
)
_SHINGLES_PER_WEIGHT = 1024


def remove_repeated_passages(
    docs: DataFrame,
    threshold: float = 0.8,
    min_words: int = 25,
    recall: float = 0.999,
    max_hashes: int = 64,
    group_weight: int = GROUP_WEIGHT,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed_words``, ``n_spans`` and deduplicated ``text`` per input row.

    Spans shorter than ``min_words`` never count as duplicates. Paragraph pairs exactly at ``threshold`` are
    detected with probability ``recall``, and more similar pairs with higher probability. Exact duplicates of
    ``min_words`` words are always detected. The first occurrence is kept, ordered by ``doc_id`` (nulls first),
    text hash, then position.

    Rows with the same id and text count as one document and get the same result. Null text is treated as empty,
    texts are never truncated, and empty input returns no rows. Word sequences are identified by 64-bit hashes.
    """
    if min_words < SHINGLE_WORDS:
        raise ValueError(f"min_words must be at least {SHINGLE_WORDS}")
    banding = Banding.tuned(threshold, recall, max_hashes)
    texts = docs.select("doc_id", row_key(), whole_text().alias("text"))
    with scratch_scope() as scope:
        units_udf = make_text_udf(
            partial(_extract_dedup_units, min_words=min_words, banding=banding),
            _UNITS_TYPE,
        )
        units = stored(texts.select("row_key", F.inline(units_udf("text"))))
        paragraphs = units.where("seed IS NULL").drop("seed")
        buckets = find_candidate_buckets(
            paragraphs.select("node", F.explode("bands").alias("key"))
        )
        excerpts = _filter_repeated_seeds(units.where("seed IS NOT NULL").drop("bands"))

        # Both duplicate types are verified against the source text, so fetch their shingles in a single pass.
        candidate_spans = union_by_name(
            [_find_candidate_spans(paragraphs, buckets), _find_variant_spans(excerpts)]
        )
        spans = stored(_with_shingles(texts, candidate_spans))
        paragraph_cuts = _find_duplicate_paragraphs(
            paragraphs, buckets, spans.where("is_paragraph"), threshold, group_weight
        )
        cuts = paragraph_cuts.union(
            _find_duplicate_excerpts(
                excerpts, spans.where("NOT is_paragraph"), min_words
            )
        ).groupBy("row_key")
        cuts = scope.keep(
            stored(cuts.agg(F.collect_list(F.struct("first", "end")).alias("cuts")))
        )
    result = make_text_udf(_remove_spans, _RESULT_TYPE)("text", "cuts").alias("result")
    return (
        texts.join(cuts, "row_key", "left")
        .select("doc_id", result)
        .select("doc_id", "result.*")
    )


def _find_candidate_spans(paragraphs: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return one span for each distinct paragraph that shares a bucket with another."""
    candidates = _get_first_occurrences(paragraphs).join(
        buckets.select("node").distinct(), "node", "semi"
    )
    return candidates.selectExpr("node", "true AS is_paragraph", "origin.*", "copies")


def _find_duplicate_paragraphs(
    paragraphs: DataFrame,
    buckets: DataFrame,
    candidates: DataFrame,
    threshold: float,
    group_weight: int,
) -> DataFrame:
    """Return all paragraphs except the first in each connected component."""
    weight = f"1 + size(shingles) div {_SHINGLES_PER_WEIGHT} AS weight"
    members = buckets.join(
        candidates.selectExpr(
            "node", "copies", "array_distinct(shingles) AS value", weight
        ),
        "node",
    )
    components = cluster_candidates(
        stored(members), lambda sets: jaccard_matrix(sets) >= threshold, group_weight
    )
    clustered = lookup_join(paragraphs.drop("bands"), components, "node")
    duplicates = _get_duplicate_occurrences(
        stored(clustered.withColumn("node", F.coalesce("component", "node")))
    )
    return duplicates.select("row_key", "first", "end")


def _filter_repeated_seeds(excerpts: DataFrame) -> DataFrame:
    """Keep excerpts whose seed occurs more than once. ``varies`` flags seeds shared by distinct excerpts."""
    seeds = excerpts.groupBy("seed").agg(
        F.count("*").alias("copies"), F.expr("min(node) < max(node) AS varies")
    )
    return stored(
        lookup_join(
            excerpts, stored(seeds.where("copies > 1").drop("copies")), "seed", "inner"
        ).drop("seed")
    )


def _find_variant_spans(excerpts: DataFrame) -> DataFrame:
    """Return the first occurrence of each excerpt that may share windows with a different excerpt."""
    return _get_first_occurrences(excerpts.where("varies")).selectExpr(
        "node", "false AS is_paragraph", "origin.*"
    )


def _find_duplicate_excerpts(
    excerpts: DataFrame, variants: DataFrame, min_words: int
) -> DataFrame:
    """Return duplicate excerpts and duplicate windows within ``variants``, excluding first occurrences."""
    width = min_words - SHINGLE_WORDS + 1
    hashes = f"transform(sequence(1, size(shingles) - {width - 1}), at -> xxhash64(slice(shingles, at, {width})))"
    windows = variants.selectExpr(
        "row_key", "first", f"posexplode({hashes}) AS (step, node)"
    ).selectExpr(
        "node", "row_key", "first + step AS first", f"first + step + {min_words} AS end"
    )
    return (
        _get_duplicate_occurrences(excerpts)
        .union(_get_duplicate_occurrences(windows))
        .select("row_key", "first", "end")
    )


def _get_first_occurrences(units: DataFrame) -> DataFrame:
    first_occurrence = F.min(F.struct("row_key", "first", "end")).alias("origin")
    return units.groupBy("node").agg(first_occurrence, F.count("*").alias("copies"))


def _get_duplicate_occurrences(units: DataFrame) -> DataFrame:
    """Return all units except the first per ``node``, with that first occurrence attached as ``origin``."""
    repeated = stored(_get_first_occurrences(units).where("copies > 1").drop("copies"))
    occurrences = lookup_join(
        units.select("node", "row_key", "first", "end"), repeated, "node", "inner"
    )
    return occurrences.where("row_key != origin.row_key OR first != origin.first")


def _with_shingles(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``shingles`` for each word span [first, end), reading each text once for all of its spans."""
    spans_by_text = spans.groupBy("row_key").agg(
        F.collect_list(F.struct(*spans.drop("row_key").columns)).alias("places")
    )
    row_num = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    matched = (
        texts.join(spans_by_text, "row_key")
        .withColumn("copy", row_num)
        .where("copy = 1")
    )
    shingles = make_text_udf(_extract_span_shingles, "array<array<bigint>>")(
        "text", "places.first", "places.end"
    )
    exploded = matched.withColumn("shingles", shingles).select(
        "row_key", F.inline(F.arrays_zip("places", "shingles"))
    )
    return exploded.select("row_key", "places.*", "shingles")


def _find_paragraph_bounds(
    words: Shingles, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end word indices of non-overlapping paragraphs.

    A line with at least ``min_words`` words is its own paragraph. Shorter lines are merged up to the next
    blank line, and runs that are still too short are merged across blank lines.
    """

    def merge_short_segments(bounds: np.ndarray) -> np.ndarray:
        long_indices = np.flatnonzero(np.diff(bounds) >= min_words)
        return np.union1d(
            words.first_words, bounds[np.append(long_indices, long_indices + 1)]
        )

    breaks = words.line_breaks()
    line_bounds = np.union1d(words.first_words, breaks)
    bounds = merge_short_segments(
        np.union1d(merge_short_segments(line_bounds), breaks[~changes(breaks)])
    )
    is_long = np.diff(bounds) >= min_words
    return bounds[:-1][is_long], bounds[1:][is_long]


def _find_excerpt_bounds(
    words: Shingles, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, exclusive end and seed of each excerpt. Every window belongs to exactly one excerpt."""
    # Seed length affects only performance: longer seeds produce more excerpts, shorter ones more spurious matches.
    seed_words = max(min_words // 3, SHINGLE_WORDS)
    hashes = words.phrases.windows(seed_words)
    minimizers = sliding_minima(
        hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64),
        min_words - seed_words + 1,
    )
    windows = concat_ranges(
        words.first_words[:-1],
        np.maximum(np.diff(words.first_words) - min_words + 1, 0),
    )
    seed_indices = (minimizers[windows] & 0xFFFFFFFF).astype(np.int64)
    is_start = changes(seed_indices)
    return (
        windows[is_start],
        windows[np.roll(is_start, -1)] + min_words,
        hashes[seed_indices[is_start]].view(np.int64),
    )


def _extract_dedup_units(texts: pa.Array, min_words: int, banding: Banding) -> pa.Array:
    words = Shingles(texts)
    starts, ends = _find_paragraph_bounds(words, min_words)
    band_keys = banding.keys(words.hashes, starts, ends - starts - SHINGLE_WORDS + 1)
    excerpt_starts, excerpt_ends, seeds = _find_excerpt_bounds(words, min_words)

    starts = np.append(starts, excerpt_starts)
    ends = np.append(ends, excerpt_ends)
    text_start = words.first_words[words.first_words.searchsorted(starts, "right") - 1]
    units = struct_array(
        node=words.phrases.of(starts, ends).view(np.int64),
        first=(starts - text_start).astype(np.int32),
        end=(ends - text_start).astype(np.int32),
        bands=list_array(
            band_keys.ravel(),
            np.minimum(np.arange(len(starts) + 1) * banding.bands, band_keys.size),
        ),
        seed=pa.concat_arrays([pa.nulls(len(band_keys), pa.int64()), pa.array(seeds)]),
    )
    order = np.argsort(starts, kind="stable")
    return list_array(units.take(order), starts[order].searchsorted(words.first_words))


def _extract_span_shingles(
    texts: pa.Array, firsts: pa.Array, ends: pa.Array
) -> pa.Array:
    words = Shingles(texts)
    n_spans = firsts.value_lengths().to_numpy()
    text_start = np.repeat(words.first_words[:-1], n_spans)
    text_end = np.repeat(words.first_words[1:], n_spans)
    starts = text_start + firsts.flatten().to_numpy()
    counts = (
        np.minimum(text_start + ends.flatten().to_numpy(), text_end)
        - starts
        - SHINGLE_WORDS
        + 1
    )
    shingles = list_array(
        words.hashes[concat_ranges(starts, counts)].view(np.int64),
        lengths_to_offsets(counts),
    )
    return list_array(shingles, lengths_to_offsets(n_spans))


def _remove_spans(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    """Remove the word spans in ``cuts``, keeping the whitespace from one side and preferring a line break."""
    words = Shingles(texts)
    output_texts = texts.to_pylist()
    n_removed, n_spans = np.zeros((2, len(texts)), np.int64)
    for row in np.flatnonzero(cuts.is_valid()):
        word_slice = slice(*words.first_words[row : row + 2])
        bounds = cuts[row].values.flatten()
        n_starts, n_ends = (
            np.bincount(
                bound.to_numpy(), minlength=word_slice.stop - word_slice.start + 1
            )
            for bound in bounds
        )
        is_removed = (n_starts - n_ends).cumsum()[:-1] > 0
        starts, ends = find_true_runs(is_removed, np.array([0]))
        n_removed[row], n_spans[row] = is_removed.sum(), len(starts)

        data, parts, cursor = output_texts[row].encode(), [], 0
        gap_starts = np.append(0, words.ends[word_slice] - words.offsets[row])
        gap_ends = np.append(words.starts[word_slice] - words.offsets[row], len(data))
        for start, end in zip(starts, ends, strict=True):
            gaps = [
                data[gap_starts[word_idx] : gap_ends[word_idx]]
                for word_idx in (start, end)
            ]
            separator = (
                max(gaps, key=lambda gap: b"\n" in gap)
                if start and end < len(is_removed)
                else b""
            )
            parts += [data[cursor : gap_starts[start]], separator]
            cursor = gap_ends[end]
        output_texts[row] = b"".join([*parts, data[cursor:]]).decode()
    return struct_array(
        n_words=np.diff(words.first_words),
        n_removed_words=n_removed,
        n_spans=n_spans,
        text=pa.array(output_texts),
    )
