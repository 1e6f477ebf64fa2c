"""Exact substring deduplication using a bucketed suffix array.

Suffixes are bucketed by *anchor* (a minimizer): the smallest hash of any short seed within the first ``length``
bytes. Suffixes with the same ``length``-byte prefix share an anchor. So do long runs of consecutive suffixes,
which are shuffled as a single *piece* of text. Anchors are counted first, so text that cannot match is never
shuffled to a bucket. Each bucket's distinct pieces are sorted with deep-shallow suffix sorting, and suffixes
that compare equal are duplicates.

A bucket too large for one task is salted into parts that are sorted separately. Each part forwards one suffix
per distinct substring to another pass with a longer seed, until no bucket is too large.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guildmart.llm.batches import (
    RangeHashes,
    binary_array,
    changes,
    flatten_to_bytes,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    rebatch,
    slices,
    sliding_minima,
    struct_array,
    make_text_udf,
    find_true_runs,
)
from guildmart.llm.corpus import ROW_KEY_TYPE, row_key, stored
from guildmart.llm.deep_shallow import is_tied, sort_suffixes
from guildmart.operators.joins import lookup_join
from guildmart.sources.scratch import scratch_scope

BUCKET_SUFFIXES = 1 << 19

_PIECE_SUFFIXES = 4096
_HELD_AT_ONCE, _SORTED_AT_ONCE = 1 << 20, 1 << 16
_SLICE_BYTES = 1 << 16

_ANCHORS_TYPE = "array<struct<anchor: bigint, suffixes: int, recurs: boolean>>"
_PIECES_SCHEMA = f"row_key {ROW_KEY_TYPE}, start bigint, data binary, suffixes bigint, anchor bigint, parts bigint"
_MATCHES_SCHEMA = f"row_key {ROW_KEY_TYPE}, start bigint, end bigint, data binary"


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 200, bucket_suffixes: int = BUCKET_SUFFIXES
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that occurs more than once, within or across documents.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes, which
    may end mid-character. All occurrences are removed, including the first, so duplicate rows are both emptied.
    Null texts are treated as empty, texts shorter than ``length`` are unchanged, and long texts are split across
    tasks. Ids may be null or duplicated, and empty input returns no rows. ``bucket_suffixes`` limits memory use
    and does not affect the result.
    """
    if length < 2 or bucket_suffixes < 4:
        raise ValueError("length must be at least 2 and bucket_suffixes at least 4")
    data = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    texts_df = docs.select("doc_id", row_key(), data.alias("data"))
    with scratch_scope() as scope:
        ranges_by_row = _find_duplicate_ranges(
            _split_into_segments(texts_df, length, bucket_suffixes),
            length,
            bucket_suffixes,
        ).groupBy("row_key")
        bounds_df = ranges_by_row.agg(
            *(
                F.sort_array(F.collect_list(bound)).alias(f"{bound}s")
                for bound in ("start", "end")
            )
        )
        spans_df = scope.keep(
            stored(
                bounds_df.select(
                    "row_key", _merged(F.col("starts"), F.col("ends")).alias("spans")
                )
            )
        )
    joined_df = texts_df.join(spans_df, "row_key", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    remaining_bytes = _remove_spans(F.col("data"), F.col("spans"))
    return joined_df.select(
        "doc_id",
        F.length("data").cast("bigint").alias("n_bytes"),
        "spans",
        remaining_bytes.alias("kept"),
    )


def _split_into_segments(texts: DataFrame, length: int, max_suffixes: int) -> DataFrame:
    """Split texts into overlapping segments, each with up to ``max_suffixes`` suffixes of at least ``length`` bytes."""
    starts_expr = (
        f"explode(sequence(0L, length(data) - {length}, {max_suffixes})) AS start"
    )
    exploded_df = texts.where(F.length("data") >= length).selectExpr(
        "row_key", "data", starts_expr
    )
    return exploded_df.selectExpr(
        "row_key",
        "start",
        f"substr(data, start + 1, {max_suffixes + length - 1}) AS data",
    )


def _find_duplicate_ranges(
    segments: DataFrame, length: int, bucket_suffixes: int
) -> DataFrame:
    """Return distinct ranges (``row_key``, ``start``, ``end``) covering exactly the duplicates. Ranges may overlap."""
    pass_results, seed = [], max(length // 4, 1)
    while not pass_results or not segments.isEmpty():
        segments = segments.withColumn("segment", F.xxhash64("row_key", "start"))
        shared_anchors_df = _find_shared_anchors(
            segments, length, seed, bucket_suffixes
        )
        pieces_df = segments.join(shared_anchors_df, "segment").mapInArrow(
            partial(_extract_pieces, length=length, seed=seed), _PIECES_SCHEMA
        )
        salt = F.expr("pmod(xxhash64(row_key, start), parts)")
        buckets_df = pieces_df.repartition("anchor", salt).sortWithinPartitions(
            "anchor"
        )
        pass_results.append(
            stored(
                buckets_df.mapInArrow(
                    partial(_sort_buckets, length=length), _MATCHES_SCHEMA
                )
            )
        )
        segments = pass_results[-1].where("data IS NOT NULL").drop("end")
        seed = length - (length - seed) // 3
    return (
        reduce(DataFrame.union, pass_results)
        .where("data IS NULL")
        .drop("data")
        .distinct()
    )


def _find_shared_anchors(
    segments: DataFrame, length: int, seed: int, bucket_suffixes: int
) -> DataFrame:
    """Return each ``segment``'s anchors that recur anywhere, with the number of salted ``parts`` each bucket needs."""
    anchors_udf = make_text_udf(
        partial(_list_anchors, length=length, seed=seed), _ANCHORS_TYPE, _SLICE_BYTES
    )
    with scratch_scope() as scope:
        anchors_df = stored(segments.select("segment", F.inline(anchors_udf("data"))))
        buckets_df = anchors_df.groupBy("anchor").agg(
            F.expr("count(*) > 1 OR bool_or(recurs)").alias("is_shared"),
            F.ceil(F.sum("suffixes") / bucket_suffixes).alias("parts"),
        )
        buckets_df = stored(buckets_df.where("is_shared").drop("is_shared"))
        anchors_by_segment = lookup_join(
            anchors_df.select("segment", "anchor"), buckets_df, "anchor", "inner"
        ).groupBy("segment")
        return scope.keep(
            stored(
                anchors_by_segment.agg(
                    F.collect_set(F.struct("anchor", "parts")).alias("shared")
                )
            )
        )


class _AnchorRuns(NamedTuple):
    """Runs of consecutive suffixes that share an anchor. ``first`` is a byte offset from the start of the batch."""

    row: np.ndarray
    first: np.ndarray
    suffixes: np.ndarray
    anchor: np.ndarray


def _compute_seed_hashes(text: np.ndarray, seed: int) -> np.ndarray:
    return RangeHashes(text).windows(seed).view(np.int64)


def _find_anchor_runs(
    hashes: np.ndarray, offsets: np.ndarray, length: int, seed: int
) -> _AnchorRuns:
    anchors = sliding_minima(hashes, length - seed + 1)
    start_limits = offsets[1:] - length + 1
    bounds = np.unique(
        np.concatenate([np.flatnonzero(changes(anchors)), offsets[:-1], start_limits])
    )
    rows = offsets.searchsorted(bounds[:-1], "right") - 1
    piece_counts = np.where(
        bounds[:-1] < start_limits[rows], -(-np.diff(bounds) // _PIECE_SUFFIXES), 0
    )
    run_idx = np.repeat(np.arange(len(rows)), piece_counts)
    starts = bounds[run_idx] + _PIECE_SUFFIXES * concat_ranges(
        np.zeros_like(piece_counts), piece_counts
    )
    return _AnchorRuns(
        rows[run_idx],
        starts,
        np.minimum(bounds[run_idx + 1] - starts, _PIECE_SUFFIXES),
        anchors[starts],
    )


def _list_anchors(segments: pa.Array, length: int, seed: int) -> pa.Array:
    """Return the anchor of each run, grouped by segment.

    ``recurs`` is set if the anchor's seed occurs more than once in the batch, which catches duplicates within a run.
    """
    text, offsets = flatten_to_bytes(segments)
    hashes = _compute_seed_hashes(text, seed)
    runs = _find_anchor_runs(hashes, offsets, length, seed)
    candidate_hashes = np.sort(hashes[hashes <= runs.anchor.max()])
    recurs = (
        candidate_hashes.searchsorted(runs.anchor, "right")
        - candidate_hashes.searchsorted(runs.anchor)
        > 1
    )
    anchors = struct_array(
        anchor=runs.anchor, suffixes=runs.suffixes.astype(np.int32), recurs=recurs
    )
    return list_array(anchors, runs.row.searchsorted(np.arange(len(offsets))))


def _extract_pieces(
    batches: Iterator[pa.RecordBatch], length: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield the text of every run that has a shared anchor."""
    for rows in (
        batch[chunk]
        for batch in batches
        for chunk in slices(batch["data"], _SLICE_BYTES)
    ):
        text, offsets = flatten_to_bytes(rows["data"])
        runs = _find_anchor_runs(
            _compute_seed_hashes(text, seed), offsets, length, seed
        )
        shared_anchors, part_counts = (
            column.to_numpy() for column in rows["shared"].flatten().flatten()
        )
        order = np.argsort(shared_anchors)
        anchor_idx = order[
            shared_anchors.searchsorted(runs.anchor, sorter=order) % len(shared_anchors)
        ]
        is_shared = shared_anchors[anchor_idx] == runs.anchor
        row_idx, starts, suffix_counts, run_anchors = (
            column[is_shared] for column in runs
        )
        data = _extract_substrings(text, starts, suffix_counts + length - 1)
        columns = [
            rows["row_key"].take(row_idx),
            rows["start"].to_numpy()[row_idx] + starts - offsets[row_idx],
            data,
        ]
        names = ["row_key", "start", "data", "suffixes", "anchor", "parts"]
        yield pa.record_batch(
            [*columns, suffix_counts, run_anchors, part_counts[anchor_idx[is_shared]]],
            names,
        )


def _sort_buckets(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate ranges (null ``data``) and salted buckets' segments for the next pass (non-null ``data``)."""

    def is_split_point(pieces: pa.RecordBatch) -> np.ndarray:
        return changes(pieces["anchor"].to_numpy()) | (pieces["parts"].to_numpy() > 1)

    for pieces in rebatch(batches, is_split_point, "suffixes", _HELD_AT_ONCE):
        content_ids = pieces["data"].dictionary_encode().indices.to_numpy()
        _, first_idx, counts = np.unique(
            content_ids, return_index=True, return_counts=True
        )
        duplicate_idx = np.flatnonzero(counts[content_ids] > 1)
        yield _build_match_batch(
            pieces,
            duplicate_idx,
            0,
            pieces["suffixes"].to_numpy()[duplicate_idx] + length - 1,
        )
        for distinct_pieces in rebatch(
            [pieces.take(first_idx)], is_split_point, "suffixes", _SORTED_AT_ONCE
        ):
            yield from _sort_pieces(distinct_pieces, length)


def _sort_pieces(pieces: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    text, offsets = flatten_to_bytes(pieces["data"])
    suffix_counts = pieces["suffixes"].to_numpy()
    starts = concat_ranges(offsets[:-1], suffix_counts)
    piece_bounds = lengths_to_offsets(suffix_counts)
    buckets = np.repeat(changes(pieces["anchor"].to_numpy()).cumsum(), suffix_counts)
    order, differs = sort_suffixes(text, starts, buckets, length)
    is_duplicate, needs_next_pass = np.empty((2, len(starts)), bool)
    is_duplicate[order], needs_next_pass[order] = is_tied(differs), differs
    needs_next_pass &= np.repeat(pieces["parts"].to_numpy() > 1, suffix_counts)

    for mask in (is_duplicate, needs_next_pass):
        run_starts, run_ends = find_true_runs(mask, piece_bounds)
        piece_idx = piece_bounds.searchsorted(run_starts, "right") - 1
        sizes = run_ends - run_starts + length - 1
        data = (
            _extract_substrings(text, starts[run_starts], sizes)
            if mask is needs_next_pass
            else None
        )
        yield _build_match_batch(
            pieces, piece_idx, run_starts - piece_bounds[piece_idx], sizes, data
        )


def _build_match_batch(
    pieces: pa.RecordBatch,
    piece_idx: np.ndarray,
    offset: np.ndarray | int,
    sizes: np.ndarray,
    data: pa.Array | None = None,
) -> pa.RecordBatch:
    """Build a batch of document-relative ranges that start ``offset`` bytes into the selected pieces."""
    start = pieces["start"].to_numpy()[piece_idx] + offset
    columns = {
        "row_key": pieces["row_key"].take(piece_idx),
        "start": start,
        "end": start + sizes,
    }
    return pa.record_batch(
        {
            **columns,
            "data": pa.nulls(len(piece_idx), pa.binary()) if data is None else data,
        }
    )


def _extract_substrings(
    text: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    return binary_array(text[concat_ranges(starts, sizes)], lengths_to_offsets(sizes))


def _merged(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent ranges, given independently sorted ``starts`` and ``ends``.

    A new range begins wherever a start exceeds the previous end.
    """
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: (i == F.size(ends) - 1) | (end < F.get(starts, i + 1))
    )
    return F.zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return ``data`` with the byte ranges in ``spans`` removed."""
    starts = F.array_prepend(spans["end"], F.lit(0).cast("bigint"))
    ends = F.array_append(spans["start"], F.length(data).cast("bigint"))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: data.substr(start + 1, end - start).cast("string"),
    )
    return F.concat_ws("", gaps).cast("binary")
