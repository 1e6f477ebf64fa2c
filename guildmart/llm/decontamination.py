"""Benchmark decontamination: an Aho-Corasick automaton matches word n-grams from benchmark items in one scan."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guildmart.functions.columns import union_by_name
from guildmart.llm.batches import make_text_udf, find_true_runs
from guildmart.llm.corpus import row_key, stored, whole_text

WINDOW_WORDS = 10
# Target bytes of benchmark text per automaton. The automaton uses about 400 times as much memory.
AUTOMATON_BYTES = 1 << 20

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
# Byte translation table that lowercases A-Z and maps word separators to spaces.
_NORMAL_BYTES = bytes(
    byte if _WORD.match(chr(byte)) else 0x20 for byte in range(256)
).lower()

_SPAN_TYPE = "struct<first_word: int, end_word: int, start: int, end: int>"
_OVERLAP_TYPE = f"struct<n_words: bigint, n_hit: bigint, item_ids: array<string>, spans: array<{_SPAN_TYPE}>>"
_ARROW_SPAN_TYPE = pa.struct(
    dict.fromkeys(("first_word", "end_word", "start", "end"), pa.int32())
)
_ARROW_OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_ARROW_SPAN_TYPE),
    }
)


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Return each input row's n-gram overlap with the benchmark ``fields``, such as question and answer.

    An n-gram is ``window_words`` consecutive words of a field, or the whole field if shorter. Matching ignores
    ASCII case and punctuation. The output has ``doc_id``, ``n_words``, ``n_hit`` (words covered by a match),
    sorted distinct ``item_ids``, and matched ``spans`` as word and code point offsets into the original text.

    Null and empty texts have no words in either input. Items with a null id match but are omitted from ``item_ids``.
    Each text is scanned independently and in full, so ids may be null or duplicated. Empty input returns no rows.
    Each task builds one automaton, and documents are not shuffled. A benchmark larger than ``automaton_bytes`` is
    hash-partitioned into shards of about that size; each takes one scan, and the joined result is the same.
    """
    return _with_overlap(
        docs_df, benchmark_df, fields, window_words, automaton_bytes
    ).select("row.doc_id", "overlap.*")


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Drop rows matched by :func:`find_contamination`. Other rows, including null and empty texts, are unchanged."""
    overlap_df = _with_overlap(
        docs_df, benchmark_df, fields, window_words, automaton_bytes
    )
    return overlap_df.where("overlap.n_hit = 0").select("row.*")


def _with_overlap(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    fields: Sequence[str],
    window_words: int,
    automaton_bytes: int,
) -> DataFrame:
    texts = F.explode(F.array(*map(whole_text, fields))).alias("text")
    items_df = benchmark_df.select(F.col("item_id").cast("string"), texts).distinct()
    total_bytes = items_df.selectExpr(
        "sum(octet_length(concat_ws(' ', item_id, text)))"
    ).first()[0]
    n_shards = math.ceil((total_bytes or 1) / automaton_bytes)

    def compute_overlap(shard: int, prior_overlaps: Column) -> Column:
        scanner = _BenchmarkScanner(
            items_df.where(
                F.pmod(F.xxhash64("item_id", "text"), n_shards) == shard
            ).collect(),
            window_words,
        )
        return make_text_udf(scanner.overlaps, _OVERLAP_TYPE)(
            whole_text("row.text"), prior_overlaps
        ).alias("overlap")

    keyed_df, prior_overlaps = docs_df.select(
        row_key(), F.struct("*").alias("row")
    ), F.lit(None).cast(f"array<{_OVERLAP_TYPE}>")
    if n_shards > 1:
        shard_dfs = (
            keyed_df.select("row_key", compute_overlap(shard, prior_overlaps))
            for shard in range(1, n_shards)
        )
        matches_df = union_by_name(
            stored(df.where("overlap.n_hit > 0")) for df in shard_dfs
        ).groupBy("row_key")
        keyed_df = keyed_df.join(
            matches_df.agg(F.collect_set("overlap").alias("earlier")), "row_key", "left"
        )
        prior_overlaps = F.col("earlier")
    return keyed_df.select("row", compute_overlap(0, prior_overlaps))


def _normalise_words(text: str) -> str:
    """Return the ASCII-lowercased words, separated and surrounded by single spaces, with one character per byte."""
    return b" ".join(
        [b"", *text.encode().translate(_NORMAL_BYTES).split(), b""]
    ).decode("latin-1")


class _BenchmarkScanner:
    """Matches n-grams from (id, text) items. Only the items are serialised; each task builds the automaton once."""

    def __init__(self, items: Sequence[tuple[str | None, str]], window_words: int):
        self._items = list(map(tuple, items))
        self._window_words = window_words

    def overlaps(self, texts: pa.Array, prior_overlaps: pa.Array) -> pa.Array:
        """Compute each text's overlap, merged with any ``prior_overlaps`` from other benchmark shards."""
        return pa.array(
            list(map(self._overlap, texts.to_pylist(), prior_overlaps.to_pylist())),
            _ARROW_OVERLAP_TYPE,
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """The automaton mapping each space-padded n-gram to its word count and item ids."""
        ids_by_ngram = defaultdict(set)
        for item_id, text in self._items:
            words = _normalise_words(text).split(" ")[1:-1]
            for start in range(max(len(words) - self._window_words + 1, bool(words))):
                ids_by_ngram[" ".join(words[start : start + self._window_words])].add(
                    item_id
                )
        automaton = ahocorasick.Automaton()
        for ngram, item_ids in ids_by_ngram.items():
            automaton.add_word(
                f" {ngram} ", (ngram.count(" ") + 1, frozenset(item_ids - {None}))
            )
        automaton.make_automaton()
        return automaton

    def _overlap(self, text: str, prior_overlaps: list[dict] | None) -> tuple:
        normalised = _normalise_words(text)
        n_words = normalised.count(" ") - 1
        matches = list(self._automaton.iter(normalised)) if self._automaton else []
        if not matches and not prior_overlaps:
            return n_words, 0, [], []

        is_hit = np.zeros(n_words, bool)
        item_id_sets = set()
        space_offsets = np.flatnonzero(
            np.frombuffer(normalised.encode("latin-1"), np.uint8) == 0x20
        )
        for match_end, (length, item_ids) in matches:
            end = space_offsets.searchsorted(match_end)
            is_hit[end - length : end] = True
            item_id_sets.add(item_ids)
        for overlap in prior_overlaps or ():
            item_id_sets.add(frozenset(overlap["item_ids"]))
            for span in overlap["spans"]:
                is_hit[span["first_word"] : span["end_word"]] = True

        word_spans = [word.span() for word in _WORD.finditer(text)]
        runs = find_true_runs(is_hit, np.array([0]))
        spans = [
            (start, end, word_spans[start][0], word_spans[end - 1][1])
            for start, end in zip(*runs, strict=True)
        ]
        return n_words, is_hit.sum(), sorted(frozenset().union(*item_id_sets)), spans
