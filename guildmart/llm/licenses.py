"""License detection using an exact set-containment join of sentences and templates, in built-in Spark functions."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guildmart.llm.corpus import row_key, stored, whole_text

# Matches a word in lowercased text. The pattern behaves the same in Python and on the JVM.
_WORD = "[a-z0-9\x80-\U0010ffff]+"
# Blocks end at sentence or paragraph boundaries, so a notice can span multiple lines.
_BLOCK_END_PATTERN = r"[.!?\n](?:(?<!\n)\s|\r?\n)"

MAX_TEMPLATE_WORDS = 100_000

# Exact phrases that are sufficient to assign a label.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Pairs of license label and standard notice text.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "SPDX-License-Identifier: Apache-2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, "
        "are permitted provided that the following conditions are met",
    ),
    ("cc-by", "Licensed under CC BY"),
    ("cc-by", "Creative Commons Attribution License"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("gpl", "under the GNU General Public License"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose "
        "with or without fee is hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files, to deal in the Software without restriction",
    ),
    ("mpl", "subject to the terms of the Mozilla Public License"),
    ("public-domain", "CC0 Public Domain Dedication"),
    (
        "public-domain",
        "This is free and unencumbered software released into the public domain",
    ),
    ("reserved", "All rights reserved"),
)


class _Template(NamedTuple):
    """A template's distinct words and the minimum overlap required for a block to match."""

    label: str
    words: set[str]
    needed: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
) -> DataFrame:
    """Return one row per input row with the positions of ``phrases`` and the labels of matching ``templates``.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the phrase matches. ``labels`` adds
    the labels from :func:`find_matching_blocks`, and ``score`` is the maximum containment: 1 if a phrase matches,
    0 if nothing does. Null or empty texts have no words or labels. Null and duplicate ids are preserved,
    each row is scored independently on its full text, and empty input returns no rows.
    Texts are read once and never shuffled.
    """
    compiled = _compile_templates(templates, threshold)
    tokenized = docs.select(
        "doc_id", row_key(), _tokenize_blocks().alias("blocks")
    ).withColumn("words", F.flatten("blocks"))
    positions = _find_phrase_positions(F.col("words"), phrases).alias("places")
    features = stored(
        tokenized.select(
            "doc_id",
            "row_key",
            F.size("words").alias("n_words"),
            positions,
            _build_word_sets(compiled),
        )
    )
    matched = _containment_join(features, compiled).groupBy("row_key")
    matched = matched.agg(
        F.collect_set("label").alias("matched"),
        F.max("containment").alias("containment"),
    )
    return features.join(matched, "row_key", "left").selectExpr(
        "doc_id",
        "bigint(n_words) AS n_words",
        "bigint(size(places)) AS n_base",
        "bigint(array_min(places.at)) AS first_word",
        "bigint(array_max(places.at)) AS last_word",
        "sort_array(array_distinct(places.label)) AS base_labels",
        "sort_array(array_union(places.label, coalesce(matched, array()))) AS labels",
        "if(size(places) > 0, 1D, coalesce(containment, 0D)) AS score",
    )


def find_matching_blocks(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.9,
) -> DataFrame:
    """Return each ``block`` containing at least a ``threshold`` fraction of a ``template``'s distinct words.

    Templates are broadcast, so they are limited to :data:`MAX_TEMPLATE_WORDS` words in total.
    """
    compiled = _compile_templates(templates, threshold)
    blocks = docs.select(row_key(), _tokenize_blocks().alias("blocks"))
    return _containment_join(
        stored(blocks.select("row_key", _build_word_sets(compiled))), compiled
    )


def _compile_templates(
    templates: Sequence[tuple[str, str]], threshold: float
) -> list[_Template]:
    tokenized = [
        (label, set(re.findall(_WORD, text.lower()))) for label, text in templates
    ]
    sizes = [len(words) for _, words in tokenized]
    if (
        not 0 < threshold <= 1
        or not all(sizes)
        or not 0 < sum(sizes) <= MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"need a threshold in (0, 1] and templates with words, {MAX_TEMPLATE_WORDS} at most"
        )
    return [
        _Template(label, words, math.ceil(Fraction(str(threshold)) * len(words)))
        for label, words in tokenized
    ]


def _build_vocabulary(templates: list[_Template]) -> list[str]:
    return sorted(set().union(*(template.words for template in templates)))


def _tokenize_blocks() -> Column:
    """Split ``text`` into blocks and tokenize each into lowercase words."""
    sentences = F.split(F.lower(whole_text()), _BLOCK_END_PATTERN)
    return F.transform(
        sentences, lambda sentence: F.regexp_extract_all(sentence, F.lit(_WORD), 0)
    )


def _build_word_sets(templates: list[_Template]) -> Column:
    """Convert ``blocks`` to word sets, dropping words that are in no template since they cannot affect overlap."""
    vocabulary = _build_vocabulary(templates)
    sets = F.transform(
        "blocks",
        lambda words: F.array_distinct(
            F.filter(words, lambda word: word.isin(vocabulary))
        ),
    )
    return sets.alias("word_sets")


def _containment_join(texts: DataFrame, templates: list[_Template]) -> DataFrame:
    """Join each text's ``word_sets`` to the templates they contain.

    Words are ranked by ascending frequency across all blocks. Two sets that share n words must share one
    before the last n - 1 of each, so only those prefixes are joined (prefix filtering). The length filter drops
    blocks with fewer than n words; the positional filter drops pairs with too few words left after the join key.
    """
    blocks = texts.select("row_key", F.posexplode("word_sets").alias("block", "words"))
    frequencies = dict(
        blocks.select(F.explode("words").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    vocabulary = sorted(
        _build_vocabulary(templates), key=lambda word: -frequencies.get(word, 0)
    )
    prefix_index = _build_prefix_index(texts.sparkSession, templates, vocabulary)

    # Frequent words lead the vocabulary for faster lookups. Negate the ranks so the rarest word still sorts first.
    ranks = F.sort_array(
        F.transform("words", lambda word: -F.array_position(F.lit(vocabulary), word))
    )
    min_overlap = min(template.needed for template in templates)
    return (
        blocks.where(F.size("words") >= min_overlap)
        .select("row_key", "block", ranks.alias("ranks"))
        .selectExpr(
            "*",
            f"posexplode(slice(ranks, 1, size(ranks) - {min_overlap} + 1)) AS (position, rank)",
        )
        .join(F.broadcast(prefix_index), "rank")
        .where("size(ranks) >= needed AND size(ranks) - position >= needed")
        .withColumn("shared", F.array_intersect("ranks", "template_ranks"))
        .where("size(shared) >= needed AND rank = array_min(shared)")
        .selectExpr(
            "row_key",
            "block",
            "template",
            "label",
            "size(shared) / size(template_ranks) AS containment",
        )
    )


def _build_prefix_index(
    spark: SparkSession, templates: list[_Template], vocabulary: list[str]
) -> DataFrame:
    """Build an inverted index with one row per template and prefix word."""
    rank_by_word = {word: -position for position, word in enumerate(vocabulary, 1)}
    entries = []
    for template_id, (label, words, min_overlap) in enumerate(templates):
        ranks = sorted(rank_by_word[word] for word in words)
        entries += [
            {
                "rank": rank,
                "template": template_id,
                "label": label,
                "needed": min_overlap,
                "template_ranks": ranks,
            }
            for rank in ranks[: len(ranks) - min_overlap + 1]
        ]
    schema = "array<struct<rank: bigint, template: int, label: string, needed: int, template_ranks: array<bigint>>>"
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(entries)), schema))
    )


def _find_phrase_positions(words: Column, phrases: Mapping[str, str]) -> Column:
    """Return the word index (``at``) and ``label`` of every phrase occurrence."""

    def find_matches(phrase: list[str], label: str) -> Column:
        def matches_at(start: Column) -> Column:
            return reduce(
                and_,
                (
                    F.get(words, start + offset) == word
                    for offset, word in enumerate(phrase)
                ),
            )

        starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1), matches_at)
        matches = F.transform(
            starts,
            lambda start: F.struct(start.alias("at"), F.lit(label).alias("label")),
        )
        return F.when(F.array_contains(words, phrase[0]), matches)

    by_phrase = F.array(
        *(find_matches(phrase.split(), label) for phrase, label in phrases.items())
    )
    return F.flatten(
        F.array_compact(by_phrase.cast("array<array<struct<at: int, label: string>>>"))
    )
