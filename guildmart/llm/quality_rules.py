"""Heuristic quality rules: a table of thresholds, compiled into a projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import inf
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guildmart.llm.corpus import let, whole_text

# On the JVM, only the space and the characters from tab to carriage return are white space.
_WORD = r"\S+"


class Rule(NamedTuple):
    """A text passes if ``count / per`` lies between the bounds, both included, or if ``per`` is 0."""

    name: str
    count: str
    per: str | None = None
    at_least: float = 0
    at_most: float = inf


RULES = (
    Rule("length", "n_words", at_least=50),
    Rule("word_length", "word_chars", "n_words", at_least=2.5, at_most=12),
    Rule("symbols", "n_symbols", "n_words", at_most=0.1),
    Rule("exclamations", "n_exclamations", "n_words", at_most=0.3),
    Rule("stop_words", "n_stop_words", "n_words", at_least=0.02),
    Rule("repeated_words", "n_repeat_words", "n_words", at_most=0.5),
    Rule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.7),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    Rule("cut_off_lines", "n_cut_off_lines", "n_lines", at_most=0.3),
)

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was on with as be by at this are from or have "
    "der die das und den von zu mit sich des auf für ist im dem nicht ein eine "
    "le la les de et un une du en est que qui dans pour pas sur par au avec "
    "el los las y del se por con no una su para es al lo"
).split()


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """One row per input row: ``doc_id``, the counts of its text, its ``failed_rules`` and whether it is ``kept``.

    There is no shuffle and no user function. A null text counts as empty, so all its counts are 0.
    Null and repeated ids pass through, an empty table gives no rows, and a text of n words costs n log n.
    """
    parts = docs.select("doc_id", whole_text().alias("text")).select(
        "*",
        F.regexp_extract_all("text", F.lit(_WORD), 0).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD)).alias("lines"),
    )
    parts = parts.withColumn("triples", _hash_trigrams(F.col("words")))
    counts = _compute_text_stats(
        *map(F.col, ("text", "words", "triples", "lines")), stop_words
    )
    counted = parts.select(
        "doc_id", *(count.cast("bigint").alias(name) for name, count in counts.items())
    )
    failed = F.array_compact(
        F.array(*(F.when(_violates_rule(rule), rule.name) for rule in rules)).cast(
            "array<string>"
        )
    )
    return counted.withColumn("failed_rules", failed).withColumn(
        "kept", F.size("failed_rules") == 0
    )


def _violates_rule(rule: Rule) -> Column:
    measure = F.try_divide(rule.count, F.col(rule.per) if rule.per else F.lit(1))
    return ~measure.between(rule.at_least, rule.at_most)


def _compute_text_stats(
    text: Column,
    words: Column,
    triples: Column,
    lines: Column,
    stop_words: Sequence[str],
) -> dict[str, Column]:
    """Everything that a rule can refer to. Only lines with a word count as lines."""
    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_trigram_words(words, triples),
        "n_exclamations": F.octet_length(text)
        - F.octet_length(F.replace(text, F.lit("!"))),
        "n_stop_words": F.size(
            F.filter(
                words, lambda word: word.isin(*stop_words, *map(str.title, stop_words))
            )
        ),
        "n_lines": F.size(lines),
        "n_bullet_lines": F.size(
            F.filter(
                lines, lambda line: F.ltrim(line).substr(1, 2).isin("- ", "* ", "• ")
            )
        ),
        "n_cut_off_lines": F.size(
            F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
        ),
    }


def _hash_trigrams(words: Column) -> Column:
    """One number per three-word window, its hash above its place, sorted so that equal windows lie together."""

    def packed(at: Column) -> Column:
        return F.shiftleft(F.xxhash64(words[at], words[at + 1], words[at + 2]), 32) + at

    places = F.when(
        F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3)
    ).otherwise(F.array())
    return F.sort_array(F.transform(places, packed))


def _count_repeated_trigram_words(words: Column, triples: Column) -> Column:
    """Only the few windows whose hash occurs twice are compared word for word."""

    def window(packed: Column) -> Column:
        at = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", words[at], words[at + 1], words[at + 2]).alias("text"),
            at.alias("at"),
        )

    suspects = F.sort_array(
        F.transform(
            _filter_adjacent_duplicates(
                triples, lambda packed: F.shiftright(packed, 32)
            ),
            window,
        )
    )
    repeated = let(
        suspects,
        lambda windows: _filter_adjacent_duplicates(windows, lambda one: one["text"]),
    )
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(repeated, lambda one: F.sequence(one["at"], one["at"] + 2))
            )
        )
    )


def _filter_adjacent_duplicates(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Those of some entries, sorted by their ``key``, that share it with a neighbour."""

    def has_twin(entry: Column, rank: Column) -> Column:
        return key(entry).isin(
            key(F.get(entries, rank - 1)), key(F.get(entries, rank + 1))
        )

    return F.filter(entries, has_twin)
