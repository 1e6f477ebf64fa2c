import re
from collections import Counter
from random import Random

from guildmart.catalog import read_reference_sql
from guildmart.llm.jobs import quality_rule_report
from guildmart.llm.quality_rules import Rule, apply_quality_rules
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose
from tests.support.compare import assert_matches_sql, collect_row_counts
from tests.support.sessions import get_physical_plan, with_codegen


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng = Random(0)
    rows = [
        (n, "".join(rng.choices(["a ", "b ", "a\n", "#", " "], k=n))) for n in range(60)
    ] + list(EDGE_CASE_ROWS)
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    actual = collect_row_counts(apply_quality_rules(documents(spark, rows)), *columns)
    assert actual == Counter(
        (doc_id, *reference_counts(text or "")) for doc_id, text in rows
    )


def test_each_rule_flags_its_violation_and_accepts_clean_prose(spark):
    lines = [generate_prose(12, seed) for seed in range(8)]
    texts = {
        "length": generate_prose(49),
        "word_length": " ".join(
            f"{word * 6} the" for word in generate_prose(60).split()
        ),
        "symbols": generate_prose(60) + " #" * 2 + " $$$$$$",
        "exclamations": generate_prose(60).replace(".", "!!!!"),
        "stop_words": " ".join(f"word{n}" for n in range(60)),
        "repeated_words": f"{generate_prose(40)} {generate_prose(40)}",
        "repeated_lines": generate_prose(90) + "\nmenu" * 9,
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "...\n".join(lines),
    }
    result_df = apply_quality_rules(
        documents(spark, list(enumerate([*texts.values(), generate_prose(50), None])))
    ).sort("doc_id")
    expected = [([name], False) for name in texts] + [([], True), (["length"], False)]
    assert [(row.failed_rules, row.kept) for row in result_df.collect()] == expected


def test_applies_custom_rules_with_inclusive_bounds(spark):
    docs_df = documents(spark, [(1, "a b"), (2, "a b c"), (3, "a b c d")])
    three_word_rule = Rule("three", "n_words", at_least=3, at_most=3)
    assert collect_row_counts(
        apply_quality_rules(docs_df, [three_word_rule]).where("kept"), "doc_id"
    ) == {(2,): 1}
    assert apply_quality_rules(docs_df, []).where("kept").count() == 3
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_report_matches_reference_sql_without_shuffles_or_python_udfs(spark, samples):
    data_dir = str(samples / "sf0.01")
    report_df = quality_rule_report(with_codegen(spark), data_dir)
    assert not re.search("Exchange|Python", get_physical_plan(report_df))
    assert (
        assert_matches_sql(report_df, read_reference_sql(quality_rule_report), data_dir)
        == []
    )
