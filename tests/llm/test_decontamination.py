import re
from collections import Counter, defaultdict
from hashlib import sha256
from random import Random

import pytest

from guildmart.llm.decontamination import drop_contaminated, find_contamination
from guildmart.llm.jobs import contamination_report
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    read_sample_rows,
)
from tests.support.compare import collect_row_counts
from tests.support.sessions import get_physical_plan


def tokenize(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def reference_overlaps(rows, items, window_words=10):
    ngram_index = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - window_words + 1, bool(words))):
            ngram_index[words[start : start + window_words]].add(item_id)
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        matched_positions, matched_ids = set(), set()
        for size in set(map(len, ngram_index)):
            for start in (
                start
                for start in range(len(words) - size + 1)
                if words[start : start + size] in ngram_index
            ):
                matched_positions.update(range(start, start + size))
                matched_ids |= ngram_index[words[start : start + size]]
        yield doc_id, len(words), len(matched_positions), tuple(
            sorted(map(str, matched_ids - {None}))
        )


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


@pytest.mark.parametrize(
    "automaton_bytes", [10_000, 200], ids=["one automaton", "several"]
)
def test_matches_brute_force_reference(spark, automaton_bytes):
    rng = Random(0)

    def generate_text(n_words):
        return "".join(
            rng.choice(["a", "B", "ab", "é"]) + rng.choice([" ", ", ", "\n"])
            for _ in range(n_words)
        )

    items = [(n % 11, generate_text(rng.randint(3, 8))) for n in range(12)]
    items += [
        (None, generate_prose(70, 901)),
        (20, None),
        (21, "?!"),
        (22, "ho hum"),
        (22, "ho hum"),
        (23, "nul line\x85next"),
    ]
    rows = [(n, generate_text(n)) for n in range(60)] + list(EDGE_CASE_ROWS)
    options = {"window_words": 5, "automaton_bytes": automaton_bytes}
    result = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items), **options
    ).collect()
    assert Counter((*row[:3], tuple(row.item_ids)) for row in result) == Counter(
        reference_overlaps(rows, items, 5)
    )


def test_question_and_answer_spans_map_to_original_text(spark):
    text = "🧶 Quiz:  WHAT is the   capital?? It's (Ulan-Bator)."
    benchmark = spark.createDataFrame(
        [("q1", "What is the capital", "Ulan Bator")], ["item_id", "question", "answer"]
    )
    result = find_contamination(
        documents(spark, [(1, text)]), benchmark, fields=["question", "answer"]
    ).first()
    assert [text[span.start : span.end] for span in result.spans] == [
        "WHAT is the   capital",
        "Ulan-Bator",
    ]
    assert result.item_ids == ["q1"]


def test_drop_contaminated_preserves_clean_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    clean_docs = drop_contaminated(
        docs, make_benchmark_df(spark, [(1, generate_prose(12, 902))])
    )
    assert collect_row_counts(clean_docs) == collect_row_counts(
        docs.where("doc_id IS DISTINCT FROM 905")
    )
    assert collect_row_counts(
        drop_contaminated(docs, make_benchmark_df(spark, []))
    ) == collect_row_counts(docs)
    assert (
        drop_contaminated(
            documents(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )


def test_merges_matches_across_benchmark_shards_into_one_span(spark):
    items = list(enumerate(["red green", "green blue", "black", "white grey"]))
    docs = documents(spark, [(1, "no: Red, green, blue, black, white, grey. No")])
    result = find_contamination(
        docs, make_benchmark_df(spark, items), automaton_bytes=15
    )
    assert result.collect() == [(1, 8, 6, ["0", "1", "2", "3"], [(1, 7, 4, 40)])]


def test_report_matches_reference_on_sample_data(spark, samples):
    data_dir = samples / "sf0.01"
    report = contamination_report(spark, str(data_dir))
    overlaps = reference_overlaps(
        read_sample_rows(data_dir), read_sample_rows(data_dir, "benchmark", "item_id")
    )
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            n_matched > 0,
        )
        for doc_id, n_words, n_matched, item_ids in overlaps
    ]
    assert "Exchange" not in get_physical_plan(report)
    assert any(row[-1] for row in expected) and collect_row_counts(
        report.drop("spans")
    ) == Counter(expected)
