import re
from collections import Counter
from fractions import Fraction
from random import Random

import pytest

from guildmart.llm.jobs import license_report
from guildmart.llm.licenses import (
    PHRASES,
    TEMPLATES,
    find_matching_blocks,
    scan_licenses,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, read_sample_rows
from tests.support.compare import collect_row_counts
from tests.support.sessions import get_physical_plan, with_codegen


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )


def brute_force_matches(text, templates, threshold):
    for block, sentence in enumerate(
        re.split(r"[.!?]\s|\n\r?\n", text, flags=re.ASCII)
    ):
        block_tokens = set(tokenize(sentence))
        for template, (label, template_text) in enumerate(templates):
            template_tokens = set(tokenize(template_text))
            if len(template_tokens & block_tokens) >= Fraction(str(threshold)) * len(
                template_tokens
            ):
                yield block, template, label, len(template_tokens & block_tokens) / len(
                    template_tokens
                )


def reference_scan(text):
    words = tokenize(text)
    matches = list(brute_force_matches(text, TEMPLATES, 0.9))
    phrase_hits = [
        (pos, label)
        for pos in range(len(words))
        for phrase, label in PHRASES.items()
        if words[pos : pos + len(phrase.split())] == phrase.split()
    ]
    base_labels = {label for _, label in phrase_hits}
    hit_bounds = (
        (phrase_hits[0][0], phrase_hits[-1][0]) if phrase_hits else (None, None)
    )
    score = max([float(bool(phrase_hits)), *(match[3] for match in matches)])
    labels = base_labels | {match[2] for match in matches}
    return (
        len(words),
        len(phrase_hits),
        *hit_bounds,
        ",".join(sorted(base_labels)),
        ",".join(sorted(labels)),
        score,
    )


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_candidate_filters_keep_all_matching_blocks(scaled_spark, threshold):
    rng = Random(threshold)

    def generate_sentence(length):
        return " ".join(f"w{int(rng.paretovariate(0.7)) % 14}" for _ in range(length))

    templates = [
        (f"label{n % 3}", generate_sentence(rng.randint(6, 16))) for n in range(8)
    ]
    rows = [
        (n, ". ".join(generate_sentence(rng.randint(0, 25)) for _ in range(4)))
        for n in range(80)
    ]
    matches_df = find_matching_blocks(
        documents(scaled_spark, rows), templates, threshold
    )
    expected = Counter(
        (doc_id, *match)
        for doc_id, text in rows
        for match in brute_force_matches(text, templates, threshold)
    )
    assert (
        expected
        and collect_row_counts(
            matches_df, "row_key.doc_id", "block", "template", "label", "containment"
        )
        == expected
    )


def test_handles_edge_cases_and_reworded_notices(spark):
    wrapped = "Redistribution and use in source or binary forms,\nwith or without any modification, are\npermitted "
    rows = [
        (1, f"Preface. {wrapped}provided the following conditions are met."),
        (2, "CC-BY, cc by; ALL RIGHTS\nreserved: general public"),
        (2, "Released under the MIT License"),
        (None, "The MIT campus. A license is under review."),
        *EDGE_CASE_ROWS,
    ]
    results = scan_licenses(documents(spark, rows)).collect()
    actual = Counter(
        (*row[:5], ",".join(row.base_labels), ",".join(row.labels), row.score)
        for row in results
    )
    assert actual == Counter(
        (doc_id, *reference_scan(text or "")) for doc_id, text in rows
    )
    assert sorted(row.labels for row in results if row.labels) == [
        ["bsd"],
        ["cc-by", "reserved"],
        ["mit"],
    ]
    assert scan_licenses(documents(spark, [])).collect() == []


def test_report_matches_brute_force_without_python_udfs(spark, samples):
    report_df = license_report(with_codegen(spark), str(samples / "sf0.001"))
    assert not re.search(
        "Python|Cartesian|NestedLoop|ExistingRDD", get_physical_plan(report_df)
    )
    assert collect_row_counts(report_df) == Counter(
        (doc_id, *reference_scan(text))
        for doc_id, text in read_sample_rows(samples / "sf0.001")
    )


def test_rejects_template_without_tokens(spark):
    with pytest.raises(ValueError):
        find_matching_blocks(documents(spark, []), [("blank", "...")])
