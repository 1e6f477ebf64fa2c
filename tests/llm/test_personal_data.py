"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

import re
from collections import Counter
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pytest

from guildmart.llm.jobs import personal_data_report
from guildmart.llm.mentions import generate_synthetic_examples
from guildmart.llm.personal_data import (
    PATTERN_KINDS,
    find_personal_data,
    fit_tagger,
    redact_personal_data,
)
from guildmart.llm.skip_chain import SkipChainTagger, TokenGraph
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    read_sample_rows,
)
from tests.support.compare import collect_row_counts


def reference_spans(text):
    def extract_digits(match):
        return [int(char) for char in re.sub("[^0-9]", "", match)]

    def is_valid_card(digits):
        luhn_sum = sum(
            sum(divmod(digit * (1 + pos % 2), 10))
            for pos, digit in enumerate(digits[::-1])
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0

    rules = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: is_valid_card(extract_digits(match)),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    )
    # Skip the email pattern when there is no @, since it would take quadratic time to fail.
    rules = rules if "@" in text else rules[1:]
    spans = (
        (kind, *hit.span())
        for kind, pattern, is_valid in rules
        for hit in re.finditer(pattern, text)
        if is_valid(hit[0])
    )
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(
        documents(
            spark,
            [(n, generate_prose(100, n)) for n in range(100)] + list(EDGE_CASE_ROWS),
        )
    )


def extract_entities(tagger, text):
    return [(kind, text[start:end]) for kind, start, end in tagger.tag([text])[0]]


def test_pattern_spans_match_brute_force(spark, tagger):
    rng = Random(0)
    parts = [
        *"_@. -0",
        "a@b.c",
        "+1",
        "255",
        "256",
        "1.2.3",
        "4111 1111 1111 1111",
        "é🧶",
        "(55) 567",
    ]
    rows = [(n, "".join(rng.choices(parts, k=25))) for n in range(400)] + list(
        EDGE_CASE_ROWS
    )
    results = find_personal_data(documents(spark, rows), tagger).collect()
    actual = Counter(
        (row.doc_id, *(tuple(span) for span in row.spans if span.kind in PATTERN_KINDS))
        for row in results
    )
    expected = Counter((doc_id, *reference_spans(text or "")) for doc_id, text in rows)
    assert actual == expected and {
        span[0] for row in expected for span in row[1:]
    } == set(PATTERN_KINDS)


def test_labels_propagate_to_distant_mentions_only_via_skip_edges(tagger):
    continuation = (
        f"{generate_prose(2001)} Okoro {generate_prose(31, 1).lower()} OKORO went"
    )
    text = f"We met Dr. Okoro today. {continuation}"
    assert extract_entities(tagger, text) == [
        ("name", "Okoro"),
        ("name", "Okoro"),
        ("name", "OKORO"),
    ]
    assert tagger.tag(["We met Dr. Okoro today.", continuation])[1] == []
    linear_chain_tagger = tagger._replace(
        potentials=tagger.potentials * np.array([1, 1, 0], np.float32)[:, None, None]
    )
    assert extract_entities(linear_chain_tagger, text) == [("name", "Okoro")]


def repeat_in_prose(value, count):
    return "".join(
        f" {generate_prose(9, n % 50).lower().rstrip('.')} {value} went"
        for n in range(count)
    )


@pytest.mark.parametrize("count", [50, 2000])
@pytest.mark.parametrize(
    ("kind", "phrase", "value"),
    [
        ("name", "We met Dr. {} today.", "Okoro"),
        ("name", "Dear {}, welcome", "Ines Varga"),
        ("secret", 'set token = "{}" now', "9f8e7d6c5b4a39281706f5e4d3c2b1a0"),
    ],
)
def test_single_context_cue_labels_all_repeated_mentions(
    tagger, kind, phrase, value, count
):
    cue = phrase.format(value)
    bare_mentions = repeat_in_prose(value, count)
    assert extract_entities(tagger, cue + bare_mentions) == [(kind, value)] * (
        count + 1
    )
    assert extract_entities(tagger, f"{bare_mentions}. {cue}") == [(kind, value)] * (
        count + 1
    )
    assert tagger.tag([cue, bare_mentions])[1] == []


def test_context_disambiguates_secrets_and_phone_numbers(tagger):
    key = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"
    assert extract_entities(
        tagger, f'set token = "{key}" and call 555-010-4477 now'
    ) == [
        ("secret", key),
        ("local_phone", "555-010-4477"),
    ]
    assert (
        extract_entities(
            tagger, f"see commit {key} of order 555-010-4477 under the Apache License"
        )
        == []
    )


def test_precision_and_recall_on_held_out_mentions(tagger):
    def to_char_labels(span_lists):
        return {
            (row, kind, pos)
            for row, spans in enumerate(span_lists)
            for kind, *bounds in spans
            for pos in range(*bounds)
        }

    texts, true_spans = zip(
        *generate_synthetic_examples(
            [generate_prose(100, n) for n in range(500, 600)], 300, seed=1
        ),
        strict=True,
    )
    predicted = to_char_labels(tagger.tag(texts))
    expected = to_char_labels(true_spans)
    assert len(predicted & expected) > 0.95 * len(predicted) and len(
        predicted & expected
    ) > 0.85 * len(expected)


def test_beliefs_are_exact_on_trees_and_approximate_on_loopy_graphs():
    rng = np.random.default_rng(0)
    for text, tolerance in (
        ("Abe Bob and Abe, Cyd", 1e-5),
        ("Abe Bob and Abe Bob", 0.02),
    ):
        graph = TokenGraph([text])
        features, columns = np.unique(graph.features, return_inverse=True)
        weights, potentials = rng.normal(0, 0.3, (3, len(features) + 1)), rng.normal(
            0, 0.7, (3, 3, 3)
        )
        unary_scores = weights[:, columns].sum(axis=1)
        exact = np.zeros((3, 4))
        for labels in map(np.array, product(range(3), repeat=4)):
            pairwise_scores = (
                table[labels[src], labels[dst]].sum()
                for table, (src, dst) in zip(potentials, graph.edges)
            )
            exact[labels, range(4)] += np.exp(
                unary_scores[labels, range(4)].sum() + sum(pairwise_scores)
            )
        beliefs = SkipChainTagger(["a", "b"], features, weights, potentials).beliefs(
            graph
        )
        assert beliefs == pytest.approx(exact / exact.sum(axis=0), abs=tolerance)


def test_redaction_replaces_only_detected_spans(spark, tagger):
    long_run = "7" * 300_000
    text = f"🧶 Dear Ines Varga, mail i.v@example.com or +378282246310005 from 192.0.2.1 and {long_run}."
    expected = f"🧶 Dear [NAME], mail [EMAIL] or [PHONE] from [IP] and {long_run}."
    redacted_df = redact_personal_data(
        documents(spark, [(1, text), *EDGE_CASE_ROWS]), tagger
    )
    assert collect_row_counts(redacted_df) == collect_row_counts(
        documents(spark, [(1, expected), *EDGE_CASE_ROWS])
    )


def test_empty_table(spark):
    empty_df = documents(spark, [])
    assert (
        find_personal_data(empty_df, fit_tagger(empty_df, examples=20)).collect() == []
    )


def test_report_on_sample_data(spark, samples):
    texts = dict(read_sample_rows(samples / "sf0.01"))
    tagger_spans = set()
    for row in personal_data_report(spark, str(samples / "sf0.01")).collect():
        spans = reference_spans(texts[row.doc_id])
        base_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS
        )
        assert row.base_sha256 == sha256(",".join(base_spans).encode()).hexdigest()
        assert [
            span for span in row.spans.split(",") if span in base_spans
        ] == base_spans
        tagger_spans |= {
            (row.doc_id, span)
            for span in row.spans.split(",")
            if span and span not in base_spans
        }
    secret_matches = (
        (doc_id, match)
        for doc_id, text in texts.items()
        for match in re.finditer('(?i)token = "(\\w+)"', text)
    )
    assert tagger_spans == {
        (doc_id, f"secret:{match.start(1)}:{match.end(1)}")
        for doc_id, match in secret_matches
    }
