import re
from collections import Counter
from hashlib import sha256
from itertools import compress, pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from guildmart.llm.deep_shallow import sort_suffixes
from guildmart.llm.jobs import repeated_bytes_report
from guildmart.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    edited,
    generate_prose,
    read_sample_rows,
)
from tests.support.compare import collect_row_counts


def reference_dedup(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    substring_counts = Counter(
        data[start : start + length]
        for _, data in texts
        for start in range(len(data) - length + 1)
    )
    for doc_id, data in texts:
        keep_mask = bytearray([1] * len(data))
        for start in (
            start
            for start in range(len(data))
            if substring_counts[data[start : start + length]] > 1
        ):
            keep_mask[start : start + length] = bytes(length)
        yield doc_id, len(data), tuple(
            run.span() for run in re.finditer(b"\0+", keep_mask)
        ), bytes(compress(data, keep_mask))


def assert_equals_brute_force(spark, rows, length, **options):
    results = remove_duplicate_substrings(
        documents(spark, rows), length, **options
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in results
    )
    assert actual == Counter(reference_dedup(rows, length))


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(
    st.lists(
        st.sampled_from([b"a" * 25, b"ab" * 12, b"b", b"\x00", b"\xff"]), max_size=40
    ),
    st.integers(2, 70),
)
def test_deep_shallow_sort_matches_builtin_sort(parts, depth):
    text = b"".join(parts) + b"z" * depth
    starts = np.arange(len(text) - depth + 1)
    order, differs_from_prev = sort_suffixes(
        np.frombuffer(text, np.uint8), starts, starts % 2, depth
    )
    keys = [(start % 2, text[start : start + depth]) for start in starts[order]]
    assert sorted(order) == list(starts) and keys == sorted(keys)
    assert list(differs_from_prev) == [
        prev_key != key for prev_key, key in pairwise([None, *keys])
    ]


def test_handles_edge_cases_and_min_length_boundary(spark):
    at_threshold = generate_prose(60, 1).encode()[:200].decode()
    below_threshold = "é" * 99 + "x"
    rows = [
        (1, f"<{at_threshold}>"),
        (2, f"[{at_threshold}]"),
        (3, f"<{below_threshold}>"),
        (4, f"[{below_threshold}]"),
    ]
    rows += [
        (5, generate_prose(60, 2)[:150]),
        (6, generate_prose(60, 2)[150:]),
        (7, generate_prose(60, 2)),
        (8, edited(generate_prose(300, 905), 3, 0)),
    ]
    assert_equals_brute_force(spark, [*rows, *EDGE_CASE_ROWS], 200)


@pytest.mark.parametrize("length", [2, 9, 30])
def test_random_texts_in_split_buckets(scaled_spark, length):
    rng = Random(length)
    rows = [
        (n, "".join(rng.choices(["ab", "a", "ü", "abcabcabc", f"{n}"], k=n)))
        for n in range(50)
    ]
    assert_equals_brute_force(scaled_spark, rows, length, bucket_suffixes=32)


def test_passage_shared_by_many_documents(spark):
    rows = [
        (
            n,
            f"{generate_prose(20, n // 2)} {generate_prose(25)} {generate_prose(20, 1000 + n)}",
        )
        for n in range(1, 200)
    ]
    assert_equals_brute_force(spark, rows, 200, bucket_suffixes=500)


def test_empty_table(spark):
    assert_equals_brute_force(spark, [], 200)


def test_report_on_sample_data(spark, samples):
    expected = Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in reference_dedup(
            read_sample_rows(samples / "sf0.001"), 200
        )
    )
    assert (
        collect_row_counts(repeated_bytes_report(spark, str(samples / "sf0.001")))
        == expected
    )
