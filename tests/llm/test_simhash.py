import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from guildmart.llm.golay import fuzzy_keys, find_nearby_codewords, compute_syndromes
from guildmart.llm.jobs import near_duplicate_report
from guildmart.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    edited,
    generate_prose,
    read_sample_rows,
)
from tests.support.compare import collect_row_counts
from tests.support.sessions import get_physical_plan


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(rows, max_distance=3):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if (
            groups[i] != groups[j]
            and (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance
        ):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    for (doc_id, _), fingerprint, doc_group in zip(
        rows, fingerprints, groups, strict=True
    ):
        member_ids = {
            row[0]
            for row, group in zip(rows, groups, strict=True)
            if group == doc_group
        } - {None}
        yield doc_id, f"{fingerprint:016x}", min(member_ids, default=None)


def test_golay_code_is_perfect():
    codewords = np.flatnonzero(
        compute_syndromes(np.arange(1 << 23, dtype=np.int32)) == 0
    )
    assert len(codewords) == 4096 and np.bitwise_count(codewords[1:]).min() == 7
    assert (
        find_nearby_codewords(codewords ^ 0b100_0000_0001_0000_0000_0010)[:, 0]
        == np.arange(4096)
    ).all()


@pytest.mark.parametrize(
    "fingerprint",
    [0, 2**64 - 1, *np.random.default_rng(0).integers(2**64, size=6, dtype="u8")],
)
def test_fingerprints_within_hamming_distance_three_share_a_key(fingerprint):
    error_masks = [
        sum(1 << bit for bit in bits)
        for weight in range(4)
        for bits in combinations(range(64), weight)
    ]
    keys = fuzzy_keys(
        pa.array(
            (np.array(error_masks, np.uint64) ^ np.uint64(fingerprint)).view(np.int64)
        )
    )
    is_shared = np.isin(keys.values.to_numpy(), keys[0].as_py())
    assert np.logical_or.reduceat(is_shared, keys.offsets.to_numpy()[:-1]).all()


@pytest.mark.parametrize(("max_distance", "group_weight"), [(3, 1024), (3, 4), (1, 8)])
def test_groups_match_brute_force(scaled_spark, max_distance, group_weight):
    rows = [
        (n, edited(generate_prose(150, n % 2), 1 + n % 3, n)) for n in range(150)
    ] + list(EDGE_CASE_ROWS)
    groups = find_near_duplicate_groups(
        documents(scaled_spark, rows), 3, max_distance, group_weight
    ).collect()
    actual = Counter(
        (key.doc_id, f"{fingerprint % 2**64:016x}", canonical_key.doc_id)
        for key, fingerprint, canonical_key in groups
    )
    assert actual == Counter(reference_groups(rows, max_distance))


def test_keeps_one_row_per_group(spark):
    docs_df = documents(
        spark,
        [
            (2, generate_prose(900).upper().replace("É", "é")),
            (1, generate_prose(900) + " more"),
            *EDGE_CASE_ROWS,
        ],
    )
    expected_df = docs_df.where(
        "doc_id NOT IN (2, 902, 903) OR doc_id IS NULL AND text IS NOT NULL"
    ).distinct()
    assert drop_near_duplicates(docs_df).columns == docs_df.columns
    assert collect_row_counts(drop_near_duplicates(docs_df)) == collect_row_counts(
        expected_df
    )
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_deduplication_shuffles_text_once(scaled_spark):
    plan = get_physical_plan(
        drop_near_duplicates(documents(scaled_spark, [(1, generate_prose(20))]))
    )
    assert len(re.findall(r"\) Exchange\nInput .*\b(row|text)#", plan)) == 1


def test_report_on_sample_data(spark, samples):
    expected = Counter(reference_groups(read_sample_rows(samples / "sf0.001")))
    assert (
        collect_row_counts(near_duplicate_report(spark, str(samples / "sf0.001")))
        == expected
    )
