from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from guildmart.llm.jobs import deduplicated_passages
from guildmart.llm.paragraph_dedup import remove_repeated_passages
from guildmart.llm.shingles import Banding, Shingles, jaccard_matrix
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    edited,
    generate_prose,
    read_sample_rows,
)
from tests.support.compare import collect_row_counts


def windows(text, width):
    words = text.encode().lower().split()
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def jaccard(left, right):
    return len(set(left) & set(right)) / len(set(left) | set(right))


def remove_duplicate_windows(texts, width=25):
    seen, deduped_texts = set(), []
    for text in texts:
        removed_positions = set()
        for start, window in enumerate(windows(text, width)):
            removed_positions.update(
                range(start, start + width) if window in seen else ()
            )
            seen.add(window)
        deduped_texts.append(
            " ".join(
                word
                for pos, word in enumerate(text.split())
                if pos not in removed_positions
            )
        )
    return deduped_texts


def wrap_words(words, width, line_break="\n"):
    return line_break.join(
        " ".join(words[start : start + width]) for start in range(0, len(words), width)
    )


def test_tuned_banding_meets_target_recall_at_threshold():
    banding = Banding.tuned(0.8, 0.999, 64)
    hashes = Shingles(pa.array([" ".join(map(str, range(500_004)))])).hashes
    starts = np.arange(0, 500_000, 50)
    counts = np.full(10_000, 45)
    keys = banding.keys(hashes, starts, counts)
    assert (keys == banding.keys(hashes, starts + 5, counts)).any(
        axis=1
    ).mean() >= 0.998
    assert len(np.unique(keys)) == keys.size


def test_jaccard_matrix_is_exact():
    rng = Random(0)
    sets = [rng.sample(range(6000), size) for size in (1, 5, 3000, 4000, 5000)]
    assert jaccard_matrix(pa.array(sets)).tolist() == [
        [jaccard(left, right) for right in sets] for left in sets
    ]


@pytest.mark.parametrize("group_weight", [1024, 3])
def test_paragraph_components_match_brute_force(scaled_spark, group_weight):
    # Overlapping slices of one text form similarity chains with dissimilar endpoints.
    # The first text in each component only has exact duplicate passages removed.
    rng = Random(0)
    words = generate_prose(200).split()
    texts = [
        " ".join(words[start : start + 44]) for start in rng.choices(range(150), k=45)
    ]
    texts += [edited(generate_prose(48, 1), n % 3, n) for n in range(45)]
    groups = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if jaccard(windows(texts[i], 5), windows(texts[j], 5)) >= 0.8:
            merged = groups[i], groups[j]
            groups = [min(merged) if group in merged else group for group in groups]
    result_df = remove_repeated_passages(
        documents(scaled_spark, list(enumerate(texts))), group_weight=group_weight
    )
    assert 10 < len(set(groups)) < 60
    deduped_texts = remove_duplicate_windows(texts)
    # Only near-duplicate detection removes these texts entirely.
    assert (
        sum(bool(text) and groups[n] != n for n, text in enumerate(deduped_texts)) == 9
    )
    assert collect_row_counts(result_df, "doc_id", "text") == Counter(
        (n, text * (groups[n] == n)) for n, text in enumerate(deduped_texts)
    )


@pytest.mark.parametrize("min_words", [25, 6])
def test_removes_exact_duplicates_of_min_words_regardless_of_text_length(
    spark, min_words
):
    # Synthetic texts: slices of a shared source padded with unique words, plus periodic texts with internal repeats.
    rng = Random(0)
    source = [f"w{n}" for n in range(900)]
    texts = [
        wrap_words(source[:length], 6)
        for length in (min_words - 1, min_words - 1, min_words, min_words)
    ]
    for n in range(150):
        start, length = rng.randrange(850), rng.randint(min_words - 2, 2 * min_words)
        prefix, suffix = (
            [f"{side}{n}x{k}" for k in range(rng.randrange(4))] for side in "lr"
        )
        texts.append(
            wrap_words(
                prefix + source[start : start + length] + suffix, rng.randint(2, 5)
            )
        )
    texts += [
        wrap_words([f"s{period}x{k % period}" for k in range(40)], 4)
        for period in range(1, 20)
    ]
    # A similarity threshold of 1 keeps near-duplicates, so exact deduplication is tested in isolation.
    result_df = remove_repeated_passages(
        documents(spark, list(enumerate(texts))), threshold=1, min_words=min_words
    )
    actual = [" ".join(row.text.split()) for row in result_df.sort("doc_id").collect()]
    assert actual == remove_duplicate_windows(texts, min_words)


def test_removes_near_duplicates_of_wrapped_paragraphs(spark):
    def make_near_duplicate(replacement):
        # Replace the middle word so that no run of 25 words matches the original exactly.
        return [*words[:24], replacement, *words[25:]]

    words, above, below = (generate_prose(49, seed).split() for seed in (1, 2, 3))
    above = wrap_words(above, 8)
    below = wrap_words(below, 8)
    long_line = generate_prose(40, 4)
    cases = [
        (wrap_words(words, 8), wrap_words(words, 8)),
        (wrap_words(make_near_duplicate("one"), 11), ""),
        (wrap_words(make_near_duplicate("two"), 7, "\n\n"), ""),
        (" ".join(make_near_duplicate("three")), ""),
        (f"{long_line}\n{wrap_words(make_near_duplicate('four'), 8)}", long_line),
        (
            f"{above}\r\n\r\n{wrap_words(make_near_duplicate('five'), 8)}\r\n\r\n{below}",
            f"{above}\r\n\r\n{below}",
        ),
    ]
    assert jaccard(windows(cases[0][0], 5), windows(cases[1][0], 5)) >= 0.8
    result_df = remove_repeated_passages(
        documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    )
    assert [row.text for row in result_df.sort("doc_id").collect()] == [
        expected for _, expected in cases
    ]


def test_removes_only_duplicate_paragraphs_and_embedded_passages(spark):
    paragraph = generate_prose(200, 1)
    passage = generate_prose(50, 2)
    short_lines = "\n".join(generate_prose(6, seed) for seed in range(10, 25))
    original = f"Welcome home\n{paragraph}\nbefore {passage} after\n{short_lines}"
    cases = [
        (original, original),
        (
            f"Welcome home\n{generate_prose(30, 3)}\n{edited(paragraph, 4, 0)}\nBye",
            f"Welcome home\n{generate_prose(30, 3)}\nBye",
        ),
        (f"{short_lines}\n{generate_prose(30, 4)}", generate_prose(30, 4)),
        (passage.upper().replace("É", "é"), ""),
    ]
    for seed in range(100, 130):
        prefix = generate_prose(31 + 3 * (seed % 20), seed)
        suffix = generate_prose(40, 1000 + seed)
        cases.append((f"{prefix} {passage} {suffix}", f"{prefix} {suffix}"))
    result_df = remove_repeated_passages(
        documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    )
    for row, (text, expected) in zip(
        result_df.sort("doc_id").collect(), cases, strict=True
    ):
        assert row.text == expected
        assert (row.n_words - row.n_removed_words, row.n_spans) == (
            len(expected.split()),
            int(text != expected),
        )


def test_handles_edge_case_rows(spark):
    expected = Counter(
        (doc_id, "ho hum" if doc_id == 910 else text or "")
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        collect_row_counts(
            remove_repeated_passages(documents(spark, EDGE_CASE_ROWS)), "doc_id", "text"
        )
        == expected
    )
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_no_long_duplicate_passages_remain_in_sample_data(spark, samples):
    before = dict(read_sample_rows(samples / "sf0.001"))
    after = dict(
        deduplicated_passages(spark, str(samples / "sf0.001"))
        .select("doc_id", "text")
        .collect()
    )
    assert (
        max(
            Counter(
                window for text in after.values() for window in windows(text, 50)
            ).values()
        )
        == 1
    )
    window_counts = Counter(
        window for text in before.values() for window in windows(text, 20)
    )
    clean_ids = [
        doc_id
        for doc_id, text in before.items()
        if all(window_counts[window] == 1 for window in windows(text, 20))
    ]
    assert 100 < len(clean_ids) < len(before) and all(
        after[doc_id] == before[doc_id] for doc_id in clean_ids
    )
