"""Tests for the edit distance join, using random strings with synthetic typos."""

import random

import pytest

from guildmart.operators.similarity import edit_distance_join
from tests.support.sessions import with_codegen

ALPHABET = "abc é́я😀"


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_char != right_char),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return row[-1]


def add_typos(text, rng):
    for _ in range(rng.randint(0, 4)):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(ALPHABET)])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_edit_distance_join_matches_brute_force_within_blocks(spark, max_edits):
    rng = random.Random(max_edits)
    texts = [
        "".join(rng.choices(ALPHABET, k=length))
        for length in [*range(20), *range(20), 150]
    ]
    right = [(rng.choice([1, 2, 2, None]), text) for text in texts] + [(1, None)]
    left = [(block, add_typos(text, rng)) for block, text in right[:-1] * 6] + [
        (1, None)
    ]
    expected = {
        (block_a, text_a, text_b)
        for block_a, text_a in left
        for block_b, text_b in right
        if block_a == block_b
        and None not in (block_a, text_a, text_b)
        and edit_distance(text_a, text_b) <= max_edits
    }
    session = with_codegen(spark)
    dfs = (
        session.createDataFrame(rows, "block int, text string")
        for rows in (left, right)
    )
    assert sorted(
        edit_distance_join(*dfs, "block", "text", max_edits).collect()
    ) == sorted(expected)
