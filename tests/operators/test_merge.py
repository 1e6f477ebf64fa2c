"""Tests for the merge operator. All names and addresses are fictional."""

import pytest

from guildmart.operators.merge import merge
from guildmart.tables import WarehouseTable
from tests.support.compare import collect_row_counts
from tests.support.sessions import get_physical_plan, with_settings

PEOPLE = WarehouseTable(
    "people",
    {"id": "bigint", "name": "string", "address": "string"},
    entity="person",
    natural_key=("name",),
    overwritten=("address",),
)
TARGET_ROWS = [
    (1, "Ada", "Mill Lane"),
    (2, "Ben", "Quay"),
    (3, "Cy", "Hill"),
    (4, "Cy", "Yard"),
    (5, "Cy", None),
    (6, "Dot", "Green"),
    (7, None, "Nowhere"),
    (8, "Eve", "Walk"),
]
CANDIDATE_ROWS = [
    ("Ada", "Mill Lane", 1),
    ("Ada", "Mill Lane", 1),
    ("Ben", "Zinc Row", None),
    ("Ben", "Arch", 2),
    ("Cy", "Yard", 1),
    ("Dot", None, 1),
    ("ada", "Brook", 3),
    ("ada", "Cliff", 3),
    (None, "Somewhere", 9),
]


@pytest.fixture(scope="module")
def merged(spark):
    source_df = spark.createDataFrame(
        CANDIDATE_ROWS, "name string, address string, day int"
    )
    return merge(
        PEOPLE,
        spark.createDataFrame(TARGET_ROWS, PEOPLE.schema),
        source_df,
        last_id=20,
        recency=["day"],
    )


def test_writes_only_new_and_changed_rows(merged):
    assert sorted(merged.changes.collect()) == [
        (2, "Ben", "Arch"),
        (3, "Cy", "Yard"),
        (5, "Cy", "Yard"),
        (6, "Dot", None),
        (21, "ada", "Cliff"),
    ]


def test_rejects_conflict_losers_and_null_keys_but_not_duplicates_of_winner(merged):
    assert collect_row_counts(
        merged.set_aside, "name", "address", "reason", "winner.address"
    ) == {
        ("Ben", "Zinc Row", "conflict_loser", "Arch"): 1,
        ("ada", "Brook", "conflict_loser", "Cliff"): 1,
        (None, "Somewhere", "incomplete_key", None): 1,
    }


def test_non_conflicting_rows_are_filtered_before_conflict_loser_shuffle(spark):
    session = with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"})
    name_expr = "sha2(string(id % 5000), 256) AS name"
    source_df = session.range(5300).selectExpr(
        name_expr, "string(id) AS address", "id AS day"
    )
    rejected_df = merge(
        PEOPLE,
        session.createDataFrame(TARGET_ROWS, PEOPLE.schema),
        source_df,
        20,
        ["day"],
    ).set_aside
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(rejected_df)
    assert collect_row_counts(rejected_df, "day") == {(day,): 1 for day in range(300)}
