import random
import statistics
from collections import defaultdict

import pytest

from guildmart.operators.ordered import (
    Next,
    OrderedRows,
    Previous,
    SumBefore,
    as_of_join,
    compute_exact_medians,
)
from tests.support.sessions import with_settings

SCHEMA = "owner string, step int, amount int"


@pytest.fixture(scope="module", params=[1, 9], ids=["one slice", "nine slices"])
def session(spark, request):
    settings = {
        "spark.sql.shuffle.partitions": request.param,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    return with_settings(spark, settings)


def make_skewed_timeline(size=400):
    """Generate rows where one owner has half the data, one is null, and a run of null amounts spans partitions."""
    choice = random.Random(1).choice
    owners = ["big"] * 6 + [None, None, "a", "b", "c", "d"]
    return [
        (
            choice(owners),
            step,
            None if 100 < step < 300 else choice([None, -2, 0, 3, 50]),
        )
        for step in range(size)
    ]


def test_scans_match_per_group_reference(session):
    rows = make_skewed_timeline()
    ordered = OrderedRows.of(session.createDataFrame(rows, SCHEMA), ["owner"], ["step"])
    scanned = ordered.scan(
        last=Previous("amount"), total=SumBefore("amount"), following=Next("step")
    ).rows.collect()

    assert len(scanned) == len(rows)
    for row in scanned:
        group_rows = [
            (step, amount) for owner, step, amount in rows if owner == row.owner
        ]
        preceding = [
            amount
            for step, amount in group_rows
            if step < row.step and amount is not None
        ]
        next_step = min(
            (step for step, _ in group_rows if step > row.step), default=None
        )
        assert (row.last, row.total, row.following) == (
            preceding[-1] if preceding else None,
            sum(preceding),
            next_step,
        )


def test_scan_after_filter_sees_only_matching_rows(session):
    ordered = OrderedRows.of(session.range(300), [], ["id"]).scan(place=SumBefore("1"))
    filtered_df = (
        ordered.where("place IN (0, 1, 150, 299)").scan(former=Previous("id")).rows
    )
    assert sorted(filtered_df.select("id", "former").collect()) == [
        (0, None),
        (1, 0),
        (150, 1),
        (299, 150),
    ]


def test_large_group_is_spread_across_partitions(scaled_spark):
    ordered = OrderedRows.of(
        scaled_spark.range(3000).selectExpr("'all' AS owner", "id"), ["owner"], ["id"]
    )
    assert (
        max(size for _, size in ordered.sliced.groupBy("_slice").count().collect())
        < 1500
    )


def test_medians_are_exact(session):
    rows = [row for row in make_skewed_timeline(600) if None not in row] + [
        ("single", 0, 8),
        ("pair", 0, 1),
        ("pair", 1, 2),
    ]
    amounts = defaultdict(list)
    for owner, _, amount in rows:
        amounts[owner].append(amount)
    expected = [
        (owner, len(values), statistics.median(values), max(values))
        for owner, values in amounts.items()
    ]
    medians_df = compute_exact_medians(
        session.createDataFrame(rows, SCHEMA), ["owner"], "amount"
    )
    assert sorted(medians_df.collect()) == sorted(expected)


def test_as_of_join_returns_version_in_effect_at_event_time(session):
    events = [
        (1, 5, 100),
        (1, 10, 0),
        (1, 19, 101),
        (1, 99, 102),
        (2, 99, 103),
        (None, 99, 104),
    ]
    versions = [
        (1, 10, 7, "replaced at once"),
        (1, 10, 8, "first"),
        (1, 20, 1, "second"),
        (3, 0, 2, "unused"),
    ]
    joined_df = as_of_join(
        session.createDataFrame(events, "key int, time int, seq int"),
        session.createDataFrame(versions, "key int, time int, seq int, value string"),
        *("key", "time", "seq", "value"),
    )
    expected = {
        100: None,
        0: "first",
        101: "first",
        102: "second",
        103: None,
        104: None,
    }
    assert sorted(joined_df.select("seq", "value").collect()) == sorted(
        expected.items()
    )
