"""Consumers under disorder and crashes."""

import random
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from guildmart.catalog import jobs, read_reference_sql
from guildmart.mart.audit import verify_mart
from guildmart.sources.store import Draft, Store, read_table
from guildmart.streaming import integration
from guildmart.streaming.jobs import (
    stream_daily_status_counts,
    stream_order_state,
    stream_source_checks,
    stream_source_to_mart,
)
from guildmart.streaming.orders import OrderChanges
from guildmart.tables import (
    CRAFTSMEN,
    CUSTOMER_FEED,
    DIMENSIONS,
    FACTS,
    ORDER_FEED,
    PRODUCTS,
)
from guildmart.warehouse.star import Star
from guildmart.warehouse.writer import REMOVED_FACTS
from tests.support.compare import assert_matches_sql, collect_row_counts
from tests.support.tables import generate_edge_case_tables, write_rows, write_tables

STREAMING_JOBS = [
    job
    for name, job in jobs().items()
    if name.startswith("stream_") and read_reference_sql(job)
]


def test_results_do_not_depend_on_arrival_order_or_batches(spark, tmp_path):
    tables = generate_edge_case_tables(seed=6)
    rng = random.Random(6)
    data = write_tables(tmp_path / "data", tables)
    shuffled = {
        feed: rng.sample(tables[feed], len(tables[feed]))
        for feed in (ORDER_FEED, CUSTOMER_FEED, FACTS)
    }

    def consume(job):
        session = spark.newSession()
        folder = tmp_path / job.__name__
        for number, part in enumerate(
            [slice(0, -40), slice(-40, -3), slice(0, 0), slice(-3, None)]
        ):
            for feed, rows in shuffled.items():
                write_rows(
                    folder / "landing" / feed.name / f"{number}.parquet",
                    feed,
                    rows[part],
                )
            result = job(
                session,
                data,
                output=str(folder / "output"),
                landing=str(folder / "landing"),
            )
        assert_matches_sql(result, read_reference_sql(job), data)

    with ThreadPoolExecutor(4) as pool:
        runs = {job.__name__: pool.submit(consume, job) for job in STREAMING_JOBS}
    assert not {name: run.exception() for name, run in runs.items() if run.exception()}


@pytest.mark.parametrize(
    "job", [stream_source_checks, stream_order_state], ids=["totals", "state store"]
)
@pytest.mark.parametrize(
    "is_committed", [False, True], ids=["before the commit", "after the commit"]
)
def test_a_crash_in_the_second_batch_loses_and_doubles_nothing(
    spark, awkward_data, tmp_path, monkeypatch, job, is_committed
):
    commit = Draft.commit

    def crashing_commit(draft):
        is_second = draft.version == 1
        if is_committed or not is_second:
            commit(draft)
        if is_second:
            raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(Draft, "commit", crashing_commit)
        job(spark, awkward_data, str(tmp_path))
    assert_matches_sql(
        job(spark, awkward_data, str(tmp_path)), read_reference_sql(job), awkward_data
    )


def test_the_continuous_integration_accounts_for_every_order_after_a_failed_refresh(
    spark, samples, tmp_path, monkeypatch
):
    data = str(samples / "sf0.001")
    warehouse = Store(spark, str(tmp_path / "warehouse"))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(
            integration, "refresh_mart", Mock(side_effect=RuntimeError("made-up crash"))
        )
        stream_source_to_mart(spark, data, str(tmp_path), deliveries=3)
    stream_source_to_mart(spark, data, str(tmp_path), deliveries=3)
    assert verify_mart(spark, warehouse.location, str(tmp_path / "mart")).isEmpty()

    star = Star.of(warehouse.snapshot())
    facts = star.facts.join(star.products, "product_id").join(
        star.craftsmen, "craftsman_id"
    )
    quarantined = warehouse.read(integration.FeedsToMart.QUARANTINE).where("is_order")
    loaded = (
        read_table(spark, data, ORDER_FEED)
        .join(quarantined, "feed_seq", "anti")
        .join(warehouse.read(integration.FeedsToMart.WAITING), "feed_seq", "anti")
    )
    identity = [*PRODUCTS.natural_key, *CRAFTSMEN.natural_key, "order_created_date"]
    assert (
        set()
        < set(collect_row_counts(loaded, *identity))
        <= set(collect_row_counts(facts, *identity))
    )


def test_the_continuous_integration_does_not_depend_on_arrival_order_or_batches(
    spark, tmp_path
):
    tables = generate_edge_case_tables(seed=7)
    rng = random.Random(7)
    # Orders placed while their accounts are being edited, so that late edits change who bought them.
    for row in tables[ORDER_FEED][::2]:
        row["order_created_date"] = row["changed_at"].date()
    data = write_tables(tmp_path / "data", tables)
    shuffled = {
        feed: rng.sample(tables[feed], len(tables[feed]))
        for feed in (ORDER_FEED, CUSTOMER_FEED)
    }

    def consume(name, feeds, deliveries):
        session = spark.newSession()
        folder = tmp_path / name
        for number in range(deliveries):
            for feed in shuffled:
                first, end = (
                    len(feeds[feed]) * edge // deliveries
                    for edge in (number, number + 1)
                )
                write_rows(
                    folder / "landing" / feed.name / f"{number}.parquet",
                    feed,
                    feeds[feed][first:end],
                )
            mart = stream_source_to_mart(
                session, data, str(folder), str(folder / "landing")
            )
        assert verify_mart(
            session, str(folder / "warehouse"), str(folder / "mart")
        ).isEmpty()

        warehouse = Store(session, str(folder / "warehouse")).snapshot()
        assert (REMOVED_FACTS in warehouse) == (deliveries > 1)
        facts, *dimensions = (rows.drop("load_dttm") for rows in Star.of(warehouse))
        for table, rows in zip(DIMENSIONS, dimensions, strict=True):
            facts = facts.join(rows, table.id_column, "left")
        ids = [
            "order_id",
            "top_craftsman_id",
            *(table.id_column for table in DIMENSIONS),
        ]
        return [
            collect_row_counts(rows.drop(*ids)) for rows in (mart, facts, *dimensions)
        ]

    with ThreadPoolExecutor(3) as pool:
        at_once, *others = pool.map(
            consume,
            ("once", "thrice", "shuffled"),
            (tables, tables, shuffled),
            (1, 3, 3),
        )
    assert others == [at_once, at_once]


def test_a_running_query_picks_up_files_as_they_arrive(spark, tmp_path):
    feed = generate_edge_case_tables()[ORDER_FEED]
    consumer = OrderChanges(Store(spark, str(tmp_path / "output")))
    write_rows(tmp_path / ORDER_FEED.name / "first.parquet", ORDER_FEED, feed[:1])
    query = consumer.start(str(tmp_path), interval="100 milliseconds")
    try:
        query.processAllAvailable()
        write_rows(tmp_path / "second.parquet", ORDER_FEED, [feed[0], feed[-1]])
        (tmp_path / "second.parquet").rename(
            tmp_path / ORDER_FEED.name / "second.parquet"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert consumer.result(consumer.store.snapshot()).count() == 2


def test_a_feed_that_has_delivered_nothing_gives_an_empty_result(
    spark, awkward_data, tmp_path
):
    result = stream_daily_status_counts(spark, awkward_data, landing=str(tmp_path))
    assert result.columns == ["change_day", "order_status", "changes", "late_changes"]
    assert result.isEmpty()
