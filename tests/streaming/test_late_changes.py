"""Scenarios in which late-arriving data corrects the results of an earlier batch."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from unittest.mock import Mock

import pytest

from guildmart.mart.audit import verify_mart
from guildmart.sources.store import Store
from guildmart.streaming import jobs, merges
from guildmart.streaming.integration import FeedsToMart
from guildmart.tables import (
    CUSTOMER_FEED,
    CUSTOMERS,
    FACTS,
    LOAD_LOG,
    ORDER_FEED,
    SOURCE_CUSTOMERS,
    SOURCE_ORDERS,
)
from guildmart.warehouse.load import load_source
from tests.support.compare import collect_row_counts
from tests.support.sessions import get_physical_plan
from tests.support.shop import MORNING, NEXT_DAY, NOON, WAREHOUSE, account, fact, order
from tests.support.tables import write_rows, write_tables

START = datetime(2024, 3, 1, 13)


def at(row, **offset):
    return row | {"changed_at": START + timedelta(**offset)}


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that lands order and customer change events, runs a job and returns its result."""
    tables = {
        **WAREHOUSE,
        SOURCE_CUSTOMERS: [account(2, "Ada")],
        LOAD_LOG: [(1, MORNING)],
    }
    data_dir = write_tables(tmp_path / "data", tables)
    sequence = count()

    def run_batch(job, *changes):
        rows = [
            change | {"feed_seq": next(sequence), "received_at": change["changed_at"]}
            for change in changes
        ]
        for feed in (ORDER_FEED, CUSTOMER_FEED):
            feed_rows = [
                row for row in rows if ("order_id" in row) == (feed is ORDER_FEED)
            ]
            write_rows(
                tmp_path / "landing" / feed.name / f"{next(sequence)}.parquet",
                feed,
                feed_rows,
            )
        return job(
            spark,
            data_dir,
            output=str(tmp_path / "output"),
            landing=str(tmp_path / "landing"),
        )

    return run_batch


def test_late_arriving_on_time_completion_retracts_overdue_alert(deliver):
    job = jobs.stream_overdue_orders
    assert deliver(job, at(order(1, 2)), at(order(2, 2))).isEmpty()
    assert deliver(job, at(order(3, 2), days=21)).count() == 2
    alerts = deliver(job, at(order(1, 2, order_status="done"), days=21))
    assert alerts.select("order_id", "deadline").collect() == [
        (2, START + timedelta(days=21))
    ]


def test_late_event_merges_two_sessions(deliver):
    job = jobs.stream_customer_sessions
    assert deliver(job, at(order(1, 2)), at(order(2, 2), minutes=60)).count() == 2
    sessions = deliver(job, at(order(3, 2), minutes=30)).select(
        "session_start", "session_end", "lines"
    )
    assert sessions.collect() == [(START, START + timedelta(minutes=60), 3)]


def test_late_customer_update_restages_only_subsequent_orders(deliver):
    job = jobs.stream_orders_with_customer
    deliver(job, at(order(1, 2)), at(order(2, 2), hours=2))
    staged = deliver(job, at(account(2, "Ada", customer_address="2 Quay"), hours=2))
    rows = staged.select("order_id", "customer_address", "origin").collect()
    assert sorted(rows) == [(1, "1 Mill Lane", "extract"), (2, "2 Quay", "feed")]


def test_customer_upsert_preserves_surrogate_key_and_ignores_stale_update(
    spark, deliver, tmp_path
):
    def upsert_and_collect(address, hours):
        deliver(
            jobs.stream_customer_upsert,
            at(account(5, "Dot", customer_address=address), hours=hours),
        )
        dimension = (
            Store(spark, str(tmp_path / "output"))
            .read(CUSTOMERS.name)
            .where("customer_name = 'Dot'")
        )
        return dimension.select(
            "customer_id", "customer_address", "load_dttm"
        ).collect()

    assert upsert_and_collect("2 Quay", 0) == [(4, "2 Quay", START)]
    assert (
        upsert_and_collect("3 Hill", 2)
        == upsert_and_collect("4 Yard", 1)
        == [(4, "3 Hill", START + timedelta(hours=2))]
    )


def test_order_is_pending_until_customer_arrives_and_keeps_customer_after_email_change(
    spark, deliver, tmp_path
):
    def run_and_collect_march(*changes):
        mart = deliver(jobs.stream_source_to_mart, *changes).where(
            "report_period = '2024-03'"
        )
        return sorted(
            mart.select("customer_email", "count_order", "count_order_done").collect()
        )

    warehouse = Store(spark, str(tmp_path / "output" / "warehouse"))
    early_order = order(2, 5, product_name="Drum")
    invalid_order = order(3, 2, product_price=None)
    assert run_and_collect_march(
        at(order(1, 2)), at(early_order), at(invalid_order)
    ) == [("ada@shop.example", 1, 0)]
    assert warehouse.read(FeedsToMart.WAITING).select("order_id").collect() == [(2,)]
    assert warehouse.read(FeedsToMart.QUARANTINE).select("order_id").collect() == [(3,)]

    completed_order = order(
        1, 2, order_status="done", order_completion_date=date(2024, 3, 4)
    )
    email_update = account(2, "Ada", customer_email="ada@post.example")
    assert run_and_collect_march(
        at(account(5, "Dot"), days=1),
        at(email_update, hours=1),
        at(completed_order, days=3),
    ) == [
        ("ada@shop.example", 1, 1),
        ("dot@shop.example", 1, 0),
    ]
    assert warehouse.read(FeedsToMart.WAITING).isEmpty()
    assert verify_mart(
        spark, warehouse.location, str(tmp_path / "output" / "mart")
    ).isEmpty()


def test_completing_old_order_does_not_revert_craftsman_or_product_attributes(
    spark, deliver, tmp_path
):
    old_order = order(1, 2, craftsman_address="OLD", product_type="oldtype")
    new_order = order(
        2,
        2,
        craftsman_address="NEW",
        product_type="newtype",
        order_created_date=date(2024, 3, 5),
    )
    completed_order = old_order | {"order_status": "done"}
    deliver(jobs.stream_source_to_mart, at(old_order), at(new_order, days=4))
    mart = deliver(jobs.stream_source_to_mart, at(completed_order, days=9))
    assert (
        mart.where("report_period = '2024-03'").first().top_product_category
        == "newtype"
    )

    source_tables = {
        SOURCE_CUSTOMERS: [account(2, "Ada")],
        SOURCE_ORDERS: [completed_order, new_order],
    }
    batch_dir = write_tables(tmp_path / "nightly", WAREHOUSE | source_tables)
    load_source(spark, batch_dir, batch_dir, NOON)
    for name in ("d_craftsman", "d_product"):
        batch_df, stream_df = (
            Store(spark, str(path)).read(name)
            for path in (batch_dir, tmp_path / "output" / "warehouse")
        )
        assert collect_row_counts(stream_df.drop("load_dttm")) == collect_row_counts(
            batch_df.drop("load_dttm")
        )


def test_late_email_change_reassigns_subsequent_orders(spark, deliver, tmp_path):
    def run_and_collect_counts(*changes):
        mart = deliver(jobs.stream_source_to_mart, *changes).where(
            "customer_name = 'Ada'"
        )
        return sorted(
            mart.select(
                "customer_email", "report_period", "count_order", "count_order_done"
            ).collect()
        )

    # The January order already exists in the warehouse, with status "created" and the old email.
    tote = {
        "product_name": "Tote",
        "product_type": "bag",
        "product_price": Decimal("5.50"),
    }
    existing_order = order(
        1, 2, order_created_date=date(2024, 1, 20), order_status="done", **tote
    )
    old, new = "ada@shop.example", "ada@post.example"
    assert run_and_collect_counts(at(existing_order), at(order(2, 2))) == [
        (old, "2024-01", 2, 2),
        (old, "2024-03", 1, 0),
    ]
    assert run_and_collect_counts(
        at(account(2, "Ada", customer_email=new), days=-50)
    ) == [
        (new, "2024-01", 1, 1),
        (new, "2024-03", 1, 0),
        (old, "2024-01", 2, 1),
    ]


def test_unchanged_dimensions_are_not_reaggregated_per_batch(deliver, monkeypatch):
    monkeypatch.setattr(
        merges, "smallest_ids", aggregation_spy := Mock(wraps=merges.smallest_ids)
    )
    deliver(jobs.stream_fact_upsert, at(order(1, 2)))
    assert aggregation_spy.call_count == 3
    facts = deliver(
        jobs.stream_fact_upsert,
        at(order(2, 2, order_created_date=date(2024, 3, 2)), days=1),
    )
    assert aggregation_spy.call_count == 3
    assert collect_row_counts(
        facts.where("action = 'inserted'"), "product_id", "craftsman_id", "customer_id"
    ) == {(100, 10, 1): 2}


def test_redelivered_fact_is_deduplicated_and_attributed_to_latest_customer(
    spark, tmp_path
):
    def refresh_with_fact(customer_id, status, load_dttm):
        row = (
            *fact(1, (102, 10, customer_id), "2024-01-20", None, status)[:-1],
            load_dttm,
        )
        write_rows(
            tmp_path / "landing" / FACTS.name / f"{status}.parquet", FACTS, [row]
        )
        mart = jobs.stream_mart_refresh(
            spark, data_dir, str(tmp_path / "output"), str(tmp_path / "landing")
        )
        return mart.select(
            "customer_id", "customer_money", "count_order", "count_order_done"
        ).collect()

    data_dir = write_tables(tmp_path / "data", WAREHOUSE)
    assert refresh_with_fact(1, "created", MORNING) == [(1, Decimal("5.50"), 1, 0)]
    assert (
        refresh_with_fact(2, "done", NEXT_DAY)
        == refresh_with_fact(3, "delivery", NOON)
        == [(2, Decimal("5.50"), 1, 1)]
    )


def test_reading_facts_after_batch_requires_no_join(spark, deliver, tmp_path):
    deliver(jobs.stream_source_to_mart, at(order(1, 2)))
    facts = Store(spark, str(tmp_path / "output" / "warehouse")).read(FACTS.name)
    assert facts.count() == len(WAREHOUSE[FACTS]) + 1
    assert "Join" not in get_physical_plan(facts)
