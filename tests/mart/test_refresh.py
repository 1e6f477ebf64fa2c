import random
import re
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import groupby
from pathlib import Path
from threading import Event, Timer

import pytest

from guildmart.functions.statuses import STATUS_COUNTERS
from guildmart.mart.audit import verify_mart
from guildmart.mart.load_log import LoadLog
from guildmart.mart.refresh import (
    build_mart,
    follow_warehouse,
    get_log_store,
    refresh_mart,
)
from guildmart.mart.storage import (
    MART,
    REFRESHED_CUSTOMERS_TABLE,
    REJECTS,
    MartConstraintError,
    RefreshCounts,
)
from guildmart.plans.drills import run_until
from guildmart.sources.store import Store
from guildmart.tables import CRAFTSMEN, CUSTOMERS, FACTS, PRODUCTS, WAREHOUSE_TABLES
from guildmart.warehouse.writer import WarehouseWriter, open_warehouse
from tests.support.sessions import get_physical_plan
from tests.support.shop import (
    LATER_FACTS,
    MORNING,
    NEXT_DAY,
    NOON,
    WAREHOUSE,
    fact,
    person,
    product,
)
from tests.support.tables import generate_edge_case_tables, write_tables

# Per customer and month: spend, commission, orders, mean price, median days, status counts, top category and craftsman.
FIRST_REPORT = {
    (1, "2024-01"): "15.50 2 2 7.75 3.0 1/0/0/1/1 bag 10",
    (2, "2024-01"): "15.50 2 2 7.75 2.5 0/0/0/2/0 bag 10",
}
SECOND_REPORT = {
    (1, "2024-01"): "15.50 2 2 7.75 3.0 1/0/0/1/1 toy 10",
    (1, "2024-02"): "20.05 2 1 20.05 4.0 0/0/0/1/0 toy 10",
    (2, "2024-01"): "15.50 2 2 7.75 2.5 0/0/0/2/0 bag 10",
    (3, "2024-02"): "45.60 5 3 15.20 None 0/0/1/0/2 toy 10",
}


class MartFixture:
    """A test warehouse and a mart built from it."""

    def __init__(self, spark, folder, tables=WAREHOUSE):
        self.spark = spark
        self.warehouse = open_warehouse(
            spark, write_tables(folder / "warehouse", tables)
        )
        self.mart = Store(spark, str(folder / "mart"))
        self.arguments = (spark, self.warehouse.location, self.mart.location)
        build_mart(*self.arguments)

    def load(self, load_timestamp, table, rows):
        writer = WarehouseWriter(self.warehouse.draft(), load_timestamp)
        writer.write(table, self.spark.createDataFrame(rows, table.schema).coalesce(1))
        writer.draft.commit()

    def refresh(self, **options):
        return refresh_mart(*self.arguments, **options)

    def report(self):
        def format_row(row):
            statuses = "/".join(str(row[counter]) for counter in STATUS_COUNTERS)
            amounts = f"{row.customer_money} {row.platform_money} {row.count_order} {row.avg_price_order}"
            top_values = f"{row.top_product_category} {row.top_craftsman_id}"
            return (
                f"{amounts} {row.median_time_order_completed} {statuses} {top_values}"
            )

        rows = self.mart.read(MART).collect()
        report = {(row.customer_id, row.report_period): format_row(row) for row in rows}
        assert len(rows) == len(report) == len({row.id for row in rows})
        return report

    def log(self):
        return sorted(
            LoadLog(get_log_store(self.spark, self.mart.location)).rows().collect()
        )


@pytest.fixture
def shop(spark, tmp_path):
    return MartFixture(spark, tmp_path)


def test_same_day_load_inserts_and_updates_customer_months(shop):
    assert shop.report() == FIRST_REPORT
    initial_ids = set(
        shop.mart.read(MART).select("id", "customer_id", "report_period").collect()
    )

    shop.load(NOON, FACTS, LATER_FACTS)
    assert shop.refresh() == RefreshCounts(new=1, updated=1, removed=0, untouched=1)
    assert shop.report() == SECOND_REPORT
    assert shop.log() == [(1, MORNING), (2, NOON)]
    assert initial_ids <= set(
        shop.mart.read(MART).select("id", "customer_id", "report_period").collect()
    )
    rewritten_df = shop.mart.snapshot().tables[MART].last_written(shop.spark)
    assert {row.customer_id for row in rewritten_df.collect()} == {1, 3}


@pytest.mark.parametrize(
    ("table", "row", "affected"),
    [
        (FACTS, fact(2, (102, 10, 1), "2024-01-20", "2024-01-30", "done"), {1}),
        (CUSTOMERS, person(1, "Ada", "2 Quay"), {1}),
        (CUSTOMERS, person(3, "Cy", "2 Quay"), set()),
        (CRAFTSMEN, person(11, "Jun", "2 Quay"), {2}),
        (PRODUCTS, product(102, "Tote", "weaving", "5.50"), {1, 2}),
    ],
    ids=["status", "customer", "customer without orders", "craftsman", "category"],
)
def test_change_in_any_table_refreshes_affected_customers(shop, table, row, affected):
    shop.load(NOON, table, [row])
    shop.refresh()
    assert {
        row.customer_id for row in shop.mart.read(REFRESHED_CUSTOMERS_TABLE).collect()
    } == affected
    assert verify_mart(*shop.arguments).isEmpty()
    assert shop.log()[-1].load_dttm == NOON


def test_refresh_without_new_data_writes_nothing(shop, tmp_path: Path):
    files_before = set(tmp_path.rglob("*"))
    assert shop.refresh() == RefreshCounts(new=0, updated=0, removed=0, untouched=2)
    assert set(tmp_path.rglob("*")) == files_before


def test_refreshed_mart_is_read_without_shuffle_or_sort(scaled_spark, tmp_path):
    shop = MartFixture(scaled_spark, tmp_path)
    initial_files = set(shop.mart.read(MART).inputFiles())
    for load_timestamp, facts in ((NOON, LATER_FACTS[:2]), (NEXT_DAY, LATER_FACTS[2:])):
        shop.load(load_timestamp, FACTS, facts)
        shop.refresh()
        assert not re.search("Exchange|Sort", get_physical_plan(shop.mart.read(MART)))
    assert shop.report() == SECOND_REPORT
    assert initial_files < set(shop.mart.read(MART).inputFiles())


def test_reader_sees_consistent_snapshots_during_out_of_order_loads(shop):
    def read_customer_ids():
        snapshot = shop.mart.snapshot()
        return [
            sorted(row.customer_id for row in snapshot.read(name).collect())
            for name in (MART, REJECTS)
        ]

    def poll_until(target_state, future):
        while observed[-1] != target_state and not future.done():
            observed.append(read_customer_ids())

    # The first load moves Ada to the rejects. The second commits late, with a timestamp behind the watermark.
    expected_states = [[[1, 2], []], [[2], [1]], [[2, 3], [1, 1]]]
    stop_event = Event()
    observed = [read_customer_ids()]
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(follow_warehouse, *shop.arguments, stop_event, 0.05)
        watchdog = Timer(300, stop_event.set)
        watchdog.start()
        shop.load(NEXT_DAY, CUSTOMERS, [person(1, "Ada", None)])
        poll_until(expected_states[1], future)
        shop.load(NOON, FACTS, LATER_FACTS)
        poll_until(expected_states[2], future)
        stop_event.set()
        watchdog.cancel()
    future.result()
    assert [state for state, _ in groupby(observed)] == expected_states and len(
        observed
    ) > len(expected_states)
    assert shop.log() == [(1, MORNING), (2, NEXT_DAY)]


def test_invalid_rows_are_rejected_and_restored_once_fixed(shop):
    shop.load(NOON, CUSTOMERS, [person(1, "Ada", None)])
    shop.refresh()
    assert list(shop.report()) == [(2, "2024-01")]
    assert shop.mart.read(REJECTS).select(
        "customer_id", "customer_money"
    ).collect() == [(1, Decimal("15.50"))]

    shop.load(NEXT_DAY, CUSTOMERS, [person(1, "Ada")])
    assert shop.refresh() == RefreshCounts(new=0, updated=1, removed=0, untouched=1)
    assert shop.report() == FIRST_REPORT
    assert shop.mart.read(REJECTS).isEmpty()


def test_refresh_interrupted_before_logging_is_safe_to_retry(shop):
    shop.load(NOON, FACTS, LATER_FACTS)
    run_until("mart", refresh_mart, *shop.arguments)
    assert (shop.report(), shop.log()) == (SECOND_REPORT, [(1, MORNING)])
    shop.refresh()
    assert (shop.report(), shop.log()) == (SECOND_REPORT, [(1, MORNING), (2, NOON)])


def test_load_with_older_timestamp_committed_during_refresh_is_not_skipped(shop):
    def commit_late_load(stage):
        if stage == "mart":
            shop.load(NOON, FACTS, LATER_FACTS[1:])

    shop.load(NEXT_DAY, FACTS, LATER_FACTS[:1])
    shop.refresh(on_stage=commit_late_load)
    assert (3, "2024-02") not in shop.report()
    shop.refresh()
    assert (shop.report(), shop.log()) == (SECOND_REPORT, [(1, MORNING), (2, NEXT_DAY)])
    assert shop.refresh().updated == 0


def test_rebuild_replaces_mart_and_load_log(shop):
    shop.load(NOON, FACTS, LATER_FACTS)
    assert build_mart(*shop.arguments) == RefreshCounts(
        new=3, updated=0, removed=0, untouched=0
    )
    assert (shop.report(), shop.log()) == (SECOND_REPORT, [(1, NOON)])


def test_duplicate_customer_month_is_not_published(shop):
    shop.load(NOON, CUSTOMERS, [person(1, "Ada"), person(1, "Ada", "2 Quay")])
    with pytest.raises(MartConstraintError):
        shop.refresh()
    assert (shop.report(), shop.log()) == (FIRST_REPORT, [(1, MORNING)])


def test_verify_mart_detects_changes_without_new_load_timestamp(shop):
    edited_facts = [
        WAREHOUSE[FACTS][0],
        fact(2, (102, 10, 1), "2024-01-20", None, "delivery"),
        LATER_FACTS[1],
    ]
    shop.warehouse.publish(
        FACTS.name, shop.spark.createDataFrame(edited_facts, FACTS.schema)
    )
    assert set(verify_mart(*shop.arguments).collect()) == {
        (1, "2024-01", "stale_value", "count_order_created", "1", "0"),
        (1, "2024-01", "stale_value", "count_order_delivery", "0", "1"),
        (2, "2024-01", "surplus_row", None, None, None),
        (3, "2024-02", "missing_row", None, None, None),
    }


def test_incremental_refresh_of_random_batches_matches_full_build(spark, tmp_path):
    rng = random.Random(5)
    tables = generate_edge_case_tables(seed=5)
    batches = [{table: [] for table in WAREHOUSE_TABLES} for _ in range(3)]
    for table in WAREHOUSE_TABLES:
        for row in tables[table]:
            rng.choices(batches, weights=(20, 1, 1))[0][table].append(row)

    shop = MartFixture(spark, tmp_path, batches[0])
    for batch_index, batch in enumerate(batches[1:]):
        for table, rows in batch.items():
            shop.load(datetime(2026, 1, 1) + timedelta(hours=batch_index), table, rows)
        assert shop.refresh().updated > 0
    assert verify_mart(*shop.arguments).isEmpty()
