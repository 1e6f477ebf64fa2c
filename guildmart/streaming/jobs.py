"""Streaming jobs. Each stores its tables and checkpoint at ``output`` and resumes from there.

If ``landing`` is set, a job consumes the files that have arrived under it since the last run.
Otherwise it replays the feed tables recorded at ``data``, which also holds the static tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from guildmart.sources.scratch import frees_scratch
from guildmart.sources.store import Store, open_output_store, read_table
from guildmart.streaming.counters import (
    CustomerMonths,
    DailyStatusCounts,
    FeedChecks,
    PopularCraftsmen,
)
from guildmart.streaming.integration import FeedsToMart
from guildmart.streaming.merges import CustomerUpsert, FactUpsert, MartFromFacts
from guildmart.streaming.orders import (
    OrderChanges,
    OrderLines,
    OrdersWithCustomer,
    OverdueOrders,
)
from guildmart.streaming.sessions import CustomerSessions
from guildmart.tables import SOURCE_CUSTOMERS
from guildmart.warehouse.star import read_star_schema
from guildmart.warehouse.writer import branch_warehouse


def stream_feed_dedup(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Deduplicate the order feed into a table with one row per change."""
    return OrderChanges(open_output_store(spark, output)).run(data, landing)


def stream_order_state(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Maintain a table with the current state of every order line."""
    return OrderLines(open_output_store(spark, output)).run(data, landing)


def stream_overdue_orders(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    landing: str | None = None,
    days: int = 21,
) -> DataFrame:
    """Maintain alerts for order lines that are neither done nor cancelled within ``days`` of creation."""
    return OverdueOrders(open_output_store(spark, output), days).run(data, landing)


@frees_scratch
def stream_orders_with_customer(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Join the order and customer feeds, enriching each order change with point-in-time customer attributes."""
    customers_df = read_table(spark, data, SOURCE_CUSTOMERS)
    return OrdersWithCustomer(open_output_store(spark, output), customers_df).run(
        data, landing
    )


@frees_scratch
def stream_source_checks(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Validate the incoming order feed, counting violations per day and quarantining unloadable rows."""
    return FeedChecks(
        open_output_store(spark, output), read_table(spark, data, SOURCE_CUSTOMERS)
    ).run(data, landing)


def stream_customer_month_report(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Maintain amounts and status counts per customer and month, adjusting them as order lines change status."""
    return CustomerMonths(open_output_store(spark, output)).run(data, landing)


def stream_daily_status_counts(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Count the order lines that reach each status per day, reporting late arrivals separately."""
    return DailyStatusCounts(open_output_store(spark, output)).run(data, landing)


def stream_popular_craftsmen(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    landing: str | None = None,
    days: int = 7,
    top_n: int = 10,
) -> DataFrame:
    """Maintain a rolling top-N ranking of craftsmen by number of new order lines."""
    return PopularCraftsmen(open_output_store(spark, output), days, top_n).run(
        data, landing
    )


def stream_customer_sessions(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    landing: str | None = None,
    pause_minutes: int = 30,
) -> DataFrame:
    """Sessionize each customer's new order lines using an inactivity gap of ``pause_minutes``."""
    return CustomerSessions(open_output_store(spark, output), pause_minutes).run(
        data, landing
    )


def stream_customer_upsert(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Upsert incoming sign-ups and updates into the customer dimension and return each row's merge action."""
    return CustomerUpsert(branch_warehouse(spark, data, output)).run(data, landing)


def stream_fact_upsert(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Upsert incoming order changes into the fact table, quarantining those with unresolved dimension keys."""
    customers_df = read_table(spark, data, SOURCE_CUSTOMERS)
    return FactUpsert(branch_warehouse(spark, data, output), customers_df).run(
        data, landing
    )


def stream_mart_refresh(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Refresh the customer mart incrementally as facts arrive, recomputing only the customers in each batch."""
    return MartFromFacts(
        open_output_store(spark, output), read_star_schema(spark, data)
    ).run(data, landing)


@frees_scratch
def stream_source_to_mart(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    landing: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Run the end-to-end streaming pipeline, from both feeds through the warehouse, and return the mart."""
    root = open_output_store(spark, output).location
    warehouse = branch_warehouse(spark, data, f"{root}/warehouse")
    mart = Store(spark, f"{root}/mart")
    consumer = FeedsToMart(warehouse, mart, read_table(spark, data, SOURCE_CUSTOMERS))
    consumer.restore_mart(logged=data)
    return consumer.run(data, landing, deliveries)
