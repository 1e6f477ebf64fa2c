"""Mart jobs that read the warehouse tables and load log from a ``data`` location.

Jobs never modify ``data``; any mart or log they build is written to ``output``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildmart.functions.columns import alias_columns
from guildmart.functions.dates import timestamp_ntz_literal
from guildmart.mart import delta, report
from guildmart.mart.audit import summarise_refresh, verify_mart
from guildmart.mart.load_log import LoadLog, read_watermark
from guildmart.mart.refresh import build_mart, refresh_mart, restore_mart
from guildmart.mart.repair import repair_mart
from guildmart.mart.storage import (
    read_mart_rows,
    refreshed_customers,
    read_stored_report,
)
from guildmart.sources.scratch import frees_scratch
from guildmart.sources.store import (
    Snapshot,
    Store,
    open_output_store,
    read_table,
    read_tables,
)
from guildmart.tables import FACTS, LOAD_LOG, PRODUCTS
from guildmart.warehouse.star import Star, read_star_schema, get_sales_facts


def mart_full_build(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Build the customer mart from the whole warehouse: spend, orders and favourites per customer and month."""
    mart = open_output_store(spark, output)
    build_mart(spark, data, mart.location)
    return read_mart_rows(mart.snapshot())


def mart_incremental_refresh(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Refresh the mart from the logged watermark, recomputing only the changed customers.

    Returns the whole mart, with ``refreshed`` set on the rows that this run recomputed.
    """
    mart, refreshed = _refresh_from_watermark(open_output_store(spark, output), data)
    flagged = read_mart_rows(mart).join(refreshed, "customer_id", "left")
    return flagged.withColumn("refreshed", F.isnotnull("kind")).drop("kind")


def mart_refresh_summary(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Refresh the mart from the logged watermark and report its new, updated and untouched customers."""
    mart, refreshed = _refresh_from_watermark(open_output_store(spark, output), data)
    return summarise_refresh(read_stored_report(mart), refreshed)


@frees_scratch
def mart_drift_audit(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Compare a full rebuild with the mart at ``output`` or, if absent, the mart as of the logged watermark."""
    mart = open_output_store(spark, output).location
    restore_mart(spark, warehouse=data, logged=data, mart=mart)
    return verify_mart(spark, data, mart)


def mart_drift_repair(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Import and repair a drifted mart, preserving its row ids, and report the action taken on each row."""
    return repair_mart(
        spark,
        warehouse=data,
        stored=data,
        mart=open_output_store(spark, output).location,
    )


def mart_order_details(spark: SparkSession, data: str) -> DataFrame:
    """List the orders behind the mart's metrics, each with its customer, price, duration and month."""
    star = read_star_schema(spark, data)
    return report.build_order_details(get_sales_facts(star), star)


@frees_scratch
def craftsman_report_mart(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Build the craftsman mart: sales, completion time and statuses per craftsman and month."""
    return open_output_store(spark, output).publish(
        "craftsman_report", report.craftsman_report(read_star_schema(spark, data))
    )


@frees_scratch
def mart_rejects(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """List the customer months rejected from the mart, and the required columns they are missing."""
    missing_values = report.find_missing_values(
        report.customer_report(read_star_schema(spark, data))
    )
    return open_output_store(spark, output).publish(
        "missing_report_values", missing_values
    )


def advance_load_mark(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Append the warehouse's latest load timestamp to a copy of the load log if it is after the watermark."""
    store = open_output_store(spark, output)
    warehouse = Store(spark, data).snapshot()
    store.adopt(data, [LOAD_LOG])
    load_log = LoadLog(store)
    old_watermark = load_log.mark
    counts = delta.count_new_rows(Star.of(warehouse), old_watermark)
    latest_timestamp = counts.first().newest_stamp
    if latest_timestamp is not None:
        load_log.advance(latest_timestamp, warehouse)
    return counts.drop("newest_stamp").select(
        *alias_columns(
            old_mark=timestamp_ntz_literal(old_watermark),
            new_mark=timestamp_ntz_literal(load_log.mark),
            advanced=F.lit(load_log.mark > old_watermark),
        ),
        "*",
        *alias_columns(log_rows=load_log.rows().select(F.count("*")).scalar()),
    )


@frees_scratch
def star_delta(spark: SparkSession, data: str) -> DataFrame:
    """Extract every sales fact that changed since the watermark, or whose craftsman, customer or product did."""
    star, watermark = _read_star_and_watermark(spark, data)
    return report.build_order_details(
        delta.changed_facts(star, watermark), star, *delta.CHANGE_FLAGS
    )


def affected_customers(spark: SparkSession, data: str) -> DataFrame:
    """Plan a refresh: list the customers to recompute, whether each is new, and the size of their history."""
    return delta.build_refresh_plan(*_read_star_and_watermark(spark, data))


@frees_scratch
def dimension_change_impact(spark: SparkSession, data: str) -> DataFrame:
    """Count the facts, customers and report rows that a refresh must recompute for each changed dimension row."""
    return delta.compute_change_impact(*_read_star_and_watermark(spark, data))


@frees_scratch
def refresh_change_set(spark: SparkSession, data: str) -> DataFrame:
    """List the report rows inserted or updated by facts loaded after the watermark, with old and new values."""
    return report.compute_report_changes(*_read_star_and_watermark(spark, data))


def refresh_history(spark: SparkSession, data: str) -> DataFrame:
    """Group facts by the logged refresh that processed their last change, including the pending backlog."""
    return delta.count_facts_by_refresh(
        read_star_schema(spark, data), read_table(spark, data, LOAD_LOG)
    )


def late_facts_by_period(spark: SparkSession, data: str) -> DataFrame:
    """Summarise late-arriving facts by report month and the number of months until their last load."""
    return delta.compute_load_lag(*read_tables(spark, data, FACTS, PRODUCTS))


def _refresh_from_watermark(mart: Store, data: str) -> tuple[Snapshot, DataFrame]:
    """Refresh the mart and return its new snapshot and the recomputed customers."""
    restore_mart(mart.spark, warehouse=data, logged=data, mart=mart.location)
    before = mart.snapshot()
    refresh_mart(mart.spark, data, mart.location)
    after = mart.snapshot()
    return after, refreshed_customers(before, after)


def _read_star_and_watermark(spark: SparkSession, data: str) -> tuple[Star, datetime]:
    return read_star_schema(spark, data), read_watermark(
        read_table(spark, data, LOAD_LOG)
    )
