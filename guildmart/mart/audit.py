"""Mart audits: summarise the last refresh and reconcile the stored mart against the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildmart.functions.columns import (
    explode_matching_labels,
    first_matching_label,
    alias_columns,
)
from guildmart.functions.money import total_money
from guildmart.mart.report import GRAIN, REPORT_COLUMNS, customer_report
from guildmart.mart.storage import read_stored_report
from guildmart.sources.store import Store
from guildmart.warehouse.star import read_star_schema

_VALUE_COLUMNS = [column for column in REPORT_COLUMNS if column not in GRAIN]


def verify_mart(spark: SparkSession, warehouse: str, mart: str) -> DataFrame:
    """Return the customer months where a stored mart differs from a full rebuild; empty if they match.

    An incremental refresh relies on ``load_dttm``. This detects changes made without updating that timestamp.
    """
    stored = read_stored_report(Store(spark, mart).snapshot())
    return diff_reports(stored, customer_report(read_star_schema(spark, warehouse)))


def diff_reports(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return one row per ``missing_row`` or ``surplus_row`` in ``stored``, and one per column with a ``stale_value``."""
    old, new = (
        df.select(*GRAIN, F.struct(*_VALUE_COLUMNS).alias(side))
        for side, df in (("stored", stored), ("rebuilt", rebuilt))
    )
    finding = first_matching_label(
        {
            "missing_row": "stored IS NULL",
            "surplus_row": "rebuilt IS NULL",
            "stale_value": "true",
        }
    )
    mismatches = (
        old.join(new, list(GRAIN), "full")
        .where("NOT stored <=> rebuilt")
        .withColumn("finding", finding)
    )
    stale_conditions = {
        column: f"finding = 'stale_value' AND NOT stored.{column} <=> rebuilt.{column}"
        for column in _VALUE_COLUMNS
    }

    def build_value_sql(side: str) -> str:
        cases = " ".join(
            f"WHEN '{column}' THEN string({side}.{column})" for column in _VALUE_COLUMNS
        )
        return f"CASE column_name {cases} END"

    return mismatches.withColumn(
        "column_name", explode_matching_labels(stale_conditions, keep_unlabelled=True)
    ).select(
        *GRAIN,
        "finding",
        "column_name",
        *alias_columns(
            stored_value=build_value_sql("stored"),
            rebuilt_value=build_value_sql("rebuilt"),
        ),
    )


def summarise_refresh(report: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Aggregate the stored report's customers, rows, orders and money by refresh outcome (``kind``)."""
    customer_totals = report.groupBy("customer_id").agg(
        *alias_columns(
            accepted="count(id)",
            rows="count(*)",
            orders="sum(count_order)",
            money="sum(customer_money)",
        )
    )
    aggregations = alias_columns(
        customers="count(*)",
        mart_rows="coalesce(sum(accepted), 0)",
        rejected_rows="coalesce(sum(rows - accepted), 0)",
        orders="coalesce(sum(orders), 0)",
        money=total_money("money"),
    )
    return (
        customer_totals.join(refreshed, "customer_id", "full")
        .fillna({"kind": "untouched"})
        .groupBy("kind")
        .agg(*aggregations)
    )
