"""Spark SQL views over the warehouse, the mart and its load log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from guildmart.mart.refresh import get_log_store
from guildmart.sources.store import Store
from guildmart.sources.views import create_views
from guildmart.tables import CUSTOMER_MART, LOAD_LOG, WAREHOUSE_TABLES

MART_VIEW = "customer_report_datamart"
LOG_VIEW = "load_dates_customer_report_datamart"


def register_tables(
    spark: SparkSession, warehouse: str, mart: str, log: str | None = None
) -> None:
    """Register the four warehouse tables, the mart and its load log as views in this session.

    The views reflect every load and refresh in this session. Call this again to see writes from other sessions.
    """
    snapshot = Store(spark, warehouse).snapshot()
    if not all(map(snapshot.holds, WAREHOUSE_TABLES)):
        raise LookupError(f"{warehouse} holds no warehouse")
    create_views(snapshot, {table.name: table for table in WAREHOUSE_TABLES})
    create_views(Store(spark, mart).snapshot(), {MART_VIEW: CUSTOMER_MART})
    create_views(get_log_store(spark, mart, log).snapshot(), {LOG_VIEW: LOAD_LOG})


def run_sql(
    spark: SparkSession, warehouse: str, mart: str, query: str, log: str | None = None
) -> DataFrame:
    """Run a SQL query against f_order, the d_ tables, customer_report_datamart and its load_dates_ log."""
    register_tables(spark, warehouse, mart, log)
    return spark.sql(query)
