"""End-to-end jobs and failure recovery scenarios. Each reads ``data`` and writes to a branch of it at ``output``."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildmart.functions.columns import alias_columns, union_by_name
from guildmart.functions.dates import timestamp_ntz_literal
from guildmart.mart.load_log import LoadLog
from guildmart.mart.refresh import (
    build_mart,
    follow_warehouse,
    get_log_store,
    refresh_mart,
    restore_mart,
)
from guildmart.mart.storage import (
    read_mart_rows,
    refreshed_customers,
    read_stored_report,
)
from guildmart.plans.drills import run_until
from guildmart.plans.integration import integrate
from guildmart.plans.sql_names import LOG_VIEW, MART_VIEW, register_tables
from guildmart.session import run_concurrently
from guildmart.sources.store import Snapshot, Store, open_output_store, read_table
from guildmart.tables import (
    CUSTOMERS,
    DIMENSIONS,
    EXTRACT_TIME,
    FACTS,
    WAREHOUSE_TABLES,
)
from guildmart.warehouse.load import load_source
from guildmart.warehouse.writer import branch_warehouse, next_load_timestamp


def source_to_mart(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    load_timestamp: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Run the full pipeline and return order counts and amounts for each stored customer and month.

    Rejected months are included. ``prior_customer_id`` is null for customers inserted by this load.
    """
    root = open_output_store(spark, output).location
    warehouse = branch_warehouse(spark, data, f"{root}/warehouse")
    mart = Store(spark, f"{root}/mart")
    max_prior_id = (
        read_table(spark, data, CUSTOMERS).select(F.max("customer_id")).scalar()
    )
    integrate(spark, data, warehouse.location, mart.location, load_timestamp)
    return read_stored_report(mart.snapshot()).select(
        F.when(F.col("customer_id") <= max_prior_id, F.col("customer_id")).alias(
            "prior_customer_id"
        ),
        *CUSTOMERS.natural_key,
        "report_period",
        "count_order",
        "count_order_done",
        "customer_money",
        "platform_money",
    )


def warehouse_load_restart(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    load_timestamp: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Interrupt a load between dimensions and facts, resume it, rerun it, and return row counts per table.

    ``rows_changed_last_run`` counts the rows written by the rerun, timestamped a day later. It must be 0 (idempotency).
    """
    store = branch_warehouse(spark, data, output)
    before = store.snapshot()
    run_until("dimensions", load_source, spark, data, store.location, load_timestamp)
    load_source(spark, data, store.location, load_timestamp)
    rerun_counts = load_source(
        spark, data, store.location, load_timestamp + timedelta(days=1)
    )
    after = store.snapshot()

    def count_rows(name: str) -> DataFrame:
        combined_df = (
            before.read(name)
            .selectExpr("true AS is_given")
            .union(after.read(name).selectExpr("false"))
        )
        return combined_df.selectExpr(
            f"'{name}' AS table_name",
            "count_if(is_given) AS rows_before",
            "count_if(NOT is_given) - count_if(is_given) AS rows_inserted",
            "count_if(NOT is_given) AS rows_after",
            f"bigint({sum(rerun_counts[name])}) AS rows_changed_last_run",
        )

    return union_by_name(count_rows(table.name) for table in WAREHOUSE_TABLES)


def mart_refresh_restart(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Interrupt a refresh before it logs its watermark, refresh twice more, and summarize the state after each run.

    The second run reprocesses the customers from the first, and the third is a no-op.
    """
    mart = open_output_store(spark, output)
    restore_mart(spark, warehouse=data, logged=data, mart=mart.location)
    states = [(mart.snapshot(), LoadLog(get_log_store(spark, mart.location)))]
    for last_stage in ("mart", "log", "log"):
        run_until(last_stage, refresh_mart, spark, data, mart.location)
        states.append((mart.snapshot(), LoadLog(get_log_store(spark, mart.location))))
    return union_by_name(
        _describe_run(run_no, *states[run_no - 1], *states[run_no])
        for run_no in range(1, len(states))
    )


def mart_refresh_during_load(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    load_timestamp: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Refresh the mart continuously during a source load, and return the mart once it has caught up.

    The load commits dimensions and then facts with the same load timestamp. If a refresh logs that
    timestamp between the two, the facts become a late commit, which the next refresh still picks up.
    """
    root = open_output_store(spark, output).location
    load_finished = Event()
    warehouse = branch_warehouse(spark, data, f"{root}/warehouse").location
    mart = f"{root}/mart"
    restore_mart(spark, warehouse, logged=data, mart=mart)

    def run_load() -> None:
        try:
            load_source(spark, data, warehouse, load_timestamp)
        finally:
            load_finished.set()

    run_concurrently(
        spark,
        run_load,
        partial(follow_warehouse, spark, warehouse, mart, load_finished),
    )
    return read_mart_rows(Store(spark, mart).snapshot())


def warehouse_sql_tables(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Build the mart, load the source and refresh, returning metrics from the SQL views after each stage."""
    root = open_output_store(spark, output).location
    warehouse = branch_warehouse(spark, data, f"{root}/warehouse")
    mart = f"{root}/mart"
    load_timestamp = next_load_timestamp(warehouse.snapshot(), EXTRACT_TIME)
    register_tables(spark, warehouse.location, mart)

    build_mart(spark, warehouse.location, mart)
    after_build_df = _query_view_metrics(spark, "built", load_timestamp)
    load_source(spark, data, warehouse.location, load_timestamp)
    after_load_df = _query_view_metrics(spark, "loaded", load_timestamp)
    refresh_mart(spark, warehouse.location, mart)
    return union_by_name(
        [
            after_build_df,
            after_load_df,
            _query_view_metrics(spark, "refreshed", load_timestamp),
        ]
    )


def _query_view_metrics(
    spark: SparkSession, stage: str, load_timestamp: datetime
) -> DataFrame:
    """Return metrics for each view, pinned to the current table versions even if the query executes later."""
    stamped_count_sql = f"count_if(load_dttm = TIMESTAMP_NTZ '{load_timestamp}')"
    metrics_by_view = {
        **dict.fromkeys(
            [*(table.name for table in DIMENSIONS), LOG_VIEW],
            (stamped_count_sql, "NULL", "NULL"),
        ),
        FACTS.name: (stamped_count_sql, "count_if(order_status = 'done')", "NULL"),
        MART_VIEW: (
            "NULL",
            "coalesce(sum(count_order_done), 0)",
            "coalesce(sum(customer_money), 0)",
        ),
    }
    queries = (
        f"""SELECT '{stage}' AS stage, '{name}' AS table_name, count(*) AS row_count, bigint({rows_sql}) AS stamped_rows,
                   bigint({done_sql}) AS done_orders, CAST({amount_sql} AS decimal(20,2)) AS money FROM {name}"""
        for name, (rows_sql, done_sql, amount_sql) in metrics_by_view.items()
    )
    return spark.sql(" UNION ALL ".join(queries))


def _describe_run(
    run_no: int,
    mart_before: Snapshot,
    log_before: LoadLog,
    mart: Snapshot,
    log: LoadLog,
) -> DataFrame:
    metric_inputs = [
        log.rows().select("id"),
        refreshed_customers(mart_before, mart).select("kind"),
        read_stored_report(mart).select("count_order"),
    ]
    return union_by_name(metric_inputs).agg(
        *alias_columns(
            run_no=F.lit(run_no),
            mark_before=timestamp_ntz_literal(log_before.mark),
            mark_after=timestamp_ntz_literal(log.mark),
            log_rows="count(id)",
            customers_refreshed="count(kind)",
            report_rows="count(count_order)",
            report_orders="coalesce(sum(count_order), 0)",
        )
    )
