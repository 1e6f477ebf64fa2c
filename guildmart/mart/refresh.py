"""Full builds and incremental refreshes of the customer mart.

The mart is committed before its watermark is logged. A run that fails in between leaves a
correct mart and a stale watermark, so the next run safely repeats the same work.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from datetime import datetime
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from guildmart.functions.columns import union_by_name
from guildmart.mart.delta import (
    find_changed_customers,
    count_new_rows,
    is_after_watermark,
)
from guildmart.mart.load_log import LoadLog
from guildmart.mart.report import customer_report
from guildmart.mart.storage import (
    MART,
    RefreshCounts,
    count_customers,
    update_report,
    write_report,
)
from guildmart.session import StageListener, run_concurrently, log_stage
from guildmart.sources.scratch import materialize, scratch_scope
from guildmart.sources.store import Draft, Snapshot, Store
from guildmart.tables import LOAD_LOG
from guildmart.warehouse.repair import REMOVED_IDS
from guildmart.warehouse.star import Star, read_star_schema
from guildmart.warehouse.writer import REMOVED_FACTS

logger = logging.getLogger(__name__)


def build_mart(
    spark: SparkSession,
    warehouse: str,
    mart: str,
    log: str | None = None,
    on_stage: StageListener = log_stage,
) -> RefreshCounts:
    """Create the customer mart and its load log from the whole warehouse, overwriting any existing ones."""
    snapshot = Store(spark, warehouse).snapshot()
    txn = Store(spark, mart).draft()
    star = Star.of(snapshot)
    load_log = LoadLog(get_log_store(spark, mart, log))
    load_log.clear()
    with scratch_scope():
        counts, latest_timestamp = run_concurrently(
            spark,
            lambda: write_report(txn, customer_report(star)),
            lambda: count_new_rows(star, load_log.mark).first().newest_stamp,
        )
    txn.commit()
    on_stage("mart")
    load_log.advance(latest_timestamp, snapshot)
    on_stage("log")
    return counts


def refresh_mart(
    spark: SparkSession,
    warehouse: str,
    mart: str,
    log: str | None = None,
    on_stage: StageListener = log_stage,
) -> RefreshCounts:
    """Recompute the customers whose facts or dimension rows changed since the logged watermark.

    The refresh reads a single warehouse snapshot, so loads can run concurrently; their commits are
    picked up by the next refresh. If nothing changed, nothing is written. A missing mart triggers a full build.
    """
    snapshot = Store(spark, warehouse).snapshot()
    txn = Store(spark, mart).draft()
    if MART not in txn:
        return build_mart(spark, warehouse, mart, log, on_stage)
    star = Star.of(snapshot)
    load_log = LoadLog(get_log_store(spark, mart, log))
    watermark = load_log.covered_until(snapshot)
    new_row_counts = count_new_rows(star, watermark).first()
    if new_row_counts.newest_stamp is None and load_log.oldest_unseen(snapshot) is None:
        return RefreshCounts(
            new=0, updated=0, removed=0, untouched=count_customers(txn)
        )

    with scratch_scope():
        affected_ids = union_by_name(
            [
                find_changed_customers(star, watermark, new_row_counts),
                *_find_customers_affected_by_deletes(snapshot, watermark),
            ]
        )
        counts = recompute_customers(txn, star, materialize(affected_ids.distinct()))
    txn.commit()
    on_stage("mart")
    load_log.advance(new_row_counts.newest_stamp, snapshot)
    on_stage("log")
    logger.info("refreshed the mart up to %s: %s", load_log.mark, counts)
    return counts


def follow_warehouse(
    spark: SparkSession, warehouse: str, mart: str, stop: Event, poll_seconds: float = 1
) -> None:
    """Poll the warehouse and refresh the mart when its version changes; once ``stop`` is set, catch up and return.

    Loads can run concurrently and commit out of timestamp order. Every mart version is a complete
    report of a single warehouse version.
    """
    store = Store(spark, warehouse)
    processed_version = None
    is_final_poll = False
    while not is_final_poll:
        is_final_poll = processed_version is not None and stop.wait(poll_seconds)
        version = store.snapshot().version
        if version != processed_version:
            refresh_mart(spark, warehouse, mart)
        processed_version = version


def restore_mart(
    spark: SparkSession, warehouse: str, logged: str, mart: str, log: str | None = None
) -> None:
    """Build the missing mart for an existing load log, using the facts loaded up to its watermark.

    The log at ``logged`` is imported without modifying the source. An existing mart is left unchanged.
    """
    log_store = get_log_store(spark, mart, log)
    txn = Store(spark, mart).draft()
    log_store.adopt(logged, [LOAD_LOG])
    if MART not in txn:
        star = read_star_schema(spark, warehouse)
        processed_facts = star.facts.where(~is_after_watermark(LoadLog(log_store).mark))
        with scratch_scope():
            write_report(txn, customer_report(star.with_facts(processed_facts)))
        txn.commit()


def recompute_customers(
    txn: Draft, star: Star, customer_ids: DataFrame
) -> RefreshCounts:
    """Rebuild the given customers' report rows from their full history. The ids must be distinct and materialized."""
    pruned_star = star.with_facts(star.facts.drop("order_id", "load_dttm"))
    return update_report(
        txn, customer_report(pruned_star.of_customers(customer_ids)), customer_ids
    )


def get_log_store(spark: SparkSession, mart: str, log: str | None = None) -> Store:
    """Return the load log store at ``log``, defaulting to a subdirectory of the mart's location."""
    return Store(spark, log or f"{mart}/load_log")


def _find_customers_affected_by_deletes(
    warehouse: Snapshot, watermark: datetime
) -> Iterator[DataFrame]:
    """Yield the ids of customers merged into others by a repair, and of customers with a deleted fact."""
    if REMOVED_IDS in warehouse:
        merged_customers = (
            warehouse.read(REMOVED_IDS)
            .where(is_after_watermark(watermark))
            .where("dimension = 'customer'")
        )
        yield merged_customers.selectExpr("removed_id AS customer_id")
    if REMOVED_FACTS in warehouse:
        yield warehouse.read(REMOVED_FACTS).where(is_after_watermark(watermark)).select(
            "customer_id"
        )
