"""The warehouse load: stage the source, merge the three dimensions, then merge the facts."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from guildmart.functions.columns import all_not_null
from guildmart.session import StageListener, run_concurrently, log_stage
from guildmart.sources.scratch import materialize, scratch_scope
from guildmart.sources.store import Draft
from guildmart.tables import DIMENSIONS, FACTS, WarehouseTable
from guildmart.warehouse.staging import (
    StagedSource,
    build_dimension_candidates,
    build_fact_candidates,
    build_key_maps,
    read_source,
    resolved_loaded_orders,
    stage_source,
    unloadable_orders,
)
from guildmart.warehouse.writer import MergeCounts, WarehouseWriter, open_warehouse

QUARANTINE = "unloadable_orders"


def load_source(
    spark: SparkSession,
    source: str,
    warehouse: str,
    stamp: datetime,
    on_stage: StageListener = log_stage,
) -> dict[str, MergeCounts]:
    """Load source orders into the warehouse and return the inserted and updated row counts per table.

    Dimensions are committed before facts so that foreign keys always resolve. Only new and changed
    rows get the load timestamp ``stamp``, which keeps the next mart refresh small and makes the load
    safe to rerun after an interruption. Orders deleted from the source remain in the warehouse.
    """
    store = open_warehouse(spark, warehouse)
    orders, customers = read_source(spark, source)
    with scratch_scope():
        counts = _load_dimensions(store.draft(), stage_source(orders, customers), stamp)
    on_stage("dimensions")
    with scratch_scope():
        counts[FACTS.name] = _load_facts(store.draft(), orders, customers, stamp)
    on_stage("facts")
    return counts


def merge_offers(
    writer: WarehouseWriter, table: WarehouseTable, offers: DataFrame
) -> MergeCounts:
    """Merge candidate rows into a table, resolving conflicts in favor of the latest order.

    An order records its craftsman, product and customer as of the order date. The fact's natural key
    omits the order id, so two orders with the same dimension keys and date also conflict.
    """
    return writer.merge(
        table, offers, recency=["source_order_id" if table is FACTS else "last_order"]
    )


def _load_dimensions(
    txn: Draft, staged: StagedSource, stamp: datetime
) -> dict[str, MergeCounts]:
    def materialize_candidates(table: WarehouseTable) -> DataFrame:
        return materialize(build_dimension_candidates(staged, table))

    spark = txn.store.spark
    writer, _, *candidates = run_concurrently(
        spark,
        partial(WarehouseWriter, txn, stamp),
        lambda: txn.replace(QUARANTINE, unloadable_orders(staged)),
        *(partial(materialize_candidates, table) for table in DIMENSIONS),
    )
    merge_tasks = (
        partial(merge_offers, writer, *pair)
        for pair in zip(DIMENSIONS, candidates, strict=True)
    )
    counts = run_concurrently(spark, *merge_tasks)
    txn.commit()
    return {
        table.name: table_counts
        for table, table_counts in zip(DIMENSIONS, counts, strict=True)
    }


def _load_facts(
    txn: Draft, orders: DataFrame, customers: DataFrame, stamp: datetime
) -> MergeCounts:
    writer = WarehouseWriter(txn, stamp)
    candidates = build_fact_candidates(
        resolved_loaded_orders(orders, customers, build_key_maps(writer.dimensions()))
    )
    # Orders with unresolved keys have already been quarantined.
    counts = merge_offers(
        writer, FACTS, materialize(candidates.where(all_not_null(FACTS.natural_key)))
    )
    txn.commit()
    return counts
