"""Warehouse jobs over a ``data`` location that holds the source and the warehouse tables.

Merge and repair jobs do not modify ``data``: they write to a zero-copy branch of the warehouse at
``output`` and return the results for inspection.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildmart.functions.columns import all_not_null, alias_columns, union_by_name
from guildmart.functions.dates import timestamp_ntz_literal
from guildmart.operators.joins import measure_table_sizes, lookup_join
from guildmart.operators.merge import label_merge_actions
from guildmart.operators.numbering import with_consecutive_ids
from guildmart.session import run_concurrently
from guildmart.sources.scratch import frees_scratch, materialize
from guildmart.sources.store import Store, open_output_store, read_table, read_tables
from guildmart.tables import (
    CRAFTSMEN,
    CUSTOMERS,
    DIMENSIONS,
    EXTRACT_TIME,
    FACTS,
    PRODUCTS,
    SOURCE_CUSTOMERS,
    SOURCE_ORDERS,
    WarehouseTable,
)
from guildmart.warehouse import audit, comparison
from guildmart.warehouse.load import load_source, merge_offers
from guildmart.warehouse.repair import repair_warehouse
from guildmart.warehouse.staging import (
    build_dimension_candidates,
    find_discarded_values,
    build_fact_candidates,
    key_columns,
    build_key_maps,
    read_source,
    resolved_orders,
    stage_source,
)
from guildmart.warehouse.star import Star, read_star_schema
from guildmart.warehouse.writer import WarehouseWriter, branch_warehouse, high_water


def stage_orders_wide(spark: SparkSession, data: str) -> DataFrame:
    """Join source orders to their customers without deduplicating; orphaned orders are dropped."""
    orders, customers = read_source(spark, data)
    columns = dict.fromkeys([*SOURCE_ORDERS.columns, *SOURCE_CUSTOMERS.columns])
    return lookup_join(orders, customers, "customer_id", "inner").select(*columns)


def stage_order_facts(
    spark: SparkSession, data: str, stamp: datetime = EXTRACT_TIME
) -> DataFrame:
    """Select the fact columns from source orders, keeping the source ids and adding the load timestamp."""
    orders = read_table(spark, data, SOURCE_ORDERS)
    return orders.select(
        *FACTS.natural_key,
        *FACTS.overwritten,
        timestamp_ntz_literal(stamp).alias("load_dttm"),
    )


def resolve_fact_keys(spark: SparkSession, data: str) -> DataFrame:
    """Look up each source order's warehouse ids by natural key and flag whether all were resolved."""
    id_columns = [f"dwh_{table.id_column}" for table in DIMENSIONS]
    resolved = _resolve_source_orders(spark, data, read_star_schema(spark, data))
    return resolved.select(
        "order_id",
        "order_created_date",
        *FACTS.overwritten,
        *id_columns,
        *alias_columns(resolved=all_not_null(id_columns)),
    )


@frees_scratch
def assign_dimension_ids(spark: SparkSession, data: str) -> DataFrame:
    """Preview the new natural keys that a load would insert and the ids it would assign to them."""
    snapshot = Store(spark, data).snapshot()
    source = stage_source(*read_source(spark, data))

    def find_new_keys(table: WarehouseTable) -> DataFrame:
        key = list(table.natural_key)
        existing_keys = snapshot.read_declared(table).select(*key).distinct()
        candidate_keys = (
            build_dimension_candidates(source, table).select(*key).dropna().distinct()
        )
        return materialize(candidate_keys.join(existing_keys, key, "anti"))

    last_ids, *new_keys = run_concurrently(
        spark,
        partial(high_water, snapshot),
        *(partial(find_new_keys, table) for table in DIMENSIONS),
    )
    return union_by_name(
        with_consecutive_ids(
            keys, table.natural_key, "new_id", last_ids[table.id_column]
        ).select(
            *key_columns(table),
            *alias_columns(last_used_id=f"bigint({last_ids[table.id_column]})"),
            "new_id",
        )
        for table, keys in zip(DIMENSIONS, new_keys, strict=True)
    )


@frees_scratch
def upsert_craftsmen(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    stamp: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Upsert source craftsmen by name and email, overwriting address and birthday."""
    return _upsert_dimension(
        branch_warehouse(spark, data, output), CRAFTSMEN, data, stamp
    )


@frees_scratch
def upsert_products(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    stamp: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Upsert source products by name, description and price, overwriting the category."""
    return _upsert_dimension(
        branch_warehouse(spark, data, output), PRODUCTS, data, stamp
    )


@frees_scratch
def upsert_customers(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    stamp: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Upsert source customers who have orders by name and email, overwriting address and birthday."""
    return _upsert_dimension(
        branch_warehouse(spark, data, output), CUSTOMERS, data, stamp
    )


@frees_scratch
def upsert_order_facts(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    stamp: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Upsert source orders into the fact table, skipping those whose dimension rows are not loaded yet."""
    store = branch_warehouse(spark, data, output)
    return _upsert(
        store,
        FACTS,
        build_fact_candidates(
            _resolve_source_orders(spark, data, Star.of(store.snapshot()))
        ),
        stamp,
    )


@frees_scratch
def merge_conflict_losers(spark: SparkSession, data: str) -> DataFrame:
    """Preview the addresses, birthdays and categories that a load would discard, with the retained values."""
    source = stage_source(*read_source(spark, data))

    def find_conflicts(table: WarehouseTable) -> DataFrame:
        return find_discarded_values(
            materialize(build_dimension_candidates(source, table)), table
        )

    return union_by_name(
        run_concurrently(
            spark, *(partial(find_conflicts, table) for table in DIMENSIONS)
        )
    )


def warehouse_load(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    stamp: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Run the load end to end and return every fact joined to its dimension attributes.

    ``prior_order_id`` is the id a fact had before the load, or null for a new fact.
    """
    store = branch_warehouse(spark, data, output)
    max_prior_id = read_table(spark, data, FACTS).select(F.max("order_id")).scalar()
    load_source(spark, data, store.location, stamp)

    star = Star.of(store.snapshot())
    joined = star.facts
    dimensions = {
        table: star.rows(table).drop("load_dttm") for table in reversed(DIMENSIONS)
    }
    measure_table_sizes(*dimensions.values())
    for table, dimension in dimensions.items():
        joined = lookup_join(joined, dimension, table.id_column, keys_from=star.facts)
    return joined.select(
        F.when(F.col("order_id") <= max_prior_id, F.col("order_id")).alias(
            "prior_order_id"
        ),
        "order_created_date",
        *FACTS.overwritten,
        "load_dttm",
        *(
            column
            for table in (CRAFTSMEN, PRODUCTS, CUSTOMERS)
            for column in table.natural_key + table.overwritten
        ),
    )


def repair_duplicate_dimensions(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    stamp: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Deduplicate dimension rows by natural key and return the facts whose foreign keys were remapped."""
    return repair_warehouse(
        spark, branch_warehouse(spark, data, output).location, stamp
    )


@frees_scratch
def warehouse_integrity_audit(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Find rows with orphaned, null or duplicate keys, which the mart would drop or a merge would match twice."""
    return open_output_store(spark, output).publish(
        "integrity_findings", audit.integrity_findings(read_star_schema(spark, data))
    )


@frees_scratch
def source_id_crosswalk(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Map source ids to warehouse ids by natural key, exposing missing, one-to-many and many-to-one mappings."""
    orders, customers, *dimensions = read_tables(
        spark, data, SOURCE_ORDERS, SOURCE_CUSTOMERS, *DIMENSIONS
    )
    mappings = union_by_name(
        comparison.build_id_mappings(
            customers if table is CUSTOMERS else orders, dimension, table
        )
        for table, dimension in zip(DIMENSIONS, dimensions, strict=True)
    )
    return open_output_store(spark, output).publish(
        "id_crosswalk", comparison.with_mapping_counts(materialize(mappings))
    )


@frees_scratch
def source_order_lineage(spark: SparkSession, data: str) -> DataFrame:
    """Trace each source order to its fact, which stores no source id, and report whether the two match."""
    star = read_star_schema(spark, data)
    return comparison.trace_order_lineage(
        materialize(build_fact_candidates(_resolve_source_orders(spark, data, star))),
        star.facts,
    )


def source_warehouse_reconciliation(spark: SparkSession, data: str) -> DataFrame:
    """Reconcile source and warehouse by month, reporting orders that match, differ or exist on one side only."""
    return comparison.reconcile_orders(
        *read_source(spark, data), read_star_schema(spark, data)
    )


def _resolve_source_orders(spark: SparkSession, source: str, star: Star) -> DataFrame:
    return resolved_orders(
        *read_source(spark, source), build_key_maps(star.dimensions())
    )


def _upsert_dimension(
    store: Store, table: WarehouseTable, source: str, stamp: datetime
) -> DataFrame:
    return _upsert(
        store,
        table,
        build_dimension_candidates(
            stage_source(*read_source(store.spark, source)), table
        ),
        stamp,
    )


def _upsert(
    store: Store, table: WarehouseTable, candidates: DataFrame, stamp: datetime
) -> DataFrame:
    txn = store.draft()
    writer, candidates = run_concurrently(
        store.spark,
        partial(WarehouseWriter, txn, stamp),
        partial(materialize, candidates),
    )
    max_prior_id = high_water(txn)[table.id_column]
    merge_offers(writer, table, candidates)
    txn.commit()
    return label_merge_actions(
        table, txn.read(table.name), candidates, writer.written[table], max_prior_id
    )
