"""Deduplicate dimension rows and remap the facts that reference them."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildmart.functions.columns import alias_columns, union_by_name
from guildmart.functions.dates import timestamp_ntz_literal
from guildmart.operators.joins import lookup_join
from guildmart.session import run_concurrently
from guildmart.sources.scratch import scratch_scope
from guildmart.tables import DIMENSIONS, FACTS, WarehouseTable
from guildmart.warehouse.audit import find_duplicate_key_rows
from guildmart.warehouse.star import Star
from guildmart.warehouse.writer import WarehouseWriter, open_warehouse

REMOVED_IDS = "removed_ids"
REMAPPED_FACTS = "moved_facts"


def repair_warehouse(spark: SparkSession, warehouse: str, stamp: datetime) -> DataFrame:
    """Deduplicate dimensions, keeping the smallest id per natural key, and return the remapped facts.

    Facts, dimensions and the ``removed_ids`` mapping are committed atomically, so readers never see facts
    orphaned by the repair. Remapped facts get ``stamp`` so that the next mart refresh picks them up.
    """
    txn = open_warehouse(spark, warehouse).draft()
    star = Star.of(txn)
    with scratch_scope():
        writer, removed_ids = run_concurrently(
            spark,
            lambda: WarehouseWriter(txn, stamp),
            lambda: txn.append(
                REMOVED_IDS,
                find_duplicate_dimension_rows(star).withColumn(
                    "load_dttm", timestamp_ntz_literal(stamp)
                ),
            ),
        )
    remapped = txn.replace(REMAPPED_FACTS, remap_fact_keys(star.facts, removed_ids))
    delete_tasks = (
        partial(writer.remove, table, _get_survivor_mapping(removed_ids, table))
        for table in DIMENSIONS
    )
    run_concurrently(spark, partial(writer.write, FACTS, remapped), *delete_tasks)
    txn.settle(FACTS.name)
    txn.commit()
    id_columns = [table.id_column for table in DIMENSIONS]
    return remapped.selectExpr(
        "order_id",
        *(
            expr
            for column in id_columns
            for expr in (f"old_{column}", f"{column} AS new_{column}")
        ),
    )


def find_duplicate_dimension_rows(star: Star) -> DataFrame:
    """Return the duplicate dimension rows to delete, as ``dimension``, ``removed_id`` and ``surviving_id``."""
    return union_by_name(
        find_duplicate_key_rows(star.rows(table), table)
        .where("row_id != first_row_id")
        .select(
            *alias_columns(
                dimension=F.lit(table.entity),
                removed_id="row_id",
                surviving_id="first_row_id",
            )
        )
        for table in DIMENSIONS
    )


def remap_fact_keys(facts: DataFrame, removed_ids: DataFrame) -> DataFrame:
    """Return facts that reference removed ids, remapped to the surviving ids; ``old_<id>`` is the previous value."""
    remapped = facts
    for table in DIMENSIONS:
        id_column = table.id_column
        remapped = lookup_join(
            remapped,
            _get_survivor_mapping(removed_ids, table),
            id_column,
            keys_from=facts,
        )
        remapped = remapped.withColumns(
            {
                f"old_{id_column}": F.col(id_column),
                id_column: F.coalesce("surviving_id", id_column),
            }
        )
        remapped = remapped.drop("surviving_id")
    return remapped.where(
        " OR ".join(
            f"{table.id_column} != old_{table.id_column}" for table in DIMENSIONS
        )
    )


def _get_survivor_mapping(removed_ids: DataFrame, table: WarehouseTable) -> DataFrame:
    mapping = removed_ids.where(F.col("dimension") == table.entity)
    return mapping.selectExpr(f"removed_id AS {table.id_column}", "surviving_id")
