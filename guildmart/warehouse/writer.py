"""Open a warehouse for writing and track ids and load timestamps across writes."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildmart.functions.columns import alias_columns, union_by_name
from guildmart.functions.dates import timestamp_ntz_literal
from guildmart.operators.merge import MergeResult, merge
from guildmart.session import run_concurrently
from guildmart.sources.store import (
    Draft,
    Snapshot,
    Store,
    create_empty_table,
    open_output_store,
)
from guildmart.tables import DIMENSIONS, FACTS, WAREHOUSE_TABLES, WarehouseTable
from guildmart.warehouse.star import Star

logger = logging.getLogger(__name__)

# The resolution of load_dttm.
TIMESTAMP_INCREMENT = timedelta(microseconds=1)
# Deleted facts leave no load timestamp behind, so downstream consumers detect deletes from this table.
REMOVED_FACTS = "removed_facts"


class MergeCounts(NamedTuple):
    """The number of rows inserted and updated by a merge."""

    inserted: int
    updated: int


def create_warehouse(spark: SparkSession, warehouse: str) -> None:
    """Create an empty warehouse; raise ``FileExistsError`` if the location already has warehouse tables."""
    txn = Store(spark, warehouse).draft()
    if any(txn.holds(table) for table in WAREHOUSE_TABLES):
        raise FileExistsError(f"{warehouse} already holds a warehouse")
    for table in WAREHOUSE_TABLES:
        txn.create(table)
    txn.commit()


def open_warehouse(spark: SparkSession, location: str) -> Store:
    """Open the warehouse at ``location``; existing plain Parquet tables become its first version."""
    return branch_warehouse(spark, location, location)


def branch_warehouse(
    spark: SparkSession, origin: str, location: str | None = None
) -> Store:
    """Create a zero-copy branch of the tables at ``origin``, which are never modified."""
    store = open_output_store(spark, location)
    store.adopt(origin, WAREHOUSE_TABLES)
    return store


def rejects_table_name(table: WarehouseTable) -> str:
    """Return the name of the rejects table, which holds the candidates that the latest load did not merge."""
    return f"{table.name}_set_aside"


def high_water(snapshot: Snapshot) -> dict:
    """Return the high-water marks: the maximum of each id column (0 if none) and the ``newest_stamp``.

    Ids referenced only by orphaned facts count as used, or those facts would join to a new dimension
    row. The tables are scanned once; after that the values are carried in the commit properties.
    """
    if "high_water" not in snapshot.properties:
        star = Star.of(snapshot)
        id_columns = [table.id_column for table in WAREHOUSE_TABLES]
        dimensions = (
            star.rows(table).select(table.id_column, "load_dttm")
            for table in DIMENSIONS
        )
        combined = union_by_name(
            [star.facts.select(*id_columns, "load_dttm"), *dimensions]
        )
        *max_ids, max_timestamp = combined.agg(*map(F.max, combined.columns)).first()
        snapshot.properties["high_water"] = {
            **{
                column: 0 if max_id is None else max_id
                for column, max_id in zip(id_columns, max_ids, strict=True)
            },
            "newest_stamp": (max_timestamp or datetime.min).isoformat(),
        }
    return snapshot.properties["high_water"]


def next_load_timestamp(snapshot: Snapshot, requested: datetime) -> datetime:
    """Return ``requested``, advanced if necessary to be later than every load timestamp in the warehouse."""
    return max(
        requested,
        datetime.fromisoformat(high_water(snapshot)["newest_stamp"])
        + TIMESTAMP_INCREMENT,
    )


def min_load_timestamp_since(snapshot: Snapshot, since_version: int) -> datetime | None:
    """Return the earliest load timestamp committed after ``since_version`` and up to the snapshot, if any."""
    timestamps = []
    for version in range(since_version + 1, snapshot.version + 1):
        last_write = snapshot.store.snapshot(version).properties.get("last_write", {})
        if last_write.get("version") == version:
            timestamps.append(datetime.fromisoformat(last_write["stamp"]))
    return min(timestamps, default=None)


class WarehouseWriter:
    """Writes to warehouse tables in one transaction. Only written rows get the load timestamp ``stamp``.

    ``written`` maps each table to the rows of its latest write.
    """

    def __init__(self, txn: Draft, stamp: datetime):
        self.draft = txn
        self.stamp = stamp
        self.written: dict[WarehouseTable, DataFrame] = {}
        self._high_water = high_water(txn)

    def dimensions(self) -> dict[WarehouseTable, DataFrame]:
        """Return the dimensions, including this writer's uncommitted changes."""
        return Star.of(self.draft).dimensions()

    def remove(self, table: WarehouseTable, df: DataFrame) -> None:
        """Delete rows from a table; ``df`` holds ids for a dimension, or full rows for the fact table."""
        if table is FACTS:
            df = self.draft.append(
                REMOVED_FACTS,
                df.withColumn("load_dttm", timestamp_ntz_literal(self.stamp)),
            )
            self._record_stamp()
        self.draft.upsert(
            table.name,
            create_empty_table(df.sparkSession, table),
            [table.id_column],
            remove=df,
        )

    def write(self, table: WarehouseTable, df: DataFrame) -> MergeCounts:
        """Set the load timestamp on the rows and upsert them by id."""
        id_column = table.id_column
        last_id = self._high_water[table.id_column]
        timestamped = df.withColumn(
            "load_dttm", timestamp_ntz_literal(self.stamp)
        ).select(*table.columns)
        previous_state = self.draft.tables[table.name]
        self.written[table] = written = self.draft.upsert(
            table.name, timestamped, [id_column]
        )
        metrics = alias_columns(
            inserted=f"count_if({id_column} > {last_id})",
            updated=f"count_if({id_column} <= {last_id})",
            last_id=f"greatest(max({id_column}), {last_id})",
        )
        inserted, updated, self._high_water[id_column] = written.agg(*metrics).first()
        if inserted or updated:
            self._record_stamp()
        else:
            # Discard the no-op write: an empty directory would slow down every later read.
            self.draft.tables[table.name] = previous_state
        logger.info("%s: %d rows inserted, %d updated", table.name, inserted, updated)
        return MergeCounts(inserted, updated)

    def merge(
        self, table: WarehouseTable, candidates: DataFrame, recency: Sequence[str]
    ) -> MergeCounts:
        """Merge materialized candidates by natural key and save the rejects under :func:`rejects_table_name`.

        For facts, only months present in the candidates are read and only changed months are rewritten.
        """
        changes, rejects = self._merged(table, candidates, recency)

        def apply_changes() -> MergeCounts:
            counts = self.write(table, changes)
            self.draft.settle(table.name)
            return counts

        write_rejects = partial(self.draft.replace, rejects_table_name(table), rejects)
        return run_concurrently(candidates.sparkSession, apply_changes, write_rejects)[
            0
        ]

    def merge_winners(self, table: WarehouseTable, batch_df: DataFrame) -> MergeCounts:
        """Merge a streaming micro-batch whose natural keys are already unique and non-null."""
        return self.write(table, self._merged(table, batch_df).changes)

    def _record_stamp(self) -> None:
        max_timestamp = max(
            self.stamp, datetime.fromisoformat(self._high_water["newest_stamp"])
        )
        self._high_water["newest_stamp"] = max_timestamp.isoformat()
        self.draft.properties["last_write"] = {
            "version": self.draft.version + 1,
            "stamp": self.stamp.isoformat(),
        }

    def _merged(
        self, table: WarehouseTable, candidates: DataFrame, recency: Sequence[str] = ()
    ) -> MergeResult:
        existing = self.draft.read_for(table.name, candidates, table.natural_key)
        return merge(
            table, existing, candidates, self._high_water[table.id_column], recency
        )
