"""Atomic commits for Parquet tables.

Plain Parquet has no MERGE and no transactions, and overwriting a table that is being read loses
data. A job therefore writes only the rows it changes, into new folders, and then commits a small
manifest that lists the folders of each table::

    <location>/<table>/<version>-<random>/[<partition>/]part-*.parquet
    <location>/_versions/<version>/manifest.json

Readers start from a manifest, so they see all of a job's writes or none, and a failed job needs
no rollback. Nothing is overwritten or deleted; see :mod:`guildmart.sources.upkeep`.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Sequence
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildmart.functions.columns import union_by_name
from guildmart.operators.joins import looks_small, with_size_stats, build_join_prefilter
from guildmart.session import run_concurrently, get_shuffle_partitions
from guildmart.sources.buckets import write_buckets
from guildmart.sources.files import HadoopFileSystem
from guildmart.sources.folders import TableFolders, everything
from guildmart.sources.scratch import get_scratch_root
from guildmart.sources.views import update_views
from guildmart.tables import Table

logger = logging.getLogger(__name__)

# Number of delta folders that triggers compaction, so that a stream doesn't accumulate small files.
MAX_FOLDERS = 12
# Bucketed folders are joined pairwise on read, so their threshold is lower.
MAX_BUCKETED_FOLDERS = 5


class ConcurrentCommitError(RuntimeError):
    """Another job committed to the same location first; none of this job's writes became visible."""


class Store:
    """A storage location whose tables are versioned and committed together."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.files = HadoopFileSystem(spark, location)
        self.location = self.files.qualified(location)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, by default the latest. Version 0 is empty."""
        return Snapshot(self, self._newest_version() if version is None else version)

    def draft(self) -> Draft:
        """Begin a transaction on top of the latest version."""
        return Draft(self, self._newest_version())

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.snapshot().read(name)

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite one table, commit, and return the stored rows."""
        txn = self.draft()
        stored_df = txn.replace(name, rows)
        txn.commit()
        return stored_df

    def adopt(self, source_location: str, tables: Iterable[Table]) -> None:
        """Shallow-clone from ``source_location`` any of ``tables`` that this store does not have yet."""
        txn = self.draft()
        missing_tables = [table for table in tables if table.name not in txn]
        if missing_tables:
            txn.link(Store(self.spark, source_location).snapshot(), missing_tables)
            txn.commit()

    def version_folder(self, version: int) -> str:
        return f"{self.location}/_versions/{version:010d}"

    def _newest_version(self) -> int:
        # Versions are consecutive, so an exponential search finds the latest without listing them all.
        version, step = 0, 1
        while step:
            if self.files.exists(self.version_folder(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


class Snapshot:
    """One version of a store, isolated from later commits.

    ``properties`` holds metadata that must be committed atomically with the tables, such as the
    last id assigned or the last micro-batch applied.
    """

    def __init__(self, store: Store, version: int):
        self.store = store
        self.version = version
        manifest = {"tables": {}, "properties": {}}
        if version:
            manifest = json.loads(
                store.files.read_text(f"{store.version_folder(version)}/manifest.json")
            )
        self.tables = {
            name: TableFolders(**entry) for name, entry in manifest["tables"].items()
        }
        self.properties: dict[str, Any] = manifest["properties"]

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        """Read a table from this snapshot."""
        if name not in self:
            raise LookupError(f"{self.store.location} holds no table {name}")
        return self.tables[name].read(self.store.spark)

    def read_for(
        self, name: str, batch: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        """Read a superset of the rows that match ``batch`` on ``join_keys``; see :func:`build_join_prefilter`."""
        spark, table = self.store.spark, self.tables[name]
        if (
            table.buckets
            and list(join_keys) == list(table.bucketed_by)
            and not looks_small(table.base_rows(spark))
        ):
            return table.read_by_bucket(
                spark,
                lambda rows: rows.join(
                    batch.select(*join_keys).distinct(), list(join_keys), "semi"
                ),
            )
        if table.months and table.monthly_by in join_keys:
            table = table.of_months(table.months_in(batch))
        prefilter = build_join_prefilter(
            batch,
            join_keys,
            table.clustered_by if table.clustered_by in join_keys else None,
        )
        return table.read(
            spark,
            prefilter,
            prefilter if set(join_keys) <= set(table.key) else everything,
        )

    def holds(self, table: Table) -> bool:
        """Return whether :meth:`read_declared` would find the table."""
        return table.name in self or self.store.files.exists(
            self.locate(table).paths[0]
        )

    def read_declared(self, table: Table) -> DataFrame:
        """Read a table from the manifest, falling back to the plain ``<name>.parquet`` at this location."""
        return self.locate(table).read(self.store.spark)

    def locate(self, table: Table) -> TableFolders:
        return self.tables.get(
            table.name,
            TableFolders.declared(table, f"{self.store.location}/{table.name}.parquet"),
        )


class Draft(Snapshot):
    """The next version of a store. It reads its own writes, which are invisible to others until ``commit``.

    Each write returns the rows as written. Different tables may be written from different threads.
    """

    def create(self, table: Table) -> None:
        """Create or reset an empty table whose declared layout applies to later writes."""
        self.tables[table.name] = TableFolders.declared(table)

    def replace(
        self, name: str, rows: DataFrame, clustered_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table with ``rows``."""
        table = (
            self.tables[name].emptied()
            if name in self
            else TableFolders("", clustered_by=clustered_by)
        )
        table = self._with_buckets(table._replace(schema=_schema_ddl(rows)))
        if table.monthly_by:
            self.tables[name] = table._replace(
                months=self._write_months(name, rows, table)
            )
        else:
            self.tables[name] = table.with_folder(self._write(name, rows, table))
        return self.read(name)

    def append(
        self, name: str, rows: DataFrame, clustered_by: str | None = None
    ) -> DataFrame:
        """Append rows to a table that has no key."""
        return self.upsert(name, rows, key=(), clustered_by=clustered_by)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        remove: DataFrame | None = None,
        clustered_by: str | None = None,
    ) -> DataFrame:
        """Delete the stored rows whose key occurs in ``rows`` or in ``remove``, then insert ``rows``."""
        if name not in self or not self.tables[name].paths:
            return self.replace(name, rows, clustered_by)
        if self.tables[name].later and list(self.tables[name].key) != list(key):
            raise ValueError(
                f"{name} was written with key {list(self.tables[name].key)}, not {list(key)}"
            )
        table = self.tables[name]._replace(key=key)
        return self._add(
            name,
            table,
            self._write(
                name, table.as_next_change(rows, remove) if key else rows, table
            ),
        )

    def upsert_parts(
        self,
        table_names: Sequence[str],
        rows: DataFrame,
        key: Sequence[str],
        remove: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert in one pass into bucketed tables with the same layout. ``part`` names each row's target table."""
        layout = self._with_buckets(self.tables[table_names[0]]._replace(key=key))
        dfs = [rows]
        if layout.paths:
            dfs = [
                layout.as_next_change(rows, None if remove is None else remove.limit(0))
            ]
            if remove is not None:
                deletes_df = layout.as_next_change(rows.limit(0), remove)
                dfs.append(
                    deletes_df.withColumn("part", F.explode(F.lit(list(table_names))))
                )
        folder = self.new_folder(table_names[0])
        written_dfs = []
        write_buckets(dfs, folder, layout.bucketed_by, layout.buckets, "part")
        for name in table_names:
            self.store.files.make_folder(path := f"{folder}/part={name}")
            written_dfs.append(
                self._add(
                    name,
                    self.tables[name]._replace(key=key, buckets=layout.buckets),
                    path,
                )
            )
        return union_by_name(written_dfs)

    def compact(self, name: str) -> None:
        """Rewrite a whole table as plain Parquet, preserving its layout."""
        self.replace(name, self.read(name))

    def settle(self, name: str) -> None:
        """Compact the changed partitions of a month-partitioned table, so that reads need no join.

        All other partitions keep their files. A row's date must be the same in all its versions.
        """
        spark, table = self.store.spark, self.tables[name]
        if not table.monthly_by or not table.later:
            return
        base_months, changed_months = run_concurrently(
            spark,
            lambda: table.months
            or dict.fromkeys(table.months_in(table.base_rows(spark))),
            lambda: table.months_in(table.changes(spark)),
        )
        table = table._replace(months=base_months)
        changed_partitions = table.of_months(changed_months)
        rows = changed_partitions.read(
            spark,
            of_replacing=lambda changes_df: with_size_stats(
                changed_partitions.keys_within_base(changes_df)
            ),
        )
        rewritten_months = self._write_months(name, rows, table)
        unchanged_partitions = table.of_months(base_months.keys() - changed_months)
        self.tables[name] = unchanged_partitions._replace(
            months={**unchanged_partitions.months, **rewritten_months}, later=()
        )

    def link(self, source: Snapshot, tables: Iterable[Table]) -> None:
        """Shallow-clone tables from another snapshot and inherit any of its properties not set here."""
        for table in tables:
            if not source.holds(table):
                raise LookupError(
                    f"{source.store.location} holds no table {table.name}"
                )
            self.tables[table.name] = source.locate(table)
        self.properties = {**source.properties, **self.properties}

    def new_folder(self, name: str) -> str:
        """Return a unique path for this version's files, so that write attempts never collide."""
        return (
            f"{self.store.location}/{name}/{self.version + 1:010d}-{uuid4().hex[:12]}"
        )

    def commit(self) -> None:
        """Commit the version by renaming its manifest folder into place."""
        fs, attempt_id = self.store.files, uuid4().hex
        tables = {name: table._asdict() for name, table in self.tables.items()}
        manifest = json.dumps(
            {"attempt": attempt_id, "tables": tables, "properties": self.properties},
            indent=1,
        )
        pending_path = f"{self.store.location}/_versions/pending-{attempt_id}"
        target_path = self.store.version_folder(self.version + 1)
        fs.write_text(f"{pending_path}/manifest.json", manifest)
        # Renaming onto an existing folder nests the source inside it, so the first manifest is never overwritten.
        fs.rename(pending_path, target_path)
        if fs.read_text(f"{target_path}/manifest.json") != manifest:
            raise ConcurrentCommitError(
                f"{target_path} was published by another job; run this one again"
            )
        self.version += 1
        logger.info("published version %d of %s", self.version, self.store.location)
        update_views(self)

    def _with_buckets(self, table: TableFolders) -> TableFolders:
        """Set the bucket count before a bucketed table's first write."""
        needs_bucket_count = table.bucketed_by and not table.buckets and not table.paths
        return (
            table._replace(buckets=get_shuffle_partitions(self.store.spark))
            if needs_bucket_count
            else table
        )

    def _write(
        self, name: str, rows: DataFrame, table: TableFolders, *partition_by: str
    ) -> str:
        folder = self.new_folder(name)
        if table.buckets:
            write_buckets(
                [rows], folder, table.bucketed_by, table.buckets, *partition_by
            )
        else:
            rows = (
                rows.sortWithinPartitions(*partition_by, table.clustered_by)
                if table.clustered_by
                else rows
            )
            rows.write.partitionBy(*partition_by).parquet(folder)
        return folder

    def _write_months(
        self, name: str, rows: DataFrame, table: TableFolders
    ) -> dict[str, str]:
        # Rebalancing splits a large month across many tasks and writes a small one as a single file.
        folder = self._write(
            name,
            rows.withColumn("month", table.month).hint("rebalance", "month"),
            table,
            "month",
        )
        return {
            partition.removeprefix("month="): f"{folder}/{partition}"
            for partition in self.store.files.subfolders(folder)
        }

    def _add(self, name: str, table: TableFolders, folder: str) -> DataFrame:
        self.tables[name] = table = table.with_folder(folder)
        if len(table.later) >= (MAX_BUCKETED_FOLDERS if table.buckets else MAX_FOLDERS):
            self._tidy(name)
        return table.last_written(self.store.spark)

    def _tidy(self, name: str) -> None:
        """Compact the delta folders into one, including the base only once they exceed its size.

        A month-partitioned table has its changed partitions rewritten instead.
        """
        spark, table = self.store.spark, self.tables[name]

        def get_total_size(paths: Sequence[str]) -> int:
            return sum(HadoopFileSystem(spark, path).size(path) for path in paths)

        if table.monthly_by:
            self.settle(name)
        elif get_total_size(table.later) > get_total_size(table.base):
            self.compact(name)
        else:
            self.tables[name] = table._replace(
                later=[self._write(name, table.later_rows(spark), table)]
            )


def open_output_store(spark: SparkSession, location: str | None) -> Store:
    """Open the store at ``location``, defaulting to a new one in the cluster's shared scratch folder."""
    return Store(spark, location or f"{get_scratch_root(spark)}/output-{uuid4().hex}")


def read_tables(spark: SparkSession, location: str, *tables: Table) -> list[DataFrame]:
    """Read tables with their declared schemas, all from the same snapshot of a location.

    The location is a store or a plain folder with one ``<name>.parquet`` file or folder per table.
    """
    snapshot = Store(spark, location).snapshot()
    return [snapshot.read_declared(table) for table in tables]


def read_table(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Read one table; see :func:`read_tables`."""
    return read_tables(spark, location, table)[0]


def create_empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema."""
    return TableFolders(table.schema).read(spark)


def _schema_ddl(rows: DataFrame) -> str:
    return ", ".join(f"{column} {sql_type}" for column, sql_type in rows.dtypes)
