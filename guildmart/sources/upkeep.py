"""Store maintenance: inspect tables, compact them, and find unreferenced data folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from guildmart.sources.store import Store


def stored_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read one committed table, such as the mart or the rows that a load quarantined."""
    return Store(spark, location).read(table)


def compact_tables(spark: SparkSession, location: str) -> None:
    """Compact a location's tables into plain Parquet: facts partitioned by month, dimensions and marts bucketed."""
    txn = Store(spark, location).draft()
    fragmented_tables = [
        name for name, table in txn.tables.items() if not table.is_compact
    ]
    for name in fragmented_tables:
        txn.compact(name)
    if fragmented_tables:
        txn.commit()


def unused_folders(
    spark: SparkSession, location: str, keep_versions: int = 1
) -> list[str]:
    """List the data folders that neither the latest ``keep_versions`` versions nor a running job need.

    Deletion is left to the caller, who knows whether a branch or a long-running reader still uses them.
    """
    store = Store(spark, location)
    latest_snapshot = store.snapshot()
    retained_versions = range(
        max(latest_snapshot.version - keep_versions, 0) + 1, latest_snapshot.version
    )
    snapshots = [latest_snapshot, *map(store.snapshot, retained_versions)]
    referenced_paths = {
        path
        for snapshot in snapshots
        for table in snapshot.tables.values()
        for path in table.paths
    }
    # A folder is also in use if one of its partitions is.
    referenced_paths |= {path.rpartition("/")[0] for path in referenced_paths}
    table_roots = (
        f"{store.location}/{name}" for name in sorted(latest_snapshot.tables)
    )
    candidate_folders = (
        f"{table_root}/{folder}"
        for table_root in filter(store.files.exists, table_roots)
        for folder in store.files.subfolders(table_root)
        if int(folder.partition("-")[0]) <= latest_snapshot.version
    )
    return [folder for folder in candidate_folders if folder not in referenced_paths]
