"""Bucketed Parquet I/O. Spark supports bucketing only through its catalog, so each call temporarily registers a table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def write_buckets(
    dfs: Sequence[DataFrame],
    path: str,
    key: Sequence[str],
    num_buckets: int,
    *partition_by: str,
) -> None:
    """Write one file per DataFrame, bucket and partition. ``key`` must be non-null and not heavily skewed.

    Writing each DataFrame separately, rather than their union, avoids reshuffling those that already match the bucketing.
    """
    with _temp_table_name(dfs[0].sparkSession) as table_name:
        for index, df in enumerate(dfs):
            writer = (
                df.repartition(num_buckets, *key)
                .write.partitionBy(*partition_by)
                .bucketBy(num_buckets, *key)
            )
            writer.saveAsTable(
                table_name, "parquet", "append" if index else "error", path=path
            )


def read_buckets(
    spark: SparkSession, path: str, schema: str, key: Sequence[str], num_buckets: int
) -> DataFrame:
    """Read a bucketed directory so that it can be joined on ``key`` without a shuffle.

    Join or filter the result before any union: Spark 4.1 incorrectly treats the union of two bare scans as bucketed.
    """
    with _temp_table_name(spark) as table_name:
        layout_sql = (
            f"USING parquet CLUSTERED BY ({', '.join(key)}) INTO {num_buckets} BUCKETS"
        )
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) {layout_sql} LOCATION :folder",
            {"folder": path},
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. Dropping an external table does not delete its files."""
    table_name = f"guildmart_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
