"""Identity-style surrogate key generation without a global sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Fixed so that ids don't depend on the cluster, and set well above any cluster's task count.
# It also caps the broadcast offset table at 4 MB.
ID_BUCKETS = 1 << 18


def with_consecutive_ids(
    df: DataFrame, key_columns: Sequence[str], id_column: str, last_id: int
) -> DataFrame:
    """Assign consecutive ids, starting at ``last_id + 1``, to rows with unique keys.

    Keys are hashed into buckets; an id is the row number within the bucket plus the bucket's
    cumulative offset. Ids are independent of input order and partitioning, so task retries are
    deterministic. ``df`` is read twice and should be materialized or cheap to compute.
    """
    bucketed = df.withColumn(
        "_bucket", F.pmod(F.xxhash64(*key_columns), F.lit(ID_BUCKETS))
    )
    preceding_count = F.sum("count").over(Window.orderBy("_bucket")) - F.col("count")
    offsets = (
        bucketed.groupBy("_bucket")
        .count()
        .select("_bucket", (preceding_count + last_id).alias("_offset"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("_bucket").orderBy(*key_columns)
    )
    return (
        bucketed.join(F.broadcast(offsets), "_bucket")
        .withColumn(id_column, F.col("_offset") + row_number)
        .drop("_bucket", "_offset")
    )


def fill_missing_ids(
    df: DataFrame, key_columns: Sequence[str], id_column: str, last_id: int
) -> DataFrame:
    """Replace null ids with unique ids above ``last_id`` in a single pass, allowing gaps.

    Each id combines the partition id and a row index using the Cantor pairing function. Partitions are
    sorted by the unique key so that task retries are deterministic. The result must be written before use.
    """
    row_index = F.when(F.isnull(id_column), F.monotonically_increasing_id() % (1 << 33))
    indexed = df.sortWithinPartitions(*key_columns).withColumn("_count", row_index)
    partition_id = F.spark_partition_id()
    diagonal = F.col("_count") + partition_id
    new_id = last_id + 1 + F.shiftright(diagonal * (diagonal + 1), 1) + partition_id
    return indexed.withColumn(id_column, F.coalesce(id_column, new_id)).drop("_count")
