"""Equi-joins with size-checked broadcasts and salting for skewed keys."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import cache, partial, reduce
from operator import or_
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from guildmart.session import (
    run_concurrently,
    get_min_shuffle_partitions,
    get_shuffle_partitions,
)
from guildmart.sources.scratch import materialize

# Assumed maximum ratio of in-memory size to Parquet size, with and without variable-width columns.
TEXT_EXPANSION, NUMBER_EXPANSION = 128, 8

# Maximum build-side bytes per task for a shuffle hash join.
HASH_JOIN_BYTES_PER_TASK = 64 << 20

SAMPLE_FRACTION = 0.01
# A key is hot if it exceeds this fraction of an average task's rows, so there are few hot keys per task.
HOT_KEY_TASK_FRACTION = 1 / 4
# Salts are hash-partitioned, so balancing the load takes several per task and a large total.
SALTS_PER_TASK, MIN_SALTS_IN_ALL = 8, 1024
# Maximum replication factor for a lookup table row.
MAX_SALTS = 4096

# Maximum number of range predicates covering a batch's values, for pushdown to a Parquet scan.
MAX_FILTER_RANGES = 64

_ROW_PRESERVING_JOINS = ("inner", "left", "semi", "anti")
_measured_bytes: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def looks_small(rows: DataFrame) -> bool:
    """Whether the planner's size of ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return _estimate_plan_bytes(rows) <= _get_broadcast_threshold(rows)


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` are within ``spark.sql.autoBroadcastJoinThreshold`` once they are decompressed.

    The planner knows only the size of the files. Where that leaves doubt, the values are measured.
    """
    estimated_bytes = _estimate_plan_bytes(rows)
    threshold = _get_broadcast_threshold(rows)
    if estimated_bytes > threshold:
        return False
    if (
        estimated_bytes
        * (TEXT_EXPANSION if _has_variable_width_columns(rows) else NUMBER_EXPANSION)
        <= threshold
    ):
        return True
    if rows not in _measured_bytes:
        row_size_sql = " + ".join(
            _byte_size_sql(f"`{field.name}`", field.dataType) for field in rows.schema
        )
        _measured_bytes[rows] = rows.selectExpr(
            f"coalesce(sum({row_size_sql}), 0)"
        ).first()[0]
    return _measured_bytes[rows] <= threshold


def measure_table_sizes(*tables: DataFrame) -> None:
    """Measure and cache table sizes concurrently, so chained lookup joins don't measure them sequentially."""
    run_concurrently(
        tables[0].sparkSession, *(partial(fits_broadcast, table) for table in tables)
    )


def with_size_stats(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to get accurate size statistics, unless the estimate is already small.

    The planner otherwise assumes that a selective result is as large as its input.
    """
    return rows if looks_small(rows) else materialize(rows)


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, which may be arbitrarily skewed, to a lookup table with few rows per key.

    The lookup table is broadcast if it passes the size check. Otherwise the hot keys of ``rows``
    are salted and only their lookup rows are replicated. Hot keys are detected by sampling, which
    affects load balance but never the result. If ``rows`` is expensive to compute, pass a cheaper
    DataFrame containing all of its keys as ``keys_from``.
    """
    if how not in _ROW_PRESERVING_JOINS:
        raise ValueError(f"how must be one of {_ROW_PRESERVING_JOINS}, not {how!r}")
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), join_keys, how)

    keys_df = (rows if keys_from is None else keys_from).select(*join_keys)
    if fits_broadcast(keys_df):
        lookup_df = lookup_df.join(F.broadcast(keys_df.distinct()), join_keys, "semi")
    return salted_join(rows, lookup_df, join_keys, how, salts_by_frequency(keys_df))


def find_missing_keys(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of ``key`` that occur in ``rows`` but not in ``lookup_df``.

    Aggregates a union of both, because Spark may push an anti join below a ``distinct`` and shuffle every row.
    """
    known_keys = (
        lookup_df.select(key)
        .transform(build_join_prefilter(rows, [key]))
        .selectExpr(key, "true AS is_known")
    )
    all_keys = (
        rows.select(key).dropna().selectExpr(key, "false AS is_known").union(known_keys)
    )
    return with_size_stats(
        all_keys.groupBy(key)
        .agg(F.max("is_known").alias("is_known"))
        .where("NOT is_known")
        .select(key)
    )


def filter_by_known_keys(
    rows: DataFrame, lookup_df: DataFrame, key: str, keys_from: DataFrame
) -> DataFrame:
    """Keep the rows whose ``key`` occurs in ``lookup_df``. Optimized for foreign keys with few orphans.

    If the lookup keys are too large to broadcast, the few missing keys usually fit, which still
    avoids shuffling ``rows``. See :func:`lookup_join` for ``keys_from``.
    """
    if fits_broadcast(lookup_df.select(key)):
        return rows.join(F.broadcast(lookup_df.select(key)), key, "semi")
    return lookup_join(
        rows.dropna(subset=[key]),
        find_missing_keys(keys_from, lookup_df, key),
        key,
        "anti",
        keys_from,
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    num_salts: Column,
) -> DataFrame:
    """Perform a shuffle join that splits each key's ``rows`` across ``num_salts`` salt values.

    The salt is derived from one non-key id column and the input partition id, which also spreads
    exact duplicates. Unlike a random salt, both are deterministic across task retries.

    A fixed-width lookup table uses a shuffle hash join if each partition fits in memory. With strings, a
    sort-merge join is better: it makes repeated values adjacent, so the next shuffle or write compresses them.
    """
    non_key_ids = [
        column
        for column, sql_type in rows.dtypes
        if sql_type == "bigint" and column not in join_keys
    ]
    salted_df = rows.withColumn(
        "_salt", F.pmod(F.hash(F.spark_partition_id(), *non_key_ids[:1]), num_salts)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    if not _has_variable_width_columns(lookup_df) and _estimate_plan_bytes(
        lookup_df
    ) * NUMBER_EXPANSION <= _get_hash_join_threshold(lookup_df):
        replicated_df = replicated_df.hint("shuffle_hash")
    elif looks_small(lookup_df):
        # Without a hint, the planner would broadcast the table based on its compressed file size.
        replicated_df = replicated_df.hint("merge")
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def salts_by_frequency(keys_df: DataFrame) -> Column:
    """Return the salt count per key: roughly proportional to frequency for hot keys (including null), otherwise 1.

    A key gets at most two salts per sampled row. Even if the lookup table also has duplicates of that
    key, the replicated rows are therefore a small fraction of the join output.
    """
    num_partitions = get_shuffle_partitions(keys_df.sparkSession)
    key_hash = f"xxhash64({', '.join(f'CAST({column} AS {sql_type})' for column, sql_type in keys_df.dtypes)})"
    key_counts = (
        keys_df.sample(SAMPLE_FRACTION, seed=0)
        .selectExpr(f"{key_hash} AS key_hash")
        .rollup("key_hash")
        .count()
    )
    top_counts = dict(
        key_counts.where("count > 1")
        .orderBy(F.desc("count"))
        .take(math.ceil(num_partitions / HOT_KEY_TASK_FRACTION) + 1)
    )
    sample_size = top_counts.pop(None, 0)
    total_salts = max(SALTS_PER_TASK * num_partitions, MIN_SALTS_IN_ALL)

    # Round up to powers of two to limit the CASE to a dozen set lookups, regardless of the number of hot keys.
    hashes_by_salt_count = defaultdict(list)
    for hash_value, count in top_counts.items():
        if count > HOT_KEY_TASK_FRACTION * sample_size / num_partitions:
            target_salts = min(total_salts * count / sample_size, count, MAX_SALTS)
            hashes_by_salt_count[1 << math.ceil(math.log2(target_salts))].append(
                f"{hash_value}L"
            )
    cases = [
        f"WHEN {key_hash} IN ({', '.join(hashes)}) THEN {num_salts}"
        for num_salts, hashes in hashes_by_salt_count.items()
    ]
    return F.expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else F.lit(1)


def build_join_prefilter(
    batch: DataFrame, join_keys: Sequence[str], clustered_by: str | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Build a best-effort filter that drops rows of a large table that cannot match ``batch``.

    All matching rows are retained, including null keys. This avoids shuffling a large table for a
    small batch. ``clustered_by`` names a key column by which the table's files are ordered, so that
    range predicates on it also skip Parquet row groups. It must be non-null in ``batch``.
    """
    batch_keys = batch.select(F.struct(*join_keys).alias("_wanted"))
    can_broadcast = cache(lambda: fits_broadcast(batch_keys))
    get_range_filter = cache(lambda: build_range_filter(batch, clustered_by))

    def apply_prefilter(table: DataFrame) -> DataFrame:
        if looks_small(table):
            return table
        if clustered_by:
            table = table.where(get_range_filter())
        if can_broadcast():
            table = table.join(
                F.broadcast(batch_keys.distinct()),
                F.struct(*join_keys) == F.col("_wanted"),
                "semi",
            )
        return table

    return apply_prefilter


def build_range_filter(rows: DataFrame, column: str) -> Column:
    """Build a range predicate covering all values of a numeric, date or timestamp column, skipping wide gaps."""
    sql_type = dict(rows.dtypes)[column]
    numeric_value = F.expr(
        f"double(unix_date(date({column})))"
        if sql_type[:4] in ("date", "time")
        else f"double({column})"
    )
    min_value, max_value = (
        rows.select(agg_fn(numeric_value)).scalar() for agg_fn in (F.min, F.max)
    )
    bucketed = rows.select(
        column,
        F.width_bucket(
            numeric_value, min_value, max_value, MAX_FILTER_RANGES - 1
        ).alias("cell"),
    )
    bucket_bounds = (
        bucketed.groupBy("cell")
        .agg(*(agg_fn(column).cast("string") for agg_fn in (F.min, F.max)))
        .drop("cell")
        .collect()
    )
    predicates = (
        F.col(column).between(*(F.lit(value).cast(sql_type) for value in bounds))
        for bounds in bucket_bounds
    )
    return reduce(or_, predicates, F.lit(False))


def _has_variable_width_columns(rows: DataFrame) -> bool:
    return any(
        type_name in sql_type
        for _, sql_type in rows.dtypes
        for type_name in ("string", "binary", "array")
    )


def _estimate_plan_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _get_hash_join_threshold(rows: DataFrame) -> int:
    return HASH_JOIN_BYTES_PER_TASK * get_min_shuffle_partitions(rows.sparkSession)


def _byte_size_sql(expr: str, data_type: DataType) -> str:
    """Return a SQL expression for the in-row size of ``expr``, in bytes."""
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "8",
                *(
                    _byte_size_sql(f"{expr}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        return f"coalesce(aggregate({expr}, 16L, (total, item) -> total + {_byte_size_sql('item', data_type.elementType)}), 8)"
    return (
        f"8 + coalesce(octet_length({expr}), 0)"
        if isinstance(data_type, StringType | BinaryType)
        else "8"
    )
