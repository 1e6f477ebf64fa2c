"""Source table profiling: row counts, duplicate keys, column statistics and sampling."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guildmart.functions.columns import alias_columns, union_by_name
from guildmart.operators.joins import lookup_join, with_size_stats
from guildmart.operators.ranking import top_n_per_group
from guildmart.sources.scratch import materialize
from guildmart.tables import SOURCE_CUSTOMERS, SOURCE_ORDERS, Table


class TableCheck(NamedTuple):
    """Profiling configuration for a source table, including the report table for its duplicates."""

    table: Table
    key: tuple[str, ...]
    birthday: str
    duplicates_report: str


ORDER_CHECK = TableCheck(
    SOURCE_ORDERS,
    key=("craftsman_id", "product_id", "order_id", "customer_id"),
    birthday="craftsman_birthday",
    duplicates_report="duplicate_orders",
)
CUSTOMER_CHECK = TableCheck(
    SOURCE_CUSTOMERS,
    key=("customer_id", "customer_email", "customer_name", "customer_birthday"),
    birthday="customer_birthday",
    duplicates_report="duplicate_customers",
)


def duplicate_rows(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows whose key occurs more than once, sorted by key, with the key's ``duplicate_count``.

    Key comparison is null-safe. To tolerate skew, only keys are shuffled for counting, and the final
    sort can split rows with the same key across partitions.
    """
    keyed_df = rows.withColumn("_key", F.struct(*key))
    counts_df = (
        keyed_df.groupBy(*key)
        .agg(*alias_columns(duplicate_count="count(*)"))
        .where("duplicate_count > 1")
    )
    dup_keys_df = with_size_stats(
        counts_df.select(F.struct(*key).alias("_key"), "duplicate_count")
    )
    # A global sort scans its input twice, so materialize the small set of duplicates first.
    dups_df = materialize(
        lookup_join(keyed_df, dup_keys_df, "_key", "inner").withColumn(
            "_origin", F.spark_partition_id()
        )
    )
    return dups_df.orderBy(*key, "_origin").drop("_key", "_origin")


def profile_table(
    rows: DataFrame, duplicates_df: DataFrame, check: TableCheck
) -> DataFrame:
    """Return a one-row table summary: row count, duplicate key and row counts, and birthday range."""
    df = union_by_name(
        [
            rows.select(check.birthday),
            duplicates_df.select(F.struct(*check.key).alias("repeated_key")),
        ]
    )
    return df.agg(
        *alias_columns(
            source_table=F.lit(check.table.name),
            has_rows="count_if(repeated_key IS NULL) > 0",
            row_count="count_if(repeated_key IS NULL)",
            duplicate_keys="count(DISTINCT repeated_key)",
            duplicate_rows="count(repeated_key)",
            min_birthday=F.min(check.birthday),
            max_birthday=F.max(check.birthday),
        )
    )


def column_profile(rows: DataFrame, table: Table) -> DataFrame:
    """Return one row per column: null and exact distinct counts, min/max and, for strings, blank count and max length.

    All metrics derive from (column, value) frequencies computed in a single scan. Values are unpivoted
    into one column per data type, so numbers and dates keep their native ordering.
    """
    value_cols = {
        sql_type: sql_type.partition("(")[0] + "_value"
        for sql_type in ("string", *table.types.values())
    }

    def build_stack_args(column: str) -> str:
        values = (
            f"CAST({column if table.types[column] == sql_type else 'NULL'} AS {sql_type})"
            for sql_type in value_cols
        )
        return f"'{column}', {', '.join(values)}"

    stack_sql = f"stack({len(table.columns)}, {', '.join(map(build_stack_args, table.columns))})"
    # Add a zero-weight row of nulls so that every column appears even if the table is empty.
    weighted_df = union_by_name(
        [
            rows.selectExpr("*", "1 AS weight"),
            rows.sparkSession.range(1).selectExpr("0 AS weight"),
        ]
    )
    value_counts_df = (
        weighted_df.selectExpr(
            "weight", f"{stack_sql} AS (column_name, {', '.join(value_cols.values())})"
        )
        .groupBy("column_name", *value_cols.values())
        .agg(*alias_columns(weight="sum(weight)"))
    )

    def build_agg_sql(agg_func: str) -> str:
        return f"coalesce({', '.join(f'string({agg_func}({column}))' for column in value_cols.values())})"

    is_string = F.col("column_name").isin(
        [column for column, sql_type in table.types.items() if sql_type == "string"]
    )
    metrics = alias_columns(
        row_count="sum(weight)",
        null_count=f"sum(if({' AND '.join(f'{column} IS NULL' for column in value_cols.values())}, weight, 0))",
        distinct_count=" + ".join(f"count({column})" for column in value_cols.values()),
        min_value=build_agg_sql("min"),
        max_value=build_agg_sql("max"),
        blank_count=F.when(
            is_string, F.expr("sum(if(trim(string_value) = '', weight, 0))")
        ),
        max_length="max(length(string_value))",
    )
    return (
        value_counts_df.groupBy("column_name")
        .agg(*metrics)
        .select(F.lit(table.name).alias("source_table"), "*")
    )


def stratified_sample(rows: DataFrame, stratum: str, size: int, seed: int) -> DataFrame:
    """Uniformly sample up to ``size`` rows per ``stratum`` value, adding the stratum's row count as ``stratum_rows``.

    Sampling keys are derived from row hashes, so the sample is independent of the input's row order
    and file layout. Only hashes are shuffled; the few selected rows are joined back afterwards.
    """
    hash_inputs = [*rows.columns, *map(F.isnull, rows.columns)]
    hash_cols = {
        f"_hash{salt}": F.xxhash64(F.lit(seed), F.lit(salt), *hash_inputs)
        for salt in (0, 1)
    }
    hashed_df = rows.withColumns(hash_cols)

    hash_counts_df = hashed_df.groupBy(stratum, *hash_cols).agg(
        *alias_columns(copies="count(*)")
    )
    keys_df = hash_counts_df.withColumn(
        "lot", F.explode(_smallest_sampling_keys("_hash0", "copies", size))
    )
    top_df = with_size_stats(
        top_n_per_group(keys_df, [stratum], ["lot", *hash_cols], size).select(
            *hash_cols, "position"
        )
    )
    sample_df = lookup_join(hashed_df, top_df, list(hash_cols), "inner").distinct()

    sizes_df = rows.groupBy(F.col(stratum).alias("_stratum")).agg(
        *alias_columns(stratum_rows="count(*)")
    )
    return sample_df.join(sizes_df, F.expr(f"{stratum} <=> _stratum")).select(
        *rows.columns, "stratum_rows"
    )


def _smallest_sampling_keys(hash_col: str, count_col: str, size: int) -> Column:
    """Return the ``size`` smallest exponential sampling keys, one per copy of a row, without generating them all.

    The gap between the i-th and the next order statistic of n such keys is itself exponential with rate n - i.
    """
    uniform_sql = f"(shiftrightunsigned(xxhash64({hash_col}, gap), 11) + 0.5D) / {float(1 << 53)}D"
    key_sql = f"aggregate(sequence(0, place), 0D, (total, gap) -> total - ln({uniform_sql}) / ({count_col} - gap))"
    return F.expr(
        f"transform(sequence(0, int(least({count_col}, {size})) - 1), place -> {key_sql})"
    )
