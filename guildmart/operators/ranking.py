"""Per-group max, top-N and mode operators that reduce each partition before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guildmart.functions.columns import alias_columns


def max_row_per_key(
    rows: DataFrame, key_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the greatest row per key, comparing ``columns`` in order. Nulls sort lowest; strings compare bytewise."""
    return (
        rows.groupBy(*key_columns)
        .agg(F.max(F.struct(*columns)).alias("_best"))
        .select(*key_columns, "_best.*")
    )


def top_n_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``position``.

    Spark applies the limit within each partition before the shuffle, so no task receives an entire large
    group. Another window function over the same rows would disable this optimization; add those afterwards.
    """
    position = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn("position", position).where(f"position <= {limit}")


def mode_per_group(
    rows: DataFrame, group_by: Sequence[str], **columns: str
) -> DataFrame:
    """Return the most frequent non-null value of each given column per group, breaking ties by smallest value.

    Each keyword maps an output column to an input column; ``<keyword>_count`` holds the mode's
    frequency. All columns are counted in one pass using grouping sets, whereas Spark's ``mode``
    would keep every distinct value of a group in the memory of one task.
    """
    grouping_sets = [[*group_by, column] for column in columns.values()]
    value_counts = rows.groupingSets(
        grouping_sets, *group_by, *columns.values()
    ).count()
    aggregations = {
        name: f"min(struct(-count AS negated, {column} AS value)) FILTER (WHERE {column} IS NOT NULL)"
        for name, column in columns.items()
    }
    value_exprs = [f"{name}.value AS {name}" for name in columns]
    count_exprs = [f"coalesce(-{name}.negated, 0) AS {name}_count" for name in columns]
    return (
        value_counts.groupBy(*group_by)
        .agg(*alias_columns(**aggregations))
        .selectExpr(*group_by, *value_exprs, *count_exprs)
    )
