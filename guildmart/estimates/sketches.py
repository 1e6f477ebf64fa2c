"""Distinct counts, quantiles, heavy hitters and overlaps from Spark's built-in sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from guildmart.functions.columns import all_not_null, alias_columns, union_by_name
from guildmart.functions.dates import month_label
from guildmart.operators.joins import lookup_join
from guildmart.tables import WarehouseTable
from guildmart.warehouse.star import get_purchases

# Log2 of the distinct-count sketch size; gives a standard error of about 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Number of salt buckets for partial aggregation, to avoid merging a whole table's sketches in one task.
MERGE_GROUPS = 256


def customer_sketches(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of customers and an exact order count per month and category."""
    purchases = lookup_join(
        get_purchases(facts),
        products.select("product_id", "product_type"),
        "product_id",
        "inner",
    )
    hll_sketch = F.hll_sketch_agg("customer_id", SKETCH_BITS)
    return purchases.groupBy("month", "product_type").agg(
        *alias_columns(count_order="count(*)", customers=hll_sketch)
    )


def merge_sketches(*sketch_dfs: DataFrame) -> DataFrame:
    """Merge :func:`customer_sketches` results built from disjoint sets of facts."""
    agg_exprs = alias_columns(
        count_order="sum(count_order)", customers="hll_union_agg(customers)"
    )
    return union_by_name(sketch_dfs).groupBy("month", "product_type").agg(*agg_exprs)


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per category for each month and the 12-month period ending in that month."""
    exploded = sketches.selectExpr(
        "*", "explode(sequence(month, month + 11)) AS year_end"
    )
    agg_exprs = alias_columns(
        count_order="max(count_order) FILTER (WHERE month = year_end)",
        month_customers="max(hll_sketch_estimate(customers)) FILTER (WHERE month = year_end)",
        year_customers="hll_sketch_estimate(hll_union_agg(customers))",
    )
    estimates = exploded.groupBy(
        month_label("year_end").alias("report_period"), "product_type"
    ).agg(*agg_exprs)
    return estimates.where("count_order IS NOT NULL")


def estimate_price_quantiles(
    orders: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate price percentiles per category. Each estimate is a price that occurs in the input."""
    quantiles = F.percentile_approx(
        "product_price",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    agg_exprs = alias_columns(
        percent=F.lit(list(percentiles)), source_rows="count(*)", price=quantiles
    )
    category_quantiles = (
        orders.where("product_price IS NOT NULL")
        .groupBy("product_type")
        .agg(*agg_exprs)
    )
    exploded = category_quantiles.selectExpr(
        "product_type", "source_rows", "inline(arrays_zip(percent, price))"
    )
    return exploded.select(*category_quantiles.columns)


def find_hot_keys(df: DataFrame, columns: Sequence[str], share: float) -> DataFrame:
    """Find heavy hitters per column: every value in at least ``share`` of rows, and none below ``share / 2``.

    The frequent-items sketch is sized to keep its error below ``share / 5``. Filtering at
    ``0.75 * share`` leaves a margin for that error in both directions.
    """
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(20 / share)
    unpivoted = df.unpivot([], list(columns), "column_name", "value")
    partial_sketches = _group_with_salt(unpivoted, "column_name").agg(
        *alias_columns(
            rows="count(*)",
            sketch=f"approx_top_k_accumulate(value, {max_items_tracked})",
        )
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    return (
        partial_sketches.groupBy("column_name")
        .agg(*alias_columns(top=top_k_expr, total_rows="sum(rows)"))
        .selectExpr(
            "column_name", "inline(top) AS (key_value, estimated_rows)", "total_rows"
        )
        .where(
            f"key_value IS NOT NULL AND estimated_rows >= {0.75 * share}D * total_rows"
        )
    )


def estimate_key_overlap(
    source_df: DataFrame, dimension_df: DataFrame, table: WarehouseTable
) -> DataFrame:
    """Return one row of estimated distinct natural key counts for the source, the dimension and their intersection."""
    key_columns = table.natural_key
    hashed_keys = union_by_name(
        df.where(all_not_null(key_columns)).select(
            *alias_columns(in_source=F.lit(in_source), key=F.xxhash64(*key_columns))
        )
        for in_source, df in ((True, source_df), (False, dimension_df))
    )
    partial_sketches = _group_with_salt(hashed_keys, "in_source").agg(
        F.theta_sketch_agg("key", SKETCH_BITS).alias("keys")
    )
    union = f"theta_union_agg(keys, {SKETCH_BITS})"
    agg_exprs = alias_columns(
        source=f"{union} FILTER (WHERE in_source)",
        held=f"{union} FILTER (WHERE NOT in_source)",
    )
    return partial_sketches.agg(*agg_exprs).selectExpr(
        f"'{table.entity}' AS dimension",
        "theta_sketch_estimate(source) AS source_keys",
        "theta_sketch_estimate(held) AS warehouse_keys",
        "least(theta_sketch_estimate(theta_intersection(source, held)), source_keys, warehouse_keys) AS shared_keys",
    )


def _group_with_salt(df: DataFrame, group_key: str) -> GroupedData:
    return df.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS).groupBy(
        group_key, "merge_group"
    )
