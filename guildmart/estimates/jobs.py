"""Approximate aggregation jobs that read the tables under the ``data`` path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from guildmart.estimates import sketches
from guildmart.estimates.upkeep import update_sketches
from guildmart.functions.columns import union_by_name
from guildmart.sources.store import Store, open_output_store, read_table, read_tables
from guildmart.tables import CUSTOMERS, DIMENSIONS, SOURCE_CUSTOMERS, SOURCE_ORDERS

PRICE_PERCENTILES = (1, 25, 50, 75, 99)


def approx_active_customers(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Estimate each category's distinct customers per month and trailing year from stored sketches.

    Rerunning with the same ``output`` incrementally updates the sketches with data loaded since the last run.
    """
    return sketches.active_customers(
        update_sketches(Store(spark, data).snapshot(), open_output_store(spark, output))
    )


def approx_price_quantiles(spark: SparkSession, data: str) -> DataFrame:
    """Estimate price quantiles per category to profile source orders before a load."""
    return sketches.estimate_price_quantiles(
        read_table(spark, data, SOURCE_ORDERS), PRICE_PERCENTILES
    )


def approx_hot_keys(spark: SparkSession, data: str, share: float = 0.01) -> DataFrame:
    """Find hot customer, craftsman and product keys in the source, with estimated row counts."""
    id_columns = [table.id_column for table in DIMENSIONS]
    return sketches.find_hot_keys(
        read_table(spark, data, SOURCE_ORDERS), id_columns, share
    )


def approx_source_overlap(spark: SparkSession, data: str) -> DataFrame:
    """Estimate how many source craftsmen, products and customers already exist in the warehouse before a load."""
    orders, customers, *dimensions = read_tables(
        spark, data, SOURCE_ORDERS, SOURCE_CUSTOMERS, *DIMENSIONS
    )
    return union_by_name(
        sketches.estimate_key_overlap(
            customers if table is CUSTOMERS else orders, dimension, table
        )
        for table, dimension in zip(DIMENSIONS, dimensions, strict=True)
    )
