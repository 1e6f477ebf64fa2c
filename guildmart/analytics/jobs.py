"""Reporting jobs that read the tables under the ``data`` path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from guildmart.analytics import activity, fulfilment, history, preferences, sales, value
from guildmart.sources.scratch import frees_scratch
from guildmart.sources.store import open_output_store, read_table, read_tables
from guildmart.tables import CUSTOMER_FEED, FACTS, ORDER_FEED, PRODUCTS, SOURCE_ORDERS
from guildmart.warehouse.star import read_star_schema


def customer_top_categories(spark: SparkSession, data: str) -> DataFrame:
    """Return each customer's all-time most ordered categories, including ties that the mart omits."""
    return preferences.get_top_categories(read_star_schema(spark, data))


@frees_scratch
def customer_top_craftsmen(
    spark: SparkSession, data: str, places: int = 3
) -> DataFrame:
    """Rank each customer's top craftsmen by order count, including the amount spent with each."""
    return preferences.get_top_craftsmen(read_star_schema(spark, data), places)


def customer_month_favourites(spark: SparkSession, data: str) -> DataFrame:
    """Return each customer's top category and craftsman per month, and flag when they change."""
    return preferences.get_monthly_favourites(read_star_schema(spark, data))


def category_demand_by_age(spark: SparkSession, data: str) -> DataFrame:
    """Report category demand by age band, using the customer's age on the order date."""
    return preferences.compute_demand_by_age(read_star_schema(spark, data))


def customer_spend_trend(spark: SparkSession, data: str) -> DataFrame:
    """Report each customer's monthly spend, month-over-month change, rolling 3-month total and running total."""
    return activity.compute_spend_trend(*read_tables(spark, data, FACTS, PRODUCTS))


def customer_cohort_retention(spark: SparkSession, data: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    return activity.compute_cohort_retention(*read_tables(spark, data, FACTS, PRODUCTS))


def customer_monthly_flows(spark: SparkSession, data: str) -> DataFrame:
    """Count active, new, retained, returning and lapsed customers per month."""
    return activity.compute_monthly_customer_flows(read_table(spark, data, FACTS))


@frees_scratch
def customer_rfm_scores(spark: SparkSession, data: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM), relative to all customers."""
    return value.compute_rfm_scores(
        value.compute_customer_totals(*read_tables(spark, data, FACTS, PRODUCTS))
    )


def customer_spend_concentration(spark: SparkSession, data: str) -> DataFrame:
    """Rank customers by spend and assign ABC classes to measure revenue concentration."""
    return value.compute_spend_concentration(*read_tables(spark, data, FACTS, PRODUCTS))


def platform_income_rollup(spark: SparkSession, data: str) -> DataFrame:
    """Roll up turnover, commission and distinct customer and craftsman counts by category and month, with totals."""
    return sales.compute_income_rollup(read_star_schema(spark, data))


@frees_scratch
def category_top_craftsmen(
    spark: SparkSession, data: str, places: int = 10
) -> DataFrame:
    """Return the best-selling craftsmen per category and month, with their share of turnover."""
    return sales.get_top_craftsmen_by_category(read_star_schema(spark, data), places)


@frees_scratch
def craftsman_affinity_pairs(
    spark: SparkSession, data: str, min_shared: int = 3
) -> DataFrame:
    """Find pairs of craftsmen with shared customers and compute their lift, for cross-promotion."""
    return sales.find_affinity_pairs(read_table(spark, data, FACTS), min_shared)


@frees_scratch
def craftsman_network_rank(
    spark: SparkSession, data: str, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank craftsmen by PageRank over customer transitions between them, rather than by order count."""
    return sales.compute_craftsman_pagerank(
        read_table(spark, data, FACTS), steps, damping
    )


def completion_time_percentiles(spark: SparkSession, data: str) -> DataFrame:
    """Compute exact p50, p90 and p99 completion times per category and month."""
    return fulfilment.compute_completion_percentiles(
        *read_tables(spark, data, FACTS, PRODUCTS)
    )


def open_order_ageing(spark: SparkSession, data: str) -> DataFrame:
    """Summarize each craftsman's open orders by status and age, with their total value."""
    return fulfilment.compute_order_ageing(*read_tables(spark, data, FACTS, PRODUCTS))


def daily_order_backlog(spark: SparkSession, data: str) -> DataFrame:
    """Compute daily counts of opened, completed and still-open orders, plus the value of the backlog."""
    return fulfilment.compute_daily_backlog(*read_tables(spark, data, FACTS, PRODUCTS))


@frees_scratch
def order_status_transitions(spark: SparkSession, data: str) -> DataFrame:
    """Report the frequency and timing of order line status transitions, including skips and reversals."""
    return fulfilment.compute_status_transitions(read_table(spark, data, ORDER_FEED))


@frees_scratch
def customer_history(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Publish SCD Type 2 customer history, preserving the versions that the customer upsert overwrites."""
    versions = history.customer_versions(read_table(spark, data, CUSTOMER_FEED))
    return open_output_store(spark, output).publish("customer_history", versions)


def product_price_history(spark: SparkSession, data: str) -> DataFrame:
    """Reconstruct each source product's price periods, which explain why it maps to multiple dimension rows."""
    return history.compute_price_periods(read_table(spark, data, SOURCE_ORDERS))
