"""Data quality jobs for the source at ``data``. Jobs that take an ``output`` also publish their results there."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from guildmart.functions.columns import union_by_name
from guildmart.operators.joins import lookup_join
from guildmart.quality import profile, rules
from guildmart.quality.profile import CUSTOMER_CHECK, ORDER_CHECK, TableCheck
from guildmart.session import run_concurrently
from guildmart.sources.scratch import frees_scratch
from guildmart.sources.store import open_output_store, read_table, read_tables
from guildmart.tables import (
    CRAFTSMEN,
    CUSTOMERS,
    EXTRACT_TIME,
    PRODUCTS,
    SOURCE_CUSTOMERS,
    SOURCE_ORDERS,
)
from guildmart.warehouse.load import QUARANTINE
from guildmart.warehouse.staging import read_source, stage_source, unloadable_orders

EXTRACT_DAY = EXTRACT_TIME.date()


@frees_scratch
def source_profile(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Report the row count, duplicate counts and birthday range of each source table.

    The duplicate rows of both tables are published together with the two-row report.
    """
    draft = open_output_store(spark, output).draft()

    def run_check(check: TableCheck) -> DataFrame:
        source_df = read_table(spark, data, check.table)
        duplicates_df = draft.replace(
            check.duplicates_report, profile.duplicate_rows(source_df, check.key)
        )
        return profile.profile_table(source_df, duplicates_df, check)

    profiles = run_concurrently(
        spark, partial(run_check, ORDER_CHECK), partial(run_check, CUSTOMER_CHECK)
    )
    report_df = draft.replace("source_profile", union_by_name(profiles))
    draft.commit()
    return report_df


@frees_scratch
def duplicate_orders(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Return source order rows with a duplicate (craftsman, product, order, customer) key."""
    return _publish_duplicates_report(spark, data, output, ORDER_CHECK)


@frees_scratch
def duplicate_customers(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Return source customer rows with a duplicate (id, email, name, birthday) key."""
    return _publish_duplicates_report(spark, data, output, CUSTOMER_CHECK)


def source_column_profile(spark: SparkSession, data: str) -> DataFrame:
    """Profile every source column: null, blank and distinct counts, min/max values and maximum string length."""
    tables = (SOURCE_ORDERS, SOURCE_CUSTOMERS)
    return union_by_name(
        map(profile.column_profile, read_tables(spark, data, *tables), tables)
    )


def source_sample(
    spark: SparkSession, data: str, rows_per_status: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of source orders, stratified by raw status value."""
    return profile.stratified_sample(
        read_table(spark, data, SOURCE_ORDERS), "order_status", rows_per_status, seed
    )


def birthday_outliers(
    spark: SparkSession, data: str, today: date = EXTRACT_DAY
) -> DataFrame:
    """Find customers and craftsmen who have a future birthday, or are under 18 or over 110, as of ``today``."""
    orders_df, customers_df = read_source(spark, data)
    dfs_by_role = {"customer": customers_df, "craftsman": orders_df}
    return union_by_name(
        rules.find_implausible_birthdays(df, role, today)
        for role, df in dfs_by_role.items()
    )


def order_consistency_audit(spark: SparkSession, data: str) -> DataFrame:
    """Find source orders whose status, dates or price would distort the mart's counts, median or amounts."""
    return rules.find_inconsistent_orders(read_table(spark, data, SOURCE_ORDERS))


@frees_scratch
def source_rejects(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Quarantine source orders that cannot be loaded as facts due to an unknown customer or a null in a join key."""
    return open_output_store(spark, output).publish(
        QUARANTINE, unloadable_orders(stage_source(*read_source(spark, data)))
    )


def dimension_key_conflicts(spark: SparkSession, data: str) -> DataFrame:
    """Find natural keys with conflicting values within a single load, which the merge has to resolve."""
    orders_df, customers_df = read_source(spark, data)
    staged_df = stage_source(orders_df, customers_df).orders_with_customer
    buyers_df = lookup_join(
        customers_df, orders_df.select("customer_id").distinct(), "customer_id", "semi"
    )
    dimension_sources = {
        CRAFTSMEN: staged_df,
        PRODUCTS: staged_df,
        CUSTOMERS: buyers_df,
    }
    return union_by_name(
        rules.find_conflicting_keys(df, table)
        for table, df in dimension_sources.items()
    )


def fact_key_collisions(spark: SparkSession, data: str) -> DataFrame:
    """Find distinct orders that merge into one fact row because they share product, craftsman, customer and date."""
    return rules.find_colliding_orders(read_table(spark, data, SOURCE_ORDERS))


def _publish_duplicates_report(
    spark: SparkSession, data: str, output: str | None, check: TableCheck
) -> DataFrame:
    duplicates_df = profile.duplicate_rows(
        read_table(spark, data, check.table), check.key
    )
    return open_output_store(spark, output).publish(
        check.duplicates_report, duplicates_df
    )
