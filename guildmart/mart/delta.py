"""Detect warehouse changes since a watermark and measure their impact on the mart."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from guildmart.functions.columns import alias_columns, union_by_name
from guildmart.functions.dates import timestamp_ntz_literal, month_label, month_number
from guildmart.functions.money import total_money
from guildmart.operators.joins import lookup_join, with_size_stats
from guildmart.operators.ordered import OrderedRows, Previous
from guildmart.tables import (
    CRAFTSMEN,
    CUSTOMERS,
    DIMENSIONS,
    FACTS,
    PRODUCTS,
    WAREHOUSE_TABLES,
    WarehouseTable,
)
from guildmart.warehouse.star import (
    Star,
    filter_known_customers,
    priced,
    get_sales_facts,
)

NEW_ROW_COUNTS = {
    FACTS: "new_facts",
    CRAFTSMEN: "new_craftsmen",
    PRODUCTS: "new_products",
    CUSTOMERS: "new_customers",
}
CHANGE_FLAGS = (
    "fact_changed",
    "craftsman_changed",
    "customer_changed",
    "product_changed",
)
_ANY_CHANGE = " OR ".join(CHANGE_FLAGS)


def is_after_watermark(watermark: datetime) -> Column:
    """Match rows loaded strictly after the watermark. Comparing to a literal allows Parquet predicate pushdown."""
    return F.col("load_dttm") > timestamp_ntz_literal(watermark)


def count_new_rows(star: Star, watermark: datetime) -> DataFrame:
    """Return one row with each table's count of rows loaded after ``watermark``, and their overall ``newest_stamp``."""
    load_timestamps = union_by_name(
        star.rows(table)
        .where(is_after_watermark(watermark))
        .selectExpr(f"'{table.name}' AS table_name", "load_dttm")
        for table in WAREHOUSE_TABLES
    )
    counts = {
        name: f"count_if(table_name = '{table.name}')"
        for table, name in NEW_ROW_COUNTS.items()
    }
    return load_timestamps.agg(*alias_columns(newest_stamp="max(load_dttm)", **counts))


def with_change_flags(facts: DataFrame, star: Star, watermark: datetime) -> DataFrame:
    """Add :data:`CHANGE_FLAGS`: whether a fact, or a dimension row it references, was loaded after ``watermark``.

    A predicate across four joined tables cannot be pushed down. Joining only each dimension's changed ids
    allows pushdown, and there are usually few enough of them to avoid shuffling the facts.
    """
    return _with_dimension_flags(
        facts.withColumn("fact_changed", is_after_watermark(watermark)),
        star,
        watermark,
        DIMENSIONS,
    )


def changed_facts(star: Star, watermark: datetime) -> DataFrame:
    """Return the sales facts that were loaded after ``watermark`` or reference a dimension row that was."""
    changed = with_change_flags(star.facts, star, watermark).where(_ANY_CHANGE)
    return get_sales_facts(star.with_facts(star.reusable(changed)))


def find_changed_customers(
    star: Star, watermark: datetime, new_row_counts: Row
) -> DataFrame:
    """Return the customer ids to recompute, including duplicates, given the result of :func:`count_new_rows`.

    Changed customer rows supply their ids directly, and new facts are found with a pushed-down filter. For
    older facts only the key columns are read, and only if a product or craftsman changed.
    """
    changed_keys = star.facts.where(is_after_watermark(watermark)).select(
        *FACTS.natural_key
    )
    if changed_dimensions := [
        table
        for table in (PRODUCTS, CRAFTSMEN)
        if new_row_counts[NEW_ROW_COUNTS[table]]
    ]:
        flagged = _with_dimension_flags(
            star.facts.select(*FACTS.natural_key), star, watermark, changed_dimensions
        )
        affected_facts = flagged.where(
            " OR ".join(f"{table.entity}_changed" for table in changed_dimensions)
        )
        changed_keys = changed_keys.union(affected_facts.select(*FACTS.natural_key))
    customer_ids = get_sales_facts(star.with_facts(star.reusable(changed_keys))).select(
        "customer_id"
    )
    return customer_ids.union(
        star.customers.where(is_after_watermark(watermark)).select("customer_id")
    )


def build_refresh_plan(star: Star, watermark: datetime) -> DataFrame:
    """Return each changed customer, whether they were in the mart as of ``watermark``, and their history size."""
    facts = with_change_flags(get_sales_facts(star), star, watermark)
    customers = facts.groupBy("customer_id").agg(
        *alias_columns(
            kind="if(bool_and(fact_changed), 'new', 'known')",
            changed_facts=f"count_if({_ANY_CHANGE})",
            history_facts="count(*)",
            history_months="count(DISTINCT month)",
        )
    )
    return filter_known_customers(customers.where("changed_facts > 0"), star)


def compute_change_impact(star: Star, watermark: datetime) -> DataFrame:
    """For each changed dimension row, count its facts, their customers, and all report rows of those customers."""
    id_columns = [table.id_column for table in DIMENSIONS]
    flagged = with_change_flags(get_sales_facts(star), star, watermark)
    facts = star.reusable(flagged.select(*id_columns, "month", *CHANGE_FLAGS))
    month_counts = facts.groupBy("customer_id").agg(
        *alias_columns(months="count(DISTINCT month)")
    )

    stack_args = ", ".join(
        f"'{table.entity}', {table.id_column}, {table.entity}_changed"
        for table in DIMENSIONS
    )
    fact_counts = (
        facts.selectExpr(
            "customer_id",
            f"stack({len(id_columns)}, {stack_args}) AS (dimension, dimension_id, changed)",
        )
        .where("changed")
        .groupBy("dimension", "dimension_id", "customer_id")
        .count()
    )
    customer_impact = lookup_join(
        fact_counts,
        with_size_stats(filter_known_customers(month_counts, star)),
        "customer_id",
        "inner",
        keys_from=star.facts,
    )
    changed_rows = (
        star.rows(table)
        .where(is_after_watermark(watermark))
        .select(
            *alias_columns(
                dimension=F.lit(table.entity),
                dimension_id=table.id_column,
                count="0L",
                months="0L",
            )
        )
        for table in DIMENSIONS
    )
    aggregations = alias_columns(
        facts="sum(count)", customers="count(customer_id)", report_rows="sum(months)"
    )
    return (
        union_by_name([customer_impact, *changed_rows])
        .groupBy("dimension", "dimension_id")
        .agg(*aggregations)
    )


def count_facts_by_refresh(star: Star, load_log: DataFrame) -> DataFrame:
    """Count sales facts per interval between logged watermarks, including the open interval after the last one.

    Intervals are keyed by ``from_mark``, the last watermark strictly before a load timestamp. It is looked up
    in a single timeline of watermarks and distinct timestamps to avoid a range join of facts and intervals.
    """
    watermarks = load_log.selectExpr("load_dttm", "load_dttm AS mark")
    timestamps = (
        union_by_name([watermarks, star.facts.select("load_dttm")])
        .groupBy("load_dttm")
        .agg(*alias_columns(to_mark="max(mark)"))
    )
    timeline = (
        OrderedRows.of(timestamps, [], ["load_dttm"])
        .scan(from_mark=Previous("to_mark"))
        .rows
    )

    interval_lookup = with_size_stats(timeline.select("load_dttm", "from_mark"))
    facts = lookup_join(
        get_sales_facts(star), interval_lookup, "load_dttm", keys_from=star.facts
    )
    customer_intervals = facts.groupBy("customer_id", "from_mark").agg(
        *alias_columns(facts="count(*)", money="sum(product_price)")
    )
    is_first = (
        F.row_number().over(Window.partitionBy("customer_id").orderBy("from_mark")) == 1
    )
    union_inputs = [
        filter_known_customers(
            customer_intervals.withColumn("is_first", is_first), star
        ),
        timeline.where("to_mark IS NOT NULL").select("from_mark", "to_mark"),
        load_log.agg(*alias_columns(from_mark="max(load_dttm)")),
    ]
    aggregations = alias_columns(
        to_mark="max(to_mark)",
        facts="coalesce(sum(facts), 0)",
        customers="count(customer_id)",
        new_customers="count_if(is_first)",
        money=total_money("money"),
    )
    return union_by_name(union_inputs).groupBy("from_mark").agg(*aggregations)


def compute_load_lag(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate fact counts and money by order creation month and the lag, in calendar months, to their last load."""
    created_month = month_number("order_created_date")
    totals_by_lag = (
        priced(facts.where("order_created_date IS NOT NULL"), products)
        .groupBy(
            *alias_columns(
                month=created_month,
                months_late=month_number("load_dttm") - created_month,
            )
        )
        .agg(*alias_columns(facts="count(*)", money=total_money()))
    )
    month_window = Window.partitionBy("month")
    cumulative_share = F.sum("facts").over(month_window.orderBy("months_late")) / F.sum(
        "facts"
    ).over(month_window)
    return totals_by_lag.select(
        *alias_columns(report_period=month_label("month")),
        "months_late",
        "facts",
        "money",
        *alias_columns(settled_share=cumulative_share),
    )


def _with_dimension_flags(
    df: DataFrame, star: Star, watermark: datetime, tables: Sequence[WarehouseTable]
) -> DataFrame:
    for table in tables:
        flag = f"{table.entity}_changed"
        changed_rows = star.rows(table).where(is_after_watermark(watermark))
        changed_ids = with_size_stats(
            changed_rows.selectExpr(table.id_column, f"true AS {flag}")
        )
        df = lookup_join(
            df, changed_ids, table.id_column, keys_from=star.facts
        ).withColumn(flag, F.isnotnull(flag))
    return df
