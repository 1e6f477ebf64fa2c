"""Monthly mart reports: one row per customer or craftsman and order creation month."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guildmart.functions.columns import explode_matching_labels, alias_columns
from guildmart.functions.dates import (
    completion_days,
    timestamp_ntz_literal,
    month_label,
)
from guildmart.functions.money import mean_price, platform_income
from guildmart.functions.statuses import STATUS_COUNTERS
from guildmart.operators.joins import lookup_join, with_size_stats
from guildmart.operators.ranking import mode_per_group
from guildmart.tables import CUSTOMER_MART
from guildmart.warehouse.star import (
    Star,
    get_reportable_facts,
    filter_known_customers,
    get_sales_facts,
)

GRAIN = ("customer_id", "report_period")
REPORT_COLUMNS = tuple(column for column in CUSTOMER_MART.columns if column != "id")
# The median is null for months with no completed orders; all other columns are required.
REQUIRED_COLUMNS = tuple(
    column for column in REPORT_COLUMNS if column != "median_time_order_completed"
)


def customer_report(star: Star) -> DataFrame:
    """Aggregate spend, orders, completion time and statuses per customer and month, keeping rows with nulls.

    The top category and craftsman are computed over the customer's full history, so one new order can
    change all of that customer's rows.
    """
    facts = _prepare_report_facts(star, get_sales_facts(star))
    modes = mode_per_group(
        facts,
        ["customer_id"],
        top_product_category="product_type",
        top_craftsman_id="craftsman_id",
    )
    customers = star.customers.withColumn(
        "customer_birthday", F.col("customer_birthday").cast("timestamp_ntz")
    )
    monthly_metrics = _aggregate_monthly_metrics(
        facts, "customer_id"
    ).withColumnRenamed("money", "customer_money")
    return (
        monthly_metrics.join(modes, "customer_id")
        .join(customers, "customer_id")
        .select(*REPORT_COLUMNS)
    )


def craftsman_report(star: Star) -> DataFrame:
    """Aggregate order metrics per craftsman and month, with distinct customers, top category and top customer."""
    facts = _prepare_report_facts(star, get_reportable_facts(star))
    modes = mode_per_group(
        facts,
        ["craftsman_id"],
        top_product_category="product_type",
        top_customer_id="customer_id",
    )
    # Count distinct customers separately, otherwise the median histograms would also be built per customer.
    customer_counts = facts.groupBy("craftsman_id", "month").agg(
        *alias_columns(count_customer="count(DISTINCT customer_id)")
    )
    return (
        _aggregate_monthly_metrics(facts, "craftsman_id")
        .join(customer_counts, ["craftsman_id", "month"])
        .join(modes, "craftsman_id")
        .join(star.craftsmen, "craftsman_id")
        .selectExpr(
            "craftsman_id",
            "report_period",
            "craftsman_name",
            "craftsman_email",
            "money AS order_money",
            "platform_money",
            "count_order",
            "count_customer",
            "avg_price_order",
            "median_time_order_completed",
            *STATUS_COUNTERS,
            "top_product_category",
            "top_customer_id",
        )
    )


def build_order_details(sales: DataFrame, star: Star, *extra_columns: str) -> DataFrame:
    """Return one row per sales fact with a known customer, including all of the report's input columns."""
    customers = star.customers.drop("load_dttm")
    return lookup_join(
        sales, customers, "customer_id", "inner", keys_from=star.facts
    ).select(
        "order_id",
        *customers.columns,
        "craftsman_id",
        "product_id",
        "product_price",
        "product_type",
        completion_days().alias("diff_order_date"),
        "order_status",
        month_label("month").alias("report_period"),
        *extra_columns,
    )


def find_missing_values(report: DataFrame) -> DataFrame:
    """Return one row for each null required column in each customer-month."""
    column_name = explode_matching_labels(
        {column: f"{column} IS NULL" for column in REQUIRED_COLUMNS}
    )
    return report.select(*GRAIN, column_name.alias("column_name"), "count_order")


def compute_report_changes(star: Star, watermark: datetime) -> DataFrame:
    """Return old and new values for customer-months inserted or updated by facts loaded after ``watermark``.

    Both versions are computed in the same aggregation over the affected customers' history.
    """
    is_old = F.col("load_dttm") <= timestamp_ntz_literal(watermark)
    affected_customers = with_size_stats(
        star.facts.where(~is_old).select("customer_id").distinct()
    )
    history = get_sales_facts(star.of_customers(affected_customers))
    columns = {
        "order": "order_id",
        "price": "product_price",
        "category": "product_type",
        "craftsman": "craftsman_id",
    }
    old_columns = {
        f"old_{name}": F.when(is_old, F.col(column)) for name, column in columns.items()
    }
    new_columns = {f"new_{name}": column for name, column in columns.items()}
    facts = star.reusable(
        history.select(
            "customer_id", "month", *alias_columns(**old_columns, **new_columns)
        )
    )

    mode_columns = ["old_category", "new_category", "old_craftsman", "new_craftsman"]
    modes = mode_per_group(
        facts, ["customer_id"], **{column: column for column in mode_columns}
    )
    agg_exprs = {
        "old_count": "nullif(count(old_order), 0)",
        "new_count": "count(*)",
        "old_money": "CAST(sum(old_price) AS decimal(15,2))",
        "new_money": "CAST(sum(new_price) AS decimal(15,2))",
    }
    monthly_metrics = facts.groupBy("customer_id", "month").agg(
        *alias_columns(**agg_exprs)
    )
    return (
        monthly_metrics.join(filter_known_customers(modes, star), "customer_id")
        .where(
            "NOT (old_count <=> new_count AND old_category <=> new_category AND old_craftsman <=> new_craftsman)"
        )
        .withColumns(
            {
                column: F.expr(f"nvl2(old_count, {column}, NULL)")
                for column in ("old_category", "old_craftsman")
            }
        )
        .select(
            "customer_id",
            *alias_columns(
                report_period=month_label("month"),
                action="nvl2(old_count, 'updated', 'inserted')",
            ),
            *agg_exprs,
            *mode_columns,
        )
    )


def _prepare_report_facts(star: Star, facts: DataFrame) -> DataFrame:
    columns = [
        "customer_id",
        "craftsman_id",
        "month",
        "order_status",
        "product_type",
        "product_price",
    ]
    return star.reusable(facts.select(*columns, completion_days().alias("days")))


def _aggregate_monthly_metrics(facts: DataFrame, group_key: str) -> DataFrame:
    """Compute the metrics shared by both marts, pre-aggregating by month and completion time before the shuffle.

    Monthly totals are attached to the histogram row containing the median. Spark's ``median`` would
    build and serialize a hash map for each month, which costs more than all other metrics combined.
    """
    agg_exprs = {
        "cents": "sum(bigint(product_price * 100))",
        "priced": "count(product_price)",
        "count_order": "count(*)",
        "completed": "count(days)",
        **{
            counter: f"count_if({condition})"
            for counter, condition in STATUS_COUNTERS.items()
        },
    }
    histogram = (
        facts.groupBy(group_key, "month", "days")
        .agg(*alias_columns(**agg_exprs))
        .repartition(group_key)
    )
    days_window = Window.partitionBy(group_key, "month").orderBy("days")
    month_window = days_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = alias_columns(
        tied="completed",
        reached=F.sum("completed").over(
            days_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        next_days=F.lead("days").over(days_window),
        **{name: F.sum(name).over(month_window) for name in agg_exprs},
    )
    is_median_row = "completed = 0 OR (2 * (reached - tied) < completed AND completed <= 2 * reached)"
    turnover = "CAST(cents * 0.01BD AS decimal(18,2))"
    derived_columns = alias_columns(
        report_period=month_label("month"),
        money=f"CAST({turnover} AS decimal(15,2))",
        platform_money=platform_income(turnover),
        avg_price_order=mean_price(turnover, "priced"),
        median_time_order_completed="CAST((days + if(completed < 2 * reached, days, next_days)) / 2 AS decimal(10,1))",
    )
    median_rows = histogram.select(group_key, "month", "days", *window_columns).where(
        is_median_row
    )
    return median_rows.select(
        group_key, "month", "count_order", *STATUS_COUNTERS, *derived_columns
    )
