"""Customer activity over time.

Facts are first aggregated to one row per customer and month, so each customer's window partition
has at most one row per calendar month, regardless of order volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guildmart.functions.columns import alias_columns
from guildmart.functions.dates import month_label
from guildmart.functions.money import total_money
from guildmart.operators.calendars import fill_missing_periods
from guildmart.warehouse.star import priced, get_purchases


def compute_spend_trend(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each customer's monthly spend, month-over-month change, rolling 3-month total and running total.

    Window frames range over calendar months rather than rows, so months without orders count as zero spend.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("month")

    def sum_spend(start: int, end: int) -> Column:
        return F.coalesce(
            F.sum("money").over(customer_window.rangeBetween(start, end)), F.lit(0)
        )

    metrics = {
        "money_change": F.col("money") - sum_spend(-1, -1),
        "money_3_months": sum_spend(-2, 0),
        "money_to_date": sum_spend(Window.unboundedPreceding, 0),
    }
    return _aggregate_customer_months(facts, products).select(
        "customer_id",
        month_label("month").alias("report_period"),
        "count_order",
        "money",
        *(metric.cast("decimal(20,2)").alias(name) for name, metric in metrics.items()),
        (F.col("month") - F.lag("month").over(customer_window)).alias(
            "months_since_previous"
        ),
    )


def compute_cohort_retention(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute retention, order count and spend by cohort (first order month) and months since first order."""
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_activity = (
        _aggregate_customer_months(facts, products)
        .withColumn("first_month", first_month)
        .groupBy("first_month", *alias_columns(months_since="month - first_month"))
        .agg(
            *alias_columns(
                active_customers="count(*)",
                count_order="sum(count_order)",
                money=total_money("money"),
            )
        )
    )
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("first_month"))
    return cohort_activity.select(
        month_label("first_month").alias("cohort"),
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / cohort_size).alias("retention"),
        "count_order",
        "money",
    )


def compute_monthly_customer_flows(facts: DataFrame) -> DataFrame:
    """Count active customers (new, retained and returning) and lapsed customers per month."""
    month_gap = F.col("month") - F.lag("month").over(
        Window.partitionBy("customer_id").orderBy("month")
    )
    count_exprs = {
        "active_customers": "count(*)",
        "new_customers": "count_if(pause IS NULL)",
        "retained_customers": "count_if(pause = 1)",
        "returning_customers": "count_if(pause > 1)",
    }
    customer_months = (
        get_purchases(facts)
        .select("customer_id", "month")
        .distinct()
        .withColumn("pause", month_gap)
    )
    monthly_counts = fill_missing_periods(
        customer_months.groupBy("month").agg(*alias_columns(**count_exprs)), "month"
    )
    lapsed = F.lag("active_customers", default=0).over(Window.orderBy("month")) - F.col(
        "retained_customers"
    )
    return monthly_counts.select(
        month_label("month").alias("report_period"),
        *count_exprs,
        lapsed.alias("lapsed_customers"),
    )


def _aggregate_customer_months(facts: DataFrame, products: DataFrame) -> DataFrame:
    agg_exprs = alias_columns(count_order="count(*)", money=total_money())
    return (
        priced(get_purchases(facts), products)
        .groupBy("customer_id", "month")
        .agg(*agg_exprs)
    )
