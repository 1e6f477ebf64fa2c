"""Order fulfilment metrics: completion time, ageing, backlog and status transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guildmart.functions.columns import all_not_null, alias_columns
from guildmart.functions.dates import (
    completion_days,
    month_label,
    month_number,
    seconds_between,
)
from guildmart.functions.money import total_money
from guildmart.functions.statuses import is_open
from guildmart.operators.calendars import fill_missing_periods
from guildmart.operators.joins import lookup_join
from guildmart.operators.ordered import OrderedRows, Previous, compute_exact_medians
from guildmart.tables import CHANGE_ORDER, LINE_KEY
from guildmart.warehouse.star import priced


def compute_completion_percentiles(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute exact percentiles of days to completion per creation month and category.

    Durations are integers, so the per-group histogram maintained by ``percentile`` stays small.
    """
    durations = facts.select(
        "product_id",
        *alias_columns(
            month=month_number("order_created_date"), days=completion_days()
        ),
    )
    with_category = lookup_join(
        durations.dropna(),
        products.select("product_id", "product_type"),
        "product_id",
        "inner",
    )
    agg_exprs = alias_columns(
        completed_orders="count(*)",
        spread="percentile(days, array(0.5, 0.9, 0.99))",
        mean_days="avg(days)",
        max_days="max(days)",
    )
    return (
        with_category.groupBy("month", "product_type")
        .agg(*agg_exprs)
        .select(
            month_label("month").alias("report_period"),
            "product_type",
            "completed_orders",
            *alias_columns(
                p50_days="spread[0]", p90_days="spread[1]", p99_days="spread[2]"
            ),
            "mean_days",
            "max_days",
        )
    )


def compute_order_ageing(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Summarize each craftsman's open orders by status and age bucket as of the latest load date."""
    as_of_date = facts.selectExpr("CAST(max(load_dttm) AS date)").scalar()
    open_orders = priced(
        facts.where(is_open() & all_not_null(["craftsman_id", "order_created_date"])),
        products,
    )
    return (
        open_orders.withColumn("age", F.datediff(as_of_date, "order_created_date"))
        .groupBy("craftsman_id", "order_status")
        .agg(
            *alias_columns(
                open_orders="count(*)",
                up_to_7_days="count_if(age <= 7)",
                days_8_to_30="count_if(age > 7 AND age <= 30)",
                days_31_to_90="count_if(age > 30 AND age <= 90)",
                over_90_days="count_if(age > 90)",
                oldest_order_id="min(struct(order_created_date, order_id)).order_id",
                oldest_age_days="max(age)",
                open_money=total_money(),
            )
        )
    )


def compute_daily_backlog(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute daily counts of opened, completed and still-open orders, plus the value of the backlog.

    The backlog is a running sum of +1 creation and -1 completion events, which avoids exploding each
    order into one row per open day. Orders that were closed without a completion date, or completed
    before they were created, have no valid interval and are excluded.
    """
    has_valid_interval = F.coalesce(completion_days() >= 0, is_open()) & F.isnotnull(
        "order_created_date"
    )
    events = priced(facts.where(has_valid_interval), products).selectExpr(
        "product_price",
        "stack(2, order_created_date, 1, order_completion_date, -1) AS (calendar_day, step)",
    )
    agg_exprs = alias_columns(
        opened="count_if(step = 1)",
        completed="count_if(step = -1)",
        inflow="sum(step * product_price)",
    )
    daily_totals = (
        events.where("calendar_day IS NOT NULL").groupBy("calendar_day").agg(*agg_exprs)
    )
    running_window = Window.orderBy("calendar_day")
    return fill_missing_periods(daily_totals, "calendar_day").select(
        "calendar_day",
        "opened",
        "completed",
        F.sum(F.expr("opened - completed")).over(running_window).alias("open_orders"),
        F.sum("inflow").over(running_window).cast("decimal(20,2)").alias("open_money"),
    )


def compute_status_transitions(feed: DataFrame) -> DataFrame:
    """Count order line status transitions and measure the time spent in the preceding status."""
    status_events = feed.select(*LINE_KEY, *CHANGE_ORDER, "order_status").dropna()
    transitions = (
        OrderedRows.of(status_events, LINE_KEY, CHANGE_ORDER)
        .scan(from_status=Previous("order_status"))
        .where("NOT from_status <=> order_status")
        .scan(entered_at=Previous("changed_at"))
        .rows.where("from_status IS NOT NULL")
        .select(
            "from_status",
            *alias_columns(
                to_status="order_status",
                seconds=seconds_between("entered_at", "changed_at"),
            ),
        )
    )
    outgoing_count = F.sum("rows").over(Window.partitionBy("from_status"))
    return compute_exact_medians(
        transitions, ["from_status", "to_status"], "seconds"
    ).select(
        "from_status",
        "to_status",
        *alias_columns(
            transitions="rows",
            share=F.col("rows") / outgoing_count,
            median_seconds="double(median)",
            max_seconds="double(maximum)",
        ),
    )
