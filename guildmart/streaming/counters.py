"""Consumers that maintain incremental counters. Each batch adds new values and retracts superseded ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildmart.functions.columns import (
    all_not_null,
    as_column,
    first_matching_label,
    alias_columns,
)
from guildmart.functions.dates import month_label, month_number
from guildmart.functions.money import platform_income
from guildmart.functions.statuses import STATUS_COUNTERS, is_unlisted
from guildmart.operators.joins import lookup_join, with_size_stats
from guildmart.operators.ranking import top_n_per_group
from guildmart.session import run_concurrently
from guildmart.sources.store import Draft, Snapshot, Store
from guildmart.streaming.consumer import Consumer
from guildmart.streaming.state import add_to_totals, merge_states, to_signed_deltas
from guildmart.tables import CHANGE_ORDER, CRAFTSMEN, LINE_KEY, ORDER_FEED, PRODUCTS

IS_LATE = "received_at > changed_at + INTERVAL 24 HOURS"


class CustomerMonths(Consumer):
    """Maintains spend and status counts per source customer and month, from each order line's latest state."""

    name = "customer_months"
    LINES = "reported_lines"

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        month = month_number("order_created_date").alias("month")
        state = F.struct(
            *CHANGE_ORDER, "customer_id", month, "order_status", "product_price"
        )
        return feed_df.where(all_not_null(LINE_KEY)).select(
            *LINE_KEY, state.alias("state")
        )

    def apply(self, txn: Draft, batch: DataFrame) -> None:
        group_keys = ["customer_id", "month"]
        deltas_df = to_signed_deltas(
            merge_states(
                txn, self.LINES, batch, LINE_KEY, "max(state)", clustered_by="order_id"
            )
        )
        increments_df = deltas_df.where(all_not_null(group_keys)).selectExpr(
            *group_keys,
            "bigint(sign) AS count_order",
            "nvl2(product_price, sign, 0L) AS priced",
            "CAST(sign * product_price AS decimal(28,2)) AS turnover",
            *(
                f"if({condition}, sign, 0L) AS {counter}"
                for counter, condition in STATUS_COUNTERS.items()
            ),
        )
        add_to_totals(txn, self.name, increments_df, group_keys, clustered_by="month")

    def result(self, snapshot: Snapshot) -> DataFrame:
        monthly_totals_df = snapshot.read(self.name).where("count_order > 0")
        customer_spend = F.expr("CAST(if(priced > 0, turnover, NULL) AS decimal(15,2))")
        return monthly_totals_df.withColumn("customer_money", customer_spend).select(
            "customer_id",
            month_label("month").alias("report_period"),
            "count_order",
            "customer_money",
            platform_income("customer_money").alias("platform_money"),
            *STATUS_COUNTERS,
        )


class DailyStatusCounts(Consumer):
    """Counts the distinct changes per day and status, and those first received more than 24 hours late."""

    name = "daily_status_counts"
    CHANGES = "counted_changes"
    CHANGE_KEY = ("changed_at", *LINE_KEY, "order_status")

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        return feed_df.where(all_not_null(LINE_KEY)).selectExpr(
            *self.CHANGE_KEY, f"struct({IS_LATE} AS is_late) AS state"
        )

    def apply(self, txn: Draft, batch: DataFrame) -> None:
        changed_df = merge_states(
            txn,
            self.CHANGES,
            batch,
            self.CHANGE_KEY,
            "min(state)",
            clustered_by="changed_at",
        )
        increments_df = to_signed_deltas(changed_df).selectExpr(
            "date(changed_at) AS change_day",
            "order_status",
            "bigint(sign) AS changes",
            "if(is_late, sign, 0L) AS late_changes",
        )
        add_to_totals(
            txn,
            self.name,
            increments_df,
            ["change_day", "order_status"],
            clustered_by="change_day",
        )

    def result(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(self.name)


class PopularCraftsmen(Consumer):
    """Maintains the top N craftsmen by new order lines in sliding windows of ``days`` days, starting each midnight.

    Counts only increase, so only a window's current top N and the craftsmen a batch updated need re-ranking.
    """

    name = "popular_craftsmen"
    LINES = "line_windows"
    COUNTS = "window_counts"

    def __init__(self, store: Store, days: int, top_n: int):
        super().__init__(store)
        self.days = days
        self.places = top_n

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        window_starts_expr = (
            f"sequence(date(changed_at) - {self.days - 1}, date(changed_at)) AS state"
        )
        return (
            feed_df.where("order_status = 'created'")
            .selectExpr(*LINE_KEY, "craftsman_id", window_starts_expr)
            .dropna()
        )

    def apply(self, txn: Draft, batch: DataFrame) -> None:
        merge_expr = "sort_array(array_distinct(flatten(collect_set(state))))"
        state_keys = [*LINE_KEY, "craftsman_id"]
        changed_lines_df = merge_states(
            txn, self.LINES, batch, state_keys, merge_expr, clustered_by="order_id"
        )
        new_windows_expr = (
            "explode(array_except(state, coalesce(previous, array()))) AS window_start"
        )
        group_keys = ["window_start", "craftsman_id"]
        increments_df = changed_lines_df.selectExpr(
            new_windows_expr, "craftsman_id", "1L AS new_lines"
        )
        candidates_df = add_to_totals(
            txn, self.COUNTS, increments_df, group_keys, clustered_by="window_start"
        )
        if self.name in txn:
            combined_df = candidates_df.unionByName(
                txn.read(self.name).drop("position")
            )
            candidates_df = combined_df.groupBy(*group_keys).agg(
                *alias_columns(new_lines="max(new_lines)")
            )
        top_craftsmen_df = top_n_per_group(
            candidates_df,
            ["window_start"],
            [F.desc("new_lines"), "craftsman_id"],
            self.places,
        )
        txn.replace(
            self.name,
            top_craftsmen_df.select(
                "window_start", "position", "craftsman_id", "new_lines"
            ),
        )

    def result(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(self.name)


class FeedChecks(Consumer):
    """Counts data quality violations per arrival date and quarantines records that cannot be loaded."""

    name = "feed_checks"
    QUARANTINE = "unloadable_deliveries"

    def __init__(self, store: Store, customers: DataFrame):
        super().__init__(store)
        self.known = with_size_stats(
            customers.select("customer_id")
            .distinct()
            .selectExpr("*", "true AS is_known")
        )

    def apply(self, txn: Draft, batch: DataFrame) -> None:
        quarantine_checks = {
            "null_keys": ~all_not_null(
                [*CRAFTSMEN.natural_key, *PRODUCTS.natural_key, "order_created_date"]
            ),
            "unknown_customers": "is_known IS NULL",
        }
        checks = {
            "deliveries": "true",
            **quarantine_checks,
            "unlisted_statuses": is_unlisted(),
            "future_birthdays": "craftsman_birthday > date(received_at)",
            "late_rows": IS_LATE,
        }
        enriched_df = lookup_join(batch, self.known, "customer_id")
        flags = {
            name: F.when(as_column(check), 1).otherwise(0).cast("bigint")
            for name, check in checks.items()
        }
        increments_df = enriched_df.select(
            *alias_columns(received_day="date(received_at)", **flags)
        )
        rejected_df = enriched_df.select(
            *ORDER_FEED.columns, first_matching_label(quarantine_checks).alias("reason")
        ).where("reason IS NOT NULL")
        run_concurrently(
            self.spark,
            lambda: add_to_totals(
                txn,
                self.name,
                increments_df,
                ["received_day"],
                clustered_by="received_day",
            ),
            lambda: txn.append(self.QUARANTINE, rejected_df),
        )

    def result(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(self.name)
