"""Consumers that maintain order changes, order line state and overdue alerts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildmart.functions.columns import (
    all_not_null,
    first_matching_label,
    alias_columns,
    union_by_name,
)
from guildmart.functions.dates import timestamp_ntz_literal
from guildmart.operators.joins import lookup_join, with_size_stats
from guildmart.operators.ordered import as_of_join
from guildmart.sources.store import Draft, Snapshot, Store
from guildmart.streaming.consumer import Consumer
from guildmart.streaming.state import get_rows_to_recompute
from guildmart.tables import (
    CHANGE_ORDER,
    CUSTOMER_FEED,
    LINE_KEY,
    ORDER_FEED,
    SOURCE_CUSTOMERS,
    SOURCE_ORDERS,
)
from guildmart.warehouse.staging import deduplicate_accounts


class OrderChanges(Consumer):
    """Appends each order change once, dropping duplicates no matter how late they arrive.

    The output table serves as the deduplication state. A duplicate has the same ``changed_at`` as the
    original, so a batch is compared only with the stored changes in its own time range.
    """

    name = "order_changes"

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed.select("changed_at", *SOURCE_ORDERS.columns)

    def apply(self, txn: Draft, batch: DataFrame) -> None:
        new_changes_df = batch.distinct()
        if self.name in txn:
            new_changes_df = new_changes_df.subtract(
                txn.read_for(self.name, batch, ["changed_at", *LINE_KEY])
            )
        txn.append(self.name, new_changes_df, clustered_by="changed_at")

    def result(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(self.name)


class OrderLines(Consumer):
    """Maintains the latest state of every order line; a late-arriving older change never overwrites it."""

    name = "order_lines"
    is_stateful = True
    SET_ASIDE = "rows_without_line"

    def prepare(self, feed: DataFrame) -> DataFrame:
        # Put each row with an incomplete line key in its own group so that it reaches the sink unmerged.
        null_key_seq = F.when(~all_not_null(LINE_KEY), F.col("feed_seq"))
        latest_change = F.max(
            F.struct(*CHANGE_ORDER, *feed.drop(*CHANGE_ORDER).columns)
        )
        agg_exprs = alias_columns(
            newest=latest_change,
            first_changed_at="min(changed_at)",
            deliveries="count(*)",
        )
        return feed.groupBy(*LINE_KEY, null_key_seq.alias("keyless_seq")).agg(
            *agg_exprs
        )

    def apply(self, txn: Draft, batch: DataFrame) -> None:
        latest_df = batch.select("newest.*", "first_changed_at", "deliveries")
        lines_df = latest_df.select(
            *SOURCE_ORDERS.columns, "changed_at", "first_changed_at", "deliveries"
        )
        txn.upsert(self.name, lines_df.where(all_not_null(LINE_KEY)), LINE_KEY)
        txn.append(
            self.SET_ASIDE,
            latest_df.where(~all_not_null(LINE_KEY)).select(*ORDER_FEED.columns),
        )

    def result(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(self.name)


class OverdueOrders(Consumer):
    """Maintains alerts for order lines that were neither done nor cancelled within ``days`` of creation.

    Deadlines are checked against the feed's latest event time, not the wall clock. An alert is
    retracted if a late-arriving event shows that the line was closed on time.
    """

    name = "overdue_orders"
    is_stateful = True
    DEADLINES = "line_deadlines"

    def __init__(self, store: Store, days: int):
        super().__init__(store)
        self.days = days

    def prepare(self, feed: DataFrame) -> DataFrame:
        creation_expr = "struct(changed_at, feed_seq, craftsman_id, customer_id)"
        return feed.groupBy(*LINE_KEY).agg(
            *alias_columns(
                created=f"min(if(order_status = 'created', {creation_expr}, NULL))",
                closed_at="min(if(order_status IN ('done', 'cancelled'), changed_at, NULL))",
                last_change="max(changed_at)",
            )
        )

    def apply(self, txn: Draft, batch: DataFrame) -> None:
        prev_feed_time = datetime.fromisoformat(
            txn.properties.get("feed_time", datetime.min.isoformat())
        )
        feed_time = max(
            prev_feed_time,
            batch.selectExpr("max(last_change)").first()[0] or prev_feed_time,
        )
        txn.properties["feed_time"] = feed_time.isoformat()

        lines_df = batch.where(all_not_null([*LINE_KEY, "created"])).selectExpr(
            *LINE_KEY,
            "created.craftsman_id",
            "created.customer_id",
            "created.changed_at AS created_at",
            f"created.changed_at + INTERVAL {self.days} DAYS AS deadline",
            "closed_at",
        )
        deadline = F.col("deadline")
        upserted_df = txn.upsert(
            self.DEADLINES, lines_df, LINE_KEY, clustered_by="deadline"
        )
        already_due_df = upserted_df.where(
            deadline <= timestamp_ntz_literal(prev_feed_time)
        )
        newly_due_df = txn.read(self.DEADLINES).where(
            (deadline > timestamp_ntz_literal(prev_feed_time))
            & (deadline <= timestamp_ntz_literal(feed_time))
        )
        overdue_df = already_due_df.union(newly_due_df).where(
            "closed_at IS NULL OR closed_at > deadline"
        )
        txn.upsert(self.name, overdue_df, LINE_KEY, remove=already_due_df)

    def result(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(self.name)


class OrdersWithCustomer(Consumer):
    """Enriches each order change with point-in-time customer attributes.

    A stream-stream join cannot retract a row when a customer change arrives late. Instead, such a
    change reprocesses that customer's stored orders from its event time onward. Orders that precede
    a customer's first change in the feed fall back to the source extract.
    """

    name = "orders_with_customer"
    feeds = (ORDER_FEED, CUSTOMER_FEED)
    VERSIONS = "customer_versions"
    ORDER_COLUMNS = ("feed_seq", "changed_at", *LINE_KEY, "order_status", "customer_id")

    def __init__(self, store: Store, extract: DataFrame):
        super().__init__(store)
        self.attributes = F.struct(*SOURCE_CUSTOMERS.columns[1:])
        self.extract = with_size_stats(
            deduplicate_accounts(extract).select(
                "customer_id", self.attributes.alias("extracted")
            )
        )

    def prepare(self, orders_df: DataFrame, customers_df: DataFrame) -> DataFrame:
        versions_df = customers_df.select(
            "customer_id", *CHANGE_ORDER, self.attributes.alias("version")
        )
        return union_by_name(
            [
                orders_df.select(*self.ORDER_COLUMNS),
                versions_df.where("customer_id IS NOT NULL"),
            ]
        )

    def apply(self, txn: Draft, batch: DataFrame) -> None:
        customer_changes_df = batch.where("version IS NOT NULL").select(
            "customer_id", *CHANGE_ORDER, "version"
        )
        customer_changes_df = txn.append(self.VERSIONS, customer_changes_df)
        orders_df = batch.where("version IS NULL").select(*self.ORDER_COLUMNS)
        if self.name in txn:
            change_times_df = customer_changes_df.selectExpr(
                "customer_id", "changed_at AS moment"
            )
            stored_orders_df = txn.read(self.name).select(*self.ORDER_COLUMNS)
            orders_df = orders_df.unionByName(
                get_rows_to_recompute(change_times_df, stored_orders_df, "changed_at")
            )

        versions_df = txn.read_for(self.VERSIONS, batch, ["customer_id"])
        joined_df = as_of_join(
            orders_df, versions_df, "customer_id", *CHANGE_ORDER, "version"
        )
        origin = first_matching_label(
            {
                "feed": "version IS NOT NULL",
                "extract": "extracted IS NOT NULL",
                "none": "true",
            }
        )
        enriched_df = (
            lookup_join(joined_df, self.extract, "customer_id", keys_from=orders_df)
            .withColumn("customer", F.coalesce("version", "extracted"))
            .select(*self.ORDER_COLUMNS, "customer.*", origin.alias("origin"))
        )
        txn.upsert(self.name, enriched_df, ["feed_seq"], clustered_by="changed_at")

    def result(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(self.name)
