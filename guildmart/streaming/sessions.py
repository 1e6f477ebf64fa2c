"""Shopping sessions, recomputed whenever a late event extends a session or merges two."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guildmart.functions.columns import all_not_null, alias_columns
from guildmart.functions.dates import seconds_between
from guildmart.functions.money import total_money
from guildmart.operators.joins import lookup_join
from guildmart.sources.store import Draft, Snapshot, Store
from guildmart.streaming.consumer import Consumer
from guildmart.streaming.state import merge_states, get_rows_to_recompute
from guildmart.tables import LINE_KEY


def sessionize(events_df: DataFrame, pause_minutes: int) -> DataFrame:
    """Group each customer's events into sessions, splitting on inactivity gaps longer than ``pause_minutes``.

    Events are bucketed into time slots as long as the gap, so only a slot's first event can start
    a session. The window function therefore runs over a customer's slots, whose number per year
    is bounded, rather than over individual events.
    """
    slot = F.floor(
        seconds_between("TIMESTAMP_NTZ '1970-01-01'", "changed_at")
        / (60 * pause_minutes)
    )
    bucketed_df = events_df.withColumn("slot", slot.cast("bigint"))
    slots_df = bucketed_df.groupBy("customer_id", "slot").agg(
        *alias_columns(first="min(changed_at)", last="max(changed_at)")
    )

    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    new_session_start = F.expr(
        f"if(first <= before + INTERVAL {pause_minutes} MINUTES, NULL, first)"
    )
    session_starts_df = slots_df.withColumn(
        "before", F.lag("last").over(customer_window)
    ).select(
        "customer_id",
        "slot",
        F.max(new_session_start).over(customer_window).alias("session_start"),
    )
    agg_exprs = alias_columns(
        session_end="max(changed_at)",
        lines="count(*)",
        orders="count(DISTINCT order_id)",
        money=total_money(),
    )
    return (
        lookup_join(bucketed_df, session_starts_df, ["customer_id", "slot"])
        .groupBy("customer_id", "session_start")
        .agg(*agg_exprs)
    )


class CustomerSessions(Consumer):
    """Sessionizes new order lines, recomputing each customer's sessions from their earliest event in the batch."""

    name = "customer_sessions"
    EVENTS = "session_events"
    EVENT_KEY = ("customer_id", *LINE_KEY, "changed_at")

    def __init__(self, store: Store, pause_minutes: int):
        super().__init__(store)
        self.pause_minutes = pause_minutes

    def prepare(self, feed: DataFrame) -> DataFrame:
        created_df = feed.where("order_status = 'created'").where(
            all_not_null(self.EVENT_KEY)
        )
        return created_df.selectExpr(*self.EVENT_KEY, "struct(product_price) AS state")

    def apply(self, txn: Draft, batch: DataFrame) -> None:
        events_df = merge_states(
            txn,
            self.EVENTS,
            batch,
            self.EVENT_KEY,
            "max(state)",
            clustered_by="changed_at",
        )
        affected_sessions_df = None
        if self.name in txn:
            event_times_df = events_df.selectExpr("customer_id", "changed_at AS moment")
            lookback_times_df = event_times_df.withColumn(
                "moment", F.expr(f"moment - INTERVAL {self.pause_minutes} MINUTES")
            )
            affected_sessions_df = get_rows_to_recompute(
                lookback_times_df, txn.read(self.name), "session_end"
            )
            session_starts_df = affected_sessions_df.selectExpr(
                "customer_id", "session_start AS moment"
            )
            events_df = get_rows_to_recompute(
                event_times_df.union(session_starts_df),
                txn.read(self.EVENTS),
                "changed_at",
            )
        sessions_df = sessionize(
            events_df.select(*self.EVENT_KEY, "state.product_price"), self.pause_minutes
        )
        key_cols = ["customer_id", "session_start"]
        txn.upsert(
            self.name,
            sessions_df,
            key_cols,
            remove=affected_sessions_df,
            clustered_by="session_end",
        )

    def result(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(self.name)
