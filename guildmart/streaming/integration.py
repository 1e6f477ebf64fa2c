"""End-to-end streaming pipeline: merge the order and customer feeds into the warehouse, then refresh the mart."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guildmart.functions.columns import all_not_null, alias_columns, union_by_name
from guildmart.mart.refresh import refresh_mart, restore_mart
from guildmart.mart.storage import read_mart_rows
from guildmart.operators.joins import (
    lookup_join,
    with_size_stats,
    build_join_prefilter,
    find_missing_keys,
)
from guildmart.session import BackgroundRunner, run_concurrently
from guildmart.sources.scratch import materialize
from guildmart.sources.store import Draft, Snapshot, Store
from guildmart.streaming.consumer import Consumer
from guildmart.streaming.merges import batch_writer, key_map_for, merge_changes
from guildmart.streaming.state import merge_states, get_rows_to_recompute
from guildmart.tables import (
    CHANGE_ORDER,
    CUSTOMER_FEED,
    CUSTOMERS,
    DIMENSIONS,
    FACTS,
    ORDER_FEED,
    WarehouseTable,
)
from guildmart.warehouse.staging import (
    ACCOUNT_COLUMNS,
    KeyMaps,
    deduplicate_accounts,
    with_warehouse_ids,
)
from guildmart.warehouse.writer import WarehouseWriter

_ORDER_DIMENSIONS = tuple(table for table in DIMENSIONS if table is not CUSTOMERS)
# In this module ``customer_id`` is the source account id, and ``dwh_customer_id`` the warehouse surrogate key.
_CUSTOMER_DAY_KEY = ("customer_id", "order_created_date")
_PURCHASE_KEY = ("dwh_product_id", "dwh_craftsman_id", "order_created_date")
_REQUIRED_ORDER_COLUMNS = (
    *_CUSTOMER_DAY_KEY,
    *(column for table in _ORDER_DIMENSIONS for column in table.natural_key),
)
# An order carries craftsman and product attributes as of its creation date, however late its status changes.
_ORDER_RECENCY = ("order_created_date", "order_id", *CHANGE_ORDER)


class FeedsToMart(Consumer):
    """Merges both feeds into the dimensions and facts, and refreshes the mart after every batch.

    An order is attributed to the customer version in effect at the start of the order date, based on the feed
    and, before that, the source extract; the fallback is the earliest known version. If a late-arriving update
    changes the attribution, the order's fact is reassigned. Apart from generated ids and timestamps, the
    warehouse therefore depends only on the records received, not on arrival order or batch boundaries.

    An order with an unknown customer stays pending and is loaded by the batch in which the customer arrives.
    Rows that could never be loaded are quarantined. A refresh runs while the next batch is being merged.
    """

    name = "feeds_to_mart"
    feeds = (ORDER_FEED, CUSTOMER_FEED)
    VERSIONS = "account_versions"
    BOOKINGS = "order_bookings"
    WAITING = "orders_awaiting_customer"
    QUARANTINE = "unloadable_deliveries"

    def __init__(self, warehouse: Store, mart: Store, extract: DataFrame):
        super().__init__(warehouse)
        self.mart = mart
        self.mart_work = BackgroundRunner()
        self.version = F.struct(*CHANGE_ORDER, *ACCOUNT_COLUMNS).alias("version")
        valid_accounts_df = deduplicate_accounts(extract).where(
            all_not_null(CUSTOMERS.natural_key)
        )
        # A null timestamp makes an extracted account sort before any change in the feed.
        baseline_df = valid_accounts_df.selectExpr(
            "*", "CAST(NULL AS timestamp_ntz) AS changed_at", "bigint(NULL) AS feed_seq"
        )
        self.extract = with_size_stats(baseline_df.select("customer_id", self.version))

    def restore_mart(self, logged: str) -> None:
        """Start restoring a missing mart for the load log at ``logged``; the first refresh waits for it."""
        self.mart_work.start(
            restore_mart, self.spark, self.store.location, logged, self.mart.location
        )

    def prepare(self, orders: DataFrame, customers: DataFrame) -> DataFrame:
        return union_by_name(
            [
                orders.selectExpr("*", "true AS is_order"),
                customers.selectExpr("*", "false AS is_order"),
            ]
        )

    def apply(self, txn: Draft, batch: DataFrame) -> None:
        is_valid = F.when(
            F.col("is_order"), all_not_null(_REQUIRED_ORDER_COLUMNS)
        ).otherwise(all_not_null(CUSTOMERS.natural_key))
        valid_df = batch.where(is_valid)
        customer_updates_df = valid_df.where("NOT is_order").select(
            "customer_id", self.version
        )
        orders, retried_df = (
            valid_df.where("is_order").select(*ORDER_FEED.columns),
            None,
        )
        if self.WAITING in txn:
            retried_df = lookup_join(
                txn.read(self.WAITING),
                customer_updates_df.select("customer_id").distinct(),
                "customer_id",
                "semi",
            )
            orders = orders.unionByName(retried_df)
        writer, orders, versions_df, _ = run_concurrently(
            self.spark,
            partial(batch_writer, txn, batch),
            partial(materialize, orders),
            partial(self._add_versions, txn, customer_updates_df, valid_df),
            partial(txn.append, self.QUARANTINE, batch.where(~is_valid)),
        )

        # Many steps read the matched orders. Unlike the known accounts, the unknown ones can usually be broadcast.
        unknown_accounts_df = materialize(
            find_missing_keys(orders, versions_df, "customer_id")
        )
        matched_df, pending_df = (
            lookup_join(orders, unknown_accounts_df, "customer_id", join_type)
            for join_type in ("anti", "semi")
        )
        key_maps, affected_bookings_df, _ = run_concurrently(
            self.spark,
            partial(self._merge_dimensions, writer, matched_df, versions_df),
            partial(self._reopened_bookings, txn, versions_df),
            partial(
                txn.upsert, self.WAITING, pending_df, ["feed_seq"], remove=retried_df
            ),
        )
        self._merge_facts(
            writer,
            self._book(txn, matched_df, affected_bookings_df, versions_df, key_maps),
        )

    def after_batch(self) -> None:
        self.mart_work.start(
            refresh_mart, self.spark, self.store.location, self.mart.location
        )

    def after_run(self) -> None:
        self.mart_work.wait()

    def result(self, snapshot: Snapshot) -> DataFrame:
        # A run that processed no new batch has not refreshed the mart yet.
        refresh_mart(self.spark, self.store.location, self.mart.location)
        return read_mart_rows(self.mart.snapshot())

    def _add_versions(
        self, txn: Draft, customer_updates_df: DataFrame, batch: DataFrame
    ) -> DataFrame:
        """Append the customer updates and return all versions of the batch's accounts; ``is_new`` flags the updates."""
        history_dfs = [
            self.extract.transform(build_join_prefilter(batch, ["customer_id"]))
        ]
        if self.VERSIONS in txn:
            history_dfs.append(txn.read_for(self.VERSIONS, batch, ["customer_id"]))
        existing_versions_df = lookup_join(
            union_by_name(history_dfs),
            batch.select("customer_id").distinct(),
            "customer_id",
            "semi",
        )
        new_versions_df = txn.append(self.VERSIONS, customer_updates_df).selectExpr(
            "*", "true AS is_new"
        )
        return materialize(
            existing_versions_df.selectExpr("*", "false AS is_new").unionByName(
                new_versions_df
            )
        )

    def _merge_dimensions(
        self, writer: WarehouseWriter, orders: DataFrame, versions_df: DataFrame
    ) -> KeyMaps:
        """Upsert the customer updates and the dimension rows that the orders reference; return the key maps.

        An account from the source extract is loaded only once it has an order.
        """

        def merge_dimension(table: WarehouseTable) -> DataFrame:
            if table is not CUSTOMERS:
                merge_changes(writer, table, orders, _ORDER_RECENCY)
                return key_map_for(writer.draft, table, orders)
            extracted_df = versions_df.where("version.changed_at IS NULL")
            accounts_with_orders_df = extracted_df.join(
                orders.select("customer_id").distinct(), "customer_id", "semi"
            )
            merge_changes(
                writer,
                table,
                versions_df.where("is_new")
                .unionByName(accounts_with_orders_df)
                .select("version.*"),
            )
            return key_map_for(writer.draft, table, versions_df.select("version.*"))

        key_maps = run_concurrently(
            self.spark, *(partial(merge_dimension, table) for table in DIMENSIONS)
        )
        return dict(zip(DIMENSIONS, key_maps, strict=True))

    def _reopened_bookings(
        self, txn: Draft, versions_df: DataFrame
    ) -> DataFrame | None:
        """Return the bookings that a customer update may affect.

        These are the account's bookings on or after the update's date, or all of them if it is the earliest version.
        """
        if self.BOOKINGS not in txn:
            return None
        earliest_version_aggs = alias_columns(
            new="min(version) FILTER (WHERE is_new)",
            old="min(version) FILTER (WHERE NOT is_new)",
        )
        updated_accounts_df = (
            versions_df.groupBy("customer_id").agg(*earliest_version_aggs).dropna()
        )
        cutoff_dates_df = updated_accounts_df.selectExpr(
            "customer_id",
            "if(new < old, DATE '0001-01-01', date(new.changed_at)) AS moment",
        )
        bookings_df = txn.read(self.BOOKINGS).select(
            "customer_id", *_PURCHASE_KEY, "state.progress"
        )
        return get_rows_to_recompute(cutoff_dates_df, bookings_df, "order_created_date")

    def _book(
        self,
        txn: Draft,
        orders: DataFrame,
        affected_bookings_df: DataFrame | None,
        versions_df: DataFrame,
        key_maps: KeyMaps,
    ) -> DataFrame:
        """Upsert the latest status and warehouse customer per account and purchase; return the changed bookings."""
        resolved_orders_df = with_warehouse_ids(
            orders, {table: key_maps[table] for table in _ORDER_DIMENSIONS}
        )
        progress = F.struct(*CHANGE_ORDER, *FACTS.overwritten).alias("progress")
        purchases_df = resolved_orders_df.select(
            "customer_id", *_PURCHASE_KEY, progress
        )
        purchases_df = materialize(
            purchases_df
            if affected_bookings_df is None
            else purchases_df.unionByName(affected_bookings_df)
        )

        resolved_versions_df = with_warehouse_ids(
            versions_df.select("customer_id", "version.*"),
            {CUSTOMERS: key_maps[CUSTOMERS]},
        )
        bookings_df = lookup_join(
            purchases_df,
            resolve_customers_by_day(purchases_df, resolved_versions_df),
            _CUSTOMER_DAY_KEY,
        )
        bookings_df = materialize(
            bookings_df.withColumn("state", F.struct("progress", "dwh_customer_id"))
        )
        merge_expr = "struct(max(state.progress) AS progress, min_by(state.dwh_customer_id, is_stored) AS dwh_customer_id)"
        return merge_states(
            txn,
            self.BOOKINGS,
            bookings_df,
            ["customer_id", *_PURCHASE_KEY],
            merge_expr,
            "order_created_date",
        )

    def _merge_facts(
        self, writer: WarehouseWriter, changed_bookings_df: DataFrame
    ) -> None:
        """Update each fact that a changed booking maps or used to map to with the latest status of all its bookings."""

        def select_with_fact_key(
            bookings_df: DataFrame, state_col: str, value_expr: str
        ) -> DataFrame:
            dimension_id_exprs = [
                f"dwh_{table.id_column} AS {table.id_column}"
                for table in _ORDER_DIMENSIONS
            ]
            customer_id_expr = f"{state_col}.dwh_customer_id AS customer_id"
            return bookings_df.where(f"{state_col} IS NOT NULL").selectExpr(
                *dimension_id_exprs, customer_id_expr, "order_created_date", value_expr
            )

        affected_key_dfs = [
            select_with_fact_key(changed_bookings_df, state_col, "true AS is_touched")
            for state_col in ("state", "previous")
        ]
        candidates_df = select_with_fact_key(
            writer.draft.read_for(self.BOOKINGS, changed_bookings_df, _PURCHASE_KEY),
            "state",
            "state.progress",
        )
        fact_aggs = alias_columns(
            progress="max(progress)", is_touched="bool_or(is_touched)"
        )
        facts_df = materialize(
            union_by_name([*affected_key_dfs, candidates_df])
            .groupBy(*FACTS.natural_key)
            .agg(*fact_aggs)
            .where("is_touched")
        )
        writer.merge_winners(
            FACTS,
            facts_df.where("progress IS NOT NULL").select(
                *FACTS.natural_key, "progress.*"
            ),
        )
        orphaned_keys_df = facts_df.where("progress IS NULL").select(*FACTS.natural_key)
        if not orphaned_keys_df.isEmpty():
            self._take_back(writer, orphaned_keys_df)
        # Compact now: the next mart refresh scans the facts several times and would merge their deltas on each read.
        writer.draft.settle(FACTS.name)

    def _take_back(self, writer: WarehouseWriter, keys_df: DataFrame) -> None:
        """Revert the facts with the given keys to their state before the stream started, which deletes most of them."""

        def read_matching_facts(snapshot: Snapshot) -> DataFrame:
            return lookup_join(
                snapshot.read_for(FACTS.name, keys_df, FACTS.natural_key),
                keys_df,
                FACTS.natural_key,
                "semi",
            )

        initial_facts_df = materialize(
            read_matching_facts(self.initial_tables(writer.draft))
        )
        writer.remove(
            FACTS,
            read_matching_facts(writer.draft).join(
                initial_facts_df, "order_id", "anti"
            ),
        )
        writer.write(FACTS, initial_facts_df)


def resolve_customers_by_day(orders: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Return, for each account and order date, the ``dwh_customer_id`` of its latest version before that date.

    Falls back to the earliest version if there is none. The window runs over an account's days, not its orders.
    """
    version = F.struct(*CHANGE_ORDER, "dwh_customer_id")
    timeline_dfs = [
        orders.selectExpr(*_CUSTOMER_DAY_KEY, "true AS has_orders"),
        versions_df.select(
            "customer_id",
            *alias_columns(version=version, order_created_date="date(changed_at) + 1"),
        ),
    ]
    account_days_df = (
        union_by_name(timeline_dfs)
        .groupBy(*_CUSTOMER_DAY_KEY)
        .agg(*alias_columns(version="max(version)", has_orders="max(has_orders)"))
    )
    account_window = Window.partitionBy("customer_id")
    effective_version = F.coalesce(
        F.max("version").over(account_window.orderBy("order_created_date")),
        F.min("version").over(account_window),
    )
    return (
        account_days_df.withColumn("version", effective_version)
        .where("has_orders")
        .select(*_CUSTOMER_DAY_KEY, "version.dwh_customer_id")
    )
