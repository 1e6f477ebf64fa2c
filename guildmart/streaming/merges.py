"""Consumers that merge a feed into the warehouse, or facts into the mart."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildmart.functions.columns import all_not_null, union_by_name
from guildmart.mart.refresh import recompute_customers
from guildmart.mart.storage import read_mart_rows
from guildmart.operators.joins import build_join_prefilter
from guildmart.operators.merge import label_merge_actions
from guildmart.session import run_concurrently
from guildmart.sources.scratch import materialize
from guildmart.sources.store import Draft, Snapshot, Store
from guildmart.streaming.consumer import Consumer
from guildmart.streaming.state import merge_states
from guildmart.tables import (
    CHANGE_ORDER,
    CUSTOMER_FEED,
    CUSTOMERS,
    DIMENSIONS,
    FACTS,
    Table,
    WarehouseTable,
)
from guildmart.warehouse.staging import (
    build_fact_candidates,
    resolved_orders,
    smallest_ids,
)
from guildmart.warehouse.star import Star
from guildmart.warehouse.writer import WarehouseWriter, next_load_timestamp, high_water


def batch_writer(draft: Draft, batch: DataFrame) -> WarehouseWriter:
    """Create a writer whose load timestamp is the batch's latest arrival, or later if the warehouse is past it."""
    max_received_at = batch.selectExpr("max(received_at)").first()[0]
    return WarehouseWriter(
        draft, next_load_timestamp(draft, max_received_at or datetime.min)
    )


def merge_changes(
    writer: WarehouseWriter,
    table: WarehouseTable,
    changes_df: DataFrame,
    recency: Sequence[str] = CHANGE_ORDER,
) -> None:
    """Merge the latest change per natural key, ordered by ``recency``, if it is newer than any seen before.

    The warehouse doesn't record when a value changed, so ``<table>_feed_state`` tracks that per key.
    """
    key_cols = table.natural_key
    candidates_df = changes_df.where(all_not_null(key_cols)).select(
        *key_cols, F.struct(*recency, *table.overwritten).alias("state")
    )
    latest_df = merge_states(
        writer.draft,
        f"{table.name}_feed_state",
        candidates_df,
        key_cols,
        "max(state)",
        table.monthly_by,
    )
    writer.merge_winners(table, latest_df.select(*key_cols, "state.*"))


def key_map_for(draft: Draft, table: WarehouseTable, batch: DataFrame) -> DataFrame:
    """Return a dimension's key map (:func:`smallest_ids`), covering at least the natural keys in ``batch``.

    The map is built once and stored bucketed by key. An id's key never changes and new keys get higher ids,
    so later calls read only the dimension rows above the map's high-water mark, if there are any.
    """
    key_map_name = f"{table.name}_ids"
    max_id = high_water(draft)[table.id_column]
    if key_map_name not in draft:
        key_map_df = smallest_ids(draft.read(table.name), table)
        draft.create(
            Table(key_map_name, dict(key_map_df.dtypes), bucketed_by=table.natural_key)
        )
        draft.append(key_map_name, key_map_df)
    elif max_id > draft.properties[key_map_name]:
        new_rows_df = draft.read(table.name).where(
            F.col(table.id_column) > draft.properties[key_map_name]
        )
        draft.append(key_map_name, smallest_ids(new_rows_df, table))
    draft.properties[key_map_name] = max_id
    return draft.read_for(key_map_name, batch, table.natural_key)


class _TableUpsert(Consumer):
    """Upserts a feed into one warehouse table, quarantining changes with an incomplete natural key."""

    table: WarehouseTable

    def changes(self, writer: WarehouseWriter, batch: DataFrame) -> DataFrame:
        """Map the batch to the target table's columns."""
        return batch

    def apply(self, draft: Draft, batch: DataFrame) -> None:
        writer = batch_writer(draft, batch)
        changes_df = self.changes(writer, batch)
        run_concurrently(
            self.spark,
            lambda: merge_changes(writer, self.table, changes_df),
            lambda: draft.append(
                f"{self.name}_set_aside",
                changes_df.where(~all_not_null(self.table.natural_key)),
            ),
        )

    def result(self, snapshot: Snapshot) -> DataFrame:
        table = self.table
        initial_snapshot = self.initial_tables(snapshot)
        merged_df = snapshot.read(table.name)
        feed_state_df = snapshot.read(f"{table.name}_feed_state")
        # A row that one batch changed and a later one reverted does not count as changed.
        compare_cols = [table.id_column, *table.overwritten]
        changed_df = merged_df.select(*compare_cols).subtract(
            initial_snapshot.read(table.name).select(*compare_cols)
        )
        return label_merge_actions(
            table,
            merged_df,
            feed_state_df,
            changed_df,
            high_water(initial_snapshot)[table.id_column],
        ).drop("load_dttm")


class CustomerUpsert(_TableUpsert):
    """Upserts sign-ups and updates into the customer dimension. A changed email creates a new customer."""

    name = "customer_upsert"
    feeds = (CUSTOMER_FEED,)
    table = CUSTOMERS


class FactUpsert(_TableUpsert):
    """Upserts order changes into the fact table, resolving keys against the existing dimensions."""

    name = "fact_upsert"
    table = FACTS

    def __init__(self, store: Store, customers: DataFrame):
        super().__init__(store)
        self.customers = customers

    def changes(self, writer: WarehouseWriter, batch: DataFrame) -> DataFrame:
        batch_customers_df = self.customers.transform(
            build_join_prefilter(batch, ["customer_id"])
        )
        key_sources = {
            table: batch_customers_df if table is CUSTOMERS else batch
            for table in DIMENSIONS
        }
        key_maps = run_concurrently(
            self.spark,
            *(
                partial(key_map_for, writer.draft, *pair)
                for pair in key_sources.items()
            ),
        )
        resolved_df = resolved_orders(
            batch, batch_customers_df, dict(zip(key_sources, key_maps, strict=True))
        )
        return materialize(build_fact_candidates(resolved_df, *CHANGE_ORDER))


class MartFromFacts(Consumer):
    """Refreshes the customer mart from a stream of facts, using the latest loaded version of each ``order_id``.

    Two copies of the facts are stored with the mart: one by id, to look up the version that an incoming row
    supersedes, and one by customer, because a batch's customers are recomputed from their full history.
    """

    name = "mart_from_facts"
    feeds = (FACTS,)
    arrival_column = "load_dttm"
    VERSIONS = "fact_versions"
    HISTORY = "customer_facts"

    def __init__(self, store: Store, dimensions: Star):
        super().__init__(store)
        self.dimensions = dimensions

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed.select(
            "order_id",
            F.struct("load_dttm", *FACTS.natural_key, *FACTS.overwritten).alias(
                "state"
            ),
        )

    def apply(self, draft: Draft, batch: DataFrame) -> None:
        changed_df = merge_states(
            draft,
            self.VERSIONS,
            batch,
            ["order_id"],
            "max(state)",
            clustered_by="order_id",
        )
        facts_df = changed_df.select("order_id", "state.*")
        superseded_df = changed_df.where("previous IS NOT NULL").select(
            "order_id", "previous.customer_id"
        )
        draft.upsert(
            self.HISTORY,
            facts_df,
            ["customer_id", "order_id"],
            superseded_df,
            clustered_by="customer_id",
        )
        affected_customers_df = materialize(
            union_by_name([facts_df, superseded_df])
            .select("customer_id")
            .dropna()
            .distinct()
        )
        history_df = draft.read_for(
            self.HISTORY, affected_customers_df, ["customer_id"]
        )
        recompute_customers(
            draft, self.dimensions.with_facts(history_df), affected_customers_df
        )

    def result(self, snapshot: Snapshot) -> DataFrame:
        return read_mart_rows(snapshot)
