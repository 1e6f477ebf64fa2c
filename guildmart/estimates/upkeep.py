"""Incremental refresh of stored customer sketches from the warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildmart.estimates.sketches import customer_sketches, merge_sketches
from guildmart.functions.columns import union_by_name
from guildmart.functions.dates import in_months, month_number
from guildmart.mart.delta import is_after_watermark
from guildmart.operators.joins import lookup_join, with_size_stats
from guildmart.sources.scratch import scratch_scope
from guildmart.sources.store import Snapshot, Store
from guildmart.warehouse.star import Star
from guildmart.warehouse.writer import (
    REMOVED_FACTS,
    TIMESTAMP_INCREMENT,
    high_water,
    min_load_timestamp_since,
)

CUSTOMER_SKETCHES = "customer_sketches"


def update_sketches(warehouse: Snapshot, store: Store) -> DataFrame:
    """Create or incrementally update the sketches in ``store`` to match a full rebuild from ``warehouse``.

    New facts are merged in. Sketches do not support deletes, so a month is rebuilt if any of its previously
    processed facts was updated or deleted, or references an updated or late-arriving product.
    """
    draft, star = store.draft(), Star.of(warehouse)
    with scratch_scope():
        if checkpoint := draft.properties.get("covered"):
            stale_months = _find_stale_months(warehouse, checkpoint)
            needs_processing = (F.col("order_id") > checkpoint["order_id"]) | in_months(
                "order_created_date", stale_months
            )
            valid_sketches = draft.read(CUSTOMER_SKETCHES).where(
                ~F.col("month").isin(stale_months)
            )
            sketches = merge_sketches(
                valid_sketches,
                customer_sketches(star.facts.where(needs_processing), star.products),
            )
        else:
            sketches = customer_sketches(star.facts, star.products)
        stored_sketches = draft.replace(CUSTOMER_SKETCHES, sketches)
    draft.properties["covered"] = {
        **high_water(warehouse),
        "version": warehouse.version,
    }
    draft.commit()
    return stored_sketches


def _find_stale_months(warehouse: Snapshot, checkpoint: dict) -> list[int]:
    star = Star.of(warehouse)
    watermark = datetime.fromisoformat(checkpoint["newest_stamp"])
    # A load committed after the checkpoint may have a timestamp at or before the watermark.
    is_changed = is_after_watermark(
        min(
            watermark,
            (min_load_timestamp_since(warehouse, checkpoint["version"]) or datetime.max)
            - TIMESTAMP_INCREMENT,
        )
    )
    changed_products = with_size_stats(
        star.products.where(is_changed).select("product_id")
    )
    processed_facts = star.facts.where(F.col("order_id") <= checkpoint["order_id"])
    affected_dfs = [
        processed_facts.where(is_changed),
        lookup_join(processed_facts, changed_products, "product_id", "semi"),
    ]
    if REMOVED_FACTS in warehouse:
        affected_dfs.append(warehouse.read(REMOVED_FACTS).where(is_changed))
    months = (
        union_by_name(affected_dfs)
        .select(month_number("order_created_date"))
        .dropna()
        .distinct()
    )
    return [month for (month,) in months.collect()]
