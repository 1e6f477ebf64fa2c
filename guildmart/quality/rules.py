"""Data quality rules that detect implausible values and merge key conflicts in source rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildmart.functions.columns import (
    all_not_null,
    explode_matching_labels,
    first_matching_label,
    alias_columns,
)
from guildmart.functions.statuses import is_unlisted
from guildmart.operators.joins import lookup_join, with_size_stats
from guildmart.tables import FACTS, WarehouseTable
from guildmart.warehouse.staging import key_columns

ADULT_AGE = 18
MAX_PLAUSIBLE_AGE = 110


def find_implausible_birthdays(df: DataFrame, role: str, today: date) -> DataFrame:
    """Return each ``customer`` or ``craftsman`` id and birthday flagged as ``future``, ``minor`` or ``too_old``."""
    birthday = F.col(f"{role}_birthday")
    finding = first_matching_label(
        {
            "future": birthday > today,
            "minor": birthday > F.add_months(F.lit(today), -12 * ADULT_AGE),
            "too_old": birthday < F.add_months(F.lit(today), -12 * MAX_PLAUSIBLE_AGE),
        }
    )
    labeled_df = df.select(
        *alias_columns(
            role=F.lit(role), person_id=f"{role}_id", birthday=birthday, finding=finding
        )
    )
    return (
        labeled_df.where("finding IS NOT NULL")
        .groupBy(*labeled_df.columns)
        .agg(*alias_columns(source_rows="count(*)"))
    )


def find_inconsistent_orders(orders_df: DataFrame) -> DataFrame:
    """Return one row for each status, date or price ``rule`` that an order row violates."""
    rule = explode_matching_labels(
        {
            "unlisted_status": is_unlisted(),
            "done_without_completion": "order_status = 'done' AND order_completion_date IS NULL",
            "completion_without_done": "order_completion_date IS NOT NULL AND NOT order_status <=> 'done'",
            "completed_before_created": "order_completion_date < order_created_date",
            "bad_price": "product_price IS NULL OR product_price <= 0",
        }
    )
    id_cols = ["order_id", "product_id", "customer_id"]
    return orders_df.select(
        rule.alias("rule"),
        *id_cols,
        "order_created_date",
        *FACTS.overwritten,
        "product_price",
    )


def find_conflicting_keys(df: DataFrame, table: WarehouseTable) -> DataFrame:
    """Return the natural keys in ``df`` with conflicting values in the columns that a merge overwrites."""
    key = table.natural_key
    variants_df = df.where(all_not_null(key)).groupBy(*key, *table.overwritten).count()
    counts_df = variants_df.groupBy(*key).agg(
        *alias_columns(variants="count(*)", source_rows="sum(count)")
    )
    return counts_df.where("variants > 1").select(
        *key_columns(table), "variants", "source_rows"
    )


def find_colliding_orders(orders_df: DataFrame) -> DataFrame:
    """Return the fact keys, expressed as source ids, that are shared by multiple distinct orders.

    Comparing the min and max order id detects collisions cheaply, so the expensive exact distinct
    counts run only on the colliding rows.
    """
    key = FACTS.natural_key
    keyed_df = orders_df.where(all_not_null(key)).select(
        *key, "order_id", *FACTS.overwritten
    )
    flagged_df = keyed_df.groupBy(*key).agg(
        *alias_columns(collides="min(order_id) < max(order_id)")
    )
    colliding_df = lookup_join(
        keyed_df,
        with_size_stats(flagged_df.where("collides").select(*key)),
        key,
        "semi",
    )
    return colliding_df.groupBy(*key).agg(
        *alias_columns(
            order_count="count(DISTINCT order_id)",
            source_rows="count(*)",
            kept_order_id="max(order_id)",
            states=F.count_distinct(F.struct(*FACTS.overwritten)),
        )
    )
