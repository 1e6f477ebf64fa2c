"""Source-to-warehouse comparisons: id mappings, order lineage and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildmart.functions.columns import (
    all_not_null,
    first_matching_label,
    alias_columns,
    union_by_name,
)
from guildmart.functions.dates import month_label, month_number
from guildmart.functions.money import total_money
from guildmart.operators.joins import lookup_join, with_size_stats
from guildmart.tables import (
    CRAFTSMEN,
    CUSTOMERS,
    DIMENSIONS,
    FACTS,
    PRODUCTS,
    WarehouseTable,
)
from guildmart.warehouse.staging import (
    build_key_maps,
    resolved_orders,
    with_warehouse_ids,
)
from guildmart.warehouse.star import Star


def build_id_mappings(
    source_df: DataFrame, dimension_df: DataFrame, table: WarehouseTable
) -> DataFrame:
    """Return distinct source-to-warehouse id pairs matched on natural key, plus a null mapping per source id."""
    key_cols = table.natural_key
    source_keys_df = source_df.select(
        *key_cols, *alias_columns(source_id=table.id_column)
    ).where("source_id IS NOT NULL")
    warehouse_keys_df = dimension_df.select(
        *key_cols, *alias_columns(warehouse_id=table.id_column)
    )
    mappings_df = union_by_name(
        [
            lookup_join(
                warehouse_keys_df, source_keys_df.distinct(), key_cols, "inner"
            ),
            source_keys_df,
        ]
    )
    return mappings_df.select(
        *alias_columns(dimension=F.lit(table.entity)), "source_id", "warehouse_id"
    ).distinct()


def with_mapping_counts(mappings_df: DataFrame) -> DataFrame:
    """Add match counts for both ids of each mapping, keeping null mappings only for unmatched source ids."""
    source_key = ["dimension", "source_id"]
    warehouse_key = ["dimension", "warehouse_id"]
    per_source_df = mappings_df.groupBy(*source_key).agg(
        *alias_columns(warehouse_ids="count(warehouse_id)")
    )
    per_warehouse_df = mappings_df.groupBy(*warehouse_key).agg(
        *alias_columns(source_ids="count(*)")
    )
    filtered_df = lookup_join(mappings_df, per_source_df, source_key).where(
        "warehouse_id IS NOT NULL OR warehouse_ids = 0"
    )
    return lookup_join(
        filtered_df, per_warehouse_df, warehouse_key, keys_from=mappings_df
    ).selectExpr(
        *source_key,
        "warehouse_id",
        "warehouse_ids",
        "coalesce(source_ids, 0) AS source_ids",
    )


def trace_order_lineage(candidates_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Return each resolved source order with the smallest ``fact_id`` matching its key, and its ``load_state``.

    The state is ``unresolved`` if the order date or a dimension row is missing, ``not_loaded`` if no fact
    matches, and otherwise ``current`` or ``differs``, based on that fact's completion date and status.
    """
    key_cols = FACTS.natural_key
    values = F.struct(*FACTS.overwritten)
    first_fact = F.min(F.struct("order_id", values.alias("values"))).alias("fact")
    joined_df = lookup_join(
        candidates_df,
        facts_df.where(all_not_null(key_cols)).groupBy(*key_cols).agg(first_fact),
        key_cols,
    )
    load_state = first_matching_label(
        {
            "unresolved": ~all_not_null(key_cols),
            "not_loaded": "fact IS NULL",
            "current": values == F.col("fact.values"),
            "differs": "true",
        }
    )
    return joined_df.select(
        "source_order_id",
        "source_product_id",
        "order_created_date",
        "order_status",
        *alias_columns(
            fact_id="fact.order_id",
            fact_status="fact.values.order_status",
            load_state=load_state,
        ),
    )


def reconcile_orders(
    source_orders_df: DataFrame, customers_df: DataFrame, star: Star
) -> DataFrame:
    """Count orders per month that are ``equal``, ``different``, ``source_only`` or ``warehouse_only``.

    An order is identified by its three natural keys and its creation date. It is equal if any source row
    and any fact with that key match on completion date and status. Keys that exist in the warehouse are
    compared by their smallest surrogate id, which keeps long text columns out of the aggregation.
    """
    dimension_keys = [
        column
        for table in DIMENSIONS
        for column in (f"dwh_{table.id_column}", f"unmatched_{table.entity}")
    ]
    order_key = [*dimension_keys, "product_price", "order_created_date"]
    combined_df = union_by_name(
        [
            _orders_with_complete_keys(source_orders_df, customers_df, star).selectExpr(
                "*", "1 AS source_rows", "0 AS fact_rows"
            ),
            _facts_with_complete_keys(star).selectExpr(
                "*", "0 AS source_rows", "1 AS fact_rows"
            ),
        ]
    )
    row_counts = alias_columns(
        source_rows="sum(source_rows)", fact_rows="sum(fact_rows)"
    )
    states_df = combined_df.groupBy(*order_key, *FACTS.overwritten).agg(*row_counts)
    orders_df = states_df.groupBy(*order_key).agg(
        *row_counts, *alias_columns(agree="bool_or(source_rows > 0 AND fact_rows > 0)")
    )
    outcome = """CASE WHEN fact_rows = 0 THEN 'source_only' WHEN source_rows = 0 THEN 'warehouse_only'
                      WHEN agree THEN 'equal' ELSE 'different' END"""
    return (
        orders_df.groupBy(
            *alias_columns(month=month_number("order_created_date"), outcome=outcome)
        )
        .agg(*alias_columns(orders="count(*)", money=total_money()), *row_counts)
        .select(
            *alias_columns(report_period=month_label("month")),
            "outcome",
            "orders",
            "money",
            "source_rows",
            "fact_rows",
        )
    )


def _orders_with_complete_keys(
    orders_df: DataFrame, customers_df: DataFrame, star: Star
) -> DataFrame:
    """Return the resolved source orders that have a creation date and no nulls in their natural keys."""
    complete_df = orders_df.where(
        all_not_null(
            [*PRODUCTS.natural_key, *CRAFTSMEN.natural_key, "order_created_date"]
        )
    )
    is_new_customer = all_not_null(
        f"unmatched_customer.{column}" for column in CUSTOMERS.natural_key
    )
    resolved_df = resolved_orders(
        complete_df, customers_df, build_key_maps(star.dimensions())
    )
    return resolved_df.where(F.isnotnull("dwh_customer_id") | is_new_customer)


def _facts_with_complete_keys(star: Star) -> DataFrame:
    """Return facts with a creation date and complete dimension keys, adding each key's smallest id and the price."""
    facts_df = star.facts.where("order_created_date IS NOT NULL")
    for table, dimension_df in star.dimensions().items():
        lookup_cols = [
            table.id_column,
            f"dwh_{table.id_column}",
            *(["product_price"] if table is PRODUCTS else []),
        ]
        canonical_ids_df = with_size_stats(
            with_warehouse_ids(dimension_df, build_key_maps({table: dimension_df}))
            .select(*lookup_cols)
            .dropna()
        )
        facts_df = lookup_join(
            facts_df, canonical_ids_df, table.id_column, "inner", keys_from=star.facts
        )
    return facts_df
