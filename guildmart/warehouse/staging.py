"""Stage source orders for merging: validate them, build merge candidates and resolve warehouse ids.

Order rows are wide and can be heavily skewed by customer. Customer logic therefore runs per account,
and only the validation result or the id is joined back to the orders.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guildmart.functions.columns import (
    all_not_null,
    first_matching_label,
    alias_columns,
)
from guildmart.operators.joins import (
    measure_table_sizes,
    fits_broadcast,
    lookup_join,
    with_size_stats,
    find_missing_keys,
)
from guildmart.operators.ranking import max_row_per_key
from guildmart.session import run_concurrently
from guildmart.sources.scratch import materialize
from guildmart.sources.store import read_tables
from guildmart.tables import (
    CRAFTSMEN,
    CUSTOMERS,
    DIMENSIONS,
    FACTS,
    PRODUCTS,
    SOURCE_CUSTOMERS,
    SOURCE_ORDERS,
    WarehouseTable,
)

# When source rows share a customer id, the row that sorts highest by these columns is kept.
ACCOUNT_COLUMNS = (*CUSTOMERS.natural_key, *CUSTOMERS.overwritten)

# Common schema that reports use for the natural keys of all three dimensions.
KEY_COLUMNS = ("dimension", "key_name", "key_detail", "key_price")

Dimensions = Mapping[WarehouseTable, DataFrame]
# Lookup from natural key to warehouse id for each dimension; see :func:`smallest_ids`.
KeyMaps = Mapping[WarehouseTable, DataFrame]


class StagedSource(NamedTuple):
    """The source tables, the customer ids found only in orders, and the orders with a matching customer.

    There are far fewer unknown ids than known ones, so they can usually be broadcast when known ids cannot.
    """

    orders: DataFrame
    customers: DataFrame
    unknown_ids: DataFrame
    orders_with_customer: DataFrame


def read_source(spark: SparkSession, source: str) -> list[DataFrame]:
    """Read the source orders and customers tables."""
    return read_tables(spark, source, SOURCE_ORDERS, SOURCE_CUSTOMERS)


def deduplicate_accounts(
    customers: DataFrame, columns: Sequence[str] = ACCOUNT_COLUMNS
) -> DataFrame:
    """Keep one row per source customer id so that joins to orders do not fan out."""
    return max_row_per_key(
        customers.where("customer_id IS NOT NULL"), ["customer_id"], columns
    )


def stage_source(orders: DataFrame, customers: DataFrame) -> StagedSource:
    """Validate the orders' customer ids once, for reuse by all downstream steps."""
    unknown_ids = find_missing_keys(orders, customers, "customer_id")
    matched_orders = lookup_join(
        orders.where("customer_id IS NOT NULL"), unknown_ids, "customer_id", "anti"
    )
    return StagedSource(orders, customers, unknown_ids, matched_orders)


def unloadable_orders(source: StagedSource) -> DataFrame:
    """Return the orders that cannot be loaded as facts, each with the first rejection ``reason`` that applies."""
    null_key_accounts = deduplicate_accounts(
        source.customers, CUSTOMERS.natural_key
    ).where(~all_not_null(CUSTOMERS.natural_key))
    unknown_accounts = source.unknown_ids.selectExpr(
        "customer_id", "true AS is_unknown"
    )
    invalid_accounts = with_size_stats(
        unknown_accounts.union(
            null_key_accounts.selectExpr("customer_id", "false AS is_unknown")
        )
    )
    reason = first_matching_label(
        {
            "no_customer": "customer_id IS NULL OR is_unknown",
            "null_customer_key": "NOT is_unknown",
            "null_craftsman_key": ~all_not_null(CRAFTSMEN.natural_key),
            "null_product_key": ~all_not_null(PRODUCTS.natural_key),
            "null_created_date": "order_created_date IS NULL",
        }
    )
    labeled = lookup_join(source.orders, invalid_accounts, "customer_id").select(
        *source.orders.columns, reason.alias("reason")
    )
    return labeled.where("reason IS NOT NULL")


def order_recency_key() -> Column:
    """Encode (creation date, order id) as a single numeric sort key, with nulls first.

    Spark can compute a numeric max with a hash aggregate, whereas a struct forces a sort aggregate.
    """
    day = f"coalesce(CAST(unix_date(order_created_date) AS decimal(11)), -{10**10})"
    return F.expr(
        f"{day} * {10**20} + coalesce(CAST(order_id AS decimal(20)), -{10**19})"
    )


def build_dimension_candidates(
    source: StagedSource, table: WarehouseTable
) -> DataFrame:
    """Return a dimension's distinct key and attribute combinations in the source, with their ``last_order``.

    Orders without a known account and accounts without orders are excluded.
    """
    dimension_columns = [*table.natural_key, *table.overwritten]
    last_order = F.max(order_recency_key()).alias("last_order")
    if table is not CUSTOMERS:
        return source.orders_with_customer.groupBy(*dimension_columns).agg(last_order)
    accounts_with_orders = (
        source.orders.groupBy("customer_id")
        .agg(last_order)
        .join(deduplicate_accounts(source.customers), "customer_id")
    )
    return accounts_with_orders.groupBy(*dimension_columns).agg(
        *alias_columns(last_order="max(last_order)")
    )


def find_discarded_values(offers: DataFrame, table: WarehouseTable) -> DataFrame:
    """Return dimension candidates superseded by a later one; ``*_value`` columns hold an address or a category."""
    key = table.natural_key
    attributes = F.struct(*table.overwritten)
    valid_candidates = offers.where(all_not_null(key))
    latest_per_key = valid_candidates.groupBy(*key).agg(
        *alias_columns(
            kept=F.max_by(attributes, F.struct("last_order", attributes)),
            offers="count(*)",
        )
    )
    superseded = lookup_join(
        valid_candidates,
        with_size_stats(latest_per_key.where("offers > 1")),
        key,
        "inner",
    ).where(attributes != F.col("kept"))
    value_column, *birthday = table.overwritten
    lost_birthday, kept_birthday = (
        (birthday[0], f"kept.{birthday[0]}") if birthday else ("date(NULL)",) * 2
    )
    return superseded.select(
        *key_columns(table),
        *alias_columns(
            lost_value=value_column,
            kept_value=f"kept.{value_column}",
            lost_birthday=lost_birthday,
            kept_birthday=kept_birthday,
        ),
    )


def smallest_ids(dimension: DataFrame, table: WarehouseTable) -> DataFrame:
    """Map each non-null natural key to its smallest ``dwh_<entity>_id``; earlier loads may have left duplicates."""
    valid_rows = dimension.where(all_not_null(table.natural_key))
    return valid_rows.groupBy(*table.natural_key).agg(
        F.min(table.id_column).alias(f"dwh_{table.id_column}")
    )


def build_key_maps(dimensions: Dimensions) -> KeyMaps:
    """Build the lookup from natural key to warehouse id for each dimension."""
    return {
        table: smallest_ids(dimension, table) for table, dimension in dimensions.items()
    }


def with_warehouse_ids(rows: DataFrame, maps: KeyMaps) -> DataFrame:
    """Add ``dwh_<entity>_id`` columns; natural keys with no dimension match are kept in ``unmatched_<entity>``."""
    resolved = rows
    for table, key_map in maps.items():
        id_column = f"dwh_{table.id_column}"
        key = table.natural_key
        resolved = lookup_join(resolved, key_map, key, keys_from=rows)
        resolved = resolved.withColumn(
            f"unmatched_{table.entity}", F.when(F.isnull(id_column), F.struct(*key))
        )
    return resolved


def resolved_orders(
    orders: DataFrame, customers: DataFrame, maps: KeyMaps
) -> DataFrame:
    """Add product, craftsman and customer warehouse ids to orders without dropping or duplicating rows."""
    non_customer_maps = {
        table: key_map for table, key_map in maps.items() if table is not CUSTOMERS
    }
    account_ids = with_size_stats(_resolve_account_ids(customers, maps))
    measure_table_sizes(account_ids, *non_customer_maps.values())
    return lookup_join(
        with_warehouse_ids(orders, non_customer_maps),
        account_ids,
        "customer_id",
        keys_from=orders,
    )


def resolved_loaded_orders(
    orders: DataFrame, customers: DataFrame, maps: KeyMaps
) -> DataFrame:
    """Like :func:`resolved_orders`, but only for orders of known accounts, whose dimensions must already be loaded.

    Every non-null natural key is then in its key map. If the map has no hash collisions, joining on the hash
    gives the same id as joining on the key, and avoids shuffling the orders' names and descriptions.
    """
    non_customer_tables = [table for table in maps if table is not CUSTOMERS]
    account_ids, *lookups = run_concurrently(
        orders.sparkSession,
        lambda: with_size_stats(
            _resolve_account_ids(customers, maps).select(
                "customer_id", "dwh_customer_id"
            )
        ),
        *(
            partial(_compact_key_map, maps[table], table)
            for table in non_customer_tables
        ),
    )
    resolved = hashed = orders.select("*", *map(key_hash, non_customer_tables))
    for key_map, join_key in sorted(
        lookups, key=lambda lookup: not fits_broadcast(lookup[0])
    ):
        resolved = lookup_join(resolved, key_map, join_key, keys_from=hashed)
    return lookup_join(resolved, account_ids, "customer_id", "inner", keys_from=orders)


def key_hash(table: WarehouseTable) -> Column:
    """Hash the natural key as ``<entity>_hash``; the result is null if any key column is null."""
    return F.when(
        all_not_null(table.natural_key), F.xxhash64(*table.natural_key)
    ).alias(f"{table.entity}_hash")


def build_fact_candidates(resolved: DataFrame, *extra_exprs: str) -> DataFrame:
    """Project resolved orders onto the fact schema, keeping the source ids as ``source_<entity>_id``."""
    id_columns = [table.id_column for table in DIMENSIONS]
    return resolved.selectExpr(
        *(f"dwh_{column} AS {column}" for column in id_columns),
        "order_created_date",
        *FACTS.overwritten,
        *(f"{column} AS source_{column}" for column in ("order_id", *id_columns)),
        *extra_exprs,
    )


def key_columns(table: WarehouseTable) -> list[Column]:
    """Alias a dimension's natural key to :data:`KEY_COLUMNS`; the price is null for craftsmen and customers."""
    name, detail, *price = table.natural_key
    return alias_columns(
        dimension=F.lit(table.entity),
        key_name=name,
        key_detail=detail,
        key_price=price[0] if price else "CAST(NULL AS decimal(10,2))",
    )


def _resolve_account_ids(customers: DataFrame, maps: KeyMaps) -> DataFrame:
    resolved = with_warehouse_ids(
        deduplicate_accounts(customers, CUSTOMERS.natural_key),
        {CUSTOMERS: maps[CUSTOMERS]},
    )
    return resolved.drop(*CUSTOMERS.natural_key)


def _compact_key_map(
    ids: DataFrame, table: WarehouseTable
) -> tuple[DataFrame, Sequence[str]]:
    """Return a key map and its join key, hashing the key unless the map can be broadcast or hashes collide."""
    if not fits_broadcast(ids):
        hashed = materialize(ids.select(key_hash(table), f"dwh_{table.id_column}"))
        join_key = hashed.columns[:1]
        if hashed.groupBy(*join_key).count().where("count > 1").isEmpty():
            return hashed, join_key
    return ids, table.natural_key
