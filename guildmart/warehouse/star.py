"""The four star schema tables and the joined views that reports are built on."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildmart.functions.columns import all_not_null
from guildmart.functions.dates import month_number
from guildmart.operators.joins import looks_small, lookup_join, filter_by_known_keys
from guildmart.sources.scratch import materialize
from guildmart.sources.store import Snapshot, Store
from guildmart.tables import DIMENSIONS, FACTS, WAREHOUSE_TABLES, WarehouseTable

_PRODUCT_COLUMNS = ("product_id", "product_type", "product_price")


class Star(NamedTuple):
    """The fact table and its dimensions, all read from the same snapshot."""

    facts: DataFrame
    products: DataFrame
    craftsmen: DataFrame
    customers: DataFrame

    @classmethod
    def of(cls, snapshot: Snapshot) -> Star:
        return cls(*(snapshot.read_declared(table) for table in WAREHOUSE_TABLES))

    def rows(self, table: WarehouseTable) -> DataFrame:
        return self[WAREHOUSE_TABLES.index(table)]

    def dimensions(self) -> dict[WarehouseTable, DataFrame]:
        return {table: self.rows(table) for table in DIMENSIONS}

    def with_facts(self, facts: DataFrame) -> Star:
        """Return a copy with the fact table replaced."""
        return self._replace(facts=facts)

    def of_customers(self, customer_ids: DataFrame) -> Star:
        """Filter to the given customers and their full history; the ids must be distinct and materialized."""
        facts = self.reusable(
            lookup_join(self.facts, customer_ids, "customer_id", "semi")
        )
        return self._replace(
            facts=facts,
            customers=self.customers.join(customer_ids, "customer_id", "semi"),
        )

    def reusable(self, joined: DataFrame) -> DataFrame:
        """Materialize joined facts for reuse, unless all dimensions look small enough to broadcast.

        Recomputing broadcast joins is cheaper than materializing their result; recomputing shuffles is not.
        """
        lookups = (
            self.products.select(*_PRODUCT_COLUMNS),
            self.craftsmen.select("craftsman_id"),
            self.customers.select("customer_id"),
        )
        return joined if all(map(looks_small, lookups)) else materialize(joined)


def read_star_schema(spark: SparkSession, warehouse: str) -> Star:
    """Read the star schema from the latest warehouse snapshot."""
    return Star.of(Store(spark, warehouse).snapshot())


def get_sales_facts(star: Star) -> DataFrame:
    """Return dated facts with a known craftsman and product, adding creation ``month``, product type and price.

    The customer id is non-null but not looked up: per-customer reports join that dimension after
    aggregating, which avoids the most skewed join.
    """
    dated_facts = star.facts.where(all_not_null(FACTS.natural_key)).withColumn(
        "month", month_number("order_created_date")
    )
    facts_with_craftsman = filter_by_known_keys(
        dated_facts, star.craftsmen, "craftsman_id", keys_from=star.facts
    )
    return lookup_join(
        facts_with_craftsman,
        star.products.select(*_PRODUCT_COLUMNS),
        "product_id",
        "inner",
        keys_from=star.facts,
    )


def get_reportable_facts(star: Star) -> DataFrame:
    """Return the facts included in the marts: those with a creation date and a match in all three dimensions."""
    return filter_by_known_keys(
        get_sales_facts(star), star.customers, "customer_id", keys_from=star.facts
    )


def filter_known_customers(summary: DataFrame, star: Star) -> DataFrame:
    """Filter a per-customer summary of :func:`get_sales_facts` to customers present in the dimension."""
    return summary.join(star.customers.select("customer_id"), "customer_id", "semi")


def priced(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``product_price`` to every fact, defaulting to 0 if the product or price is missing."""
    joined = lookup_join(
        facts, products.select("product_id", "product_price"), "product_id"
    )
    return joined.withColumn("product_price", F.expr("coalesce(product_price, 0.00)"))


def get_purchases(facts: DataFrame) -> DataFrame:
    """Return facts with a customer id and creation date, adding ``month``; dimensions are not checked."""
    dated_facts = facts.where(all_not_null(["customer_id", "order_created_date"]))
    return dated_facts.withColumn("month", month_number("order_created_date"))
