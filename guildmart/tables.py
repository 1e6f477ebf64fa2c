"""Schema and key definitions for the source, the warehouse, the mart, its load log and the change feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from guildmart.functions.statuses import STATUS_COUNTERS

# Source extraction time: the default load timestamp and the reference date for calculating ages.
EXTRACT_TIME = datetime(2026, 1, 1)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its name and the Spark SQL type of each column.

    Files are partitioned by month of the ``monthly_by`` date column, or else bucketed by ``bucketed_by``.
    """

    name: str
    types: Mapping[str, str]
    monthly_by: str | None = field(default=None, kw_only=True)
    bucketed_by: tuple[str, ...] = field(default=(), kw_only=True)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.types.items()
        )


@dataclass(frozen=True, eq=False)
class WarehouseTable(Table):
    """A star schema table and its merge rules.

    Source ids are not used in the warehouse: rows are matched on ``natural_key``, and a match updates
    the ``overwritten`` columns from the source. The first column is the warehouse's surrogate key.
    """

    entity: str
    natural_key: tuple[str, ...]
    overwritten: tuple[str, ...]

    @property
    def id_column(self) -> str:
        return self.columns[0]


_ORDER_STATUS_FIELDS = {
    "order_created_date": "date",
    "order_completion_date": "date",
    "order_status": "string",
}
_CRAFTSMAN_FIELDS = {
    "craftsman_id": "bigint",
    "craftsman_name": "string",
    "craftsman_address": "string",
    "craftsman_birthday": "date",
    "craftsman_email": "string",
}
_PRODUCT_FIELDS = {
    "product_id": "bigint",
    "product_name": "string",
    "product_description": "string",
    "product_type": "string",
    "product_price": "decimal(10,2)",
}
_CUSTOMER_FIELDS = {
    "customer_id": "bigint",
    "customer_name": "string",
    "customer_address": "string",
    "customer_birthday": "date",
    "customer_email": "string",
}
_FOREIGN_KEY_FIELDS = {
    "product_id": "bigint",
    "craftsman_id": "bigint",
    "customer_id": "bigint",
}
_LOAD_TIMESTAMP_FIELD = {"load_dttm": "timestamp_ntz"}
_FEED_METADATA_FIELDS = {
    "feed_seq": "bigint",
    "changed_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
}

SOURCE_ORDERS = Table(
    "craft_products_orders",
    {
        "order_id": "bigint",
        **_ORDER_STATUS_FIELDS,
        **_CRAFTSMAN_FIELDS,
        **_PRODUCT_FIELDS,
        "customer_id": "bigint",
    },
)
SOURCE_CUSTOMERS = Table("customers", _CUSTOMER_FIELDS)

ORDER_FEED = Table("order_feed", {**_FEED_METADATA_FIELDS, **SOURCE_ORDERS.types})
CUSTOMER_FEED = Table(
    "customer_feed", {**_FEED_METADATA_FIELDS, **SOURCE_CUSTOMERS.types}
)

# The key of an order line in the feed, and the columns that order changes from oldest to newest.
LINE_KEY = ("order_id", "product_id")
CHANGE_ORDER = ("changed_at", "feed_seq")

CRAFTSMEN = WarehouseTable(
    "d_craftsman",
    {**_CRAFTSMAN_FIELDS, **_LOAD_TIMESTAMP_FIELD},
    entity="craftsman",
    natural_key=("craftsman_name", "craftsman_email"),
    overwritten=("craftsman_address", "craftsman_birthday"),
    bucketed_by=("craftsman_id",),
)
PRODUCTS = WarehouseTable(
    "d_product",
    {**_PRODUCT_FIELDS, **_LOAD_TIMESTAMP_FIELD},
    entity="product",
    natural_key=("product_name", "product_description", "product_price"),
    overwritten=("product_type",),
    bucketed_by=("product_id",),
)
CUSTOMERS = WarehouseTable(
    "d_customer",
    {**_CUSTOMER_FIELDS, **_LOAD_TIMESTAMP_FIELD},
    entity="customer",
    natural_key=("customer_name", "customer_email"),
    overwritten=("customer_address", "customer_birthday"),
    bucketed_by=("customer_id",),
)
FACTS = WarehouseTable(
    "f_order",
    {
        "order_id": "bigint",
        **_FOREIGN_KEY_FIELDS,
        **_ORDER_STATUS_FIELDS,
        **_LOAD_TIMESTAMP_FIELD,
    },
    entity="order",
    natural_key=("product_id", "craftsman_id", "customer_id", "order_created_date"),
    overwritten=("order_completion_date", "order_status"),
    monthly_by="order_created_date",
)

# Products come first so that chained key lookups drop the long descriptions after the first join.
DIMENSIONS = (PRODUCTS, CRAFTSMEN, CUSTOMERS)
WAREHOUSE_TABLES = (FACTS, *DIMENSIONS)

_REPORT_FIELDS = {
    "id": "bigint",
    **_CUSTOMER_FIELDS,
    "customer_birthday": "timestamp_ntz",
    "customer_money": "decimal(15,2)",
    "platform_money": "bigint",
    "count_order": "bigint",
    "avg_price_order": "decimal(10,2)",
    "median_time_order_completed": "decimal(10,1)",
    "top_product_category": "string",
    "top_craftsman_id": "bigint",
    **dict.fromkeys(STATUS_COUNTERS, "bigint"),
    "report_period": "string",
}
CUSTOMER_MART = Table("customer_report", _REPORT_FIELDS, bucketed_by=("customer_id",))
MART_REJECTS = Table(
    "customer_report_rejects", _REPORT_FIELDS, bucketed_by=("customer_id",)
)
# An externally maintained customer mart to be migrated.
FOREIGN_MART = Table("stored_customer_mart", _REPORT_FIELDS)

LOAD_LOG = Table("mart_load_dates", {"id": "bigint", **_LOAD_TIMESTAMP_FIELD})
