"""Use source data to reconstruct the change history that warehouse upserts overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guildmart.functions.columns import all_not_null, alias_columns
from guildmart.operators.ordered import Next, OrderedRows, Previous, SumBefore
from guildmart.operators.ranking import max_row_per_key
from guildmart.tables import SOURCE_CUSTOMERS


def customer_versions(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 customer dimension with a validity interval for each version.

    Changes are ordered by event time, not arrival time. Timestamp ties are resolved by the highest
    ``feed_seq``, and no-op updates do not create a new version.
    """
    changes = feed.where("customer_id IS NOT NULL").withColumn(
        "account", F.struct(*SOURCE_CUSTOMERS.columns[1:])
    )
    changes = max_row_per_key(
        changes, ["customer_id", "changed_at"], ["feed_seq", "account"]
    )
    return (
        OrderedRows.of(changes, ["customer_id"], ["changed_at"])
        .scan(former=Previous("account"))
        .where("NOT former <=> account")
        .scan(earlier_versions=SumBefore("1"), valid_to=Next("changed_at"))
        .rows.selectExpr(
            "customer_id",
            "int(earlier_versions + 1) AS version",
            "account.*",
            "changed_at AS valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
        )
    )


def compute_price_periods(orders: DataFrame) -> DataFrame:
    """Group each source product's order dates into constant-price periods, using each day's last order.

    Window functions run on one row per product and calendar day, regardless of sales volume.
    """
    keys = ["product_id", "order_created_date"]
    daily_prices = max_row_per_key(
        orders.where(all_not_null([*keys, "product_price"])),
        keys,
        ["order_id", "product_price"],
    )
    product_window = Window.partitionBy("product_id").orderBy("order_created_date")
    change_date = F.expr("if(price_before <=> product_price, NULL, order_created_date)")
    return (
        daily_prices.withColumn(
            "price_before", F.lag("product_price").over(product_window)
        )
        .withColumn("first_date", F.max(change_date).over(product_window))
        .groupBy("product_id", "first_date")
        .agg(
            *alias_columns(
                last_date="max(order_created_date)",
                product_price="max(product_price)",
                previous_price="min_by(price_before, order_created_date)",
                order_days="count(*)",
            )
        )
    )
