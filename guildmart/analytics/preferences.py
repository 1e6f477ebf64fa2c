"""Customer preference reports with more detail than the single top value stored in the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guildmart.functions.columns import first_matching_label, alias_columns
from guildmart.functions.dates import age_on, month_label
from guildmart.functions.money import total_money
from guildmart.operators.joins import lookup_join
from guildmart.operators.ranking import mode_per_group, top_n_per_group
from guildmart.warehouse.star import Star, filter_known_customers, get_sales_facts

# Inclusive bounds for each age band. Null or out-of-range ages are labelled "unknown".
AGE_BANDS = {
    "0-17": (0, 17),
    "18-29": (18, 29),
    "30-44": (30, 44),
    "45-59": (45, 59),
    "60+": (60, 110),
}


def get_top_categories(star: Star) -> DataFrame:
    """Return each customer's most ordered categories, including ties; ``in_mart`` flags the one used by the mart."""
    sales = get_sales_facts(star).where("product_type IS NOT NULL")
    category_counts = sales.groupBy("customer_id", "product_type").agg(
        *alias_columns(count_product="count(*)")
    )
    window = Window.partitionBy("customer_id")
    count = F.col("count_product")
    top_categories = category_counts.select(
        "*",
        *alias_columns(
            share=count / F.sum(count).over(window),
            leads=count == F.max(count).over(window),
        ),
    ).where("leads")
    with_tie_counts = top_categories.select(
        *category_counts.columns,
        F.count("*").over(window).alias("tied_categories"),
        "share",
        (F.col("product_type") == F.min("product_type").over(window)).alias("in_mart"),
    )
    return filter_known_customers(with_tie_counts, star)


def get_top_craftsmen(star: Star, top_n: int) -> DataFrame:
    """Return each customer's top craftsmen by order count, with spend. Ties are broken by the smaller id."""
    agg_exprs = alias_columns(count_craftsman="count(*)", money=total_money())
    pair_totals = star.reusable(
        get_sales_facts(star).groupBy("customer_id", "craftsman_id").agg(*agg_exprs)
    )
    totals = filter_known_customers(
        pair_totals.groupBy("customer_id").agg(
            *alias_columns(orders="sum(count_craftsman)")
        ),
        star,
    )
    top_craftsmen = top_n_per_group(
        pair_totals, ["customer_id"], [F.desc("count_craftsman"), "craftsman_id"], top_n
    )
    names = star.craftsmen.select("craftsman_id", "craftsman_name")
    return lookup_join(
        top_craftsmen.join(totals, "customer_id"),
        names,
        "craftsman_id",
        keys_from=star.facts,
    ).selectExpr(
        "customer_id",
        "position",
        *names.columns,
        "count_craftsman",
        "money",
        "count_craftsman / orders AS share",
    )


def get_monthly_favourites(star: Star) -> DataFrame:
    """Return each customer's top category and craftsman per month, flagging changes from their previous active month."""
    modes = mode_per_group(
        get_sales_facts(star),
        ["customer_id", "month"],
        category="product_type",
        craftsman="craftsman_id",
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    has_previous_month = F.row_number().over(customer_window) > 1
    monthly_favourites = modes.select(
        "customer_id",
        *alias_columns(
            report_period=month_label("month"),
            top_product_category="category",
            category_orders="category_count",
            top_craftsman_id="craftsman",
            craftsman_orders="craftsman_count",
            category_changed=has_previous_month
            & ~F.equal_null("category", F.lag("category").over(customer_window)),
            craftsman_changed=has_previous_month
            & ~F.equal_null("craftsman", F.lag("craftsman").over(customer_window)),
        ),
    )
    return filter_known_customers(monthly_favourites, star)


def compute_demand_by_age(star: Star) -> DataFrame:
    """Aggregate orders, distinct customers and spend by category and customer age band on the order date."""
    birthdays = star.customers.select("customer_id", "customer_birthday")
    facts = lookup_join(
        get_sales_facts(star), birthdays, "customer_id", "inner", keys_from=star.facts
    )
    band_conditions = {
        band: F.col("age").between(*bounds) for band, bounds in AGE_BANDS.items()
    }
    demand = (
        facts.withColumn("age", age_on("order_created_date", "customer_birthday"))
        .groupBy(
            first_matching_label({**band_conditions, "unknown": "true"}).alias(
                "age_band"
            ),
            "product_type",
        )
        .agg(
            *alias_columns(
                count_order="count(*)",
                customers="count(DISTINCT customer_id)",
                money=total_money(),
            )
        )
    )
    band_order_count = F.sum("count_order").over(Window.partitionBy("age_band"))
    return demand.withColumn("band_share", F.col("count_order") / band_order_count)
