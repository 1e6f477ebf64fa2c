"""Sales analytics: platform income, top craftsmen, craftsman affinity and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildmart.functions.columns import all_not_null, alias_columns
from guildmart.functions.dates import month_label
from guildmart.functions.money import platform_income, total_money
from guildmart.operators.cooccurrence import find_frequent_pairs
from guildmart.operators.graph import page_rank
from guildmart.operators.ordered import OrderedRows, Previous
from guildmart.operators.ranking import top_n_per_group
from guildmart.sources.scratch import materialize
from guildmart.warehouse.star import Star, get_reportable_facts


def compute_income_rollup(star: Star) -> DataFrame:
    """Roll up turnover, income and distinct customers and craftsmen from category-month to month, year and grand total.

    Two distinct counts over four grouping sets would expand each fact to twelve rows before the first shuffle.
    Instead, each fact is unpivoted into a customer row and a craftsman row, then pre-aggregated before the rollup.
    """
    rollup_keys = ["order_year", "order_month", "product_type"]
    unpivot_expr = (
        "stack(2, true, customer_id, false, craftsman_id) AS (is_customer, person_id)"
    )
    sum_exprs = alias_columns(orders="sum(orders)", turnover="sum(turnover)")
    facts = get_reportable_facts(star).selectExpr(
        "year(order_created_date) AS order_year",
        "month(order_created_date) AS order_month",
        "product_type",
        "1L AS orders",
        "product_price AS turnover",
        unpivot_expr,
    )
    person_keys = ["is_customer", "person_id"]
    pre_aggregated = facts.groupBy(*person_keys, *rollup_keys).agg(*sum_exprs)
    levels = [
        [*person_keys, *rollup_keys[:depth]] for depth in range(len(rollup_keys) + 1)
    ]
    level = "CASE grouping_id() WHEN 0 THEN 'category' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'total' END"
    per_person = pre_aggregated.groupingSets(levels, *person_keys, *rollup_keys).agg(
        *sum_exprs, *alias_columns(level=level)
    )
    totals = per_person.groupBy("level", *rollup_keys).agg(
        *alias_columns(
            count_order="sum(if(is_customer, orders, 0))",
            customers="count_if(is_customer)",
            craftsmen="count_if(NOT is_customer)",
            money=total_money("if(is_customer, turnover, NULL)"),
        )
    )
    return totals.withColumn("platform_money", platform_income("money"))


def get_top_craftsmen_by_category(star: Star, top_n: int) -> DataFrame:
    """Return the best-selling craftsmen per category and month, with their share of the group's total turnover."""
    group_keys = ["month", "product_type"]
    sales = get_reportable_facts(star).where(
        all_not_null(["product_type", "product_price"])
    )
    seller_totals = sales.groupBy(*group_keys, "craftsman_id").agg(
        *alias_columns(count_order="count(*)", money=total_money())
    )
    seller_totals = star.reusable(seller_totals)
    top_sellers = top_n_per_group(
        seller_totals,
        group_keys,
        [F.desc("money"), F.desc("count_order"), "craftsman_id"],
        top_n,
    )
    return (
        top_sellers.join(
            seller_totals.groupBy(*group_keys).agg(
                *alias_columns(turnover="sum(money)")
            ),
            group_keys,
        )
        .join(star.craftsmen, "craftsman_id")
        .select(
            month_label("month").alias("report_period"),
            "product_type",
            "position",
            "craftsman_id",
            "craftsman_name",
            "count_order",
            "money",
            *alias_columns(share="try_divide(double(money), double(turnover))"),
        )
    )


def find_affinity_pairs(facts: DataFrame, min_shared: int) -> DataFrame:
    """Find craftsman pairs with at least ``min_shared`` shared customers; ``lift`` is observed over expected overlap."""
    basket_items = materialize(
        facts.selectExpr("customer_id AS basket", "craftsman_id AS item")
        .dropna()
        .distinct()
    )
    customer_count = basket_items.select(F.count_distinct("basket")).scalar()
    return find_frequent_pairs(basket_items, min_shared).select(
        *alias_columns(
            craftsman_a="item_a",
            craftsman_b="item_b",
            shared_customers="shared",
            customers_a="baskets_a",
            customers_b="baskets_b",
            lift=F.expr("double(shared)")
            * customer_count
            / F.expr("double(baskets_a) * baskets_b"),
        )
    )


def compute_craftsman_pagerank(
    facts: DataFrame, num_iterations: int, damping: float
) -> DataFrame:
    """Compute PageRank over the transitions between craftsmen in each customer's consecutive orders."""
    orders = facts.select(
        "customer_id", "order_created_date", "order_id", "craftsman_id"
    ).dropna()
    order_sequences = OrderedRows.of(
        orders, ["customer_id"], ["order_created_date", "order_id"]
    )
    transitions = order_sequences.scan(source=Previous("craftsman_id")).rows.where(
        "source != craftsman_id"
    )
    edges = transitions.groupBy("source", *alias_columns(target="craftsman_id")).agg(
        *alias_columns(weight="count(*)")
    )
    ranks = page_rank(
        edges, orders.selectExpr("craftsman_id AS node"), num_iterations, damping
    )
    return ranks.withColumnRenamed("node", "craftsman_id")
