"""Customer value segmentation, with exact ranks computed without a single-partition sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guildmart.functions.columns import first_matching_label, alias_columns
from guildmart.functions.money import total_money
from guildmart.operators.ordered import OrderedRows, SumBefore, compute_value_ranks
from guildmart.sources.scratch import materialize
from guildmart.warehouse.star import priced, get_purchases

SCORE_LEVELS = 5

# Metric expression for each score. Recency is negated so that higher is always better.
_RFM_METRICS = {"r_score": "-recency_days", "f_score": "frequency", "m_score": "money"}

# A customer gets the first class whose threshold exceeds the percentage of total spend from higher-ranked customers.
SPEND_CLASSES = {"A": 80, "B": 95, "C": 100}


def compute_customer_totals(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Materialize customer totals and return ``recency_days`` (as of the latest order overall), ``frequency`` and ``money``."""
    agg_exprs = alias_columns(
        last_day="max(order_created_date)", frequency="count(*)", money=total_money()
    )
    totals = materialize(
        priced(get_purchases(facts), products).groupBy("customer_id").agg(*agg_exprs)
    )
    as_of_epoch_day = totals.selectExpr(
        "coalesce(unix_date(max(last_day)), 0)"
    ).first()[0]
    return totals.selectExpr(
        "customer_id",
        f"{as_of_epoch_day} - unix_date(last_day) AS recency_days",
        "frequency",
        "money",
    )


def compute_rfm_scores(totals: DataFrame) -> DataFrame:
    """Assign RFM quintile scores based on the share of customers with a strictly worse value; ties score equally.

    A score increases by one for each quintile threshold that the value exceeds, so only four
    thresholds per metric are needed.
    """
    stack_args = ", ".join(
        f"'{score}', CAST({metric} AS decimal(22,2))"
        for score, metric in _RFM_METRICS.items()
    )
    ranks = compute_value_ranks(
        totals.selectExpr(
            f"stack({len(_RFM_METRICS)}, {stack_args}) AS (score, merit)"
        ),
        ["score"],
        "merit",
    )
    boundary = f"step * {totals.count()}L"
    thresholds = (
        ranks.selectExpr("*", f"explode(sequence(1, {SCORE_LEVELS - 1})) AS step")
        .where(
            f"{SCORE_LEVELS} * below < {boundary} AND {boundary} <= {SCORE_LEVELS} * (below + equal)"
        )
        .collect()
    )

    def build_score_column(score: str) -> Column:
        threshold_checks = (
            F.expr(_RFM_METRICS[score]) > row.merit
            for row in thresholds
            if row.score == score
        )
        return sum((check.cast("int") for check in threshold_checks), F.lit(1))

    return totals.withColumns(
        {score: build_score_column(score) for score in _RFM_METRICS}
    )


def compute_spend_concentration(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Rank paying customers by descending spend, with cumulative spend and ABC classification."""
    customer_spend = (
        priced(get_purchases(facts), products)
        .groupBy("customer_id")
        .agg(*alias_columns(money=total_money()))
    )
    with_sort_key = customer_spend.where("money > 0").selectExpr(
        "*", "-money AS negated"
    )
    ordered = OrderedRows.of(with_sort_key, [], ["negated", "customer_id"])
    ranked = ordered.scan(
        customers_ahead=SumBefore("1L"), money_ahead=SumBefore("money")
    ).rows
    class_conditions = {
        name: f"100 * money_ahead < {percent} * total"
        for name, percent in SPEND_CLASSES.items()
    }
    return ranked.withColumn(
        "total", ordered.rows.select(F.sum("money")).scalar()
    ).select(
        "customer_id",
        *alias_columns(position="customers_ahead + 1"),
        "money",
        *alias_columns(
            cumulative_money="CAST(money_ahead + money AS decimal(20,2))",
            cumulative_share="double(money_ahead + money) / double(total)",
            spend_class=first_matching_label(class_conditions),
        ),
    )
