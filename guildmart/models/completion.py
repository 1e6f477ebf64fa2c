"""Order completion time model: a baseline scaled by category, craftsman and product effects.

The model is additive in log days and is stored as one effects table per factor. It has a coefficient
for every craftsman and product, too many for a vector on a single machine.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guildmart.functions.columns import alias_columns
from guildmart.functions.dates import completion_days
from guildmart.operators.joins import lookup_join
from guildmart.sources.scratch import materialize
from guildmart.sources.store import Draft, Snapshot

# Ordered from coarse to fine; each factor is fitted to the residuals of the previous ones.
FACTORS = ("product_type", "craftsman_id", "product_id")
# Pseudo-count of zero-effect orders, which shrinks the effects of rare values towards 0.
PRIOR_ORDERS = 3


def actual_days() -> Column:
    """Return the completion time in days, or null if the order is not done or the duration is negative."""
    days = completion_days()
    return F.when((F.col("order_status") == "done") & (days >= 0), days)


def fit_completion_model(
    model: Draft, facts: DataFrame, products: DataFrame, cutoff: date
) -> None:
    """Fit on orders completed before ``cutoff`` and write the effects to ``model``."""
    completed = facts.where(F.col("order_completion_date") < cutoff).withColumn(
        "days", actual_days()
    )
    agg_exprs = alias_columns(orders="count(*)", log_days="avg(log1p(days))")
    group_stats = materialize(
        _with_category(completed.dropna(subset=["days"]), products)
        .groupBy(*FACTORS)
        .agg(*agg_exprs)
    )
    intercept = group_stats.selectExpr("sum(orders * log_days) / sum(orders)").first()[
        0
    ]
    model.properties["typical_log_days"] = intercept or 0.0
    effect = alias_columns(
        effect=f"sum(orders * (log_days - expected)) / (sum(orders) + {PRIOR_ORDERS})"
    )
    for index, factor in enumerate(FACTORS):
        predictions = _with_prediction(model, group_stats, FACTORS[:index])
        model.replace(
            f"{factor}_effects",
            predictions.dropna(subset=[factor]).groupBy(factor).agg(*effect),
        )


def predict_completion(
    model: Snapshot, facts: DataFrame, products: DataFrame
) -> DataFrame:
    """Return ``predicted_days`` and ``actual_days`` per order. Unseen factor values have zero effect."""
    orders = _with_category(facts, products).select(
        "order_id", *FACTORS, actual_days().alias("actual_days")
    )
    predictions = _with_prediction(model, materialize(orders), FACTORS)
    return predictions.selectExpr(
        "order_id", "actual_days", "greatest(expm1(expected), 0D) AS predicted_days"
    )


def _with_category(facts: DataFrame, products: DataFrame) -> DataFrame:
    return lookup_join(
        facts, products.select("product_id", "product_type"), "product_id"
    )


def _with_prediction(
    model: Snapshot, orders: DataFrame, factors: tuple[str, ...]
) -> DataFrame:
    df = orders.withColumn("expected", F.lit(model.properties["typical_log_days"]))
    for factor in factors:
        df = lookup_join(df, model.read(f"{factor}_effects"), factor, keys_from=orders)
        df = df.withColumn("expected", F.expr("expected + coalesce(effect, 0)")).drop(
            "effect"
        )
    return df
