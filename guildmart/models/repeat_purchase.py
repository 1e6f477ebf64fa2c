"""Repeat purchase prediction using logistic regression on customer order history."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guildmart.functions.columns import alias_columns
from guildmart.sources.scratch import materialize
from guildmart.warehouse.star import priced, get_purchases

HORIZON_MONTHS = 3

# Aggregates over a customer's orders before the cutoff; ``age`` is the number of days from order to cutoff.
FEATURES = {
    "orders": "count(age)",
    "orders_last_quarter": "count_if(age <= 91)",
    "orders_last_year": "count_if(age <= 365)",
    "days_since_last_order": "min(age)",
    "days_since_first_order": "max(age)",
    "money": "greatest(sum(nvl2(age, product_price, 0)), 0)",
}


def fit_repeat_model(
    facts: DataFrame, products: DataFrame, cutoff: date
) -> LogisticRegressionModel:
    """Fit the model with labels from the last horizon before ``cutoff``, to avoid leaking later data."""
    history = facts.where(F.col("order_created_date") < cutoff)
    examples = _build_features_and_labels(
        history, products, F.add_months(F.lit(cutoff), -HORIZON_MONTHS)
    )
    labelled = examples.selectExpr(
        "features", "double(ordered_again) AS label", "1D AS weight"
    )
    # Add one low-weight example per class as a weak prior, so the fit is defined even if a class is missing.
    zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), len(FEATURES)))
    prior = facts.sparkSession.range(2, numPartitions=1).select(
        zero_vector, F.expr("double(id)"), F.lit(0.01)
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=0.01, maxIter=30, tol=1e-4
    )
    return estimator.fit(materialize(labelled.union(prior)))


def predict_repeats(
    model: LogisticRegressionModel, facts: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Return the predicted ``probability`` and actual outcome for each customer with orders before ``cutoff``."""
    scored = model.transform(_build_features_and_labels(facts, products, F.lit(cutoff)))
    probability = F.round(vector_to_array("probability")[1], 6)
    return scored.select(
        "customer_id", "past_orders", "ordered_again", probability.alias("probability")
    )


def _build_features_and_labels(
    facts: DataFrame, products: DataFrame, cutoff: Column
) -> DataFrame:
    """Build features from orders before the cutoff and labels from the prediction horizon that follows it."""
    created_date = F.col("order_created_date")
    orders = priced(
        get_purchases(facts).where(created_date < F.add_months(cutoff, HORIZON_MONTHS)),
        products,
    )
    features = F.array(*(F.log1p(F.expr(feature)) for feature in FEATURES.values()))
    return (
        orders.withColumn(
            "age", F.when(created_date < cutoff, F.datediff(cutoff, created_date))
        )
        .groupBy("customer_id")
        .agg(
            *alias_columns(
                past_orders="count(age)",
                ordered_again="bool_or(age IS NULL)",
                features=features,
            )
        )
        .where("past_orders > 0")
        .withColumn("features", array_to_vector("features"))
    )
