"""Training and scoring jobs that read tables from ``data`` and publish models to ``output``.

Jobs train only on data before their ``cutoff``, so the results also serve as a holdout evaluation.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildmart.analytics.value import compute_customer_totals
from guildmart.functions.columns import all_not_null
from guildmart.functions.dates import timestamp_ntz_literal
from guildmart.models.categories import fit_category_model, predict_categories
from guildmart.models.completion import fit_completion_model, predict_completion
from guildmart.models.recommendations import recommend
from guildmart.models.repeat_purchase import fit_repeat_model, predict_repeats
from guildmart.models.segments import segment_centres, with_features, with_segments
from guildmart.sources.scratch import frees_scratch
from guildmart.sources.store import Store, open_output_store, read_table, read_tables
from guildmart.tables import FACTS, PRODUCTS


def customer_segments(
    spark: SparkSession, data: str, output: str | None = None, segments: int = 5
) -> DataFrame:
    """Segment customers by recency, frequency and monetary value (RFM), and publish the centroids."""
    totals = compute_customer_totals(*read_tables(spark, data, FACTS, PRODUCTS))
    segmented = with_segments(with_features(totals), segments)
    open_output_store(spark, output).publish(
        "segment_centres", segment_centres(segmented)
    )
    return segmented.drop("features")


@frees_scratch
def predict_repeat_purchase(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    cutoff: date = date(2025, 9, 1),
) -> DataFrame:
    """Predict which customers will order again within three months of the cutoff."""
    facts, products = read_tables(spark, data, FACTS, PRODUCTS)
    model = fit_repeat_model(facts, products, cutoff)
    _publish_model(open_output_store(spark, output), "repeat_purchase_model", model)
    return predict_repeats(model, facts, products, cutoff)


@frees_scratch
def predict_completion_days(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    cutoff: date = date(2025, 7, 1),
) -> DataFrame:
    """Predict days to completion for orders placed on or after the cutoff, using features known at order time."""
    facts, products = read_tables(spark, data, FACTS, PRODUCTS)
    model = open_output_store(spark, output).draft()
    fit_completion_model(model, facts, products, cutoff)
    model.commit()
    return predict_completion(
        model, facts.where(F.col("order_created_date") >= cutoff), products
    )


def predict_product_type(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    cutoff: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Predict a category for products that are unlabelled or were loaded at or after the cutoff."""
    products = read_table(spark, data, PRODUCTS)
    is_training_row = F.isnotnull("product_type") & (
        F.col("load_dttm") < timestamp_ntz_literal(cutoff)
    )
    model = open_output_store(spark, output).draft()
    fit_category_model(model, products.where(is_training_row))
    model.commit()
    return predict_categories(model, products.where(~is_training_row))


@frees_scratch
def recommend_craftsmen(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    cutoff: date = date(2025, 7, 1),
    places: int = 5,
) -> DataFrame:
    """Recommend craftsmen that each customer had not ordered from before the cutoff."""
    facts, products = read_tables(spark, data, FACTS, PRODUCTS)
    history = facts.where(
        all_not_null(["customer_id", "craftsman_id"])
        & (F.col("order_created_date") < cutoff)
    )
    return open_output_store(spark, output).publish(
        "recommended_craftsmen", recommend(history, products, places)
    )


def _publish_model(store: Store, name: str, model: MLWritable) -> None:
    """Save a model to a new directory and record its path in the store property ``name``."""
    txn = store.draft()
    txn.properties[name] = txn.new_folder(name)
    model.save(txn.properties[name])
    txn.commit()
