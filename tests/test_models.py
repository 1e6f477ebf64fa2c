"""Test holdout model performance on the sample tables and invariants that apply to any input."""

from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest

from guildmart.models import jobs
from guildmart.sources.store import Store
from guildmart.tables import FACTS, PRODUCTS
from tests.support.compare import assert_matches_sql, connect_duckdb, collect_row_counts
from tests.support.shop import fact, product
from tests.support.tables import generate_edge_case_tables, write_tables


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample(request, samples):
    return str(samples / request.param)


def craftsmen_by_customer(data_dir, date_operator):
    craftsman_ids = defaultdict(set)
    sql = f"SELECT customer_id, craftsman_id FROM f_order WHERE order_created_date {date_operator} DATE '2025-07-01'"
    for pair in connect_duckdb(data_dir).sql(sql).fetchall():
        if None not in pair:
            craftsman_ids[pair[0]].add(pair[1])
    return craftsman_ids


def get_validated_recommendations(spark, data_dir):
    """Return recommendations by customer, asserting each list is complete and has only craftsmen new to them."""
    history = craftsmen_by_customer(data_dir, "<")
    recommendations = defaultdict(list)
    for customer, position, craftsman in sorted(
        jobs.recommend_craftsmen(spark, data_dir).collect()
    ):
        recommendations[customer].append(craftsman)
        assert position == len(recommendations[customer])
    all_craftsmen = set().union(*history.values())
    assert set(recommendations) <= set(history)
    for customer, craftsmen in history.items():
        candidates = all_craftsmen - craftsmen
        assert (
            len(recommendations[customer])
            == len(candidates.intersection(recommendations[customer]))
            == min(5, len(candidates))
        )
    return recommendations


def test_segments_explain_most_of_the_variance(spark, sample, tmp_path):
    customers = jobs.customer_segments(spark, sample, str(tmp_path)).toPandas()
    log_rfm = np.log1p(
        customers[["recency_days", "frequency", "money"]].astype(float).clip(lower=0)
    )
    features = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
    residuals = features - features.groupby(customers.segment).transform("mean")
    assert set(customers.segment) == set(range(5))
    assert (residuals**2).sum().sum() <= 0.35 * (features**2).sum().sum()
    assert Store(spark, str(tmp_path)).read("segment_centres").count() == 5


@pytest.mark.parametrize(("points", "crowd"), [(1, 200), (2, 0), (3, 200), (5, 200)])
def test_few_distinct_points_get_separate_segments_despite_skew(
    spark, tmp_path, points, crowd
):
    days = [1] * crowd + list(range(1, points + 1))
    facts = [
        fact(i, (1, 1, i), f"2024-01-0{day}", None, None) for i, day in enumerate(days)
    ]
    segments = jobs.customer_segments(spark, write_tables(tmp_path, {FACTS: facts}))
    assert sorted(
        segment
        for segment, _ in collect_row_counts(segments, "segment", "recency_days")
    ) == list(range(points))


def test_repeat_purchase_model_meets_auc_threshold(spark, sample):
    predictions = jobs.predict_repeat_purchase(spark, sample).toPandas()
    positives = predictions.ordered_again.sum()
    negatives = (~predictions.ordered_again).sum()
    rank_sum = predictions.probability.rank()[predictions.ordered_again].sum()
    assert predictions.probability.between(0, 1).all()
    assert (rank_sum - positives * (positives + 1) / 2) / (positives * negatives) >= 0.8


def test_evaluation_labels_match_reference_sql(spark, awkward_data):
    customers_sql = """
        SELECT customer_id, count(*) FILTER (order_created_date < DATE '2025-09-01') AS past_orders,
               count(*) FILTER (order_created_date BETWEEN DATE '2025-09-01' AND DATE '2025-11-30') > 0 AS ordered_again
        FROM f_order WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING past_orders > 0"""
    orders_sql = """
        SELECT order_id, if(order_status = 'done' AND order_completion_date >= order_created_date,
                            order_completion_date - order_created_date, NULL) AS actual_days
        FROM f_order WHERE order_created_date >= DATE '2025-07-01'"""
    repeat_df, completion_df = (
        job(spark, awkward_data)
        for job in (jobs.predict_repeat_purchase, jobs.predict_completion_days)
    )
    assert assert_matches_sql(repeat_df, customers_sql, awkward_data) == ["probability"]
    assert assert_matches_sql(completion_df, orders_sql, awkward_data) == [
        "predicted_days"
    ]


def test_orders_after_the_cutoff_do_not_leak_into_the_probabilities(
    spark, awkward_data, tmp_path
):
    tables = generate_edge_case_tables()
    pre_cutoff_facts = [
        row
        for row in tables[FACTS]
        if row.get("order_created_date", date.min) < date(2025, 9, 1)
    ]
    pre_cutoff_probabilities, full_probabilities = (
        dict(
            jobs.predict_repeat_purchase(spark, data_dir)
            .select("customer_id", "probability")
            .collect()
        )
        for data_dir in (
            write_tables(tmp_path, {**tables, FACTS: pre_cutoff_facts}),
            awkward_data,
        )
    )
    assert pre_cutoff_probabilities == pytest.approx(full_probabilities, abs=2e-6)


def test_completion_time_model_beats_median_baseline(spark, sample):
    [(median,)] = connect_duckdb(sample).sql("""
        SELECT median(order_completion_date - order_created_date) FROM f_order
        WHERE order_status = 'done' AND order_completion_date BETWEEN order_created_date AND DATE '2025-06-30'
    """).fetchall()
    orders = jobs.predict_completion_days(spark, sample).toPandas()
    assert orders.predicted_days.between(0, 10_000).all()
    assert (orders.predicted_days - orders.actual_days).abs().mean() <= 0.8 * (
        median - orders.actual_days
    ).abs().mean()


def test_predicts_completion_time_for_orders_with_null_and_unknown_ids(
    spark, awkward_data
):
    predictions = (
        jobs.predict_completion_days(spark, awkward_data).toPandas().predicted_days
    )
    holdout_facts = [
        row
        for row in generate_edge_case_tables()[FACTS]
        if row.get("order_created_date", date.min) >= date(2025, 7, 1)
    ]
    assert predictions.between(0, 40).sum() == len(holdout_facts) > 0


@pytest.mark.parametrize(("scale", "accuracy"), [("sf0.01", 0.5), ("sf0.1", 0.7)])
def test_product_classifier_meets_accuracy_threshold(spark, samples, scale, accuracy):
    products = (
        jobs.predict_product_type(spark, str(samples / scale))
        .toPandas()
        .dropna(subset="product_type")
    )
    assert (products.predicted_type == products.product_type).mean() >= accuracy


def test_product_classifier_uses_rare_tokens_in_large_vocabulary(spark, tmp_path):
    filler = " ".join(f"w{i}" for i in range(66_000))
    examples = [
        ("Kite", "toy"),
        ("Tote", "bag"),
        ("Purse", "bag"),
        ("Doll", "toy"),
        ("Kite", None),
        ("Tote", None),
    ]
    rows = [
        (i, name, label and filler, label, None, datetime(2024, 1, 1))
        for i, (name, label) in enumerate(examples)
    ]
    predictions = jobs.predict_product_type(
        spark, write_tables(tmp_path, {PRODUCTS: rows})
    )
    assert sorted(predictions.collect()) == [(4, None, "toy"), (5, None, "bag")]


def test_recommendations_beat_popularity_baseline(spark, sample):
    history = craftsmen_by_customer(sample, "<")
    holdout = craftsmen_by_customer(sample, ">=")
    customer_counts = Counter(
        craftsman for craftsmen in history.values() for craftsman in craftsmen
    )
    ranking = sorted(
        customer_counts, key=lambda craftsman: (-customer_counts[craftsman], craftsman)
    )
    baseline = {
        customer: [candidate for candidate in ranking if candidate not in seen][:5]
        for customer, seen in history.items()
    }

    def count_hits(recommendations):
        return sum(
            not holdout[customer].isdisjoint(craftsmen)
            for customer, craftsmen in recommendations.items()
        )

    assert count_hits(get_validated_recommendations(spark, sample)) > count_hits(
        baseline
    )


def test_recommendation_lists_are_shorter_when_few_candidates_remain(
    scaled_spark, awkward_data
):
    assert (
        len(
            {
                len(craftsmen)
                for craftsmen in get_validated_recommendations(
                    scaled_spark, awkward_data
                ).values()
            }
        )
        > 2
    )
