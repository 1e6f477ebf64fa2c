"""Popularity-based craftsman recommendations, weighted by each customer's category affinity.

Craftsmen are ranked by customer count, both within their primary category and overall. A candidate's
score is the customer's affinity for a ranking times the craftsman's share of it, taking the maximum
over the two rankings. If a customer has ordered from ``n`` craftsmen in a ranking, its top ``k`` unseen
craftsmen are within the first ``n + k`` ranks. The result is therefore exact, and the cost scales
with the number of orders rather than customers times craftsmen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildmart.functions.columns import alias_columns
from guildmart.operators.joins import lookup_join, with_size_stats
from guildmart.operators.ordered import OrderedRows, SumBefore
from guildmart.operators.ranking import mode_per_group, top_n_per_group
from guildmart.session import get_shuffle_partitions
from guildmart.sources.scratch import materialize

# Affinity is the number of craftsmen in a ranking that a customer has ordered from; overall affinity is down-weighted.
OVERALL_POPULARITY_WEIGHT = 0.6
# Long rank ranges are split into blocks of this size to spread them across tasks.
RANK_BLOCK_SIZE = 1024

_OVERALL = "'overall'"


def recommend(facts: DataFrame, products: DataFrame, top_k: int) -> DataFrame:
    """For each customer in ``facts``, return the ``top_k`` craftsmen in ``facts`` they have not ordered from."""
    pair_key = ["customer_id", "craftsman_id"]
    interactions = materialize(facts.select(*pair_key).distinct())
    rankings = materialize(_build_popularity_rankings(facts, products, interactions))

    affinities = materialize(
        lookup_join(interactions, rankings, "craftsman_id", "inner")
        .groupBy("customer_id", "chart")
        .count()
    )
    candidate_ranks = (
        affinities.selectExpr(
            "*",
            f"explode(sequence(0, count + {top_k} - 1, {RANK_BLOCK_SIZE})) AS start",
        )
        .repartition(get_shuffle_partitions(facts.sparkSession), "customer_id", "start")
        .selectExpr(
            "*",
            f"explode(sequence(start, least(start + {RANK_BLOCK_SIZE}, count + {top_k}) - 1)) AS place",
        )
    )
    score = alias_columns(
        score=f"max(count * share * if(chart = {_OVERALL}, {OVERALL_POPULARITY_WEIGHT}D, 1D))"
    )
    candidates = (
        lookup_join(candidate_ranks, rankings, ["chart", "place"], "inner")
        .groupBy(*pair_key)
        .agg(*score)
    )
    recommendations = top_n_per_group(
        candidates.join(interactions, pair_key, "anti"),
        ["customer_id"],
        [F.desc("score"), "craftsman_id"],
        top_k,
    )
    return recommendations.select("customer_id", "position", "craftsman_id")


def _build_popularity_rankings(
    facts: DataFrame, products: DataFrame, interactions: DataFrame
) -> DataFrame:
    """Return each craftsman's zero-based rank (``place``) and customer ``share`` per ranking (``chart``)."""
    categorised_facts = lookup_join(
        facts, products.select("product_id", "product_type"), "product_id"
    )
    primary_categories = mode_per_group(
        categorised_facts, ["craftsman_id"], trade="product_type"
    )
    craftsmen = (
        interactions.groupBy("craftsman_id")
        .count()
        .join(primary_categories, "craftsman_id")
    )
    entries = craftsmen.selectExpr(
        "craftsman_id",
        "-count AS negated",
        f"explode(array({_OVERALL}, 'category ' || trade)) AS chart",
    )
    ordered = OrderedRows.of(entries.dropna(), ["chart"], ["negated", "craftsman_id"])
    totals = with_size_stats(
        ordered.rows.groupBy("chart").agg(*alias_columns(total="sum(negated)"))
    )
    ranked = lookup_join(
        ordered.scan(place=SumBefore("1L")).rows,
        totals,
        "chart",
        keys_from=ordered.rows,
    )
    return ranked.selectExpr(
        "chart", "place", "craftsman_id", "negated / total AS share"
    )
