"""Connected components and PageRank as iterative joins, materializing results to truncate lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildmart.functions.columns import alias_columns, union_by_name
from guildmart.operators.joins import lookup_join, salted_join, salts_by_frequency
from guildmart.sources.scratch import materialize, scratch_scope

# PageRank iterations between checkpoints; they reuse a single shuffle of the edges.
STEPS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node id in its ``component``, omitting that root node itself.

    ``edges`` has the columns ``high`` > ``low``. Alternates large-star and small-star steps (Kiveris
    et al., 2014), which never add edges. A path of length n converges in about log2(n) iterations.
    """

    def get_min_neighbours(edges_df: DataFrame, node_column: str) -> DataFrame:
        return edges_df.groupBy(F.col("high").alias(node_column)).agg(
            *alias_columns(smallest="min(low)")
        )

    with scratch_scope() as scope:
        edges = materialize(edges)
        while not _is_star_forest(edges):
            large_star = lookup_join(edges, get_min_neighbours(edges, "low"), "low")
            large_star = large_star.selectExpr("high", "coalesce(smallest, low) AS low")
            small_star = lookup_join(
                large_star,
                get_min_neighbours(large_star, "high"),
                "high",
                keys_from=edges,
            )
            small_star = small_star.selectExpr(
                "if(low = smallest, high, low) AS high", "smallest AS low"
            )
            previous_edges, edges = edges, materialize(small_star.distinct())
            scope.free(previous_edges)
        return scope.keep(edges).selectExpr("high AS node", "low AS component")


def page_rank(
    edges: DataFrame, nodes: DataFrame, num_iterations: int, damping: float
) -> DataFrame:
    """Return each ``node`` with its ``score`` after ``num_iterations``, plus its ``in_weight`` and ``out_weight``.

    ``edges`` has one row per ``source`` and ``target``, with a ``weight``. Scores start uniform and
    always sum to 1: a dangling node (no outgoing edges) distributes its score evenly over all nodes.
    """
    edges = materialize(edges)
    node_weights = [
        nodes.selectExpr("node", "0L AS in_weight", "0L AS out_weight"),
        edges.selectExpr("target AS node", "weight AS in_weight"),
        edges.selectExpr("source AS node", "weight AS out_weight"),
    ]
    weight_sums = alias_columns(
        in_weight="sum(in_weight)", out_weight="sum(out_weight)"
    )
    nodes = materialize(union_by_name(node_weights).groupBy("node").agg(*weight_sums))
    node_count, dangling_count = nodes.selectExpr(
        "greatest(count(*), 1)", "count_if(out_weight = 0)"
    ).first()

    # A virtual pool state tracks the total score of the dangling nodes, so each iteration is one
    # join and one aggregation, with no global total to collect in between.
    dangling_pool = nodes.sparkSession.range(1).selectExpr(
        "0L AS node", "true AS is_pool", f"{dangling_count}L AS members"
    )
    states = union_by_name(
        [nodes.selectExpr("node", "false AS is_pool", "1L AS members"), dangling_pool]
    )
    scores = states.selectExpr("node", "is_pool", f"members / {node_count} AS score")
    transitions = materialize(_build_transitions(edges, nodes, scores, damping))

    join_keys = ["node", "is_pool"]
    num_salts = salts_by_frequency(transitions.select(*join_keys))

    def propagate_scores(scores: DataFrame) -> DataFrame:
        contributions = salted_join(transitions, scores, join_keys, "inner", num_salts)
        return (
            contributions.groupBy("to_node", "to_pool")
            .agg(F.expr("sum(base + share * score)"))
            .toDF(*join_keys, "score")
        )

    with scratch_scope() as scope:
        for iteration in range(1, num_iterations + 1):
            scores = propagate_scores(scores)
            if iteration % STEPS_PER_CHECKPOINT == 0:
                stale_checkpoints, scores = scope.inputs_of(scores), materialize(scores)
                scope.free(*stale_checkpoints)
        scope.keep(scores)
    return scores.where("NOT is_pool").drop("is_pool").join(nodes, "node")


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, uniform_scores: DataFrame, damping: float
) -> DataFrame:
    """Build the transition table: each row contributes ``base + share * score`` to (``to_node``, ``to_pool``)."""
    out_weights = nodes.selectExpr("node AS source", "out_weight")
    edge_transitions = lookup_join(edges, out_weights, "source").selectExpr(
        "source AS node",
        "false AS is_pool",
        "target AS to_node",
        "false AS to_pool",
        f"{damping}D * weight / out_weight AS share",
        "0D AS base",
    )
    dangling_nodes = nodes.where("out_weight = 0").selectExpr("node AS to_node")
    targets = edges.selectExpr("target AS to_node")
    into_pool = lookup_join(
        edge_transitions, dangling_nodes, "to_node", "semi", keys_from=targets
    )
    from_pool = uniform_scores.withColumnsRenamed(
        {"node": "to_node", "is_pool": "to_pool"}
    ).selectExpr(
        "0L AS node",
        "true AS is_pool",
        "to_node",
        "to_pool",
        f"{damping}D * score AS share",
        f"(1 - {damping}D) * score AS base",
    )
    return union_by_name(
        [
            edge_transitions,
            into_pool.withColumns({"to_node": F.lit(0), "to_pool": F.lit(True)}),
            from_pool,
        ]
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        *alias_columns(unsettled="bool_or(is_high) AND count(*) > 1")
    )
    return nodes.where("unsettled").isEmpty()
