"""Similarity clustering: bucket nodes by hash key, verify candidate pairs, and keep only spanning edges."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildmart.llm.batches import changes, rebatch
from guildmart.llm.corpus import stored
from guildmart.operators.graph import connected_components
from guildmart.operators.joins import lookup_join
from guildmart.sources.scratch import scratch_scope

# Target total weight of a group of members. Groups are compared in pairs, and a typical member has weight 1.
GROUP_WEIGHT = 256
# Maximum factor by which groups are enlarged for all-pairs comparison, to reduce row replication.
_WIDENING = 4

# Maps an array of values to a boolean matrix marking the similar pairs.
SimilarityPredicate = Callable[[pa.Array], np.ndarray]

_MEMBER_COLUMNS = ["bucket", "node", "value", "weight"]


def find_candidate_buckets(keys: DataFrame) -> DataFrame:
    """Return ``bucket`` and ``node`` for every node that shares a ``key`` with another node.

    Similar nodes share many keys. Keys with the same minimum and maximum node are merged into one bucket
    so that those nodes are compared only once.
    """
    with scratch_scope() as scope:
        node_bounds = keys.groupBy("key").agg(
            F.min("node").alias("low"), F.max("node").alias("high")
        )
        shared_keys = stored(
            node_bounds.where("low < high").select(
                "key", F.xxhash64("low", "high").alias("bucket")
            )
        )
        return scope.keep(
            stored(
                lookup_join(keys, shared_keys, "key", "inner")
                .select("bucket", "node")
                .distinct()
            )
        )


def cluster_candidates(
    members: DataFrame, are_close: SimilarityPredicate, group_weight: int = GROUP_WEIGHT
) -> DataFrame:
    """Return the ``component`` of each ``node`` connected to a smaller node by similar pairs within buckets.

    ``members`` contains ``bucket``, ``node``, ``value``, the value's ``weight`` and the node's ``copies``.
    No similar pair is missed, but pairs are not emitted individually: comparing m members yields fewer than m edges.

    A bucket with more than two groups is treated as skewed. Its core, the members connected through a few
    landmarks, is found in linear time and needs no further internal comparison; for near-duplicates this covers
    almost all members. Only the rest are compared with each other and with the core, in tiles of two groups.
    """
    with scratch_scope() as scope:
        bucket_stats = members.groupBy("bucket").agg(
            F.ceil(F.sum("weight") / group_weight).alias("groups"),
            F.max_by("node", F.struct("copies", "node")).alias("most_copied"),
        )
        skewed_buckets = stored(bucket_stats.where("groups > 2"))
        tiles = lookup_join(members, skewed_buckets, "bucket", "anti").selectExpr(
            "bucket AS tile", "node", "value", "weight"
        )
        if skewed_buckets.isEmpty():
            raw_edges = _find_spanning_edges(tiles, are_close)
        else:
            skewed_members = stored(
                _with_cores(
                    lookup_join(members, skewed_buckets, "bucket", "inner"), are_close
                )
            )
            core_edges = skewed_members.where("node != core").select("node", "core")
            raw_edges = _find_spanning_edges(
                tiles.union(_assign_tiles(skewed_members, group_weight)), are_close
            ).union(core_edges)
        edges = raw_edges.selectExpr(
            "greatest(node, other) AS high", "least(node, other) AS low"
        ).distinct()
        return scope.keep(connected_components(stored(edges)))


def _with_cores(skewed_members: DataFrame, are_close: SimilarityPredicate) -> DataFrame:
    """Add a ``core`` column: the core's representative node for core members, otherwise null.

    Group 0 holds the landmarks and is compared with every other group in its bucket.
    """
    assigned = skewed_members.withColumn(
        "own", F.expr("if(node = most_copied, 0, pmod(xxhash64(node), groups))")
    )
    tiles = assigned.selectExpr(
        *_MEMBER_COLUMNS,
        "own",
        "explode(if(own = 0, sequence(1, groups - 1), array(own))) AS tile",
    )
    sorted_tiles = tiles.repartition("bucket", "tile").sortWithinPartitions(
        "bucket", "tile", "own", "node"
    )
    schema = skewed_members.selectExpr(*_MEMBER_COLUMNS, "bigint(NULL) AS core").schema
    return sorted_tiles.mapInArrow(partial(_find_cores, are_close=are_close), schema)


def _find_cores(
    batches: Iterator[pa.RecordBatch], are_close: SimilarityPredicate
) -> Iterator[pa.RecordBatch]:
    """Expand each core from the largest landmark-only component, which is the same in every tile of a bucket."""
    for tile in (
        batch[part]
        for batch, parts in _rebatch_by_tile(batches, "bucket", "tile")
        for part in parts
    ):
        adjacency = are_close(tile["value"])
        n_landmarks = np.count_nonzero(tile["own"].to_numpy() == 0)
        seed = np.bincount(
            _label_components(adjacency[:n_landmarks, :n_landmarks])
        ).argmax()
        labels = _label_components(adjacency)
        core = pa.array(
            np.full(len(tile), tile["node"][seed].as_py()), mask=labels != labels[seed]
        )
        yield tile.select(_MEMBER_COLUMNS).append_column("core", core)[
            0 if tile["tile"][0].as_py() == 1 else n_landmarks :
        ]


def _assign_tiles(skewed_members: DataFrame, group_weight: int) -> DataFrame:
    """Hash members into groups, non-core groups first, and pair each non-core group with every group."""
    weights = skewed_members.groupBy("bucket").agg(
        F.expr("sum(nvl2(core, 0, weight)) AS outside"),
        F.expr("sum(nvl2(core, weight, 0)) AS inside"),
    )
    size = f"least(greatest(outside, {group_weight}), {_WIDENING * group_weight})"
    group_counts = weights.selectExpr(
        "bucket", f"ceil(outside / {size}) AS open", f"ceil(inside / {size}) AS settled"
    )
    assigned = lookup_join(
        skewed_members, stored(group_counts.where("open > 0")), "bucket", "inner"
    ).selectExpr(
        "*",
        "nvl2(core, open + pmod(xxhash64(node), settled), pmod(xxhash64(node), open)) AS own",
        "explode(sequence(0, nvl2(core, open, open + settled) - 1)) AS other",
    )
    tile_expr = "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile"
    return assigned.selectExpr(tile_expr, "node", "value", "weight")


def _find_spanning_edges(tiles: DataFrame, are_close: SimilarityPredicate) -> DataFrame:
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "node")
    return sorted_tiles.mapInArrow(
        partial(_link_tiles, are_close=are_close), "node bigint, other bigint"
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], are_close: SimilarityPredicate
) -> Iterator[pa.RecordBatch]:
    for batch, tiles in _rebatch_by_tile(batches, "tile"):
        nodes, values = batch["node"].to_numpy(), batch["value"]
        roots = nodes[
            np.concatenate(
                [
                    tile.start + _label_components(are_close(values[tile]))
                    for tile in tiles
                ]
            )
        ]
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "other": roots[nodes != roots]}
        )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], *key_cols: str
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Yield batches of complete tiles with a slice for each tile. Input must be sorted by ``key_cols``."""

    def is_tile_start(batch: pa.RecordBatch) -> np.ndarray:
        return np.logical_or.reduce(
            [changes(batch[column].to_numpy()) for column in key_cols]
        )

    for batch in rebatch(batches, is_tile_start, "weight", 32 * GROUP_WEIGHT):
        yield batch, [
            slice(*bounds)
            for bounds in pairwise(
                [*np.flatnonzero(is_tile_start(batch)).tolist(), len(batch)]
            )
        ]


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the lowest row index in its connected component."""
    labels = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if labels[root] < 0 else []
        while len(frontier):
            labels[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
