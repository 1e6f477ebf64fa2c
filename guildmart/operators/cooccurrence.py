"""Exact co-occurrence counts for frequent item pairs, avoiding pair explosion in the largest baskets.

A pair that shares ``k`` baskets shares at least one that is not among either item's ``k - 1``
largest. Each item is therefore pruned from up to ``k - 1`` large baskets, largest first. Candidate
pairs are generated from the remaining rows, and the pruned baskets are added back to the counts
(prefix filtering; Chaudhuri et al., 2006). A basket containing nearly every item thus generates
no pairs but still contributes to the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildmart.functions.columns import alias_columns
from guildmart.operators.joins import lookup_join, with_size_stats
from guildmart.operators.ranking import top_n_per_group
from guildmart.session import get_shuffle_partitions
from guildmart.sources.scratch import materialize

# Baskets above this size are large. After pruning, they are self-joined in tiles of about this width.
LARGE_BASKET_SIZE = 256

_PAIR_COLUMNS = ("item_a", "item_b", "baskets_a", "baskets_b")


def find_frequent_pairs(
    basket_items: DataFrame,
    min_support: int,
    large_basket_size: int = LARGE_BASKET_SIZE,
) -> DataFrame:
    """Return all pairs ``item_a`` < ``item_b`` that co-occur in at least ``min_support`` baskets.

    ``basket_items`` contains distinct (``basket``, ``item``) rows and should be materialized. The result
    has the co-occurrence count, ``shared``, and each item's basket count, ``baskets_a`` and ``baskets_b``.
    """
    retained_items = materialize(
        _prune_basket_items(basket_items, min_support, large_basket_size)
    )

    def unverified_links_sql(side: str, other_side: str) -> str:
        pruned_on_one_side = f"filter(array_except(spared_{side}, spared_{other_side}), basket -> more_big_{other_side})"
        return f"transform({pruned_on_one_side}, basket -> named_struct('basket', basket, 'item', item_{other_side}))"

    pair_counts = _count_basket_pairs(retained_items).selectExpr(
        *_PAIR_COLUMNS,
        "count + size(array_intersect(spared_a, spared_b)) AS shared",
        f"concat({unverified_links_sql('a', 'b')}, {unverified_links_sql('b', 'a')}) AS open_links",
    )
    candidates = materialize(
        pair_counts.where(f"shared + size(open_links) >= {min_support}")
    )

    # A basket pruned for only one item counts as shared if it still contains the other item.
    unverified_links = candidates.selectExpr(
        *_PAIR_COLUMNS, "shared", "inline(open_links)"
    )
    large_basket_items = retained_items.where("tiles > 1").selectExpr(
        "basket", "item", "true AS linked"
    )
    links_by_pair = lookup_join(
        unverified_links, large_basket_items, ["basket", "item"]
    ).groupBy(*_PAIR_COLUMNS)
    resolved_pairs = candidates.where("size(open_links) = 0").select(
        *_PAIR_COLUMNS, "shared"
    )
    return resolved_pairs.union(
        links_by_pair.agg(F.expr("max(shared) + count(linked)"))
    ).where(f"shared >= {min_support}")


def _prune_basket_items(
    basket_items: DataFrame, min_support: int, large_basket_size: int
) -> DataFrame:
    """Apply the prefix filter, adding each item's pruned baskets (``spared``) and each basket's tile count (``tiles``)."""
    large_baskets = with_size_stats(
        basket_items.groupBy("basket")
        .agg(*alias_columns(items="count(*)"))
        .where(f"items > {large_basket_size}")
    )
    with_basket_sizes = lookup_join(basket_items, large_baskets, "basket")
    largest_baskets = top_n_per_group(
        with_basket_sizes.where("items IS NOT NULL"),
        ["item"],
        [F.desc("items"), "basket"],
        min_support,
    )
    pruned_baskets = largest_baskets.groupBy("item").agg(
        *alias_columns(
            spared=f"array_sort(collect_list(basket) FILTER (WHERE position < {min_support}))",
            more_big=f"count(*) = {min_support}",
        )
    )
    frequent_items = (
        basket_items.groupBy("item")
        .agg(*alias_columns(baskets="count(*)"))
        .where(f"baskets >= {min_support}")
    )
    item_stats = frequent_items.join(pruned_baskets, "item", "left").selectExpr(
        "item",
        "baskets",
        "coalesce(spared, array()) AS spared",
        "coalesce(more_big, false) AS more_big",
    )
    return (
        lookup_join(
            with_basket_sizes, item_stats, "item", "inner", keys_from=basket_items
        )
        .where("NOT array_contains(spared, basket)")
        .withColumn(
            "tiles", F.expr(f"int(ceil(coalesce(items, 1) / {large_basket_size}))")
        )
    )


def _count_basket_pairs(basket_items: DataFrame) -> DataFrame:
    """Count shared baskets per item pair, splitting each basket's self-join into independent tiles."""
    item_columns = ["item", "baskets", "spared", "more_big"]
    tile_key = ["basket", "tile_a", "tile_b"]

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return basket_items.selectExpr(
            "basket",
            f"pmod(hash(item), tiles) AS tile_{side}",
            f"explode(sequence(0, tiles - 1)) AS tile_{other_side}",
            *(f"{column} AS {column}_{side}" for column in item_columns),
        ).repartition(get_shuffle_partitions(basket_items.sparkSession), *tile_key)

    pairs = (
        build_join_side("a", "b")
        .hint("merge")
        .join(build_join_side("b", "a"), tile_key)
        .where("item_a < item_b")
        .drop(*tile_key)
    )
    return pairs.groupBy(*pairs.columns).count()
