import random
from itertools import combinations

import pytest

from guildmart.operators.cooccurrence import find_frequent_pairs
from guildmart.sources.scratch import materialize


@pytest.mark.parametrize(
    ("min_shared", "big_basket"), [(1, 4), (3, 4), (5, 1), (3, 100)]
)
def test_frequent_pairs_match_brute_force(spark, min_shared, big_basket):
    rng, items = random.Random(min_shared), range(30)
    sizes = [30, 22, 15, 15, 12, 9, 9] + [rng.randint(1, 5) for _ in range(30)]
    basket_items = [
        (basket, item)
        for basket, size in enumerate(sizes)
        for item in rng.sample(items, size)
    ]
    baskets_by_item = [
        {basket for basket, basket_item in basket_items if basket_item == item}
        for item in items
    ]
    expected = [
        (a, b, len(baskets_by_item[a]), len(baskets_by_item[b]), shared_count)
        for a, b in combinations(items, 2)
        if (shared_count := len(baskets_by_item[a] & baskets_by_item[b])) >= min_shared
    ]
    basket_items_df = materialize(
        spark.createDataFrame(basket_items, "basket long, item long")
    )
    assert expected
    assert (
        sorted(find_frequent_pairs(basket_items_df, min_shared, big_basket).collect())
        == expected
    )


def test_large_basket_is_counted_without_enumerating_its_pairs(spark):
    """The large basket has five billion pairs, so the test would never finish if they were enumerated."""
    large_df = spark.range(100_000).selectExpr("0L AS basket", "id AS item")
    small_df = spark.createDataFrame(
        [(1, 5), (1, 6), (2, 5), (2, 6), (2, 7)], large_df.schema
    )
    assert find_frequent_pairs(materialize(large_df.union(small_df)), 3).collect() == [
        (5, 6, 3, 3, 3)
    ]
