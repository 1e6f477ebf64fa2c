from guildmart.operators.ranking import mode_per_group, max_row_per_key, top_n_per_group
from tests.support.sessions import get_physical_plan


def test_max_row_treats_null_as_smallest_and_compares_strings_bytewise(spark):
    rows = [
        (1, None, 9),
        (1, "Zeal", 5),
        (1, "apple", None),
        (2, "～", 1),
        (2, "😀", 0),
        (None, None, None),
    ]
    df = spark.createDataFrame(rows, "key int, text string, number int")
    max_df = max_row_per_key(df, ["key"], ["text", "number"])
    assert set(max_df.collect()) == {
        (1, "apple", None),
        (2, "😀", 0),
        (None, None, None),
    }


def test_mode_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    rows = [
        (1, None, 5),
        (1, None, 5),
        (1, "toys", 3),
        (1, "Toys", 3),
        (1, None, 9),
        (2, None, 4),
    ]
    orders_df = spark.createDataFrame(rows, "buyer int, kind string, maker int")
    modes_df = mode_per_group(orders_df, ["buyer"], top_kind="kind", top_maker="maker")
    assert modes_df.columns == [
        "buyer",
        "top_kind",
        "top_maker",
        "top_kind_count",
        "top_maker_count",
    ]
    assert sorted(modes_df.collect()) == [(1, "Toys", 3, 1, 2), (2, None, 4, 0, 1)]


def test_top_n_applies_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100).selectExpr("id % 2 AS parity", "id"), ["parity"], ["id"], 2
    )
    assert sorted(top_df.collect()) == [(0, 0, 1), (0, 2, 2), (1, 1, 1), (1, 3, 2)]
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
