import pytest
from pyspark.sql import functions as F

from guildmart.operators.joins import (
    MAX_SALTS,
    build_range_filter,
    fits_broadcast,
    looks_small,
    lookup_join,
    with_size_stats,
    build_join_prefilter,
    salts_by_frequency,
    find_missing_keys,
)
from guildmart.sources.scratch import materialize
from tests.support.compare import collect_row_counts
from tests.support.sessions import get_physical_plan, with_settings

NUM_ROWS = 30_000


def make_skewed_df(spark):
    """Build a DataFrame where a third of the rows have key 7 and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    return spark.range(NUM_ROWS, numPartitions=32).selectExpr("id", key_expr)


def make_lookup_df(spark):
    return (
        spark.range(200)
        .where("id % 2 = 0 OR id = 7")
        .selectExpr("id AS key", "-id AS label")
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(scaled_spark, how):
    df = make_skewed_df(scaled_spark)
    lookup_df = make_lookup_df(scaled_spark)
    assert collect_row_counts(
        lookup_join(df, lookup_df, "key", how)
    ) == collect_row_counts(df.join(lookup_df, "key", how))


def test_hot_and_null_keys_are_spread_across_partitions(scaled_spark):
    joined_df = lookup_join(
        make_skewed_df(scaled_spark), make_lookup_df(scaled_spark), "key"
    )
    partition_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .groupBy("key", "task")
        .count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] <= NUM_ROWS / 3 / 2


@pytest.mark.parametrize(("limit", "is_broadcast"), [("1m", True), ("1k", False)])
def test_lookup_table_is_broadcast_only_within_threshold(spark, limit, is_broadcast):
    session = with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit})
    plan = get_physical_plan(
        lookup_join(make_skewed_df(session), make_lookup_df(session), "key")
    )
    assert ("BroadcastExchange" in plan) == is_broadcast


def test_rejects_join_type_that_would_duplicate_salted_lookup_rows(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(make_skewed_df(spark), make_lookup_df(spark), "key", "full")


def test_size_stats_make_selective_result_broadcastable(spark):
    filtered_df = spark.range(5_000_000).where("id % 1000000 = 0")
    assert not fits_broadcast(filtered_df)
    assert fits_broadcast(with_size_stats(filtered_df))


def test_prefilter_keeps_exactly_the_keys_of_small_batch(spark):
    session = with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"})
    df = make_skewed_df(session).withColumn("day", F.expr("id div 3"))
    batch_df = session.range(10, 12).selectExpr("id AS day", "bigint(NULL) AS key")
    filtered_df = df.transform(
        build_join_prefilter(batch_df, ["day", "key"], clustered_by="day")
    )
    assert collect_row_counts(filtered_df, "id") == {(32,): 1, (35,): 1}


@pytest.mark.parametrize("value", ["text", "struct(text)", "array(text)"])
def test_long_strings_in_small_files_are_not_broadcast(spark, value):
    session = with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "256k"})
    texts_df = session.range(2000, numPartitions=1).selectExpr(
        "id AS key", "repeat('handmade ', 500) AS text"
    )
    lookup_df = materialize(texts_df.selectExpr("key", f"{value} AS description"))
    assert looks_small(lookup_df) and fits_broadcast(lookup_df.where("key < 10"))
    assert not fits_broadcast(lookup_df)
    assert "BroadcastHashJoin LeftOuter" not in get_physical_plan(
        lookup_join(make_skewed_df(session), lookup_df, "key")
    )


def test_all_hot_keys_are_salted_and_salt_count_is_capped(spark):
    session = with_settings(spark, {"spark.sql.shuffle.partitions": 20_000})
    keys_df = session.range(3_000_000).selectExpr(
        "if(id % 3 = 0, -1, id div 3 % 600) AS key"
    )
    salt_counts = dict(
        session.range(-1, 602)
        .toDF("key")
        .select("key", salts_by_frequency(keys_df))
        .collect()
    )
    assert salt_counts.pop(-1) == MAX_SALTS
    assert [key for key, count in salt_counts.items() if count == 1] == [600, 601]


def test_many_to_many_key_replication_is_much_smaller_than_join_output(scaled_spark):
    df = make_skewed_df(scaled_spark)
    lookup_df = scaled_spark.range(20).selectExpr("7L AS key", "id AS label")
    replicated_count = lookup_df.select(
        F.sum(salts_by_frequency(df.select("key")))
    ).first()[0]
    pair_counts = (
        lookup_join(df, lookup_df, "key", "inner")
        .selectExpr("count(*)", "count(DISTINCT id, label)")
        .first()
    )
    assert pair_counts == (20 * df.where("key = 7").count(),) * 2
    assert replicated_count < pair_counts[0] / 40


@pytest.mark.parametrize(
    "day",
    [
        "id",
        "date_from_unix_date(int(id))",
        "to_timestamp_ntz(timestamp_seconds(id * 9e4))",
    ],
)
def test_single_outlier_does_not_widen_range_filter(spark, day):
    df = materialize(spark.range(1000).selectExpr("id", f"{day} AS day"))
    filtered_df = df.where(build_range_filter(df.where("id IN (3, 990, 991)"), "day"))
    assert collect_row_counts(filtered_df, "id") == {(3,): 1, (990,): 1, (991,): 1}
    assert "Or(And(GreaterThanOrEqual(day," in get_physical_plan(filtered_df)
    assert df.where(build_range_filter(df.where("id = 5"), "day")).count() == 1
    assert df.where(build_range_filter(df.limit(0), "day")).isEmpty()


@pytest.mark.parametrize(("size", "is_sorted"), [(200, False), (10**9, True)])
def test_lookup_join_sorts_only_when_table_is_too_large_for_hash_join(
    scaled_spark, size, is_sorted
):
    lookup_df = scaled_spark.range(size).selectExpr("id AS key", "-id AS label")
    assert (
        "Sort"
        in get_physical_plan(
            lookup_join(make_skewed_df(scaled_spark), lookup_df, "key")
        )
    ) == is_sorted


def test_finds_missing_keys_without_joining_rows(spark):
    missing_df = find_missing_keys(
        make_skewed_df(spark).where("id < 20"), make_lookup_df(spark), "key"
    )
    assert "Join" not in get_physical_plan(
        missing_df
    ) and "HashAggregate" in get_physical_plan(missing_df)
    assert collect_row_counts(missing_df) == {(1,): 1, (13,): 1, (19,): 1}
