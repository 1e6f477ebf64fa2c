from pyspark.sql import functions as F

from guildmart.operators.numbering import with_consecutive_ids, fill_missing_ids


def test_ids_are_consecutive_and_independent_of_order_and_partitioning(
    spark, scaled_spark
):
    def assign_ids(keys_df):
        return dict(with_consecutive_ids(keys_df, ["key"], "id", last_id=40).collect())

    ids = assign_ids(spark.range(10_000, numPartitions=1).toDF("key"))
    assert sorted(ids.values()) == list(range(41, 10_041))
    assert (
        assign_ids(
            scaled_spark.range(10_000)
            .toDF("key")
            .repartition(7)
            .sortWithinPartitions(F.desc("key"))
        )
        == ids
    )


def test_fills_only_missing_ids_with_unique_values(spark):
    df = spark.range(3000, numPartitions=7).selectExpr(
        "id AS key", "if(id % 100 = 0, id div 100, NULL) AS id"
    )
    ids = dict(fill_missing_ids(df, ["key"], "id", last_id=40).collect())
    assert len(set(ids.values())) == 3000
    assert all(
        row_id > 40 if key % 100 else row_id == key // 100
        for key, row_id in ids.items()
    )
