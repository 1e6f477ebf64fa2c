import numpy as np
import pytest

from guildmart.llm.linking import cluster_candidates, find_candidate_buckets
from tests.support.compare import collect_row_counts


def test_candidate_buckets_are_deduplicated_and_exclude_singletons(spark):
    keys = [(key, node) for key in range(9) for node in (1, 2)] + [(50, 3), (50, 3)]
    buckets_df = find_candidate_buckets(spark.createDataFrame(keys, ["key", "node"]))
    assert (
        collect_row_counts(buckets_df, "node") == {(1,): 1, (2,): 1}
        and len(collect_row_counts(buckets_df, "bucket")) == 1
    )


@pytest.mark.parametrize("crowd", [5000, 40_000])
def test_comparisons_scale_linearly_in_skewed_bucket_without_hub_node(
    scaled_spark, crowd
):
    """The first `crowd` nodes form a chain of 20 values. Of five outliers, two extend it, two pair up and one is isolated."""
    comparison_count = scaled_spark.sparkContext.accumulator(0)

    def are_close(values):
        comparison_count.add(len(values) ** 2)
        return abs(np.subtract.outer(values.to_numpy(), values.to_numpy())) <= 1

    value_expr = f"if(id < {crowd}, id % 20, array(20, 21, 50, 51, 90)[int(id - {crowd})]) AS value"
    members_df = scaled_spark.range(crowd + 5).selectExpr(
        "7L AS bucket", "id AS node", value_expr, "1L weight", "1L copies"
    )
    components = dict(
        cluster_candidates(members_df, are_close, group_weight=200).collect()
    )
    assert components == dict.fromkeys(range(1, crowd + 2), 0) | {crowd + 3: crowd + 2}
    assert comparison_count.value < 6 * 200 * crowd
