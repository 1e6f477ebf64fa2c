from collections import Counter

import pyarrow.parquet as pq
import pytest

from guildmart.quality import jobs
from guildmart.quality.profile import CUSTOMER_CHECK, ORDER_CHECK, stratified_sample
from guildmart.sources.store import Store, read_table
from guildmart.tables import SOURCE_ORDERS
from tests.support.compare import collect_row_counts
from tests.support.tables import generate_edge_case_tables, write_tables


def test_profile_writes_both_duplicate_reports_sorted_by_key(
    scaled_spark, awkward_data, tmp_path
):
    report = jobs.source_profile(scaled_spark, awkward_data, str(tmp_path))
    profile = {row.source_table: row for row in report.collect()}
    for check in (ORDER_CHECK, CUSTOMER_CHECK):
        files = sorted(
            Store(scaled_spark, str(tmp_path))
            .read(check.duplicates_report)
            .inputFiles()
        )
        rows = [row for file in files for row in pq.read_table(file).to_pylist()]
        keys = [
            [(row[column] is not None, row[column]) for column in check.key]
            for row in rows
        ]
        assert len(files) > 1
        assert keys == sorted(keys)
        assert len(keys) == profile[check.table.name].duplicate_rows


def test_sample_covers_every_status_without_replacement(spark, awkward_data):
    source = read_table(spark, awkward_data, SOURCE_ORDERS)
    sample = jobs.source_sample(spark, awkward_data, 45)
    stratum_sizes = collect_row_counts(source, "order_status")
    assert min(stratum_sizes.values()) < 45 < max(stratum_sizes.values())
    expected = {
        (status, size): min(size, 45) for (status,), size in stratum_sizes.items()
    }
    assert collect_row_counts(sample, "order_status", "stratum_rows") == expected
    assert collect_row_counts(sample, *source.columns) <= collect_row_counts(source)


def test_sample_depends_on_seed_but_not_row_order(
    spark, scaled_spark, awkward_data, tmp_path
):
    reversed_data = write_tables(
        tmp_path, {SOURCE_ORDERS: generate_edge_case_tables()[SOURCE_ORDERS][::-1]}
    )
    sample = collect_row_counts(jobs.source_sample(spark, awkward_data))
    assert sample == collect_row_counts(jobs.source_sample(scaled_spark, reversed_data))
    assert sample != collect_row_counts(jobs.source_sample(spark, awkward_data, seed=1))


def test_duplicate_and_unique_rows_are_sampled_with_equal_probability(spark):
    df = spark.range(36_000).selectExpr(
        "id div 90 AS stratum", "if(id % 90 < 30, 0, id % 90) AS content"
    )
    sample_counts = Counter(
        row.content == 0
        for row in stratified_sample(df, "stratum", 10, seed=0).collect()
    )
    assert sample_counts[True] / sample_counts.total() == pytest.approx(1 / 3, abs=0.03)
