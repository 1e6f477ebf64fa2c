from unittest.mock import Mock

import pytest

from guildmart.session import run_concurrently
from guildmart.sources.files import HadoopFileSystem
from guildmart.sources.scratch import (
    frees_scratch,
    materialize,
    scratch_scope,
    get_scratch_root,
)


def make_cluster_session(checkpoint_dir):
    session = Mock()
    session.conf = {"spark.checkpoint.dir": checkpoint_dir}
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_root_is_under_cluster_checkpoint_dir():
    assert (
        get_scratch_root(make_cluster_session("hdfs:///shared/"))
        == "hdfs:///shared/guildmart"
    )


def test_cluster_without_checkpoint_dir_raises_instead_of_using_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_cluster_session(None))


def test_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        (scoped_path,) = run_concurrently(
            spark, lambda: materialize(outer_df).inputFiles()[0]
        )
        assert HadoopFileSystem(spark, scoped_path).exists(scoped_path)
    assert not HadoopFileSystem(spark, scoped_path).exists(scoped_path)
    assert outer_df.count() == 3


def test_job_retains_only_tables_read_by_its_result_or_subqueries(spark):
    @frees_scratch
    def job():
        numbers_df = materialize(materialize(spark.range(2)))
        total_df = materialize(spark.range(7, 8))
        return numbers_df.withColumn("total", total_df.scalar())

    with scratch_scope() as scope:
        assert sorted(job().collect()) == [(0, 7), (1, 7)]
        assert len(scope.folders) == 2
