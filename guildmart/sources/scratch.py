"""Intermediate tables, written to the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from guildmart.sources.files import TemporaryFolder

_SCOPE: ContextVar[ScratchScope | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The library's corner of the folder named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="guildmart-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/guildmart"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it.

    This truncates the lineage and survives executor loss. Unlike ``checkpoint()``, it also allows
    downstream column pruning and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    folder = TemporaryFolder(spark, get_scratch_root(spark))
    try:
        rows.write.mode("append").parquet(folder.path)
    except BaseException:
        folder.remove()
        raise
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    if scope := _SCOPE.get():
        scope.folders[materialized_df] = folder
    return materialized_df


class ScratchScope:
    """Tracks the tables materialized inside one :func:`scratch_scope` block."""

    def __init__(self, outer: ScratchScope | None):
        self._outer = outer
        self.folders: dict[DataFrame, TemporaryFolder] = {}

    def keep(self, rows: DataFrame) -> DataFrame:
        """Exclude the tables that ``rows`` reads from this scope's cleanup, moving them to the outer scope, if any."""
        for table in self.inputs_of(rows):
            folder = self.folders.pop(table)
            if self._outer:
                self._outer.folders[table] = folder
        return rows

    def inputs_of(self, rows: DataFrame) -> list[DataFrame]:
        """Return the tables in this scope that ``rows`` reads."""
        scan_paths = " ".join(_iter_scan_paths(rows)) if self.folders else ""
        return [
            table for table, folder in self.folders.items() if folder.name in scan_paths
        ]

    def free(self, *tables: DataFrame) -> None:
        """Delete the given scratch tables without waiting for the scope to exit."""
        for table in tables:
            self.folders.pop(table).remove()


@contextmanager
def scratch_scope() -> Iterator[ScratchScope]:
    """Delete the tables materialized inside the block when it exits, rather than at application shutdown."""
    scope = ScratchScope(_SCOPE.get())
    token = _SCOPE.set(scope)
    try:
        yield scope
    finally:
        _SCOPE.reset(token)
        scope.free(*scope.folders)


def frees_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to delete its scratch tables on return, except those that its result reads."""

    @wraps(job)
    def wrapper(*args: object, **kwargs: object) -> DataFrame:
        with scratch_scope() as scope:
            return scope.keep(job(*args, **kwargs))

    return wrapper


def _iter_scan_paths(rows: DataFrame) -> Iterator[str]:
    """Yield the root paths of every file scan. ``inputFiles`` would list every file and miss scans in subqueries."""
    as_list = rows.sparkSession._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    query = rows._jdf.queryExecution().analyzed()
    leaves = (
        leaf
        for plan in (query, *as_list(query.subqueriesAll()))
        for leaf in as_list(plan.collectLeaves())
    )
    for relation in (
        leaf.relation() for leaf in leaves if leaf.nodeName() == "LogicalRelation"
    ):
        if relation.getClass().getSimpleName() == "HadoopFsRelation":
            yield relation.location().rootPaths().mkString(" ")
