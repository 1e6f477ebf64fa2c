"""The Spark session used by the command line, and helpers for running the steps of a job."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

# Callback invoked with the name of each committed stage. Raising an exception stops the job at that stage.
StageListener = Callable[[str], None]


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, leaving unspecified settings to ``spark-submit`` and the cluster.

    These settings do not affect results, so every job can also run in a user-provided session.
    """
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("guildmart").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_min_shuffle_partitions(spark: SparkSession) -> int:
    """Return the minimum partition count of a large shuffle after AQE coalescing: by default, one per core."""
    return min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order.

    The steps inherit the caller's job group, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


class BackgroundRunner:
    """Runs one step at a time on a background thread. Exceptions are raised when the caller next waits.

    Steps run outside the caller's job group, so they complete even if the stream that started them stops.
    """

    def __init__(self) -> None:
        self._thread = ThreadPoolExecutor(1)
        self._running: Future | None = None

    def start(self, step: Callable[..., object], *args: object) -> None:
        """Wait for the previous step to finish, then submit ``step``."""
        self.wait()
        self._running = self._thread.submit(step, *args)

    def wait(self) -> None:
        future, self._running = self._running, None
        if future:
            future.result()


def log_stage(stage: str) -> None:
    """Log a completed stage. This is the default :data:`StageListener`."""
    logger.info("finished stage: %s", stage)
