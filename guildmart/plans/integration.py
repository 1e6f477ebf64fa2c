"""Nightly pipeline from the order source to the customer mart."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from guildmart.mart.load_log import LoadLog
from guildmart.mart.refresh import get_log_store, refresh_mart
from guildmart.mart.storage import RefreshCounts
from guildmart.quality.jobs import source_profile
from guildmart.session import StageListener, run_concurrently, log_stage
from guildmart.warehouse.load import load_source
from guildmart.warehouse.writer import TIMESTAMP_INCREMENT


def integrate(
    spark: SparkSession,
    source: str,
    warehouse: str,
    mart: str,
    stamp: datetime,
    reports: str | None = None,
    on_stage: StageListener = log_stage,
) -> RefreshCounts:
    """Profile the source, load it into the warehouse, and incrementally refresh the mart.

    The mart is first initialized or brought up to date with earlier loads. The load timestamp is
    ``stamp``, or just after the mart's watermark if that is later. Each stage is idempotent and commits
    independently, so repeating the call resumes an interrupted run. The profile is written to
    ``reports``, which defaults to ``<mart>/source_checks``.
    """
    run_concurrently(
        spark,
        lambda: source_profile(spark, source, reports or f"{mart}/source_checks"),
        lambda: refresh_mart(spark, warehouse, mart),
    )
    on_stage("profile")
    watermark = LoadLog(get_log_store(spark, mart)).mark
    load_source(
        spark, source, warehouse, max(stamp, watermark + TIMESTAMP_INCREMENT), on_stage
    )
    return refresh_mart(spark, warehouse, mart, on_stage=on_stage)
