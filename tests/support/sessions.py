"""Helpers for exercising large-table code paths on small test data and inspecting query plans."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from pyspark.sql import DataFrame, SparkSession


def with_settings(spark: SparkSession, settings: dict[str, object]) -> SparkSession:
    """Return a new session on the same SparkContext with the given settings applied."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, str(value))
    return session


def with_codegen(spark: SparkSession) -> SparkSession:
    """Return a new session with code generation enabled, matching Spark's defaults."""
    return with_settings(
        spark,
        {
            "spark.sql.codegen.factoryMode": "FALLBACK",
            "spark.sql.codegen.wholeStage": True,
        },
    )


def with_large_scale_settings(spark: SparkSession) -> SparkSession:
    """Return a new session with automatic broadcast joins and shuffle partition coalescing disabled.

    The session time zone observes daylight saving time, which must not affect any result.
    """
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.session.timeZone": "America/Santiago",
    }
    return with_settings(spark, settings)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
