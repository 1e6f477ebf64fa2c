"""Streaming sources for Parquet feeds that land under ``<landing>/<feed name>/``."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildmart.functions.columns import union_by_name
from guildmart.functions.dates import timestamp_ntz_literal
from guildmart.sources.files import HadoopFileSystem
from guildmart.sources.store import read_tables
from guildmart.tables import Table

# Maximum bytes per core in each micro-batch when processing a backlog.
BATCH_BYTES_PER_CORE = 256 << 20


def read_feed(spark: SparkSession, landing_dir: str, feed: Table) -> DataFrame:
    """Read a feed's existing and newly arriving files as a stream with the declared schema."""
    fs = HadoopFileSystem(spark, landing_dir)
    feed_dir = f"{landing_dir}/{feed.name}"
    if fs.exists(landing_dir) and not fs.exists(feed_dir):
        # No files have arrived yet, but Spark requires the source directory to exist.
        fs.make_folder(feed_dir)
    return (
        spark.readStream.schema(feed.schema)
        .option("recursiveFileLookup", True)
        .option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
        .parquet(feed_dir)
    )


def replay_deliveries(
    spark: SparkSession,
    source_dir: str,
    feeds: Sequence[Table],
    arrival_col: str,
    work_dir: str,
    num_batches: int,
) -> Iterator[str]:
    """Replay recorded feed tables in roughly equal batches, in arrival order, as in a backfill.

    Yields the landing directory after each batch. All feeds are split at the same timestamps. Calling
    this again with the same ``work_dir`` resumes with the batches that have not landed yet.
    """
    fs = HadoopFileSystem(spark, work_dir)
    pending_dir = f"{work_dir}/pending"
    landing_dir = f"{work_dir}/landing"
    if not fs.exists(pending_dir):
        staging_dir = f"{work_dir}/cutting-{uuid4().hex}"
        feed_dfs = read_tables(spark, source_dir, *feeds)
        quantiles = [index / num_batches for index in range(1, num_batches + 1)]
        arrivals_df = union_by_name(df.select(arrival_col) for df in feed_dfs)
        cutoffs = (
            arrivals_df.select(F.percentile_approx(arrival_col, quantiles)).first()[0]
            or []
        )
        batch_id = sum(
            (
                (F.col(arrival_col) > timestamp_ntz_literal(ts)).cast("int")
                for ts in cutoffs[:-1]
            ),
            F.lit(0),
        )
        for feed, df in zip(feeds, feed_dfs, strict=True):
            df.withColumn("delivery", batch_id).write.partitionBy("delivery").parquet(
                f"{staging_dir}/{feed.name}"
            )
            fs.make_folder(f"{landing_dir}/{feed.name}")
        fs.rename(staging_dir, pending_dir)

    for index in range(num_batches):
        for partition in (f"{feed.name}/delivery={index}" for feed in feeds):
            if fs.exists(f"{pending_dir}/{partition}"):
                fs.rename(f"{pending_dir}/{partition}", f"{landing_dir}/{partition}")
        yield landing_dir
