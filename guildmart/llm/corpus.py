"""The corpus table reader, plus column expressions and transformations shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guildmart.operators.ranking import top_n_per_group
from guildmart.sources.scratch import materialize

ROW_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(
    spark: SparkSession, data_path: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table from ``data_path``."""
    return spark.read.parquet(f"{data_path}/{table}.parquet")


def whole_text(column: str = "text") -> Column:
    """Sanitise a text column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def row_key() -> Column:
    """Build a non-null key for joining results back to their rows. It distinguishes texts that share an id.

    The type matches a materialized key, including field nullability; otherwise joins would cast and lose partitioning.
    """
    return (
        F.struct("doc_id", F.xxhash64(F.col("text").cast("string")))
        .cast(ROW_KEY_TYPE)
        .alias("row_key")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if a lambda in ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to a shared scratch table and clean up the shuffle files used to compute it."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def aggregate_labels(labels_df: DataFrame) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping nulls and averaging conflicting labels."""
    return (
        labels_df.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )


def sample_training_data(
    docs_df: DataFrame, ids_df: DataFrame, max_rows: int, max_text_bytes: int
) -> DataFrame:
    """Take a deterministic hash-based sample of ``ids_df`` (one row per ``doc_id``) and join the full ``text``.

    Returns at most ``max_rows`` rows and excludes texts larger than ``max_text_bytes``. If an id has several
    texts, the one that sorts first is kept. Sort by ``lot`` for a reproducible pseudorandom order.
    """
    matched_df = ids_df.join(docs_df.select("doc_id").distinct(), "doc_id", "semi")
    sampled_df = (
        matched_df.withColumn("lot", F.xxhash64("doc_id"))
        .orderBy("lot", "doc_id")
        .limit(max_rows)
    )
    texts_df = docs_df.select("doc_id", "text").join(F.broadcast(sampled_df), "doc_id")
    texts_df = texts_df.where(
        F.coalesce(F.octet_length("text"), F.lit(0)) <= max_text_bytes
    )
    return top_n_per_group(
        texts_df.withColumn("text", whole_text()), ["doc_id"], ["text"], 1
    ).drop("position")
