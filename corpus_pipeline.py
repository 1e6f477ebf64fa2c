"""Prepare raw documents for training: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes the Spark session, the previous stage's output and the path to the corpus tables.
All stages but the last preserve the input columns, regardless of their names. In every stage, null text
is treated as empty, long text is never truncated, ids may be null or duplicated, and empty input produces
empty output. Duplicate rows are treated identically until deduplication keeps one of them.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildmart.llm.corpus import read_corpus, stored
from guildmart.llm.decontamination import drop_contaminated
from guildmart.llm.jobs import learn_quality
from guildmart.llm.personal_data import fit_tagger, redact_personal_data
from guildmart.llm.quality_classifier import drop_low_quality
from guildmart.llm.simhash import drop_near_duplicates
from guildmart.llm.tokenizer import encode_texts, load_piece_model
from guildmart.session import build_session
from guildmart.sources.scratch import scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_low_quality(docs, learn_quality(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if the column exists."""
    redacted = redact_personal_data(docs, fit_tagger(docs))
    if "n_chars" not in docs.columns:
        return redacted
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return redacted.withColumn("n_chars", F.coalesce(text_length, "n_chars"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece token ids and check that they decode back to the original."""
    return encode_texts(docs, load_piece_model(spark))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet in shared storage."""
    (_, first_stage), *middle_stages, (_, last_stage) = STAGES
    with scratch_scope() as scope:
        docs = stored(first_stage(spark, read_corpus(spark, sf_dir), sf_dir))
        for _, stage in middle_stages:
            previous_docs, docs = docs, stored(stage(spark, docs, sf_dir))
            scope.free(previous_docs)
        scope.keep(docs)
    return last_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="location of the documents, labels and benchmark"
    )
    parser.add_argument(
        "--save", required=True, help="new Parquet folder for the token ids"
    )
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.save)


if __name__ == "__main__":
    main()
