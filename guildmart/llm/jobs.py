"""Jobs that apply each corpus operator to the ``documents`` table and return one report row per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guildmart.llm import quality_classifier, toxicity
from guildmart.llm.byte_network import ByteNetwork
from guildmart.llm.corpus import in_fold, read_corpus
from guildmart.llm.decontamination import find_contamination
from guildmart.llm.licenses import scan_licenses
from guildmart.llm.paragraph_dedup import remove_repeated_passages
from guildmart.llm.personal_data import PATTERN_KINDS, find_personal_data, fit_tagger
from guildmart.llm.quality_rules import apply_quality_rules
from guildmart.llm.simhash import find_near_duplicate_groups
from guildmart.llm.suffix_dedup import remove_duplicate_substrings
from guildmart.llm.tokenizer import encode_texts, load_piece_model

# The (fold, number of folds) whose labels are held out from each model's training.
QUALITY_HOLDOUT = (1, 3)
TOXICITY_HOLDOUT = (2, 4)


def quality_rule_report(spark: SparkSession, data: str) -> DataFrame:
    """Count words, symbols and repeats in each document, and list the quality rules that it fails."""
    base_failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    report_df = apply_quality_rules(read_corpus(spark, data))
    report_df = report_df.withColumns(
        {"base_failed": base_failed, "failed_rules": F.concat_ws(",", "failed_rules")}
    )
    first_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return report_df.select(*first_cols, *report_df.drop(*first_cols).columns)


def personal_data_report(spark: SparkSession, data: str) -> DataFrame:
    """List the PII spans in each document, with counts and a digest for the pattern-based kinds."""

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    docs_df = read_corpus(spark, data)
    return find_personal_data(docs_df, fit_tagger(docs_df)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def learn_quality(spark: SparkSession, data: str) -> ByteNetwork:
    """Train the quality classifier on the corpus labels, excluding the holdout fold."""
    labels_df = _read_training_labels(spark, data, "quality", QUALITY_HOLDOUT)
    return quality_classifier.fit_quality_model(read_corpus(spark, data), labels_df)


def quality_scores(spark: SparkSession, data: str) -> DataFrame:
    """Score each document's quality with a byte-level network, and flag documents in the holdout fold."""
    score = quality_classifier.quality_score(learn_quality(spark, data))
    return _predict_holdout(
        read_corpus(spark, data), score, quality_classifier.THRESHOLD, QUALITY_HOLDOUT
    )


def repeated_bytes_report(
    spark: SparkSession, data: str, length: int = 200
) -> DataFrame:
    """Count each document's bytes in duplicate substrings, with a digest of the remaining bytes."""
    return remove_duplicate_substrings(read_corpus(spark, data), length).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def license_report(spark: SparkSession, data: str) -> DataFrame:
    """List the licenses that each document mentions."""
    label_cols = {
        column: F.concat_ws(",", column) for column in ("base_labels", "labels")
    }
    return scan_licenses(read_corpus(spark, data)).withColumns(label_cols)


def near_duplicate_report(spark: SparkSession, data: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return find_near_duplicate_groups(read_corpus(spark, data)).selectExpr(
        "row_key.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "first.doc_id AS component_id",
    )


def toxicity_scores(spark: SparkSession, data: str) -> DataFrame:
    """Score each document's toxicity using weak supervision, and flag documents in the holdout fold."""
    docs_df = read_corpus(spark, data)
    model = toxicity.fit_toxicity_model(
        docs_df, _read_training_labels(spark, data, "toxic", TOXICITY_HOLDOUT)
    )
    return _predict_holdout(
        docs_df, toxicity.toxicity_score(model), toxicity.THRESHOLD, TOXICITY_HOLDOUT
    )


def encoded_documents(
    spark: SparkSession, data: str, model: str | None = None
) -> DataFrame:
    """Encode each document with a SentencePiece model, and check that the token ids decode to the original text."""
    return encode_texts(read_corpus(spark, data), load_piece_model(spark, model))


def contamination_report(spark: SparkSession, data: str) -> DataFrame:
    """Report the spans of each document that overlap the benchmark, and the number of matching items."""
    return find_contamination(
        read_corpus(spark, data), read_corpus(spark, data, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(concat_ws(',', item_ids), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "concat_ws(',', transform(spans, span -> concat_ws(':', span.start, span.end))) AS spans",
    )


def deduplicated_passages(spark: SparkSession, data: str) -> DataFrame:
    """Deduplicate paragraphs and passages across the corpus, keeping the first occurrence of each."""
    return remove_repeated_passages(read_corpus(spark, data))


def _read_training_labels(
    spark: SparkSession, data: str, column: str, holdout: tuple[int, int]
) -> DataFrame:
    return (
        read_corpus(spark, data, "labels")
        .where(~in_fold(*holdout))
        .select("doc_id", F.col(column).alias("label"))
    )


def _predict_holdout(
    docs_df: DataFrame, score: Column, threshold: float, holdout: tuple[int, int]
) -> DataFrame:
    scored_df = docs_df.select(
        "doc_id", in_fold(*holdout).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
