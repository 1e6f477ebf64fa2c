"""Model-based quality scoring with a byte-level CNN that is trained on a sample and applied to every document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from guildmart.llm.batches import make_text_udf
from guildmart.llm.byte_network import ByteNetwork
from guildmart.llm.corpus import aggregate_labels, sample_training_data, whole_text

THRESHOLD = 0.5


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    max_text_bytes: int = 32_768,
    steps: int = 500,
) -> ByteNetwork:
    """Train a quality classifier on a sample of the labelled documents.

    ``labels`` has the columns ``doc_id`` and ``label``, where 1 means high quality. The sample is collected to
    the driver, so it is limited to ``max_rows`` untruncated texts of up to ``max_text_bytes`` each. Null ids and
    labels are ignored, and conflicting labels are resolved by majority vote, with ties counted as high quality.
    If either class has no examples, every text gets the same score, which is 0.5 for an empty table.
    """
    sample = (
        sample_training_data(docs, aggregate_labels(labels), max_rows, max_text_bytes)
        .toArrow()
        .sort_by("lot")
    )
    return ByteNetwork.fit(
        sample["text"].combine_chunks(), sample["label"].to_numpy() >= 0.5, steps
    )


def quality_score(model: ByteNetwork) -> Column:
    """Return the probability that ``text`` is high quality, based only on its full content. Null is scored as empty."""
    return make_text_udf(model.probabilities, "double")(whole_text())


def drop_low_quality(
    docs: DataFrame, model: ByteNetwork, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to rows whose :func:`quality_score` is at least ``threshold``. Each row is scored independently."""
    return docs.where(quality_score(model) >= threshold)
