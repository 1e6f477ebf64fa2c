"""Evaluate the quality and toxicity classifiers on held-out documents."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from guildmart.llm.jobs import quality_scores, toxicity_scores
from tests.support.sessions import with_codegen

MODELS = [(quality_scores, "quality", 3, 1, 0.5), (toxicity_scores, "toxic", 4, 2, 0.3)]
parametrize_models = pytest.mark.parametrize(
    ("job", "column", "folds", "fold", "threshold"), MODELS, ids=["quality", "toxic"]
)


@parametrize_models
def test_accuracy(spark, samples, job, column, folds, fold, threshold):
    data_dir = samples / "sf0.1"
    labels = {
        row["doc_id"]: row[column]
        for row in pq.read_table(data_dir / "labels.parquet").to_pylist()
    }
    scores = job(with_codegen(spark), str(data_dir)).collect()
    assert len(scores) == pq.read_metadata(data_dir / "documents.parquet").num_rows
    assert all(
        row.held_out == (crc32(b"%d" % row.doc_id) % folds == fold) for row in scores
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        for row in scores
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in scores if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9


@parametrize_models
def test_held_out_labels_do_not_affect_scores(
    spark, samples, tmp_path, job, column, folds, fold, threshold
):
    data_dir = samples / "sf0.001"
    labels = pq.read_table(data_dir / "labels.parquet").to_pylist()
    for row in labels:
        row[column] ^= crc32(b"%d" % row["doc_id"]) % folds == fold
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    texts = pq.read_table(data_dir / "documents.parquet", columns=["doc_id", "text"])
    pq.write_table(texts, tmp_path / "documents.parquet")
    baseline, flipped = (
        dict(job(spark, str(path)).select("doc_id", "score").collect())
        for path in (data_dir, tmp_path)
    )
    assert baseline == pytest.approx(flipped, abs=1e-6)
