import re

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from guildmart.llm.corpus import read_corpus
from guildmart.llm.tokenizer import decode_texts, load_piece_model
from tests.llm.corpora import EDGE_CASE_ROWS, documents, read_sample_rows


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_every_stage_handles_edge_case_input(spark, samples, name, rows):
    docs_df = documents(spark, rows)
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, docs_df, str(samples / "sf0.001"))
    assert {row.doc_id for row in result_df.collect()} <= {doc_id for doc_id, _ in rows}
    assert result_df.dtypes == docs_df.dtypes or stage is corpus_pipeline.tokenize


def test_redaction_updates_n_chars(spark):
    # The email address is synthetic.
    docs_df = spark.createDataFrame(
        [(1, "to someone@example.com", 22), (2, None, None)],
        ["doc_id", "text", "n_chars"],
    )
    assert corpus_pipeline.redact(spark, docs_df, "").collect() == [
        (1, "to [EMAIL]", 10),
        (2, None, None),
    ]


def test_pipeline_applies_every_stage(spark, samples, tmp_path):
    data_dir = samples / "sf0.01"
    high_quality_df = read_corpus(spark, str(data_dir)).join(
        read_corpus(spark, str(data_dir), "labels"), "doc_id"
    )
    high_quality_df = high_quality_df.where(
        "quality = 1 AND n_chars BETWEEN 3000 AND 6000 AND NOT text RLIKE '[0-9]'"
    ).sort("n_chars")
    # Take every other sentence in reverse order to get texts absent from the sample data. The email address is synthetic.
    new_texts = [
        ". ".join(row.text.split(". ")[::-2]) for row in high_quality_df.collect()[::8]
    ]
    injected_rows = [
        (5000, new_texts[0]),
        (5001, new_texts[0].replace(" ", "  ", 1)),
        (5002, " | ".join(new_texts[1].split())),
        (
            5003,
            f"{new_texts[2]} {read_sample_rows(data_dir, 'benchmark', 'item_id')[0][1]}",
        ),
        (5004, f"{new_texts[3]} someone@example.com"),
    ]
    documents(spark, [*read_sample_rows(data_dir), *injected_rows]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for table in ("labels.parquet", "benchmark.parquet"):
        pq.write_table(pq.read_table(data_dir / table), tmp_path / table)

    texts = dict(
        decode_texts(
            corpus_pipeline.run(spark, str(tmp_path)), load_piece_model(spark)
        ).collect()
    )
    assert {doc_id: text for doc_id, text in texts.items() if doc_id >= 5000} == {
        5000: new_texts[0],
        5004: f"{new_texts[3]} [EMAIL]",
    }
    assert len(set(texts.values())) == len(texts) > 650
    assert not any(re.search(r"\w@\w", text) for text in texts.values())
