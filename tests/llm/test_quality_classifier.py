import numpy as np
import pyarrow as pa
import pytest

from guildmart.llm.byte_network import CHUNK_BYTES, ByteNetwork
from guildmart.llm.corpus import sample_training_data
from guildmart.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    quality_score,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose
from tests.support.compare import collect_row_counts


def generate_low_quality_text(seed):
    return generate_prose(60, seed).replace(" ", "$$$ ")


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, label int")


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark,
        [
            (n, generate_prose(60, n) if n % 2 else generate_low_quality_text(n))
            for n in range(40)
        ]
        + list(EDGE_CASE_ROWS),
    )
    labels = [(n, n % 2) for n in range(40)] + [
        (None, 1),
        (3, None),
        (901, 0),
        (905, 1),
        (905, 0),
        (999, 1),
    ]
    return fit_quality_model(docs_df, make_labels_df(spark, labels), steps=60)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(
            layer + rng.normal(0, 0.1, layer.shape)
            for layer in ByteNetwork.untrained(rng)
        )
    )
    chunks = rng.integers(256, size=(2, CHUNK_BYTES))
    labels = np.array([True, False])
    texts = pa.array([bytes(chunk.tolist()) for chunk in chunks])

    def compute_loss(net):
        return -np.log(np.abs(net.probabilities(texts).to_numpy() - ~labels)).sum()

    for name, gradient in network.gradients(chunks, labels)._asdict().items():
        step = 1e-4 * np.sign(gradient)
        net_plus, net_minus = (
            network._replace(**{name: getattr(network, name) + delta})
            for delta in (step, -step)
        )
        assert (compute_loss(net_plus) - compute_loss(net_minus)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=0.02
        )


def test_score_includes_end_of_long_text_and_is_batch_independent(model):
    clean_text = generate_prose(5000)
    texts = [clean_text, f"{clean_text} {generate_low_quality_text(0)}", "", "short"]
    batch_scores = model.probabilities(pa.array(texts)).to_pylist()
    assert batch_scores[1] < batch_scores[0]
    assert batch_scores == pytest.approx(
        [model.probabilities(pa.array([text]))[0].as_py() for text in texts]
    )


def test_scores_edge_case_rows(spark, model):
    scores = (
        documents(spark, EDGE_CASE_ROWS).select("text", quality_score(model)).collect()
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[None] == pytest.approx(dict(scores)[""])


def test_drops_low_quality_rows(spark, model):
    docs_df = documents(
        spark,
        [
            (1, generate_prose(80, 77)),
            (1, generate_prose(80, 77)),
            (1, generate_low_quality_text(78)),
            (None, generate_prose(9000, 79)),
        ],
    )
    assert collect_row_counts(drop_low_quality(docs_df, model)) == collect_row_counts(
        docs_df.where("text NOT LIKE '%$%'")
    )


def test_empty_training_set(spark):
    empty_df = documents(spark, [])
    model = fit_quality_model(empty_df, make_labels_df(spark, []))
    assert model.probabilities(pa.array(["", "text"])).to_pylist() == [0.5, 0.5]
    assert drop_low_quality(empty_df, model).collect() == []


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = documents(spark, [(n, "x" * n) for n in range(100)])
    samples = [
        sample_training_data(df, docs_df.select("doc_id"), 20, 70).collect()
        for df in (docs_df, docs_df.repartition(5))
    ]
    assert samples[0] == samples[1] and 0 < len(samples[0]) <= 20
    assert all(len(row.text) == row.doc_id <= 70 for row in samples[0])
