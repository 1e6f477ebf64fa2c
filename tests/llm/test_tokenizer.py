import os
from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from guildmart.llm.jobs import encoded_documents
from guildmart.llm.lattice import suffix_array
from guildmart.llm.tokenizer import (
    DEFAULT_MODEL,
    PieceModel,
    decode_texts,
    encode_texts,
    load_piece_model,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, read_sample_rows
from tests.support.compare import collect_row_counts

deterministic_settings = settings(deadline=None, database=None, derandomize=True)


@pytest.fixture(scope="module")
def model(spark):
    return load_piece_model(spark)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


@deterministic_settings
@given(st.lists(st.sampled_from([0, 1, 1, 1, 300]), min_size=1, max_size=80))
def test_suffix_array_is_sorted(symbols):
    order = suffix_array(np.array(symbols), 16).tolist()
    suffixes = [[*symbols, *[0] * 16][start : start + 16] for start in order]
    assert suffixes == sorted(suffixes) and sorted(order) == list(range(len(symbols)))


@deterministic_settings
@given(st.lists(st.text() | st.text(" ▁aeint=-.\n"), min_size=1))
def test_encoding_matches_sentencepiece_on_arbitrary_text(model, library, texts):
    token_ids = model.encode(pa.array(texts))
    assert token_ids.to_pylist() == library.encode(texts)
    assert model.decode(token_ids).to_pylist() == [
        text.replace("▁", " ").encode() for text in texts
    ]


def test_encodes_concatenated_pieces_and_long_runs(model, library):
    rng = Random(0)
    texts = [
        "".join(library.id_to_piece(rng.choices(range(len(library)), k=40)))
        for _ in range(3000)
    ]
    texts += [text.replace("▁", "") for text in texts]
    texts += [
        pattern * repeats + "x"
        for pattern in (" ", "=", "ab", "- ")
        for repeats in (*range(70), 5001)
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_edge_case_rows_round_trip(spark, model):
    encoded_df = encode_texts(documents(spark, EDGE_CASE_ROWS), model)
    assert encoded_df.where("NOT round_trip OR n_tokens != size(token_ids)").isEmpty()
    assert collect_row_counts(decode_texts(encoded_df, model)) == Counter(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )
    assert not encode_texts(documents(spark, [(1, "a▁b")]), model).first().round_trip
    assert (
        decode_texts(encode_texts(documents(spark, []), model), model).collect() == []
    )


def test_decodes_null_special_and_invalid_token_ids(spark, model, library):
    hello_ids = library.encode("hello")
    id_lists = [
        None,
        [],
        [library.bos_id(), *hello_ids, library.eos_id()],
        [*hello_ids, None, 10**9],
        [library["<0xFF>"]],
    ]
    decoded_df = decode_texts(
        spark.createDataFrame(enumerate(id_lists), "doc_id int, token_ids array<int>"),
        model,
    )
    assert [row.text for row in decoded_df.collect()] == [
        "",
        "",
        "hello",
        library.decode([*hello_ids, 0, 0]),
        "�",
    ]


def test_rejects_non_bpe_model(library):
    # Append a trainer spec that overrides the model type to unigram.
    with pytest.raises(ValueError, match="only BPE"):
        PieceModel(library.serialized_model_proto() + b"\x12\x02\x18\x01")


def test_encoding_matches_sentencepiece_on_sample_data(spark, samples, library):
    encoded_df = (
        encoded_documents(spark, str(samples / "sf0.01"))
        .where("round_trip")
        .select("doc_id", "token_ids")
    )
    assert dict(encoded_df.collect()) == {
        doc_id: library.encode(text)
        for doc_id, text in read_sample_rows(samples / "sf0.01")
    }
