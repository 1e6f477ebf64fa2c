"""SentencePiece encoding and decoding of a corpus with a given BPE model."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildmart.llm.batches import (
    binary_array,
    flatten_to_bytes,
    list_array,
    lengths_to_offsets,
    slices,
    struct_array,
    make_text_udf,
)
from guildmart.llm.corpus import whole_text
from guildmart.llm.lattice import PieceLattice
from guildmart.sources.files import HadoopFileSystem

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
# Each distinct word is tokenized once per batch, so larger batches repeat less work.
_BATCH_BYTES = 16 << 20
# Also encoded with the SentencePiece library to detect models that are not BPE or that normalise their input.
_PROBE_TEXT = "  The quick, brown fox\tjumped over 1,234 unhurried Ｄogs… ﬁne!\n\x00 naïve 東京 \U0001f9f6 "


class PieceModel:
    """A SentencePiece BPE model with byte fallback and no input normalisation."""

    def __init__(self, serialized: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        vocab, surfaces = {}, [b""] * len(model)
        self._byte_ids = np.zeros(256, np.int32)
        for token_id, piece in enumerate(model.id_to_piece(list(range(len(model))))):
            if model.is_byte(token_id):
                surfaces[token_id] = bytes.fromhex(piece[3:5])
                self._byte_ids[ord(surfaces[token_id])] = token_id
            elif model.is_unknown(token_id):
                self._unknown, surfaces[token_id] = (
                    token_id,
                    model.decode([token_id]).encode(),
                )
            elif not model.is_control(token_id):
                text = piece.replace(_SPACE_MARK, " ")
                vocab[text], surfaces[token_id] = token_id, text.encode()
        self._surfaces = pa.array(surfaces, pa.binary())
        self._lattice = PieceLattice(vocab, model.get_score(list(range(len(model)))))
        if self.encode(pa.array([_PROBE_TEXT]))[0].as_py() != model.encode(_PROBE_TEXT):
            raise ValueError(
                "only BPE models with byte fallback and without normalisation are supported"
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids.

        Pieces never extend into the spaces after a word, so each distinct word is tokenized only once.
        """
        unescaped = pc.replace_substring(texts, _SPACE_MARK, " ")
        data, offsets = flatten_to_bytes(
            pc.if_else(
                pc.equal(texts, ""), "", pc.binary_join_element_wise("", unescaped, " ")
            )
        )
        is_word_start = np.append(data == 0x20, True)
        is_word_start[1:] &= data != 0x20
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = binary_array(data, word_offsets).dictionary_encode()

        encoded_chunks = [
            self._split(words.dictionary[chunk]) for chunk in slices(words.dictionary)
        ]
        ids_by_word = (
            pa.chunked_array(encoded_chunks, pa.list_(pa.int32()))
            .combine_chunks()
            .take(words.indices)
        )
        return list_array(
            ids_by_word.values,
            ids_by_word.offsets.to_numpy()[word_offsets.searchsorted(offsets)],
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes. Null and out-of-range ids decode as the unknown piece."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_known = (flat_ids >= 0) & (flat_ids < len(self._surfaces))
        data, offsets = flatten_to_bytes(
            self._surfaces.take(np.where(is_known, flat_ids, self._unknown))
        )
        texts = binary_array(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
        )

    def _split(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_to_bytes(words)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        piece_ids, is_unknown = self._lattice.split(
            code_points, np.diff(char_starts.searchsorted(offsets))
        )
        ids = np.full(len(data), -1, np.int32)
        ids[char_starts] = piece_ids
        needs_fallback = is_unknown.repeat(np.diff(char_starts, append=len(data)))
        ids[needs_fallback] = self._byte_ids[data[needs_fallback]]
        token_starts = np.flatnonzero(ids >= 0)
        return list_array(ids[token_starts], token_starts.searchsorted(offsets))


def load_piece_model(spark: SparkSession, path: str | None = None) -> PieceModel:
    """Load a model from any Hadoop file system. Defaults to ``DEFAULT_MODEL`` in the local ``$TOKENIZER_DIR``."""
    path = (
        path or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL}"
    )
    return PieceModel(HadoopFileSystem(spark, path).read_bytes(path))


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip`` for each input row.

    Token ids match the SentencePiece library's output, without BOS or EOS tokens. ``round_trip`` indicates whether
    they decode to the original text. It is false only for text containing U+2581, which SentencePiece reads as a
    space. Null and empty texts produce no tokens. Texts are encoded independently and never truncated, so
    ``doc_id`` may be null or duplicated. There is no shuffle, and empty input returns no rows.
    """

    def encode(texts: pa.Array) -> pa.Array:
        ids = model.encode(texts)
        round_trip = pc.equal(model.decode(ids), texts.cast(pa.binary()))
        return struct_array(
            token_ids=ids,
            n_tokens=ids.value_lengths().cast(pa.int64()),
            round_trip=round_trip,
        )

    return_type = "struct<token_ids: array<int>, n_tokens: bigint, round_trip: boolean>"
    encoded = make_text_udf(encode, return_type, _BATCH_BYTES)(whole_text()).alias(
        "encoded"
    )
    return docs.select("doc_id", encoded).select("doc_id", "encoded.*")


def decode_texts(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids``, returning ``doc_id`` and ``text`` for each input row.

    Null or empty id lists decode to an empty string, control pieces are dropped, and invalid UTF-8 becomes U+FFFD.
    """

    def decode(ids: pa.Array) -> pa.Array:
        return model.decode(ids)

    data = F.arrow_udf(decode, "binary")(F.col("token_ids").cast("array<bigint>"))
    return encoded.select(
        "doc_id", F.make_valid_utf8(data.cast("string")).alias("text")
    )
