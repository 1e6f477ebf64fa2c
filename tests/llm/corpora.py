"""Small synthetic corpora for the tests."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = Sequence[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row_key row node first copy score kept words spans label bucket data n_words overlap result term".split()


def generate_prose(n_words: int, seed: int = 0) -> str:
    """Generate sentences of synthetic words and English stop words. Different seeds share no long passage."""
    rng, words = Random(seed), []
    for i in range(n_words):
        word = "".join(
            rng.choices(
                ["ka", "lo", "mi", "ren", "tu", "sha", "vé", "dor", "pi", "en"], k=3
            )
        )
        word = rng.choice(["the", "of", "and", "in"]) if i % 3 == 2 else word
        words.append({0: word.title(), 9: f"{word}."}.get(i % 10, word))
    return " ".join(words)


def edited(text: str, n_edits: int, seed: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"new{rng.getrandbits(40):x}"
    return " ".join(words)


EDGE_CASE_ROWS: Rows = (
    (901, None),
    (902, ""),
    (903, " \t\n\x0b\x0c\r "),
    (904, "one"),
    (None, generate_prose(70, 901)),
    (None, None),
    (905, generate_prose(80, 902)),
    (905, generate_prose(80, 902)),
    (906, generate_prose(60, 903)),
    (906, generate_prose(60, 904)),
    (
        -907,
        "İstanbul Kelvin ÉCOLE no-break 東京 \U0001f9f6 \x00 nul line\x85next\x1cfile",
    ),
    (908, generate_prose(30_000, 905)),
    (909, "a" * 50_000),
    (910, "ho hum " * 4000),
)


def documents(spark: SparkSession, rows: Rows) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, preceded by columns that test name collisions and quoting."""
    docs = spark.createDataFrame(list(rows), "doc_id bigint, text string")
    extra_columns = [
        F.lit("other").alias(name) for name in (*CONFLICTING_COLUMN_NAMES, "with.dot")
    ]
    return docs.select(
        *extra_columns, F.lit(None).cast("string").alias("lang"), "doc_id", "text"
    )


def read_sample_rows(
    data_dir: Path, table: str = "documents", id_column: str = "doc_id"
) -> Rows:
    """Read the (id, text) pairs of a sample table."""
    return [
        (row[id_column], row["text"])
        for row in pq.read_table(data_dir / f"{table}.parquet").to_pylist()
    ]
