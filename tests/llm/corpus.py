"""Small corpora and reference implementations shared by the tests. All text defined here is synthetic."""

from __future__ import annotations

import os
import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_data_dir

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
COLLIDING_COLUMNS = "row key node root group page site line lines words count rank carried content weight plain.name".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE\x00two É é x y \x85 🧸 漢字",
    "x" * 70_000,
    " ".join(f"w{i * i % 30_011}" for i in range(30_000)),
]


def make_edge_case_documents(start_id: int = 1000) -> list[tuple]:
    """Return rows covering the edge-case texts, nulls in every column, a duplicate row and an ID with two texts."""
    rows = [(start_id + i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    duplicate_row = (-1, generate_text(30, "repeated"), "en", "")
    conflicting_text = generate_text(25, "other")
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (-1, conflicting_text, "", "web"),
        (None, generate_text(40, "no id"), "en", "web"),
        (None,) * 4,
    ]


def generate_text(n_words: int, seed: object, vocabulary: int = 5000) -> str:
    """Generate a text of random lowercase words, each two to seven letters long."""
    rng = random.Random(str(seed))
    return " ".join(word(rng.randrange(vocabulary)) for _ in range(n_words))


def word(word_id: int) -> str:
    rng = random.Random(word_id)
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 7)))


def documents(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 2
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang, source])`` rows, with extra columns to expose name collisions."""
    df = spark.createDataFrame(
        [(*row, "en", "web")[:4] for row in rows], DOCUMENT_SCHEMA
    ).repartition(n_partitions)
    return df.withColumns({name: F.lit("theirs") for name in COLLIDING_COLUMNS})


def assert_preserves_columns(result_df: DataFrame, *added_columns: str) -> None:
    assert result_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        *COLLIDING_COLUMNS,
        *added_columns,
    ]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching :func:`tests.support.collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def load_sample_rows(table: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{get_data_dir(scale)}/{table}.parquet").to_pylist()


def get_vocabulary_path(filename: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / filename)
