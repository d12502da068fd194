"""Helpers for building small test corpora from a synthetic vocabulary."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from itertools import product

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ka ne ru vo ly sha pem tu zo we".split()
VOCABULARY = [
    "".join(syllables)
    for size in (1, 2, 3)
    for syllables in product(SYLLABLES, repeat=size)
]

# Intermediate and output column names used by the operators, which may collide with input columns.
CONFLICTING_COLUMNS = """id group key score start length offset size weight digest payload part side count class_id item_id
    toxic quality sequence_id content a b _salt""".split()

# Null, blank, very short and very long texts, plus unusual Unicode and control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "A",
    "İstanbul ΣΑΣ é 😀\x00 no\xa0break\x1c ",
    "x" * 20_000,
]


def prose(seed: int, words: int = 120) -> str:
    """Generate random sentences with a Zipf-like word distribution."""
    rng = random.Random(seed)
    sampled_words = rng.choices(
        VOCABULARY, [1 / (rank + 10) for rank in range(len(VOCABULARY))], k=words
    )
    sentences = []
    while sampled_words:
        length = rng.randint(5, 14)
        sentences.append(" ".join(sampled_words[-length:]).capitalize() + ".")
        del sampled_words[-length:]
    return " ".join(sentences)


def replace_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace `num_replacements` randomly chosen words in `text`."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("clutter")
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame with extra columns to test name collisions. `ids` defaults to 0, 1, 2, etc."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    )


def sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
