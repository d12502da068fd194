"""DataFrame utilities shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.skew import Lookup

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def sanitize_text(text: Column | str) -> Column:
    """Convert null to an empty string and replace invalid UTF-8 sequences."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and sanitized `text`, so other columns are pruned and can't collide with intermediate ones."""
    return documents.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )


def in_fold(fold_index: int, folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `folds`, is `fold_index`. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold_index)


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Return the `max_rows` rows with the lowest hashes of `keys`: a uniform sample independent of partitioning.

    Rows are prefiltered by hash so that each partition doesn't contribute `max_rows` candidates.
    """
    sample_hash = F.pmod(F.xxhash64(*keys, F.lit("sample")), F.lit(1 << 53))
    fraction = min(1.0, (max_rows + 6 * max_rows**0.5 + 20) / max(df.count(), 1))
    return (
        df.filter(sample_hash <= fraction * (1 << 53))
        .orderBy(sample_hash, *keys)
        .limit(max_rows)
    )


def filter_by_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of `documents` whose `doc_id` is in `ids`."""
    return (
        Lookup(ids.select("doc_id"), ["doc_id"])
        .join_unskewed(documents, "left_semi")
        .select(documents["*"])
    )


def exclude_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of `documents` whose `doc_id` is null or not in `ids`."""
    return (
        Lookup(ids.select("doc_id"), ["doc_id"])
        .join_unskewed(documents, "left_anti")
        .select(documents["*"])
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle cleanup in this context, so each query's shuffle files are removed when it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
