"""Batch and streaming readers for the input tables in a data directory.

Each table is stored as `<name>.parquet`, either a file or a directory. Two inputs support an
alternative layout: day files as JSON responses under `landing/date=YYYY-MM-DD/`, and purchases as a
store populated by the loaders.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schema
from tillbook.operators.skew import ensure_parallelism
from tillbook.sources import landing
from tillbook.sources.filesystem import Folder
from tillbook.sources.purchase_store import PurchaseStore
from tillbook.sources.store import MANIFESTS_DIR

LANDING_DIR = "landing"


def is_store(spark: SparkSession, data_dir: str) -> bool:
    return Folder(spark, data_dir).has(MANIFESTS_DIR)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, raising `SchemaError` if a required column is missing."""
    folder = Folder(spark, data_dir)
    if name == "purchases" and folder.has(MANIFESTS_DIR):
        return PurchaseStore(spark, data_dir).purchases()
    if name == "day_files" and folder.has(LANDING_DIR):
        return landing.read_landing_files(spark, f"{folder.path}/{LANDING_DIR}")
    columns = schema.INPUT_TABLE_SCHEMAS[name].names
    return schema.require_columns(
        spark.read.parquet(f"{folder.path}/{name}.parquet"), columns, name
    ).selectExpr(*columns)


def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases")


def read_day_files(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Read the raw source responses. If `day` is given, list and read only the files for that request date.

    Each row is an entire file to parse, so even a few rows are distributed across the cores.
    """
    if Folder(spark, data_dir).has(LANDING_DIR):
        files_df = landing.read_landing_files(spark, f"{data_dir}/{LANDING_DIR}", day)
    else:
        files_df = read_table(spark, data_dir, "day_files")
    return ensure_parallelism(
        files_df if day is None else files_df.filter(F.col("request_date") == day),
        "file_id",
    )


def read_raw_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_purchases")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, using its declared schema."""
    folder = Folder(spark, data_dir)
    if (
        folder.has(MANIFESTS_DIR)
        and not folder.has(f"{name}.parquet")
        and not folder.has(LANDING_DIR)
    ):
        raise ValueError(
            f"{data_dir} is a store, which has no arriving files of {name}"
        )
    # By default Spark skips files over a week older than the newest. Raise the limit to include late files.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if name == "day_files" and folder.has(LANDING_DIR):
        return landing.read_nonempty_files(reader, f"{folder.path}/{LANDING_DIR}")
    # A file stream requires a directory or a glob. The braces form a glob that also matches a single file.
    return reader.schema(schema.INPUT_TABLE_SCHEMAS[name]).parquet(
        f"{folder.path}/{{{name}.parquet}}"
    )


def stream_purchases(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame | PurchaseStore:
    """Return a file stream of purchases or, if `data_dir` is a store, a `PurchaseStore` to read incrementally."""
    if is_store(spark, data_dir):
        return PurchaseStore(spark, data_dir)
    return stream_table(spark, data_dir, "purchases", files_per_batch)


def list_empty_day_files(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """List zero-byte landing files, which streams skip. Return None if the day files are stored as a table."""
    return (
        landing.list_empty_files(spark, f"{data_dir}/{LANDING_DIR}")
        if Folder(spark, data_dir).has(LANDING_DIR)
        else None
    )
