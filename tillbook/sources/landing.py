"""Read source responses, stored as JSON files under `date=YYYY-MM-DD/`, with the `day_files` table schema.

A file is identified by its date and name. Files from the same fetch are prefixed with its start time, as in
`20240402T070000-page7.json`. Any other file is treated as a separate fetch, timestamped by its modification time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import date

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillbook.scratch import checkpoint
from tillbook.sources.filesystem import Folder

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary, date date"
)
_FETCH_TIMESTAMP_PATTERN = r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)"


def read_landing_files(
    spark: SparkSession, landing_dir: str, day: date | None = None
) -> DataFrame:
    """Read all landing files. If `day` is given and its partition exists, list only that partition."""
    has_partition = day is not None and Folder(spark, landing_dir).has(f"date={day}")
    path = f"{landing_dir}/date={day}" if has_partition else landing_dir
    return read_nonempty_files(spark.read.option("basePath", landing_dir), path).union(
        list_empty_files(spark, landing_dir, day)
    )


def read_nonempty_files(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read non-empty files. Date filters prune partitions, and a file is opened only if its body is needed."""
    files_df = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.json")
        .load(path)
    )
    columns = (
        "date",
        "_metadata.file_name AS name",
        "modificationTime AS written_at",
        "STRING(content) AS body",
    )
    return _as_day_files(files_df.selectExpr(*columns))


def list_empty_files(
    spark: SparkSession, landing_dir: str, day: date | None = None
) -> DataFrame:
    """List zero-byte files left by failed fetches, which Spark's readers skip. The listing runs on the executors."""
    folder = Folder(spark, landing_dir)
    uri = re.sub(r"^s3[an]:", "s3:", folder.uri)
    partitions = folder.names(f"date={day or '????-??-??'}")

    def scan_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for partition in (
            partitions[index] for batch in batches for index in batch["id"].to_pylist()
        ):
            request_date = date.fromisoformat(partition.removeprefix("date="))
            empty_files = [
                {"date": request_date, "name": file.base_name, "written_at": file.mtime}
                for file in filesystem.get_file_info(
                    fs.FileSelector(f"{root}/{partition}")
                )
                if file.size == 0
                and file.extension == "json"
                and not file.base_name.startswith(("_", "."))
            ]
            if empty_files:
                yield pa.RecordBatch.from_pylist(empty_files)

    files_df = spark.range(len(partitions)).mapInArrow(
        scan_partitions, "date date, name string, written_at timestamp"
    )
    return _as_day_files(checkpoint(files_df).withColumn("body", F.lit("")))


def _as_day_files(files_df: DataFrame) -> DataFrame:
    prefix = F.regexp_extract("name", _FETCH_TIMESTAMP_PATTERN, 0)
    fetch_start = F.regexp_replace(
        prefix, _FETCH_TIMESTAMP_PATTERN, "$1-$2-$3 $4:$5:$6"
    ).try_cast("timestamp_ntz")
    return files_df.select(
        F.shiftrightunsigned(F.xxhash64("date", "name"), 1).alias("file_id"),
        F.col("date").alias("request_date"),
        F.coalesce(fetch_start, F.col("written_at").cast("timestamp_ntz")).alias(
            "fetched_at"
        ),
        "body",
    )
