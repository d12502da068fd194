"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillbook.sources.filesystem import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by `spark.checkpoint.dir` and make sure that checkpoints can be taken.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillbook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/tillbook-{label}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession, label: str) -> Folder:
    """Create a subdirectory of the checkpoint directory; it is deleted on application exit."""
    with Folder(spark, ensure_checkpoint_dir(spark)).temporary(
        f"tillbook-{label}", until_exit=True
    ) as path:
        return Folder(spark, path)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to avoid recomputation in plans that read it multiple times."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `frame` and evaluate `aggregates` over its rows in the same pass."""
    observation = Observation()
    observed_df = frame.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return checkpoint(observed_df), observation.get


@contextmanager
def temporary_table(frame: DataFrame, until_exit: bool = False) -> Iterator[DataFrame]:
    """Write `frame` as Parquet and read it back. Files are deleted on context exit (application exit if `until_exit`).

    Unlike a checkpoint, the result supports column pruning and gives the optimizer accurate size
    statistics, which matters for wide rows and iterative self-joins.
    """
    spark = frame.sparkSession
    with Folder(spark, ensure_checkpoint_dir(spark)).temporary(
        "tillbook-scratch", until_exit
    ) as path:
        frame.write.mode("append").parquet(path)
        yield spark.read.schema(frame.schema).parquet(path)


def create_scratch_table(frame: DataFrame) -> DataFrame:
    """Create a `temporary_table` that is retained until application exit, for results that are read later."""
    with temporary_table(frame, until_exit=True) as scratch_df:
        return scratch_df
