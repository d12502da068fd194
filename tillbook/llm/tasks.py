"""Helpers for running NumPy and Arrow code inside Spark tasks."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.arrays import slice_by_size, release_memory, run_offsets
from tillbook.llm.files import unique_name
from tillbook.llm.frames import sanitize_text
from tillbook.operators.skew import spread
from tillbook.scratch import create_scratch_dir

# Process texts in slices of this size to bound a task's array memory regardless of batch size.
SLICE_BYTES = 3_000_000

# Executors hold several off-heap copies of each batch, so Spark's default batch size is too large for text data.
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 5_000_000

Batches = Iterable[pa.RecordBatch]

_prepared_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, and make the library importable on the executors."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)
    if spark.sparkContext in _prepared_contexts:
        return
    package_dir = Path(__file__).parents[1]
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = create_scratch_dir(spark, "code")
        zip_name = unique_name("tillbook", ".zip")
        folder.publish_bytes(zip_name, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.uri}/{zip_name}")
    _prepared_contexts.add(spark.sparkContext)


def map_batches(
    frame: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `function` to the Arrow batches of each partition."""
    prepare_session(frame.sparkSession)
    return frame.mapInArrow(partial(_run_and_release, function), schema)


def map_groups(
    frame: DataFrame,
    key: str,
    function: Callable[[pa.RecordBatch], Batches],
    schema: str,
) -> DataFrame:
    """Group by the integer column `key` and apply `function` to each group. The caller must limit group size."""

    def process_groups(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, key):
            offsets = run_offsets(batch[key].to_numpy())
            for start, stop in zip(offsets, offsets[1:]):
                yield from function(batch[start:stop])

    return map_batches(
        spread(frame, key).sortWithinPartitions(key), process_groups, schema
    )


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch input sorted by `key` so that rows with the same key are in the same batch."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_run_start = run_offsets(batch[key].to_numpy())[-2]
        if last_run_start or (buffered and buffered[-1][key][0] != batch[key][0]):
            yield pa.concat_batches([*buffered, batch[:last_run_start]])
            buffered = []
        buffered.append(batch[last_run_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about `target_bytes` each. A fixed per-row overhead also limits the row count."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 256,
        target_bytes,
    )


def rebatch_by_size(batches: Batches, target_bytes: int = SLICE_BYTES) -> Batches:
    """Rebatch using `text_slices` on the `text` column, carrying each batch's last slice over to the next."""
    remainder = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*remainder, batch])
        *full_batches, last_batch = (
            combined[rows] for rows in text_slices(combined["text"], target_bytes)
        )
        yield from full_batches
        remainder = [last_batch]
    yield from remainder


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array], result_type: str, text: Column | str
) -> Column:
    """Apply `function` to slices of the `text` column as an Arrow UDF, treating nulls as empty strings."""
    prepare_session(SparkSession.active())

    def process_batches(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [function(texts[rows]) for rows in text_slices(texts)]
            )

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _run_and_release(process_batches, batches)

    return F.arrow_udf(apply, result_type)(sanitize_text(text))


def _run_and_release(
    function: Callable[[Iterable], Iterable], batches: Iterable
) -> Iterator:
    """Run `function`, then release unused memory, since each executor keeps several workers alive between tasks."""
    yield from function(batches)
    release_memory()
