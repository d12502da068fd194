"""Tests that task retries are idempotent when a task fails after writing files or emitting rows."""

from __future__ import annotations

import pytest
from pyspark import TaskContext

from tests.compare import assert_rows_equal
from tillbook.llm import jobs


@pytest.mark.parametrize(
    "job", [jobs.archive_pages, jobs.score_fluency, jobs.pack_documents]
)
def test_task_retries_do_not_change_results(spark, sample_dir, monkeypatch, job):
    expected = job(spark, sample_dir).collect()
    retries = spark.sparkContext.accumulator(0)

    def inject_failure(func):
        def fail_first_attempt(batches):
            attempt = TaskContext.get().attemptNumber()
            for batch in func(batches):
                yield batch
                if attempt == 0:
                    raise RuntimeError("stopped by the test")
            retries.add(attempt)

        return fail_first_attempt

    dataframe_class = type(spark.range(0))
    original_map_in_arrow = dataframe_class.mapInArrow
    monkeypatch.setattr(
        dataframe_class,
        "mapInArrow",
        lambda df, func, schema: original_map_in_arrow(
            df, inject_failure(func), schema
        ),
    )
    assert_rows_equal(job(spark, sample_dir), expected)
    assert retries.value > 0
