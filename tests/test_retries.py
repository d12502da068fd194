"""Test that results are unchanged when a task fails partway through and is retried."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.compare import assert_matches_definition
from tests.rows import frame, make_purchase
from tillbook.cli import discover_jobs
from tillbook.scratch import checkpoint_with_metrics
from tillbook.sources.purchase_store import PurchaseStore


@pytest.fixture(autouse=True)
def dying_tasks(spark, monkeypatch):
    """Fail the first attempt of every checkpoint task after it has emitted some rows."""
    retries = spark.sparkContext.accumulator(0)

    def fail_first_attempt(batches):
        attempt = TaskContext.get().attemptNumber()
        for batch in batches:
            yield batch
            if attempt == 0:
                raise RuntimeError("stopped by the test")
        retries.add(attempt)

    dataframe_class = type(spark.range(0))
    original_checkpoint = dataframe_class.checkpoint
    monkeypatch.setattr(
        dataframe_class,
        "checkpoint",
        lambda df: original_checkpoint(df.mapInArrow(fail_first_attempt, df.schema)),
    )
    yield
    assert retries.value > 0


def test_metrics_exclude_rows_from_failed_attempts(spark):
    df, metrics = checkpoint_with_metrics(spark.range(200_000), rows=F.count("*"))
    assert metrics["rows"] == df.count() == 200_000


def test_generated_ids_are_unique_after_retries(spark, store_dir):
    store = PurchaseStore(spark, store_dir)
    store.add_new_purchases(frame(spark, [make_purchase()] * 500).drop("id"))
    assert (
        store.purchases()
        .filter(F.col("id").between(1, store.last_id))
        .select("id")
        .distinct()
        .count()
        == 500
    )


@pytest.mark.parametrize("name", ["rfm_scores", "rfm_base", "load_history"])
def test_results_match_sql_definition_after_retries(spark, odd_dir, name):
    assert_matches_definition(discover_jobs()[name](spark, odd_dir), odd_dir, name)
