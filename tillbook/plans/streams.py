"""Streaming jobs. Each processes the files that have arrived since its last run against the store, then stops.

To run a job continuously, call its function in `tillbook.streaming` with a trigger interval.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.incremental.ltv_table import LtvTable
from tillbook.incremental.sessions import SessionTable
from tillbook.plans.defaults import open_store
from tillbook.schema import PURCHASE_VALUE_COLUMNS
from tillbook.sources.purchase_store import PurchaseStore
from tillbook.sources.tables import list_empty_day_files, stream_purchases, stream_table
from tillbook.streaming import intake, reports


def stream_load_day_files(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest each daily file exactly once as it lands, and return the stored table."""
    start_query = partial(
        intake.load_day_files, empty_files=lambda: list_empty_day_files(spark, data_dir)
    )
    target = _run_stream_to_completion(
        spark, data_dir, "day_files", start_query, store, files_per_batch
    )
    return target.purchases().select(
        "file_id", "position", "request_date", *PURCHASE_VALUE_COLUMNS, "purchase_date"
    )


def stream_distinct_purchases(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate the raw purchase stream and return the distinct purchases."""
    target = _run_stream_to_completion(
        spark,
        data_dir,
        "raw_purchases",
        intake.distinct_purchases,
        store,
        files_per_batch,
    )
    return intake.read_distinct_purchases(target).select(*PURCHASE_VALUE_COLUMNS)


def stream_reject_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor incoming records and emit an alert when the daily rejection rate spikes."""
    target = _run_stream_to_completion(
        spark, data_dir, "raw_purchases", intake.reject_alerts, store, files_per_batch
    )
    return target.read("reject_alerts")


def stream_hourly_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update hourly sales, separating out records that exceed the allowed lateness."""
    target = _run_stream_to_completion(
        spark, data_dir, "raw_purchases", reports.hourly_sales, store, files_per_batch
    )
    return reports.get_hourly_sales_table(target).read()


def stream_abc_xyz(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update weekly product sales and publish refreshed ABC/XYZ classes."""
    return reports.publish_abc_xyz_classes(
        _run_stream_to_completion(
            spark, data_dir, "raw_purchases", reports.abc_xyz, store, files_per_batch
        )
    )


def stream_rfm(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each client's recency, frequency and monetary value, and publish RFM scores."""
    return reports.publish_client_scores(
        _run_stream_to_completion(
            spark, data_dir, "purchases", reports.rfm_scores, store, files_per_batch
        )
    )


def stream_ltv(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update cohort LTV from incoming daily files, reassigning a client's cohort when an earlier purchase arrives."""
    return LtvTable(
        _run_stream_to_completion(
            spark, data_dir, "day_files", reports.ltv, store, files_per_batch
        )
    ).read()


def stream_client_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize each client's purchases as they arrive."""
    return SessionTable(
        _run_stream_to_completion(
            spark,
            data_dir,
            "purchases",
            reports.client_sessions,
            store,
            files_per_batch,
        )
    ).read()


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    table: str,
    start: Callable[[DataFrame, PurchaseStore], StreamingQuery],
    store: str | None,
    files_per_batch: int | None,
) -> PurchaseStore:
    """Run a streaming query on `table` until all available files are processed, and return the target store."""
    target = open_store(spark, store)
    if table == "purchases":
        stream_df = stream_purchases(spark, data_dir, files_per_batch)
    else:
        stream_df = stream_table(spark, data_dir, table, files_per_batch)
    start(stream_df, target).awaitTermination()
    return target
