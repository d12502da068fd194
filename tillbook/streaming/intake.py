"""Streaming ingestion jobs: day file loading, deduplication and reject rate monitoring."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.calendar import purchase_month
from tillbook.functions.money import share
from tillbook.ingest.loads import load_files
from tillbook.ingest.records import valid_purchases, validate
from tillbook.operators.skew import ensure_parallelism
from tillbook.schema import PURCHASE_VALUE_COLUMNS, STORED_PURCHASES_SCHEMA
from tillbook.sources.keyed import KeyedTable
from tillbook.sources.purchase_store import PurchaseStore, checkpoint_with_month_filter
from tillbook.sources.store import TableStore
from tillbook.streaming.runner import start

log = logging.getLogger(__name__)

# Alert when a day's reject rate exceeds ALERT_FACTOR times the rate over the preceding BASELINE_DAYS days.
ALERT_FACTOR = 2
BASELINE_DAYS = 7

_DISTINCT_PURCHASES_SCHEMA = StructType(
    [
        STORED_PURCHASES_SCHEMA[name]
        for name in (*PURCHASE_VALUE_COLUMNS, "purchase_month")
    ]
)
_REJECT_COUNTS_SCHEMA = "request_date date, read_count long, rejected_count long"


def load_day_files(
    day_files: DataFrame,
    store: PurchaseStore,
    every: str | None = None,
    empty_files: Callable[[], DataFrame | None] = lambda: None,
) -> StreamingQuery:
    """Load each incoming day file once, using the same logic as the scheduled loads.

    Zero-byte files trigger a micro-batch but produce no rows, so the `empty_files` callback lists them.
    """

    def load_batch(batch_df: DataFrame) -> None:
        empty_files_df = empty_files()
        load_files(
            store,
            ensure_parallelism(
                (
                    batch_df
                    if empty_files_df is None
                    else batch_df.unionByName(empty_files_df)
                ),
                "file_id",
            ),
        )

    return start(day_files, store, "day_files", load_batch, every)


def read_distinct_purchases(store: TableStore) -> DataFrame:
    """Read the deduplicated purchases written by `distinct_purchases`, including `purchase_month`."""
    return store.read("distinct_purchases", _DISTINCT_PURCHASES_SCHEMA)


def distinct_purchases(
    records: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Deduplicate valid purchases and append new ones to the `distinct_purchases` table.

    Duplicates are dropped however late they arrive, so `dropDuplicates` would need unbounded state
    on the executors. The output table already holds that history, so each batch is anti-joined
    against only the month partitions it covers.
    """

    def append_new_purchases(batch_df: DataFrame) -> None:
        batch_df, month_filter = checkpoint_with_month_filter(batch_df.distinct())
        new_df = batch_df.join(
            read_distinct_purchases(store).filter(month_filter),
            list(PURCHASE_VALUE_COLUMNS),
            "left_anti",
        )
        rebalanced_df = new_df.withColumn("purchase_month", purchase_month()).hint(
            "rebalance", "purchase_month"
        )
        store.append("distinct_purchases", rebalanced_df, ["purchase_month"])

    return start(
        valid_purchases(records).select(*PURCHASE_VALUE_COLUMNS),
        store,
        "distinct_purchases",
        append_new_purchases,
        every,
    )


def reject_alerts(
    records: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain the `reject_alerts` table, which holds record counts and an alert flag per request date."""
    counts_table = KeyedTable(
        store, "reject_counts", _REJECT_COUNTS_SCHEMA, ["request_date"]
    )

    def publish_alerts(batch_df: DataFrame) -> None:
        counts_table.add_up(batch_df)
        alerts_df = store.replace(
            "reject_alerts", add_reject_rate_alerts(counts_table.read())
        ).filter("alert")
        alert_count, latest_date = alerts_df.agg(
            F.count("*"), F.max("request_date")
        ).first()
        if alert_count:
            log.warning(
                "The share of rejected records jumped on %d days, most recently on %s",
                alert_count,
                latest_date,
            )

    counts_df = validate(records).selectExpr(
        "request_date", "1 AS read_count", "INT(NOT accepted) AS rejected_count"
    )
    return start(counts_df, store, "reject_alerts", publish_alerts, every)


def add_reject_rate_alerts(daily_counts_df: DataFrame) -> DataFrame:
    """Compare each day's reject rate with the pooled rate over the preceding `BASELINE_DAYS` days."""
    following_dates = F.explode(
        F.sequence(
            F.date_add("request_date", 1), F.date_add("request_date", BASELINE_DAYS)
        )
    )
    baselines = daily_counts_df.withColumn("request_date", following_dates).groupBy(
        "request_date"
    )
    baselines = baselines.agg(
        F.sum("read_count").alias("read"), F.sum("rejected_count").alias("rejected")
    )
    # Cross-multiply the rates so that a day exactly at the threshold doesn't trigger an alert.
    scaled_rate = "rejected_count * CAST(read AS DECIMAL(18))"
    scaled_baseline = "rejected * CAST(read_count AS DECIMAL(18))"
    return daily_counts_df.join(baselines, "request_date", "left").select(
        *daily_counts_df.columns,
        share("rejected_count", "read_count").alias("reject_share"),
        share("rejected", "read").alias("baseline_share"),
        F.expr(f"({scaled_rate} > {ALERT_FACTOR} * {scaled_baseline}) IS TRUE").alias(
            "alert"
        ),
    )
