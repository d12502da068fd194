"""Daily, full-history and backfill loads of day files into a purchase store.

Loads are idempotent: the store records each loaded file in the same transaction as its rows. A load
can be interrupted, rerun or overlapped with another kind of load without storing a file twice.
"""

from __future__ import annotations

import logging
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tillbook.functions.money import money_or_zero, or_zero
from tillbook.ingest.files import (
    FILE_KEY,
    SequentialIds,
    checked_records,
    file_totals,
    with_unreadable_bodies,
)
from tillbook.ingest.records import accepted_records, latest_fetch, rejected_records
from tillbook.params import Period
from tillbook.scratch import checkpoint_with_metrics, temporary_table
from tillbook.sources.purchase_store import PurchaseStore

log = logging.getLogger(__name__)

# A long load commits at the next day boundary once it has accumulated this many files.
FILES_PER_COMMIT = 20_000

# Approximate maximum number of file keys per broadcast.
KEYS_PER_BROADCAST = 400_000

_REPORT_COLUMNS = (
    "file_count",
    "unreadable_files",
    "schema_errors",
    "read_count",
    "stored_count",
    "rejected_count",
)


def load_files(store: PurchaseStore, day_files: DataFrame) -> DataFrame:
    """Load the `day_files` that are not yet in the store and return their `daily_report`.

    Accepted records are stored as purchases and rejected records are quarantined. A file that is
    unreadable or missing a field doesn't fail the load; its status is recorded in `loaded_files`. The
    report is also appended to the `load_report` table.
    """
    with store.transaction(), temporary_table(
        checked_records(_filter_new_files(store, day_files))
    ) as validated:
        id_sequence = SequentialIds(file_totals(validated), store.last_id)
        report = daily_report(id_sequence.files)
        if id_sequence.file_count == 0:
            log.info("No new files to load into %s", store.root)
            return report
        records = validated.filter("position IS NOT NULL")
        store.add_purchases(id_sequence.assign(accepted_records(records)))
        store.add_to_quarantine(rejected_records(records))
        store.add_loaded_files(with_unreadable_bodies(id_sequence.files, validated))
        observation = Observation()
        store.append(
            "load_report",
            report.observe(
                observation, *(F.sum(name).alias(name) for name in _REPORT_COLUMNS)
            ),
        )
        store.last_id = id_sequence.last_id
    counts = observation.get
    level = (
        logging.WARNING
        if counts["unreadable_files"] or counts["schema_errors"]
        else logging.INFO
    )
    log.log(
        level,
        "Loaded into %s: %s",
        store.root,
        ", ".join(f"{name}={counts[name]}" for name in _REPORT_COLUMNS),
    )
    return report


def daily_report(loaded_files: DataFrame) -> DataFrame:
    """Summarize each request date: files loaded, file errors, records read, stored and rejected, and revenue."""
    return loaded_files.groupBy("request_date").agg(
        F.count("*").alias("file_count"),
        F.expr("count_if(status = 'unreadable')").alias("unreadable_files"),
        F.expr("count_if(status = 'schema_error')").alias("schema_errors"),
        F.sum("read_count").alias("read_count"),
        F.sum("stored_count").alias("stored_count"),
        F.expr("sum(read_count - stored_count)").alias("rejected_count"),
        money_or_zero(F.sum("revenue")).alias("revenue"),
    )


def load_period(
    store: PurchaseStore,
    day_files: DataFrame,
    period: Period,
    days_per_commit: int | None = None,
) -> None:
    """Load the files whose request date falls within `period`.

    Batches are committed oldest first, and an interrupted load resumes after the last committed batch.
    Each batch covers `days_per_commit` days or, by default, enough days to reach `FILES_PER_COMMIT` files.
    """
    for batch_period in (
        _split_period_by_size(day_files, period)
        if days_per_commit is None
        else period.split(days_per_commit)
    ):
        load_files(store, day_files.filter(batch_period.holds(F.col("request_date"))))


def find_missing_days(purchases: DataFrame, period: Period) -> DataFrame:
    """Return the days in `period` with no purchases, each with the start and length of its gap."""
    calendar = purchases.sparkSession.range(period.days).selectExpr(
        f"DATE '{period.start}' + INT(id) AS day"
    )
    purchase_days = (
        period.filter(purchases)
        .selectExpr("to_date(purchase_datetime) AS day", "true AS sold")
        .distinct()
    )
    # Gaps and islands: date minus row number is constant for consecutive days. The window has only one row per day.
    gap_key = F.date_sub(
        "day", F.row_number().over(Window.partitionBy("sold").orderBy("day"))
    )
    missing_days = (
        calendar.join(purchase_days, "day", "left")
        .withColumn("gap", gap_key)
        .filter("sold IS NULL")
    )
    return missing_days.selectExpr(
        "day AS missing_date",
        "min(day) OVER (PARTITION BY gap) AS gap_start",
        "INT(count(*) OVER (PARTITION BY gap)) AS gap_days",
    )


def backfill(store: PurchaseStore, day_files: DataFrame, period: Period) -> DataFrame:
    """Load the latest fetch for each day from `find_missing_days`, and report the rows and revenue added."""
    gaps, metrics = checkpoint_with_metrics(
        find_missing_days(store.purchases(), period), days=F.collect_set("missing_date")
    )
    report = load_files(
        store,
        latest_fetch(day_files.filter(F.col("request_date").isin(metrics["days"]))),
    )
    return gaps.join(report, F.expr("missing_date = request_date"), "left").select(
        *gaps.columns,
        or_zero("file_count").alias("file_count"),
        or_zero("stored_count").alias("rows_added"),
        money_or_zero("revenue").alias("revenue_added"),
    )


def _split_period_by_size(day_files: DataFrame, period: Period) -> list[Period]:
    daily_counts = (
        day_files.filter(period.holds(F.col("request_date")))
        .groupBy("request_date")
        .count()
    )
    start_dates: list[date] = [period.start]
    batch_size = 0
    for day, file_count in sorted(daily_counts.collect()):
        if batch_size >= FILES_PER_COMMIT:
            start_dates.append(day)
            batch_size = 0
        batch_size += file_count
    return list(
        map(
            Period,
            start_dates,
            [*(start - timedelta(days=1) for start in start_dates[1:]), period.end],
        )
    )


def _filter_new_files(store: PurchaseStore, day_files: DataFrame) -> DataFrame:
    """Filter out already loaded files, joining only their keys to avoid shuffling file bodies.

    Fully loaded days aren't read again. For partially loaded days, new files are selected with a
    broadcast semi join, with the keys split into hash buckets to keep each broadcast small.
    """
    if not store.has("loaded_files"):
        return day_files
    loaded_keys = store.loaded_files().selectExpr(*FILE_KEY, "true AS loaded")
    file_keys, metrics = checkpoint_with_metrics(
        day_files.select(*FILE_KEY).join(loaded_keys, list(FILE_KEY), "left"),
        begun=F.collect_set(F.expr("IF(loaded, request_date, NULL)")),
        unfinished=F.collect_set(F.expr("IF(loaded, NULL, request_date)")),
    )
    request_date = F.col("request_date")
    partial_days = set(metrics["begun"]) & set(metrics["unfinished"])
    new_file_dfs = [
        day_files.filter(request_date.isin(set(metrics["unfinished"]) - partial_days))
    ]
    if partial_days:
        new_keys = file_keys.filter(
            request_date.isin(partial_days) & F.isnull("loaded")
        )
        bucket_count = new_keys.count() // KEYS_PER_BROADCAST + 1
        for bucket in range(bucket_count):
            bucket_keys = F.broadcast(
                new_keys.filter(F.pmod(F.xxhash64(*FILE_KEY), bucket_count) == bucket)
            )
            new_file_dfs.append(
                day_files.filter(request_date.isin(partial_days)).join(
                    bucket_keys, list(FILE_KEY), "left_semi"
                )
            )
    return reduce(DataFrame.unionByName, new_file_dfs)
