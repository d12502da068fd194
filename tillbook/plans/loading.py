"""Jobs that load and maintain the purchases table.

Jobs that append to an existing table seed an empty store with the purchases in the data directory.
They run in place if the data directory is itself a store and no other store is specified.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.ingest import loads, records, upkeep
from tillbook.params import DateLike, Period, parse_date
from tillbook.plans.defaults import (
    HISTORY_START,
    LAST_MONTH_END,
    RUN_DATE,
    open_existing_store,
    open_filled_store,
    open_store,
    open_table_store,
)
from tillbook.schema import (
    PURCHASE_VALUE_COLUMNS,
    PURCHASES_SCHEMA,
    RAW_PURCHASES_SCHEMA,
)
from tillbook.sources.filesystem import Folder
from tillbook.sources.tables import read_day_files, read_purchases, read_raw_purchases


def create_purchase_table(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Import the purchase history into a new validated table and return its verified daily totals."""
    return upkeep.import_and_verify(
        open_store(spark, store), read_purchases(spark, data_dir)
    )


def load_history(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: DateLike = HISTORY_START,
    run_date: DateLike = RUN_DATE,
    days_per_commit: int | None = None,
    store: str | None = None,
) -> DataFrame:
    """Load the daily files from `first_day` through `run_date` and return the stored table.

    The load commits in batches and resumes after the last committed batch. Batches are sized by file count
    unless `days_per_commit` is set.
    """
    period = Period.of(first_day, run_date)
    target = open_store(spark, store)
    loads.load_period(target, read_day_files(spark, data_dir), period, days_per_commit)
    return target.purchases().select(
        "id", "request_date", *PURCHASE_VALUE_COLUMNS, "purchase_date"
    )


def load_yesterday(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: DateLike = RUN_DATE,
    store: str | None = None,
) -> DataFrame:
    """Append the files for the day before `run_date` and return the table with that day's rows flagged `is_new`."""
    request_date = parse_date(run_date, "run date") - timedelta(days=1)
    target = open_filled_store(spark, data_dir, store)
    loads.load_files(target, read_day_files(spark, data_dir, request_date))
    return target.purchases().select(
        "id",
        *PURCHASE_VALUE_COLUMNS,
        F.col("request_date").eqNullSafe(request_date).alias("is_new"),
    )


def backfill_missing_days(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DateLike = HISTORY_START,
    end: DateLike = LAST_MONTH_END,
    store: str | None = None,
) -> DataFrame:
    """Backfill days left empty by failed loads, and report each gap and what was loaded for it."""
    period = Period.of(start, end)
    target = open_filled_store(spark, data_dir, store)
    return loads.backfill(target, read_day_files(spark, data_dir), period)


def reload_days(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Load each day's earliest fetch, overwrite refetched days, and return the table."""
    raw_df = read_raw_purchases(spark, data_dir)
    target = open_store(spark, store)
    upkeep.reload_days(
        target,
        records.filter_by_fetches(
            raw_df, records.select_fetch_per_day(raw_df, earliest=True)
        ),
    )
    upkeep.reload_days(target, raw_df)
    return target.purchases().select(
        "request_date", "fetched_at", *PURCHASE_VALUE_COLUMNS
    )


def merge_new_purchases(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Insert purchases from the latest fetches that are not yet in the table, and return the inserted rows."""
    batch_df = records.valid_purchases(
        records.latest_fetch(read_raw_purchases(spark, data_dir))
    )
    target = open_filled_store(spark, data_dir, store)
    return upkeep.merge_purchases(target, batch_df).select(
        "id", *PURCHASE_VALUE_COLUMNS
    )


def quarantine_records(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Quarantine each invalid raw record with all its rejection reasons, and return the quarantine table."""
    target = open_store(spark, store)
    upkeep.quarantine_rejects(target, read_raw_purchases(spark, data_dir))
    return target.quarantine().select(*RAW_PURCHASES_SCHEMA.names, "reject_reasons")


def replay_quarantine(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Reprocess rejected records that are missing only gender or discount, and return the recovered rows."""
    target = open_store(spark, store)
    upkeep.quarantine_rejects(target, read_raw_purchases(spark, data_dir))
    upkeep.replay_quarantine(target)
    recovered_df = target.purchases().filter("repair IS NOT NULL")
    return recovered_df.select(
        "request_date", "fetched_at", *PURCHASE_VALUE_COLUMNS, "repair"
    )


def remove_rerun_copies(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Deduplicate rows inserted by repeated loads, and return the table with each row's duplicate count."""
    target = open_table_store(spark, data_dir, store)
    upkeep.deduplicate_purchases(
        target, None if target.has("purchases") else read_purchases(spark, data_dir)
    )
    return upkeep.with_duplicate_counts(target)


def compact_purchase_table(
    spark: SparkSession,
    data_dir: str,
    *,
    file_mib: int = 128,
    grace_hours: float = 24,
    store: str | None = None,
) -> DataFrame:
    """Compact the small files left by loads, and return the table with each row's data file.

    Superseded files written by this run are deleted if the grace period has elapsed, or if the store
    is new and unnamed and so cannot have other readers. `expired_folders` lists the rest once they expire.
    """
    target = open_table_store(spark, data_dir, store)
    is_private_store = store is None and not target.version
    if not target.has("purchases"):
        upkeep.import_history(target, read_purchases(spark, data_dir), by_load=True)
    upkeep.compact(target, file_mib << 20)
    target.free_own_folders(timedelta(hours=0 if is_private_store else grace_hours))
    return target.purchases(with_file=True).select(*PURCHASES_SCHEMA.names, "data_file")


def expired_folders(
    spark: SparkSession, data_dir: str, *, grace_hours: float = 24
) -> DataFrame:
    """List store directories that can be deleted because no table has referenced them during the grace period."""
    paths = open_existing_store(spark, data_dir).expired_folders(
        timedelta(hours=grace_hours)
    )
    dir_sizes = [(path, *Folder(spark, path).size()) for path in paths]
    return spark.createDataFrame(dir_sizes, "folder string, files long, bytes long")
