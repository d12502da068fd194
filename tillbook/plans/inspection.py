"""Data quality and audit jobs for source files, raw records and their ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.ingest import files, monitoring, records
from tillbook.params import DateLike, Period
from tillbook.plans.defaults import LAST_MONTH_END, LAST_MONTH_START, open_store
from tillbook.schema import RECORD_FIELDS
from tillbook.sources import tables


def read_day_files(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Parse landed responses into one record of string fields per purchase, quarantining unreadable files."""
    staged_df = files.stage_records(
        tables.read_day_files(spark, data_dir), open_store(spark, store)
    )
    return staged_df.select("file_id", "request_date", "position", *RECORD_FIELDS)


def audit_day_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed response is readable or empty, and list its missing and unexpected fields."""
    return files.audit_files(tables.read_day_files(spark, data_dir))


def assign_purchase_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential IDs to landed records in arrival order, starting after the maximum purchase ID."""
    max_id = tables.read_purchases(spark, data_dir).agg(F.max("id")).first()[0]
    return files.purchase_ids(tables.read_day_files(spark, data_dir), max_id or 0)


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw records and return those that pass every check."""
    return records.valid_purchases(tables.read_raw_purchases(spark, data_dir))


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count read, accepted and rejected records per day, with a breakdown by rejection reason."""
    return monitoring.outcome_counts(tables.read_raw_purchases(spark, data_dir))


def profile_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw field by month to detect drift in the source data."""
    return monitoring.profile_fields(tables.read_raw_purchases(spark, data_dir))


def reconcile_source_with_store(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DateLike = LAST_MONTH_START,
    end: DateLike = LAST_MONTH_END,
) -> DataFrame:
    """Reconcile the latest source fetches with the stored purchases by day and product."""
    period = Period.of(start, end)
    source_df = records.valid_purchases(
        records.latest_fetch(tables.read_raw_purchases(spark, data_dir))
    )
    return monitoring.reconcile(
        period.filter(source_df), period.filter(tables.read_purchases(spark, data_dir))
    )


def load_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ingestion latency in days to show when a month's data is complete."""
    return monitoring.profile_load_delays(tables.read_purchases(spark, data_dir))


def audit_purchase_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the purchases table's constraints by month, including ID uniqueness."""
    return monitoring.audit_table(tables.read_purchases(spark, data_dir))


def audit_unchecked_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit an unvalidated, externally written table by month before importing it."""
    return monitoring.audit_table(
        tables.read_table(spark, data_dir, "unchecked_purchases")
    )


def refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source changes for refetched days before they are reloaded."""
    return monitoring.refetch_changes(tables.read_raw_purchases(spark, data_dir))


def find_doubled_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads that inserted duplicate purchases and report how much they inflate revenue."""
    return monitoring.find_duplicate_loads(tables.read_purchases(spark, data_dir))
