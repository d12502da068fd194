"""Default job parameters and helpers for opening stores.

Dates are fixed so that Python calls with default arguments are reproducible. The CLI defaults the run date to today.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import SparkSession

from tillbook.ingest.upkeep import import_history
from tillbook.scratch import new_scratch_path
from tillbook.sources.purchase_store import PurchaseStore
from tillbook.sources.tables import is_store, read_purchases

log = logging.getLogger(__name__)

HISTORY_START = date(2022, 1, 1)
RUN_DATE = date(2024, 4, 2)

# Last complete month as of the run date.
LAST_MONTH_START = date(2024, 3, 1)
LAST_MONTH_END = date(2024, 3, 31)

# Last complete year as of the run date.
YEAR = 2023
YEAR_START = date(YEAR, 1, 1)
YEAR_END = date(YEAR, 12, 31)
NEXT_YEAR_START = date(YEAR + 1, 1, 1)


def open_store(spark: SparkSession, path: str | None) -> PurchaseStore:
    """Open the store at `path`, or a new one in the cluster's shared scratch directory if `path` is None."""
    if path is None:
        path = new_scratch_path(spark, "store")
        log.info("No store was named; writing to %s", path)
    return PurchaseStore(spark, path)


def open_existing_store(spark: SparkSession, path: str) -> PurchaseStore:
    if not is_store(spark, path):
        raise ValueError(f"{path} is not a store")
    return PurchaseStore(spark, path)


def open_table_store(
    spark: SparkSession, data_dir: str, path: str | None
) -> PurchaseStore:
    """Like `open_store`, but default to `data_dir` if it is itself a store."""
    return open_store(
        spark, data_dir if path is None and is_store(spark, data_dir) else path
    )


def open_filled_store(
    spark: SparkSession, data_dir: str, path: str | None
) -> PurchaseStore:
    """Like `open_table_store`, but import the purchases table from `data_dir` if the store doesn't have one."""
    store = open_table_store(spark, data_dir, path)
    if not store.has("purchases"):
        import_history(store, read_purchases(spark, data_dir))
    return store
