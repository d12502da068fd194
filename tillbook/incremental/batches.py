"""Apply unprocessed purchases incrementally to a derived table.

Load timestamps may be null, and neither they nor the ids are guaranteed to increase between loads.
Processed ids are therefore tracked in a bitmap that is committed atomically with the table's changes.
"""

from __future__ import annotations

import logging
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.skew import Lookup
from tillbook.scratch import checkpoint_with_metrics
from tillbook.sources.keyed import MERGES_PER_REWRITE
from tillbook.sources.store import TableStore

log = logging.getLogger(__name__)

_BITMAP_WORD_INDEX = "shiftright(id, 6)"
_BITMAP_BIT_MASK = "shiftleft(1L, INT(id & 63))"


class DerivedTable(Protocol):
    """A table in a `store` that is built incrementally from batches of purchases."""

    name: str
    store: TableStore

    def add(self, purchases: DataFrame) -> None: ...

    def clear(self) -> None: ...


def apply_new_purchases(
    table: DerivedTable, purchases: DataFrame, batch_key: Column | None = None
) -> None:
    """Apply `purchases` to `table` idempotently, so each purchase is added exactly once.

    New rows are committed in one batch per `batch_key` value, in ascending order with nulls first.
    A new table is initialized with the null batch even if it is empty. If previously processed
    purchases have been removed by a cleanup or reload, the table is rebuilt.
    """
    store = table.store
    bitmap_table = f"{table.name}_taken_ids"
    batch_key = F.lit(None) if batch_key is None else batch_key
    pending = (
        _find_unprocessed(purchases, store.read(bitmap_table))
        if store.has(bitmap_table)
        else None
    )
    full_refresh = pending is None
    if full_refresh:
        pending = purchases
    batch_values = [
        value for (value,) in pending.select(batch_key).distinct().collect()
    ]
    null_batch = [None] if full_refresh or None in batch_values else []

    for value in null_batch + sorted(
        value for value in batch_values if value is not None
    ):
        with store.transaction():
            if full_refresh and value is None:
                table.clear()
                store.retire(bitmap_table)
            batch_df = pending.filter(batch_key.eqNullSafe(value))
            table.add(batch_df)
            store.append(bitmap_table, _build_id_bitmap(batch_df))
            if len(store.folders(bitmap_table)) > MERGES_PER_REWRITE:
                store.replace(
                    bitmap_table,
                    store.read(bitmap_table)
                    .groupBy("word")
                    .agg(F.bit_or("bits").alias("bits")),
                )


def _build_id_bitmap(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy(F.expr(_BITMAP_WORD_INDEX).alias("word")).agg(
        F.bit_or(F.expr(_BITMAP_BIT_MASK)).alias("bits")
    )


def _find_unprocessed(
    purchases: DataFrame, processed_bitmap: DataFrame
) -> DataFrame | None:
    """Return the purchases not in `processed_bitmap`, or None if any processed id is missing from `purchases`."""
    bitmaps = (
        _build_id_bitmap(purchases)
        .selectExpr("*", "0L AS taken")
        .union(processed_bitmap.selectExpr("word", "0L", "bits"))
    )
    words = bitmaps.groupBy("word").agg(
        F.bit_or("bits").alias("present"), F.bit_or("taken").alias("taken")
    )
    changed_words, metrics = checkpoint_with_metrics(
        words.filter("present != taken"),
        rows=F.count("*"),
        lowest=F.min("word"),
        lost=F.expr("bool_or(taken & ~present != 0)"),
    )
    if metrics["lost"]:
        log.warning(
            "Purchases were removed since they were taken, so the table that took them is built anew"
        )
        return None
    if not metrics["rows"]:
        return purchases.limit(0)
    # Ids usually increase, in which case this lower bound lets the scan skip all older files.
    candidates = purchases.filter(F.col("id") >= metrics["lowest"] << 6).withColumn(
        "word", F.expr(_BITMAP_WORD_INDEX)
    )
    joined = Lookup(changed_words, ["word"], metrics["rows"]).join_unskewed(candidates)
    return joined.filter(f"taken & {_BITMAP_BIT_MASK} = 0").select(*purchases.columns)
