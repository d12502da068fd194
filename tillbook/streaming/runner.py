"""Run streaming queries that write micro-batches to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillbook.incremental.batches import DerivedTable, apply_new_purchases
from tillbook.sources.purchase_store import PurchaseStore
from tillbook.sources.store import MANIFESTS_DIR, TableStore

# How long data overwritten by a running stream is retained for active readers.
GRACE_PERIOD = timedelta(hours=1)


def start(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    process_batch: Callable[[DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch, with one transaction per batch.

    The query stops after processing all available data, unless `every` sets a trigger interval such
    as '5 minutes'. Its checkpoint is kept in the store, so a restart resumes where the last run
    ended. Spark replays a batch if the query stopped before recording its success; the batch ID is
    committed with the tables, so an already committed batch is skipped.
    """
    batch_id_key = f"{name}_micro_batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.transaction():
            if batch_id > store.notes.get(batch_id_key, -1):
                process_batch(batch_df)
                store.notes[batch_id_key] = batch_id

    return _start_streaming_query(stream_df, store, name, commit_batch, every)


def start_purchase_stream(
    purchases: DataFrame | PurchaseStore,
    table: DerivedTable,
    name: str,
    every: str | None = None,
    then: Callable[[], object] = lambda: None,
) -> StreamingQuery:
    """Start a query that applies `purchases` (a stream or a store) to `table`, calling `then` after each micro-batch.

    A store's data files may be uncommitted or rewritten by compaction, so the query watches its
    manifests instead. Each new manifest triggers an update with the committed purchases not yet applied.
    """

    def apply_batch(batch_df: DataFrame) -> None:
        table.add(batch_df)
        then()

    def apply_commits(manifests_df: DataFrame, batch_id: int) -> None:
        apply_new_purchases(
            table, PurchaseStore(purchases.spark, purchases.root).purchases()
        )
        then()

    if isinstance(purchases, DataFrame):
        return start(purchases, table.store, name, apply_batch, every)
    commits_df = purchases.spark.readStream.option("pathGlobFilter", "*.json").text(
        f"{purchases.root}/{MANIFESTS_DIR}"
    )
    return _start_streaming_query(
        commits_df, table.store, f"{name}_commits", apply_commits, every
    )


def _start_streaming_query(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    commit_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    def commit_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        commit_batch(batch_df, batch_id)
        if every:
            store.free_own_folders(GRACE_PERIOD)

    writer = stream_df.writeStream.trigger(
        **({"processingTime": every} if every else {"availableNow": True})
    )
    return (
        writer.foreachBatch(commit_and_clean_up)
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .start()
    )
