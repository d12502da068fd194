"""Streaming jobs that maintain the dashboard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.analytics import assortment, rfm
from tillbook.analytics.activity import product_periods
from tillbook.functions.calendar import hour_start, purchase_date
from tillbook.incremental.client_summary import ClientSummary
from tillbook.incremental.ltv_table import LtvTable
from tillbook.incremental.sessions import SessionTable
from tillbook.ingest.files import parse_records
from tillbook.ingest.records import valid_purchases
from tillbook.operators.skew import ensure_parallelism
from tillbook.scratch import checkpoint
from tillbook.sources.keyed import KeyedTable
from tillbook.sources.purchase_store import PurchaseStore
from tillbook.sources.store import TableStore
from tillbook.streaming.runner import start_purchase_stream, start

_HOURLY_SALES_SCHEMA = "hour_start timestamp_ntz, row_count long, quantity long, revenue decimal(20,2), discount_given decimal(20,2)"
_WEEKLY_SALES_SCHEMA = "product_id long, period_start date, quantity long, discount decimal(20,2), revenue decimal(20,2)"


def get_hourly_sales_table(store: TableStore) -> KeyedTable:
    """Return the table of purchase count, quantity, revenue and discounts per clock hour."""
    return KeyedTable(store, "hourly_sales", _HOURLY_SALES_SCHEMA, ["hour_start"])


def hourly_sales(
    records: DataFrame, store: TableStore, every: str | None = None, late_days: int = 7
) -> StreamingQuery:
    """Maintain the `hourly_sales` table, routing records fetched over `late_days` days late to `late_records`.

    Lateness is computed from each record's timestamps. A watermark would make it depend on arrival order.
    """
    hourly_table = get_hourly_sales_table(store)
    is_late = F.datediff(F.to_date("fetched_at"), purchase_date()) > late_days

    def process_batch(batch_df: DataFrame) -> None:
        batch_df = checkpoint(batch_df)
        store.append("late_records", batch_df.filter(is_late))
        on_time_df = batch_df.filter(~is_late).select(
            hour_start(F.col("purchase_datetime")).alias("hour_start"),
            F.lit(1).alias("row_count"),
            "quantity",
            F.col("total_price").alias("revenue"),
            F.expr("discount_per_item * quantity").alias("discount_given"),
        )
        hourly_table.add_up(on_time_df)

    return start(valid_purchases(records), store, "hourly_sales", process_batch, every)


def abc_xyz(
    records: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain the `weekly_product_sales` table. If `every` is set, also publish ABC/XYZ classes after each batch."""

    def process_batch(batch_df: DataFrame) -> None:
        _get_weekly_sales_table(store).add_up(product_periods(batch_df, "week"))
        if every:
            # Early sales may all be free. Leave classes null until there is revenue instead of failing the stream.
            publish_abc_xyz_classes(store, require_total=False)

    return start(
        valid_purchases(records), store, "weekly_product_sales", process_batch, every
    )


def publish_abc_xyz_classes(store: TableStore, require_total: bool = True) -> DataFrame:
    """Classify products by weekly sales and write `weekly_abc_xyz`. With `require_total`, fail on a zero grand total."""
    weekly_table = _get_weekly_sales_table(store)
    return _rebuild_if_stale(
        store,
        "weekly_abc_xyz",
        weekly_table.name,
        lambda: assortment.classify(weekly_table.read(), (), require_total),
    )


def rfm_scores(
    purchases: DataFrame | PurchaseStore, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain the `ClientSummary`. If `every` is set, also call `publish_client_scores` after each batch."""
    return start_purchase_stream(
        purchases,
        ClientSummary(store),
        "rfm",
        every,
        then=lambda: every and publish_client_scores(store),
    )


def publish_client_scores(store: TableStore) -> DataFrame:
    """Compute RFM scores from the client summary and write them to the `client_scores` table."""
    summary = ClientSummary(store)
    metrics_df = summary.read().drop("row_count", "first_load", "last_load")
    return _rebuild_if_stale(
        store, "client_scores", summary.name, lambda: rfm.score(metrics_df)
    )


def ltv(
    day_files: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain the `LtvTable` directly from incoming day files."""
    table = LtvTable(store)

    def process_batch(batch_df: DataFrame) -> None:
        purchases = valid_purchases(
            parse_records(ensure_parallelism(batch_df, "file_id"))
        )
        table.add(
            checkpoint(
                purchases.select("client_id", "purchase_datetime", "total_price")
            )
        )

    return start(day_files, store, "ltv", process_batch, every)


def client_sessions(
    purchases: DataFrame | PurchaseStore, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain the `SessionTable` from incoming purchases."""
    return start_purchase_stream(purchases, SessionTable(store), "sessions", every)


def _get_weekly_sales_table(store: TableStore) -> KeyedTable:
    return KeyedTable(
        store,
        "weekly_product_sales",
        _WEEKLY_SALES_SCHEMA,
        ["product_id", "period_start"],
    )


def _rebuild_if_stale(
    store: TableStore,
    target_table: str,
    source_table: str,
    build: Callable[[], DataFrame],
) -> DataFrame:
    """Rebuild `target_table` unless `source_table` is unchanged since the last build."""
    with store.transaction():
        if store.notes.get(f"{target_table}_built_from") != store.folders(source_table):
            store.replace(target_table, build())
            store.notes[f"{target_table}_built_from"] = store.folders(source_table)
    return store.read(target_table)
