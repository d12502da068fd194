"""Incremental sessionization of each client's purchases by inactivity gap.

Spark's `session_window` needs a watermark, which drops late rows, and sends each client to one task.
Instead, rows are grouped into time slots as long as the session gap. All of a client's rows in one
slot belong to one session, so they are pre-aggregated before the shuffle, leaving at most one row
per client and slot. The resulting spans are then merged with the client's stored sessions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.calendar import date_literal, minute_number
from tillbook.functions.money import amount_sum, money_sum
from tillbook.operators.skew import Lookup
from tillbook.scratch import checkpoint, checkpoint_with_metrics
from tillbook.sources.keyed import KeyedTable
from tillbook.sources.store import TableStore

SESSION_GAP_MINUTES = 30

# The timestamp comes first so that the files of a rewritten table are clustered by time.
_SESSION_KEY = ["session_start", "client_id"]
_SESSIONS_SCHEMA = """client_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, row_count bigint,
               product_count bigint, revenue decimal(20,2)"""
_PRODUCTS_SCHEMA = "client_id bigint, session_start timestamp_ntz, product_id bigint"


class SessionTable:
    """Purchase sessions, backed by a state table of each session's distinct products.

    A late-arriving row can extend a session backwards or merge two sessions. An earlier start
    changes the session's key, so the superseded sessions are deleted. Each batch reads only the
    time range it can affect from both tables.
    """

    name = "sessions"

    def __init__(self, store: TableStore) -> None:
        self.store = store
        self._sessions = KeyedTable(store, self.name, _SESSIONS_SCHEMA, _SESSION_KEY)

    def read(self) -> DataFrame:
        return self._sessions.read()

    def clear(self) -> None:
        with self.store.transaction():
            self.store.retire(self.name)
            self.store.retire("session_products")

    def add(self, purchases: DataFrame) -> None:
        """Apply a batch of purchases, writing only the sessions it creates, extends or merges."""
        slot = F.floor(minute_number(F.col("purchase_datetime")) / SESSION_GAP_MINUTES)
        purchases = purchases.withColumn("slot", slot)
        with self.store.transaction():
            spans, metrics = checkpoint_with_metrics(
                self._changed_spans(purchases),
                rows=F.count("*"),
                since=_min_session_date(),
            )
            products = checkpoint(
                self._products(purchases, spans, metrics["rows"], metrics["since"])
            )
            new_products = products.filter("NOT listed").selectExpr(
                "client_id", "merged_start AS session_start", "product_id"
            )
            self.store.append("session_products", new_products)

            spans_and_products = spans.unionByName(products, allowMissingColumns=True)
            merged = spans_and_products.groupBy(
                "client_id", F.col("merged_start").alias("session_start")
            ).agg(
                F.max("session_end").alias("session_end"),
                F.sum("row_count").alias("row_count"),
                F.count("product_id").alias("product_count"),
                money_sum("revenue").alias("revenue"),
            )
            superseded = spans.filter(
                "slot IS NULL AND session_start != merged_start"
            ).select(*_SESSION_KEY, "session_end")
            changes = merged.unionByName(superseded, allowMissingColumns=True)
            self._sessions.merge(changes, delete_where=F.isnull("row_count"))

    def _changed_spans(self, purchases: DataFrame) -> DataFrame:
        """Return the batch's slots and the stored sessions they affect, each with its `merged_start`.

        Stored sessions have a null `slot`.
        """
        slots = purchases.groupBy("client_id", "slot").agg(
            F.min("purchase_datetime").alias("session_start"),
            F.max("purchase_datetime").alias("session_end"),
            F.count("*").alias("row_count"),
            amount_sum("total_price").alias("revenue"),
        )
        slots, metrics = checkpoint_with_metrics(slots, since=_min_session_date())
        within_lookback = F.to_date("session_end") >= F.date_sub(
            date_literal(metrics["since"]), 1
        )
        stored_sessions = self._sessions.read(
            matching=slots.select("client_id"), where=within_lookback
        ).drop("product_count")
        client_window = Window.partitionBy("client_id").orderBy("session_start", "slot")
        max_previous_end = F.max("session_end").over(
            client_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        new_session_start = F.expr(
            f"IF(session_start <= reached + INTERVAL {SESSION_GAP_MINUTES} MINUTES, NULL, session_start)"
        )
        spans = (
            slots.unionByName(stored_sessions, allowMissingColumns=True)
            .withColumn("reached", max_previous_end)
            .withColumn(
                "merged_start",
                F.max(new_session_start).over(
                    client_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            )
            .withColumn(
                "new_slots",
                F.count("slot").over(Window.partitionBy("client_id", "merged_start")),
            )
        )
        return spans.filter("new_slots > 0").drop("reached", "new_slots")

    def _products(
        self,
        purchases: DataFrame,
        spans: DataFrame,
        span_count: int,
        since: date | None,
    ) -> DataFrame:
        """Return each changed session's distinct products; `listed` flags those already stored under its key."""
        columns = ["client_id", "merged_start", "product_id"]
        slots = spans.filter("slot IS NOT NULL").select(
            "client_id", "slot", "merged_start"
        )
        purchase_rows = purchases.select("id", "client_id", "slot", "product_id")
        batch_products = (
            Lookup(slots, ["client_id", "slot"], span_count)
            .join(purchase_rows)
            .selectExpr(*columns, "false AS listed")
        )

        session_lookup = Lookup(
            spans.filter("slot IS NULL").select(*_SESSION_KEY, "merged_start"),
            _SESSION_KEY,
            span_count,
        )
        stored_products = self.store.read(
            "session_products", StructType.fromDDL(_PRODUCTS_SCHEMA)
        )
        matched_products = session_lookup.join(
            stored_products.filter(F.to_date("session_start") >= date_literal(since))
        )
        matched_products = matched_products.selectExpr(
            *columns, "session_start = merged_start AS listed"
        )
        return (
            batch_products.union(matched_products)
            .groupBy(*columns)
            .agg(F.max("listed").alias("listed"))
        )


def _min_session_date() -> Column:
    return F.to_date(F.min("session_start"))
