"""Per-client RFM metrics, updated incrementally without rescanning historical purchases."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.calendar import purchase_date
from tillbook.sources.keyed import KeyedTable
from tillbook.sources.store import TableStore

_SCHEMA = """client_id bigint, first_order_date date, last_order_date date, frequency bigint, row_count bigint,
             monetary decimal(20,2), order_dates array<date>, first_load date, last_load date"""

# Sentinel that predates any real load but is late enough to avoid Parquet calendar rebasing issues.
_UNKNOWN_LOAD_DATE = date(1600, 1, 1)


class ClientSummary:
    """One summary row per client, including the first and last load dates of their purchases.

    Frequency is a distinct count of dates, so it is not additive. Each row therefore stores the client's
    set of order dates, bounded at one entry per day. A null load timestamp is treated as the earliest.
    """

    name = "client_summary"

    def __init__(self, store: TableStore) -> None:
        self.store = store
        self._table = KeyedTable(store, self.name, _SCHEMA, ["client_id"])

    def read(self) -> DataFrame:
        return self._table.read().drop("order_dates")

    def clear(self) -> None:
        self.store.retire(self.name)

    def add(self, purchases: DataFrame) -> None:
        """Upsert the clients in a batch of purchases. Other clients' rows aren't rewritten."""
        load_date = F.coalesce(F.to_date("created_at"), F.lit(_UNKNOWN_LOAD_DATE))
        batch_metrics = purchases.groupBy("client_id").agg(
            F.collect_set(purchase_date()).alias("new_dates"),
            F.count("*").alias("new_rows"),
            F.sum("total_price").alias("new_money"),
            F.min(load_date).alias("new_first_load"),
            F.max(load_date).alias("new_last_load"),
        )
        with self.store.transaction():
            joined = batch_metrics.join(
                self._table.read(matching=purchases.select("client_id")),
                "client_id",
                "left",
            )
            joined = joined.withColumn(
                "dates",
                F.expr("array_union(new_dates, coalesce(order_dates, array()))"),
            )
            self._table.merge(
                joined.selectExpr(
                    "client_id",
                    "array_min(dates) AS first_order_date",
                    "array_max(dates) AS last_order_date",
                    "size(dates) AS frequency",
                    "coalesce(row_count, 0) + new_rows AS row_count",
                    "coalesce(monetary, 0) + new_money AS monetary",
                    "dates AS order_dates",
                    "least(first_load, new_first_load) AS first_load",
                    "greatest(last_load, new_last_load) AS last_load",
                )
            )
