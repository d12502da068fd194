"""Incrementally maintained cohort LTV table, with support for late-arriving purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.analytics.activity import client_months
from tillbook.analytics.cohorts import with_cohort
from tillbook.functions.money import average, money_sum
from tillbook.scratch import checkpoint
from tillbook.sources.keyed import KeyedTable
from tillbook.sources.store import TableStore

_CLIENT_MONTHS_SCHEMA = "client_id bigint, month date, revenue decimal(20,2)"
_LTV_SCHEMA = "cohort date, month date, revenue decimal(20,2), unique_clients_count bigint, avg_revenue decimal(20,2)"


class LtvTable:
    """LTV cells keyed by (cohort, month), backed by a state table of monthly revenue per client.

    A late-arriving purchase can move a client's entire history to an earlier cohort. For each client
    in a batch, the previous contributions are retracted and the updated contributions are added.
    """

    name = "ltv"

    def __init__(self, store: TableStore) -> None:
        self.store = store
        self._months = KeyedTable(
            store, "client_months", _CLIENT_MONTHS_SCHEMA, ["client_id", "month"]
        )
        self._cells = KeyedTable(store, self.name, _LTV_SCHEMA, ["cohort", "month"])

    def read(self) -> DataFrame:
        return self._cells.read()

    def last_restatement(self) -> DataFrame:
        """Return the cells inserted, updated or deleted by the last batch, with old and new values.

        The result is empty after the first batch, since the initial load is not a restatement.
        """
        changes = self.store.read("ltv_changes")
        return changes if self.store.notes["ltv_batches"] > 1 else changes.limit(0)

    def clear(self) -> None:
        with self.store.transaction():
            self.store.retire(self._cells.name)
            self.store.retire(self._months.name)
            self.store.notes["ltv_batches"] = 0

    def add(self, purchases: DataFrame) -> None:
        """Merge a batch of purchases, writing only the client months and LTV cells that change."""
        with self.store.transaction():
            self.store.notes["ltv_batches"] = self.store.notes.get("ltv_batches", 0) + 1
            affected_months = checkpoint(self._months_before_and_after(purchases))
            changes = self.store.replace(
                "ltv_changes", self._cell_changes(affected_months)
            )
            self._months.merge(
                affected_months.filter("revenue IS DISTINCT FROM old_revenue")
            )
            cells = changes.withColumnsRenamed(
                {"new_revenue": "revenue", "new_clients": "unique_clients_count"}
            )
            cells = cells.withColumn(
                "avg_revenue", average("revenue", "unique_clients_count")
            )
            self._cells.merge(cells, delete_where=F.col("change") == "delete")

    def _months_before_and_after(self, purchases: DataFrame) -> DataFrame:
        """Return all months for the batch's clients, with revenue and cohort before and after the batch."""
        stored_months = self._months.read(
            matching=purchases.select("client_id")
        ).withColumn("old_revenue", F.col("revenue"))
        batch_months = client_months(purchases).select("client_id", "month", "revenue")
        months = stored_months.unionByName(
            batch_months, allowMissingColumns=True
        ).groupBy("client_id", "month")
        months = months.agg(
            money_sum("revenue").alias("revenue"),
            money_sum("old_revenue").alias("old_revenue"),
        )
        old_cohort = F.expr("min(IF(old_revenue IS NULL, NULL, month))").over(
            Window.partitionBy("client_id")
        )
        return with_cohort(months).withColumn("old_cohort", old_cohort)

    def _cell_changes(self, affected_months: DataFrame) -> DataFrame:
        deltas = affected_months.selectExpr(
            "month",
            "stack(2, cohort, revenue, 1L, old_cohort, -old_revenue, -1L) AS (cohort, revenue, clients)",
        ).filter("revenue IS NOT NULL")
        stored_cells = self._cells.read().selectExpr(
            "cohort",
            "month",
            "revenue",
            "unique_clients_count AS clients",
            "revenue AS old_revenue",
            "unique_clients_count AS old_clients",
        )
        has_clients = F.sum("clients") > 0
        cells = stored_cells.unionByName(deltas, allowMissingColumns=True).groupBy(
            "cohort", "month"
        )
        cells = cells.agg(
            F.when(F.max("old_clients").isNull(), "insert")
            .when(has_clients, "update")
            .otherwise("delete")
            .alias("change"),
            F.max("old_revenue").alias("old_revenue"),
            F.when(has_clients, money_sum("revenue")).alias("new_revenue"),
            F.max("old_clients").alias("old_clients"),
            F.when(has_clients, F.sum("clients")).alias("new_clients"),
        )
        return cells.filter(
            "old_revenue IS DISTINCT FROM new_revenue OR old_clients IS DISTINCT FROM new_clients"
        )
