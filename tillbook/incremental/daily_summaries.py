"""Daily client and product sketches, updated incrementally without reprocessing historical purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.analytics.sketches import daily_summaries, merge_summaries
from tillbook.sources.store import TableStore


class DailySummaries:
    """A table with one bounded-size row per day, small enough to overwrite on every batch."""

    name = "daily_summaries"

    def __init__(self, store: TableStore) -> None:
        self.store = store

    def read(self) -> DataFrame:
        return self.store.read(self.name)

    def add(self, purchases: DataFrame) -> None:
        updates = daily_summaries(purchases)
        self.store.replace(
            self.name,
            merge_summaries(updates.union(self.store.read(self.name, updates.schema))),
        )

    def clear(self) -> None:
        self.store.retire(self.name)
