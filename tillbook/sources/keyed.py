"""A stored table with one current row per key, supporting upserts and deletes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from tillbook.sources.store import TableStore

# After this many merges the table is compacted and sorted by key, which limits the versions stored per key.
MERGES_PER_REWRITE = 16


class KeyedTable:
    """A merge-on-read table: merges append only changed rows, and reads return the latest version of each key."""

    def __init__(
        self, store: TableStore, name: str, schema: str, key_columns: Sequence[str]
    ) -> None:
        self.store = store
        self.name = name
        self.schema = StructType.fromDDL(schema)
        self.keys = list(key_columns)

    def read(
        self, matching: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Return the current rows, optionally restricted to the keys in the `matching` DataFrame.

        `where` is pushed down to the scan to allow file skipping. If it matches one version of
        a key, it must therefore also match all later versions.
        """
        storage_schema = StructType([*self.schema]).add("deleted", BooleanType())
        df = self.store.read(self.name, storage_schema, with_origin=True)
        if where is not None:
            df = df.filter(where)
        if matching is not None:
            df = df.join(matching.distinct(), matching.columns, "left_semi")
        if len(self.store.folders(self.name)) > 1:
            version_rank = F.row_number().over(
                Window.partitionBy(*self.keys).orderBy(F.desc("version"))
            )
            df = df.withColumn("age", version_rank).filter("age = 1")
        return df.filter("NOT deleted").select(*self.schema.names)

    def merge(self, changes_df: DataFrame, delete_where: Column | None = None) -> None:
        """Upsert `changes_df`, which must have one row per key. Call at most once per transaction.

        Keys whose rows match `delete_where` are deleted instead.
        """
        is_deleted = F.lit(False) if delete_where is None else delete_where
        cast_exprs = [
            F.expr(
                f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            )
            for field in self.schema
        ]
        with self.store.transaction():
            self.store.append(
                self.name, changes_df.select(*cast_exprs, is_deleted.alias("deleted"))
            )
            if len(self.store.folders(self.name)) > MERGES_PER_REWRITE:
                self.store.replace(
                    self.name,
                    self.read().orderBy(*self.keys).withColumn("deleted", F.lit(False)),
                )

    def add_up(self, increments_df: DataFrame) -> None:
        """Add `increments_df` (any number of rows per key) to the stored totals. All non-key columns must be sums."""
        sum_exprs = [
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.keys
        ]
        combined_df = increments_df.withColumn("changed", F.lit(True)).unionByName(
            self.read(), allowMissingColumns=True
        )
        self.merge(
            combined_df.groupBy(*self.keys)
            .agg(*sum_exprs, F.max("changed").alias("changed"))
            .filter("changed")
        )
