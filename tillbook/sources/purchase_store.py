"""Storage for validated purchases, quarantined records and load history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook import schema
from tillbook.functions.calendar import month_number, purchase_date, purchase_month
from tillbook.functions.checks import passes_checks
from tillbook.scratch import checkpoint_with_metrics
from tillbook.sources.store import TableStore, get_folder_version

# The sort order speeds up date and client lookups. Product lookups use a Bloom filter.
_WRITE_OPTIONS = {
    "parquet.bloom.filter.enabled#product_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}

_RELOADED_DAYS_SCHEMA = StructType(
    [
        schema.RAW_PURCHASES_SCHEMA["request_date"],
        schema.RAW_PURCHASES_SCHEMA["fetched_at"],
    ]
)


def _conform_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Conform `df` to the columns, types and comments of `target_schema`, filling missing columns with null."""
    return df.to(target_schema.toNullable())


def checkpoint_with_month_filter(batch_df: DataFrame) -> tuple[DataFrame, Column]:
    """Checkpoint a batch of purchases and return it with a partition filter for the months it covers."""
    batch_df, metrics = checkpoint_with_metrics(
        batch_df, months=F.collect_set(month_number(purchase_date()))
    )
    return batch_df, month_number("purchase_month").isin(metrics["months"])


class PurchaseStore(TableStore):
    """A table store for purchases. All loaders write through it, so row checks are always enforced."""

    @property
    def last_id(self) -> int:
        """The highest allocated ID. It is committed with the rows, so reading it requires no table scan."""
        return self.notes.get("last_id", 0)

    @last_id.setter
    def last_id(self, value: int) -> None:
        self.notes["last_id"] = value

    def purchases(
        self, folders: Sequence[str] | None = None, with_file: bool = False
    ) -> DataFrame:
        """Read the stored purchases, optionally limited to `folders`. `with_file` adds the `data_file` column."""
        df = self._current("purchases", schema.STORED_PURCHASES_SCHEMA, folders)
        return df if with_file else df.drop("data_file")

    def quarantine(self) -> DataFrame:
        """Read the raw rejected records with their rejection reasons."""
        return self._current("quarantine", schema.QUARANTINE_SCHEMA).drop("data_file")

    def loaded_files(self) -> DataFrame:
        """Return one row per ingested file. Unreadable files are retained here with their full body."""
        return self.read("loaded_files", schema.LOADED_FILES_SCHEMA)

    def latest_fetches(self) -> DataFrame:
        """Return the latest loaded `fetched_at` for each `request_date`."""
        fetches_df = (
            self.loaded_files()
            .select(*_RELOADED_DAYS_SCHEMA.names)
            .union(self.read("reloaded_days", _RELOADED_DAYS_SCHEMA))
        )
        return fetches_df.groupBy("request_date").agg(
            F.max("fetched_at").alias("fetched_at")
        )

    def add_purchases(
        self, rows: DataFrame, tasks: int | None = None, by_load: bool = False
    ) -> None:
        """Append rows that already have IDs. If any row fails a check, the write aborts and nothing is committed.

        The table is partitioned by month, and its files are clustered by date and client. The ID is the
        last range partitioning key, which spreads a skewed date or client across tasks. Spark chooses
        the number of `tasks` by default. `by_load` writes each load date to a separate folder.
        """
        derived_columns = {
            "purchase_date": purchase_date(),
            "purchase_month": purchase_month(),
        }
        if "created_at" not in rows.columns:
            derived_columns["created_at"] = F.localtimestamp()
        # Range partitioning samples the input in an extra pass, so run the checks after the shuffle.
        partitioned_df = rows.repartitionByRange(
            *([tasks] if tasks else []), purchase_date(), "client_id", "id"
        )
        partitioned_df = partitioned_df.withColumns(derived_columns)
        check_error = F.raise_error(
            F.concat_ws(" ", F.lit("a check of the purchases table fails for id"), "id")
        )
        validated_df = partitioned_df.withColumn(
            "id",
            F.when(passes_checks(schema.ROW_CHECKS), F.col("id")).otherwise(
                check_error
            ),
        )
        clustered_df = _conform_to_schema(
            validated_df, schema.STORED_PURCHASES_SCHEMA
        ).sortWithinPartitions(
            "purchase_month", "purchase_date", "client_id", "product_id"
        )
        load_suffix = (
            F.expr("concat('-', coalesce(STRING(to_date(created_at)), 'undated'))")
            if by_load
            else None
        )
        with self.transaction():
            self.append(
                "purchases",
                clustered_df,
                ["purchase_month"],
                _WRITE_OPTIONS,
                load_suffix,
            )
            self.describe("purchases", schema.STORED_PURCHASES_COMMENT)

    def add_new_purchases(self, rows: DataFrame) -> None:
        """Assign unique IDs above `last_id` to `rows` and append them.

        IDs are interleaved across partitions, so tasks don't need to know the other partitions' sizes.
        Row numbers are checkpointed because a retried task could otherwise assign different ones.
        """
        numbered_df = rows.withColumns(
            {
                "_task": F.spark_partition_id(),
                "_row": F.monotonically_increasing_id().bitwiseAND(2**33 - 1),
            }
        )
        numbered_df, max_indexes = checkpoint_with_metrics(
            numbered_df, task=F.max("_task"), row=F.max("_row")
        )
        if max_indexes["task"] is None:
            return
        num_partitions = max_indexes["task"] + 1
        with self.transaction():
            self.add_purchases(
                numbered_df.withColumn(
                    "id",
                    F.col("_row") * num_partitions + F.col("_task") + self.last_id + 1,
                )
            )
            self.last_id += (max_indexes["row"] + 1) * num_partitions

    def add_to_quarantine(self, records: DataFrame) -> None:
        self.append(
            "quarantine",
            _conform_to_schema(records, schema.QUARANTINE_SCHEMA).hint("rebalance"),
        )

    def replace_quarantine(self, records: DataFrame) -> None:
        self.replace(
            "quarantine",
            _conform_to_schema(records, schema.QUARANTINE_SCHEMA).hint("rebalance"),
        )

    def add_loaded_files(self, files_df: DataFrame) -> None:
        self.append(
            "loaded_files", _conform_to_schema(files_df, schema.LOADED_FILES_SCHEMA)
        )

    def supersede_days(self, fetches_df: DataFrame) -> None:
        """Logically delete the rows that earlier versions wrote for the request dates in `fetches_df`."""
        self.append(
            "reloaded_days", _conform_to_schema(fetches_df, _RELOADED_DAYS_SCHEMA)
        )

    def _current(
        self, table: str, table_schema: StructType, folders: Sequence[str] | None = None
    ) -> DataFrame:
        """Read `table`, excluding rows superseded by a later reload of their request date."""
        df = self.read(table, table_schema, with_origin=True, folders=folders)
        if self.has("reloaded_days"):
            is_superseded = F.expr("request_date = day AND version < reloaded_in")
            df = df.join(F.broadcast(self._reloads()), is_superseded, "left_anti")
        return df.drop("version")

    def _reloads(self) -> DataFrame:
        """Return one row per reloaded `day`, with the version of its latest reload as `reloaded_in`."""
        reloads_by_day = self.read("reloaded_days", with_origin=True).groupBy(
            F.col("request_date").alias("day")
        )
        return reloads_by_day.agg(F.max("version").alias("reloaded_in"))

    def _shown(self, table: str) -> tuple[StructType, dict[str, str]]:
        if table != "purchases":
            return super()._shown(table)
        reloads = self._reloads().collect() if self.has("reloaded_days") else []
        predicates = {}
        for folder in self.folders(table):
            superseded_dates = ", ".join(
                f"DATE '{day}'"
                for day, reloaded_in in reloads
                if get_folder_version(folder) < reloaded_in
            )
            predicates[folder] = (
                f"(request_date IN ({superseded_dates})) IS NOT TRUE"
                if superseded_dates
                else "true"
            )
        return schema.PURCHASES_SCHEMA, predicates

    def _named_state(self) -> list[object]:
        return [*super()._named_state(), self.folders("reloaded_days")]
