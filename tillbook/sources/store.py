"""Parquet tables with atomic multi-table commits.

A load writes purchases, quarantine and a list of files; a refresh writes four datasets. Spark commits
each write separately, so a failure in between would leave them inconsistent. Here every write goes to
a new folder, and one small manifest, published last, lists the folders that make up each table:

    <root>/_manifests/0000000002.json
    <root>/<table>/version=2/attempt=<random>/...parquet

Files are immutable. Folders absent from the latest manifest, whether superseded or left by failed
jobs, are invisible to readers. After a grace period a job may delete those it wrote itself; the rest
are listed for the storage administrator to clean up. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from tillbook.sources import catalog
from tillbook.sources.filesystem import Folder

MANIFESTS_DIR = "_manifests"


def get_folder_version(folder: str) -> int:
    """Parse the store version from the path of a table folder."""
    return int(folder.split("/")[-2].removeprefix("version="))


class TableStore:
    """A snapshot of the tables under `root`, taken on open and refreshed by this instance's transactions.

    `notes` holds small JSON metadata values, such as the highest allocated ID, that are committed with the tables.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._manifests = Folder(spark, f"{self.root}/{MANIFESTS_DIR}")
        self._writing = False
        self._own_folders: dict[str, Callable[[], object]] = {}
        self._load()

    def _load(self) -> None:
        manifest_name = self._manifests.last_name("*.json")
        manifest = (
            json.loads(self._manifests.read_text(manifest_name))
            if manifest_name
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._tables: dict[str, Any] = manifest.get("tables", {})

    def _manifest(self, **extra_fields: Any) -> str:
        return json.dumps(
            {
                "version": self.version,
                "notes": self.notes,
                "tables": self._tables,
                **extra_fields,
            }
        )

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Atomically commit the block's writes and `notes` as the next version, or roll back if it raises.

        Reads inside the block see its uncommitted writes. A nested transaction joins the outer one.
        """
        if self._writing:
            yield
            return
        self._load()
        self.version += 1
        self._writing = True
        initial_manifest = self._manifest()
        initial_view_state = self._named_state()
        try:
            yield
            if self._manifest() != initial_manifest:
                self._manifests.publish_text(
                    f"{self.version:010d}.json", self._manifest(time=time.time())
                )
            if self._named_state() != initial_view_state:
                self.attach_names()
        finally:
            self._writing = False
            self._load()

    def has(self, table: str) -> bool:
        return table in self._tables

    def folders(self, table: str) -> list[str]:
        """Return the Parquet folders of `table`, oldest first, or an empty list if it doesn't exist."""
        return [
            f"{self.root}/{table}/{part}"
            for part in self._tables.get(table, {}).get("parts", [])
        ]

    def read(
        self,
        table: str,
        schema: StructType | None = None,
        with_origin: bool = False,
        folders: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read `table`, optionally limited to `folders`. A missing table reads as empty if `schema` is given.

        `with_origin` adds lineage columns: the store `version` that wrote each row, and its `data_file`.
        """
        if schema is None and not self.has(table):
            raise LookupError(f"the store at {self.root} has no table {table}")
        schema = schema or StructType.fromJson(self._tables[table]["schema"])
        read_schema = (
            StructType([*schema])
            .add("version", IntegerType())
            .add("attempt", StringType())
        )
        reader = self.spark.read.schema(read_schema)
        folders = self.folders(table) if folders is None else folders
        if folders:
            df = reader.option("basePath", f"{self.root}/{table}").parquet(*folders)
        else:
            df = reader.parquet().limit(0)
        # The reader moves partition columns to the end and drops their comments; `to` undoes both.
        if not with_origin:
            return df.to(schema.toNullable())
        lineage_df = df.withColumn("data_file", F.col("_metadata.file_path"))
        return lineage_df.to(
            read_schema.toNullable().add("data_file", StringType())
        ).drop("attempt")

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
        folder_suffix: Column | None = None,
    ) -> None:
        """Append `df` to `table` as one folder, or one per distinct `folder_suffix`, passing `options` to the writer."""
        with self.transaction():
            version_dir = f"version={self.version}"
            attempt_id = uuid.uuid4().hex
            parent = Folder(self.spark, f"{self.root}/{table}/{version_dir}")
            if folder_suffix is None:
                attempt_dirs = [f"attempt={attempt_id}"]
                writer, path = (
                    df.write.partitionBy(*partition_by),
                    f"{parent.path}/{attempt_dirs[0]}",
                )
            else:
                labelled_df = df.withColumn(
                    "attempt", F.concat(F.lit(attempt_id), folder_suffix)
                )
                attempt_dirs = sorted(
                    f"attempt={label}"
                    for (label,) in labelled_df.select("attempt").distinct().collect()
                )
                writer, path = (
                    labelled_df.write.partitionBy("attempt", *partition_by),
                    parent.path,
                )
            self._own_folders |= {
                f"{parent.path}/{name}": parent.claim(name) for name in attempt_dirs
            }
            writer.options(**(options or {})).mode("append").parquet(path)
            entry = self._tables.setdefault(table, {"parts": []})
            entry["schema"] = df.schema.jsonValue()
            entry["parts"] += [f"{version_dir}/{name}" for name in attempt_dirs]

    def replace(
        self, table: str, df: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Atomically overwrite `table` with `df` and return the stored rows."""
        with self.transaction():
            self.retire(table)
            self.append(table, df, options=options)
        return self.read(table)

    def retire(self, table: str, keep: Sequence[str] = ()) -> None:
        """Remove the folders of `table` from the manifest, except those in `keep`. No files are deleted."""
        with self.transaction():
            if self.has(table):
                part_folders = zip(
                    self._tables[table]["parts"], self.folders(table), strict=True
                )
                self._tables[table]["parts"] = [
                    part for part, folder in part_folders if folder in keep
                ]

    def expired_folders(self, grace_period: timedelta) -> list[str]:
        """List folders unreferenced for at least `grace_period`. Readers started within that period don't need them."""
        for version in range(self.version, 0, -1):
            manifest = json.loads(self._manifests.read_text(f"{version:010d}.json"))
            if manifest.get("time", 0) <= time.time() - grace_period.total_seconds():
                referenced = {
                    f"{table}/{part}"
                    for table, entry in manifest["tables"].items()
                    for part in entry["parts"]
                }
                unreferenced = (
                    set(Folder(self.spark, self.root).names("*/version=*/attempt=*"))
                    - referenced
                )
                return sorted(
                    f"{self.root}/{name}"
                    for name in unreferenced
                    if get_folder_version(name) <= version
                )
        return []

    def free_own_folders(self, grace_period: timedelta) -> None:
        """Delete the `expired_folders` that were written by this instance."""
        for folder in self._own_folders.keys() & self.expired_folders(grace_period):
            self._own_folders.pop(folder)()

    def describe(self, table: str, comment: str) -> None:
        """Set the table comment. Column comments are stored in the schema."""
        with self.transaction():
            self._tables[table]["comment"] = comment

    def comment(self, table: str) -> str | None:
        return self._tables.get(table, {}).get("comment")

    def name_tables(self, database: str, tables: Sequence[str]) -> None:
        """Register `tables` as catalog views in `database`. The views are refreshed after each later change."""
        with self.transaction():
            self.notes["names"] = self.notes.get("names", {}) | dict.fromkeys(
                tables, database
            )

    def attach_names(self) -> None:
        """Refresh the registered views. Also restores them in a session without a persistent catalog."""
        for table, database in self.notes.get("names", {}).items():
            view_schema, predicates = self._shown(table)
            catalog.create_view(
                self.spark,
                database,
                table,
                view_schema,
                self.comment(table),
                predicates,
            )

    def _shown(self, table: str) -> tuple[StructType, dict[str, str]]:
        """Return the schema of the table's catalog view and the SQL filter predicate for each folder."""
        return StructType.fromJson(self._tables[table]["schema"]), dict.fromkeys(
            self.folders(table), "true"
        )

    def _named_state(self) -> list[object]:
        return [
            (table, database, self.folders(table))
            for table, database in self.notes.get("names", {}).items()
        ]
