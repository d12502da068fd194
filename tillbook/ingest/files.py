"""Parse and audit landed day files, and assign sequential IDs to their records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.answers import parse_field_names, parse_text_records
from tillbook.functions.checks import evaluate_once
from tillbook.functions.money import money_or_zero
from tillbook.ingest.records import accepted_records, validate
from tillbook.operators.running import running_totals
from tillbook.operators.skew import Lookup
from tillbook.schema import RECORD_FIELDS
from tillbook.scratch import checkpoint
from tillbook.sources.store import TableStore

FILE_KEY = ("request_date", "file_id")
_FILE_COLUMNS = (*FILE_KEY, "fetched_at")

_UNREADABLE_REASON = r"""CASE WHEN status != 'unreadable' THEN NULL
                              WHEN (unreadable_body RLIKE r'\S') IS NOT TRUE THEN 'no_body'
                              WHEN unreadable_body NOT RLIKE r'\A\s*+\[' THEN 'not_an_array'
                              WHEN unreadable_body NOT RLIKE r'\]\s*+\z' THEN 'cut_off'
                              ELSE 'malformed' END AS unreadable_reason"""


def _file_status(record_count: Column, missing_fields: Column) -> Column:
    return (
        F.when(record_count.isNull(), "unreadable")
        .when(record_count == 0, "empty")
        .when(F.size(missing_fields) > 0, "schema_error")
        .otherwise("ok")
    )


def _sorted_difference(
    names: Column, excluded_names: Column, condition: Column
) -> Column:
    return F.when(
        condition, F.sort_array(F.array_except(names, excluded_names))
    ).otherwise(F.array())


def parse_records(day_files: DataFrame) -> DataFrame:
    """Return one row per record, with its file metadata, 1-based `position` and nine string fields.

    Unreadable and empty files produce no rows.
    """
    exploded = F.posexplode(parse_text_records(F.col("body"), RECORD_FIELDS)).alias(
        "index", "record"
    )
    return day_files.select(*_FILE_COLUMNS, exploded).selectExpr(
        *_FILE_COLUMNS, "index + 1 AS position", "record.*"
    )


def parse_records_with_status(day_files: DataFrame) -> DataFrame:
    """Parse files like `parse_records`, adding each file's `status`, `missing_fields` and `unreadable_body`.

    A file without records produces one row with a null `position`, so every file appears in the result.
    """
    body, records = F.col("body"), F.col("records")
    files = day_files.select(
        *_FILE_COLUMNS,
        "body",
        evaluate_once(records=parse_text_records(body, RECORD_FIELDS)),
    )
    # A field missing from every record is null in the first, so only such files are reparsed for field names.
    any_null = " OR ".join(f"records[0].{name} IS NULL" for name in RECORD_FIELDS)
    needs_schema_check = F.expr(f"IF(array_size(records) > 0, {any_null}, false)")
    missing_fields = _sorted_difference(
        F.lit(list(RECORD_FIELDS)),
        F.flatten(parse_field_names(body)),
        needs_schema_check,
    )
    files = files.withColumn("missing_fields", missing_fields).select(
        *_FILE_COLUMNS,
        _file_status(F.array_size(records), F.col("missing_fields")).alias("status"),
        "missing_fields",
        F.when(records.isNull(), body).alias("unreadable_body"),
        "records",
    )
    exploded = files.select("*", F.posexplode_outer(records).alias("index", "record"))
    return exploded.selectExpr(
        "* EXCEPT (records, index, record)", "index + 1 AS position", "record.*"
    )


def stage_records(day_files: DataFrame, store: TableStore) -> DataFrame:
    """Parse the files once into the `staged_records` table and return their records.

    Unreadable files are quarantined, with their bodies, in the `unreadable_files` table.
    """
    with store.transaction():
        staged = store.replace("staged_records", parse_records_with_status(day_files))
        unreadable = staged.filter("status = 'unreadable'")
        store.replace(
            "unreadable_files",
            unreadable.selectExpr(
                *_FILE_COLUMNS, _UNREADABLE_REASON, "unreadable_body"
            ),
        )
    return staged.filter("position IS NOT NULL").select(
        *_FILE_COLUMNS, "position", *RECORD_FIELDS
    )


def audit_files(day_files: DataFrame) -> DataFrame:
    """Return each file's status, record count, and missing and extra fields."""
    files = day_files.select(
        "file_id", "request_date", evaluate_once(names=parse_field_names(F.col("body")))
    )
    files = files.selectExpr(
        "*", "array_size(names) AS size", "array_distinct(flatten(names)) AS seen"
    )
    record_count = F.col("size")
    actual_fields = F.col("seen")
    expected_fields = F.lit(list(RECORD_FIELDS))
    missing_fields = _sorted_difference(
        expected_fields, actual_fields, record_count > 0
    )
    return files.select(
        "file_id",
        "request_date",
        _file_status(record_count, missing_fields).alias("status"),
        F.expr("coalesce(size, 0L)").alias("record_count"),
        missing_fields.alias("missing_fields"),
        _sorted_difference(actual_fields, expected_fields, record_count > 0).alias(
            "extra_fields"
        ),
    )


def checked_records(day_files: DataFrame) -> DataFrame:
    """Validate the output of `parse_records_with_status`. Only rejected records keep `raw`, for quarantine."""
    return validate(parse_records_with_status(day_files)).withColumn(
        "raw", F.expr("IF(accepted, NULL, raw)")
    )


def file_totals(validated: DataFrame) -> DataFrame:
    """Aggregate `checked_records` output per file: status, read and stored counts, and accepted revenue."""
    return validated.groupBy(*_FILE_COLUMNS, "status", "missing_fields").agg(
        F.count("position").alias("read_count"),
        F.count_if("accepted").alias("stored_count"),
        money_or_zero(F.expr("sum(total_price) FILTER (WHERE accepted)")).alias(
            "revenue"
        ),
    )


def with_unreadable_bodies(totals: DataFrame, validated: DataFrame) -> DataFrame:
    """Add each unreadable file's reason and body from `validated` to `file_totals` output, without a shuffle."""
    zero_totals = "0L AS read_count", "0L AS stored_count", "0.00 AS revenue"
    unreadable = validated.filter("status = 'unreadable'").selectExpr(
        *_FILE_COLUMNS,
        "status",
        "missing_fields",
        *zero_totals,
        _UNREADABLE_REASON,
        "unreadable_body",
    )
    return totals.filter("status != 'unreadable'").unionByName(
        unreadable, allowMissingColumns=True
    )


class SequentialIds:
    """Assign sequential IDs after `last_id` to the records of `files`, which must have a `read_count` column.

    IDs are ordered by request date, file and position. As with a database sequence, a rejected
    record still consumes an ID. Only the files are sorted; a record's ID is its file's
    offset plus its position.
    """

    def __init__(self, files: DataFrame, last_id: int) -> None:
        self.files, totals = running_totals(
            files, FILE_KEY, {"read_so_far": F.col("read_count")}
        )
        self.file_count: int = totals["rows"]
        self.last_id: int = last_id + totals["read_so_far"]
        offsets = self.files.selectExpr(
            *FILE_KEY, f"{last_id}L + read_so_far - read_count AS offset"
        )
        self._offsets = Lookup(offsets, FILE_KEY, self.file_count)

    def assign(self, records: DataFrame) -> DataFrame:
        """Add an `id` column to records from `self.files`."""
        return (
            self._offsets.join(records)
            .withColumn("id", F.expr("offset + position"))
            .drop("offset")
        )


def purchase_ids(day_files: DataFrame, last_id: int) -> DataFrame:
    """Return the `id` a load assigns to each accepted record, with its source file and position."""
    validated = checkpoint(
        validate(parse_records(day_files)).select(*FILE_KEY, "position", "accepted")
    )
    id_sequence = SequentialIds(
        validated.groupBy(*FILE_KEY).agg(F.count("*").alias("read_count")), last_id
    )
    return id_sequence.assign(accepted_records(validated)).select(
        "id", *FILE_KEY, "position"
    )
