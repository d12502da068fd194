"""Casting and validation of raw records. Both are row-level operations and need no shuffle."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook import schema
from tillbook.functions.calendar import add_seconds
from tillbook.functions.casts import (
    strict_date,
    strict_decimal,
    strict_int,
    trim_char_padding,
)
from tillbook.functions.checks import evaluate_once, failed_checks, passes_checks


def validate(
    records: DataFrame,
    checks: Mapping[str, str] = schema.RECORD_CHECKS,
    defaults: Mapping[str, str] | None = None,
) -> DataFrame:
    """Cast each record's nine string fields and validate the result against `checks`.

    The original fields move into the `raw` struct and are replaced by eight typed columns (null
    where a cast fails) and an `accepted` flag. Other columns pass through. `defaults` maps field
    names to the strings to substitute for nulls.
    """
    schema.require_columns(records, schema.RECORD_FIELDS, "the raw records")
    raw_fields = {name: F.col(name) for name in schema.RECORD_FIELDS}
    raw_fields.update(
        {
            name: F.coalesce(name, F.lit(value))
            for name, value in (defaults or {}).items()
        }
    )
    seconds = strict_decimal(raw_fields[schema.SECONDS_FIELD], 15, 6)
    typed_columns = evaluate_once(
        client_id=strict_int(raw_fields["client_id"]).cast("long"),
        gender=trim_char_padding(raw_fields["gender"]),
        product_id=strict_int(raw_fields["product_id"]).cast("long"),
        quantity=strict_int(raw_fields["quantity"]),
        price_per_item=strict_decimal(raw_fields["price_per_item"], 10, 2),
        discount_per_item=strict_decimal(raw_fields["discount_per_item"], 10, 2),
        total_price=strict_decimal(raw_fields["total_price"], 10, 2),
        purchase_datetime=add_seconds(
            strict_date(raw_fields["purchase_datetime"]), seconds
        ),
    )
    passthrough_columns = [
        name for name in records.columns if name not in schema.RECORD_FIELDS
    ]
    validated = records.select(
        *passthrough_columns,
        F.struct(*schema.RECORD_FIELDS).alias("raw"),
        typed_columns,
    )
    return validated.withColumn("accepted", passes_checks(checks))


def accepted_records(validated: DataFrame) -> DataFrame:
    """Return the records that passed validation, with their typed values."""
    return validated.filter("accepted").drop("raw", "accepted")


def rejected_records(validated: DataFrame) -> DataFrame:
    """Return the records that failed validation, with their raw values and all `reject_reasons`."""
    rejected = validated.filter("NOT accepted").withColumn(
        "reject_reasons", failed_checks(schema.RECORD_CHECKS)
    )
    return restore_raw_fields(rejected)


def restore_raw_fields(validated: DataFrame) -> DataFrame:
    """Undo `validate` by replacing the typed columns with the original string fields."""
    passthrough_columns = [
        name
        for name in validated.columns
        if name not in (*schema.PURCHASE_VALUE_COLUMNS, "raw", "accepted")
    ]
    return validated.select(*passthrough_columns, "raw.*")


def valid_purchases(records: DataFrame) -> DataFrame:
    """Validate `records` and return the accepted ones with their typed values."""
    return accepted_records(validate(records))


def select_fetch_per_day(records: DataFrame, earliest: bool = False) -> DataFrame:
    """Return the latest `fetched_at` for each `request_date`, or the first if `earliest` is set."""
    agg_func = F.min if earliest else F.max
    return records.groupBy("request_date").agg(
        agg_func("fetched_at").alias("fetched_at")
    )


def filter_by_fetches(records: DataFrame, daily_fetches: DataFrame) -> DataFrame:
    """Filter records or files to `daily_fetches`, which is broadcast since it has only one row per day."""
    return records.join(
        F.broadcast(daily_fetches), ["request_date", "fetched_at"], "left_semi"
    )


def latest_fetch(records: DataFrame) -> DataFrame:
    """Filter records or files to the latest fetch for each request date."""
    return filter_by_fetches(records, select_fetch_per_day(records))
