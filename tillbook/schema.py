"""Table schemas and the validation checks that every stored purchase must pass."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str
) -> DataFrame:
    """Return `df` if it has all `columns`; otherwise raise a `SchemaError` listing the missing ones."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaError(
            f"schema error: {table_name} lacks the columns {', '.join(missing)}"
        )
    return df


def _build_field(
    name: str, data_type: DataType, comment: str, required: bool = False
) -> StructField:
    return StructField(
        name, data_type, nullable=not required, metadata={"comment": comment}
    )


_AMOUNT_TYPE = DecimalType(10, 2)

# Natural key of a purchase: rows that match on all eight columns represent the same purchase.
PURCHASE_VALUE_COLUMNS = (
    "client_id",
    "gender",
    "product_id",
    "quantity",
    "price_per_item",
    "discount_per_item",
    "total_price",
    "purchase_datetime",
)

# The source sends the date in purchase_datetime and the time of day in a separate field.
SECONDS_FIELD = "purchase_time_as_seconds_from_midnight"
RECORD_FIELDS = (*PURCHASE_VALUE_COLUMNS, SECONDS_FIELD)
RECORD_SCHEMA = StructType(
    [
        _build_field(name, StringType(), "Text as the source sent it")
        for name in RECORD_FIELDS
    ]
)

_REQUEST_DATE_FIELD = _build_field(
    "request_date", DateType(), "Day that the source was asked for"
)
_FETCHED_AT_FIELD = _build_field("fetched_at", TimestampNTZType(), "Start of the fetch")
_FILE_ID_FIELD = _build_field(
    "file_id", LongType(), "Number that names the landed file"
)
_POSITION_FIELD = _build_field(
    "position", IntegerType(), "Place of the record in its file, from 1"
)

PURCHASES_SCHEMA = StructType(
    [
        _build_field("id", LongType(), "Unique row number; has gaps", required=True),
        _build_field("client_id", LongType(), "Buyer", required=True),
        _build_field("gender", StringType(), "Buyer's gender as sent, usually M or F"),
        _build_field("product_id", LongType(), "Product bought", required=True),
        _build_field("quantity", IntegerType(), "Items bought", required=True),
        _build_field(
            "price_per_item",
            _AMOUNT_TYPE,
            "Price of one item before discount",
            required=True,
        ),
        _build_field("discount_per_item", _AMOUNT_TYPE, "Discount on one item"),
        _build_field(
            "total_price",
            _AMOUNT_TYPE,
            "Amount paid; its sum is revenue",
            required=True,
        ),
        _build_field(
            "purchase_datetime",
            TimestampNTZType(),
            "Local time of the purchase",
            required=True,
        ),
        _build_field(
            "created_at", TimestampNTZType(), "Local time at which the row was loaded"
        ),
    ]
)

STORED_PURCHASES_COMMENT = "Checked marketplace purchases, one row per product bought"
STORED_PURCHASES_SCHEMA = StructType(
    [
        *PURCHASES_SCHEMA,
        _build_field(
            "purchase_date", DateType(), "Date of purchase_datetime", required=True
        ),
        _REQUEST_DATE_FIELD,
        _FETCHED_AT_FIELD,
        _FILE_ID_FIELD,
        _POSITION_FIELD,
        _build_field(
            "repair",
            StringType(),
            "What was missing in a row recovered from quarantine",
        ),
        _build_field(
            "purchase_month",
            DateType(),
            "First day of the purchase's month",
            required=True,
        ),
    ]
)

DAY_FILES_SCHEMA = StructType(
    [
        _FILE_ID_FIELD,
        _REQUEST_DATE_FIELD,
        _FETCHED_AT_FIELD,
        _build_field("body", StringType(), "The answer, a JSON array"),
    ]
)

RAW_PURCHASES_SCHEMA = StructType(
    [_REQUEST_DATE_FIELD, _FETCHED_AT_FIELD, *RECORD_SCHEMA]
)

QUARANTINE_SCHEMA = StructType(
    [
        *RAW_PURCHASES_SCHEMA,
        _build_field(
            "reject_reasons",
            ArrayType(StringType()),
            "Every check that the record fails",
        ),
        _FILE_ID_FIELD,
        _POSITION_FIELD,
    ]
)

LOADED_FILES_SCHEMA = StructType(
    [
        _FILE_ID_FIELD,
        _REQUEST_DATE_FIELD,
        _FETCHED_AT_FIELD,
        _build_field("status", StringType(), "ok, empty, schema_error or unreadable"),
        _build_field(
            "missing_fields",
            ArrayType(StringType()),
            "Fields that no record of the file has",
        ),
        _build_field("read_count", LongType(), "Records in the file"),
        _build_field("stored_count", LongType(), "Records that became purchases"),
        _build_field("revenue", DecimalType(20, 2), "Revenue of the stored records"),
        _build_field(
            "unreadable_reason",
            StringType(),
            "no_body, not_an_array, cut_off or malformed",
        ),
        _build_field(
            "unreadable_body",
            StringType(),
            "The body, kept only if it could not be read",
        ),
    ]
)

REPORT_SELECTIONS_SCHEMA = StructType(
    [
        _build_field(
            "selection_id", LongType(), "Unique number of the selection", required=True
        ),
        _build_field("start_date", StringType(), "First day, as typed"),
        _build_field("end_date", StringType(), "Last day, as typed"),
        _build_field(
            "scale_xyz", StringType(), "Calendar scale of the XYZ analysis, as typed"
        ),
    ]
)

UNCHECKED_PURCHASES_SCHEMA = StructType(
    [
        _build_field(
            "row_no", LongType(), "Unique number of the stored row", required=True
        ),
        *PURCHASES_SCHEMA.toNullable(),
    ]
)

INPUT_TABLE_SCHEMAS = {
    "purchases": PURCHASES_SCHEMA,
    "unchecked_purchases": UNCHECKED_PURCHASES_SCHEMA,
    "day_files": DAY_FILES_SCHEMA,
    "raw_purchases": RAW_PURCHASES_SCHEMA,
    "report_selections": REPORT_SELECTIONS_SCHEMA,
}

# Maps each check name to the predicate that identifies a violation. As with a SQL CHECK
# constraint, a predicate that evaluates to null is not a violation.
PURCHASE_CHECKS = {
    "null_client_id": "client_id IS NULL",
    "null_product_id": "product_id IS NULL",
    "null_quantity": "quantity IS NULL",
    "null_price_per_item": "price_per_item IS NULL",
    "null_total_price": "total_price IS NULL",
    "null_purchase_datetime": "purchase_datetime IS NULL",
    "gender_length": "length(gender) > 1",
    "quantity_not_positive": "quantity <= 0",
    "negative_price_per_item": "price_per_item < 0",
    "negative_discount_per_item": "discount_per_item < 0",
    "negative_total_price": "total_price < 0",
    "discount_above_price": "discount_per_item > price_per_item",
    "total_mismatch": "total_price != (price_per_item - discount_per_item) * quantity",
}

# Stored rows also require an ID.
ROW_CHECKS = {**PURCHASE_CHECKS, "null_id": "id IS NULL"}

# Replay fills in missing discounts, so a remaining null means the value could not be parsed.
REPLAY_CHECKS = {
    **PURCHASE_CHECKS,
    "null_discount_per_item": "discount_per_item IS NULL",
}

# Ingestion checks are stricter than the table constraints: source records also require gender and discount.
RECORD_CHECKS = {
    **REPLAY_CHECKS,
    "gender_length": "gender IS NULL OR length(gender) > 1",
}
