"""Test record-level type casting and validation."""

from __future__ import annotations

import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.rows import frame, make_record
from tillbook.functions.casts import strict_decimal, strict_int
from tillbook.ingest import records
from tillbook.schema import SchemaError

# These edge-case and malformed values are synthetic test data.
ACCEPTED_CASES = [
    ({"client_id": " +007\t"}, "client_id", 7),
    ({"client_id": "-2147483648"}, "client_id", -(2**31)),
    ({"product_id": "0" * 60 + "5"}, "product_id", 5),
    ({"gender": ""}, "gender", ""),
    ({"gender": "   "}, "gender", " "),
    ({"gender": "m  "}, "gender", "m"),
    ({"gender": "'"}, "gender", "'"),
    ({"gender": "😀 "}, "gender", "😀"),
    (
        {"price_per_item": "12.345", "total_price": "12.35"},
        "price_per_item",
        Decimal("12.35"),
    ),
    ({"price_per_item": "10.004" + "9" * 60}, "price_per_item", Decimal(10)),
    ({"price_per_item": ".1E2"}, "price_per_item", Decimal(10)),
    ({"discount_per_item": "-0.004"}, "discount_per_item", Decimal(0)),
    ({"discount_per_item": "1e-999999999"}, "discount_per_item", Decimal(0)),
    ({"discount_per_item": "10", "total_price": "0"}, "total_price", Decimal(0)),
    ({"seconds": "90000"}, "purchase_datetime", datetime(2024, 4, 2, 1)),
    (
        {"seconds": "-0.0000005"},
        "purchase_datetime",
        datetime(2024, 3, 31, 23, 59, 59, 999999),
    ),
    (
        {"day": "2024-03-31", "seconds": "9000"},
        "purchase_datetime",
        datetime(2024, 3, 31, 2, 30),
    ),
]

REJECTED_CASES = [
    ({"client_id": "2147483648"}, ["null_client_id"]),
    ({"client_id": "１２"}, ["null_client_id"]),
    ({"product_id": ""}, ["null_product_id"]),
    ({"product_id": "\u00a05"}, ["null_product_id"]),
    ({"quantity": "1.0"}, ["null_quantity"]),
    ({"quantity": "0", "total_price": "0"}, ["quantity_not_positive"]),
    (
        {"quantity": "-1", "total_price": "-10"},
        ["negative_total_price", "quantity_not_positive"],
    ),
    ({"gender": None}, ["gender_length"]),
    ({"gender": " M"}, ["gender_length"]),
    ({"gender": "M\t"}, ["gender_length"]),
    ({"price_per_item": "99999999.995"}, ["null_price_per_item"]),
    ({"price_per_item": "1e999999999"}, ["null_price_per_item"]),
    (
        {"price_per_item": "-1"},
        ["discount_above_price", "negative_price_per_item", "total_mismatch"],
    ),
    ({"price_per_item": "99999999.99", "quantity": "2147483647"}, ["total_mismatch"]),
    ({"discount_per_item": None}, ["null_discount_per_item"]),
    ({"discount_per_item": "nan"}, ["null_discount_per_item"]),
    (
        {"discount_per_item": "-0.005", "total_price": "10.01"},
        ["negative_discount_per_item"],
    ),
    ({"total_price": "10,00"}, ["null_total_price"]),
    ({"total_price": "10.005"}, ["total_mismatch"]),
    ({"purchase_datetime": "2023-02-29"}, ["null_purchase_datetime"]),
    ({"purchase_datetime": "2024-04-01\n"}, ["null_purchase_datetime"]),
    ({"purchase_datetime": "2024-04-01T00:00:00"}, ["null_purchase_datetime"]),
    ({"seconds": "1000000000"}, ["null_purchase_datetime"]),
    ({"seconds": None, "gender": "MF"}, ["gender_length", "null_purchase_datetime"]),
]


def validate_cases(spark, cases):
    rows = [
        make_record(**case[0]) | {"fetched_at": datetime(2024, 5, 1, 0, minute)}
        for minute, case in enumerate(cases)
    ]
    return records.validate(frame(spark, rows, "raw_purchases").orderBy("fetched_at"))


def test_casts_valid_edge_case_values(spark):
    rows = records.accepted_records(validate_cases(spark, ACCEPTED_CASES)).collect()
    cast_values = [
        row[column] for row, (_, column, _) in zip(rows, ACCEPTED_CASES, strict=True)
    ]
    assert cast_values == [value for _, _, value in ACCEPTED_CASES]


def test_rejected_records_list_all_reject_reasons(spark):
    rows = records.rejected_records(validate_cases(spark, REJECTED_CASES)).collect()
    assert [row.reject_reasons for row in rows] == [
        reasons for _, reasons in REJECTED_CASES
    ]


def test_missing_columns_raise_schema_error(spark):
    with pytest.raises(SchemaError, match="lacks the columns gender, quantity"):
        records.validate(
            frame(spark, [make_record()], "raw_purchases").drop("quantity", "gender")
        )


def test_casts_match_exact_arithmetic_on_random_strings(spark):
    def parse_int(text):
        is_valid = (
            re.fullmatch(r"\s*[+-]?\d+\s*", text, re.ASCII)
            and -(2**31) <= int(text) < 2**31
        )
        return int(text) if is_valid else None

    def parse_decimal(text):
        if (
            not re.fullmatch(
                r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text, re.ASCII
            )
            or abs(float(text)) > 1e9
        ):
            return None
        amount = (
            Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP) if float(text) else 0
        )
        return amount if abs(amount) < 10**8 else None

    rng = random.Random(3)
    tokens = [
        *"0123456789" * 2,
        *"...eE+-- \t\n\v\f\r,_df\0",
        "0" * 40,
        "9" * 7,
        "5" * 40,
        "٣",
    ]
    inputs = sorted(
        {"".join(rng.choices(tokens, k=rng.randint(1, 7))) for _ in range(20_000)}
    )
    input_df = spark.createDataFrame([(text,) for text in inputs], "text string")
    cast_rows = input_df.select(
        "text", strict_int(F.col("text")), strict_decimal(F.col("text"), 10, 2)
    ).collect()
    assert [
        row
        for row in cast_rows
        if row[1:] != (parse_int(row.text), parse_decimal(row.text))
    ] == []
