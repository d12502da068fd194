"""Factories for small input tables. Rows are dicts, and fields a test omits get valid defaults."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook.schema import INPUT_TABLE_SCHEMAS, RECORD_FIELDS, SECONDS_FIELD

Row = dict[str, Any]


def make_purchase(
    timestamp: str = "2023-06-15",
    client: int = 1,
    product: int = 1,
    price: str | int = 10,
    quantity: int = 1,
    discount: str | int | None = 0,
    **columns: Any,
) -> Row:
    """Build a purchase with a consistent total and a `created_at` one day after `timestamp`.

    Unless given, its id is assigned from its row position when the table is built.
    """
    purchased_at = datetime.fromisoformat(timestamp)
    return {
        "client_id": client,
        "gender": "F",
        "product_id": product,
        "quantity": quantity,
        "price_per_item": Decimal(price),
        "discount_per_item": None if discount is None else Decimal(discount),
        "total_price": (Decimal(price) - Decimal(discount or 0)) * quantity,
        "purchase_datetime": purchased_at,
        "created_at": purchased_at + timedelta(days=1),
        **columns,
    }


def make_record(
    day: str = "2024-04-01",
    fetch: int = 1,
    seconds: str | None = "3600",
    **overrides: str | None,
) -> Row:
    """Build a raw record fetched `fetch` days after `day`, applying `overrides` to valid defaults."""
    return {
        **_make_fetch_metadata(day, fetch),
        "client_id": "1",
        "gender": "F",
        "product_id": "1",
        "quantity": "1",
        "price_per_item": "10",
        "discount_per_item": "0",
        "total_price": "10",
        "purchase_datetime": day,
        SECONDS_FIELD: seconds,
        **overrides,
    }


def make_response_body(records: Sequence[Row]) -> str:
    """Serialize `records` as a JSON response body in the source system's format."""
    return json.dumps(
        [{name: row[name] for name in RECORD_FIELDS if name in row} for row in records]
    )


def make_day_file(
    file_id: int, day: str, body: Sequence[Row] | str | None, fetch: int = 1
) -> Row:
    return {
        "file_id": file_id,
        **_make_fetch_metadata(day, fetch),
        "body": make_response_body(body) if isinstance(body, list) else body,
    }


def frame(
    spark: SparkSession, rows: Sequence[Row], table: str = "purchases"
) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(table, rows), INPUT_TABLE_SCHEMAS[table].toNullable()
    )


def write_tables(data_dir: Path, **tables: Sequence[Row]) -> str:
    """Append one Parquet file to each named table in `data_dir` and return the directory path.

    Generated ids continue from the table's existing row count.
    """
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        row_counts = [pq.read_metadata(file).num_rows for file in table_dir.iterdir()]
        pq.write_table(
            _to_arrow_table(name, rows, sum(row_counts)),
            table_dir / f"part-{len(row_counts)}.parquet",
        )
    return str(data_dir)


def _make_fetch_metadata(day: str, delay_days: int) -> Row:
    return {
        "request_date": date.fromisoformat(day),
        "fetched_at": datetime.fromisoformat(day) + timedelta(delay_days),
    }


def _to_arrow_table(table: str, rows: Sequence[Row], last_id: int = 0) -> pa.Table:
    rows_with_ids = [
        {"id": row_id, **row} for row_id, row in enumerate(rows, start=last_id + 1)
    ]
    return pa.Table.from_pylist(
        rows_with_ids, to_arrow_schema(INPUT_TABLE_SCHEMAS[table].toNullable())
    )
