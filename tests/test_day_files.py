"""Tests for JSON response parsing, using Python's `json` module as the reference."""

from __future__ import annotations

import json
import random
import re

import pytest

from tests.compare import assert_rows_equal
from tests.rows import make_response_body, make_day_file, frame, make_record
from tillbook.ingest import files
from tillbook.schema import RECORD_FIELDS
from tillbook.sources.store import TableStore

# These edge-case and malformed response bodies are synthetic.
READABLE_BODIES = [
    make_response_body([make_record(), make_record(gender=None)]),
    " [\n]\r\n",
    "[{}]",
    '[{"quantity": 3.0, "total_price": 1.50E+3, "client_id": -0, "product_id": 12345678901234567890.123456789}]',
    '[{"quantity": 1, "quantity": 2}, {"quantity": 3, "quantity": null}, {"Quantity": 4}]',
    '[{"gender": " \\u00e9\\"\\\\\\n\\ud83d\\ude00", "quantity": true, "client_id": false}]',
    '[{"quantit\\u0079" \t:\n 1.10, "note": "a\\": 1.0", "gender": "x\\":2.50, {\\"k\\":[1.0"}]',
    '[{"gender": {"a" : [1.0, "]"],"b":{}}, "quantity": [ ], "shop": {"client_id": 9, "x": [[{"y": 1e2}]]}}]',
    '[{"damaged": 1, "arrays": 2, "seal": 3, "": 4, "é": 5, "😀": 6, "\\uffff": 7}]',
    '[{"gender": ":1", "a": "b", ":2.0": 3.0, "quantity": ":[1.0]"}]',
    '[{"gender": '
    + '[ {"a\\"]": ' * 100
    + "1.50"
    + "} ]" * 100
    + ', "quantity": 2.0}]',
]
UNREADABLE_BODIES = [
    None,
    "",
    " ",
    "null",
    "{}",
    "<html></html>",
    "[{}",
    "[{}]]",
    "[{}] x",
    "[{}][{}]",
    "[{}],[{}]",
    '[{}]], "more": [[{}]',
    "[{},]",
    "[{}, null]",
    '[{}, ""]',
    "[{}, []]",
    "[{}, 1]",
    "[[{}]]",
    "[{'gender': 'M'}]",
    '[{"quantity": 01}]',
    '[{"quantity": 1.}]',
    '[{"quantity": NaN}]',
    '[{"gender": "\t"}]',
    '[{"note": "\\x"}]',
    '[{"shop": {"a": }}]',
    "\ufeff[{}]",
]


def parse(body):
    """Parse `body` into dicts mapping field names to text values, or return None if it isn't an array of objects."""
    try:
        elements = json.loads(body, parse_constant=int)
    except (TypeError, ValueError):
        return None
    if not isinstance(elements, list) or not all(
        isinstance(element, dict) for element in elements
    ):
        return None
    records = []
    for element in split_json_members(body):
        raw_members = split_json_members(element)
        keys_and_values = [
            json.loads(text) if text[0] in '"n' else text for text in raw_members
        ]
        records.append(dict(zip(keys_and_values[::2], keys_and_values[1::2])))
    return records


def split_json_members(json_text):
    """Return the raw text of each top-level key and value in a valid JSON array or object."""
    remaining, members = json_text.strip()[1:-1], []
    while remaining := re.sub(r"\A[\s,:]+", "", remaining):
        _, end = json.JSONDecoder().raw_decode(remaining)
        members.append(remaining[:end])
        remaining = remaining[end:]
    return members


@pytest.fixture(scope="module")
def bodies():
    """Return the example bodies plus fuzzed variants with one character replaced, inserted or deleted."""
    rng = random.Random(5)
    mutated_bodies = []
    for body in READABLE_BODIES[1:] * 300:
        position = rng.randrange(len(body))
        mutated_bodies.append(
            body[:position]
            + rng.choice(["", *'"\\:,.-e0 []{}'])
            + body[position + rng.randint(0, 1) :]
        )
    without_lone_surrogates = [
        body
        for body in mutated_bodies
        if not re.search(r"\\ud[89a-f]", repr(parse(body)))
    ]
    return [*READABLE_BODIES, *UNREADABLE_BODIES, *without_lone_surrogates]


def make_day_files(spark, bodies):
    return frame(
        spark,
        [
            make_day_file(file_id, "2024-04-01", body)
            for file_id, body in enumerate(bodies)
        ],
        "day_files",
    )


def test_reference_parser_accepts_readable_and_rejects_unreadable_bodies():
    assert all(parse(body) is not None for body in READABLE_BODIES)
    assert all(parse(body) is None for body in UNREADABLE_BODIES)


def test_parse_records_preserves_raw_values(spark, bodies):
    expected = [
        (file_id, position, *map(record.get, RECORD_FIELDS))
        for file_id, body in enumerate(bodies)
        for position, record in enumerate(parse(body) or [], start=1)
    ]
    assert_rows_equal(
        files.parse_records(make_day_files(spark, bodies)).drop(
            "request_date", "fetched_at"
        ),
        expected,
    )


def test_audit_and_loader_report_expected_file_status(spark, bodies):
    expected = []
    for file_id, records in enumerate(map(parse, bodies)):
        if not records:
            expected.append(
                (file_id, "unreadable" if records is None else "empty", [], [], 0)
            )
            continue
        field_names = set().union(*records)
        missing = sorted(set(RECORD_FIELDS) - field_names)
        extra = sorted(field_names - set(RECORD_FIELDS))
        expected.append(
            (file_id, "schema_error" if missing else "ok", missing, extra, len(records))
        )

    status_columns = ["file_id", "status", "missing_fields"]
    assert_rows_equal(
        files.audit_files(make_day_files(spark, bodies)).select(
            *status_columns, "extra_fields", "record_count"
        ),
        expected,
    )
    assert_rows_equal(
        files.parse_records_with_status(make_day_files(spark, bodies))
        .select(status_columns)
        .distinct(),
        [r[:3] for r in expected],
    )


def test_parses_long_values_and_large_files_without_truncation(spark):
    long_text = 'a"' * 200_000
    nested_json = json.dumps([{"k": [i, "v"]} for i in range(20_000)])
    bodies = [
        make_response_body([make_record(gender=long_text)]),
        f'[{{"gender": {nested_json}}}]',
        make_response_body([make_record()] * 20_000),
    ]
    bodies.append(f'[{{"extra": {"[" * 5000}{"]" * 5000}, "gender": "deep"}}]')
    gender_counts_df = (
        files.parse_records(make_day_files(spark, bodies)).groupBy("gender").count()
    )
    assert_rows_equal(
        gender_counts_df, [(long_text, 1), (nested_json, 1), ("F", 20_000), ("deep", 1)]
    )


def test_staging_quarantines_unreadable_files_with_reason(spark, store_dir):
    reason_by_body = {
        None: "no_body",
        " ": "no_body",
        "{}": "not_an_array",
        "[{": "cut_off",
        "[1]\n": "malformed",
    }
    store = TableStore(spark, store_dir)
    assert (
        files.stage_records(
            make_day_files(spark, ["[{}]", "[]", *reason_by_body]), store
        ).count()
        == 1
    )
    assert_rows_equal(
        store.read("unreadable_files").select("unreadable_body", "unreadable_reason"),
        reason_by_body.items(),
    )


def test_parses_deeply_nested_json(spark):
    nested_json = "[ " * 5000 + "1.50" + "]" * 5000
    day_files_df = frame(
        spark,
        [make_day_file(1, "2024-04-01", f'[{{"gender": {nested_json}}}]')],
        "day_files",
    )
    assert_rows_equal(
        files.parse_records(day_files_df).select("gender"), [(nested_json,)]
    )
    assert_rows_equal(files.audit_files(day_files_df).select("record_count"), [(1,)])
