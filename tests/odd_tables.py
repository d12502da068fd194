"""Small input tables covering edge cases that occur in real data. All data quality issues here are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from tests.rows import (
    Row,
    make_response_body,
    make_day_file,
    make_purchase,
    make_record,
)

GUEST_CLIENT_ID = 0


def build_tables() -> dict[str, list[Row]]:
    rng = random.Random(11)
    purchases = [*_typical_purchases(rng), *_edge_case_purchases()]
    ids = rng.sample(range(-100, 10 * len(purchases)), len(purchases))
    return {
        "purchases": [
            {**row, "id": purchase_id} for row, purchase_id in zip(purchases, ids)
        ],
        "raw_purchases": _raw_purchases(rng),
        "day_files": _day_files(rng),
        "report_selections": _selections(),
        "unchecked_purchases": _unchecked_purchases(),
    }


def _typical_purchases(rng: random.Random) -> list[Row]:
    """Generate skewed purchases, with about a third belonging to one client.

    Prices repeat so that rankings have ties. One month and one quarter have no purchases.
    """
    rows = []
    while len(rows) < 1500:
        purchased_at = datetime(2021, 12, 20) + timedelta(
            minutes=rng.randrange(840 * 1440)
        )
        if (purchased_at.year, purchased_at.month) in {
            (2022, 7),
            (2022, 8),
            (2022, 9),
            (2023, 5),
        }:
            continue
        client_id = (
            GUEST_CLIENT_ID
            if rng.random() < 1 / 3
            else int(rng.paretovariate(0.5)) % 200
        )
        created_at = rng.choice(
            [
                None,
                purchased_at - timedelta(2),
                purchased_at + timedelta(400),
                *[purchased_at + timedelta(1)] * 7,
            ]
        )
        for _ in range(rng.randint(1, 4)):
            price = rng.choice(["0", "10", "10", "19.99", "250"])
            discount = rng.choice(
                [None, "0", "0", price, *(["1", "1.01"] if price != "0" else [])]
            )
            product_id = int(rng.paretovariate(0.6)) % 60
            quantity = rng.choice([1, 1, 1, 2, 7])
            overrides = {
                "gender": rng.choice(["M", "F", "m", "f", "Ж", " ", "", None]),
                "created_at": created_at,
            }
            rows.append(
                make_purchase(
                    str(purchased_at),
                    client_id,
                    product_id,
                    price,
                    quantity,
                    discount,
                    **overrides,
                )
            )
    return rows


def _edge_case_purchases() -> list[Row]:
    year_boundaries = [
        "2022-12-31 23:59:59.999999",
        "2023-01-01",
        "2023-12-31 23:59:59.999999",
        "2024-01-01",
    ]
    session_boundaries = [
        "2023-08-01 23:45",
        "2023-08-02 00:15",
        "2023-08-02 00:45:00.000001",
    ]
    dst_transitions = [
        "2023-03-26 01:50",
        "2023-03-26 02:30",
        "2023-03-26 03:10",
        "2023-10-29 02:30",
    ]
    return [
        *(
            make_purchase(timestamp, client=301, product=301)
            for timestamp in [
                *year_boundaries,
                *session_boundaries,
                *dst_transitions,
                "2024-02-29",
            ]
        ),
        *(
            make_purchase(f"2023-{month}-03", client=2**63 - 1, product=-(2**63))
            for month in ("02", "03")
        ),
        *(
            make_purchase(f"2023-{month}-04", client=-(2**63), product=2**63 - 1)
            for month in ("02", "04")
        ),
        *(
            make_purchase(
                f"2022-{month}-05", client=302, product=302, price="99999999.99"
            )
            for month in ("01", "02")
        ),
        *[
            make_purchase(
                "2022-03-06", client=303, product=303, price=0, quantity=2**31 - 1
            )
        ]
        * 2,
        make_purchase(
            "2022-04-07",
            client=304,
            product=304,
            price="99999999.99",
            quantity=2**31 - 1,
            discount=None,
        )
        | {"total_price": 5},
        *[make_purchase("2024-03-05 01:00")] * 2,
        *[make_purchase("2023-09-09 09:09", client=GUEST_CLIENT_ID, product=2)] * 300,
        *(
            make_purchase(f"2023-11-0{day}", client=305, product=p)
            for day in range(1, 5)
            for p in range(day * 5, 90)
        ),
        *(
            make_purchase(
                f"2023-07-{day:02d}", product=306, quantity=50 if day == 30 else 2
            )
            for day in range(1, 32)
        ),
        *(
            make_purchase(
                f"2023-{month:02d}-10", client=307, product=307, price=900 + month
            )
            for month in (1, 2, 3, 4)
        ),
        *(
            make_purchase(
                f"2023-{month:02d}-11", client=308, product=308, price=100 * month
            )
            for month in (8, 10, 12)
        ),
    ]


def _records(rng: random.Random, day: str, count: int, fetch: int = 1) -> list[Row]:
    edge_cases = [
        {"client_id": " +007 "},
        {"client_id": "2147483648"},
        {"product_id": ""},
        {"quantity": "3.0"},
        {"quantity": "0", "total_price": "0"},
        {"quantity": "2147483647", "price_per_item": "99999999.99"},
        {"price_per_item": "9.995"},
        {"price_per_item": "1e1"},
        {"price_per_item": "-1", "total_price": "-1"},
        {"price_per_item": "10,00"},
        {"discount_per_item": "nan"},
        {"discount_per_item": None},
        {"discount_per_item": "2.5", "total_price": "7.50"},
        {"gender": None},
        {"gender": None, "discount_per_item": None},
        {"gender": None, "total_price": "11"},
        {"gender": "M  "},
        {"gender": ""},
        {"gender": "😀"},
        {"gender": "None"},
        {"purchase_datetime": "2024-02-30"},
        {"purchase_datetime": "2023-01-15"},
        {"purchase_datetime": str(date.fromisoformat(day) - timedelta(6))},
        {"purchase_datetime": str(date.fromisoformat(day) - timedelta(7))},
        {"seconds": "-0.5"},
        {"seconds": "90000"},
        {"seconds": "9000"},
        {"seconds": None},
    ]
    rows = []
    for _ in range(count):
        ids = {
            "client_id": str(rng.randint(1, 8)),
            "product_id": str(rng.randint(1, 6)),
        }
        rows.append(
            make_record(
                day,
                fetch,
                **(ids | (rng.choice(edge_cases) if rng.random() < 0.5 else {})),
            )
        )
    return rows


def _raw_purchases(rng: random.Random) -> list[Row]:
    days = [
        "2024-03-01",
        "2024-03-02",
        "2024-03-20",
        "2024-03-31",
        "2024-04-01",
        "2024-04-02",
        "2024-06-30",
    ]
    first_fetch_rows = [row for day in days for row in _records(rng, day, 60)]
    return [
        *first_fetch_rows,
        *first_fetch_rows[::9],
        *_records(rng, "2024-03-02", 50, fetch=2),
        *_records(rng, "2024-03-02", 40, fetch=3),
        *[make_record("2024-04-02", fetch=2, quantity="none")] * 90,
        *[make_record("2024-03-05")] * 200,
        make_record("2024-07-01", gender=None),
    ]


def _day_files(rng: random.Random) -> list[Row]:
    days = "2021-12-31 2022-01-01 2022-08-15 2023-05-01 2023-05-02 2024-04-01 2024-04-02 2024-04-03".split()
    valid_body = make_response_body([make_record()])
    responses = [
        *((day, _records(rng, day, 25), 1) for day in days * 2),
        ("2023-05-01", _records(rng, "2023-05-01", 5), 2),
        ("2023-05-02", "<html>Bad gateway</html>", 2),
        *(
            ("2024-04-01", body, 1)
            for body in (
                None,
                "",
                "[]",
                valid_body[:-5],
                valid_body[1:-1],
                '["a"]',
                "[{}]",
                valid_body,
                valid_body,
            )
        ),
        (
            "2024-04-01",
            valid_body.replace('"10"', "10.0").replace('"1"', "1").replace(", ", ",\n"),
            1,
        ),
        ("2024-04-01", valid_body.replace('"gender"', '"Gender"'), 1),
        (
            "2024-04-01",
            valid_body.replace("{", '{"shop": {"quantity": 9, "tags": ["]"]}, '),
            1,
        ),
    ]
    file_ids = rng.sample(range(1000), len(responses))
    return [
        make_day_file(file_id, day, body, fetch)
        for file_id, (day, body, fetch) in zip(file_ids, responses)
    ]


def _selections() -> list[Row]:
    user_inputs = [
        ("2023-01-01", "2023-12-31", "month"),
        ("2023-01-01", "2023-12-31", "month"),
        ("2023-01-01", "2023-12-31", "QUARTER"),
        ("2022-12-14", "2023-01-17", "week"),
        ("2023-09-09", "2023-09-09", "day"),
        ("2023-07-01", "2023-07-31", "day"),
        ("2023-05-01", "2023-05-31", "day"),
        ("0001-01-01", "9999-12-31", "year"),
        ("2023-02-01", "2023-03-01", " month"),
        ("2023-02-01", "2023-03-01", None),
        ("2023-06-01", "2023-01-01", "month"),
        ("2023-02-30", "2023-12-31", "month"),
        ("2023-1-1", "2023-12-31", "month"),
        ("2023-01-01", None, "month"),
    ]
    columns = ("selection_id", "start_date", "end_date", "scale_xyz")
    return [
        dict(zip(columns, (selection_id, *values)))
        for selection_id, values in enumerate(user_inputs)
    ]


def _unchecked_purchases() -> list[Row]:
    rows_with_nulls = [
        make_purchase() | {column: None} for column in ("id", *make_purchase())
    ]
    invalid_rows = [
        make_purchase(quantity=-1),
        make_purchase(discount=11),
        make_purchase(gender="male"),
        make_purchase(id=7),
        make_purchase(id=7),
    ]
    overflow_row = make_purchase(price="99999999.99") | {"quantity": 2**31 - 1}
    return [
        {"row_no": row_no, **row}
        for row_no, row in enumerate([*rows_with_nulls, *invalid_rows, overflow_row])
    ]
