"""Test reports on small inputs against hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.compare import assert_rows_equal
from tests.rows import frame, make_purchase, make_record
from tillbook.analytics import rfm, seasons, stock
from tillbook.ingest import monitoring
from tillbook.params import Period


def test_refetch_counts_retained_removed_and_added_purchases(spark):
    first = [
        make_record(),
        make_record(),
        make_record(client_id="2"),
        make_record(quantity="0"),
    ]
    latest = [
        make_record(fetch=3),
        make_record(fetch=3, client_id="2", price_per_item="25", total_price="25"),
    ]
    raw = frame(
        spark,
        [
            *first,
            make_record(fetch=2, client_id="9"),
            *latest,
            make_record("2024-04-02"),
        ],
        "raw_purchases",
    )
    changes = monitoring.refetch_changes(raw).drop("first_fetch", "latest_fetch")
    assert_rows_equal(changes, [(date(2024, 4, 1), 1, 2, 1, 5)])


def test_duplicates_are_attributed_to_load_that_inserted_them(spark):
    rerun_at = datetime(2023, 6, 20, 7)
    originals = [
        make_purchase("2023-06-14", price=4),
        make_purchase("2023-06-15", price=6),
    ]
    rows = [
        *originals,
        *(
            row | {"created_at": rerun_at}
            for row in [
                *originals,
                make_purchase("2023-06-19"),
                make_purchase(client=2),
            ]
        ),
    ]
    duplicate_loads = monitoring.find_duplicate_loads(frame(spark, rows))
    assert_rows_equal(
        duplicate_loads,
        [(rerun_at.date(), 4, 2, 10, date(2023, 6, 14), date(2023, 6, 15), 0.5)],
    )


def test_reorder_point_is_lead_time_demand_plus_safety_stock(spark):
    # Daily demand is 3, 0 and 3 (mean 2, variance 3). A single product is class C, with a 90% service level.
    purchases = frame(
        spark,
        [
            make_purchase("2023-01-31", quantity=3),
            make_purchase("2023-02-02", quantity=3),
        ],
    )
    [product] = stock.reorder_points(
        purchases, Period.of("2023-01-01", "2023-02-02"), lead_days=12
    ).collect()
    assert product.safety_stock == pytest.approx(1.28155 * 6, rel=1e-5)
    assert product.reorder_point == pytest.approx(24 + 1.28155 * 6, rel=1e-5)


def test_high_value_client_is_overdue_after_three_purchase_intervals(spark):
    regular = [make_purchase(f"2023-01-{day}", price=100) for day in ("01", "11", "21")]
    purchases = frame(
        spark,
        [
            *regular,
            make_purchase("2023-01-01", client=2),
            make_purchase("2023-01-01", client=3),
        ],
    )
    assert rfm.overdue_clients(purchases, date(2023, 2, 20)).isEmpty()
    overdue = rfm.overdue_clients(purchases, date(2023, 2, 25))
    assert_rows_equal(
        overdue.select(
            "client_id", "silent_days", "usual_pause_days", "missed_revenue"
        ),
        [(1, 35, 10.0, 350)],
    )


def test_seasonality_of_seasonal_steady_and_short_lived_products(spark):
    seasonal = [
        make_purchase(f"{year}-12-05", price=price)
        for year, price in ((2021, 30), (2022, 30), (2023, 30))
    ]
    steady = [
        make_purchase(f"{year}-{month:02d}-01", product=2, price="0.1")
        for year in (2022, 2023)
        for month in range(1, 13)
    ]
    short_lived = [
        make_purchase("2022-01-31", product=3),
        make_purchase("2023-11-01", product=3),
    ]
    assert_rows_equal(
        seasons.seasonality(frame(spark, [*seasonal, *steady, *short_lived])),
        [
            (1, 12, 30.0, 12.0, 1.0),
            *((1, month, 0.0, 0.0, 1.0) for month in range(1, 12)),
            *((2, month, 0.1, 1.0, None) for month in range(1, 13)),
        ],
    )


def test_promotion_is_compared_with_preceding_baseline_weeks(spark):
    rows = [
        make_purchase("2023-01-02", quantity=50, discount=5),
        make_purchase("2023-01-15", quantity=9),
        make_purchase("2023-01-16", discount=None),
        make_purchase("2023-02-01", quantity=2, discount="0.99"),
        make_purchase("2023-03-13", quantity=4, discount=1),
        make_purchase("2023-03-26", quantity=3, discount=2),
    ]
    assert_rows_equal(
        seasons.promotions(frame(spark, rows)),
        [
            (1, date(2023, 1, 2), 1, 50, 250, 250, 0, None, None),
            (1, date(2023, 3, 13), 2, 7, 60, 10, 2, 4, Decimal("31.98")),
        ],
    )
