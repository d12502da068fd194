"""Boundary tests for the four dashboard datasets, with hand-computed expected values."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.rows import frame, make_purchase, write_tables
from tillbook.analytics import assortment, cohorts, rfm
from tillbook.functions.money import prorate
from tillbook.params import Period
from tillbook.plans import dashboard
from tillbook.sources.store import TableStore


def make_monthly_sales(spark, *revenue_series):
    """Build purchases from one monthly revenue series per product. Product ids start at 1 and months at January."""
    rows = [
        make_purchase(f"2023-{month:02d}-10", product=product_id, price=amount)
        for product_id, amounts in enumerate(revenue_series, start=1)
        for month, amount in enumerate(amounts, start=1)
    ]
    return frame(spark, rows)


def collect_labels(df, column):
    return "".join(str(row[column]) for row in sorted(df.collect()))


@pytest.mark.parametrize(
    ("revenues", "expected"),
    [
        pytest.param([80, 15, 5], "ABC", id="exactly on the limits"),
        pytest.param(
            [8_000_004, 1_499_997, 499_999], "BCC", id="a hair above the limits"
        ),
        pytest.param([70, 10, 10, 5, 5], "ABBCC", id="equal values across a limit"),
        pytest.param([96, 4], "CC", id="one product with nearly everything"),
    ],
)
def test_abc_class_boundaries(spark, revenues, expected):
    sales_df = make_monthly_sales(spark, *([revenue, 0] for revenue in revenues))
    assert collect_labels(assortment.abc_xyz(sales_df), "abc_total_price") == expected


def test_xyz_class_boundaries(spark):
    revenue_series = [
        ["0.9", "1", "1.1"],
        ["899999.99", "1000000", "1100000"],
        ["0.3", "0.4", "0.5"],
        [7, 7],
        [0, 0],
        [1, 9],
    ]
    classified_df = assortment.abc_xyz(make_monthly_sales(spark, *revenue_series))
    assert collect_labels(classified_df, "xyz_category") == "XYYXZZ"
    assert classified_df.filter("product_id = 5").first().variation_coefficient == 1


def test_classifies_revenues_too_large_to_square_exactly(spark):
    period_sales_df = spark.range(3).selectExpr(
        "1L AS product_id",
        "make_date(2023, id + 1, 1) AS period_start",
        "1L AS quantity",
        "0.00 AS discount",
        "CAST((id + 19) * 1e16 AS DECIMAL(20,2)) AS revenue",
    )
    assert_rows_equal(
        assortment.product_stats(period_sales_df).select(
            "variation_coefficient", "xyz_category"
        ),
        [(0.05, "X")],
    )


def test_excludes_products_with_fewer_than_two_active_periods(spark):
    sales_df = make_monthly_sales(spark, [5], [5, 5], [5, 5, 5, 5])
    assert_rows_equal(
        assortment.abc_xyz(sales_df, "month").select("product_id", "active_months"),
        [(2, 2), (3, 4)],
    )
    assert_rows_equal(
        assortment.abc_xyz(sales_df, "quarter").select("product_id", "active_months"),
        [(3, 2)],
    )


def test_zero_grand_total_raises_error(spark):
    with pytest.raises(PySparkException, match="grand total"):
        assortment.abc_xyz(make_monthly_sales(spark, [0, 0])).collect()


@pytest.mark.parametrize("expected", ["1112233", "12"])
def test_rfm_tertiles_break_ties_by_client_id(spark, expected):
    scores_df = rfm.rfm_scores(
        frame(
            spark,
            [make_purchase(client=client_id) for client_id in range(len(expected))],
        )
    )
    assert [collect_labels(scores_df, column) for column in rfm.SCORES] == [
        expected
    ] * 3


def test_rfm_best_score_is_one_and_frequency_counts_distinct_days(spark):
    rows = [
        *(
            make_purchase(f"2023-01-01 0{hour}:00", client=1, price=100)
            for hour in range(3)
        ),
        *(make_purchase(f"2023-0{month}-28", client=2, price=1) for month in (1, 2)),
        make_purchase("2023-03-01", client=3),
    ]
    segments_df = rfm.rfm_scores(frame(spark, rows)).select("client_id", rfm.segment())
    assert_rows_equal(segments_df, [(1, "321"), (2, "213"), (3, "132")])


def test_cohorts_ignore_purchases_before_period_and_keep_duplicates(spark):
    purchases_df = frame(
        spark,
        [
            make_purchase(day)
            for day in ("2022-05-05", "2023-02-01", "2023-03-01", "2023-03-01")
        ],
    )
    first_date = date(2023, 2, 1)
    repeat_date = date(2023, 3, 1)
    assert_rows_equal(
        cohorts.cohort_rows(Period.year(2023).filter(purchases_df)),
        [(1, first_date, day) for day in (first_date, repeat_date, repeat_date)],
    )


def test_ltv_counts_free_purchases_and_rounds_half_up(spark):
    ltv_df = cohorts.ltv(
        frame(
            spark,
            [
                make_purchase(client=1, price="567507.69"),
                make_purchase(client=2, price=0),
            ],
        )
    )
    assert_rows_equal(
        ltv_df.select("unique_clients_count", "avg_revenue"),
        [(2, Decimal("283753.85"))],
    )


def test_prorate_rounds_once_half_away_from_zero(spark):
    ratios_df = spark.createDataFrame(
        [(1, 2), (-1, 2), (49_999_999, 100_000_000)], "part long, whole long"
    )
    amounts_df = ratios_df.select(
        prorate(F.expr("0.01"), F.col("part"), F.col("whole"))
    )
    assert_rows_equal(
        amounts_df, [(Decimal("0.01"),), (Decimal("-0.01"),), (0,)], ordered=True
    )


def test_invalid_selections_are_reported_with_reason(spark, tmp_path, store_dir):
    valid_selection = {
        "start_date": "2023-01-01",
        "end_date": "2023-12-31",
        "scale_xyz": "Day",
    }
    overrides = [
        {},
        {"start_date": None},
        {"end_date": "2023-13-01"},
        {"end_date": "2022-01-01"},
        {"scale_xyz": ""},
    ]
    selections = [
        {"selection_id": selection_id, **valid_selection, **override}
        for selection_id, override in enumerate(overrides)
    ]
    free_purchases = [
        make_purchase("2023-01-01", price=0),
        make_purchase("2023-01-02", price=0),
    ]
    data_dir = write_tables(
        tmp_path / "data", report_selections=selections, purchases=free_purchases
    )

    classified_df = dashboard.abc_xyz_by_selection(spark, data_dir, store=store_dir)
    assert_rows_equal(
        classified_df.select("selection_id", "abc_quantity", "abc_total_price"),
        [(0, "C", None)],
    )
    assert_rows_equal(
        TableStore(spark, store_dir)
        .read("abc_xyz_unusable_selections")
        .select("selection_id", "problem"),
        enumerate(
            [
                "invalid_start_date",
                "invalid_end_date",
                "start_after_end",
                "invalid_scale",
            ],
            start=1,
        ),
    )
