"""Test that approximate results stay within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.compare import run_query
from tillbook.analytics import sketches
from tillbook.plans import estimates
from tillbook.plans.definitions import load_sql_definition


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_distinct_counts_per_selection_are_within_tolerance(spark, data_dir):
    _, exact_rows = run_query(
        data_dir,
        f"""SELECT selection_id, count(id), count(DISTINCT client_id), count(DISTINCT product_id)
            FROM ({load_sql_definition("usable_selections")})
            LEFT JOIN purchases ON purchase_datetime::DATE BETWEEN first_day AND last_day GROUP BY 1 ORDER BY 1""",
    )
    expected = [
        (selection_id, row_count, approx_count(clients), approx_count(products))
        for selection_id, row_count, clients, products in exact_rows
    ]
    assert (
        sorted(estimates.approx_clients_by_selection(spark, data_dir).collect())
        == expected
    )


@pytest.mark.parametrize("scale", ["month", "year"])
def test_approx_ltv_is_within_tolerance(spark, data_dir, scale):
    _, exact_rows = run_query(
        data_dir,
        f"""WITH sales AS (SELECT *, date_trunc('{scale}', purchase_datetime)::DATE AS month, 0 AS grp FROM purchases)
            SELECT cohort, month, revenue, unique_clients_count FROM ({load_sql_definition("ltv_cells")}) ORDER BY 1, 2""",
    )
    approx_rows = sorted(estimates.approx_ltv(spark, data_dir, scale=scale).collect())
    assert [row[:4] for row in approx_rows] == [
        (*row[:3], approx_count(row[3])) for row in exact_rows
    ]
    for row in approx_rows:
        assert row.approx_avg_revenue == (row.revenue / row.approx_clients).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )


def test_approx_rfm_scores_match_percentile_ranks(spark, data_dir):
    clients = sorted(estimates.approx_rfm_scores(spark, data_dir).collect())
    metrics = {"R": "last_order_date", "F": "frequency", "M": "monetary"}
    sql = f"SELECT client_id, {', '.join(metrics.values())} FROM ({load_sql_definition('stream_rfm')}) ORDER BY 1"
    assert [client[:4] for client in clients] == run_query(data_dir, sql)[1]
    for score, metric in metrics.items():
        values = sorted(client[metric] for client in clients)
        for client in clients:
            share_above = 1 - bisect_right(values, client[metric]) / len(values)
            assert client[score] in {
                1 + (s >= 1 / 3) + (s >= 2 / 3)
                for s in (share_above - 0.01, share_above + 0.01)
            }
        assert len({(client[metric], client[score]) for client in clients}) == len(
            set(values)
        )


def test_order_value_quantiles_are_within_rank_error(spark, data_dir):
    _, exact_rows = run_query(
        data_dir,
        f"""SELECT scale, period_start, list(value ORDER BY value)
            FROM (SELECT scale, period_start, sum(total_price) AS value FROM ({load_sql_definition("purchases_at_scales")})
                  WHERE scale IN ('month', 'year') GROUP BY scale, period_start, client_id, day)
            GROUP BY 1, 2 ORDER BY 1, 2""",
    )
    periods = sorted(estimates.approx_order_value_quantiles(spark, data_dir).collect())
    for period, (scale, start, values) in zip(periods, exact_rows, strict=True):
        assert period[:3] == (scale, start, len(values))
        for quantile, estimate in zip((0.5, 0.9, 0.99), period[3:]):
            assert bisect_left(values, estimate) <= (quantile + 0.005) * len(values)
            assert bisect_right(values, estimate) >= (quantile - 0.005) * len(values)


def test_approx_bestsellers_are_within_error_bounds(spark, data_dir):
    _, exact_rows = run_query(
        data_dir,
        """SELECT date_trunc('quarter', purchase_datetime)::DATE AS quarter, product_id, count(*),
                  sum(count(*)) OVER (PARTITION BY quarter) FROM purchases GROUP BY 1, 2""",
    )
    bestsellers = {
        row[:2]: row[2:]
        for row in estimates.approx_bestsellers(spark, data_dir).collect()
    }
    for quarter, product, row_count, quarter_total in exact_rows:
        if (quarter, product) in bestsellers:
            assert row_count >= 0.001 * quarter_total
            assert bestsellers.pop((quarter, product)) == (
                quarter_total,
                pytest.approx(row_count, abs=0.001 * quarter_total),
            )
        else:
            assert row_count < 0.002 * quarter_total
    assert not bestsellers


def test_finds_bestsellers_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 300 = 1 THEN -2 WHEN id % 1200 = 2 THEN -3 ELSE id END"
    purchases_df = spark.range(600_000).selectExpr(
        f"{product_expr} AS product_id", "DATE '2023-05-05' AS purchase_datetime"
    )
    bestsellers_df = sketches.bestsellers(purchases_df).select(
        "product_id", "approx_rows"
    )
    assert dict(bestsellers_df.collect()) == pytest.approx(
        {-1: 200_000, -2: 2000}, abs=150
    )
