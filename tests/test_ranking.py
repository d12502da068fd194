"""Test that distributed rankings and running totals match Spark's single-partition window functions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tillbook.operators import ranking
from tillbook.operators.running import running_totals, with_cumulative_share


@pytest.fixture(scope="module")
def table(spark):
    """Return groups of 1 to 900 rows with constant, heavily tied, narrow-range and wide-range columns."""
    rng = random.Random(1)
    ids = iter([-(2**63), 2**63 - 1, *rng.sample(range(-(10**12), 10**12), 1000)])
    rows = [
        (
            group,
            next(ids),
            0,
            rng.choice([1, 1, 7]),
            10**9 + rng.randrange(500),
            int(2 ** rng.uniform(0, 45)),
        )
        for group, size in enumerate([900, 1, 2, 3, 7, 50])
        for _ in range(size)
    ]
    return spark.createDataFrame(
        rows, "grp int, id long, equal long, tied long, close long, far long"
    )


@pytest.fixture(params=["at once", "in passes"])
def selection(request, monkeypatch):
    if request.param == "in passes":
        monkeypatch.setattr(ranking, "CELL_BITS", 4)


def ranking_measures(df):
    return {f"by_{name}": F.col(name) for name in df.columns[2:]}


@pytest.mark.parametrize(("by", "tiles"), [([], 5), (["grp"], 3)])
def test_ntiles_match_window_function(table, selection, by, tiles):
    partition_clause = "PARTITION BY grp" if by else ""
    window_exprs = [
        f"ntile({tiles}) OVER ({partition_clause} ORDER BY {column} DESC, id)"
        for column in table.columns[2:]
    ]
    expected_df = table.selectExpr("*", *window_exprs)
    assert_rows_equal(
        ranking.ntiles(table, ranking_measures(table), "id", tiles, by),
        expected_df.collect(),
    )


@pytest.mark.parametrize("by", [[], ["grp"]])
def test_pareto_classes_match_window_running_sum(table, selection, by):
    def build_pareto_expr(column):
        partition_clause = "PARTITION BY grp" if by else ""
        running_sum = f"sum({column}) OVER ({partition_clause} ORDER BY {column} DESC)"
        total = f"nullif(sum({column}) OVER ({partition_clause}), 0)"
        return f"INT({running_sum} * 100 > {total} * 80) + INT({running_sum} * 100 > {total} * 95)"

    expected_df = table.selectExpr("*", *map(build_pareto_expr, table.columns[2:]))
    assert_rows_equal(
        ranking.pareto_classes(table, ranking_measures(table), (80, 95), by),
        expected_df.collect(),
    )


def test_running_totals_continue_across_partitions(table, many_partitions):
    result_df, totals = running_totals(table, ["id"], {"so_far": F.col("far")})
    assert result_df.select(F.spark_partition_id()).distinct().count() > 1
    assert_rows_equal(
        result_df, table.selectExpr("*", "sum(far) OVER (ORDER BY id)").collect()
    )
    assert (
        totals
        == table.selectExpr("count(*) AS rows", "sum(far) AS so_far").first().asDict()
    )


@pytest.mark.parametrize("value", ["equal", "close"])
def test_ties_have_same_cumulative_share_and_rank(table, many_partitions, value):
    over_clause = f"OVER (ORDER BY {value} DESC)"
    share_expr = f"try_divide(sum({value}) {over_clause}, sum({value}) OVER ())"
    expected_df = table.selectExpr("id", share_expr, f"rank() {over_clause}")
    assert_rows_equal(
        with_cumulative_share(table, value, "share", "rank").select(
            "id", "share", "rank"
        ),
        expected_df.collect(),
    )
