from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tillbook.operators import skew
from tillbook.operators.skew import Lookup, replicate_rows


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which half the rows have key 0 and a few have a null key."""
    return spark.range(8000).selectExpr(
        "id", "nullif(IF(id % 2 = 0, 0, id % 500), 7) AS key"
    )


def largest_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, rows, no_broadcasts, how):
    labels_df = spark.range(600).selectExpr("id % 300 AS key", "id AS label")
    assert_rows_equal(
        Lookup(labels_df, ["key"]).join(rows, how),
        rows.join(labels_df, "key", how).collect(),
    )


def test_hot_key_is_spread_across_partitions(
    spark, rows, no_broadcasts, many_partitions
):
    labels_df = spark.range(500).selectExpr("id AS key", "id AS label")
    assert largest_partition_share(rows.join(labels_df, "key")) > 0.5
    assert largest_partition_share(Lookup(labels_df, ["key"]).join(rows)) < 0.25


def test_replicate_rows_spreads_large_counts_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 50)
    counts = [1, 50, 51, 5000]
    replicated_df = replicate_rows(
        spark.createDataFrame([(count,) for count in counts], "n long"), "n", "number"
    )
    assert_rows_equal(
        replicated_df,
        [(count, number + 1) for count in counts for number in range(count)],
    )
    assert largest_partition_share(replicated_df) < 0.3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_regular_join_when_filter_is_saturated(
    spark, rows, monkeypatch, how
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 2)
    lookup_df = spark.range(0, 600, 3).selectExpr(
        "INT(nullif(id, 9)) AS key", "-id AS value"
    )
    assert_rows_equal(
        Lookup(lookup_df, ["key"]).join_sparse(rows, how),
        rows.join(lookup_df, "key", how).collect(),
    )
