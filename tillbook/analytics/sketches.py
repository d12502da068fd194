"""Approximate analytics using mergeable sketches, for when exact results are too expensive."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.analytics import rfm
from tillbook.analytics.activity import orders
from tillbook.analytics.cohorts import ltv_from_months
from tillbook.analytics.selections import Selections
from tillbook.functions.calendar import explode_scales, period_start, purchase_date
from tillbook.functions.money import amount_sum
from tillbook.scratch import checkpoint

# 2^14 HyperLogLog registers take at most 16 KB and give a standard error of 0.8%.
HLL_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Each scan task emits a large frequent-items sketch, so pre-merge each quarter in this many tasks before the final merge.
MERGE_PARTITIONS = 64


def _merged_distinct_count(sketch_col: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def daily_summaries(purchases: DataFrame) -> DataFrame:
    """Return one bounded-size row per `day` with the purchase count and HLL sketches of clients and products."""
    return purchases.groupBy(purchase_date().alias("day")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("client_id", HLL_BITS).alias("clients"),
        F.hll_sketch_agg("product_id", HLL_BITS).alias("products"),
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge the `daily_summaries` of disjoint sets of purchases into one row per day."""
    sketches = (F.hll_union_agg(name).alias(name) for name in ("clients", "products"))
    return summaries.groupBy("day").agg(
        F.sum("row_count").alias("row_count"), *sketches
    )


def audience_by_selection(summaries: DataFrame, selections: Selections) -> DataFrame:
    """Count purchases and estimate distinct clients and products per selection, using only `daily_summaries`."""
    totals = selections.tag_days(summaries).groupBy("period_id")
    totals = totals.agg(
        F.sum("row_count").alias("row_count"),
        _merged_distinct_count("clients").alias("approx_clients"),
        _merged_distinct_count("products").alias("approx_products"),
    )
    return selections.label_all(totals).fillna(0)


def ltv_at_scale(purchases: DataFrame, scale: str = "month") -> DataFrame:
    """Compute the LTV table with cohorts and periods at `scale` granularity.

    Cohort assignment already requires one row per client and period. Counting those rows is cheaper
    than sketching them, so the results are exact.
    """
    client_periods = purchases.groupBy(
        "client_id", period_start(purchase_date(), scale).alias("month")
    )
    cohort_ltv = ltv_from_months(
        client_periods.agg(amount_sum("total_price").alias("revenue"))
    )
    return cohort_ltv.withColumnsRenamed(
        {"unique_clients_count": "approx_clients", "avg_revenue": "approx_avg_revenue"}
    )


def rfm_scores(purchases: DataFrame) -> DataFrame:
    """Compute RFM scores from approximate quantiles. Unlike with exact tertiles, ties always score the same."""
    metrics = checkpoint(rfm.client_metrics(purchases).drop("first_order_date"))
    measures = rfm.ranking_measures()
    probabilities = [level / rfm.SCORE_LEVELS for level in range(1, rfm.SCORE_LEVELS)]
    quantiles = metrics.withColumns(measures).approxQuantile(
        list(measures), probabilities, 1 / QUANTILE_ACCURACY
    )
    scores = {
        name: sum(
            ((value < threshold).cast("int") for threshold in thresholds), F.lit(1)
        )
        for (name, value), thresholds in zip(measures.items(), quantiles, strict=True)
    }
    return metrics.withColumns(scores)


def order_value_quantiles(
    purchases: DataFrame, scales: tuple[str, ...] = ("month", "year")
) -> DataFrame:
    """Return the order count and approximate p50, p90 and p99 order values per calendar period."""
    order_values = orders(purchases).select(
        explode_scales(F.col("day"), scales), "revenue"
    )
    quantiles = F.percentile_approx("revenue", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    periods = order_values.groupBy("scale", "period_start").agg(
        F.count("*").alias("orders"), quantiles.alias("q")
    )
    return periods.selectExpr(
        "scale", "period_start", "orders", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
    )


def bestsellers(purchases: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Find each quarter's most frequently purchased products using a frequent-items sketch.

    Products with at least twice `tolerance` of the quarter's rows are included, and those below
    `tolerance` are excluded. The count error is at most `tolerance / 4` of the quarter's rows.
    """
    top_k = math.ceil(1 / tolerance)
    max_tracked = math.ceil(12 / tolerance)
    quarter = period_start(purchase_date(), "quarter").alias("quarter")
    partial_sketches = purchases.groupBy(
        quarter, F.spark_partition_id() % MERGE_PARTITIONS
    ).agg(
        F.count("*").alias("row_count"),
        F.expr(f"approx_top_k_accumulate(product_id, {max_tracked})").alias("sketch"),
    )
    quarters = partial_sketches.groupBy("quarter").agg(
        F.sum("row_count").alias("quarter_rows"),
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
        ).alias("top"),
    )
    products = quarters.selectExpr(
        "quarter", "quarter_rows", "inline(top) AS (product_id, approx_rows)"
    )
    frequent_products = products.filter(
        F.col("approx_rows") >= F.col("quarter_rows") * 1.5 * tolerance
    )
    return frequent_products.select(
        "quarter", "product_id", "quarter_rows", "approx_rows"
    )
