"""Approximate reports that trade a small, documented error for lower compute cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics import sketches
from tillbook.analytics.selections import Selections
from tillbook.incremental.batches import apply_new_purchases
from tillbook.incremental.daily_summaries import DailySummaries
from tillbook.params import parse_scale
from tillbook.plans.defaults import open_store
from tillbook.sources.tables import read_purchases, read_table


def approx_clients_by_selection(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Incrementally update the daily summaries and use them to estimate distinct clients and products per selection."""
    summaries = DailySummaries(open_store(spark, store))
    apply_new_purchases(summaries, read_purchases(spark, data_dir))
    summaries_df = summaries.read()
    return sketches.audience_by_selection(
        summaries_df, Selections(read_table(spark, data_dir, "report_selections"))
    )


def approx_ltv(
    spark: SparkSession, data_dir: str, *, scale: str = "month"
) -> DataFrame:
    """Estimate cohort LTV over the full history at the given time granularity. The result is unsorted."""
    return sketches.ltv_at_scale(read_purchases(spark, data_dir), parse_scale(scale))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores for all clients using approximate quantiles, so tied values get the same score."""
    return sketches.rfm_scores(read_purchases(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per month and year."""
    return sketches.order_value_quantiles(read_purchases(spark, data_dir))


def approx_bestsellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently purchased products per quarter using a frequent-items sketch."""
    return sketches.bestsellers(read_purchases(spark, data_dir))
