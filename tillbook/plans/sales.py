"""Reports on sales over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics import sales
from tillbook.sources.tables import read_purchases


def sales_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales, orders, buyers and growth by day, week, month, quarter and year."""
    return sales.calendar_rollup(read_purchases(spark, data_dir))


def sales_by_gender_and_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by gender, weekday and hour, including all subtotals."""
    return sales.by_gender_and_time(read_purchases(spark, data_dir))


def sales_by_discount_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and discount cost by month and discount depth."""
    return sales.discount_depth(read_purchases(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose month-over-month revenue change into volume, price, and product entry and exit effects."""
    return sales.revenue_bridge(read_purchases(spark, data_dir))
