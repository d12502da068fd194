"""Product assortment and market basket analysis reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics import (
    assortment,
    checkouts,
    cross_analysis,
    products,
    seasons,
    stock,
)
from tillbook.params import DateLike, Period, parse_scale
from tillbook.plans.defaults import YEAR_END, YEAR_START
from tillbook.sources.tables import read_purchases


def product_period_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each product's sales by day, week, month, quarter and year."""
    return assortment.sales_at_all_scales(read_purchases(spark, data_dir))


def abc_running_shares(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DateLike = YEAR_START,
    end: DateLike = YEAR_END,
    scale: str = "month",
) -> DataFrame:
    """Compute the cumulative quantity and revenue shares used for ABC classification."""
    return assortment.cumulative_shares(
        Period.of(start, end).filter(read_purchases(spark, data_dir)),
        parse_scale(scale),
    )


def abc_xyz_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DateLike = YEAR_START,
    end: DateLike = YEAR_END,
    scale: str = "month",
) -> DataFrame:
    """Aggregate products into a 3x3 matrix of revenue class (ABC) by demand variability (XYZ)."""
    purchases_df = Period.of(start, end).filter(read_purchases(spark, data_dir))
    return assortment.matrix(assortment.abc_xyz(purchases_df, parse_scale(scale)))


def xyz_with_idle_months(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DateLike = YEAR_START,
    end: DateLike = YEAR_END,
) -> DataFrame:
    """Recompute XYZ classes, zero-filling months with no sales."""
    return assortment.xyz_with_idle_months(
        read_purchases(spark, data_dir), Period.of(start, end)
    )


def abc_class_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products whose revenue class changed from one quarter to the next."""
    return assortment.class_migration(read_purchases(spark, data_dir))


def delisting_candidates(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DateLike = YEAR_START,
    end: DateLike = YEAR_END,
) -> DataFrame:
    """List low-selling products with volatile demand, and count the top clients that delisting would affect."""
    return cross_analysis.delisting_candidates(
        read_purchases(spark, data_dir), Period.of(start, end)
    )


def reorder_points(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DateLike = YEAR_START,
    end: DateLike = YEAR_END,
    lead_days: int = 14,
) -> DataFrame:
    """Compute each product's safety stock and reorder point from its class and daily demand."""
    return stock.reorder_points(
        read_purchases(spark, data_dir), Period.of(start, end), lead_days
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each product's price history, with validity intervals, from observed purchase prices."""
    return products.price_history(read_purchases(spark, data_dir))


def top_products_by_month(
    spark: SparkSession, data_dir: str, *, top: int = 20
) -> DataFrame:
    """List each month's top products by revenue, with their rank in the previous month."""
    return products.top_by_month(read_purchases(spark, data_dir), top)


def product_sales_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily sales spikes for regularly sold products."""
    return products.sales_spikes(read_purchases(spark, data_dir))


def product_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's seasonal profile and its consistency, to distinguish seasonal from erratic demand."""
    return seasons.seasonality(read_purchases(spark, data_dir))


def promotion_payback(
    spark: SparkSession, data_dir: str, *, least_percent: int = 10
) -> DataFrame:
    """Find consecutive weeks of heavy discounting per product and measure the uplift over baseline sales."""
    return seasons.promotions(read_purchases(spark, data_dir), least_percent)


def product_pair_affinity(
    spark: SparkSession, data_dir: str, *, least_together: int = 3
) -> DataFrame:
    """Find co-purchased product pairs, with confidence and lift."""
    return checkouts.pair_affinity(read_purchases(spark, data_dir), least_together)


def frequent_product_sets(
    spark: SparkSession, data_dir: str, *, least_checkouts: int = 10
) -> DataFrame:
    """Mine frequent itemsets of any size from checkouts."""
    return checkouts.frequent_itemsets(read_purchases(spark, data_dir), least_checkouts)


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products that are linked by co-purchases."""
    return checkouts.cluster_products(read_purchases(spark, data_dir))


def product_pull_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank in the co-purchase graph."""
    return checkouts.product_pagerank(read_purchases(spark, data_dir))
