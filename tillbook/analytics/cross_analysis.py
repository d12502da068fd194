"""Cross-analysis of RFM segments and ABC/XYZ product classes: sales mix and delisting candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.analytics.assortment import abc_xyz
from tillbook.analytics.rfm import rfm_scores, segment
from tillbook.functions.calendar import purchase_date
from tillbook.functions.money import amount_sum, money_sum, share
from tillbook.operators.skew import Lookup
from tillbook.params import Period


def segments_by_product_class(purchases: DataFrame) -> DataFrame:
    """Aggregate purchases, buyers and revenue by RFM segment and product class, such as 'AZ' or 'none'."""
    label = F.concat("abc_total_price", "xyz_category").alias("product_class")
    class_lookup = Lookup(
        abc_xyz(purchases).select("product_id", label), ["product_id"]
    )
    classified = class_lookup.join(
        purchases.select("id", "client_id", "product_id", "total_price"), "left"
    )
    # This aggregation leaves at most ten rows per client, so the join on client_id cannot be skewed.
    spending = classified.groupBy(
        "client_id", F.coalesce("product_class", F.lit("none")).alias("product_class")
    ).agg(F.count("*").alias("row_count"), amount_sum("total_price").alias("revenue"))
    segments = rfm_scores(purchases).select("client_id", segment().alias("segment"))
    totals = spending.join(segments, "client_id").groupBy("segment", "product_class")
    totals = totals.agg(
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("client_count"),
        money_sum("revenue").alias("revenue"),
    )
    return totals.withColumn(
        "segment_share",
        share("revenue", F.sum("revenue").over(Window.partitionBy("segment"))),
    )


def delisting_candidates(purchases: DataFrame, period: Period) -> DataFrame:
    """Return products classified as CCZ or sold in only one month, with their buyer and top-buyer counts.

    Top buyers are clients who score 1 in all of R, F and M.
    """
    purchases = period.filter(purchases)
    is_ccz = (
        F.concat("abc_quantity", "abc_total_price", "xyz_category") == "CCZ"
    ).alias("weak")
    class_lookup = Lookup(
        abc_xyz(purchases).select("product_id", is_ccz), ["product_id"]
    )
    sales = purchases.select(
        "id", "client_id", "product_id", "total_price", purchase_date().alias("day")
    )
    reason = F.expr(
        "CASE WHEN weak IS NULL THEN 'single_month' WHEN weak THEN 'ccz' END"
    )
    candidates = (
        class_lookup.join(sales, "left")
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
    )

    top_clients = (
        rfm_scores(purchases)
        .filter(segment() == "111")
        .select("client_id", F.lit(True).alias("is_best"))
    )
    flagged = Lookup(top_clients, ["client_id"]).join(candidates, "left")
    buyers = flagged.groupBy("product_id", "reason", "client_id", "is_best").agg(
        amount_sum("total_price").alias("revenue"), F.max("day").alias("day")
    )
    return buyers.groupBy("product_id", "reason").agg(
        money_sum("revenue").alias("revenue"),
        F.max("day").alias("last_sale_date"),
        F.datediff(F.lit(period.end), F.max("day")).alias("idle_days"),
        F.count("*").alias("buyers"),
        F.count("is_best").alias("top_buyers"),
    )
