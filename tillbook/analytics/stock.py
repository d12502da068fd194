"""Safety stock and reorder points by ABC/XYZ class. Higher-revenue products get higher service levels."""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.analytics.assortment import abc_xyz
from tillbook.functions.calendar import date_literal, purchase_date
from tillbook.params import Period

# Target probability of no stockout during the lead time, by revenue class.
SERVICE_LEVELS = {"A": 0.98, "B": 0.95, "C": 0.90}


def daily_demand(purchases: DataFrame, period: Period) -> DataFrame:
    """Compute the mean and sample standard deviation of each product's daily demand since its first sale in `period`.

    Days without sales count as zero demand. They don't affect the sums, so they need no rows.
    """
    by_day = period.filter(purchases).groupBy(
        "product_id", purchase_date().alias("day")
    )
    daily_quantities = by_day.agg(
        F.sum("quantity").cast("decimal(18,0)").alias("quantity")
    )
    sums = daily_quantities.groupBy("product_id").agg(
        (F.datediff(date_literal(period.end), F.min("day")) + 1)
        .cast("long")
        .alias("days"),
        F.sum("quantity").alias("total"),
        F.expr("sum(quantity * quantity)").alias("squares"),
    )
    return sums.selectExpr(
        "product_id",
        "DOUBLE(total) / days AS daily_mean",
        "sqrt(try_divide(DOUBLE(squares * days - total * total), days * (days - 1))) AS daily_stddev",
    )


def reorder_points(
    purchases: DataFrame, period: Period, lead_days: int = 14
) -> DataFrame:
    """Compute the reorder point of each classified product for a lead time of `lead_days`.

    The reorder point is the expected lead-time demand plus safety stock, which covers demand
    variability up to the `SERVICE_LEVELS` target for the product's class.
    """
    if lead_days < 1:
        raise ValueError("a delivery takes at least one day")
    classes = abc_xyz(period.filter(purchases)).select(
        "product_id", "abc_total_price", "xyz_category"
    )
    z_scores = {
        label: NormalDist().inv_cdf(level) for label, level in SERVICE_LEVELS.items()
    }
    safety_factor = F.coalesce(
        *(F.when(F.col("abc_total_price") == label, z) for label, z in z_scores.items())
    )
    products = classes.join(daily_demand(purchases, period), "product_id")
    products = products.withColumn(
        "safety_stock", safety_factor * F.col("daily_stddev") * math.sqrt(lead_days)
    )
    return products.withColumn(
        "reorder_point", F.col("daily_mean") * lead_days + F.col("safety_stock")
    )
