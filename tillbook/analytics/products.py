"""Product trends: price history, monthly revenue rankings and sales spike detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.analytics.activity import product_periods
from tillbook.functions.calendar import purchase_date
from tillbook.functions.money import share
from tillbook.operators.skew import Lookup
from tillbook.scratch import checkpoint, checkpoint_with_metrics


def price_history(purchases: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per product; `valid_to` is exclusive, and null for the current price.

    Each day's price comes from its latest purchase. Days without sales don't close a validity interval.
    """
    closing_price = F.max_by(
        "price_per_item", F.struct("purchase_datetime", "id")
    ).alias("price_per_item")
    daily_prices = purchases.groupBy(
        "product_id", purchase_date().alias("valid_from")
    ).agg(closing_price)
    product_window = Window.partitionBy("product_id")
    ordered_window = product_window.orderBy("valid_from")
    changes = daily_prices.withColumns(
        {
            "days_left": F.count("*").over(product_window)
            - F.row_number().over(ordered_window)
            + 1,
            "unchanged": F.lag("price_per_item")
            .over(ordered_window)
            .eqNullSafe(F.col("price_per_item")),
        }
    ).filter("NOT unchanged")
    return changes.select(
        "product_id",
        "valid_from",
        F.lead("valid_from").over(ordered_window).alias("valid_to"),
        "price_per_item",
        (
            F.col("days_left") - F.lead("days_left", default=0).over(ordered_window)
        ).alias("selling_days"),
    )


def top_by_month(purchases: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each month's `top_n` products by revenue, with their overall rank in the previous month.

    Avoids a full sort of each month: every task keeps its local top N before the shuffle, and the
    previous rank is computed by counting the products ranked at or above each top product.
    """
    if top_n < 1:
        raise ValueError("a month's list needs at least one product")
    sales = checkpoint(
        product_periods(purchases, "month").selectExpr(
            "period_start AS month", "product_id", "revenue"
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("month").orderBy(F.desc("revenue"), "product_id")
    )
    top_products = sales.withColumn("revenue_rank", rank).filter(
        F.col("revenue_rank") <= top_n
    )
    top_products, metrics = checkpoint_with_metrics(top_products, rows=F.count("*"))

    prev_keys = top_products.selectExpr("add_months(month, -1) AS month", "product_id")
    prev_sales = Lookup(prev_keys, ["month", "product_id"], metrics["rows"]).join(
        sales, "left_semi"
    )
    prev_sales = prev_sales.selectExpr(
        "month", "product_id AS leader", "revenue AS leader_revenue"
    )
    pairs = Lookup(prev_sales, ["month"], metrics["rows"]).join(sales)
    at_or_above = pairs.filter(
        "revenue > leader_revenue OR (revenue = leader_revenue AND product_id <= leader)"
    )
    prev_rank = at_or_above.groupBy(
        F.add_months("month", 1).alias("month"), F.col("leader").alias("product_id")
    ).count()

    totals = sales.groupBy("month").agg(F.sum("revenue").alias("month_revenue"))
    ranked = top_products.join(totals, "month").join(
        prev_rank, ["month", "product_id"], "left"
    )
    return ranked.select(
        "month",
        "revenue_rank",
        "product_id",
        "revenue",
        share("revenue", "month_revenue").alias("revenue_share"),
        F.col("count").alias("previous_rank"),
    )


def sales_spikes(
    purchases: DataFrame,
    days: int = 28,
    min_selling_days: int = 7,
    z_threshold: int = 3,
) -> DataFrame:
    """Return days on which a product sold more than `z_threshold` standard deviations above its baseline mean.

    The baseline covers the preceding `days` calendar days, counting days without sales as 0; at least
    `min_selling_days` of them must have sales. The comparison uses squared integers to avoid rounding,
    so a day exactly at the threshold is not flagged.
    """
    window = Window.partitionBy("product_id").orderBy("day_number")

    def sum_over_baseline(expr: str) -> Column:
        """Subtract two running sums: expanding frames cost one addition per row, while sliding ones are recomputed."""
        sums = [
            F.sum(F.expr(expr)).over(window.rangeBetween(Window.unboundedPreceding, -n))
            for n in (1, days + 1)
        ]
        return sums[0] - F.coalesce(sums[1], F.lit(0))

    sales = product_periods(purchases, "day").withColumn(
        "day_number", F.unix_date("period_start")
    )
    sales = sales.withColumns(
        {
            "selling_days": sum_over_baseline("1"),
            "total": sum_over_baseline("quantity"),
            "squares": sum_over_baseline("CAST(quantity AS DECIMAL(18,0)) * quantity"),
        }
    )
    above_mean = sales.filter(
        f"selling_days >= {min_selling_days} AND quantity * {days} > total"
    ).selectExpr(
        "*",
        f"CAST(quantity * {days} - total AS DECIMAL(18,0)) AS excess",
        f"squares * {days} - CAST(total AS DECIMAL(18,0)) * total AS spread",
    )
    return above_mean.filter(
        f"excess * excess * {days - 1} > spread * {z_threshold**2 * days}"
    ).selectExpr(
        "product_id",
        "period_start AS day",
        "quantity",
        f"total / {days} AS baseline_mean",
        f"sqrt(DOUBLE(spread) / {days * (days - 1)}) AS baseline_stddev",
    )
