"""Base aggregations shared by most reports.

The data can be skewed: one client or product may account for a third of all purchases. These
functions use partial aggregation before the shuffle and return at most one row per client or product
per day, so downstream groups and window partitions are bounded by the number of calendar days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.calendar import period_start, purchase_date, purchase_month
from tillbook.functions.money import amount_sum


def sales_days(purchases: DataFrame, key_col: str) -> DataFrame:
    """Aggregate purchases by `key_col` (client_id or product_id) and `day`.

    `previous_day` is the key's previous purchase date. When grouped by client, each row is an order.
    """
    daily_sales = purchases.groupBy(key_col, purchase_date().alias("day")).agg(
        F.sum("quantity").alias("quantity"), amount_sum("total_price").alias("revenue")
    )
    return daily_sales.withColumn(
        "previous_day", F.lag("day").over(Window.partitionBy(key_col).orderBy("day"))
    )


def orders(purchases: DataFrame) -> DataFrame:
    """Return one row per order, defined as a client's purchases on one day since the source has no order ID."""
    return sales_days(purchases, "client_id")


def client_months(purchases: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the first and last purchase dates, `order_count` and `revenue` per client and active `month`.

    Purchase days are aggregated into a bitmask, which counts the distinct days in a month
    without an extra shuffle.
    """
    day = purchase_date()
    day_bitmask = F.bit_or(F.expr("shiftleft(1L, dayofmonth(purchase_datetime))"))
    return purchases.groupBy(
        *group_cols, "client_id", purchase_month().alias("month")
    ).agg(
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
        F.bit_count(day_bitmask).alias("order_count"),
        amount_sum("total_price").alias("revenue"),
    )


def product_periods(
    purchases: DataFrame, scale: str | Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate purchases by product and calendar period at granularity `scale`, omitting periods without sales.

    `discount` is the sum of per-item discounts, not weighted by quantity.
    """
    return purchases.groupBy(
        *group_cols,
        "product_id",
        period_start(purchase_date(), scale).alias("period_start"),
    ).agg(
        F.sum("quantity").alias("quantity"),
        amount_sum("discount_per_item").alias("discount"),
        amount_sum("total_price").alias("revenue"),
    )
