"""Cohorts and lifetime value. A client's cohort is the month of their first purchase in the input data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.analytics.activity import client_months
from tillbook.functions.calendar import month_number, purchase_date
from tillbook.functions.money import (
    MONEY,
    average,
    money_or_zero,
    money_sum,
    or_zero,
    share,
)
from tillbook.operators.skew import repeat_in_order
from tillbook.scratch import checkpoint_with_metrics


def cohort_rows(purchases: DataFrame) -> DataFrame:
    """Return one row per purchase with the client's first purchase date, sorted by client and purchase date.

    Purchases with the same client and date yield identical rows, so they are counted first and expanded at the end.
    """
    daily_counts = purchases.groupBy(
        "client_id", purchase_date().alias("purchase_date")
    ).count()
    first_date = F.min("purchase_date").over(Window.partitionBy("client_id"))
    with_first_date = daily_counts.select(
        "client_id", first_date.alias("purchase_min_date"), "purchase_date", "count"
    )
    return repeat_in_order(with_first_date, "count", ["client_id", "purchase_date"])


def with_cohort(monthly: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add a `cohort` column to the output of `client_months`."""
    return monthly.withColumn(
        "cohort", F.min("month").over(Window.partitionBy(*group_cols, "client_id"))
    )


def ltv(purchases: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Build the LTV dataset: revenue, active clients and revenue per active client, by cohort and month."""
    return ltv_from_months(client_months(purchases, group_cols), group_cols)


def ltv_from_months(monthly: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute `ltv` from `client_months`. Each client has one row per month, so no distinct count is needed."""
    totals = (
        with_cohort(monthly, group_cols)
        .groupBy(*group_cols, "cohort", "month")
        .agg(
            money_sum("revenue").alias("revenue"),
            F.count("*").alias("unique_clients_count"),
        )
    )
    return totals.withColumn("avg_revenue", average("revenue", "unique_clients_count"))


def build_cohort_triangle(monthly: DataFrame) -> DataFrame:
    """Return each cohort's size, active clients and revenue at every `month_offset` up to the last month.

    `monthly` is the output of `client_months`. Months in which a cohort made no purchases are zero-filled.
    """
    totals, bounds = checkpoint_with_metrics(
        ltv_from_months(monthly), last=F.max(month_number("month"))
    )
    cohort_month = month_number("cohort")
    offsets = F.explode(
        F.sequence(F.lit(0), F.lit(bounds["last"]).cast("int") - cohort_month)
    )
    spine = totals.filter("month = cohort").select(
        "cohort",
        offsets.alias("month_offset"),
        F.col("unique_clients_count").alias("cohort_size"),
    )
    totals = totals.withColumn("month_offset", month_number("month") - cohort_month)
    return spine.join(totals, ["cohort", "month_offset"], "left").select(
        *spine.columns,
        or_zero("unique_clients_count").alias("active_clients"),
        money_or_zero("revenue").alias("revenue"),
    )


def retention(cohort_triangle: DataFrame) -> DataFrame:
    """Compute each cohort's monthly retention rate from the output of `build_cohort_triangle`."""
    return cohort_triangle.drop("revenue").withColumn(
        "retention", share("active_clients", "cohort_size")
    )


def cumulative_ltv(cohort_triangle: DataFrame) -> DataFrame:
    """Compute each cohort's cumulative revenue, in total and per acquired client, from `build_cohort_triangle`."""
    running_revenue = (
        F.sum("revenue")
        .over(Window.partitionBy("cohort").orderBy("month_offset"))
        .cast(MONEY)
    )
    totals = cohort_triangle.drop("active_clients").withColumn(
        "cumulative_revenue", running_revenue
    )
    return totals.withColumn("ltv", average("cumulative_revenue", "cohort_size"))
