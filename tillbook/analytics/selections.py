"""Compute the dashboard datasets for all selected periods in a single pass.

Purchases are scanned once and pre-aggregated by day and client, or by day and product. Each daily row
is then joined to the periods that contain it, and the period becomes an additional grouping key. Scan
and shuffle volume up to the client or product metrics is therefore independent of the selection count.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.analytics import assortment, cohorts, rfm, sales
from tillbook.analytics.activity import product_periods
from tillbook.functions.calendar import SCALES, month_number, purchase_date
from tillbook.functions.casts import strict_date
from tillbook.functions.money import amount_sum, money_or_zero
from tillbook.operators.skew import Lookup
from tillbook.params import Period
from tillbook.scratch import checkpoint_with_metrics

log = logging.getLogger(__name__)

_BY_PERIOD = ["period_id"]

# Start, end and scale packed into one integer. 2^22 days covers any range within years 1 to 9999.
_PERIOD_ID = (
    "(BIGINT(unix_date(start)) * 4194304 + datediff(end, start)) * 8 + scale_number"
)


def validate_selections(selections: DataFrame, with_scale: bool) -> DataFrame:
    """Add typed `start`, `end` and `scale_number` columns, and any validation error as `problem`."""
    scale_number = (
        F.array_position(F.lit(list(SCALES)), F.lower("scale_xyz"))
        if with_scale
        else F.lit(1)
    )
    typed = selections.withColumns(
        {
            "start": strict_date(F.col("start_date")),
            "end": strict_date(F.col("end_date")),
            "scale_number": scale_number,
        }
    )
    error_sql = """CASE WHEN start IS NULL THEN 'invalid_start_date'
                      WHEN end IS NULL THEN 'invalid_end_date'
                      WHEN start > end THEN 'start_after_end'
                      WHEN coalesce(scale_number, 0) = 0 THEN 'invalid_scale' END"""
    return typed.withColumn("problem", F.expr(error_sql))


class Selections:
    """Validated report selections. Identical selections share a `period_id` and are computed once."""

    def __init__(self, selections: DataFrame, with_scale: bool = False) -> None:
        is_valid = F.isnull("problem")
        validated, self._extent = checkpoint_with_metrics(
            validate_selections(selections, with_scale),
            usable=F.count_if(is_valid),
            unusable=F.count("problem"),
            months=F.sum(
                F.when(is_valid, month_number("end") - month_number("start") + 1)
            ),
            start=F.min(F.when(is_valid, F.col("start"))),
            end=F.max(F.when(is_valid, F.col("end"))),
        )
        self.usable = validated.filter(is_valid).selectExpr(
            "selection_id", f"{_PERIOD_ID} AS period_id", "start", "end", "scale_number"
        )
        self.unusable = validated.filter(~is_valid).select(
            *selections.columns, "problem"
        )
        if self._extent["unusable"]:
            log.warning(
                "%d of the report selections are unusable and give no rows",
                self._extent["unusable"],
            )

    def tag_days(self, df: DataFrame, with_previous: bool = False) -> DataFrame:
        """Join each row to every period that contains its `day`, adding the period columns.

        `with_previous` extends each period backwards by its own length. Periods are exploded by
        month to turn the range join into an equi-join.
        """
        range_start = F.expr(
            "start - datediff(end, start) - 1" if with_previous else "start"
        )
        months = F.explode(F.sequence(month_number("since"), month_number("end")))
        periods = (
            self.usable.drop("selection_id")
            .distinct()
            .withColumn("since", range_start)
            .withColumn("_month", months)
        )
        max_rows = (self._extent["months"] or 0) * (3 if with_previous else 1)
        tagged = Lookup(periods, ["_month"], max_rows).join(
            df.withColumn("_month", month_number("day"))
        )
        return tagged.filter("day BETWEEN since AND end").drop("_month", "since")

    def narrow(self, purchases: DataFrame, with_previous: bool = False) -> DataFrame:
        """Filter purchases to the overall selected date range so the scan can skip the rest."""
        if not self._extent["usable"]:
            return purchases.filter("false")
        date_range = Period(self._extent["start"], self._extent["end"])
        return (date_range.with_previous() if with_previous else date_range).filter(
            purchases
        )

    def tag_purchases(self, purchases: DataFrame, key_col: str) -> DataFrame:
        """Aggregate purchases to one row per `key_col` and day, then apply `tag_days`.

        The result is partitioned by `key_col` (client_id or product_id), so grouping by key and
        period needs no shuffle. Daily aggregation bounds the row count even for hot keys.
        """
        by_day = self.narrow(purchases).groupBy(key_col, purchase_date().alias("day"))
        amount_aggs = [
            amount_sum(name).alias(name)
            for name in ("discount_per_item", "total_price")
        ]
        daily_totals = by_day.agg(
            F.sum("quantity").alias("quantity"), *amount_aggs
        ).repartition(key_col)
        return self.tag_days(daily_totals).withColumnRenamed("day", "purchase_datetime")

    def label(self, results: DataFrame) -> DataFrame:
        """Replace `period_id` with `selection_id`, emitting each result row once per matching selection."""
        selection_lookup = Lookup(
            self.usable.select("period_id", "selection_id"),
            _BY_PERIOD,
            self._extent["usable"],
        )
        return selection_lookup.join(results).select(
            "selection_id", *results.drop("period_id").columns
        )

    def label_all(self, totals: DataFrame) -> DataFrame:
        """Like `label` for one row per period, but keep unmatched selections with null values."""
        return (
            self.usable.select("selection_id", "period_id")
            .join(totals, _BY_PERIOD, "left")
            .drop("period_id")
        )


def abc_xyz(purchases: DataFrame, selections: Selections) -> DataFrame:
    """Compute ABC/XYZ classes for each selection at its own scale. `selections` must be built `with_scale`."""
    scale = F.element_at(F.lit(list(SCALES)), F.col("scale_number").cast("int"))
    periods = product_periods(
        selections.tag_purchases(purchases, "product_id"), scale, _BY_PERIOD
    )
    return selections.label(
        assortment.classify(periods, _BY_PERIOD, require_total=False)
    )


def rfm_scores(purchases: DataFrame, selections: Selections) -> DataFrame:
    """Compute RFM scores for each selection."""
    return selections.label(
        rfm.rfm_scores(selections.tag_purchases(purchases, "client_id"), _BY_PERIOD)
    )


def ltv(purchases: DataFrame, selections: Selections) -> DataFrame:
    """Compute LTV for each selection; cohorts are assigned within the selection's period."""
    return selections.label(
        cohorts.ltv(selections.tag_purchases(purchases, "client_id"), _BY_PERIOD)
    )


def sales_kpis(purchases: DataFrame, selections: Selections) -> DataFrame:
    """Compute each selection's sales KPIs and the revenue for the preceding period of equal length."""
    totals = sales.daily_totals(selections.narrow(purchases, with_previous=True))
    tagged_totals = selections.tag_days(totals, with_previous=True)
    previous_revenue = money_or_zero(
        F.expr("sum(revenue) FILTER (WHERE day < start)")
    ).alias("previous_revenue")
    kpis = selections.label_all(
        tagged_totals.groupBy("period_id").agg(
            *sales.kpi_aggregates("start"), previous_revenue
        )
    )
    return kpis.fillna(0, [name for name in kpis.columns if name != "avg_order_value"])
