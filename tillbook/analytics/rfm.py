"""RFM analysis: score clients by recency, frequency and monetary value.

Each ranking is split into tertiles of near-equal size. **1 is the best score** and 3 the
worst. Ties go to the lower client id, so scores are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.analytics.activity import client_months
from tillbook.functions.calendar import month_from_number, month_number
from tillbook.functions.money import to_cents, money_or_zero, money_sum, prorate, share
from tillbook.operators.ranking import ntiles
from tillbook.operators.running import with_cumulative_share
from tillbook.params import Period
from tillbook.scratch import checkpoint, checkpoint_with_metrics

SCORES = ("R", "F", "M")
SCORE_LEVELS = 3


def metrics_from_months(
    monthly: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each client's first and last order date, `frequency` and `monetary` from `client_months`."""
    return monthly.groupBy(*group_cols, "client_id").agg(
        F.min("first_date").alias("first_order_date"),
        F.max("last_date").alias("last_order_date"),
        F.sum("order_count").alias("frequency"),
        money_sum("revenue").alias("monetary"),
    )


def client_metrics(purchases: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return each client's first and last order date, `frequency` (purchase days) and `monetary` (revenue)."""
    return metrics_from_months(client_months(purchases, group_cols), group_cols)


def ranking_measures() -> dict[str, Column]:
    """Return the integer expression that ranks `client_metrics` for each score; higher values are better."""
    return {
        "R": F.unix_date("last_order_date"),
        "F": F.col("frequency"),
        "M": to_cents("monetary"),
    }


def score(metrics: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add R, F and M scores to the output of `client_metrics`, ranking within each `group_cols` group."""
    return ntiles(metrics, ranking_measures(), "client_id", SCORE_LEVELS, group_cols)


def segment() -> Column:
    """Concatenate the three scores into a segment label, such as '132'."""
    return F.concat_ws("", *SCORES)


def rfm_scores(purchases: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Build the RFM dataset: each client's first order date and scores."""
    return scores_from_months(client_months(purchases, group_cols), group_cols)


def scores_from_months(monthly: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute `rfm_scores` from the output of `client_months`."""
    return score(metrics_from_months(monthly, group_cols), group_cols).select(
        *group_cols, "client_id", "first_order_date", *SCORES
    )


def rfm_base(purchases: DataFrame, as_of: date) -> DataFrame:
    """Return each client's RFM metrics and the cumulative revenue share of clients who spent at least as much."""
    metrics = with_cumulative_share(
        checkpoint(client_metrics(purchases)), "monetary", "monetary_cumulative"
    )
    recency = F.datediff(F.lit(as_of), "last_order_date").alias("recency_days")
    return metrics.select(
        "client_id",
        "first_order_date",
        recency,
        "frequency",
        "monetary",
        "monetary_cumulative",
    )


def overdue_clients(
    purchases: DataFrame, as_of: date, min_orders: int = 3, gap_multiplier: int = 3
) -> DataFrame:
    """Return clients with M = 1 who have been inactive for over `gap_multiplier` times their mean gap between orders.

    The R score compares a client with all others; this compares them with their own order history, which
    must have at least `min_orders` orders. `missed_revenue` estimates what they would have spent while
    inactive, at their average order frequency and value.
    """
    if min_orders < 2:
        raise ValueError("a pause between orders takes at least two orders")
    eligible = score(client_metrics(Period.until(as_of).filter(purchases))).filter(
        f"M = 1 AND frequency >= {min_orders}"
    )
    recency = F.datediff(F.lit(as_of), "last_order_date")
    lifespan = F.datediff("last_order_date", "first_order_date")
    frequency = F.col("frequency")
    return eligible.filter(
        recency * (frequency - 1) > lifespan * gap_multiplier
    ).select(
        "client_id",
        segment().alias("segment"),
        "last_order_date",
        "frequency",
        "monetary",
        recency.alias("silent_days"),
        share(lifespan, frequency - 1).alias("usual_pause_days"),
        prorate(
            F.col("monetary"), recency * (frequency - 1), lifespan * frequency
        ).alias("missed_revenue"),
    )


def segment_summary(metrics: DataFrame, as_of: date) -> DataFrame:
    """Aggregate `client_metrics` by segment: client count, revenue, mean frequency and mean recency on `as_of`."""
    segments = (
        score(metrics)
        .groupBy(segment().alias("segment"))
        .agg(
            F.count("*").alias("client_count"),
            money_sum("monetary").alias("revenue"),
            F.avg("frequency").alias("avg_frequency"),
            F.avg(F.datediff(F.lit(as_of), "last_order_date")).alias(
                "avg_recency_days"
            ),
        )
    )
    segments, totals = checkpoint_with_metrics(segments, revenue=F.sum("revenue"))
    revenue_share = share("revenue", F.lit(totals["revenue"])).alias("revenue_share")
    return segments.select(
        "segment",
        "client_count",
        "revenue",
        revenue_share,
        "avg_frequency",
        "avg_recency_days",
    )


def segment_migration(purchases: DataFrame, to_year: int) -> DataFrame:
    """Summarise segment transitions from the previous year to `to_year`; 'none' means no purchases that year."""
    years = {"from": to_year - 1, "to": to_year}
    both_years = Period(Period.year(to_year - 1).start, Period.year(to_year).end)
    monthly = client_months(both_years.filter(purchases)).withColumn(
        "year", F.year("month")
    )
    scored = score(metrics_from_months(monthly, ["year"]), ["year"])
    # Encode the segment as a number to allow a hash aggregate; a string would force a sort aggregate.
    clients = scored.groupBy("client_id").agg(
        *(
            F.expr(f"max({expr}) FILTER (WHERE year = {year})").alias(
                f"{prefix}_{name}"
            )
            for name, expr in (
                ("segment", "R * 100 + F * 10 + M"),
                ("revenue", "monetary"),
            )
            for prefix, year in years.items()
        )
    )
    segment_cols = [
        F.expr(f"coalesce(STRING({prefix}_segment), 'none')").alias(f"{prefix}_segment")
        for prefix in years
    ]
    revenue_aggs = [
        money_or_zero(F.sum(f"{prefix}_revenue")).alias(f"{prefix}_revenue")
        for prefix in years
    ]
    return clients.groupBy(*segment_cols).agg(
        F.count("*").alias("client_count"), *revenue_aggs
    )


def score_history(
    purchases: DataFrame, period: Period, trailing_months: int = 12
) -> DataFrame:
    """Score clients on the first day of each month in `period`, using the preceding `trailing_months` months.

    Returns one row per client and run of consecutive scoring dates with unchanged scores. `valid_to` is the
    first scoring date after the run, or null if the run is still open. All scoring dates are ranked in one job,
    from a single scan of the purchases.
    """
    if period.start.day != 1 or period.end.day != 1:
        raise ValueError("scoring must start and end on the first day of a month")
    if trailing_months < 1:
        raise ValueError("scores need at least one trailing month")
    year, month = divmod(
        period.start.year * 12 + period.start.month - 1 - trailing_months, 12
    )
    input_period = Period(
        date(year, month + 1, 1), date.fromordinal(period.end.toordinal() - 1)
    )
    first_month = month_number(F.lit(period.start))
    last_month = month_number(F.lit(period.end))

    order_month = month_number("month")
    score_months = F.sequence(
        F.greatest(order_month + 1, first_month),
        F.least(order_month + trailing_months, last_month),
    )
    # Repartition by client first so the rows can be exploded and aggregated without another shuffle.
    monthly = (
        client_months(input_period.filter(purchases))
        .repartition("client_id")
        .withColumn("scoring", F.explode(score_months))
    )
    metrics = metrics_from_months(monthly, ["scoring"]).drop("first_order_date")

    # Gaps and islands: month minus row number is constant across consecutive months with the same scores.
    run_id = F.col("scoring") - F.row_number().over(
        Window.partitionBy("client_id", *SCORES).orderBy("scoring")
    )
    runs = (
        score(metrics, ["scoring"])
        .withColumn("run", run_id)
        .groupBy("client_id", *SCORES, "run")
    )
    valid_from = month_from_number(F.min("scoring"))
    valid_to = F.when(
        F.max("scoring") < last_month, month_from_number(F.max("scoring") + 1)
    )
    history = runs.agg(valid_from.alias("valid_from"), valid_to.alias("valid_to"))
    return history.select("client_id", "valid_from", "valid_to", *SCORES)
