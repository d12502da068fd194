"""ABC/XYZ analysis: classify products by sales contribution and variability.

ABC classifies products by their cumulative share of a total, in descending order. XYZ classifies them
by the coefficient of variation of their revenue across calendar periods with sales.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.analytics.activity import product_periods
from tillbook.functions.calendar import (
    SCALES,
    explode_scales,
    date_literal,
    month_number,
    purchase_date,
)
from tillbook.functions.money import (
    to_cents,
    from_cents,
    money_or_zero,
    money_sum,
    or_zero,
    share,
)
from tillbook.functions.variation import (
    VOLATILE_CLASS,
    XYZ_INVERSE_CV_THRESHOLDS,
    sums_of_squares,
    coefficient_of_variation,
    xyz_class,
)
from tillbook.operators.ranking import pareto_classes
from tillbook.operators.running import with_cumulative_share
from tillbook.operators.skew import estimate_task_count
from tillbook.params import Period
from tillbook.scratch import checkpoint, checkpoint_with_metrics

# Class A covers cumulative shares up to 80%, B up to 95%, and C the rest.
ABC_CLASSES = ("A", "B", "C")
ABC_PERCENTS = (80, 95)

# Minimum number of periods with sales needed to compute variation. Products with fewer are not classified.
MIN_PERIODS = 2


def product_stats(period_sales: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute totals and variability for each classifiable product from the output of `product_periods`.

    `active_months` counts periods with sales, regardless of their granularity.
    """
    return _aggregate_product_series(period_sales, group_cols).select(
        *group_cols,
        "product_id",
        "total_quantity",
        "total_revenue",
        "discount",
        coefficient_of_variation("active_months").alias("variation_coefficient"),
        xyz_class("active_months").alias("xyz_category"),
        "active_months",
    )


def classify(
    period_sales: DataFrame, group_cols: Sequence[str] = (), require_total: bool = True
) -> DataFrame:
    """Assign ABC classes by quantity and by revenue, and an XYZ class, from the output of `product_periods`.

    Each `group_cols` group is classified independently. Shares are undefined when the total is zero,
    which raises an error, or yields a null class if `require_total` is False.
    """
    measures = {
        "abc_quantity": F.col("total_quantity"),
        "abc_total_price": to_cents("total_revenue"),
    }
    classified = pareto_classes(
        product_stats(period_sales, group_cols), measures, ABC_PERCENTS, group_cols
    )
    on_zero_total = (
        F.raise_error("ABC classes need a grand total above zero")
        if require_total
        else F.lit(None)
    )
    return classified.select(
        *group_cols,
        "product_id",
        "total_quantity",
        "total_revenue",
        "discount",
        "variation_coefficient",
        *(F.coalesce(_abc_label(name), on_zero_total).alias(name) for name in measures),
        "xyz_category",
        "active_months",
    )


def abc_xyz(purchases: DataFrame, scale: str = "month") -> DataFrame:
    """Build the ABC/XYZ dataset from `purchases`, measuring variability at granularity `scale`."""
    return classify(product_periods(purchases, scale))


def sales_at_all_scales(purchases: DataFrame) -> DataFrame:
    """Roll up each product's daily sales by day, week, month, quarter and year."""
    amounts = {
        "discount": to_cents("discount_per_item"),
        "revenue": to_cents("total_price"),
    }
    daily_sales = purchases.groupBy("product_id", purchase_date().alias("day")).agg(
        F.sum("quantity").alias("quantity"),
        *(F.sum(amount).alias(name) for name, amount in amounts.items()),
    )
    # Repartition by product before exploding by scale to avoid shuffling the exploded rows.
    # A partition holds all periods of its products, so the partition count grows with the purchase count.
    num_partitions = estimate_task_count(daily_sales, purchases.count() * len(SCALES))
    exploded = daily_sales.repartition(num_partitions, "product_id").select(
        "*", explode_scales(F.col("day"))
    )
    return exploded.groupBy("scale", "product_id", "period_start").agg(
        F.sum("quantity").alias("quantity"),
        *(from_cents(F.sum(name)).alias(name) for name in amounts),
    )


def cumulative_shares(purchases: DataFrame, scale: str = "month") -> DataFrame:
    """Compute the cumulative shares underlying the ABC classes, and the revenue rank, for Pareto curves."""
    totals = _aggregate_product_series(product_periods(purchases, scale)).select(
        "product_id", "total_quantity", "total_revenue"
    )
    shares = with_cumulative_share(
        checkpoint(totals), "total_quantity", "quantity_cumulative"
    )
    shares = with_cumulative_share(
        checkpoint(shares), "total_revenue", "revenue_cumulative", rank="revenue_rank"
    )
    return shares.select(
        *totals.columns, "quantity_cumulative", "revenue_cumulative", "revenue_rank"
    )


def xyz_with_idle_months(purchases: DataFrame, period: Period) -> DataFrame:
    """Compute XYZ classes both over active months and over all months since the product's first sale.

    A product that sold the same amount twice and never again is X over active months but Z over all months.
    """
    all_months = month_number(F.lit(period.end)) - month_number("first_period") + 1
    stats = _aggregate_product_series(
        product_periods(period.filter(purchases), "month")
    ).withColumn("all_months", all_months)
    return stats.select(
        "product_id",
        "active_months",
        F.expr("all_months - active_months").alias("idle_months"),
        coefficient_of_variation("active_months").alias("variation_active"),
        coefficient_of_variation("all_months").alias("variation_all"),
        xyz_class("active_months").alias("xyz_active"),
        xyz_class("all_months").alias("xyz_all"),
    )


def matrix(classified: DataFrame) -> DataFrame:
    """Aggregate the ABC/XYZ dataset into a 3x3 matrix of revenue class by XYZ class, including empty cells."""
    keys = ["abc_total_price", "xyz_category"]
    cells = classified.groupBy(*keys).agg(
        F.count("*").alias("product_count"),
        F.sum("total_quantity").alias("quantity"),
        money_sum("total_revenue").alias("revenue"),
    )
    cells, totals = checkpoint_with_metrics(cells, revenue=F.sum("revenue"))
    grid = classified.sparkSession.range(1).select(
        F.explode(F.lit(list(ABC_CLASSES))).alias(keys[0])
    )
    grid = grid.withColumn(
        keys[1], F.explode(F.lit([*XYZ_INVERSE_CV_THRESHOLDS, VOLATILE_CLASS]))
    )
    return grid.join(F.broadcast(cells), keys, "left").select(
        *keys,
        or_zero("product_count").alias("product_count"),
        or_zero("quantity").alias("quantity"),
        money_or_zero("revenue").alias("revenue"),
        or_zero(share("revenue", F.lit(totals["revenue"]))).alias("revenue_share"),
    )


def class_migration(purchases: DataFrame) -> DataFrame:
    """Return products whose ABC revenue class changed from the previous quarter.

    Each quarter is classified independently. Products that cannot be classified in a quarter get 'none'.
    """
    monthly_sales = product_periods(purchases, "month")
    quarterly_sales = monthly_sales.groupBy(
        F.trunc("period_start", "quarter").alias("quarter"), "product_id"
    ).agg(
        money_sum("revenue").alias("revenue"),
        (F.count("*") >= MIN_PERIODS).alias("classed"),
    )
    quarterly_sales, bounds = checkpoint_with_metrics(
        quarterly_sales, first=F.min("quarter"), last=F.max("quarter")
    )
    # Unclassifiable products get 0, which does not affect the class boundaries, so they need no separate branch.
    eligible_revenue = F.when(F.col("classed"), to_cents("revenue")).otherwise(0)
    quarterly_sales = pareto_classes(
        quarterly_sales, {"abc": eligible_revenue}, ABC_PERCENTS, ["quarter"]
    )
    stacked = quarterly_sales.select(
        "product_id",
        "revenue",
        F.when(F.col("classed"), F.col("abc")).alias("abc"),
        F.expr("stack(2, quarter, true, add_months(quarter, 3), false)").alias(
            "quarter", "is_current"
        ),
    )
    in_range = stacked.filter(
        F.col("quarter").between(
            date_literal(bounds["first"]) + 1, date_literal(bounds["last"])
        )
    )
    transitions = in_range.groupBy("quarter", "product_id").agg(
        *(
            F.expr(f"max({name}) FILTER (WHERE {condition})").alias(f"{prefix}_{name}")
            for name in ("abc", "revenue")
            for prefix, condition in (
                ("previous", "NOT is_current"),
                ("current", "is_current"),
            )
        )
    )
    return transitions.filter("previous_abc IS DISTINCT FROM current_abc").select(
        "quarter",
        "product_id",
        F.coalesce(_abc_label("previous_abc"), F.lit("none")).alias("previous_class"),
        F.coalesce(_abc_label("current_abc"), F.lit("none")).alias("current_class"),
        money_or_zero("previous_revenue").alias("previous_revenue"),
        money_or_zero("current_revenue").alias("current_revenue"),
    )


def _aggregate_product_series(
    period_sales: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate period sales by product, keeping products with sales in at least `MIN_PERIODS` periods."""
    stats = period_sales.groupBy(*group_cols, "product_id").agg(
        F.sum("quantity").alias("total_quantity"),
        money_sum("revenue").alias("total_revenue"),
        money_sum("discount").alias("discount"),
        F.count("*").alias("active_months"),
        F.min("period_start").alias("first_period"),
        *sums_of_squares("revenue"),
    )
    return stats.filter(F.col("active_months") >= MIN_PERIODS)


def _abc_label(class_index: str) -> Column:
    return F.get(F.lit(list(ABC_CLASSES)), class_index)
