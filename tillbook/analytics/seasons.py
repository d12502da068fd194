"""Product seasonality and promotion uplift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.analytics.activity import product_periods
from tillbook.functions.calendar import month_number, period_start, purchase_date
from tillbook.functions.money import MONEY, amount_sum, average, money_sum

# Correlations smaller than this in absolute value are treated as floating-point error.
_EPSILON = 1e-9


def seasonality(purchases: DataFrame, min_months: int = 24) -> DataFrame:
    """Return each product's mean revenue and seasonal index by month of year, with its lag-12 autocorrelation.

    A product's series runs from its first through its last month with a sale, with gaps zero-filled. It must
    span at least `min_months` and have positive total revenue. `year_correlation` is the Pearson correlation
    between the series and its 12-month lag, or null if either is constant. The series is not detrended.
    """
    if min_months < 12:
        raise ValueError("a seasonal profile takes at least twelve months")
    window = Window.partitionBy("product_id")
    sales = product_periods(purchases, "month").withColumn(
        "sold_in", month_number("period_start")
    )
    series_length = F.max("sold_in").over(window) - F.min("sold_in").over(window) + 1
    sales = sales.withColumns(
        {
            "until": F.coalesce(
                F.lead("sold_in").over(window.orderBy("sold_in")) - 1, "sold_in"
            ),
            "counts": (series_length >= min_months)
            & (F.sum("revenue").over(window) > 0),
        }
    )
    series = sales.filter("counts").withColumn(
        "month", F.explode(F.sequence("sold_in", "until"))
    )
    series = series.withColumn("revenue", F.expr("IF(month = sold_in, revenue, 0)"))
    series = series.withColumn(
        "earlier", F.lag("revenue", 12).over(window.orderBy("month"))
    )
    series = series.withColumn("later", F.expr("IF(earlier IS NULL, NULL, revenue)"))
    std_product = F.stddev_pop("earlier").over(window) * F.stddev_pop("later").over(
        window
    )
    series = series.withColumn(
        "correlation",
        F.try_divide(F.covar_pop("earlier", "later").over(window), std_product),
    )

    monthly_means = series.groupBy(
        "product_id", F.expr("pmod(month, 12) + 1").alias("month_of_year")
    ).agg(
        F.expr("DOUBLE(sum(revenue)) / count(*)").alias("mean_revenue"),
        F.max("correlation").alias("correlation"),
    )
    return monthly_means.select(
        "product_id",
        "month_of_year",
        "mean_revenue",
        (F.col("mean_revenue") / F.avg("mean_revenue").over(window)).alias(
            "seasonal_index"
        ),
        F.expr(f"IF(abs(correlation) < {_EPSILON}, 0, correlation)").alias(
            "year_correlation"
        ),
    )


def promotions(
    purchases: DataFrame, min_discount_pct: int = 10, baseline_weeks: int = 8
) -> DataFrame:
    """Detect each product's promotions and compute their quantity and revenue uplift over the baseline.

    A promotion is a run of consecutive weeks whose discounts are at least `min_discount_pct` percent of sales
    at list price. The baseline is the non-promoted weeks among the preceding `baseline_weeks`, excluding
    weeks without sales. If there are none, `extra_quantity` and `extra_revenue` are null.
    """
    if baseline_weeks < 1:
        raise ValueError("a baseline takes at least one week")
    weekly = purchases.groupBy(
        "product_id", period_start(purchase_date(), "week").alias("week")
    ).agg(
        F.sum("quantity").alias("quantity"),
        amount_sum("total_price").alias("revenue"),
        F.expr("sum(coalesce(discount_per_item, 0) * quantity)").alias(
            "discount_given"
        ),
        F.expr("sum(price_per_item * quantity)").alias("listed"),
    )
    is_promoted = F.expr(
        f"discount_given > 0 AND discount_given * 100 >= listed * {min_discount_pct:d}"
    )
    weekly = weekly.withColumns({"day": F.unix_date("week"), "promoted": is_promoted})

    window = Window.partitionBy("product_id").orderBy("day")
    lookback = window.rangeBetween(-7 * baseline_weeks, -1)
    sum_exprs = {
        "usual_weeks": "1",
        "usual_quantity": "quantity",
        "usual_revenue": "revenue",
    }
    baseline_sums = {
        name: F.sum(F.expr(f"IF(promoted, 0, {expr})")).over(lookback)
        for name, expr in sum_exprs.items()
    }
    # Gaps and islands: day minus 7 * row number is constant across consecutive weeks.
    run_id = F.col("day") - 7 * F.row_number().over(window)
    runs = (
        weekly.withColumns(baseline_sums).filter("promoted").withColumn("run", run_id)
    )
    runs = runs.groupBy("product_id", "run").agg(
        F.min("week").alias("start_week"),
        F.count("*").cast("int").alias("weeks"),
        F.sum("quantity").alias("quantity"),
        *(money_sum(metric).alias(metric) for metric in ("revenue", "discount_given")),
        *(F.min_by(name, "day").alias(name) for name in sum_exprs),
    )

    def compute_uplift(metric: str) -> Column:
        scaled_uplift = F.expr(
            f"{metric} * INT(usual_weeks) - weeks * CAST(usual_{metric} AS {MONEY})"
        )
        return average(scaled_uplift, "usual_weeks").alias(f"extra_{metric}")

    baseline_size = F.expr("INT(coalesce(usual_weeks, 0))").alias("baseline_weeks")
    return runs.select(
        "*", baseline_size, compute_uplift("quantity"), compute_uplift("revenue")
    ).drop("run", *sum_exprs)
