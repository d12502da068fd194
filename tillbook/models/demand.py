"""Product demand models: weekly forecasts and the effect of discounts on quantity."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.calendar import purchase_date
from tillbook.params import Period
from tillbook.scratch import checkpoint_with_metrics

# Candidate half-lives for exponential smoothing, in weeks.
HALF_LIVES = (1, 2, 3, 5, 8, 13)

# Fitted values closer to 0 than this are treated as floating-point noise.
_EPSILON = 1e-9


def _smoothed_level_sql(half_life: int, origin: int) -> str:
    """Build SQL for the exponentially weighted mean weekly quantity as of `origin` weeks before the cutoff.

    Weeks without sales don't need to be zero-filled: they add nothing to the sum, and the sum of
    all weights since the product's first sale has a closed form.
    """
    decay = 0.5 ** (1 / half_life)
    history_filter = f"FILTER (WHERE age >= {origin})"
    total_weight = (
        f"(1 - pow({decay}D, max(age) {history_filter} - {origin} + 1)) / {1 - decay}D"
    )
    return f"sum(quantity * pow({decay}D, age - {origin})) {history_filter} / ({total_weight})"


def forecast(purchases: DataFrame, cutoff: date, weeks: int = 4) -> DataFrame:
    """Forecast each product's weekly quantity for the `weeks` weeks after `cutoff`.

    Uses exponential smoothing. Each of `HALF_LIVES` is backtested on the last `weeks` weeks up to the
    cutoff, for all products in one pass, and the one with the lowest absolute error is selected. The
    result also includes `actual_quantity` and `last_quantity`, the quantity in the week ending at the cutoff.
    """
    if weeks < 1:
        raise ValueError("a forecast must cover at least one week")
    age = F.floor(F.datediff(F.lit(cutoff), purchase_date()) / 7).alias("age")
    purchases = Period.until(cutoff + timedelta(weeks=weeks)).filter(purchases)
    weekly_sales = purchases.groupBy("product_id", age).agg(
        F.sum("quantity").alias("quantity")
    )

    def weekly_quantities_sql(ages: range) -> str:
        return (
            f"array({', '.join(f'sum(IF(age = {age}, quantity, 0))' for age in ages)})"
        )

    products = weekly_sales.groupBy("product_id").agg(
        F.expr(
            f"array({', '.join(_smoothed_level_sql(half_life, 0) for half_life in HALF_LIVES)}) AS levels"
        ),
        F.expr(
            f"array({', '.join(_smoothed_level_sql(half_life, weeks) for half_life in HALF_LIVES)}) AS trial_levels"
        ),
        F.expr(f"{weekly_quantities_sql(range(weeks))} AS recent"),
        F.expr(f"{weekly_quantities_sql(range(-1, -weeks - 1, -1))} AS coming"),
    )
    error_exprs = {
        str(index): F.expr(
            f"sum({' + '.join(f'abs(trial_levels[{index}] - recent[{w}])' for w in range(weeks))})"
        )
        for index in range(len(HALF_LIVES))
    }
    products, errors = checkpoint_with_metrics(
        products.filter("levels[0] IS NOT NULL"), **error_exprs
    )
    best_index = min(error_exprs, key=lambda index: errors[index] or 0.0)
    return products.selectExpr(
        "*", "posexplode(coming) AS (week, actual_quantity)"
    ).selectExpr(
        "product_id",
        f"DATE '{cutoff}' + (7 * week + 1) AS week_start",
        f"round(levels[{best_index}], 6) AS forecast_quantity",
        "actual_quantity",
        "recent[0] AS last_quantity",
    )


def forecast_quality(forecasts: DataFrame) -> DataFrame:
    """Return one row with the absolute error, its last-week baseline, and the ratio of forecast to actual totals."""
    return forecasts.selectExpr(
        "count(*) AS forecasts",
        "sum(abs(forecast_quantity - actual_quantity)) AS absolute_error",
        "DOUBLE(sum(abs(last_quantity - actual_quantity))) AS naive_absolute_error",
        "try_divide(sum(forecast_quantity), sum(actual_quantity)) AS total_ratio",
    )


def discount_response(purchases: DataFrame, min_rows: int = 10) -> DataFrame:
    """Fit a least-squares regression of log quantity on discount rate for each product.

    A product needs at least `min_rows` priced rows, including both discounted and full-price ones. The
    moments are partially aggregated before the shuffle, so a product's rows are never collected in one task.
    """
    observations = purchases.filter(
        "price_per_item > 0 AND discount_per_item IS NOT NULL"
    ).selectExpr(
        "product_id",
        "DOUBLE(discount_per_item) / DOUBLE(price_per_item) AS x",
        "ln(quantity) AS y",
    )
    fits = observations.groupBy("product_id").agg(
        F.count("*").alias("row_count"),
        F.expr("min(x) = 0 AND max(x) > 0").alias("mixed"),
        F.expr("IF(min(y) = max(y), 0, regr_slope(y, x))").alias("slope"),
        F.expr("IF(min(y) = max(y), min(y), regr_intercept(y, x))").alias("intercept"),
        F.expr(
            "IF(min(y) = max(y), NULL, pow(regr_slope(y, x), 2) * var_pop(x) / var_pop(y))"
        ).alias("r_squared"),
    )
    result_exprs = [
        f"IF(abs({name}) < {_EPSILON}, 0, {name}) AS {name}"
        for name in ("slope", "intercept", "r_squared")
    ]
    return fits.filter(f"mixed AND row_count >= {min_rows}").selectExpr(
        "product_id", "row_count", *result_exprs
    )
