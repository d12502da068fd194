"""Sales over time: KPI rollups, demographic breakdowns, discount depth and the revenue bridge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.analytics.activity import product_periods, sales_days
from tillbook.functions.calendar import (
    SCALES,
    explode_scales,
    month_from_number,
    month_number,
    period_start,
    purchase_month,
)
from tillbook.functions.money import (
    amount_sum,
    average,
    to_cents,
    money_or_zero,
    money_sum,
    or_zero,
    prorate,
    share,
)
from tillbook.scratch import checkpoint_with_metrics

ALL = "all"
NO_DISCOUNT_BAND = -1


def daily_totals(purchases: DataFrame) -> DataFrame:
    """Aggregate sales by `day` and the `previous_day` on which the same client or product was seen.

    A client or product first appears in a period on the one day whose `previous_day` is null or before the period.
    This table, whose size is bounded by the date range, therefore gives exact distinct counts for any period
    using only sums; see `kpi_aggregates`.
    """
    date_cols = ["day", "previous_day"]
    clients = sales_days(purchases, "client_id").groupBy(*date_cols)
    clients = clients.agg(
        F.count("*").alias("orders"),
        F.sum("quantity").alias("quantity"),
        money_sum("revenue").alias("revenue"),
    )
    products = (
        sales_days(purchases, "product_id")
        .groupBy(*date_cols)
        .agg(F.count("*").alias("products"))
    )
    return clients.unionByName(products, allowMissingColumns=True)


def kpi_aggregates(start_col: str) -> list[Column]:
    """Return KPI aggregate expressions over `daily_totals` for days on or after the date in `start_col`."""
    period_filter = f"FILTER (WHERE day >= {start_col})"
    first_seen_filter = f"FILTER (WHERE day >= {start_col} AND (previous_day IS NULL OR previous_day < {start_col}))"
    revenue = F.expr(f"sum(revenue) {period_filter}")
    orders = F.expr(f"sum(orders) {period_filter}")
    return [
        money_or_zero(revenue).alias("revenue"),
        F.expr(f"coalesce(sum(quantity) {period_filter}, 0)").alias("quantity"),
        or_zero(orders).alias("orders"),
        F.expr(f"coalesce(sum(orders) {first_seen_filter}, 0)").alias("client_count"),
        F.expr(f"coalesce(sum(products) {first_seen_filter}, 0)").alias(
            "product_count"
        ),
        average(revenue, orders).alias("avg_order_value"),
    ]


def calendar_rollup(
    purchases: DataFrame, scales: tuple[str, ...] = SCALES
) -> DataFrame:
    """Return revenue, orders, buyers, products sold and growth per calendar period at each granularity in `scales`."""
    daily = daily_totals(purchases).select("*", explode_scales(F.col("day"), scales))
    periods = daily.groupBy("scale", "period_start").agg(
        *kpi_aggregates("period_start")
    )
    window = Window.partitionBy("scale").orderBy("period_start")
    is_consecutive = F.lag("period_start").over(window) == period_start(
        F.date_sub("period_start", 1), F.col("scale")
    )
    prev_revenue = F.lag("revenue").over(window)
    return periods.withColumn(
        "growth",
        F.when(is_consecutive, share(F.col("revenue") - prev_revenue, prev_revenue)),
    )


def by_gender_and_time(purchases: DataFrame) -> DataFrame:
    """Aggregate purchases, distinct buyers and revenue by gender, weekday and hour, with subtotals labelled 'all'.

    A cube with a distinct count would shuffle each purchase eight times. Instead, sums are cubed from
    a few hundred pre-aggregated rows, and buyers are counted from a bitmask of their purchase hours.
    """
    gender_expr = "CASE WHEN gender IN ('M', 'm') THEN 'M' WHEN gender IN ('F', 'f') THEN 'F' ELSE 'unknown' END"
    sales = purchases.selectExpr(
        "client_id",
        "total_price",
        f"{gender_expr} AS gender_group",
        "STRING(weekday(purchase_datetime) + 1) AS weekday",
        "hour(purchase_datetime) AS hour",
    )

    def with_subtotals(df: DataFrame, *col_names: str) -> DataFrame:
        for name in col_names:
            df = df.withColumn(name, F.explode(F.array(name, F.lit(ALL))))
        return df

    dims = ["gender_group", "weekday"]
    keys = ["gender_group", "weekday", "hour_of_day"]
    hourly = sales.groupBy(*dims, "hour").agg(
        F.count("*").alias("row_count"), amount_sum("total_price").alias("revenue")
    )
    hourly = with_subtotals(
        hourly.withColumn("hour_of_day", F.format_string("%02d", "hour")), *keys
    )
    totals = hourly.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"), money_sum("revenue").alias("revenue")
    )

    masks = (
        sales.groupBy("client_id", *dims)
        .agg(F.expr("bit_or(shiftleft(1, hour)) AS hours"))
        .repartition("client_id")
    )
    masks = (
        with_subtotals(masks, *dims)
        .groupBy("client_id", *dims)
        .agg(F.bit_or("hours").alias("hours"))
    )
    hour_aggs = [
        F.expr(f"sum(bit_get(hours, {hour})) AS `{hour:02d}`") for hour in range(24)
    ]
    buyers = (
        masks.groupBy(*dims)
        .agg(*hour_aggs, F.count("*").alias(ALL))
        .unpivot(dims, None, keys[2], "client_count")
    )
    return totals.join(buyers, keys).select(
        *keys, "row_count", "client_count", "revenue"
    )


def discount_depth(purchases: DataFrame) -> DataFrame:
    """Aggregate monthly sales and discount cost by discount band, rounded up to a multiple of 10 percent.

    Rows with a null discount or a zero price are assigned to `NO_DISCOUNT_BAND`.
    """
    price_cents = to_cents("price_per_item")
    tenths = F.call_function(
        "div",
        to_cents("discount_per_item") * 10 + price_cents - 1,
        F.nullif(price_cents, F.lit(0)),
    )
    band = F.coalesce(tenths * 10, F.lit(NO_DISCOUNT_BAND)).cast("int")
    return purchases.groupBy(purchase_month().alias("month"), band.alias("band")).agg(
        F.count("*").alias("row_count"),
        F.sum("quantity").alias("quantity"),
        money_sum(F.expr("price_per_item * quantity")).alias("list_value"),
        amount_sum("total_price").alias("revenue"),
        money_or_zero(F.expr("sum(discount_per_item * quantity)")).alias(
            "discount_given"
        ),
    )


def revenue_bridge(purchases: DataFrame) -> DataFrame:
    """Decompose month-over-month revenue change into product entry, product exit, volume and price effects.

    The volume effect is a product's change in quantity valued at the previous month's price. The
    price effect is the residual, so the components reconcile to the cent.
    """
    sales = product_periods(purchases, "month").withColumn(
        "month", month_number("period_start")
    )
    lag_window = Window.partitionBy("product_id").orderBy("month").rangeBetween(-1, -1)
    sales = sales.withColumns(
        {
            f"old_{name}": F.first(name).over(lag_window)
            for name in ("quantity", "revenue")
        }
    )
    volume_effect = prorate(
        F.col("old_revenue"), F.expr("quantity - old_quantity"), F.col("old_quantity")
    )
    monthly = sales.groupBy("month").agg(
        money_sum("revenue").alias("revenue"),
        money_sum(F.expr("IF(old_quantity IS NULL, revenue, 0)")).alias("entered"),
        money_sum("old_revenue").alias("continued"),
        money_sum(volume_effect).alias("volume"),
    )
    monthly, bounds = checkpoint_with_metrics(
        monthly, first=or_zero(F.min("month")), last=or_zero(F.max("month"))
    )
    spine = purchases.sparkSession.range(
        bounds["first"] + 1, bounds["last"] + 1
    ).selectExpr("INT(id) AS month")
    prev_revenue = monthly.selectExpr("month + 1 AS month", "revenue AS previous")
    bridge = (
        spine.join(monthly, "month", "left")
        .join(prev_revenue, "month", "left")
        .fillna(0)
    )
    component_exprs = {
        "previous_revenue": "previous",
        "entered": "entered",
        "exited": "previous - continued",
        "volume_effect": "volume",
        "price_effect": "revenue - entered - continued - volume",
        "revenue": "revenue",
    }
    component_cols = [
        money_or_zero(F.expr(expr)).alias(name)
        for name, expr in component_exprs.items()
    ]
    return bridge.select(
        month_from_number(F.col("month")).alias("month"), *component_cols
    )
