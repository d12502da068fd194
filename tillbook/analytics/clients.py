"""Client activity: lifecycle status, active client counts, repurchase behaviour and entry products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.analytics.activity import orders
from tillbook.functions.calendar import (
    date_literal,
    month_from_number,
    month_number,
    purchase_date,
)
from tillbook.functions.money import (
    amount_sum,
    average,
    money_or_zero,
    money_sum,
    or_zero,
    share,
)
from tillbook.operators.skew import Lookup
from tillbook.scratch import checkpoint_with_metrics

LIFECYCLE_STATUSES = ("new", "retained", "returned", "lapsed")
ACTIVITY_WINDOWS = (1, 7, 30)


def lifecycle(monthly: DataFrame) -> DataFrame:
    """Return client counts, revenue and previous-month revenue per month and lifecycle status.

    Retained clients also bought in the previous month, returned clients only before that, and lapsed clients
    bought in the previous month but not the current one. `monthly` is the output of `client_months`.
    """
    monthly = monthly.select(
        "client_id", month_number("month").alias("month"), "revenue"
    )
    over_clause = "OVER (PARTITION BY client_id ORDER BY month)"
    monthly = monthly.selectExpr(
        "month",
        "revenue",
        f"month - lag(month) {over_clause} AS pause",
        f"lag(revenue) {over_clause} AS earlier_revenue",
        f"lead(month) {over_clause} IS DISTINCT FROM month + 1 AS lapses",
    )
    statuses = monthly.selectExpr("""stack(2,
                 month, CASE WHEN pause IS NULL THEN 'new' WHEN pause = 1 THEN 'retained' ELSE 'returned' END,
                 revenue, IF(pause = 1, earlier_revenue, NULL),
                 month + 1, IF(lapses, 'lapsed', NULL), NULL, revenue
           ) AS (month, status, revenue, previous_revenue)""").filter(
        "status IS NOT NULL"
    )
    totals = statuses.groupBy("month", "status").agg(
        F.count("*").alias("client_count"),
        money_sum("revenue").alias("revenue"),
        money_sum("previous_revenue").alias("previous_revenue"),
    )
    # All remaining clients lapse in the month after the data ends, so that month is the exclusive upper bound.
    totals, bounds = checkpoint_with_metrics(
        totals, first=or_zero(F.min("month")), end=or_zero(F.max("month"))
    )
    spine = monthly.sparkSession.range(bounds["first"], bounds["end"]).select(
        F.col("id").cast("int").alias("month"),
        F.explode(F.lit(list(LIFECYCLE_STATUSES))).alias("status"),
    )
    return spine.join(totals, ["month", "status"], "left").select(
        month_from_number(F.col("month")).alias("month"),
        "status",
        or_zero("client_count").alias("client_count"),
        money_or_zero("revenue").alias("revenue"),
        money_or_zero("previous_revenue").alias("previous_revenue"),
    )


def rolling_activity(purchases: DataFrame) -> DataFrame:
    """Return exact distinct client counts for each day over trailing 1-, 7- and 30-day windows.

    Each client is counted once, by their earliest order in the window. An order is the earliest from
    when the previous order drops out of the window until it drops out itself, so orders can be
    pre-aggregated by day and gap, and only those counts are exploded across the windows.
    """
    max_window_days = max(ACTIVITY_WINDOWS)
    gap_days = F.least(F.datediff("day", "previous_day"), F.lit(max_window_days)).alias(
        "pause"
    )
    counts = (
        orders(purchases)
        .groupBy(F.unix_date("day").alias("ordered_on"), gap_days)
        .count()
    )
    counts, bounds = checkpoint_with_metrics(
        counts, first=or_zero(F.min("ordered_on")), end=or_zero(F.max("ordered_on") + 1)
    )
    exploded = counts.selectExpr(
        "*", f"explode(sequence(0, {max_window_days - 1})) AS age"
    )
    active_counts = exploded.groupBy(
        F.expr("BIGINT(ordered_on + age)").alias("id")
    ).agg(
        *(
            F.expr(
                f"sum(count) FILTER (WHERE age < {days} AND age + pause >= {days})"
            ).alias(f"clients_{days}d")
            for days in ACTIVITY_WINDOWS
        )
    )
    calendar = purchases.sparkSession.range(bounds["first"], bounds["end"]).join(
        active_counts, "id", "left"
    )
    count_cols = [
        or_zero(f"clients_{days}d").alias(f"clients_{days}d")
        for days in ACTIVITY_WINDOWS
    ]
    daily = calendar.select(
        F.date_from_unix_date(F.col("id").cast("int")).alias("day"), *count_cols
    )
    return daily.withColumn(
        "stickiness", share("clients_1d", f"clients_{max_window_days}d")
    )


def repurchase_intervals(purchases: DataFrame, order_cap: int = 10) -> DataFrame:
    """Summarise the days between a client's consecutive orders, by order number.

    Order numbers from `order_cap` on are grouped into one row. The median and 90th percentile are exact:
    they are computed from a histogram of the intervals, whose size is bounded by the date range.
    """
    order_number = F.row_number().over(Window.partitionBy("client_id").orderBy("day"))
    repeat_orders = (
        orders(purchases).withColumn("number", order_number).filter("number > 1")
    )
    histogram = repeat_orders.groupBy(
        F.least("number", F.lit(order_cap)).alias("order_number"),
        F.datediff("day", "previous_day").alias("days"),
    ).agg(
        F.count("*").alias("gaps"),
        F.count_if(F.col("number") <= order_cap).alias("clients"),
    )
    window = Window.partitionBy("order_number")
    histogram = histogram.withColumns(
        {
            "up_to": F.sum("gaps").over(window.orderBy("days")),
            "total": F.sum("gaps").over(window),
        }
    )
    return histogram.groupBy("order_number").agg(
        F.sum("gaps").alias("gap_count"),
        F.sum("clients").alias("client_count"),
        F.expr("sum(gaps * days) / sum(gaps)").alias("mean_days"),
        F.expr("min(days) FILTER (WHERE up_to * 2 >= total)").alias("median_days"),
        F.expr("min(days) FILTER (WHERE up_to * 10 >= total * 9)").alias("p90_days"),
    )


def second_order_survival(purchases: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of time to second order for each quarterly cohort.

    Clients with no second order are censored at the dataset's last purchase date, not counted as churned.
    """
    second_order_date = F.expr(
        "min(day) FILTER (WHERE previous_day IS NOT NULL)"
    ).alias("second")
    date_aggs = (
        F.min("day").alias("first"),
        second_order_date,
        F.max("day").alias("last"),
    )
    clients = orders(purchases).groupBy("client_id").agg(*date_aggs)
    counts = clients.groupBy("first", "second").agg(
        F.count("*").alias("clients"), F.max("last").alias("last")
    )
    counts, bounds = checkpoint_with_metrics(counts, last=F.max("last"))
    duration = F.datediff(F.coalesce("second", date_literal(bounds["last"])), "first")
    events = counts.groupBy(
        F.trunc("first", "quarter").alias("cohort"), duration.alias("wait_days")
    ).agg(
        F.expr("sum(IF(second IS NULL, 0, clients))").alias("returned"),
        F.expr("sum(IF(second IS NULL, clients, 0))").alias("censored"),
    )
    window = Window.partitionBy("cohort")
    events = events.withColumn(
        "at_risk",
        F.expr("sum(returned + censored)").over(window.orderBy(F.desc("wait_days"))),
    )
    survival = F.product(F.expr("(at_risk - returned) / at_risk")).over(
        window.orderBy("wait_days")
    )
    return events.select(
        "cohort",
        "wait_days",
        "at_risk",
        "returned",
        "censored",
        survival.alias("survival"),
    )


def entry_product_value(purchases: DataFrame, window_days: int = 180) -> DataFrame:
    """Return repeat clients and revenue per first-order product, over each client's first `window_days` days.

    Clients whose window extends past the dataset's last purchase date are excluded.
    """
    if window_days < 1:
        raise ValueError("a client's window must be at least one day")
    first_date = F.min("day").over(Window.partitionBy("client_id"))
    in_window = F.datediff("day", "first") < window_days
    clients = (
        orders(purchases)
        .withColumn("first", first_date)
        .groupBy("client_id", F.col("first").alias("entry_date"))
    )
    clients = clients.agg(
        (F.count_if(in_window) > 1).alias("repeats"),
        money_sum(F.when(in_window, F.col("revenue"))).alias("revenue"),
        F.max("day").alias("last"),
    )
    clients, metrics = checkpoint_with_metrics(
        clients, clients=F.count("*"), last=F.max("last")
    )
    eligible = clients.filter(
        F.datediff(date_literal(metrics["last"]), "entry_date") >= window_days - 1
    ).drop("last")
    line_items = purchases.select(
        "client_id", purchase_date().alias("entry_date"), "product_id", "id"
    )
    entries = (
        Lookup(eligible, ["client_id", "entry_date"], metrics["clients"])
        .join(line_items)
        .drop("id")
        .distinct()
    )
    products = entries.groupBy("product_id").agg(
        F.count("*").alias("client_count"),
        F.count_if("repeats").alias("repeat_clients"),
        money_sum("revenue").alias("revenue"),
    )
    return products.withColumn("avg_revenue", average("revenue", "client_count"))


def product_summary(purchases: DataFrame) -> DataFrame:
    """Return first and last purchase, purchase days, quantity, revenue and latest price per client and product."""
    return purchases.groupBy("client_id", "product_id").agg(
        F.min("purchase_datetime").alias("first_purchase"),
        F.max("purchase_datetime").alias("last_purchase"),
        # The set is bounded by the date range and avoids the second shuffle of a distinct count.
        F.size(F.collect_set(purchase_date())).cast("long").alias("purchase_days"),
        F.sum("quantity").alias("quantity"),
        amount_sum("total_price").alias("revenue"),
        F.max_by("price_per_item", F.struct("purchase_datetime", "id")).alias(
            "last_price"
        ),
    )
