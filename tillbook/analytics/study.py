"""Annual sales study: the data for every dashboard chart and the findings derived from it.

All charts share one long-format table that a BI tool can filter and pivot. Each row holds the `value`
for one `chart`, `label` and `metric`. Charts are grouped into sales, clients and assortment sections.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.analytics import assortment, clients, cohorts, rfm, sales
from tillbook.analytics.activity import client_months, product_periods
from tillbook.params import Period
from tillbook.scratch import checkpoint

TOP_PRODUCTS = 10

# Each finding is the label at which a chart's metric is highest (1) or lowest (-1).
FINDINGS = {
    "best_month": ("sales_by_month", "revenue", 1),
    "weakest_month": ("sales_by_month", "revenue", -1),
    "fastest_growing_month": ("sales_by_month", "growth", 1),
    "best_weekday": ("sales_by_weekday", "revenue", 1),
    "best_hour": ("sales_by_hour", "revenue", 1),
    "costliest_discount_band": ("sales_by_discount_band", "discount_given", 1),
    "leading_gender": ("sales_by_gender", "revenue", 1),
    "most_valuable_segment": ("rfm_segments", "revenue_share", 1),
    "best_month_for_new_clients": ("new_clients", "client_count", 1),
    "worst_month_for_lapses": ("lapsed_clients", "client_count", 1),
    "core_of_the_range": ("abc_xyz_matrix", "revenue_share", 1),
    "most_crowded_class": ("abc_xyz_matrix", "product_count", 1),
    "best_product": ("top_products", "revenue", 1),
}


def build_charts(purchases: DataFrame, year: int) -> DataFrame:
    """Build the chart data for `year`. Earlier purchases are used to compute growth and identify new clients."""
    period = Period.year(year)
    charts = [
        *_sales_charts(purchases, period),
        *_clients(purchases, period),
        *_assortment_charts(period.filter(purchases)),
    ]
    return reduce(DataFrame.union, charts)


def extract_findings(study_charts: DataFrame) -> DataFrame:
    """Evaluate the `FINDINGS` rules, returning rows in the `build_charts` schema with chart name 'findings'."""
    rules = F.array(
        *(
            F.expr(f"struct({name!r}, {', '.join(map(repr, rule))})")
            for name, rule in FINDINGS.items()
        )
    )
    rules = study_charts.sparkSession.range(1).select(
        F.inline(rules).alias("finding", "chart", "metric", "sign")
    )
    candidates = study_charts.join(F.broadcast(rules), ["chart", "metric"])
    best = candidates.groupBy("section", "finding").agg(
        F.expr("min(struct(-sign * value, label, value)) AS best")
    )
    return best.selectExpr(
        "section",
        "'findings' AS chart",
        "best.label",
        "finding AS metric",
        "best.value",
    )


def _unpivot_chart(
    df: DataFrame, section: str, chart_sql: str, label_sql: str, *metrics: str
) -> DataFrame:
    """Unpivot the `metrics` columns of `df`; `chart_sql` and `label_sql` are SQL expressions."""
    stack_args = ", ".join(f"'{name}', DOUBLE({name})" for name in metrics)
    return df.selectExpr(
        f"'{section}' AS section",
        f"{chart_sql} AS chart",
        f"STRING({label_sql}) AS label",
        f"stack({len(metrics)}, {stack_args}) AS (metric, value)",
    ).filter("chart IS NOT NULL AND value IS NOT NULL")


def _sales_charts(purchases: DataFrame, period: Period) -> list[DataFrame]:
    with_prior_year = Period(
        Period.year(period.start.year - 1).start, period.end
    ).filter(purchases)
    rollup = sales.calendar_rollup(with_prior_year, ("month", "quarter", "year"))
    rollup = rollup.filter(F.col("period_start") >= period.start)

    audience = sales.by_gender_and_time(period.filter(purchases))
    dimension_sql = """CASE WHEN weekday = 'all' AND hour_of_day = 'all' AND gender_group != 'all' THEN 'gender'
                            WHEN gender_group = 'all' AND hour_of_day = 'all' AND weekday != 'all' THEN 'weekday'
                            WHEN gender_group = 'all' AND weekday = 'all' AND hour_of_day != 'all' THEN 'hour' END"""
    label_sql = (
        "coalesce(nullif(gender_group, 'all'), nullif(weekday, 'all'), hour_of_day)"
    )

    metrics = ("quantity", "revenue", "discount_given")
    bands = (
        sales.discount_depth(period.filter(purchases))
        .groupBy("band")
        .agg(*(F.sum(m).alias(m) for m in metrics))
    )
    return [
        _unpivot_chart(
            rollup, "sales", "'sales_by_' || scale", "period_start", *rollup.columns[2:]
        ),
        _unpivot_chart(
            audience,
            "sales",
            f"'sales_by_' || {dimension_sql}",
            label_sql,
            "row_count",
            "client_count",
            "revenue",
        ),
        _unpivot_chart(bands, "sales", "'sales_by_discount_band'", "band", *metrics),
    ]


def _clients(purchases: DataFrame, period: Period) -> list[DataFrame]:
    history = checkpoint(client_months(Period.until(period.end).filter(purchases)))
    in_year = period.holds(F.col("month"))
    statuses = clients.lifecycle(history).filter(in_year)
    segments = rfm.segment_summary(
        rfm.metrics_from_months(history.filter(in_year)), period.end
    )
    triangle = checkpoint(cohorts.build_cohort_triangle(history.filter(in_year)))
    label_sql = "format_string('%s+%02d', left(STRING(cohort), 7), month_offset)"
    return [
        _unpivot_chart(
            statuses,
            "clients",
            "status || '_clients'",
            "month",
            "client_count",
            "revenue",
        ),
        _unpivot_chart(
            segments, "clients", "'rfm_segments'", "segment", *segments.columns[1:]
        ),
        _unpivot_chart(
            cohorts.retention(triangle),
            "clients",
            "'cohort_retention'",
            label_sql,
            "active_clients",
            "retention",
        ),
        _unpivot_chart(
            cohorts.cumulative_ltv(triangle),
            "clients",
            "'cohort_ltv'",
            label_sql,
            "revenue",
            "ltv",
        ),
    ]


def _assortment_charts(purchases: DataFrame) -> list[DataFrame]:
    monthly_sales = checkpoint(product_periods(purchases, "month"))
    matrix = assortment.matrix(assortment.classify(monthly_sales, require_total=False))
    totals = monthly_sales.groupBy("product_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity")
    )
    top_products = totals.orderBy(F.desc("revenue"), "product_id").limit(TOP_PRODUCTS)
    return [
        _unpivot_chart(
            matrix,
            "assortment",
            "'abc_xyz_matrix'",
            "abc_total_price || xyz_category",
            *matrix.columns[2:],
        ),
        _unpivot_chart(
            top_products,
            "assortment",
            "'top_products'",
            "product_id",
            "revenue",
            "quantity",
        ),
    ]
