"""Client reports: lifetime value, segmentation and retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.analytics import clients, cohorts, cross_analysis, rfm
from tillbook.analytics.activity import client_months
from tillbook.incremental.batches import apply_new_purchases
from tillbook.incremental.client_summary import ClientSummary
from tillbook.incremental.ltv_table import LtvTable
from tillbook.params import DateLike, Period, parse_date
from tillbook.plans.defaults import (
    NEXT_YEAR_START,
    RUN_DATE,
    YEAR,
    YEAR_END,
    YEAR_START,
    open_store,
)
from tillbook.sources.tables import read_purchases


def rfm_base(
    spark: SparkSession, data_dir: str, *, run_date: DateLike = RUN_DATE
) -> DataFrame:
    """Compute each client's recency, frequency, monetary value and revenue rank."""
    return rfm.rfm_base(
        read_purchases(spark, data_dir), parse_date(run_date, "run date")
    )


def winback_candidates(
    spark: SparkSession, data_dir: str, *, run_date: DateLike = RUN_DATE
) -> DataFrame:
    """List top-spending clients who are overdue given their usual purchase interval, with missed revenue to date."""
    return rfm.overdue_clients(
        read_purchases(spark, data_dir), parse_date(run_date, "run date")
    )


def rfm_segment_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DateLike = YEAR_START,
    end: DateLike = YEAR_END,
) -> DataFrame:
    """Summarize client count, purchase frequency and revenue for each RFM segment."""
    period = Period.of(start, end)
    return rfm.segment_summary(
        rfm.client_metrics(period.filter(read_purchases(spark, data_dir))), period.end
    )


def rfm_migration(spark: SparkSession, data_dir: str, *, year: int = YEAR) -> DataFrame:
    """Report client migration between RFM segments from the previous year to `year`."""
    return rfm.segment_migration(read_purchases(spark, data_dir), year)


def rfm_score_history(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DateLike = "2023-04-01",
    end: DateLike = "2024-04-01",
    store: str | None = None,
) -> DataFrame:
    """Publish each client's RFM score history, computed monthly over the trailing year."""
    history = rfm.score_history(read_purchases(spark, data_dir), Period.of(start, end))
    return open_store(spark, store).replace("rfm_score_history", history)


def rfm_by_abc_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DateLike = YEAR_START,
    end: DateLike = YEAR_END,
) -> DataFrame:
    """Cross-tabulate RFM segments and ABC classes to show who buys core and long-tail products."""
    return cross_analysis.segments_by_product_class(
        Period.of(start, end).filter(read_purchases(spark, data_dir))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly cohort that purchases in each subsequent month."""
    return cohorts.retention(
        cohorts.build_cohort_triangle(client_months(read_purchases(spark, data_dir)))
    )


def ltv_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue per acquired client by cohort and month."""
    return cohorts.cumulative_ltv(
        cohorts.build_cohort_triangle(client_months(read_purchases(spark, data_dir)))
    )


def client_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each month's clients as new, retained, returned or lapsed."""
    return clients.lifecycle(client_months(read_purchases(spark, data_dir)))


def active_clients_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the daily, weekly and monthly active clients for every day."""
    return clients.rolling_activity(read_purchases(spark, data_dir))


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time between consecutive orders for clients' second, third and later orders."""
    return clients.repurchase_intervals(read_purchases(spark, data_dir))


def second_order_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time to second order for each quarterly cohort of first-time buyers."""
    return clients.second_order_survival(read_purchases(spark, data_dir))


def entry_product_value(
    spark: SparkSession, data_dir: str, *, window_days: int = 180
) -> DataFrame:
    """Find the first-purchase products whose buyers have the highest repeat rate and spend."""
    return clients.entry_product_value(read_purchases(spark, data_dir), window_days)


def client_product_summary(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Publish a purchase summary by client and product, sorted to enable data skipping on client lookups."""
    summary = clients.product_summary(read_purchases(spark, data_dir)).orderBy(
        "client_id", "product_id"
    )
    return open_store(spark, store).replace("client_product_summary", summary)


def upsert_client_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    since: DateLike = NEXT_YEAR_START,
    store: str | None = None,
) -> DataFrame:
    """Incrementally upsert new purchases into the client summary table, one batch per load month.

    A new table is initialized from the rows loaded before `since`. The `change` column compares each
    client with that baseline, regardless of which run processed the rows.
    """
    load_month = F.when(_loaded_since(since), F.trunc(F.to_date("created_at"), "month"))
    summary = ClientSummary(open_store(spark, store))
    apply_new_purchases(summary, read_purchases(spark, data_dir), load_month)
    change = F.when(_loaded_since(since, "first_load"), "inserted").when(
        _loaded_since(since, "last_load"), "updated"
    )
    return (
        summary.read()
        .withColumn("change", change.otherwise("unchanged"))
        .drop("first_load", "last_load")
    )


def restate_ltv(
    spark: SparkSession,
    data_dir: str,
    *,
    since: DateLike = NEXT_YEAR_START,
    store: str | None = None,
) -> DataFrame:
    """Merge newly loaded rows into the published LTV table and return the restated cells.

    A new table is initialized from the rows loaded before `since`.
    """
    is_incremental = F.when(_loaded_since(since), True)
    table = LtvTable(open_store(spark, store))
    apply_new_purchases(
        table,
        read_purchases(spark, data_dir),
        None if table.store.has(table.name) else is_incremental,
    )
    return table.last_restatement()


def _loaded_since(day: DateLike, load_time_col: str = "created_at") -> Column:
    return F.to_date(load_time_col) >= parse_date(day, "since")
