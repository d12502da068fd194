"""Jobs that build the dashboard datasets for a single period, for all selections, or in the daily refresh."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.analytics import assortment, cohorts, dashboard, rfm, selections, study
from tillbook.analytics.selections import Selections
from tillbook.ingest import loads, upkeep
from tillbook.params import DateLike, Period, parse_date, parse_scale, today
from tillbook.plans.defaults import (
    HISTORY_START,
    LAST_MONTH_END,
    RUN_DATE,
    YEAR,
    YEAR_END,
    YEAR_START,
    open_filled_store,
    open_store,
)
from tillbook.sources import catalog
from tillbook.sources.store import TableStore
from tillbook.sources.tables import read_day_files, read_purchases, read_table

# Maps each per-selection table to its builder function and the corresponding single-period dataset.
_BY_SELECTION = {
    "abc_xyz_by_selection": (selections.abc_xyz, "abc_xyz"),
    "rfm_by_selection": (selections.rfm_scores, "rfm_scores"),
    "ltv_by_selection": (selections.ltv, "ltv_by_cohort"),
}


def abc_xyz(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DateLike = YEAR_START,
    end: DateLike = YEAR_END,
    scale: str = "month",
) -> DataFrame:
    """Classify products by quantity and revenue share (ABC) and demand variability (XYZ), highest revenue first."""
    period = Period.of(start, end)
    scale = parse_scale(scale)
    classes = assortment.abc_xyz(period.filter(read_purchases(spark, data_dir)), scale)
    return classes.orderBy(F.desc("total_revenue"), "product_id")


def rfm_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DateLike = YEAR_START,
    end: DateLike = YEAR_END,
) -> DataFrame:
    """Score the period's clients from 1 (best) to 3 on recency, frequency and monetary value, worst scores first."""
    scores = rfm.rfm_scores(
        Period.of(start, end).filter(read_purchases(spark, data_dir))
    )
    return scores.orderBy(*map(F.desc, rfm.SCORES), "client_id")


def cohort_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DateLike = YEAR_START,
    end: DateLike = YEAR_END,
) -> DataFrame:
    """Return the period's purchases, each with its client's first purchase date in that period."""
    return cohorts.cohort_rows(
        Period.of(start, end).filter(read_purchases(spark, data_dir))
    )


def ltv_by_cohort(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DateLike = YEAR_START,
    end: DateLike = YEAR_END,
) -> DataFrame:
    """Compute revenue, active clients and revenue per active client for each cohort and month."""
    return cohorts.ltv(
        Period.of(start, end).filter(read_purchases(spark, data_dir))
    ).orderBy("cohort", "month")


def morning_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: DateLike = RUN_DATE,
    start: DateLike = HISTORY_START,
    scale: str = "month",
    store: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load yesterday's data, publish the four datasets from `start` through yesterday, and return control totals.

    If `database` is given, register a view of each dataset in that catalog database.
    """
    yesterday = parse_date(run_date, "run date") - timedelta(days=1)
    period = Period.of(start, yesterday)
    scale = parse_scale(scale)
    target = open_filled_store(spark, data_dir, store)
    loads.load_files(target, read_day_files(spark, data_dir, yesterday))
    with target.transaction():
        dashboard.publish(target, period.filter(target.purchases()), scale)
        if database is not None:
            target.name_tables(database, ["purchases", *dashboard.TABLE_COMMENTS])
    return dashboard.control_totals(target)


def repair_and_republish(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: DateLike | None = LAST_MONTH_END + timedelta(days=1),
    start: DateLike = HISTORY_START,
    store: str | None = None,
) -> DataFrame:
    """Backfill missing days, deduplicate purchases, republish the datasets, and return the resulting changes.

    The period ends the day before `run_date` (None means today). Each step commits separately. The
    pre-repair labels are saved first, so an interrupted repair can resume.
    """
    period = Period.of(
        start, parse_date(run_date or today(), "run date") - timedelta(days=1)
    )
    target = open_filled_store(spark, data_dir, store)
    with target.transaction():
        if target.notes.get("repairing") != str(period):
            old_datasets = dashboard.build_datasets(period.filter(target.purchases()))
            target.replace(
                "labels_before_repair", dashboard.extract_labels(old_datasets)
            )
            target.notes["repairing"] = str(period)
    loads.backfill(target, read_day_files(spark, data_dir), period)
    upkeep.deduplicate_purchases(target)
    with target.transaction():
        del target.notes["repairing"]
        labels = dashboard.extract_labels(
            dashboard.publish(target, period.filter(target.purchases()))
        )
        return target.replace(
            "repair_changes",
            dashboard.label_changes(target.read("labels_before_repair"), labels),
        )


def publish_named_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str = "tillbook",
    store: str | None = None,
) -> DataFrame:
    """Publish purchases and the per-selection datasets under stable catalog names, and return their table profiles."""
    target = open_filled_store(spark, data_dir, store)
    with target.transaction():
        for name in _BY_SELECTION:
            _publish_for_selections(target, target.purchases(), data_dir, name)
        target.name_tables(database, ["purchases", *_BY_SELECTION])
    return catalog.profile_tables(spark, database, ["purchases", *_BY_SELECTION])


def abc_xyz_by_selection(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Publish the ABC/XYZ dataset for every selected period and scale."""
    purchases = read_purchases(spark, data_dir)
    return _publish_for_selections(
        open_store(spark, store), purchases, data_dir, "abc_xyz_by_selection"
    )


def rfm_by_selection(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Publish the RFM dataset for every selected period."""
    purchases = read_purchases(spark, data_dir)
    return _publish_for_selections(
        open_store(spark, store), purchases, data_dir, "rfm_by_selection"
    )


def ltv_by_selection(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Publish the cohort LTV dataset for every selected period."""
    purchases = read_purchases(spark, data_dir)
    return _publish_for_selections(
        open_store(spark, store), purchases, data_dir, "ltv_by_selection"
    )


def sales_kpis_by_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales KPIs for each selected period, along with the previous period's revenue."""
    report_selections = Selections(read_table(spark, data_dir, "report_selections"))
    return selections.sales_kpis(read_purchases(spark, data_dir), report_selections)


def yearly_sales_study(
    spark: SparkSession, data_dir: str, *, year: int = YEAR, store: str | None = None
) -> DataFrame:
    """Publish a year's sales, client and assortment charts, and the findings derived from them."""
    target = open_store(spark, store)
    with target.transaction():
        charts = target.replace(
            "study_charts", study.build_charts(read_purchases(spark, data_dir), year)
        )
        findings = target.replace("study_findings", study.extract_findings(charts))
    return charts.union(findings).orderBy("section", "chart", "label", "metric")


def _publish_for_selections(
    target: TableStore, purchases: DataFrame, data_dir: str, name: str
) -> DataFrame:
    """Publish a dataset for all valid selections, plus a table of the invalid selections."""
    build, dataset = _BY_SELECTION[name]
    report_selections = Selections(
        read_table(target.spark, data_dir, "report_selections"), dataset == "abc_xyz"
    )
    with target.transaction():
        target.replace(
            name.replace("by_selection", "unusable_selections"),
            report_selections.unusable,
        )
        target.replace(name, build(purchases, report_selections))
        target.describe(
            name,
            f"{dashboard.TABLE_COMMENTS[dataset]}, for each selection of the dashboard",
        )
    return target.read(name)
