"""Build the four dashboard datasets and publish them in a single transaction."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.analytics import assortment, cohorts, rfm
from tillbook.analytics.activity import client_months
from tillbook.functions.money import MONEY, money_sum
from tillbook.scratch import checkpoint
from tillbook.sources.store import TableStore

TABLE_COMMENTS = {
    "abc_xyz": "Products by share of quantity and revenue (ABC) and by steadiness of revenue (XYZ)",
    "rfm_scores": "Clients scored by recency, frequency and money; 1 is best",
    "cohort_rows": "Each purchase with its client's first purchase date",
    "ltv_by_cohort": "Revenue and active clients per first-purchase cohort and month",
}

_CLASS_EXPR = "concat(abc_quantity, abc_total_price, xyz_category)"
_SEGMENT_EXPR = "concat(R, F, M)"

# SQL expressions for each dataset's control totals: (grouping label, revenue).
_CONTROL_TOTAL_EXPRS = {
    "abc_xyz": (_CLASS_EXPR, "total_revenue"),
    "rfm_scores": (_SEGMENT_EXPR, f"CAST(NULL AS {MONEY})"),
    "cohort_rows": ("left(STRING(purchase_min_date), 7)", f"CAST(NULL AS {MONEY})"),
    "ltv_by_cohort": ("left(STRING(cohort), 7)", "revenue"),
}

# SQL expressions for each keyed dataset: (item key, displayed label).
_LABEL_EXPRS = {
    "abc_xyz": ("STRING(product_id)", _CLASS_EXPR),
    "rfm_scores": ("STRING(client_id)", _SEGMENT_EXPR),
    "ltv_by_cohort": (
        "concat(left(STRING(cohort), 7), '/', left(STRING(month), 7))",
        "concat(revenue, '/', unique_clients_count)",
    ),
}


def build_datasets(purchases: DataFrame, scale: str = "month") -> dict[str, DataFrame]:
    """Return the four datasets keyed by name. RFM scores and LTV share one aggregation of the purchases."""
    monthly = checkpoint(client_months(purchases))
    return {
        "abc_xyz": assortment.abc_xyz(purchases, scale),
        "rfm_scores": rfm.scores_from_months(monthly),
        "cohort_rows": cohorts.cohort_rows(purchases),
        "ltv_by_cohort": cohorts.ltv_from_months(monthly),
    }


def publish(
    store: TableStore, purchases: DataFrame, scale: str = "month"
) -> dict[str, DataFrame]:
    """Rebuild the datasets and return the stored tables. Readers see the old versions until all four are committed."""
    with store.transaction():
        for name, df in build_datasets(purchases, scale).items():
            store.replace(name, df)
            store.describe(name, TABLE_COMMENTS[name])
    return {name: store.read(name) for name in TABLE_COMMENTS}


def control_totals(store: TableStore) -> DataFrame:
    """Return row counts and revenue for the published datasets, by class, segment or cohort."""
    labelled = [
        store.read(name).selectExpr(
            f"'{name}' AS dataset", f"{label} AS label", f"{revenue} AS revenue"
        )
        for name, (label, revenue) in _CONTROL_TOTAL_EXPRS.items()
    ]
    df = reduce(DataFrame.union, labelled)
    return df.groupBy("dataset", "label").agg(
        F.count("*").alias("row_count"), money_sum("revenue").alias("revenue")
    )


def extract_labels(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return one (`dataset`, `item`, `label`) row per product, client and LTV cohort-month in `datasets`."""
    labelled = [
        datasets[name].selectExpr(
            f"'{name}' AS dataset", f"{item} AS item", f"{label} AS label"
        )
        for name, (item, label) in _LABEL_EXPRS.items()
    ]
    return reduce(DataFrame.union, labelled)


def label_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two `extract_labels` outputs and return the items that were added, removed or relabelled."""
    old = old.withColumnRenamed("label", "old_label")
    new = new.withColumnRenamed("label", "new_label")
    return old.join(new, ["dataset", "item"], "full").filter(
        "old_label IS DISTINCT FROM new_label"
    )
