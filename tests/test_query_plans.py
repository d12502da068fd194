"""Test the physical plan properties that determine whether a job scales."""

from __future__ import annotations

import re

import pytest

from tests.rows import frame, make_purchase
from tillbook.analytics import assortment, cohorts
from tillbook.cli import discover_jobs
from tillbook.operators.skew import Lookup
from tillbook.params import Period
from tillbook.plans import dashboard, estimates, inspection
from tillbook.sources.purchase_store import PurchaseStore


def test_ltv_uses_single_scan_with_predicate_pushdown_and_column_pruning(
    spark, sample_dir, plan
):
    physical_plan = plan(dashboard.ltv_by_cohort(spark, sample_dir))
    assert physical_plan.count("FileScan") == 1 and "Join" not in physical_plan
    assert (
        "GreaterThanOrEqual(purchase_datetime,2023-01-01T00:00), LessThan(purchase_datetime,2024-01-01"
        in physical_plan
    )
    assert (
        "ReadSchema: struct<client_id:bigint,total_price:decimal(10,2),purchase_datetime:timestamp_ntz>"
        in physical_plan
    )


def test_period_filter_prunes_month_partitions(spark, store_dir, plan):
    store = PurchaseStore(spark, store_dir)
    store.add_purchases(
        frame(
            spark,
            [
                make_purchase("2022-12-31"),
                make_purchase("2023-01-20"),
                make_purchase("2023-02-01"),
            ],
        )
    )
    january_df = Period.of("2023-01-15", "2023-01-31").filter(store.purchases())
    assert re.search(
        r"PartitionFilters: \[[^]]*>= 2023-01-01[^]]*<= 2023-01-31", plan(january_df)
    )
    assert january_df.count() == 1


@pytest.mark.parametrize(
    "name",
    ["abc_xyz", "rfm_scores", "rfm_base", "rfm_by_selection", "product_pair_affinity"],
)
def test_plans_avoid_single_partition_shuffles_and_keyless_joins(
    spark, sample_dir, plan, monkeypatch, name
):
    dataframe_class = type(spark.range(0))
    checkpoint_plans = []
    original_checkpoint = dataframe_class.checkpoint

    def capture_checkpoint_plan(df):
        checkpoint_plans.append(plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_class, "checkpoint", capture_checkpoint_plan)
    final_plan = plan(discover_jobs()[name](spark, sample_dir))
    assert checkpoint_plans and not re.search(
        "SinglePartition|NestedLoop|Cartesian", "".join([*checkpoint_plans, final_plan])
    )


def test_validation_avoids_shuffles_and_python_udfs(spark, sample_dir, plan):
    assert not re.search(
        "Exchange|Python", plan(inspection.validate_records(spark, sample_dir))
    )


def test_lookup_uses_salted_join_above_broadcast_threshold(
    spark, plan, no_broadcasts, many_partitions
):
    purchases_df = frame(spark, [make_purchase(client=client) for client in range(5)])
    physical_plan = plan(
        Lookup(purchases_df.groupBy("client_id").count(), ["client_id"]).join(
            purchases_df
        )
    )
    assert re.search(r"SortMergeJoin \[client_id#\d+L, _salt", physical_plan)


def test_cohort_rows_uses_single_scan_and_no_join(spark, sample_dir, plan):
    physical_plan = plan(dashboard.cohort_rows(spark, sample_dir))
    assert physical_plan.count("FileScan") == 1 and "Join" not in physical_plan


def test_skewed_client_day_is_split_across_ordered_partitions(spark):
    timestamp_expr = "TIMESTAMP_NTZ '2023-06-15' AS purchase_datetime"
    cohort_df = cohorts.cohort_rows(
        spark.range(450_001).selectExpr(
            "IF(id < 200, id, 100) AS client_id", timestamp_expr
        )
    )
    result_pdf = cohort_df.selectExpr(
        "client_id", "spark_partition_id() AS task"
    ).toPandas()
    assert len(result_pdf) == 450_001 and result_pdf.client_id.is_monotonic_increasing
    assert result_pdf.task.value_counts().max() < len(result_pdf) / 3


def test_approx_ltv_has_fewer_shuffles_than_exact_ltv(spark, sample_dir, plan):
    approx_plan = plan(estimates.approx_ltv(spark, sample_dir))
    exact_plan = plan(dashboard.ltv_by_cohort(spark, sample_dir))
    assert approx_plan.count("Exchange") < exact_plan.count("Exchange")


def test_sales_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr("tillbook.operators.skew.EXPANDED_ROWS_PER_TASK", 500)
    for count in (1000, 4000):
        sales_df = assortment.sales_at_all_scales(
            frame(spark, [make_purchase(product=n) for n in range(count)])
        )
        partition_sizes = (
            sales_df.selectExpr("spark_partition_id() AS task")
            .toPandas()
            .task.value_counts()
        )
        assert partition_sizes.sum() == 5 * count and partition_sizes.max() < 750
