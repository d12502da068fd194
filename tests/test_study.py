from __future__ import annotations

from collections import defaultdict

import pytest

from tests.compare import run_query
from tillbook.analytics.study import FINDINGS
from tillbook.plans import dashboard


@pytest.fixture(scope="module")
def study(spark, sample_dir):
    """Return the yearly sales study as `{(chart, metric): {label: value}}`."""
    values = defaultdict(dict)
    for row in dashboard.yearly_sales_study(spark, sample_dir).collect():
        assert row.label not in values[row.chart, row.metric]
        values[row.chart, row.metric][row.label] = row.value
    return dict(values)


def revenue_by(data_dir, group_expr):
    sql = f"SELECT ({group_expr})::VARCHAR, sum(total_price)::DOUBLE FROM purchases WHERE year(purchase_datetime) = 2023"
    return dict(run_query(data_dir, f"{sql} GROUP BY 1")[1])


def test_every_breakdown_sums_to_annual_revenue(study, sample_dir):
    breakdowns = [
        chart
        for chart, metric in study
        if chart.startswith("sales_by_") and metric == "revenue"
    ]
    assert len(breakdowns) == 7
    for chart in [*breakdowns, "rfm_segments", "cohort_ltv"]:
        assert sum(study[chart, "revenue"].values()) == pytest.approx(
            revenue_by(sample_dir, "2023")["2023"]
        )


@pytest.mark.parametrize(
    ("finding", "label"),
    [
        ("best_month", "date_trunc('month', purchase_datetime)::DATE"),
        ("best_weekday", "isodow(purchase_datetime)"),
        ("best_product", "product_id"),
    ],
)
def test_findings_report_highest_revenue_group(study, sample_dir, finding, label):
    revenues = revenue_by(sample_dir, label)
    top_label = max(revenues, key=revenues.get)
    assert study["findings", finding] == {top_label: pytest.approx(revenues[top_label])}


def test_study_includes_all_findings(study):
    assert {metric for chart, metric in study if chart == "findings"} == set(FINDINGS)
