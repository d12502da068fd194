"""Compare every job that can be expressed in plain SQL against its reference SQL definition."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_definition
from tillbook.cli import discover_jobs
from tillbook.plans.definitions import load_job_definitions

DEFINED_JOBS = list(load_job_definitions())
ORDERED_JOBS = {"abc_xyz", "rfm_scores", "cohort_rows", "ltv_by_cohort"}

# These jobs report on a store, so they return rows or require a store regardless of the input data.
STORE_JOBS = {"expired_folders", "publish_named_tables"}

# Streaming jobs run against the edge-case tables in a separate test, one micro-batch at a time.
CASES = [
    *(("sample_dir", name) for name in DEFINED_JOBS),
    *(("odd_dir", name) for name in DEFINED_JOBS if not name.startswith("stream_")),
    *(("empty_dir", name) for name in discover_jobs() if name not in STORE_JOBS),
]

# Jobs that join a client, product or file lookup table to row-level data.
JOBS_WITH_JOINS = [
    "assign_purchase_ids",
    "remove_rerun_copies",
    "ltv_by_selection",
    "rfm_base",
    "entry_product_value",
    "delisting_candidates",
    "top_products_by_month",
    "stream_client_sessions",
]


def check(spark, data_dir: str, name: str) -> None:
    """Assert that a job matches its SQL definition or, if it has none, yields no results on empty tables."""
    result_df = discover_jobs()[name](spark, data_dir)
    if name in DEFINED_JOBS:
        assert_matches_definition(
            result_df, data_dir, name, ordered=name in ORDERED_JOBS
        )
    else:
        assert (
            result_df.filter("value != 0")
            if name == "yearly_sales_study"
            else result_df
        ).isEmpty()


@pytest.fixture(scope="class")
def running_checks(request, spark):
    """Run the selected cases concurrently, since query planning dominates the runtime on small tables."""
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.parent is request.node
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            case: pool.submit(check, spark, request.getfixturevalue(case[0]), case[1])
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


class TestJobs:
    @pytest.mark.parametrize("case", CASES, ids="-".join)
    def test_result(self, running_checks, case):
        running_checks[case].result()


@pytest.mark.parametrize("name", JOBS_WITH_JOINS)
def test_result_with_salted_joins(spark, odd_dir, no_broadcasts, name):
    check(spark, odd_dir, name)
