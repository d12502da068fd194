"""Integration tests for jobs that share a store, each reading the previous job's output."""

from __future__ import annotations

import pytest

from tests.compare import assert_rows_equal, run_query
from tests.rows import make_day_file, frame, make_purchase, make_record, write_tables
from tillbook.cli import discover_jobs
from tillbook.ingest import upkeep
from tillbook.plans import dashboard, loading, streams
from tillbook.plans.definitions import load_sql_definition
from tillbook.schema import PURCHASES_SCHEMA
from tillbook.sources.purchase_store import PurchaseStore

SELECTION_TABLES = ("abc_xyz_by_selection", "rfm_by_selection", "ltv_by_selection")


def test_load_deduplicate_report_and_stream_on_shared_store(spark, tmp_path, store_dir):
    def load_day_file(file_id, *records):
        data_dir = write_tables(
            tmp_path / "data",
            day_files=[make_day_file(file_id, "2024-04-01", list(records))],
        )
        loading.load_history(spark, data_dir, store=store_dir)

    def assert_streamed_revenue(expected):
        assert_rows_equal(
            streams.stream_rfm(spark, store_dir, store=store_dir).select(
                "client_id", "monetary"
            ),
            expected,
        )
        sessions_df = streams.stream_client_sessions(spark, store_dir, store=store_dir)
        assert_rows_equal(sessions_df.select("client_id", "revenue"), expected)

    load_day_file(1, make_record(), make_record(), make_record(client_id="2"))
    assert_streamed_revenue([(1, 20), (2, 10)])

    loading.remove_rerun_copies(spark, store_dir)
    assert_rows_equal(
        PurchaseStore(spark, store_dir).purchases().select("file_id", "position"),
        [(1, 1), (1, 3)],
    )
    assert (
        dashboard.cohort_rows(
            spark, store_dir, start="2024-04-01", end="2024-04-01"
        ).count()
        == 2
    )
    assert_streamed_revenue([(1, 10), (2, 10)])

    load_day_file(2, make_record(client_id="2", product_id="9"))
    loading.compact_purchase_table(spark, store_dir)
    assert_streamed_revenue([(1, 10), (2, 20)])

    with pytest.raises(ValueError, match="is a store"):
        streams.stream_hourly_sales(spark, store_dir)


def test_interrupted_repair_reports_all_changes_on_resume_and_is_idempotent(
    spark, tmp_path, store_dir, stop_at_commit
):
    backfill_records = [make_record("2024-03-31", client_id="2")] * 2 + [
        make_record("2024-03-31", quantity="0")
    ]
    tables = {
        "purchases": [make_purchase("2024-03-30", price=7)] * 2,
        "day_files": [make_day_file(1, "2024-03-31", backfill_records)],
    }
    data_dir = write_tables(tmp_path / "data", **tables)
    stop_at_commit(5)
    with pytest.raises(InterruptedError):
        dashboard.repair_and_republish(spark, data_dir, store=store_dir)

    assert_rows_equal(
        dashboard.repair_and_republish(spark, data_dir, store=store_dir),
        [
            ("rfm_scores", "1", "111", "212"),
            ("rfm_scores", "2", None, "121"),
            ("ltv_by_cohort", "2024-03/2024-03", "14.00/1", "17.00/2"),
        ],
    )
    repaired_store = PurchaseStore(spark, store_dir)
    assert (
        repaired_store.read("cohort_rows").count()
        == repaired_store.purchases().count()
        == 2
    )
    assert dashboard.repair_and_republish(spark, data_dir, store=store_dir).isEmpty()
    assert PurchaseStore(spark, store_dir).folders(
        "purchases"
    ) == repaired_store.folders("purchases")


def test_named_tables_match_sample_data_and_report_accurate_metadata(spark, sample_dir):
    column_profiles = dashboard.publish_named_tables(
        spark, sample_dir, database="sample_names"
    ).collect()
    expected = []
    for table, sql in {
        "purchases": "FROM purchases",
        **{name: load_sql_definition(name) for name in SELECTION_TABLES},
    }.items():
        columns, rows = run_query(sample_dir, sql)
        assert_rows_equal(spark.sql(f"SELECT * FROM sample_names.{table}"), rows)
        for (name, data_type), values in zip(columns, zip(*rows)):
            total = (
                sum(filter(None, values))
                if data_type.startswith(("int", "bigint", "decimal"))
                else None
            )
            expected.append(
                (table, name.lower(), data_type, len(rows), values.count(None), total)
            )
    assert_rows_equal([row[:6] for row in column_profiles], expected)
    assert all(
        row.table_comment and (row.column_comment or row.table_name != "purchases")
        for row in column_profiles
    )


def test_named_tables_reflect_new_loads_and_can_be_reregistered(
    spark, empty_dir, store_dir
):
    column_profiles_df = dashboard.publish_named_tables(
        spark, empty_dir, database="own_names", store=store_dir
    )
    assert_rows_equal(
        column_profiles_df.select("row_count", "null_count", "total"),
        [(0, 0, None)] * 32,
    )

    store = PurchaseStore(spark, store_dir)
    for rows in (
        [make_record(), make_record("2024-04-02", client_id="2")],
        [make_record(fetch=2, client_id="3")],
    ):
        upkeep.reload_days(store, frame(spark, rows, "raw_purchases"))
    assert_rows_equal(
        spark.sql("SELECT client_id FROM own_names.purchases"), [(2,), (3,)]
    )

    spark.sql("DROP VIEW own_names.purchases")
    PurchaseStore(spark, store_dir).attach_names()
    assert_rows_equal(
        spark.table("own_names.purchases"),
        store.purchases().select(PURCHASES_SCHEMA.names).collect(),
    )


@pytest.mark.parametrize(
    ("name", "table", "rows"),
    [
        ("create_purchase_table", "purchases", "SELECT sum(row_count) FROM result"),
        (
            "backfill_missing_days",
            "purchases",
            "SELECT sum(rows_added) + (SELECT count(*) FROM purchases) FROM result",
        ),
        ("remove_rerun_copies", "removed_copies", "SELECT sum(copies - 1) FROM result"),
        (
            "morning_refresh",
            "cohort_rows",
            "SELECT sum(row_count) FROM result WHERE dataset = 'cohort_rows'",
        ),
        (
            "load_history",
            "loaded_files",
            "SELECT count(*) FROM day_files WHERE request_date BETWEEN '2022-01-01' AND '2024-04-02'",
        ),
    ],
)
def test_stored_row_count_reconciles_with_job_result(
    spark, sample_dir, store_dir, name, table, rows
):
    discover_jobs()[name](spark, sample_dir, store=store_dir)
    _, expected = run_query(
        sample_dir, f"WITH result AS ({load_sql_definition(name)}) {rows}"
    )
    assert [(PurchaseStore(spark, store_dir).read(table).count(),)] == expected
