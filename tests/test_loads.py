"""Test daily file loads: stored output, recovery from interruptions and idempotent reruns."""

from __future__ import annotations

from datetime import date

import pytest

from tests.compare import assert_rows_equal
from tests.rows import (
    make_response_body,
    make_day_file,
    make_purchase,
    make_record,
    write_tables,
)
from tillbook.ingest import loads
from tillbook.plans import dashboard, inspection, loading, streams
from tillbook.sources.purchase_store import PurchaseStore
from tillbook.sources.tables import read_table

# These responses, including the error page, are synthetic test data.
FILES = [
    make_day_file(9, "2024-03-31", [make_record("2024-03-31", client_id="31")]),
    make_day_file(
        1, "2024-04-01", [make_record(), make_record(quantity="0"), make_record()]
    ),
    make_day_file(2, "2024-04-01", "<html>Bad gateway</html>"),
    make_day_file(3, "2024-04-01", "[]"),
    make_day_file(
        4, "2024-04-01", make_response_body([make_record()]).replace("gender", "sex")
    ),
    make_day_file(5, "2024-04-02", [make_record("2024-04-02", client_id="2")]),
    make_day_file(6, "2024-04-03", [make_record("2024-04-03", client_id="3")]),
]
HISTORY = [
    make_purchase("2024-02-10", id=40),
    make_purchase("2024-03-30", id=70, gender=None, discount=None),
]


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(tmp_path / "data", day_files=FILES, purchases=HISTORY)


def test_load_accounts_for_every_file_and_record(spark, data_dir, store_dir):
    loaded_df = loading.load_yesterday(
        spark, data_dir, run_date="2024-04-02", store=store_dir
    )
    assert_rows_equal(
        loaded_df.select("id", "is_new"),
        [(40, False), (70, False), (71, True), (73, True)],
    )

    store = PurchaseStore(spark, store_dir)
    assert store.purchases().filter("created_at IS NULL").isEmpty()
    assert_rows_equal(
        store.quarantine().select("file_id", "position", "reject_reasons"),
        [
            (1, 2, ["quantity_not_positive", "total_mismatch"]),
            (4, 1, ["gender_length"]),
        ],
    )
    assert_rows_equal(
        store.loaded_files().select(
            "file_id",
            "status",
            "missing_fields",
            "unreadable_reason",
            "unreadable_body",
        ),
        [
            (1, "ok", [], None, None),
            (2, "unreadable", [], "not_an_array", "<html>Bad gateway</html>"),
            (3, "empty", [], None, None),
            (4, "schema_error", ["gender"], None, None),
        ],
    )
    assert_rows_equal(
        store.read("load_report"), [(date(2024, 4, 1), 4, 1, 1, 4, 2, 2, 20)]
    )

    assert_rows_equal(
        loading.load_yesterday(spark, data_dir, run_date="2024-04-02", store=store_dir),
        loaded_df.collect(),
    )
    assert PurchaseStore(spark, store_dir).version == store.version


@pytest.mark.parametrize("days", [2, None])
def test_interrupted_history_load_resumes_from_last_commit(
    spark, data_dir, store_dir, stop_at_commit, monkeypatch, days
):
    monkeypatch.setattr(loads, "FILES_PER_COMMIT", 3)
    options = {
        "first_day": "2024-03-31",
        "run_date": "2024-04-02",
        "days_per_commit": days,
        "store": store_dir,
    }
    stop_at_commit(2)
    with pytest.raises(InterruptedError):
        loading.load_history(spark, data_dir, **options)
    assert PurchaseStore(spark, store_dir).purchases().count() == 3

    loaded_df = loading.load_history(spark, data_dir, **options)
    assert_rows_equal(
        loaded_df.select("id", "client_id"), [(1, 31), (2, 1), (4, 1), (6, 2)]
    )
    assert PurchaseStore(spark, store_dir).quarantine().count() == 2

    # The history load includes its run date, so the next daily load has nothing to add.
    assert (
        loading.load_yesterday(
            spark, data_dir, run_date="2024-04-03", store=store_dir
        ).count()
        == 4
    )


def test_selects_new_files_without_shuffling_response_bodies(
    spark, data_dir, store_dir, plan, monkeypatch, no_broadcasts, many_partitions
):
    files_df = read_table(spark, data_dir, "day_files")
    store = PurchaseStore(spark, store_dir)
    loads.load_files(store, files_df.filter("file_id IN (9, 1)"))
    original_checked_records = loads.checked_records
    plans = []
    monkeypatch.setattr(
        loads,
        "checked_records",
        lambda df: plans.append(plan(df)) or original_checked_records(df),
    )
    monkeypatch.setattr(loads, "KEYS_PER_BROADCAST", 2)
    loads.load_files(store, files_df)
    assert "body" in plans[0] and "Exchange hash" not in plans[0]
    assert_rows_equal(
        store.loaded_files().select("file_id"), [(file["file_id"],) for file in FILES]
    )


def test_backfill_is_idempotent(spark, tmp_path, store_dir):
    late_records = [make_record("2024-03-29", purchase_datetime="2024-03-30")]
    files = [
        make_day_file(1, "2024-03-29", late_records * 3),
        make_day_file(2, "2024-03-29", late_records, fetch=2),
        *FILES[:1],
    ]
    data_dir = write_tables(tmp_path / "data", day_files=files, purchases=HISTORY)

    def backfill():
        report_df = loading.backfill_missing_days(
            spark, data_dir, start="2024-03-28", end="2024-03-31", store=store_dir
        )
        return report_df.selectExpr("day(missing_date)", "gap_days", "rows_added")

    assert_rows_equal(backfill(), [(28, 2, 0), (29, 2, 1), (31, 1, 1)])
    assert_rows_equal(backfill(), [(28, 2, 0), (29, 2, 0)])
    assert PurchaseStore(spark, store_dir).purchases().count() == 4


def test_interrupted_refresh_keeps_previous_datasets_and_loads_day_once(
    spark, data_dir, store_dir, stop_at_commit
):
    def refresh(run_date):
        dashboard.morning_refresh(
            spark, data_dir, run_date=run_date, store=store_dir, database="default"
        )

    refresh("2024-04-01")
    stop_at_commit(PurchaseStore(spark, store_dir).version + 2)
    with pytest.raises(InterruptedError):
        refresh("2024-04-02")
    interrupted_store = PurchaseStore(spark, store_dir)
    assert interrupted_store.purchases().count() == 5
    assert (
        interrupted_store.read("cohort_rows").count()
        == spark.table("default.cohort_rows").count()
        == 3
    )

    refresh("2024-04-02")
    assert spark.table("default.cohort_rows").count() == 5
    assert_rows_equal(
        spark.table("default.ltv_by_cohort").selectExpr("sum(revenue)"), [(50,)]
    )


@pytest.fixture
def land(tmp_path):
    def write_landing_file(day, filename, body):
        partition_dir = tmp_path / "data" / "landing" / f"date={day}"
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / filename).write_text(body)

    return write_landing_file


def test_backfill_loads_all_landing_files_from_latest_fetch(spark, tmp_path, land):
    for filename in (
        "20240402T070000-1.json",
        "20240402T070000-2.json",
        "20240401T070000-1.json",
    ):
        land("2024-03-31", filename, make_response_body([make_record("2024-03-31")]))
    data_dir = write_tables(tmp_path / "data", purchases=HISTORY)
    report_df = loading.backfill_missing_days(
        spark, data_dir, start="2024-03-30", end="2024-03-31"
    )
    assert_rows_equal(report_df.select("file_count", "rows_added"), [(2, 2)])


def test_json_landing_files_load_exactly_once_across_batch_and_stream(
    spark, tmp_path, store_dir, land
):
    data_dir = str(tmp_path / "data")
    land(
        "2024-04-01",
        "a.json",
        make_response_body([make_record(), make_record(client_id="2")]).replace(
            ", ", ",\n"
        ),
    )
    land("2024-04-01", "b.json", "[{")
    land("2024-04-01", "c.json.partial", make_response_body([make_record()]))
    land(
        "2024-04-05",
        "a.json",
        make_response_body([make_record("2024-04-05", client_id="5")]),
    )
    assert_rows_equal(
        loading.load_history(spark, data_dir, store=store_dir).select("client_id"),
        [(1,), (2,)],
    )
    assert_rows_equal(
        streams.stream_load_day_files(spark, data_dir, store=store_dir).select(
            "client_id"
        ),
        [(1,), (2,), (5,)],
    )
    assert (
        dashboard.cohort_rows(
            spark, store_dir, start="2024-04-02", end="2024-04-30"
        ).count()
        == 1
    )


def test_audit_reports_zero_byte_file_as_unreadable(spark, tmp_path, land):
    land("2024-04-01", "a.json", make_response_body([make_record()]))
    land("2024-04-01", "b.json", "")
    assert_rows_equal(
        inspection.audit_day_files(spark, str(tmp_path / "data")).select("status"),
        [("ok",), ("unreadable",)],
    )


@pytest.mark.parametrize(
    "job", [loading.load_history, loading.load_yesterday, streams.stream_load_day_files]
)
def test_zero_byte_file_is_recorded_as_unreadable_once(
    spark, tmp_path, store_dir, land, job
):
    data_dir = write_tables(tmp_path / "data", purchases=[])
    for filename, body in (
        ("a.json", ""),
        ("b.json", make_response_body([make_record()])),
    ):
        land("2024-04-01", filename, body)
        job(spark, data_dir, store=store_dir)
        unreadable_df = (
            PurchaseStore(spark, store_dir)
            .loaded_files()
            .filter("status = 'unreadable'")
        )
        assert_rows_equal(unreadable_df.select("unreadable_reason"), [("no_body",)])
