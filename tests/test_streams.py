"""Test that streaming and incremental results are independent of row order, batching and restarts."""

from __future__ import annotations

import random
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from tests import odd_tables
from tests.compare import assert_matches_definition, assert_rows_equal
from tests.rows import frame, make_purchase, make_record, write_tables
from tillbook.incremental.client_summary import ClientSummary
from tillbook.incremental.ltv_table import LtvTable
from tillbook.incremental.sessions import SessionTable
from tillbook.plans import clients, estimates, streams
from tillbook.sources.store import TableStore
from tillbook.sources.tables import stream_table
from tillbook.streaming import reports

SOURCES = {
    "stream_load_day_files": "day_files",
    "stream_ltv": "day_files",
    "stream_distinct_purchases": "raw_purchases",
    "stream_reject_alerts": "raw_purchases",
    "stream_hourly_sales": "raw_purchases",
    "stream_abc_xyz": "raw_purchases",
    "stream_rfm": "purchases",
    "stream_client_sessions": "purchases",
}


@pytest.mark.parametrize("name", SOURCES)
def test_out_of_order_batches_and_restarts_do_not_change_result(
    spark, tmp_path, store_dir, stop_at_commit, name
):
    rows = odd_tables.build_tables()[SOURCES[name]]
    random.Random(6).shuffle(rows)
    data_dir = tmp_path / "data"

    def append_batch_and_run(batch_index):
        write_tables(data_dir, **{SOURCES[name]: rows[batch_index::3]})
        return getattr(streams, name)(
            spark, str(data_dir), store=store_dir, files_per_batch=1
        )

    for batch_index, after_commit in enumerate([False, True]):
        stop_at_commit(batch_index + 1, after=after_commit)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            append_batch_and_run(batch_index)
    assert_matches_definition(append_batch_and_run(2), str(data_dir), name)

    getattr(streams, name)(spark, str(data_dir), store=store_dir)
    rankings_published = name in ("stream_abc_xyz", "stream_rfm")
    assert TableStore(spark, store_dir).version == 3 + rankings_published


def test_stream_abc_xyz_raises_until_total_revenue_is_positive(
    spark, tmp_path, store_dir
):
    def run_abc_xyz(price):
        rows = [
            make_record(day, price_per_item=price, total_price=price)
            for day in ("2024-04-01", "2024-04-08")
        ]
        return streams.stream_abc_xyz(
            spark, write_tables(tmp_path / "data", raw_purchases=rows), store=store_dir
        )

    with pytest.raises(PySparkException, match="grand total"):
        run_abc_xyz("0")
    assert_rows_equal(
        run_abc_xyz("5").select("total_quantity", "abc_total_price"), [(4, "C")]
    )


def test_running_stream_routes_late_records_to_separate_table(
    spark, tmp_path, store_dir
):
    data_dir = write_tables(tmp_path / "data", raw_purchases=[make_record(fetch=7)])
    store = TableStore(spark, store_dir)
    query = reports.hourly_sales(
        stream_table(spark, data_dir, "raw_purchases"), store, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_tables(
            tmp_path / "data",
            raw_purchases=[
                make_record(fetch=8, client_id="8"),
                make_record(seconds="7199"),
            ],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        reports.get_hourly_sales_table(store).read().select("row_count", "revenue"),
        [(2, 20)],
    )
    assert_rows_equal(store.read("late_records").select("client_id"), [(8,)])


def test_late_row_merges_two_sessions(spark, store_dir):
    sessions = SessionTable(TableStore(spark, store_dir))

    def add_purchases(*purchases):
        sessions.add(
            frame(
                spark,
                [
                    make_purchase(timestamp, product=product)
                    for timestamp, product in purchases
                ],
            )
        )
        return sessions.read().selectExpr(
            "STRING(session_start)", "row_count", "product_count"
        )

    add_purchases(
        ("2023-01-01 23:40", 1), ("2023-01-02 00:40", 2), ("2023-01-02 00:41", 1)
    )
    assert_rows_equal(
        add_purchases(("2023-01-02 00:10", 3)), [("2023-01-01 23:40:00", 4, 3)]
    )
    assert_rows_equal(
        add_purchases(("2023-01-01 23:10", 2)), [("2023-01-01 23:10:00", 5, 3)]
    )


def test_multi_day_session_can_be_extended(spark, store_dir):
    timestamps = [
        f"2023-01-0{day} {hour:02d}:{minute}"
        for day in range(1, 5)
        for hour in range(24)
        for minute in ("00", "30")
    ]
    sessions = SessionTable(TableStore(spark, store_dir))
    sessions.add(frame(spark, [make_purchase(timestamp) for timestamp in timestamps]))
    sessions.add(frame(spark, [make_purchase("2023-01-05", product=2)]))
    assert_rows_equal(
        sessions.read().select("row_count", "product_count"), [(len(timestamps) + 1, 2)]
    )


def test_earlier_purchase_reassigns_cohort_and_deletes_empty_ltv_row(spark, store_dir):
    table = LtvTable(TableStore(spark, store_dir))
    table.add(frame(spark, [make_purchase("2023-03-05", price=7)]))
    table.add(frame(spark, [make_purchase("2023-01-05", price=0)]))
    january = date(2023, 1, 1)
    march = date(2023, 3, 1)
    assert_rows_equal(
        table.read(), [(january, january, 0, 1, 0), (january, march, 7, 1, 7)]
    )
    assert_rows_equal(
        table.last_restatement().select("cohort", "change"),
        [(january, "insert")] * 2 + [(march, "delete")],
    )


def test_upsert_processes_only_rows_loaded_since_last_run(
    spark, tmp_path, store_dir, stop_at_commit
):
    def upsert(*load_times):
        data_dir = write_tables(
            tmp_path / "data",
            purchases=[make_purchase(created_at=load_time) for load_time in load_times],
        )
        summary = clients.upsert_client_summary(spark, data_dir, store=store_dir)
        return summary.select("frequency", "row_count", "change")

    assert_rows_equal(upsert(None), [(1, 1, "unchanged")])
    stop_at_commit(3)
    with pytest.raises(InterruptedError):
        upsert(datetime(2024, 1, 5), datetime(2024, 2, 5))
    assert_rows_equal(upsert(), [(1, 3, "updated")])
    assert_rows_equal(upsert(datetime(2024, 2, 5, microsecond=1)), [(1, 4, "updated")])
    assert_rows_equal(upsert(), [(1, 4, "updated")])


def test_ltv_is_restated_only_by_rows_loaded_after_initial_build(
    spark, tmp_path, store_dir
):
    def restate(*rows):
        changes = clients.restate_ltv(
            spark, write_tables(tmp_path / "data", purchases=rows), store=store_dir
        )
        return changes.select("change", "old_revenue", "new_revenue")

    assert_rows_equal(restate(make_purchase()), [])
    assert_rows_equal(
        restate(make_purchase(created_at=datetime(2024, 1, 1))), [("update", 10, 20)]
    )
    assert_rows_equal(restate(), [("update", 10, 20)])


def test_incremental_run_processes_new_rows_regardless_of_load_time_or_id(
    spark, tmp_path, store_dir
):
    def run_jobs(*rows):
        data_dir = write_tables(tmp_path / "data", purchases=rows, report_selections=[])
        for job in (
            clients.upsert_client_summary,
            clients.restate_ltv,
            estimates.approx_clients_by_selection,
        ):
            job(spark, data_dir, store=store_dir)
        return TableStore(spark, store_dir)

    loaded_at = datetime(2024, 2, 5)
    run_jobs(make_purchase(id=100), make_purchase(id=101, created_at=loaded_at))
    late_load_times = {
        102: None,
        103: loaded_at,
        104: datetime(2024, 1, 2),
        -70: datetime(2023, 7, 1),
    }
    store = run_jobs(
        *(
            make_purchase("2023-05-01", id=row_id, created_at=ts)
            for row_id, ts in late_load_times.items()
        )
    )
    assert_rows_equal(
        ClientSummary(store).read().select("frequency", "row_count", "monetary"),
        [(2, 6, 60)],
    )
    assert_rows_equal(
        LtvTable(store).read().selectExpr("month(cohort)", "month(month)", "revenue"),
        [(5, 5, 40), (5, 6, 20)],
    )
    assert_rows_equal(store.read("daily_summaries").select("row_count"), [(2,), (4,)])
    assert run_jobs().version == store.version

    run_jobs(make_purchase(client=2, id=5, created_at=None))
    summary = clients.upsert_client_summary(
        spark, str(tmp_path / "data"), store=store_dir
    )
    assert_matches_definition(summary, str(tmp_path / "data"), "upsert_client_summary")
