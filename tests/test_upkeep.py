"""Test maintenance of the purchases table. The invalid rows here are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import assert_matches_definition, assert_rows_equal, run_query
from tests.rows import frame, make_purchase, make_record, write_tables
from tillbook.ingest import upkeep
from tillbook.operators import skew
from tillbook.plans import inspection, loading
from tillbook.plans.definitions import load_sql_definition
from tillbook.sources.purchase_store import PurchaseStore


@pytest.fixture
def store(spark, store_dir):
    return PurchaseStore(spark, store_dir)


def test_import_documents_table_and_accepts_only_valid_rows(spark, store):
    history = frame(
        spark,
        [
            make_purchase(gender=None, discount=None),
            make_purchase(gender="MF"),
            make_purchase(total_price=1),
        ],
    )
    totals = upkeep.import_and_verify(store, history)
    assert_rows_equal(
        totals.select("row_count", "null_genders", "null_discounts"), [(1, 1, 1)]
    )
    assert_rows_equal(
        store.read("refused_rows").select("id", "reasons"),
        [(2, ["gender_length"]), (3, ["total_mismatch"])],
    )
    assert store.comment("purchases")
    assert all(column.metadata["comment"] for column in store.purchases().schema)

    assert_rows_equal(upkeep.import_and_verify(store, history), totals.collect())
    assert store.version == 1


def test_write_with_invalid_row_stores_nothing(spark, store):
    with pytest.raises(PySparkException, match="fails for id 2"):
        store.add_purchases(frame(spark, [make_purchase(), make_purchase(discount=11)]))
    assert store.purchases().isEmpty()


def test_import_with_missing_row_is_not_committed(spark, store, monkeypatch):
    add_purchases = store.add_purchases
    monkeypatch.setattr(
        store,
        "add_purchases",
        lambda df, **options: add_purchases(df.filter("id != 2"), **options),
    )
    with pytest.raises(RuntimeError, match="2023-06-15 differ"):
        upkeep.import_and_verify(store, frame(spark, [make_purchase()] * 3))
    assert not store.has("purchases")


def test_later_fetch_replaces_only_its_own_day(spark, store):
    def reload(*rows):
        return upkeep.reload_days(store, frame(spark, rows, "raw_purchases"))

    late_record = make_record(
        "2024-04-02", client_id="2", purchase_datetime="2024-04-01"
    )
    invalid_record = make_record("2024-04-01", fetch=3, quantity="many")
    assert (
        reload(
            make_record("2024-04-01"),
            make_record("2024-04-01", gender=None),
            late_record,
            late_record,
        )
        == 2
    )
    assert reload(invalid_record) == 1
    assert (
        reload(invalid_record, late_record)
        == reload(make_record("2024-04-01", fetch=2))
        == 0
    )
    assert_rows_equal(store.purchases().select("client_id"), [(2,), (2,)])
    assert_rows_equal(store.quarantine().select("quantity"), [("many",)])


def test_compaction_merges_recent_loads_and_preserves_rows(spark, store_dir):
    store = PurchaseStore(spark, store_dir)
    upkeep.import_history(store, frame(spark, [make_purchase()]))
    for rows in (
        [make_record(), make_record("2024-04-02")],
        [make_record(fetch=2, client_id="2")],
    ):
        upkeep.reload_days(store, frame(spark, rows, "raw_purchases"))
    original_rows = store.purchases().collect()

    first_result = loading.compact_purchase_table(spark, store_dir).collect()
    assert_rows_equal(loading.compact_purchase_table(spark, store_dir), first_result)
    compacted_store = PurchaseStore(spark, store_dir)
    assert_rows_equal(compacted_store.purchases(), original_rows)
    assert (
        len(compacted_store.folders("purchases")) == 1
        and compacted_store.version == store.version + 1
    )

    upkeep.reload_days(
        compacted_store,
        frame(spark, [make_record(fetch=3, client_id="3")], "raw_purchases"),
    )
    assert_rows_equal(
        compacted_store.purchases().select("client_id"), [(1,), (1,), (3,)]
    )


def test_compaction_skips_large_files(spark, store):
    upkeep.import_history(
        store,
        frame(
            spark, [make_purchase(client=n, product=n, price=n) for n in range(5000)]
        ),
    )
    upkeep.reload_days(store, frame(spark, [make_record()], "raw_purchases"))
    history_dir, load_dir = store.folders("purchases")
    upkeep.compact(store, file_bytes=250_000)
    assert history_dir in store.folders("purchases") and load_dir not in store.folders(
        "purchases"
    )
    assert store.purchases().count() == 5001


def test_compaction_merges_many_loads_into_one_file_per_month(
    spark, tmp_path, store_dir, stop_at_commit
):
    rows = [make_purchase(f"2023-0{1 + n % 2}-{10 + n % 7}") for n in range(30)] + [
        make_purchase(created_at=None)
    ]
    data_dir = write_tables(tmp_path / "data", purchases=rows)
    stop_at_commit(2)
    with pytest.raises(InterruptedError):
        loading.compact_purchase_table(spark, data_dir, store=store_dir)
    uncompacted = PurchaseStore(spark, store_dir).purchases(with_file=True)
    loads_per_file = (
        uncompacted.groupBy("data_file")
        .agg(F.count_distinct(F.struct("created_at")))
        .collect()
    )
    assert len(loads_per_file) >= 15 and all(
        load_count == 1 for _, load_count in loads_per_file
    )

    compacted = loading.compact_purchase_table(spark, data_dir, store=store_dir)
    assert_rows_equal(compacted.drop("data_file"), frame(spark, rows).collect())
    assert compacted.select(
        "data_file"
    ).distinct().count() == 3 and uncompacted.count() == len(rows)
    assert loading.expired_folders(spark, store_dir).isEmpty()
    assert loading.expired_folders(spark, store_dir, grace_hours=0).count() == 16


def test_compacting_sample_preserves_purchases_and_deletes_own_stale_files(
    spark, sample_dir, store_dir
):
    compacted = loading.compact_purchase_table(
        spark, sample_dir, grace_hours=0, store=store_dir
    )
    assert_rows_equal(
        compacted.drop("data_file"), run_query(sample_dir, "SELECT * FROM purchases")[1]
    )
    month_count = (
        compacted.select(F.trunc("purchase_datetime", "month")).distinct().count()
    )
    assert (
        len(list(Path(store_dir).rglob("*.parquet")))
        == compacted.select("data_file").distinct().count()
        == month_count
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_merge_inserts_missing_rows_exactly_once(spark, request, store_dir, tables):
    data_dir = request.getfixturevalue(tables)
    inserted = loading.merge_new_purchases(spark, data_dir, store=store_dir).collect()
    assert_rows_equal(
        [row[1:] for row in inserted],
        run_query(data_dir, load_sql_definition("purchases_to_merge"))[1],
    )
    [(last_id,)] = run_query(data_dir, "SELECT max(id) FROM purchases")[1]
    assert len({row.id for row in inserted if row.id > last_id}) == len(inserted) > 0
    assert loading.merge_new_purchases(spark, data_dir, store=store_dir).isEmpty()


def test_replay_moves_recovered_records_out_of_quarantine_exactly_once(
    spark, tmp_path, store_dir
):
    raw = [
        make_record(),
        make_record(gender=None),
        make_record(discount_per_item=None, total_price="9"),
        make_record(gender="None"),
    ]
    data_dir = write_tables(tmp_path / "data", raw_purchases=raw)
    for _ in range(2):
        assert_rows_equal(
            loading.replay_quarantine(spark, data_dir, store=store_dir).select(
                "repair"
            ),
            [("gender",)],
        )
    quarantined = (
        PurchaseStore(spark, store_dir)
        .quarantine()
        .select("discount_per_item", "reject_reasons")
    )
    assert_rows_equal(
        quarantined, [(None, ["null_discount_per_item"]), ("0", ["gender_length"])]
    )


def test_replay_does_not_repair_unparseable_discounts(spark, tmp_path, store_dir):
    raw = [
        make_record(gender=gender, discount_per_item=text)
        for gender in ("F", None)
        for text in ("nan", "None", "")
    ]
    data_dir = write_tables(tmp_path / "data", raw_purchases=raw)
    assert loading.replay_quarantine(spark, data_dir, store=store_dir).isEmpty()
    store = PurchaseStore(spark, store_dir)
    assert store.purchases().isEmpty() and store.quarantine().count() == len(raw)


def test_replaying_sample_stores_recovered_records_and_keeps_rest_quarantined(
    spark, sample_dir, store_dir
):
    recovered = loading.replay_quarantine(spark, sample_dir, store=store_dir)
    store = PurchaseStore(spark, store_dir)
    assert_matches_definition(
        store.purchases().select(recovered.columns), sample_dir, "replay_quarantine"
    )
    assert store.quarantine().count() + recovered.count() == len(
        run_query(sample_dir, load_sql_definition("quarantine_records"))[1]
    )


def test_each_run_quarantines_only_new_rejects(spark, tmp_path, store_dir):
    def quarantine(*rows):
        return loading.quarantine_records(
            spark, write_tables(tmp_path / "data", raw_purchases=rows), store=store_dir
        )

    quarantine(make_record(), make_record(quantity="0"))
    quarantined = quarantine(
        make_record(quantity="0"),
        make_record(gender=None),
        make_record("2024-03-01", quantity="x"),
    )
    assert_matches_definition(quarantined, str(tmp_path / "data"), "quarantine_records")
    assert quarantine().count() == 4 and PurchaseStore(spark, store_dir).version == 2


def test_removed_duplicates_reference_retained_row(spark, store):
    with_nulls = make_purchase(gender=None, discount=None)
    upkeep.deduplicate_purchases(
        store,
        frame(
            spark,
            [
                with_nulls,
                make_purchase(gender=""),
                with_nulls,
                make_purchase(gender=" "),
                with_nulls,
            ],
        ),
    )
    upkeep.deduplicate_purchases(store)
    assert_rows_equal(
        upkeep.with_duplicate_counts(store).select("id", "copies"),
        [(1, 3), (2, 1), (4, 1)],
    )
    assert_rows_equal(store.read("removed_copies"), [(3, 1), (5, 1)])
    assert (store.version, store.last_id) == (1, 5)


def test_deduplication_compares_only_candidate_duplicates(spark, store, monkeypatch):
    original_join = skew.Lookup.join
    compared_counts = []

    def spy_join(lookup, df):
        compared_counts.append(df.count())
        return original_join(lookup, df)

    monkeypatch.setattr(skew, "BROADCAST_ROWS", 10)
    monkeypatch.setattr(skew.Lookup, "join", spy_join)
    upkeep.import_history(
        store, frame(spark, [make_purchase(client=n % 1000) for n in range(1040)])
    )
    upkeep.deduplicate_purchases(store)
    assert_rows_equal(store.purchases().select("id"), [(n,) for n in range(1, 1001)])
    assert_rows_equal(
        store.read("removed_copies"), [(n + 1000, n) for n in range(1, 41)]
    )
    assert 80 <= max(compared_counts) < 120


def test_counting_many_duplicates_shuffles_only_candidate_rows(
    spark, store, monkeypatch
):
    upkeep.deduplicate_purchases(
        store, frame(spark, [make_purchase(client=n % 1000) for n in range(1040)])
    )
    original_join = skew.Lookup.join_unskewed
    shuffled_counts = []

    def spy_join(lookup, df, how):
        shuffled_counts.append(df.count())
        return original_join(lookup, df, how)

    monkeypatch.setattr(skew, "BROADCAST_ROWS", 10)
    monkeypatch.setattr(skew.Lookup, "join_unskewed", spy_join)
    assert_rows_equal(
        upkeep.with_duplicate_counts(store).select("id", "copies"),
        [(n, 1 + (n <= 40)) for n in range(1, 1001)],
    )
    assert 40 <= max(shuffled_counts) < 80


def test_audit_detects_constraint_violations(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        purchases=[
            make_purchase(id=5),
            make_purchase(id=5),
            make_purchase(quantity=0),
            make_purchase(),
        ],
    )
    flagged = inspection.audit_purchase_table(spark, data_dir).filter(
        "severity = 'error' AND flagged_rows > 0"
    )
    assert_rows_equal(
        flagged.select("check_name", "flagged_rows"),
        [("repeated_id", 2), ("quantity_not_positive", 1)],
    )
