from __future__ import annotations

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tillbook import scratch
from tillbook.sources import keyed
from tillbook.sources.store import TableStore


def test_transaction_commits_tables_atomically(spark, store_dir):
    store = TableStore(spark, store_dir)
    with store.transaction():
        store.append("a", spark.range(1))
        store.append("b", spark.range(2))
        assert store.read("b").count() == 2
        assert not TableStore(spark, store_dir).has("a")
    assert [TableStore(spark, store_dir).read(name).count() for name in "ab"] == [1, 2]


def test_interrupted_transaction_rolls_back(spark, store_dir):
    store = TableStore(spark, store_dir)
    store.append("a", spark.range(1))
    with pytest.raises(InterruptedError), store.transaction():
        store.replace("a", spark.range(5))
        store.notes["done"] = True
        raise InterruptedError
    store.append("a", spark.range(7, 8))
    assert_rows_equal(store.read("a"), [(0,), (7,)])
    assert store.notes == {}


def test_concurrent_write_conflict_fails_second_commit(spark, store_dir):
    slow_writer = TableStore(spark, store_dir)
    with pytest.raises(FileExistsError), slow_writer.transaction():
        slow_writer.append("a", spark.range(1))
        TableStore(spark, store_dir).append("a", spark.range(5, 6))
    assert_rows_equal(slow_writer.read("a"), [(5,)])


def test_reader_keeps_snapshot_after_table_is_replaced(spark, store_dir):
    store = TableStore(spark, store_dir)
    snapshot = store.replace("a", spark.range(1))
    assert store.replace("a", spark.range(3)).count() == 3
    assert snapshot.count() == 1


def test_store_deletes_only_its_own_expired_folders(spark, store_dir):
    TableStore(spark, store_dir).replace("a", spark.range(1))
    store, folders = TableStore(spark, store_dir), []
    for size in (2, 3):
        folders += store.folders("a")
        store.replace("a", spark.range(size))
    store.free_own_folders(timedelta(hours=1))
    assert (
        store.expired_folders(timedelta(hours=1)) == []
        and store.expired_folders(timedelta(0)) == folders
    )

    store.free_own_folders(timedelta(0))
    assert [Path(folder).exists() for folder in folders] == [True, False]
    assert store.read("a").count() == 3


def test_reading_unknown_table_raises(spark, store_dir):
    with pytest.raises(LookupError):
        TableStore(spark, store_dir).read("a")


def test_keyed_table_keeps_latest_row_per_key(spark, store_dir, monkeypatch):
    monkeypatch.setattr(keyed, "MERGES_PER_REWRITE", 2)
    table = keyed.KeyedTable(
        TableStore(spark, store_dir), "t", "key int, value int", ["key"]
    )
    expected = {}
    for changes in [{1: 1, 2: 2}, {2: None, 3: 3}, {1: 10}, {2: 20, 3: None}]:
        table.merge(
            spark.createDataFrame(changes.items(), table.schema),
            delete_where=F.isnull("value"),
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert_rows_equal(table.read(), expected.items())
        assert len(table.store.folders("t")) <= 2


def test_temporary_table_uses_checkpoint_dir_and_is_deleted_on_exit(spark):
    checkpoint_dir = Path(urlparse(scratch.ensure_checkpoint_dir(spark)).path)
    with scratch.temporary_table(spark.range(3)) as table:
        table_dir = Path(urlparse(table.inputFiles()[0]).path).parent
        assert table_dir.parent == checkpoint_dir and table.count() == 3
    assert checkpoint_dir.exists() and not table_dir.exists()


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch.ensure_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
