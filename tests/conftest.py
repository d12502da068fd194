"""Shared pytest fixtures, including the Spark session and test data directories."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import odd_tables
from tests.rows import write_tables
from tillbook.operators import skew
from tillbook.session import build_session
from tillbook.sources.filesystem import Folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[8,2]",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Purchase timestamps are timezone-naive, so a session time zone with DST must not affect results.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    session = build_session("tillbook tests", cores=8, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample dataset (about 35,000 purchases)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.build_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(odd_tables.build_tables(), [])
    )


@pytest.fixture
def store_dir(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def no_broadcasts(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force small tables to use the large-table join strategy, salting every duplicate join key."""
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 50)


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing and automatic broadcast joins."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def plan(
    spark: SparkSession, capsys: pytest.CaptureFixture
) -> Iterator[Callable[[DataFrame], str]]:
    """Yield a function that returns a DataFrame's physical plan as a string."""

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    yield explain
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.fixture
def stop_at_commit(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Return a function that injects a one-time failure just before or after a store commits a given version."""
    original_publish = Folder.publish_text

    def inject_failure(version: int, after: bool = False) -> None:
        def publish_or_fail(folder: Folder, name: str, text: str) -> None:
            should_fail = json.loads(text)["version"] == version
            if after or not should_fail:
                original_publish(folder, name, text)
            if should_fail:
                monkeypatch.setattr(Folder, "publish_text", original_publish)
                raise InterruptedError("stopped by the test")

        monkeypatch.setattr(Folder, "publish_text", publish_or_fail)

    return inject_failure
