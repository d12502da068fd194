"""SparkSession setup for the CLI and tests. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Streaming jobs checkpoint in every micro-batch; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming and iterative jobs repeat query plans, so cache generated code and share it across sessions.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of each column costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs run unattended.
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str, cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session using the `spark-submit` master, or in local mode if `cores` is set.

    `settings` take precedence over `DEFAULT_SPARK_CONF`.
    """
    builder = SparkSession.builder.appName(app_name).config(map=DEFAULT_SPARK_CONF)
    if cores is not None:
        builder = builder.master(f"local[{cores}]").config(
            "spark.sql.shuffle.partitions", cores
        )
    return builder.config(map=dict(settings or {})).getOrCreate()
