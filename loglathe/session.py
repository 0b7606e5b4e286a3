"""SparkSession creation and default configuration for loglathe jobs."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Regex matching is CPU-intensive, so spread even small inputs across all cores.
    "spark.sql.files.openCostInBytes": "512k",
    # Batches and iterations reuse the same plans, and cached code is already JIT-compiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.checkpoint.compress": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
ROWS_PER_TASK = 250_000
MAX_SHUFFLE_PARTITIONS = 20_000

_settings_lock = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, spark-submit determines it.

    The defaults do not affect results, so every job also runs in an externally created session.
    """
    builder = SparkSession.builder.appName("loglathe").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Override session settings within a `with` block, holding a lock until they are restored."""
    with _settings_lock:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


@contextmanager
def small_tasks(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Scale the partition count with `n_rows` so that tasks can sort without spilling."""
    target_partitions = min(n_rows // ROWS_PER_TASK, MAX_SHUFFLE_PARTITIONS)
    n_partitions = max(
        target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    settings = {
        "spark.sql.shuffle.partitions": n_partitions,
        # Log lines take about ten times their compressed size in a task's memory.
        "spark.sql.files.maxPartitionBytes": "16m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    }
    with temporary_settings(spark, settings):
        yield
