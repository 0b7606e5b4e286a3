"""Memory management for Python workers, which outlive their tasks and share executor memory."""

import ctypes

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES = 4 << 20
_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at `BATCH_BYTES`, unless the session already sets a limit.

    Several copies of each batch are held in memory, some of them off-heap.
    """
    if spark.conf.get(_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_CONFIG_KEY, BATCH_BYTES)


def release_memory() -> None:
    """Release unused memory from the Arrow and C library allocators to the operating system."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)
