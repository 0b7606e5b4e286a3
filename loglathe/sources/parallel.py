"""Run independent writes concurrently to improve core utilization."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_WRITES = 8


def write_concurrently(spark: SparkSession, *write_fns: Callable[[], object]) -> list:
    """Run `write_fns` concurrently and return their results. Errors are raised after all finish."""
    with ThreadPoolExecutor(MAX_CONCURRENT_WRITES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fn)) for fn in write_fns
        ]
    return [future.result() for future in futures]
