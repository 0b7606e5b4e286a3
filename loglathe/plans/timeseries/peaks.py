"""The top intervals by error count and their log lines. Lines are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.functions.clock import DEFAULT_INTERVAL_S
from loglathe.functions.patterns import DEFAULT_PATTERN
from loglathe.operators.aggregates import count_by
from loglathe.operators.columns import with_interval_start
from loglathe.operators.entries import bucketed_errors
from loglathe.operators.ordering import rank_by_count, top_per_group
from loglathe.sources.tables import read_log_lines


def top_error_intervals(
    lines: DataFrame,
    k: int = 5,
    pattern: str = DEFAULT_PATTERN,
    interval_s: int = DEFAULT_INTERVAL_S,
) -> DataFrame:
    """Return the top `k` intervals by matching errors per service and day, earliest on ties."""
    counts = count_by(
        bucketed_errors(lines, pattern, interval_s), "service", "log_date", "bucket"
    )
    top_intervals = top_per_group(
        counts, ["service", "log_date"], [F.desc("n"), "bucket"], k
    )
    return with_interval_start(top_intervals, interval_s).select(
        "service", "log_date", "place", "bucket", "interval_start", "n"
    )


def peak_interval_lines(
    lines: DataFrame,
    k: int = 10,
    pattern: str = DEFAULT_PATTERN,
    interval_s: int = DEFAULT_INTERVAL_S,
) -> DataFrame:
    """Return matching errors in the top `k` time-of-day intervals, with the interval count `n`."""
    errors = bucketed_errors(lines, pattern, interval_s)
    top_intervals = rank_by_count(count_by(errors, "bucket")).limit(k)
    return errors.join(F.broadcast(top_intervals), "bucket").select(
        "bucket", "n", "file_id", "line_no", "service", "log_date", "message"
    )


def run_top_error_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five 2-second intervals with the most matching errors per service and day."""
    return top_error_intervals(read_log_lines(spark, data_dir))


def run_peak_interval_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching error lines in the top ten intervals by error count."""
    return peak_interval_lines(read_log_lines(spark, data_dir))
