"""The four standard reports, for any DataFrame with a `line` column. Rows are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession

from loglathe.functions.clock import DEFAULT_INTERVAL_S
from loglathe.functions.patterns import DEFAULT_PATTERN
from loglathe.operators.aggregates import count_by, max_length_by
from loglathe.operators.columns import (
    BadTimePolicy,
    with_interval_start,
    with_message_length,
)
from loglathe.operators.entries import (
    bucketed_errors,
    bucketed_matches,
    level_entries,
    matching,
)
from loglathe.operators.ordering import rank_by_count, sort_by_keys
from loglathe.sources.tables import read_log_lines


def level_distribution(
    lines: DataFrame,
    pattern: str = DEFAULT_PATTERN,
    interval_s: int = DEFAULT_INTERVAL_S,
    on_bad_time: BadTimePolicy = "drop",
) -> DataFrame:
    """Count matching messages per time-of-day interval and level as `interval_start, level, n`."""
    entries = bucketed_matches(lines, pattern, interval_s, on_bad_time)
    return label_level_counts(count_by(entries, "bucket", "level"), interval_s)


def error_intervals(
    lines: DataFrame,
    pattern: str = DEFAULT_PATTERN,
    interval_s: int = DEFAULT_INTERVAL_S,
    on_bad_time: BadTimePolicy = "drop",
) -> DataFrame:
    """Count matching ERROR messages per interval as `n, interval_start`, highest count first."""
    entries = bucketed_errors(lines, pattern, interval_s, on_bad_time)
    return rank_error_counts(count_by(entries, "bucket"), interval_s)


def level_counts(lines: DataFrame) -> DataFrame:
    """Count all messages per level as `level, n`, without filtering by pattern."""
    return sort_by_level(count_by(level_entries(lines), "level"))


def longest_matching_message(
    lines: DataFrame, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Return the length of the longest matching message per level as `level, max_length`."""
    entries = with_message_length(matching(level_entries(lines), pattern))
    return sort_by_level(max_length_by(entries, "level"))


def label_level_counts(counts: DataFrame, interval_s: int) -> DataFrame:
    """Format `bucket, level, n` as the level distribution, without merging duplicate labels."""
    labelled = with_interval_start(counts, interval_s)
    ordered = sort_by_keys(labelled, "interval_start", "level", "bucket")
    return ordered.select("interval_start", "level", "n")


def rank_error_counts(counts: DataFrame, interval_s: int) -> DataFrame:
    """Format `bucket, n` as a ranking of intervals by error count."""
    return rank_by_count(with_interval_start(counts, interval_s)).select(
        "n", "interval_start"
    )


def sort_by_level(totals: DataFrame) -> DataFrame:
    """Sort by level in a single partition; one row per level does not justify a range shuffle."""
    return sort_by_keys(totals.coalesce(1), "level")


def run_level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching messages per 2-second interval and level."""
    return level_distribution(read_log_lines(spark, data_dir))


def run_error_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank 2-second intervals by their number of matching ERROR messages."""
    return error_intervals(read_log_lines(spark, data_dir))


def run_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per level."""
    return level_counts(read_log_lines(spark, data_dir))


def run_longest_matching_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of the longest matching message per level."""
    return longest_matching_message(read_log_lines(spark, data_dir))
