"""Match rates and message length statistics. Lengths are in UTF-16 code units."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglathe.functions.clock import floor_to_multiple
from loglathe.functions.patterns import DEFAULT_PATTERN, has_match, instances
from loglathe.functions.text import utf16_length
from loglathe.operators.aggregates import count_by, match_totals_by
from loglathe.operators.columns import with_column_evaluated_once, with_message_length
from loglathe.operators.deliveries import LINE_KEY
from loglathe.operators.entries import level_entries, matching
from loglathe.operators.ordering import top_distinct_per_group, top_per_group
from loglathe.sources.tables import read_log_lines


def match_rate_subtotals(lines: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Compute counts, match rate and maximum matching message length by service, day and level.

    All subtotals are included, with null meaning "all". The cube runs on pre-aggregated totals to
    avoid expanding every input line once per grouping set.
    """
    keys = ["service", "log_date", "level"]
    base_totals = match_totals_by(level_entries(lines), *keys, pattern=pattern)
    return base_totals.cube(*keys).agg(
        F.sum("n").alias("n"),
        F.sum("n_matching").alias("n_matching"),
        (F.sum("n_matching") / F.sum("n")).alias("match_share"),
        F.max("max_length").alias("max_length"),
    )


def longest_messages(
    lines: DataFrame, k: int = 10, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Return the `k` longest matching messages per level, with their file ID and line number."""
    columns = [*LINE_KEY, "message_length", "message"]
    entries = with_message_length(matching(level_entries(lines), pattern)).select(
        "level", *columns
    )
    top_k = top_distinct_per_group(
        entries, ["level"], [F.desc("message_length"), *LINE_KEY], k
    )
    return top_k.select("level", "place", *columns)


def longest_instance_messages(
    lines: DataFrame, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Find the maximum instance length per level.

    Also returns the count and min/max length of the messages containing an instance that long.
    """
    entries = with_column_evaluated_once(
        level_entries(lines), "found", instances(F.col("message"), pattern)
    )
    max_instance_length = F.array_max(F.transform("found", utf16_length)).alias(
        "instance_length"
    )
    by_length = (
        with_message_length(entries.filter(F.size("found") > 0))
        .groupBy("level", max_instance_length)
        .agg(
            F.count("*").alias("n"),
            F.min("message_length").alias("min_length"),
            F.max("message_length").alias("max_length"),
        )
    )
    return top_per_group(by_length, ["level"], [F.desc("instance_length")], 1).drop(
        "place"
    )


def message_length_histogram(
    lines: DataFrame, bin_width: int = 10, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Compute a histogram of message lengths and its cumulative distribution.

    Returns `level, has_match, bin_start, n, share_so_far`.
    """
    bins = count_by(
        with_message_length(level_entries(lines)),
        "level",
        has_match(F.col("message"), pattern).alias("has_match"),
        floor_to_multiple(F.col("message_length"), bin_width).alias("bin_start"),
    )
    # One row per bin, so the window size is bounded by the maximum message length, not line count.
    window = Window.partitionBy("level", "has_match")
    cumulative_count = F.sum("n").over(window.orderBy("bin_start"))
    return bins.withColumn("share_so_far", cumulative_count / F.sum("n").over(window))


def run_match_rate_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the match rate by service, day and level, with all subtotals."""
    return match_rate_subtotals(read_log_lines(spark, data_dir))


def run_longest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten longest matching messages per level."""
    return longest_messages(read_log_lines(spark, data_dir))


def run_longest_instance_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length statistics for the messages containing each level's longest instance."""
    return longest_instance_messages(read_log_lines(spark, data_dir))


def run_message_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a message length histogram per level and match status, with a bin width of 10."""
    return message_length_histogram(read_log_lines(spark, data_dir))
