"""Variants of the log level distribution: timestamped, gap-filled and multi-resolution."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglathe.functions import clock
from loglathe.functions.clock import DAY_MS, DEFAULT_INTERVAL_S, SECOND_MS
from loglathe.functions.patterns import DEFAULT_PATTERN
from loglathe.operators.aggregates import count_by
from loglathe.operators.deliveries import count_distinct_lines
from loglathe.operators.entries import bucketed_matches, matching, strict_entries
from loglathe.operators.sequences import exclusive_prefix_sum
from loglathe.sources.tables import read_log_lines

RESOLUTIONS_S = (2, 60, 600, 3600)
_CHART_LEVELS = ("DEBUG", "INFO", "WARN", "ERROR")


def dated_level_distribution(
    lines: DataFrame,
    pattern: str = DEFAULT_PATTERN,
    interval_s: int = DEFAULT_INTERVAL_S,
) -> DataFrame:
    """Return `service, interval_start, level, n, n_hosts` for matching entries, excluding TRACE.

    Intervals are keyed by full timestamp, so different days and hours are aggregated separately.
    """
    entries = matching(strict_entries(lines), pattern).filter(F.col("level") != "TRACE")
    start_ms = clock.floor_to_multiple(
        F.col("ts_ms"), clock.require_interval(interval_s) * SECOND_MS
    )
    keys = ["service", "interval_start", "level"]
    bucketed = entries.withColumn("interval_start", clock.ms_to_timestamp(start_ms))
    per_host = count_distinct_lines(bucketed, [*keys, "host"])
    return per_host.groupBy(keys).agg(
        F.sum("n").alias("n"), F.count("host").alias("n_hosts")
    )


def dense_level_timeline(
    lines: DataFrame,
    pattern: str = DEFAULT_PATTERN,
    interval_s: int = DEFAULT_INTERVAL_S,
) -> DataFrame:
    """Return zero-filled level counts and cumulative `errors_so_far` for every interval of the day.

    All days share the same time-of-day intervals. Times of 24:00 and later are excluded.
    """
    n_buckets = math.ceil(DAY_MS / (clock.require_interval(interval_s) * SECOND_MS))
    bucket = F.col("bucket")
    entries = bucketed_matches(lines, pattern, interval_s).filter(bucket < n_buckets)
    all_buckets = lines.sparkSession.range(n_buckets).withColumnRenamed("id", "bucket")
    level_aggs = {
        f"n_{level.lower()}": F.sum(
            F.when(F.col("level") == level, F.col("n")).otherwise(0)
        )
        for level in _CHART_LEVELS
    }
    pivoted = (
        count_by(entries, "bucket", "level")
        .unionByName(all_buckets, allowMissingColumns=True)
        .groupBy("bucket")
        .agg(*(total.alias(name) for name, total in level_aggs.items()))
    )
    return exclusive_prefix_sum(
        pivoted, [], "bucket", {"earlier": F.col("n_error")}, block_width=4096
    ).select(
        "bucket",
        clock.format_hh_mm_ss(bucket * interval_s).alias("clock"),
        *level_aggs,
        (F.col("earlier") + F.col("n_error")).alias("errors_so_far"),
    )


def multi_resolution_counts(
    lines: DataFrame,
    pattern: str = DEFAULT_PATTERN,
    widths_s: Sequence[int] = RESOLUTIONS_S,
) -> DataFrame:
    """Return `interval_s, bucket, level, n, level_share` at each interval width, for drill-down.

    Lines are counted once, at the greatest common divisor of the widths, and then rolled up.
    """
    base_interval_s = math.gcd(*map(clock.require_interval, widths_s))
    base_counts = count_by(
        bucketed_matches(lines, pattern, base_interval_s), "bucket", "level"
    )
    counts = (
        base_counts.withColumn("interval_s", F.explode(F.lit(sorted(set(widths_s)))))
        .withColumn(
            "bucket",
            clock.truncating_div(
                F.col("bucket") * base_interval_s, F.col("interval_s")
            ),
        )
        .groupBy("interval_s", "bucket", "level")
        .agg(F.sum("n").alias("n"))
    )
    bucket_total = F.sum("n").over(Window.partitionBy("interval_s", "bucket"))
    return counts.withColumn("level_share", F.col("n") / bucket_total)


def run_dated_level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching entries per service, timestamped 2-second interval and level."""
    return dated_level_distribution(read_log_lines(spark, data_dir))


def run_dense_level_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching messages in every 2-second interval of the day, gap-filled for charting."""
    return dense_level_timeline(read_log_lines(spark, data_dir))


def run_multi_resolution_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching messages per level at resolutions from two seconds to one hour."""
    return multi_resolution_counts(read_log_lines(spark, data_dir))
