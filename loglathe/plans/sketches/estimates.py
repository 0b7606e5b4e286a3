"""Single-pass approximate aggregates whose memory and shuffle size do not grow with line count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.functions.patterns import DEFAULT_PATTERN
from loglathe.operators.columns import with_message_length
from loglathe.operators.entries import level_entries, matching, explode_matches
from loglathe.sources.folders import save, create_scratch_folder
from loglathe.sources.tables import read_log_lines

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_LOG_SIZE = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def build_daily_instance_sketches(
    lines: DataFrame, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Build an HLL sketch of instances per service and day as `service, log_date, sketch`."""
    matches = explode_matches(level_entries(lines), pattern)
    sketch = F.hll_sketch_agg("instance", SKETCH_LOG_SIZE).alias("sketch")
    return matches.groupBy("service", "log_date").agg(sketch)


def estimate_distinct_instances(sketches: DataFrame) -> DataFrame:
    """Estimate `service, log_date, n_distinct` from daily sketches. A null date means all days."""
    per_service = sketches.groupBy("service").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    return sketches.unionByName(per_service, allowMissingColumns=True).select(
        "service", "log_date", F.hll_sketch_estimate("sketch").alias("n_distinct")
    )


def approx_length_quantiles(
    lines: DataFrame,
    percentiles: Sequence[int] = (50, 90, 95, 99),
    pattern: str = DEFAULT_PATTERN,
) -> DataFrame:
    """Estimate length quantiles of matching messages as `level, pct, n, message_length`."""
    entries = with_message_length(matching(level_entries(lines), pattern))
    fractions = [pct / 100 for pct in percentiles]
    per_level = entries.groupBy("level").agg(
        F.count("*").alias("n"),
        F.percentile_approx("message_length", fractions, QUANTILE_ACCURACY).alias(
            "message_length"
        ),
    )
    quantiles = F.inline(
        F.arrays_zip(F.lit(list(percentiles)).alias("pct"), "message_length")
    )
    return per_level.select("level", "n", quantiles).select(
        "level", "pct", "n", "message_length"
    )


def approx_frequent_instances(
    lines: DataFrame, inverse_support: int = 500, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Return `level, instance, n_estimate, total` for the heavy hitters in each level.

    Includes every instance with a relative frequency of at least `1 / inverse_support`, and none
    below half that threshold. The frequent-items sketch has an error under 20% of the threshold,
    so a cutoff at 75% of it is guaranteed to separate the two groups.
    """
    matches = explode_matches(level_entries(lines), pattern)
    k = F.lit(2 * inverse_support)
    max_items_tracked = F.lit(20 * inverse_support)
    sketch = F.call_function("approx_top_k", F.col("instance"), k, max_items_tracked)
    per_level = matches.groupBy("level").agg(
        F.count("*").alias("total"), sketch.alias("top")
    )
    estimates = per_level.select(
        "level", F.inline("top").alias("instance", "n_estimate"), "total"
    )
    return estimates.filter(
        F.col("n_estimate") * inverse_support * 4 >= F.col("total") * 3
    )


def run_approx_distinct_instances(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save the daily sketches and use them to estimate distinct instance counts per service."""
    work_dir = work_dir or create_scratch_folder(spark, "sketches")
    sketches = build_daily_instance_sketches(read_log_lines(spark, data_dir))
    return estimate_distinct_instances(save(sketches, f"{work_dir}/sketches"))


def run_approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90, p95 and p99 lengths of matching messages per level."""
    return approx_length_quantiles(read_log_lines(spark, data_dir))


def run_approx_frequent_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which instances account for at least 0.2% of the occurrences in their level."""
    return approx_frequent_instances(read_log_lines(spark, data_dir))
