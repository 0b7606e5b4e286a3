"""Per-service error time series: bursts, sliding-window rates and spikes."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from loglathe.functions import clock
from loglathe.functions.clock import DEFAULT_INTERVAL_S, MINUTE_MS, SECOND_MS
from loglathe.functions.patterns import DEFAULT_PATTERN, has_match
from loglathe.operators.columns import with_period
from loglathe.operators.deliveries import count_distinct_lines
from loglathe.operators.entries import matching, strict_entries
from loglathe.operators.sequences import with_lookback_columns, exclusive_prefix_sum
from loglathe.sources.folders import materialize
from loglathe.sources.tables import read_log_lines


def error_bursts(
    lines: DataFrame,
    pattern: str = DEFAULT_PATTERN,
    interval_s: int = DEFAULT_INTERVAL_S,
) -> DataFrame:
    """Return `service, burst_start, burst_end, n, peak_n, peak_start` for each error burst.

    A burst is a run of consecutive intervals that each contain a matching error for the service.
    """
    width_ms = clock.require_interval(interval_s) * SECOND_MS
    errors = matching(strict_entries(lines, ["ERROR"]), pattern)
    counts = count_distinct_lines(
        with_period(errors, "slot", width_ms), ["service", "slot"]
    )
    ranked = exclusive_prefix_sum(
        materialize(counts, "slots"), ["service"], "slot", {"rank": F.lit(1)}
    )

    # Gaps and islands: `slot - rank` is constant within a burst, so it serves as the grouping key.
    slot = F.col("slot")
    bursts = ranked.groupBy("service", slot - F.col("rank")).agg(
        F.min(slot).alias("first"),
        F.max(slot).alias("last"),
        F.sum("n").alias("n"),
        F.max(F.struct("n", (-slot).alias("earliness"))).alias("peak"),
    )
    return bursts.select(
        "service",
        clock.period_start(F.col("first"), width_ms).alias("burst_start"),
        clock.period_start(F.col("last") + 1, width_ms).alias("burst_end"),
        "n",
        F.col("peak.n").alias("peak_n"),
        clock.period_start(-F.col("peak.earliness"), width_ms).alias("peak_start"),
    )


def sliding_error_rate(
    lines: DataFrame, window_minutes: int = 5, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Compute entry, error and matching error counts and `error_share` per sliding window.

    Windows slide by one minute. Entries are pre-aggregated per minute, so only counts are exploded.
    """
    is_error = F.col("level") == "ERROR"
    count_conditions = {
        "n_errors": is_error,
        "n_matching_errors": is_error & has_match(F.col("message"), pattern),
    }
    entries = with_period(strict_entries(lines), "minute", MINUTE_MS)
    window_starts = F.sequence(F.col("minute") - (window_minutes - 1), "minute")
    return (
        count_distinct_lines(entries, ["service", "minute"], count_conditions)
        .withColumn("start", F.explode(window_starts))
        .groupBy(
            "service",
            clock.period_start(F.col("start"), MINUTE_MS).alias("window_start"),
        )
        .agg(*(F.sum(name).alias(name) for name in ("n", *count_conditions)))
        .withColumn("error_share", F.col("n_errors") / F.col("n"))
    )


def error_spikes(
    lines: DataFrame,
    baseline_minutes: int = 60,
    min_errors: int = 5,
    n_deviations: int = 3,
) -> DataFrame:
    """Return the minutes in which a service's error count spikes above its rolling baseline.

    The baseline is the mean and population standard deviation of the preceding
    `baseline_minutes`, counting minutes without errors as 0.
    """
    errors = with_period(strict_entries(lines, ["ERROR"]), "minute", MINUTE_MS)
    n = F.col("n").cast("decimal(15, 0)")

    def compute_baseline_sums(window: WindowSpec) -> dict[str, Column]:
        baseline_window = window.rangeBetween(-baseline_minutes, -1)
        return {
            "total": F.coalesce(F.sum(n).over(baseline_window), F.lit(0)),
            "squares": F.coalesce(F.sum(n * n).over(baseline_window), F.lit(0)),
        }

    minute_counts = count_distinct_lines(errors, ["service", "minute"])
    with_baseline = with_lookback_columns(
        minute_counts, ["service"], "minute", baseline_minutes, compute_baseline_sums
    )

    # Scale to integers so rounding cannot misclassify a count exactly on the threshold.
    total = F.col("total")
    excess = n * baseline_minutes - total
    scaled_variance = F.col("squares") * baseline_minutes - total * total
    is_spike = (
        (n >= min_errors)
        & (excess > 0)
        & (excess * excess > scaled_variance * n_deviations**2)
    )
    return with_baseline.filter(is_spike).select(
        "service",
        clock.period_start(F.col("minute"), MINUTE_MS).alias("minute_start"),
        "n",
        (total.cast("double") / baseline_minutes).alias("baseline_mean"),
        (F.sqrt(scaled_variance) / baseline_minutes).alias("baseline_sd"),
    )


def run_error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive 2-second intervals with matching errors, and their span and peak."""
    return error_bursts(read_log_lines(spark, data_dir))


def run_sliding_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's error rate over five-minute sliding windows."""
    return sliding_error_rate(read_log_lines(spark, data_dir))


def run_error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes with at least five errors and a z-score above 3 against the preceding hour."""
    return error_spikes(read_log_lines(spark, data_dir))
