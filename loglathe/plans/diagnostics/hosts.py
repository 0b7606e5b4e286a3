"""Host health diagnostics: warnings that precede errors, logging gaps and error rate outliers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from loglathe.functions.clock import MINUTE_MS, ms_to_timestamp
from loglathe.operators.columns import with_period
from loglathe.operators.deliveries import (
    LINE_KEY,
    count_distinct_lines,
    deduplicate_lines,
)
from loglathe.operators.entries import strict_entries
from loglathe.operators.joins import attach, salted_join
from loglathe.operators.sequences import with_lookback_columns
from loglathe.sources.folders import materialize
from loglathe.sources.tables import read_log_lines


def warning_before_error(lines: DataFrame, lookback_ms: int = MINUTE_MS) -> DataFrame:
    """Join each error to the latest warning on its host at most `lookback_ms` earlier, if any.

    This as-of join runs on one row per host and millisecond, so a burst at one timestamp costs
    no more than a single line. Ties between warnings are broken by file and line number.
    """
    level, ts_ms = F.col("level"), F.col("ts_ms")
    entries = strict_entries(lines.filter(F.col("host").isNotNull()), ["WARN", "ERROR"])
    warning = F.when(level == "WARN", F.struct(ts_ms, *LINE_KEY, "logger", "message"))
    by_timestamp = entries.groupBy("host", ts_ms).agg(
        F.max(warning).alias("warning"), F.bool_or(level == "ERROR").alias("has_error")
    )

    def get_latest_warning(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return {"warning": F.last("warning", ignorenulls=True).over(frame)}

    preceding_warnings = (
        with_lookback_columns(
            by_timestamp, ["host"], "ts_ms", lookback_ms, get_latest_warning
        )
        .withColumn("lead_ms", ts_ms - F.col("warning.ts_ms"))
        .filter(F.col("has_error") & (F.col("lead_ms") <= lookback_ms))
    )
    errors = materialize(
        deduplicate_lines(strict_entries(lines, ["ERROR"]), "host", ts_ms), "errors"
    )
    return salted_join(errors, preceding_warnings, ["host", "ts_ms"]).select(
        *LINE_KEY,
        "host",
        ms_to_timestamp(ts_ms).alias("ts"),
        F.col("warning.logger").alias("warn_logger"),
        F.col("warning.message").alias("warn_message"),
        "lead_ms",
    )


def host_silences(
    lines: DataFrame, gap_threshold_ms: int = 30 * MINUTE_MS
) -> DataFrame:
    """Return `host, silent_from, resumed_at, silent_ms` for logging gaps over `gap_threshold_ms`.

    If a host never resumes, its gap is measured up to the last entry of any host. A reportable gap
    cannot fit in a slot as wide as the threshold, so only each slot's first and last time are kept.
    """
    entries = with_period(strict_entries(lines), "slot", gap_threshold_ms)
    time_bounds = [F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms")]
    slots = materialize(entries.groupBy("host", "slot").agg(*time_bounds), "slots")
    latest_entry_ms = slots.select(F.max("last_ms")).scalar()
    resumed_ms = F.lead("first_ms").over(Window.partitionBy("host").orderBy("slot"))
    gaps = slots.filter(F.col("host").isNotNull()).select(
        "host",
        ms_to_timestamp(F.col("last_ms")).alias("silent_from"),
        ms_to_timestamp(resumed_ms).alias("resumed_at"),
        (F.coalesce(resumed_ms, latest_entry_ms) - F.col("last_ms")).alias("silent_ms"),
    )
    return gaps.filter(F.col("silent_ms") > gap_threshold_ms)


def outlier_hosts(lines: DataFrame) -> DataFrame:
    """Compute each host's error `z_score` against the pooled error rate of its service's other hosts."""
    entries = strict_entries(lines.filter(F.col("host").isNotNull()))
    host_counts = count_distinct_lines(
        entries, ["service", "host"], {"n_errors": F.col("level") == "ERROR"}
    )
    service_totals = host_counts.groupBy("service").agg(
        F.sum("n").alias("all_entries"), F.sum("n_errors").alias("all_errors")
    )
    n, n_errors = F.col("n"), F.col("n_errors")
    peer_rate = F.try_divide(F.col("all_errors") - n_errors, F.col("all_entries") - n)
    z_score = F.try_divide(
        n_errors - n * peer_rate, F.sqrt(n * peer_rate * (1 - peer_rate))
    )
    return attach(host_counts, service_totals, ["service"]).select(
        "service",
        "host",
        n,
        n_errors,
        peer_rate.alias("peer_share"),
        z_score.alias("z_score"),
    )


def run_warning_before_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the latest warning on the same host in the minute before each error."""
    return warning_before_error(read_log_lines(spark, data_dir))


def run_host_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 30 minutes in each host's logs."""
    return host_silences(read_log_lines(spark, data_dir))


def run_outlier_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each host's error rate with that of the other hosts in its service."""
    return outlier_hosts(read_log_lines(spark, data_dir))
