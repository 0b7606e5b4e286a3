"""Log shipping lag metrics, which indicate when an interval's count can be considered final."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.functions.clock import timestamp_to_ms
from loglathe.operators.entries import strict_entries
from loglathe.operators.joins import attach
from loglathe.operators.quantiles import build_coarse_histogram, compute_exact_quantiles
from loglathe.sources.folders import materialize
from loglathe.sources.tables import read_log_lines


def shipping_lag_by_host(lines: DataFrame) -> DataFrame:
    """Return `host, n, n_ahead, p50_ms, p99_ms, max_ms` for the lag from logging to shipping.

    Quantiles are exact. `n_ahead` counts entries with a negative lag, which indicates that the
    host's clock runs ahead. Entries with a null host are grouped into one row.
    """
    lags = _compute_shipping_lags(lines)
    histogram = build_coarse_histogram(
        lags, ["host"], "lag", {"n_ahead": F.col("lag") < 0}
    )
    totals = histogram.groupBy("host").agg(
        F.sum("n").alias("n"), F.sum("n_ahead").alias("n_ahead")
    )
    percentiles = {"p50_ms": 50, "p99_ms": 99, "max_ms": 100}
    return attach(
        totals,
        compute_exact_quantiles(lags, histogram, ["host"], "lag", percentiles),
        ["host"],
    )


def host_clock_offsets(lines: DataFrame) -> DataFrame:
    """Estimate how far each host's clock runs ahead, returning `host, n, offset_ms`.

    Stalls can only increase shipping lag, so a host's 10th percentile lag approximates its baseline
    transit time minus its clock skew. The median host is assumed to have no skew. Every host with
    an entry gets a row, but the estimate is less reliable when the entry count `n` is small.
    """
    lags = _compute_shipping_lags(lines.filter(F.col("host").isNotNull()))
    histogram = build_coarse_histogram(lags, ["host"], "lag")
    entry_counts = histogram.groupBy("host").agg(F.sum("n").alias("n"))
    p10_lags = compute_exact_quantiles(
        lags, histogram, ["host"], "lag", {"quick_ms": 10}
    )
    host_stats = materialize(entry_counts.join(p10_lags, "host"), "hosts")
    median_p10_ms = host_stats.select(F.median("quick_ms")).scalar()
    return host_stats.select(
        "host", "n", (median_p10_ms - F.col("quick_ms")).alias("offset_ms")
    )


def run_shipping_lag_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the median, p99 and maximum shipping lag per host."""
    return shipping_lag_by_host(read_log_lines(spark, data_dir))


def run_host_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each host's clock skew, which shifts its lines into the wrong intervals."""
    return host_clock_offsets(read_log_lines(spark, data_dir))


def _compute_shipping_lags(lines: DataFrame) -> DataFrame:
    lag = timestamp_to_ms(F.col("shipped_at")) - F.col("ts_ms")
    return strict_entries(lines).withColumn("lag", lag)
