"""Lagged cross-correlation of error counts between services."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.functions.clock import MINUTE_MS
from loglathe.operators.columns import with_period
from loglathe.operators.deliveries import count_distinct_lines
from loglathe.operators.entries import strict_entries
from loglathe.sources.folders import materialize
from loglathe.sources.tables import read_log_lines

SERVICES_PER_BAND = 8
_SCHEMA = "leader string, follower string, lag_minutes int, correlation double"


def service_error_correlation(lines: DataFrame, max_lag: int = 5) -> DataFrame:
    """Return `leader, follower, lag_minutes, correlation` for per-minute service error counts.

    Every series spans the minutes from the first entry to the last, with gaps filled with 0. The
    correlation is null if either series is constant. The matrix is partitioned into tiles of a few
    services per side, and each tile is computed by matrix multiplication to avoid a self-join.
    """
    entries = with_period(strict_entries(lines), "minute", MINUTE_MS)
    counts = count_distinct_lines(
        entries, ["service", "minute"], {"n_errors": F.col("level") == "ERROR"}
    )
    minute_counts = materialize(
        counts.drop("n").withColumnRenamed("n_errors", "n"), "minutes"
    )
    first, last = minute_counts.agg(F.min("minute"), F.max("minute")).first()
    series = minute_counts.where(F.col("n") > 0)

    n_bands = max(
        1, math.ceil(series.select("service").distinct().count() / SERVICES_PER_BAND)
    )
    band = F.pmod(F.hash("service"), F.lit(n_bands))
    other_band = F.col("other_band")
    replicated = series.withColumn("other_band", F.explode(F.lit(list(range(n_bands)))))
    as_leader = replicated.withColumns(
        {"row": band, "column": other_band, "leads": F.lit(True)}
    )
    as_follower = replicated.withColumns(
        {"row": other_band, "column": band, "leads": F.lit(False)}
    )

    def correlate_tile(tile: pd.DataFrame) -> pd.DataFrame:
        leaders = _pivot_by_minute(tile[tile["leads"]])
        followers = _pivot_by_minute(tile[~tile["leads"]])
        return pd.concat(
            _compute_lagged_correlations(leaders, followers, lag, first, last)
            for lag in range(max_lag + 1)
        )

    tiles = as_leader.unionByName(as_follower).groupBy("row", "column")
    return tiles.applyInPandas(correlate_tile, _SCHEMA).where(
        F.col("leader") != F.col("follower")
    )


def run_service_error_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the error counts of every pair of services at lags of up to five minutes."""
    return service_error_correlation(read_log_lines(spark, data_dir))


def _pivot_by_minute(counts: pd.DataFrame) -> pd.DataFrame:
    """Pivot to one column per service, with rows only for minutes that have errors."""
    return (
        counts.pivot(index="minute", columns="service", values="n")
        .fillna(0)
        .astype("int64")
    )


def _compute_lagged_correlations(
    leaders: pd.DataFrame, followers: pd.DataFrame, lag: int, first: int, last: int
) -> pd.DataFrame:
    length = max(last - first + 1 - lag, 0)
    x = leaders[leaders.index <= last - lag]
    y = followers[followers.index >= first + lag]
    products = x.to_numpy(float).T @ y.reindex(x.index + lag, fill_value=0).to_numpy(
        float
    )
    covariance = length * products - np.outer(
        x.to_numpy(float).sum(0), y.to_numpy(float).sum(0)
    )
    scale = np.sqrt(np.outer(_scaled_variance(x, length), _scaled_variance(y, length)))
    correlation = np.divide(
        covariance, scale, out=np.full_like(scale, np.nan), where=scale > 0
    )
    return pd.DataFrame(
        {
            "leader": np.repeat(x.columns, len(y.columns)),
            "follower": np.tile(y.columns, len(x.columns)),
            "lag_minutes": lag,
            "correlation": np.clip(correlation, -1, 1).ravel(),
        }
    )


def _scaled_variance(counts: pd.DataFrame, length: int) -> np.ndarray:
    """Return column variances times `length` squared. Integer math gives exactly 0 if constant."""
    int_counts = counts.to_numpy(object)
    return (length * (int_counts * int_counts).sum(0) - int_counts.sum(0) ** 2).astype(
        float
    )
