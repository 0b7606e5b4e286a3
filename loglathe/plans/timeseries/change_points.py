"""Detect change points in each service's hourly error counts."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.functions.clock import HOUR_MS, period_start
from loglathe.operators.columns import with_period
from loglathe.operators.deliveries import count_distinct_lines
from loglathe.operators.entries import strict_entries
from loglathe.sources.folders import materialize
from loglathe.sources.tables import read_log_lines

_SCHEMA = (
    "service string, segment_no int, first_hour bigint, last_hour bigint, "
    "mean_errors double, total_cost double"
)


def detect_error_change_points(lines: DataFrame, n_segments: int = 5) -> DataFrame:
    """Split each service's hourly error counts into segments that minimise the squared error.

    Every series spans the hours from the first entry to the last. Spark aggregates the lines to one
    count per service and hour, so a task holds one series, whose size is bounded by the time range.
    """
    entries = with_period(strict_entries(lines), "hour", HOUR_MS)
    counts = count_distinct_lines(
        entries, ["service", "hour"], {"n_errors": F.col("level") == "ERROR"}
    )
    hourly = materialize(counts, "hourly")
    min_hour, max_hour = hourly.agg(F.min("hour"), F.max("hour")).first()

    def segment_series(service_counts: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(max_hour - min_hour + 1)
        series[service_counts["hour"] - min_hour] = service_counts["n_errors"]
        breakpoints = find_optimal_breakpoints(series, min(n_segments, len(series)))
        segments = np.split(series, breakpoints[1:-1])
        return pd.DataFrame(
            {
                "service": service_counts["service"].iloc[0],
                "segment_no": np.arange(1, len(breakpoints)),
                "first_hour": min_hour + breakpoints[:-1],
                "last_hour": min_hour + breakpoints[1:] - 1,
                "mean_errors": [segment.mean() for segment in segments],
                "total_cost": sum(segment.var() * len(segment) for segment in segments),
            }
        )

    segments = hourly.groupBy("service").applyInPandas(segment_series, _SCHEMA)
    return segments.withColumns(
        {
            name: period_start(F.col(name), HOUR_MS)
            for name in ("first_hour", "last_hour")
        }
    )


def find_optimal_breakpoints(series: np.ndarray, n_segments: int) -> np.ndarray:
    """Return the segment boundaries, from 0 to `len(series)`, that minimise the squared error.

    Splitting a run of equal values never helps, so the candidates are the indices where the value
    changes, plus the first few in case there are too few. Long constant runs add no search cost.
    """
    changes = np.flatnonzero(np.diff(series)) + 1
    candidates = np.unique(
        np.concatenate([np.arange(n_segments), changes, [len(series)]])
    )
    prefix_sums = np.concatenate([[0], np.cumsum(series - series.mean())])[candidates]

    # Minimising the squared error is equivalent to maximising the explained sum of squares.
    explained = np.full((n_segments + 1, len(candidates)), -np.inf)
    explained[0, 0] = 0
    backpointers = np.zeros(explained.shape, dtype=int)
    for end in range(1, len(candidates)):
        gain = (prefix_sums[end] - prefix_sums[:end]) ** 2 / (
            candidates[end] - candidates[:end]
        )
        scores = explained[:-1, :end] + gain
        backpointers[1:, end], explained[1:, end] = scores.argmax(1), scores.max(1)

    path = [len(candidates) - 1]
    for n_remaining in range(n_segments, 0, -1):
        path.append(backpointers[n_remaining, path[-1]])
    return candidates[path[::-1]]


def run_error_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each service's hourly error counts into five constant-mean segments."""
    return detect_error_change_points(read_log_lines(spark, data_dir))
