"""Unsupervised anomaly scoring for hourly host activity and per-thread event transitions."""

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.functions.clock import HOUR_MS, period_start
from loglathe.functions.patterns import DEFAULT_PATTERN, has_match
from loglathe.operators.aggregates import count_by, get_date_range
from loglathe.operators.columns import with_period
from loglathe.operators.deliveries import (
    LINE_KEY,
    count_distinct_lines,
    deduplicate_lines,
)
from loglathe.operators.entries import strict_entries
from loglathe.operators.joins import attach, salted_join
from loglathe.operators.sequences import pair_consecutive_rows
from loglathe.sources.folders import materialize
from loglathe.sources.tables import read_log_lines

# Added to each variance so that a constant feature does not make the covariance matrix singular.
VARIANCE_FLOOR = 0.0001


def score_host_hour_anomalies(
    lines: DataFrame, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Score how far each host-hour deviates from its service's baseline.

    The features are the logarithm of the entry count and the fractions of DEBUG, WARN, ERROR and
    pattern-matching entries. The score is the squared Mahalanobis distance under the service's
    mean and covariance. Spark aggregates both; only the small matrix is inverted in Python.

    Returns `service, host, hour_start, n, score`.
    """
    filters = {level: F.col("level") == level for level in ("DEBUG", "WARN", "ERROR")}
    filters["matching"] = has_match(F.col("message"), pattern)
    entries = with_period(
        strict_entries(lines.where(F.col("host").isNotNull())), "hour", HOUR_MS
    )
    counts = materialize(
        count_distinct_lines(entries, ["service", "host", "hour"], filters),
        "host-hours",
    )

    features = [F.log("n"), *(F.col(name) / F.col("n") for name in filters)]
    pairs = list(product(range(len(features)), repeat=2))
    covariance = F.array(
        *(F.covar_pop(features[min(pair)], features[max(pair)]) for pair in pairs)
    )
    baselines = counts.groupBy("service").agg(
        F.array(*map(F.avg, features)).alias("mean"),
        F.pandas_udf(_invert_covariances, "array<double>")(covariance).alias(
            "precision"
        ),
    )
    centered = [feature - F.col("mean")[i] for i, feature in enumerate(features)]
    score = sum(
        centered[i] * F.col("precision")[k] * centered[j]
        for k, (i, j) in enumerate(pairs)
    )
    hour_start = period_start(F.col("hour"), HOUR_MS).alias("hour_start")
    return attach(counts, baselines, ["service"]).select(
        "service", "host", hour_start, "n", score.alias("score")
    )


def sequence_surprise(lines: DataFrame) -> DataFrame:
    """Compute the surprisal of each event transition on the latest day.

    An event is a (level, logger) pair, and a transition links consecutive events in the same file
    and thread. Surprisal is the transition's negative log probability under a first-order Markov
    model fitted on the earlier days with add-one smoothing.

    Returns `file_id, line_no, previous_line_no, surprise`.
    """
    is_test = (F.col("log_date") == get_date_range(lines).last_day).alias("is_test")
    event = F.concat_ws(" ", "level", "logger").alias("event")
    entries = deduplicate_lines(strict_entries(lines), "thread", event, is_test)
    pairs = pair_consecutive_rows(
        entries, ["file_id", "thread"], "line_no", ["event"]
    ).withColumns(
        {
            "previous_line_no": F.col("previous.line_no"),
            "previous_event": F.col("previous.event"),
        }
    )

    keys = ["previous_event", "event"]
    transition_counts = materialize(
        count_by(pairs.where(~F.col("is_test")), *keys), "transitions"
    )
    source_totals = transition_counts.groupBy("previous_event").agg(
        F.sum("n").alias("n_departures")
    )
    n_events = transition_counts.select(F.explode(F.array(*keys))).distinct().count()
    test_df = salted_join(pairs.where("is_test"), transition_counts, keys)
    test_df = salted_join(test_df, source_totals, ["previous_event"])
    surprisal = F.log((F.col("n_departures") + n_events + 1) / (F.col("n") + 1)).alias(
        "surprise"
    )
    return test_df.fillna(0, ["n", "n_departures"]).select(
        *LINE_KEY, "previous_line_no", surprisal
    )


def run_unusual_host_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each host-hour relative to its service's baseline."""
    return score_host_hour_anomalies(read_log_lines(spark, data_dir))


def run_sequence_surprise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the surprisal of the latest day's event transitions, given the earlier days."""
    return sequence_surprise(read_log_lines(spark, data_dir))


def _invert_covariances(covariances: pd.Series) -> pd.Series:
    """Invert each flattened covariance matrix after adding `VARIANCE_FLOOR` to its diagonal."""

    def invert(flat_cov: np.ndarray) -> np.ndarray:
        size = int(np.sqrt(len(flat_cov)))
        return np.linalg.inv(
            flat_cov.reshape(size, size) + VARIANCE_FLOOR * np.eye(size)
        ).ravel()

    return covariances.map(invert)
