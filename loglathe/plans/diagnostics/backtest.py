"""Backtest saved patterns as alert rules against historical incident tickets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.functions.clock import MINUTE_MS, floor_to_multiple, timestamp_to_micros
from loglathe.operators.aggregates import get_date_range
from loglathe.operators.deliveries import count_distinct_lines
from loglathe.operators.entries import strict_entries
from loglathe.operators.saved_patterns import (
    validate_patterns,
    explode_matching_patterns,
)
from loglathe.plans.diagnostics.incidents import join_incidents, fill_missing_end_times
from loglathe.sources.folders import materialize
from loglathe.sources.small import create_small_df
from loglathe.sources.tables import read_log_lines, read_table

_RULE_KEYS = ["pattern_id", "threshold"]


def pattern_alert_backtest(
    lines: DataFrame,
    patterns: DataFrame,
    incidents: DataFrame,
    thresholds: Sequence[int] = (1, 3, 10),
) -> DataFrame:
    """Return `pattern_id, threshold, n_alarms, n_false, n_detected, n_missed, mean_delay_s` per rule.

    A rule raises an alarm for each service and minute with at least `threshold` matching errors.
    An alarm is a false positive unless its minute starts within an incident of that service.
    Detection delay is measured from an incident's start to the end of the first such minute.
    Every valid pattern appears in the result, even if it raises no alarms.
    """
    valid_patterns = validate_patterns(patterns)
    matches = explode_matching_patterns(
        strict_entries(lines, ["ERROR"]), valid_patterns
    )
    by_minute = matches.withColumn(
        "ts_ms", floor_to_multiple(F.col("ts_ms"), MINUTE_MS)
    )
    counts = count_distinct_lines(
        by_minute, ["pattern_id", "service", "log_date", "ts_ms"]
    )
    minute_counts = materialize(counts, "minutes")
    exploded_thresholds = F.explode(F.lit(list(thresholds)))
    alarms = minute_counts.withColumn("threshold", exploded_thresholds).filter(
        F.col("n") >= F.col("threshold")
    )

    labelled_alarms = join_incidents(
        alarms, fill_missing_end_times(incidents), get_date_range(minute_counts), "left"
    )
    alarms_by_incident = labelled_alarms.groupBy(*_RULE_KEYS, "incident_id").agg(
        F.count("*").alias("n"), F.min("ts_ms").alias("first_ms")
    )
    delay_us = (F.col("first_ms") + MINUTE_MS) * 1_000 - timestamp_to_micros(
        F.col("started_at")
    )
    rule_metrics = (
        alarms_by_incident.join(incidents, "incident_id", "left")
        .groupBy(_RULE_KEYS)
        .agg(
            F.sum(F.when(F.col("incident_id").isNull(), F.col("n"))).alias("n_false"),
            F.count("incident_id").alias("n_detected"),
            F.avg(delay_us / 1e6).alias("mean_delay_s"),
        )
    )
    pattern_ids = create_small_df(
        lines.sparkSession, zip(valid_patterns), "pattern_id bigint"
    )
    counts = ["n_alarms", "n_false", "n_detected"]
    n_missed = (incidents.count() - F.col("n_detected")).alias("n_missed")
    return (
        pattern_ids.withColumn("threshold", exploded_thresholds)
        .join(
            alarms.groupBy(_RULE_KEYS).agg(F.count("*").alias("n_alarms")),
            _RULE_KEYS,
            "left",
        )
        .join(rule_metrics, _RULE_KEYS, "left")
        .fillna(0, counts)
        .select(*_RULE_KEYS, *counts, n_missed, "mean_delay_s")
    )


def run_pattern_alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report detected incidents, detection delay and false alarms for each saved pattern."""
    return pattern_alert_backtest(
        read_log_lines(spark, data_dir),
        read_table(spark, data_dir, "search_patterns"),
        read_table(spark, data_dir, "incidents"),
    )
