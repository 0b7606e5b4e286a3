"""Correlate incident tickets with logs to measure impact and find unticketed error spikes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.functions.clock import ms_to_timestamp, timestamp_to_ms
from loglathe.functions.patterns import DEFAULT_PATTERN, has_match
from loglathe.operators.aggregates import DateRange, get_date_range
from loglathe.operators.columns import with_column_evaluated_once
from loglathe.operators.deliveries import count_distinct_lines
from loglathe.operators.entries import strict_entries
from loglathe.operators.joins import broadcast_if_small
from loglathe.plans.timeseries.errors import error_spikes
from loglathe.sources.tables import read_log_lines, read_table

DEFAULT_INCIDENT_DURATION = timedelta(hours=1)


def fill_missing_end_times(
    incidents: DataFrame, duration: timedelta = DEFAULT_INCIDENT_DURATION
) -> DataFrame:
    """Set `ended_at` to `started_at` plus `duration` for incidents that were never closed."""
    return incidents.withColumn(
        "ended_at", F.coalesce("ended_at", F.col("started_at") + duration)
    )


def join_incidents(
    df: DataFrame, incidents: DataFrame, date_range: DateRange, how: str = "inner"
) -> DataFrame:
    """Join rows with `service, log_date, ts_ms` to the `incident_id`s active at that time.

    An incident's start is inclusive, its end is exclusive, and a null end is unbounded. Each is
    exploded to one row per day it overlaps in `date_range`, turning the range join into an equi-join.
    """
    start_date = F.greatest(F.col("started_at").cast("date"), date_range.first_day)
    end_date = F.least(F.col("ended_at").cast("date"), date_range.last_day)
    incident_days = incidents.filter(start_date <= end_date).select(
        "incident_id",
        "started_at",
        "ended_at",
        F.col("service").alias("_service"),
        F.explode(F.sequence(start_date, end_date)).alias("_day"),
    )
    timestamped = with_column_evaluated_once(df, "_ts", ms_to_timestamp(F.col("ts_ms")))
    ts = F.col("_ts")
    join_conditions = [
        F.col("service") == F.col("_service"),
        F.col("log_date") == F.col("_day"),
        F.col("started_at") <= ts,
        F.col("ended_at").isNull() | (ts < F.col("ended_at")),
    ]
    return timestamped.join(
        broadcast_if_small(incident_days), join_conditions, how
    ).select(*df.columns, "incident_id")


def incident_impact(
    lines: DataFrame, incidents: DataFrame, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Return each incident's entry, error, matching error and failing host counts, and first error time."""
    is_error = F.col("level") == "ERROR"
    subsets = {
        "n_errors": is_error,
        "n_matching_errors": is_error & has_match(F.col("message"), pattern),
    }
    incident_entries = join_incidents(
        strict_entries(lines), incidents, get_date_range(lines)
    )
    first_error_agg = {"first_error_ms": (F.min, F.when(is_error, F.col("ts_ms")))}
    totals = (
        count_distinct_lines(
            incident_entries, ["incident_id", "host"], subsets, first_error_agg
        )
        .groupBy("incident_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("n", *subsets)),
            F.count(F.when(F.col("n_errors") > 0, F.col("host"))).alias("n_hosts"),
            ms_to_timestamp(F.min("first_error_ms")).alias("first_error_ts"),
        )
    )
    all_incidents = incidents.select("incident_id").join(totals, "incident_id", "left")
    return all_incidents.fillna(0, ["n", *subsets, "n_hosts"])


def unticketed_spikes(
    lines: DataFrame, incidents: DataFrame, margin: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Return the `error_spikes` that are not within `margin` of any incident for their service.

    An open incident matches every spike from its start onwards.
    """
    padded_incidents = incidents.withColumns(
        {
            "started_at": F.col("started_at") - margin,
            "ended_at": F.col("ended_at") + margin,
        }
    )
    spikes = error_spikes(lines)
    minute_start = F.col("minute_start")
    timestamped_spikes = spikes.withColumns(
        {"ts_ms": timestamp_to_ms(minute_start), "log_date": minute_start.cast("date")}
    )
    joined = join_incidents(
        timestamped_spikes, padded_incidents, get_date_range(lines), "left"
    )
    return joined.filter(F.col("incident_id").isNull()).select(spikes.columns)


def run_incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what the affected service logged during each incident."""
    incidents = read_table(spark, data_dir, "incidents")
    return incident_impact(read_log_lines(spark, data_dir), incidents)


def run_unticketed_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find error spikes with no matching incident ticket."""
    incidents = read_table(spark, data_dir, "incidents")
    return unticketed_spikes(read_log_lines(spark, data_dir), incidents)
