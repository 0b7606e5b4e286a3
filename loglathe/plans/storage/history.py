"""Combine current logs and the saved counts of expired days into one hourly history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.functions.clock import DAY_MS, HOUR_MS, truncating_div
from loglathe.functions.patterns import DEFAULT_PATTERN
from loglathe.operators.deliveries import count_distinct_lines
from loglathe.operators.entries import matching, strict_entries
from loglathe.operators.joins import attach
from loglathe.plans.reports.saved_counts import get_invalid_counts, parse_valid_counts
from loglathe.sources.folders import save, create_scratch_folder
from loglathe.sources.parallel import write_concurrently
from loglathe.sources.tables import read_log_lines, read_table

_HOUR_KEYS = ["service", "log_date", "hour_no", "level"]


def build_count_history(
    saved_counts: DataFrame, lines: DataFrame, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Return hourly counts of matching messages as `service, log_date, hour_no, level, n, origin`.

    If a service has logs for a day, counts come from those logs (`fresh`). Otherwise they come
    from each host's latest save, regardless of its interval width (`saved`).
    """
    entries = matching(strict_entries(lines).filter(F.col("level") != "TRACE"), pattern)
    hour_of_day = truncating_div(F.pmod("ts_ms", F.lit(DAY_MS)), HOUR_MS)
    fresh = count_distinct_lines(entries.withColumn("hour_no", hour_of_day), _HOUR_KEYS)
    logged_days = lines.select("service", "log_date").distinct()
    expired = attach(
        _aggregate_saved_counts_by_hour(saved_counts),
        logged_days,
        ["service", "log_date"],
        "left_anti",
    )
    return fresh.withColumn("origin", F.lit("fresh")).unionByName(
        expired.withColumn("origin", F.lit("saved"))
    )


def get_invalid_saved_rows(saved_counts: DataFrame) -> DataFrame:
    """Return the `levels` rows that cannot be assigned to an hour, each with a `reason`."""
    negative_buckets = parse_valid_counts(saved_counts, "levels").filter(
        F.col("line").startswith("-")
    )
    return get_invalid_counts(saved_counts, "levels").unionByName(
        negative_buckets.select(
            *saved_counts.columns, F.lit("bucket is negative").alias("reason")
        )
    )


def run_count_history_rollup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the hourly history of matching messages, and quarantine invalid saved rows."""
    work_dir = work_dir or create_scratch_folder(spark, "history")
    saved_counts = read_table(spark, data_dir, "saved_counts")
    history, _ = write_concurrently(
        spark,
        lambda: save(
            build_count_history(saved_counts, read_log_lines(spark, data_dir)),
            f"{work_dir}/history",
        ),
        lambda: save(get_invalid_saved_rows(saved_counts), f"{work_dir}/quarantine"),
    )
    return history


def _aggregate_saved_counts_by_hour(saved_counts: DataFrame) -> DataFrame:
    group_keys = ["service", "host", "log_date"]
    level_counts = saved_counts.filter(F.col("kind") == "levels")
    latest_ids = level_counts.groupBy(group_keys).agg(F.max("save_id").alias("save_id"))
    latest_rows = attach(
        level_counts.distinct(), latest_ids, [*group_keys, "save_id"], "left_semi"
    )
    return (
        parse_valid_counts(latest_rows.filter(~F.col("line").startswith("-")), "levels")
        .withColumn(
            "hour_no", truncating_div(F.col("bucket") * F.col("interval_s"), 3600)
        )
        .groupBy(_HOUR_KEYS)
        .agg(F.sum("n").alias("n"))
    )
