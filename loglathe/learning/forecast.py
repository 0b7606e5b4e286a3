"""Day-ahead forecasting of hourly log volume per service."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglathe.functions.clock import (
    DAY_MS,
    HOUR_MS,
    date_to_ms,
    ms_to_timestamp,
    truncating_div,
)
from loglathe.learning.evaluation import Evaluation
from loglathe.operators.aggregates import get_date_range
from loglathe.operators.deliveries import count_distinct_lines
from loglathe.operators.entries import strict_entries
from loglathe.sources.folders import materialize, create_scratch_folder
from loglathe.sources.tables import read_log_lines

# Weight of each day in the level estimate, relative to the following day.
DAILY_DECAY = 0.5
# Entry count at which a service's hourly profile has the same weight as the global profile.
PROFILE_PRIOR = 20_000


def hourly_counts(lines: DataFrame) -> DataFrame:
    """Count entries per service, date and hour, returning `service, log_date, hour, n`."""
    hour = truncating_div(F.pmod("ts_ms", F.lit(DAY_MS)), HOUR_MS)
    entries = strict_entries(lines).withColumn("hour", hour)
    return count_distinct_lines(entries, ["service", "log_date", "hour"])


def forecast_day(history: DataFrame, day: Column) -> DataFrame:
    """Forecast all 24 hours of `day` from the `hourly_counts` of earlier days.

    Each forecast is a daily level times the hour's share of daily volume. The level is an
    exponentially weighted mean of the service's daily counts. The share blends the service's
    hourly profile with the global profile, which is more stable for low-volume services.

    Returns `service, hour, forecast`.
    """
    age_days = F.date_diff(day, "log_date")
    daily_levels = history.groupBy("service").agg(
        F.sum("n").alias("total"),
        (
            F.sum(F.col("n") * F.pow(F.lit(DAILY_DECAY), age_days - 1))
            * (1 - DAILY_DECAY)
            / (1 - F.pow(F.lit(DAILY_DECAY), F.max(age_days)))
        ).alias("level"),
    )
    service_hour_counts = history.groupBy("service", "hour").agg(
        F.sum("n").alias("own")
    )
    total_entries = history.select(F.sum("n")).scalar()
    profiles = (
        daily_levels.withColumn("hour", F.explode(F.lit(list(range(24)))))
        .join(service_hour_counts, ["service", "hour"], "left")
        .fillna(0, ["own"])
        .withColumn("fleet", F.sum("own").over(Window.partitionBy("hour")))
    )
    pseudo_count = PROFILE_PRIOR * F.col("fleet") / total_entries
    share = (F.col("own") + pseudo_count) / (F.col("total") + PROFILE_PRIOR)
    return profiles.select(
        "service", "hour", (F.col("level") * share).alias("forecast")
    )


def evaluate_hourly_forecast(lines: DataFrame) -> Evaluation:
    """Backtest the forecast on the latest day, comparing it with actuals and a flat baseline."""
    days = get_date_range(lines)
    counts = materialize(hourly_counts(lines), "hourly")
    history = counts.filter(F.col("log_date") < days.last_day)
    actuals = counts.filter(F.col("log_date") == days.last_day).withColumnRenamed(
        "n", "actual"
    )
    n_hours = 24 * F.date_diff(days.last_day, days.first_day)
    baseline = history.groupBy("service").agg(
        F.try_divide(F.sum("n"), n_hours).alias("baseline")
    )
    comparison = materialize(
        forecast_day(history, days.last_day)
        .join(actuals, ["service", "hour"], "left")
        .join(baseline, "service")
        .fillna(0, ["actual"]),
        "forecast",
    )
    metrics_df = comparison.agg(
        F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("absolute_error"),
        F.sum(F.abs(F.col("baseline") - F.col("actual"))).alias(
            "baseline_absolute_error"
        ),
    )
    start = ms_to_timestamp(date_to_ms(days.last_day) + F.col("hour") * HOUR_MS)
    predictions = comparison.select(
        "service", start.alias("hour_start"), "actual", "forecast"
    )
    return Evaluation(predictions, metrics_df.first().asDict())


def run_hourly_volume_forecast(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the actual and forecast hourly volume per service for the latest day."""
    work_dir = work_dir or create_scratch_folder(spark, "forecast")
    return evaluate_hourly_forecast(read_log_lines(spark, data_dir)).report(
        f"{work_dir}/metrics"
    )
