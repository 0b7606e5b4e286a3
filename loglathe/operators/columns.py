"""Operators that add one derived column to a DataFrame of log entries."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglathe.functions import clock
from loglathe.functions.text import utf16_length

BadTimePolicy = Literal["drop", "keep", "fail"]


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column for an expensive expression, evaluating it exactly once per row.

    The optimizer inlines a regular column's expression into every filter and branch that
    references it, but never inlines the output of a generator such as `explode`.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def with_time_of_day(
    entries: DataFrame, on_bad_time: BadTimePolicy = "drop"
) -> DataFrame:
    """Add `ms`, the milliseconds since midnight parsed from the start of `time_text`.

    Depending on `on_bad_time`, a row with an unparseable time is dropped, is kept with a null
    `ms`, or fails the job.
    """
    if on_bad_time not in ("drop", "keep", "fail"):
        raise ValueError(f"on_bad_time must be drop, keep or fail, not {on_bad_time!r}")
    ms = clock.parse_time_ms_lenient(F.col("_clock"))
    if on_bad_time == "fail":
        ms = F.coalesce(
            ms, F.raise_error(F.concat(F.lit("unreadable time: "), "time_text"))
        )
    extracted_df = with_column_evaluated_once(
        entries, "_clock", clock.extract_leading_time(F.col("time_text"))
    )
    parsed_df = with_column_evaluated_once(extracted_df, "ms", ms).drop("_clock")
    return (
        parsed_df.filter(F.col("ms").isNotNull())
        if on_bad_time == "drop"
        else parsed_df
    )


def with_bucket(
    entries: DataFrame, interval_s: int = clock.DEFAULT_INTERVAL_S
) -> DataFrame:
    """Add `bucket`, the index since midnight of the half-open interval containing `ms`."""
    width_ms = clock.require_interval(interval_s) * clock.SECOND_MS
    return entries.withColumn("bucket", clock.truncating_div(F.col("ms"), width_ms))


def with_period(entries: DataFrame, name: str, width_ms: int) -> DataFrame:
    """Add the index since the epoch of the period (minute, hour, etc.) containing `ts_ms`."""
    return entries.withColumn(name, clock.floor_div(F.col("ts_ms"), width_ms))


def with_interval_start(
    counts: DataFrame, interval_s: int | Column = clock.DEFAULT_INTERVAL_S
) -> DataFrame:
    """Add `interval_start`, the start of `bucket` as `mm:ss`.

    Buckets an hour apart get the same label, so group by bucket first and label afterwards.
    """
    width_s = (
        interval_s
        if isinstance(interval_s, Column)
        else clock.require_interval(interval_s)
    )
    return counts.withColumn(
        "interval_start", clock.format_mm_ss(F.col("bucket") * width_s)
    )


def with_message_length(entries: DataFrame) -> DataFrame:
    """Add `message_length`, the length of the whole message in UTF-16 code units."""
    return entries.withColumn("message_length", utf16_length(F.col("message")))
