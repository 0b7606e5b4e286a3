"""List the entries each grammar parses for the reports, one row per delivered line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.functions.patterns import has_match
from loglathe.operators.columns import (
    with_bucket,
    with_interval_start,
    with_message_length,
    with_time_of_day,
)
from loglathe.operators.entries import error_entries, level_entries, timed_entries
from loglathe.sources.tables import read_log_lines


def run_timed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List entries parsed for the level distribution. Unparseable times give a null interval."""
    entries = with_time_of_day(
        timed_entries(read_log_lines(spark, data_dir)), on_bad_time="keep"
    )
    return with_interval_start(with_bucket(entries)).select(
        "file_id",
        "line_no",
        "time_text",
        "level",
        "message",
        "ms",
        "bucket",
        "interval_start",
    )


def run_error_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all ERROR lines, including quoted errors, and flag messages that match the pattern."""
    entries = error_entries(read_log_lines(spark, data_dir))
    is_match = has_match(F.col("message")).alias("has_match")
    return entries.select(
        "file_id", "line_no", "service", "host", "time_text", "message", is_match
    )


def run_level_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the message and its length for each line with a level. Time and thread are optional."""
    entries = with_message_length(level_entries(read_log_lines(spark, data_dir)))
    return entries.select("file_id", "line_no", "level", "message", "message_length")
