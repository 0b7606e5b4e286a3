"""Merge the log files of all hosts into one chronological log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.functions.clock import (
    MINUTE_MS,
    floor_div,
    ms_to_timestamp,
    timestamp_to_micros,
)
from loglathe.operators.deliveries import LINE_KEY
from loglathe.operators.entries import strict_entries
from loglathe.operators.joins import broadcast_or_salted_join, plan_salting
from loglathe.operators.ordering import (
    sort_and_checkpoint,
    with_global_row_number,
    with_output_folder,
)
from loglathe.sources.folders import materialize, create_scratch_folder
from loglathe.sources.tables import read_log_lines
from loglathe.sources.text import write_logs

# A larger gap between event time and `shipped_at` means a wrong date or a stall, not clock skew.
MAX_OFFSET_MS = 5 * MINUTE_MS


def merged_timeline(lines: DataFrame, output_path: str) -> DataFrame:
    """Write all entries as text files that form one chronological log when read in name order.

    Timestamps are not corrected for clock skew, and ties are broken by file and line number.
    Returns `seq, file_id, line_no, ts, service, line`, where `seq` is the position in that log.
    """
    entries = strict_entries(_deduplicate_hot_lines(lines)).select(
        *LINE_KEY, "ts_ms", "service", "line"
    )
    ts = ms_to_timestamp(F.col("ts_ms")).alias("ts")
    return _write_timeline(entries, "ts_ms", output_path).select(
        "seq", *LINE_KEY, ts, "service", "line"
    )


def clock_corrected_timeline(lines: DataFrame, output_path: str) -> DataFrame:
    """Write a log like `merged_timeline`, ordered by `corrected_ts` (`ts` minus `offset_ms`).

    A line cannot be shipped before it is written, so the maximum of `ts - shipped_at` estimates
    each host's clock offset. The offset is 0 when the host is null or has no estimate.
    """
    skew_us = F.col("ts_ms") * 1_000 - timestamp_to_micros(F.col("shipped_at"))
    offsets = (
        strict_entries(lines.filter(F.col("host").isNotNull()))
        .filter(F.abs(skew_us) <= MAX_OFFSET_MS * 1_000)
        .groupBy("host")
        .agg(floor_div(F.max(skew_us), 1_000).alias("offset_ms"))
    )
    columns = [*LINE_KEY, "service", "host"]
    entries = strict_entries(_deduplicate_hot_lines(lines)).select(
        *columns, "ts_ms", "line"
    )
    with_offsets = broadcast_or_salted_join(
        entries, materialize(offsets, "offsets"), ["host"]
    )
    with_offsets = with_offsets.fillna(0, ["offset_ms"])
    corrected = with_offsets.withColumn(
        "corrected_ms", F.col("ts_ms") - F.col("offset_ms")
    )
    return _write_timeline(corrected, "corrected_ms", output_path).select(
        "seq",
        *columns,
        ms_to_timestamp(F.col("ts_ms")).alias("ts"),
        "offset_ms",
        ms_to_timestamp(F.col("corrected_ms")).alias("corrected_ts"),
        "line",
    )


def run_clock_corrected_timeline(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the entries of all hosts, numbered chronologically after correcting for clock skew."""
    work_dir = work_dir or create_scratch_folder(spark, "timeline")
    return clock_corrected_timeline(
        read_log_lines(spark, data_dir), f"{work_dir}/output"
    )


def run_merged_timeline(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the entries of all hosts, numbered chronologically."""
    work_dir = work_dir or create_scratch_folder(spark, "timeline")
    return merged_timeline(read_log_lines(spark, data_dir), f"{work_dir}/output")


def _deduplicate_hot_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines that were redelivered often enough to skew a range partition."""
    salting = plan_salting(lines, LINE_KEY)
    if not salting.hot_hashes:
        return lines
    return lines.filter(~salting.is_hot()).union(
        lines.filter(salting.is_hot()).distinct()
    )


def _write_timeline(entries: DataFrame, time_col: str, output_path: str) -> DataFrame:
    """Write distinct entries sorted by `time_col` and add `seq`, shuffling the text only once."""
    ordered = sort_and_checkpoint(entries, time_col, *LINE_KEY)
    write_logs(with_output_folder(ordered), output_path, folder_per=["shelf"])
    return with_global_row_number(ordered, "seq")
