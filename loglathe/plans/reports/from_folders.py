"""Generate reports from a log folder, individually or all four in one resumable run."""

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.functions.clock import DEFAULT_INTERVAL_S
from loglathe.functions.patterns import DEFAULT_PATTERN
from loglathe.plans.reports.publishing import REPORT_SCHEMAS, ReportJob, write_reports
from loglathe.plans.reports.tally import REPORT_NAMES, Report
from loglathe.sources.folders import (
    compute_content_version,
    exists,
    passing_folder,
    require_disjoint_folders,
    create_scratch_folder,
)
from loglathe.sources.tables import read_log_lines, table_path
from loglathe.sources.text import read_logs, read_report, write_logs


def write_report_from_folder(
    spark: SparkSession,
    name: str,
    input_path: str,
    output_path: str,
    temp_path: str | None = None,
    pattern: str = DEFAULT_PATTERN,
    interval_s: int = DEFAULT_INTERVAL_S,
    strict: bool = False,
    single_file: bool = False,
) -> int:
    """Run the named report on the log files in `input_path`, overwriting `output_path`.

    Returns the number of lines dropped because their time could not be parsed.
    """
    job = ReportJob(
        Report(name, pattern, interval_s), output_path, temp_path, single_file
    )
    require_disjoint_folders(spark, input_path, *job.folders)
    (n_dropped,) = write_reports(read_logs(spark, input_path), [job], strict)
    return n_dropped


def write_all_reports(
    lines: DataFrame,
    output_root: str,
    submission_id: str,
    pattern: str = DEFAULT_PATTERN,
    interval_s: int = DEFAULT_INTERVAL_S,
    strict: bool = False,
) -> list[str]:
    """Write each of the four reports to `output_root/<name>` in a single pass over the lines.

    Rerunning with the same `submission_id` skips completed reports. Changing the submission ID,
    pattern or interval recomputes all four. Returns the names of the reports written by this call.
    """
    fingerprint = hashlib.sha256(
        repr((submission_id, pattern, interval_s)).encode()
    ).hexdigest()
    marker = f"_FINISHED_{fingerprint[:32]}"
    jobs = [
        ReportJob(
            Report(name, pattern, interval_s), f"{output_root}/{name}", marker=marker
        )
        for name in REPORT_NAMES
        if not exists(lines.sparkSession, f"{output_root}/{name}/{marker}")
    ]
    write_reports(lines, jobs, strict)
    return [job.report.name for job in jobs]


def read_all_reports(spark: SparkSession, output_root: str) -> DataFrame:
    """Read the output of `write_all_reports` as `report, report_line`."""
    reports = (
        read_logs(spark, f"{output_root}/{name}").select(
            F.lit(name).alias("report"), F.col("line").alias("report_line")
        )
        for name in REPORT_NAMES
    )
    return reduce(DataFrame.union, reports)


def run_level_distribution_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read log files and write a report of matching message counts per interval and level."""
    return _round_trip_report(spark, "level_distribution", data_dir, work_dir)


def run_error_interval_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read log files and write a report ranking intervals by matching ERROR message count."""
    return _round_trip_report(spark, "error_interval", data_dir, work_dir)


def run_level_count_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read log files and write a report of message counts per level."""
    return _round_trip_report(spark, "level_count", data_dir, work_dir)


def run_longest_match_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read log files and write a report of the maximum matching message length per level."""
    return _round_trip_report(spark, "longest_match", data_dir, work_dir)


def run_all_reports_with_restart(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run all four reports, resuming an earlier run with the same `work_dir` and input files."""
    work_dir = work_dir or create_scratch_folder(spark, "all-reports")
    submission_id = compute_content_version(spark, table_path(data_dir, "log_lines"))
    write_all_reports(read_log_lines(spark, data_dir), work_dir, submission_id)
    return read_all_reports(spark, work_dir)


def _round_trip_report(
    spark: SparkSession, name: str, data_dir: str, work_dir: str | None
) -> DataFrame:
    """Export the log lines table to files, run the report on them, and read the result back."""
    work_dir = work_dir or create_scratch_folder(spark, name)
    with passing_folder(spark, "logs") as temp_dir:
        write_logs(read_log_lines(spark, data_dir), f"{temp_dir}/logs")
        write_report_from_folder(
            spark, name, f"{temp_dir}/logs", f"{work_dir}/output", f"{work_dir}/temp"
        )
    return read_report(spark, f"{work_dir}/output", REPORT_SCHEMAS[name])
