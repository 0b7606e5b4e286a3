"""Run the reports configured in a user-supplied settings table."""

import re

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from loglathe.functions.clock import DEFAULT_INTERVAL_S
from loglathe.functions.patterns import get_regex_error
from loglathe.plans.reports.publishing import ReportJob, write_reports
from loglathe.plans.reports.tally import (
    INTERVAL_REPORTS,
    PATTERN_REPORTS,
    REPORT_NAMES,
    Report,
)
from loglathe.sources.folders import save, create_scratch_folder
from loglathe.sources.small import collect_small, create_small_df
from loglathe.sources.tables import read_log_lines, read_table
from loglathe.sources.text import read_logs

LOG_ROOT = "/logs"
# File system limit on the length of a single path component.
MAX_NAME_LENGTH = 255


def execute_configured_reports(
    settings: DataFrame, lines: DataFrame, runs_dir: str
) -> DataFrame:
    """Validate each row of `settings` and run the valid ones in a shared scan of the lines.

    Accepted runs always write under `runs_dir/run_id=<id>`, regardless of their configured paths.
    Rejection reasons are written to `runs_dir/rejected`. Returns `run_id, accepted, report_line`:
    one row per output line of each accepted run, and one row with a null line per rejected run.
    """
    spark = settings.sparkSession
    runs = collect_small(settings, "report runs")
    reasons = {run.run_id: "; ".join(validate_settings(spark, run)) for run in runs}
    rejections = [(run_id, reason) for run_id, reason in reasons.items() if reason]
    rejected_df = save(
        create_small_df(spark, rejections, "run_id bigint, reason string").coalesce(1),
        f"{runs_dir}/rejected",
    )
    jobs = [_build_report_job(run, runs_dir) for run in runs if not reasons[run.run_id]]
    write_reports(lines, jobs)

    rejected_results = rejected_df.select(
        "run_id",
        F.lit(False).alias("accepted"),
        F.lit(None).cast("string").alias("report_line"),
    )
    if not jobs:
        return rejected_results
    run_id = F.regexp_extract("_metadata.file_path", r".*/run_id=(-?\d+)/", 1).cast(
        "bigint"
    )
    report_lines = read_logs(spark, [job.output_path for job in jobs])
    return rejected_results.union(report_lines.select(run_id, F.lit(True), "line"))


def validate_settings(spark: SparkSession, run: Row) -> list[str]:
    """Return all validation errors for one settings row. Unused settings are not checked."""
    errors = []
    required_paths = ["input_path", "output_path"]
    if run.report not in REPORT_NAMES:
        errors.append(f"report {run.report!r} is unknown")
    if run.report in PATTERN_REPORTS and (
        regex_error := get_regex_error(spark, run.regex)
    ):
        errors.append(regex_error)
    if run.report in INTERVAL_REPORTS:
        required_paths.append("temp_path")
        if (
            not re.fullmatch("[0-9]{1,9}", run.time_interval or "")
            or int(run.time_interval) < 2
        ):
            errors.append(
                f"time_interval {run.time_interval!r} is not from 2 to 999999999"
            )
    return errors + [f"{path} is missing" for path in required_paths if not run[path]]


def run_configured_report_runs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate each stored configuration and run the report it specifies."""
    return execute_configured_reports(
        read_table(spark, data_dir, "report_settings"),
        read_log_lines(spark, data_dir),
        work_dir or create_scratch_folder(spark, "report-runs"),
    )


def _build_report_job(run: Row, runs_dir: str) -> ReportJob:
    has_intervals = run.report in INTERVAL_REPORTS
    interval_s = int(run.time_interval) if has_intervals else DEFAULT_INTERVAL_S
    run_dir = f"{runs_dir}/run_id={run.run_id}"
    return ReportJob(
        Report(run.report, run.regex, interval_s, _build_scope_filter(run.input_path)),
        output_path=_sanitize_path(f"{run_dir}/output", run.output_path),
        temp_path=(
            _sanitize_path(f"{run_dir}/temp", run.temp_path) if has_intervals else None
        ),
    )


def _build_scope_filter(input_path: str) -> Column:
    """Convert an input path to a predicate selecting all lines, one service's lines, or none."""
    if input_path.startswith(f"{LOG_ROOT}/"):
        return F.col("service") == input_path.removeprefix(f"{LOG_ROOT}/")
    return F.lit(input_path == LOG_ROOT)


def _sanitize_path(root: str, user_path: str) -> str:
    """Map a user-supplied path under `root`, with no hidden folders, `..`, scheme or wildcards.

    Components longer than `MAX_NAME_LENGTH` are split into nested folders.
    """
    parts = re.findall(f"[^/]{{1,{MAX_NAME_LENGTH}}}", user_path)
    return "/".join(
        [root, *(re.sub(r"^[._]|[^A-Za-z0-9._-]", "-", part) for part in parts)]
    )
