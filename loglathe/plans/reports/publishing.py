"""Write the standard reports to output folders.

Aggregates are materialized before any folder is overwritten, so a job that fails on its input
leaves the existing reports intact. Exceptions propagate to the caller.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglathe.functions.patterns import validate_pattern
from loglathe.plans.reports.standard import (
    label_level_counts,
    sort_by_level,
    rank_error_counts,
)
from loglathe.plans.reports.tally import (
    INTERVAL_REPORTS,
    PATTERN_REPORTS,
    Report,
    tally,
)
from loglathe.sources.folders import passing_table, require_disjoint_folders, set_marker
from loglathe.sources.parallel import write_concurrently
from loglathe.sources.text import read_bucket_counts, write_report

log = logging.getLogger(__name__)

REPORT_SCHEMAS = {
    "level_distribution": "interval_start string, level string, n bigint",
    "error_interval": "n bigint, interval_start string",
    "level_count": "level string, n bigint",
    "longest_match": "level string, max_length bigint",
}
REPORTS_PER_PASS = 64


class UnreadableTimeError(ValueError):
    """Raised in strict mode when a line that a report would count has an unparseable time."""


@dataclass(frozen=True)
class ReportJob:
    """A report and its output settings.

    Interval reports write their intermediate per-bucket counts to `temp_path`, if set. `marker`
    is the name of an empty file created in the output folder once the report is complete.
    """

    report: Report
    output_path: str
    temp_path: str | None = None
    single_file: bool = False
    marker: str | None = None

    @property
    def folders(self) -> list[str]:
        """The folders that this job overwrites."""
        writes_counts = self.temp_path and self.report.name in INTERVAL_REPORTS
        return (
            [self.output_path, self.temp_path] if writes_counts else [self.output_path]
        )


def write_reports(
    lines: DataFrame, jobs: Sequence[ReportJob], strict: bool = False
) -> list[int]:
    """Write the reports in batches, scanning the lines once per batch.

    Returns the number of lines each job dropped due to an unparseable time. With `strict`, such
    a line raises UnreadableTimeError before any report in its batch is overwritten.
    """
    for job in jobs:
        require_disjoint_folders(lines.sparkSession, *job.folders)
        if job.report.name in PATTERN_REPORTS:
            validate_pattern(lines.sparkSession, job.report.pattern)
    dropped_counts = []
    for start in range(0, len(jobs), REPORTS_PER_PASS):
        dropped_counts += _write_in_one_pass(
            lines, jobs[start : start + REPORTS_PER_PASS], strict
        )
    return dropped_counts


def _write_in_one_pass(
    lines: DataFrame, jobs: Sequence[ReportJob], strict: bool
) -> list[int]:
    with passing_table(tally(lines, [job.report for job in jobs]), "tally") as totals:
        dropped_counts = _count_unparseable_times(totals, jobs)
        for job, n_lines in zip(jobs, dropped_counts):
            if n_lines and strict:
                raise UnreadableTimeError(
                    f"{job.report.name}: {n_lines} unreadable times"
                )
            if n_lines:
                log.warning(
                    "%s dropped %d lines for an unreadable time",
                    job.report.name,
                    n_lines,
                )
        writers = (
            partial(
                _publish_report, totals.filter(F.col("report_no") == report_no), job
            )
            for report_no, job in enumerate(jobs)
        )
        write_concurrently(lines.sparkSession, *writers)
    return dropped_counts


def _count_unparseable_times(totals: DataFrame, jobs: Sequence[ReportJob]) -> list[int]:
    dropped_counts = [0] * len(jobs)
    if any(job.report.name in INTERVAL_REPORTS for job in jobs):
        # Safe to collect: at most one row per report and level.
        for row in totals.filter("bad_time").collect():
            dropped_counts[row.report_no] += row.n
    return dropped_counts


def _publish_report(totals: DataFrame, job: ReportJob) -> None:
    spark, report = totals.sparkSession, job.report
    if report.name in INTERVAL_REPORTS:
        by_level = report.name == "level_distribution"
        keys = ["bucket", "level"] if by_level else ["bucket"]
        counts = totals.filter(~F.col("bad_time")).select(*keys, "n")
        if job.temp_path:
            write_report(counts, job.temp_path)
            counts = read_bucket_counts(spark, job.temp_path, by_level)
        format_counts = label_level_counts if by_level else rank_error_counts
        report_df = format_counts(counts, report.interval_s)
    else:
        metric_col = "n" if report.name == "level_count" else "max_length"
        report_df = sort_by_level(totals.select("level", metric_col))
    write_report(report_df, job.output_path, job.single_file)
    if job.marker:
        set_marker(spark, f"{job.output_path}/{job.marker}")
