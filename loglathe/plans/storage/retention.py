"""Replace raw lines older than the retention period with daily summaries."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.functions.patterns import DEFAULT_PATTERN
from loglathe.operators.aggregates import collect_distinct_dates, match_totals_by
from loglathe.operators.entries import level_entries
from loglathe.sources.folders import (
    OwnedFolders,
    list_folder,
    save,
    create_scratch_folder,
    set_marker,
)
from loglathe.sources.small import create_small_df
from loglathe.sources.stores import DatePartitionedTable
from loglathe.sources.tables import SCHEMAS, read_log_lines

log = logging.getLogger(__name__)

RETENTION_DAYS = 3
SUMMARY_SCHEMA = (
    "service string, log_date date, level string, n bigint, max_length bigint"
)


class LogArchive:
    """A log archive that rolls up expired date partitions into summaries for the level reports.

    The archive deletes only the partitions it wrote in this run. An expired partition from an
    earlier run is summarised and no longer read, and `expire` lists its folder in the
    `removable` table for the storage owner to clean up.
    """

    def __init__(self, spark: SparkSession, path: str, pattern: str = DEFAULT_PATTERN):
        self.spark, self.pattern = spark, pattern
        self.raw = DatePartitionedTable(spark, f"{path}/raw", SCHEMAS["log_lines"])
        self.summaries = DatePartitionedTable(
            spark, f"{path}/summaries", SUMMARY_SCHEMA
        )
        self.removable_path = f"{path}/removable"
        self._cutoffs = f"{path}/_raw_from"
        self._made = OwnedFolders(spark)

    def load(self, lines: DataFrame) -> None:
        """Load complete days of lines into the archive, overwriting those date partitions."""
        days = collect_distinct_dates(lines)
        self.raw.replace_days(lines, days)
        for day in days:
            self._made.add(self.raw.day_folder(day))

    def expire(self, retention_days: int = RETENTION_DAYS) -> list[str]:
        """Retain raw lines for only the archive's latest `retention_days` calendar days.

        Writes the summaries, switches readers to them, and only then deletes raw lines, so an
        interruption at any step loses no data. Returns the expired folders that were not
        deleted because this run did not create them.
        """
        if retention_days < 1:
            raise ValueError(
                f"retention must be at least one day, not {retention_days}"
            )
        days = self.raw.days()
        if not days:
            return []
        cutoff = (
            date.fromisoformat(days[-1]) - timedelta(retention_days - 1)
        ).isoformat()
        old_cutoff = self._cutoff()
        expired_days = [day for day in days if day < max(cutoff, old_cutoff)]
        owned_days = [
            day for day in expired_days if self.raw.day_folder(day) in self._made
        ]

        # Keep the existing summary of any partition an earlier run may have partially deleted.
        complete_days = [
            day for day in expired_days if day >= old_cutoff or day in owned_days
        ]
        if complete_days:
            lines = self.raw.read().filter(
                F.col("log_date").cast("string").isin(complete_days)
            )
            self.summaries.replace_days(self._summarise(lines), complete_days)
        set_marker(self.spark, f"{self._cutoffs}/{cutoff}")
        for day in owned_days:
            self._made.remove(self.raw.day_folder(day))

        removable = [
            self.raw.day_folder(day) for day in expired_days if day not in owned_days
        ]
        save(
            create_small_df(self.spark, zip(removable), "folder string").coalesce(1),
            self.removable_path,
        )
        if removable:
            log.warning("expired and safe to remove: %s", ", ".join(removable))
        return removable

    def daily_levels(self) -> DataFrame:
        """Return `service, log_date, level, tier, n, max_length`. Expiry changes only `tier`."""
        is_raw = F.col("log_date") >= F.lit(self._cutoff()).cast("date")
        recent = self._summarise(self.raw.read().filter(is_raw)).withColumn(
            "tier", F.lit("raw")
        )
        expired = (
            self.summaries.read().filter(~is_raw).withColumn("tier", F.lit("summary"))
        )
        columns = ("service", "log_date", "level", "tier", "n", "max_length")
        return expired.select(*columns).union(recent.select(*columns))

    def _cutoff(self) -> str:
        return max(list_folder(self.spark, self._cutoffs), default=date.min.isoformat())

    def _summarise(self, lines: DataFrame) -> DataFrame:
        entries = level_entries(lines)
        return match_totals_by(
            entries, "service", "log_date", "level", pattern=self.pattern
        )


def run_expire_old_logs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Archive the lines, apply three-day retention, and return the archive's daily level totals."""
    archive = LogArchive(spark, work_dir or create_scratch_folder(spark, "archive"))
    archive.load(read_log_lines(spark, data_dir))
    archive.expire()
    return archive.daily_levels()
