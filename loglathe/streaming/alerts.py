"""Threshold alerts on matching errors per minute, with a cooldown to suppress repeat alerts."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.functions.clock import MINUTE_MS, date_to_ms, floor_div, period_start
from loglathe.functions.grammar import may_have_level
from loglathe.functions.patterns import DEFAULT_PATTERN
from loglathe.operators.columns import with_period
from loglathe.operators.deliveries import count_distinct_lines
from loglathe.operators.entries import matching, strict_entries
from loglathe.sources.folders import create_scratch_folder
from loglathe.sources.stores import KeyedTable
from loglathe.streaming.jobs import DeduplicatingStreamJob

_SCHEMA = "service string, minute bigint, n bigint, alert boolean"


class ErrorAlerts(DeduplicatingStreamJob):
    """Maintains a count of matching errors and an alert flag per service and minute.

    A late entry can trigger an alert whose cooldown retracts the next one, and this can cascade.
    Each batch therefore recomputes alerts from each service's earliest changed minute. The scan
    covers one count per minute, regardless of log volume.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_errors: int = 3,
        cooldown_minutes: int = 10,
        pattern: str = DEFAULT_PATTERN,
    ):
        super().__init__(spark, folder)
        self.min_errors = min_errors
        self.quiet_minutes = cooldown_minutes
        self.pattern = pattern
        self.minutes = KeyedTable(
            spark, f"{folder}/alerts", _SCHEMA, ["service", "minute"]
        )

    def transform(self, lines_df: DataFrame) -> DataFrame:
        return lines_df.where(may_have_level(F.col("line"), "ERROR")).drop(
            "host", "shipped_at"
        )

    def store_new(self, lines_df: DataFrame, batch_no: int, days: list[str]) -> None:
        min_errors = self.min_errors
        cooldown_minutes = self.quiet_minutes
        errors_df = matching(strict_entries(lines_df, ["ERROR"]), self.pattern)
        new_counts_df = count_distinct_lines(
            with_period(errors_df, "minute", MINUTE_MS), ["service", "minute"]
        )
        first_minute = floor_div(date_to_ms(F.lit(days[0]).cast("date")), MINUTE_MS)
        existing_df = self.minutes.read().where(
            F.col("minute") > first_minute - cooldown_minutes
        )

        def recompute_service_alerts(pdf: pd.DataFrame) -> pd.DataFrame:
            return _recompute_alerts(pdf, min_errors, cooldown_minutes)

        by_service = existing_df.unionByName(
            new_counts_df, allowMissingColumns=True
        ).groupBy("service")
        self.minutes.apply(
            batch_no, by_service.applyInPandas(recompute_service_alerts, _SCHEMA)
        )

    def result(self) -> DataFrame:
        minute_start = period_start(F.col("minute"), MINUTE_MS).alias("minute_start")
        return self.minutes.read().where("alert").select("service", minute_start, "n")


def run_stream_error_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay all log lines as a stream and return the final alerts."""
    return ErrorAlerts(
        spark, work_dir or create_scratch_folder(spark, "stream")
    ).replay(data_dir)


def _recompute_alerts(
    pdf: pd.DataFrame, min_errors: int, cooldown_minutes: int
) -> pd.DataFrame:
    """Merge a service's existing rows with new ones (null `alert`) and return changed minutes."""
    flagged = pdf.assign(added=pdf["alert"].isna(), was_alert=pdf["alert"].eq(True))
    counts = flagged.groupby(["service", "minute"], as_index=False).agg(
        {"n": "sum", "added": "any", "was_alert": "any"}
    )
    before_first_change = ~counts["added"].cummax()
    is_candidate = np.where(
        before_first_change, counts["was_alert"], counts["n"] >= min_errors
    )
    alert_minutes = []
    for minute in counts["minute"][is_candidate]:
        if not alert_minutes or minute - alert_minutes[-1] >= cooldown_minutes:
            alert_minutes.append(minute)
    counts["alert"] = counts["minute"].isin(alert_minutes)
    is_changed = counts["added"] | (counts["alert"] != counts["was_alert"])
    return counts.loc[is_changed, ["service", "minute", "n", "alert"]]
