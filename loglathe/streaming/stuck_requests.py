"""Streaming detection of requests that did not end in time, from their begin and end events."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.functions.clock import MINUTE_MS, ms_to_timestamp
from loglathe.operators.aggregates import collect_distinct_dates
from loglathe.operators.columns import with_period
from loglathe.operators.deliveries import LINE_KEY
from loglathe.operators.joins import attach, broadcast_if_small
from loglathe.plans.diagnostics.requests import parse_request_events
from loglathe.sources.folders import passing_table, create_scratch_folder
from loglathe.sources.stores import AppendTable, KeyedTable
from loglathe.streaming.jobs import StreamJob

_END_SCHEMA = "log_date date, request_id string, ts_ms bigint"
_BEGIN_SCHEMA = f"{_END_SCHEMA}, file_id bigint, line_no bigint, service string"


class StuckRequests(StreamJob):
    """Maintains a table of begin events with no end event for the same request within a minute.

    An unmatched begin event is inserted immediately and deleted when its end event arrives,
    however late. End events are stored by date, since they may also arrive before their begin.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ends = AppendTable(spark, f"{folder}/ends", _END_SCHEMA, "log_date")
        self.stuck = KeyedTable(
            spark, f"{folder}/stuck", _BEGIN_SCHEMA, ["log_date", *LINE_KEY]
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        return lines.drop("host", "shipped_at")

    def store(self, rows: DataFrame, batch_id: int) -> None:
        events = (
            parse_request_events(rows).select(*self.stuck.columns, "is_begin").persist()
        )
        try:
            days = collect_distinct_dates(events)
            with passing_table(self._news(events, days), "news") as candidates:
                changes = self._changes(candidates, days, batch_id)
                self.stuck.apply(batch_id, changes, _add_adjacent_days(days, -1))
            self.ends.append(batch_id, events.filter(~F.col("is_begin")))
        finally:
            events.unpersist()

    def result(self) -> DataFrame:
        ts = ms_to_timestamp(F.col("ts_ms")).alias("ts")
        return self.stuck.read().select(*LINE_KEY, "request_id", "service", ts)

    def _news(self, events: DataFrame, days: list[str]) -> DataFrame:
        """Return the batch's unmatched begin events and the stuck requests that it resolves."""
        batch_begins = (
            events.filter("is_begin")
            .drop("is_begin")
            .withColumn("listed", F.lit(False))
        )
        stuck_begins = self.stuck.read(_add_adjacent_days(days, -1))
        begins = batch_begins.unionByName(
            stuck_begins.withColumn("listed", F.lit(True))
        )
        flagged = _with_ended_flag(begins, events.filter(~F.col("is_begin")))
        return (
            flagged.filter(F.col("ended") == F.col("listed")).drop("listed").distinct()
        )

    def _changes(
        self, candidates: DataFrame, days: list[str], batch_id: int
    ) -> DataFrame:
        """Build upserts and deletes, checking unmatched begins against earlier batches' ends.

        Few begin events remain at this point, so stored end events are filtered as they are read.
        """
        unmatched = candidates.filter(~F.col("ended")).select(self.stuck.columns)
        stored_ends = self.ends.read(_add_adjacent_days(days, +1), range(batch_id))
        request_ids = broadcast_if_small(unmatched.select("request_id"))
        flagged = _with_ended_flag(
            unmatched, stored_ends.join(request_ids, "request_id", "left_semi")
        )
        resolved = candidates.filter("ended")
        return (
            flagged.filter(~F.col("ended"))
            .union(resolved)
            .withColumnRenamed("ended", "deleted")
        )


def run_stream_stuck_requests(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay all log lines and return the requests that did not end within a minute."""
    return StuckRequests(
        spark, work_dir or create_scratch_folder(spark, "stream")
    ).replay(data_dir)


def _add_adjacent_days(days: list[str], offset_days: int) -> list[str]:
    adjacent_days = (date.fromisoformat(day) + timedelta(offset_days) for day in days)
    return sorted({*days, *map(date.isoformat, adjacent_days)})


def _with_ended_flag(begins: DataFrame, ends: DataFrame) -> DataFrame:
    """Add `ended`: whether the request has an end event 0 to 60 seconds (inclusive) after its begin.

    Only the last end in the begin's minute and the first end in the next minute matter. Each begin
    therefore joins to at most one row, even if a single request ID has millions of events.
    """
    ts_ms = F.col("ts_ms")
    minute_offset = F.col("ahead")
    end_bounds = (
        with_period(ends, "minute", MINUTE_MS)
        .withColumn("ahead", F.explode(F.lit([0, 1])))
        .groupBy("request_id", (F.col("minute") - minute_offset).alias("minute"))
        .agg(
            F.max(F.when(minute_offset == 0, ts_ms)).alias("last_end"),
            F.min(F.when(minute_offset == 1, ts_ms)).alias("next_end"),
        )
    )
    has_ended = (F.col("last_end") >= ts_ms) | (F.col("next_end") <= ts_ms + MINUTE_MS)
    joined = attach(
        with_period(begins, "minute", MINUTE_MS), end_bounds, ["request_id", "minute"]
    )
    return joined.select(
        *begins.columns, F.coalesce(has_ended, F.lit(False)).alias("ended")
    )
