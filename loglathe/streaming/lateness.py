"""Streaming counts of on-time entries, with late entries routed to a side table."""

import operator
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglathe.functions.clock import MINUTE_MS, floor_to_multiple, ms_to_timestamp
from loglathe.operators.aggregates import count_by
from loglathe.operators.columns import with_column_evaluated_once
from loglathe.operators.deliveries import (
    LINE_KEY,
    count_distinct_lines,
    deduplicate_lines,
)
from loglathe.operators.entries import strict_entries
from loglathe.sources.folders import passing_folder, create_scratch_folder
from loglathe.sources.parallel import write_concurrently
from loglathe.sources.stores import AppendTable, KeyedTable
from loglathe.streaming.jobs import DeduplicatingStreamJob

_KEYS = ["service", "minute_start", "level"]
_DATED_KEYS = "log_date date, service string, minute_start timestamp_ntz, level string"


class LateLineSplit(DeduplicatingStreamJob):
    """Maintains per-minute level counts of on-time entries and a side table of late entries.

    An entry is late if it was shipped more than `grace_minutes` after the end of its minute.
    Unlike a watermark, this cutoff does not depend on what other data has arrived.
    """

    def __init__(self, spark: SparkSession, folder: str, grace_minutes: int = 10):
        super().__init__(spark, folder)
        self.grace_minutes = grace_minutes
        self.on_time = KeyedTable(
            spark, f"{folder}/on_time", f"{_DATED_KEYS}, n bigint", ["log_date", *_KEYS]
        )
        late_schema = f"{_DATED_KEYS}, file_id bigint, line_no bigint, line string"
        self.late = AppendTable(spark, f"{folder}/late", late_schema, "log_date")

    def transform(self, lines: DataFrame) -> DataFrame:
        return lines.drop("host")

    def store_new(self, lines: DataFrame, batch_id: int, days: list[str]) -> None:
        """Parse the lines in a single pass and update both tables from the partial counts."""
        partial_counts = self._tallies(lines)
        keys = ["log_date", *_KEYS]
        is_late = F.col("is_late")
        with passing_folder(self.spark, "tallies") as staging_dir:
            # With this partitioning, the four scans below read each row only once in total.
            partial_counts.write.parquet(
                staging_dir, "append", ["is_late", "may_repeat"]
            )
            staged = self.spark.read.schema(partial_counts.schema).parquet(staging_dir)
            unique = staged.filter("NOT may_repeat")
            duplicate_candidates = staged.filter("may_repeat")
            late = deduplicate_lines(
                duplicate_candidates.filter(is_late), *keys, "line"
            )
            late = late.union(unique.filter(is_late).select(late.columns))
            counts = count_distinct_lines(duplicate_candidates.filter(~is_late), keys)
            on_time = _sum_counts_by_key(
                counts.union(unique.filter(~is_late).select(counts.columns)), keys
            )
            write_concurrently(
                self.spark,
                lambda: self.late.append(batch_id, late),
                lambda: self.on_time.accumulate(
                    batch_id, on_time, {"n": operator.add}, days
                ),
            )

    def result(self) -> DataFrame:
        on_time = self.on_time.read().select(*_KEYS, F.col("n").alias("n_on_time"))
        late = count_by(self.late.read(), *_KEYS).withColumnRenamed("n", "n_late")
        return on_time.join(late, _KEYS, "full").fillna(0, ["n_on_time", "n_late"])

    def _tallies(self, lines: DataFrame) -> DataFrame:
        """Pre-aggregate unique on-time entries, keeping one row for each other entry."""
        minute_ms = floor_to_multiple(F.col("ts_ms"), MINUTE_MS)
        entries = with_column_evaluated_once(
            strict_entries(lines), "minute_start", ms_to_timestamp(minute_ms)
        )
        deadline = F.col("minute_start") + timedelta(minutes=1 + self.grace_minutes)
        is_late = F.col("shipped_at") > deadline
        # The ledger cannot track a line with a null `line_no`, so treat it as a possible duplicate.
        may_repeat = F.col("may_repeat") | F.col("line_no").isNull()
        return count_by(
            entries,
            "log_date",
            *_KEYS,
            is_late.alias("is_late"),
            may_repeat.alias("may_repeat"),
            *(
                F.when(is_late | may_repeat, F.col(name)).alias(name)
                for name in LINE_KEY
            ),
            F.when(is_late, F.col("line")).alias("line"),
        )


def run_stream_late_line_split(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay all log lines and return on-time and late counts per service, minute and level."""
    return LateLineSplit(
        spark, work_dir or create_scratch_folder(spark, "stream")
    ).replay(data_dir)


def _sum_counts_by_key(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Sum the one or two partial counts of each key.

    The window shares its sort with the join to the stored counts. A `groupBy` would make each task
    of that join hold a hash table as well.
    """
    key_window = Window.partitionBy(keys).orderBy("n")
    total = F.sum("n").over(
        key_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    ranked = counts.select(
        *keys, total.alias("n"), F.row_number().over(key_window).alias("place")
    )
    return ranked.filter("place = 1").drop("place")
