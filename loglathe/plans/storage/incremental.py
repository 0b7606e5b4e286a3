"""Update interval counts incrementally by merging daily loads instead of recomputing them."""

import operator
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.functions.clock import DEFAULT_INTERVAL_S
from loglathe.functions.patterns import DEFAULT_PATTERN
from loglathe.operators.aggregates import collect_distinct_dates
from loglathe.operators.deliveries import count_distinct_lines
from loglathe.operators.entries import bucketed_matches
from loglathe.sources.folders import materialize, create_scratch_folder
from loglathe.sources.small import collect_small
from loglathe.sources.stores import KeyedTable
from loglathe.sources.tables import read_log_lines

COUNT_SCHEMA = "log_date date, bucket bigint, level string, n bigint, n_loads bigint, last_load date"
COUNT_KEYS = ["log_date", "bucket", "level"]


def open_count_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the count table. Its `applied` attribute lists the load dates already merged."""
    return KeyedTable(spark, path, COUNT_SCHEMA, COUNT_KEYS)


def merge_loads(
    lines: DataFrame,
    table: KeyedTable,
    pattern: str = DEFAULT_PATTERN,
    interval_s: int = DEFAULT_INTERVAL_S,
) -> None:
    """Merge pending loads into the table, oldest first. A load is one full day of `shipped_at`.

    Late-arriving lines count toward their original log date. A redelivered line keeps its
    `shipped_at`, so it is deduplicated within one load. The scan skips loads already applied, so
    pass a day's lines only after that day has ended. Loads with no matches are also marked applied.
    """
    load_date = F.col("last_load")
    pending = lines.filter(_shipped_outside(table.applied))
    pending = pending.withColumn("last_load", F.col("shipped_at").cast("date"))
    entries = bucketed_matches(pending, pattern, interval_s)
    counts = materialize(
        count_distinct_lines(entries, ["last_load", *COUNT_KEYS]), "load-counts"
    )
    log_dates = counts.groupBy(load_date.cast("string")).agg(
        F.collect_set(F.col("log_date").cast("string"))
    )
    log_dates_by_load = dict(collect_small(log_dates, "days of arrivals"))
    for day in collect_distinct_dates(pending, "last_load"):
        table.accumulate(
            day,
            counts.filter(load_date == day).withColumn(
                "n_loads", F.lit(1).cast("bigint")
            ),
            combine={
                "n": operator.add,
                "n_loads": operator.add,
                "last_load": F.greatest,
            },
            days=log_dates_by_load.get(day, []),
        )


def run_incremental_count_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge all pending loads and return the stored counts per day, interval and level."""
    table = open_count_table(spark, work_dir or create_scratch_folder(spark, "counts"))
    merge_loads(read_log_lines(spark, data_dir), table)
    return table.read()


def _shipped_outside(days: list[str]) -> Column:
    """Build a `shipped_at` filter excluding `days`, using range checks for predicate pushdown."""
    dates = set(map(date.fromisoformat, days))
    one_day = timedelta(1)
    starts = sorted(day for day in dates if day - one_day not in dates)
    ends = sorted(day + one_day for day in dates if day + one_day not in dates)
    is_outside = F.lit(True)
    for date_range in zip(starts, ends):
        start, end = (F.lit(day).cast("timestamp_ntz") for day in date_range)
        is_outside &= (F.col("shipped_at") < start) | (F.col("shipped_at") >= end)
    return is_outside
