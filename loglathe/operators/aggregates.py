"""Basic aggregations over log entries. All use map-side partial aggregation before the shuffle."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglathe.functions.patterns import DEFAULT_PATTERN, has_match
from loglathe.functions.text import utf16_length
from loglathe.sources.small import collect_small


def count_by(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Count the rows per group as `n`, including duplicates."""
    return df.groupBy(*keys).agg(F.count("*").alias("n"))


def max_length_by(entries: DataFrame, *keys: str) -> DataFrame:
    """Return the maximum `message_length` per group as `max_length`."""
    return entries.groupBy(*keys).agg(F.max("message_length").alias("max_length"))


def match_totals_by(
    entries: DataFrame, *keys: str, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Count all entries (`n`) and entries matching `pattern` (`n_matching`) per group.

    `max_length` is the length of the longest matching message, or null if none match.
    """
    message = F.col("message")
    lengths_df = entries.withColumn(
        "_length", F.when(has_match(message, pattern), utf16_length(message))
    )
    return lengths_df.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.count("_length").alias("n_matching"),
        F.max("_length").alias("max_length"),
    )


class DateRange(NamedTuple):
    """The first and last `log_date` of a table; both None if it is empty."""

    first: date | None
    last: date | None

    @property
    def first_day(self) -> Column:
        """The first date as a literal."""
        return F.lit(self.first).cast("date")

    @property
    def last_day(self) -> Column:
        """The last date as a literal."""
        return F.lit(self.last).cast("date")


def get_date_range(lines: DataFrame) -> DateRange:
    """Compute the date range eagerly so that later filters can be pushed down as literals."""
    return DateRange(*lines.agg(F.min("log_date"), F.max("log_date")).first())


def collect_distinct_dates(df: DataFrame, date_col: str = "log_date") -> list[str]:
    """Collect the distinct dates as ascending ISO strings. One row per day keeps this small."""
    days = df.select(date_col).distinct().select(F.col(date_col).cast("string"))
    return sorted(day for (day,) in collect_small(days, "days"))
