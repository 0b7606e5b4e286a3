"""Parse a DataFrame with a `line` column into log entries.

Every parser preserves the other columns and drops the lines that its grammar rejects. Duplicate
deliveries are retained; `operators.deliveries` deduplicates them as late as possible.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglathe.functions import clock, grammar
from loglathe.functions.clock import DEFAULT_INTERVAL_S
from loglathe.functions.patterns import DEFAULT_PATTERN, has_match, instances
from loglathe.operators.columns import (
    BadTimePolicy,
    with_bucket,
    with_column_evaluated_once,
    with_time_of_day,
)


def timed_entries(lines: DataFrame, pattern: str | None = None) -> DataFrame:
    """Parse `time_text, level, message` from lines that have a bracketed thread and a level.

    Uses the last thread and level before a "- " separator. Passing a `pattern` is equivalent to
    applying `matching` afterwards, but skips parsing the time and level of non-matching lines.
    """
    return _parse_timed_entries(lines, grammar.REPORT_LEVELS, pattern)


def error_entries(lines: DataFrame, pattern: str | None = None) -> DataFrame:
    """Parse like `timed_entries` for ERROR only, which also matches errors quoted in other entries."""
    candidates = lines.filter(grammar.may_have_level(F.col("line"), "ERROR"))
    return _parse_timed_entries(candidates, ["ERROR"], pattern)


def level_entries(lines: DataFrame) -> DataFrame:
    """Parse `level, message` from any line with a level name and a later "- " separator.

    Uses the first level name, even if it is inside a thread name or a longer word.
    """
    span = F.col("_span")
    spans = with_column_evaluated_once(
        lines, "_span", grammar.extract_untimed_span(F.col("line"))
    ).filter(span != "")
    fields = {
        "level": grammar.untimed_level(span),
        "message": grammar.extract_span_message(span),
    }
    return spans.withColumns(fields).drop("_span")


def strict_entries(
    lines: DataFrame, levels: Sequence[str] | None = None, keep_rejected: bool = False
) -> DataFrame:
    """Parse `ts_ms, thread, level, logger, message` from lines that follow the strict layout.

    `ts_ms` is `log_date` plus the line's time of day, in epoch milliseconds. The message retains
    any later "- " separator. `levels` filters entries before the regex runs. Without `levels`,
    `keep_rejected` also retains unparseable lines, with nulls in the added columns.
    """
    line, header = F.col("line"), F.col("_header")
    should_keep = header != ""
    if keep_rejected:
        header = F.when(should_keep, header)
        should_keep = F.lit(True)
    if levels:
        prefilters = (grammar.may_have_level(line, level) for level in levels)
        lines = lines.filter(reduce(operator.or_, prefilters))
    fields = grammar.extract_entry_fields(line, header)
    ts_ms = clock.date_to_ms(F.col("log_date")) + clock.parse_time_ms_strict(
        fields.pop("clock")
    )
    entries = (
        with_column_evaluated_once(lines, "_header", grammar.extract_entry_header(line))
        .filter(should_keep)
        .withColumns({"ts_ms": ts_ms, **fields})
        .drop("_header")
    )
    return entries.filter(F.col("level").isin(*levels)) if levels else entries


def matching(entries: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Filter to entries whose message contains the pattern. Multiple matches still yield one row."""
    return entries.filter(has_match(F.col("message"), pattern))


def explode_matches(entries: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Explode each entry into one row per `instance` of the pattern in its message."""
    return entries.withColumn(
        "instance", F.explode(instances(F.col("message"), pattern))
    )


def bucketed_matches(
    lines: DataFrame,
    pattern: str = DEFAULT_PATTERN,
    interval_s: int = DEFAULT_INTERVAL_S,
    on_bad_time: BadTimePolicy = "drop",
) -> DataFrame:
    """Return the matching `timed_entries` with `ms` and `bucket` columns."""
    return with_bucket(
        with_time_of_day(timed_entries(lines, pattern), on_bad_time), interval_s
    )


def bucketed_errors(
    lines: DataFrame,
    pattern: str = DEFAULT_PATTERN,
    interval_s: int = DEFAULT_INTERVAL_S,
    on_bad_time: BadTimePolicy = "drop",
) -> DataFrame:
    """Return the matching `error_entries` with `ms` and `bucket` columns."""
    return with_bucket(
        with_time_of_day(error_entries(lines, pattern), on_bad_time), interval_s
    )


def _parse_timed_entries(
    lines: DataFrame, levels: Sequence[str], pattern: str | None
) -> DataFrame:
    span, prefix = F.col("_span"), F.col("_head")
    message = grammar.extract_span_message(span)
    spans = with_column_evaluated_once(
        lines, "_span", grammar.extract_timed_span(F.col("line"), levels)
    )
    spans = spans.filter(span != "")
    if pattern is not None:
        spans = spans.filter(has_match(message, pattern))
    prefixes = with_column_evaluated_once(
        spans, "_head", grammar.extract_timed_prefix(span, levels)
    )
    return prefixes.withColumns(
        {
            "time_text": grammar.extract_prefix_time(prefix),
            "level": grammar.extract_prefix_level(prefix),
            "message": message,
        }
    ).drop("_span", "_head")
