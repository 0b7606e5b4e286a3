"""Message diagnostics: template counts, new templates and runs of repeated messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.functions.clock import ms_to_timestamp
from loglathe.functions.patterns import DEFAULT_PATTERN, template
from loglathe.operators.aggregates import get_date_range
from loglathe.operators.deliveries import (
    LINE_KEY,
    count_distinct_lines,
    deduplicate_lines,
)
from loglathe.operators.entries import strict_entries
from loglathe.operators.joins import attach
from loglathe.operators.sequences import pair_consecutive_rows, exclusive_prefix_sum
from loglathe.sources.tables import read_log_lines


def message_templates(lines: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Return `level, template, n, n_variants, first_ts, last_ts` per level and message template.

    Identical messages are aggregated first, so masking runs once per distinct message.
    """
    time_range_aggs = {
        "first_ms": (F.min, F.col("ts_ms")),
        "last_ms": (F.max, F.col("ts_ms")),
    }
    variants = count_distinct_lines(
        strict_entries(lines), ["level", "message"], folds=time_range_aggs
    )
    return variants.groupBy(
        "level", template(F.col("message"), pattern).alias("template")
    ).agg(
        F.sum("n").alias("n"),
        F.count("*").alias("n_variants"),
        ms_to_timestamp(F.min("first_ms")).alias("first_ts"),
        ms_to_timestamp(F.max("last_ms")).alias("last_ts"),
    )


def new_message_templates(
    lines: DataFrame, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Return `service, template, n, first_ts, example` for the latest day's warnings and errors.

    Templates that the service logged before that day, at any level, are excluded.
    """
    keys = ["service", "template"]
    is_latest_day = F.col("log_date") == get_date_range(lines).last_day
    message_template = template(F.col("message"), pattern).alias("template")
    known_templates = (
        strict_entries(lines.filter(~is_latest_day))
        .select("service", message_template)
        .distinct()
    )
    warnings_and_errors = strict_entries(
        lines.filter(is_latest_day), ["WARN", "ERROR"]
    ).select("*", message_template)
    first_entry_agg = {"first": (F.min, F.struct("ts_ms", *LINE_KEY, "message"))}
    return attach(
        count_distinct_lines(warnings_and_errors, keys, folds=first_entry_agg),
        known_templates,
        keys,
        "left_anti",
    ).select(
        *keys,
        "n",
        ms_to_timestamp(F.col("first.ts_ms")).alias("first_ts"),
        F.col("first.message").alias("example"),
    )


def repeated_message_runs(lines: DataFrame) -> DataFrame:
    """Find runs of two or more consecutive entries with the same level, logger and message.

    Runs are per file. Non-entry lines and missing line numbers do not break a run.
    """
    message_columns = ["level", "logger", "message"]
    entries = deduplicate_lines(strict_entries(lines), "ts_ms", *message_columns)
    is_repeat = F.struct(*message_columns) == F.struct(
        *(f"previous.{name}" for name in message_columns)
    )
    repeats = pair_consecutive_rows(
        entries, ["file_id"], "line_no", ["ts_ms", *message_columns], is_repeat
    )

    # Gaps and islands: the previous line number minus the prefix sum of deltas is constant per run.
    line_delta = F.col("line_no") - F.col("previous.line_no")
    prefix_sums = exclusive_prefix_sum(
        repeats, ["file_id"], "line_no", {"covered": line_delta}
    )
    runs = prefix_sums.groupBy(
        "file_id", F.col("previous.line_no") - F.col("covered"), *message_columns
    ).agg(
        F.min("previous.line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
        (F.count("*") + 1).alias("n"),
        F.min(F.least("ts_ms", "previous.ts_ms")).alias("first_ms"),
        F.max(F.greatest("ts_ms", "previous.ts_ms")).alias("last_ms"),
    )
    span_ms = (F.col("last_ms") - F.col("first_ms")).alias("span_ms")
    return runs.select(
        "file_id", "first_line_no", "last_line_no", *message_columns, "n", span_ms
    )


def run_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by level and template."""
    return message_templates(read_log_lines(spark, data_dir))


def run_new_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warning and error templates that a service first logged on the latest day."""
    return new_message_templates(read_log_lines(spark, data_dir))


def run_repeated_message_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive identical messages in each file."""
    return repeated_message_runs(read_log_lines(spark, data_dir))
