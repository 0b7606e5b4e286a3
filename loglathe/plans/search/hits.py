"""Export matching lines, retrieve their context, and count matches for multiple patterns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.functions.grammar import (
    REPORT_LEVELS,
    may_have_level,
    extract_span_message,
    extract_timed_span,
)
from loglathe.functions.patterns import DEFAULT_PATTERN, has_match, validate_pattern
from loglathe.operators.columns import with_column_evaluated_once, with_message_length
from loglathe.operators.deliveries import LINE_KEY
from loglathe.operators.entries import level_entries, matching
from loglathe.operators.saved_patterns import (
    validate_patterns,
    explode_matching_patterns,
)
from loglathe.sources.folders import materialize, create_scratch_folder
from loglathe.sources.small import create_small_df
from loglathe.sources.tables import read_log_lines, read_table
from loglathe.sources.text import write_logs


def export_matching_lines(
    lines: DataFrame, output_path: str, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Overwrite `output_path` with the matching lines as gzipped text, partitioned by level.

    The export is a valid input folder for any report. Returns the exported rows as
    `file_id, line_no, level, line`, including duplicates. An invalid pattern raises ValueError.
    """
    validate_pattern(lines.sparkSession, pattern)
    matches = matching(level_entries(lines), pattern).select(*LINE_KEY, "level", "line")
    export_df = materialize(matches, "hits")
    write_logs(export_df, output_path, folder_per=["level"], compression="gzip")
    return export_df


def error_context_lines(
    lines: DataFrame, radius: int = 3, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Return `file_id, line_no, distance, line` for lines within `radius` of a matching error.

    `distance` is measured to the nearest matching error in the same file (0 for the error itself).

    The input is scanned once. A line is pruned map-side if its task has all the neighbouring lines
    and finds no matching error in range. Only the remaining lines are shuffled, with no broadcast.
    """
    line = F.col("line")
    span = F.col("span")
    offset = F.col("offset")
    error_span = F.when(
        may_have_level(line, "ERROR"), extract_timed_span(line, ["ERROR"])
    )
    is_hit = F.coalesce(
        (span != "") & has_match(extract_span_message(span), pattern), F.lit(False)
    )
    flagged = with_column_evaluated_once(lines, "span", error_span).select(
        *LINE_KEY, line, is_hit.alias("hit")
    )
    candidates = materialize(
        flagged.sortWithinPartitions(LINE_KEY).filter(_may_be_near_match(radius)),
        "near",
    )
    context_keys = (
        candidates.filter("hit")
        .withColumn("offset", F.explode(F.lit(list(range(-radius, radius + 1)))))
        .groupBy("file_id", F.try_add("line_no", offset).alias("line_no"))
        .agg(F.min(F.abs(offset)).alias("distance"))
    )
    return context_keys.join(candidates.drop("hit").dropDuplicates(LINE_KEY), LINE_KEY)


def multi_pattern_counts(
    lines: DataFrame, patterns: DataFrame, quarantine_path: str | None = None
) -> DataFrame:
    """Compute `pattern_id, level, n, max_length` for each valid pattern and level in one pass."""
    valid_patterns = validate_patterns(patterns, quarantine_path)
    matches = explode_matching_patterns(
        with_message_length(level_entries(lines)), valid_patterns
    )
    counts = matches.groupBy("pattern_id", "level").agg(
        F.count("*").alias("n"), F.max("message_length").alias("max_length")
    )
    pattern_ids = create_small_df(
        lines.sparkSession, zip(valid_patterns), "pattern_id bigint"
    )
    pattern_levels = pattern_ids.withColumn(
        "level", F.explode(F.lit(list(REPORT_LEVELS)))
    )
    return pattern_levels.join(counts, ["pattern_id", "level"], "left").fillna(0, ["n"])


def run_matching_line_export(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the lines that match the pattern to a separate log folder."""
    work_dir = work_dir or create_scratch_folder(spark, "export")
    return export_matching_lines(read_log_lines(spark, data_dir), f"{work_dir}/output")


def run_error_context_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matching error with the three lines before and after it."""
    return error_context_lines(read_log_lines(spark, data_dir))


def run_multi_pattern_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the count and maximum length of matching messages per saved pattern and level."""
    work_dir = work_dir or create_scratch_folder(spark, "patterns")
    patterns = read_table(spark, data_dir, "search_patterns")
    return multi_pattern_counts(
        read_log_lines(spark, data_dir), patterns, f"{work_dir}/quarantine"
    )


def _may_be_near_match(radius: int) -> Column:
    """Build a conservative prefilter for context lines. Requires input sorted by `LINE_KEY`.

    The predicate is false only when the current Arrow batch proves no `hit` is within `radius`.
    """

    def flag_candidates(
        file_ids: pa.Array, line_nos: pa.Array, hits: pa.Array
    ) -> pa.Array:
        file_ids, line_nos, hits = (
            arr.to_numpy(False) for arr in (file_ids, line_nos, hits)
        )
        window_size = 2 * radius + 1
        if len(file_ids) < window_size:
            return pa.array(np.ones(len(file_ids), bool))
        is_gap = (np.diff(file_ids) != 0) | (np.diff(line_nos) != 1)
        gap_counts, hits = np.cumsum(np.append(0, is_gap)), np.cumsum(
            np.append(0, hits)
        )
        has_gap = (
            gap_counts[window_size - 1 :]
            != gap_counts[: len(gap_counts) - window_size + 1]
        )
        has_hit = hits[window_size:] != hits[:-window_size]
        return pa.array(np.pad(has_gap | has_hit, radius, constant_values=True))

    return F.arrow_udf(flag_candidates, "boolean").asNondeterministic()(
        *LINE_KEY, "hit"
    )
