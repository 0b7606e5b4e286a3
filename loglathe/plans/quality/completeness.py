"""Completeness checks comparing received lines with each file's expected line count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.operators.aggregates import count_by
from loglathe.operators.columns import with_column_evaluated_once
from loglathe.operators.deliveries import (
    LINES_PER_WORD,
    count_distinct_lines,
    line_bit_mask,
    line_word_index,
    bitmap_to_line_numbers,
)
from loglathe.sources.tables import read_log_lines, read_table


def file_completeness_audit(lines: DataFrame, notices: DataFrame) -> DataFrame:
    """Return `file_id, expected, received, resent, missing, gaps` for each file in either table.

    `expected` comes from the file's latest closing notice that has a line count. Line numbers
    should run from 1 to the greater of that count and the highest line number received. `gaps`
    lists the missing ones as `first-last` ranges to refetch.
    """
    has_final_count = (F.col("file_state") == "closed") & F.col(
        "line_count"
    ).isNotNull()
    expected_counts = notices.groupBy("file_id").agg(
        F.max_by("line_count", F.when(has_final_count, F.col("revision"))).alias(
            "expected"
        )
    )
    file_aggs = {"n_rows": (F.sum, F.lit(1)), "last_line_no": (F.max, F.col("line_no"))}
    file_stats = (
        count_distinct_lines(lines, ["file_id"], folds=file_aggs)
        .join(_find_range_boundaries(lines), "file_id", "left")
        .join(expected_counts, "file_id", "full")
        .fillna(0, ["n", "n_rows"])
    )

    # After prepending 1 and appending the end, each boundary pair is a half-open missing range.
    end_exclusive = F.greatest("expected", "last_line_no", F.lit(0)) + 1
    padded_boundaries = F.concat(
        F.array(F.lit(1)), F.coalesce("edges", F.array()), F.array(end_exclusive)
    )
    bounds = F.col("bounds")
    candidate_gaps = F.transform(
        F.sequence(F.lit(0), F.size(bounds) - 2, F.lit(2)),
        lambda i: F.struct(bounds[i].alias("first"), (bounds[i + 1] - 1).alias("last")),
    )
    gaps = F.filter(candidate_gaps, lambda gap: gap["first"] <= gap["last"])
    gap_sizes = F.transform(gaps, lambda gap: gap["last"] - gap["first"] + 1)
    return with_column_evaluated_once(file_stats, "bounds", padded_boundaries).select(
        "file_id",
        "expected",
        F.col("n").alias("received"),
        (F.col("n_rows") - F.col("n")).alias("resent"),
        F.aggregate(
            gap_sizes, F.lit(0).cast("bigint"), lambda acc, size: acc + size
        ).alias("missing"),
        F.transform(
            gaps, lambda gap: F.concat_ws("-", gap["first"], gap["last"])
        ).alias("gaps"),
    )


def run_file_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report received, resent and missing lines per file, with the ranges to refetch."""
    notices = read_table(spark, data_dir, "file_notices")
    return file_completeness_audit(read_log_lines(spark, data_dir), notices)


def _find_range_boundaries(lines: DataFrame) -> DataFrame:
    """Return each file's sorted `edges`: the starts and exclusive ends of received line ranges.

    Boundaries are derived from 64-line bitmaps. When a range continues into the next bitmap, both
    emit the same boundary and it is dropped, so the array grows with the number of gaps rather
    than the number of lines.
    """
    word_index, bitmap = F.col("word"), F.col("seen")
    line_bitmaps = (
        lines.filter(F.col("line_no") >= 1)
        .groupBy("file_id", line_word_index().alias("word"))
        .agg(F.bit_or(line_bit_mask()).alias("seen"))
    )
    inner_boundaries = bitmap_to_line_numbers(
        word_index, bitmap.bitwiseXOR(F.shiftleft(bitmap, 1))
    )
    is_last_bit_set = F.bit_get(bitmap, F.lit(LINES_PER_WORD - 1)) == 1
    trailing_boundary = F.when(
        is_last_bit_set, F.array((word_index + 1) * LINES_PER_WORD)
    ).otherwise(F.array())
    boundaries = line_bitmaps.select(
        "file_id",
        F.explode(F.concat(inner_boundaries, trailing_boundary)).alias("edge"),
    )
    return (
        count_by(boundaries, "file_id", "edge")
        .filter(F.col("n") == 1)
        .groupBy("file_id")
        .agg(F.sort_array(F.collect_list("edge")).alias("edges"))
    )
