"""Multiline log entries, such as those with a stack trace.

A non-entry line continues the nearest preceding entry in its file, even across line number gaps.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.functions.grammar import is_entry
from loglathe.operators.deliveries import (
    LINE_KEY,
    line_bit_mask,
    line_word_index,
    bitmap_to_line_numbers,
    deduplicate_lines,
)
from loglathe.operators.entries import strict_entries
from loglathe.operators.sequences import forward_fill
from loglathe.sources.folders import materialize, save, create_scratch_folder
from loglathe.sources.tables import read_log_lines

# Match JVM stack trace lines, capturing the exception class and the frame's method.
EXCEPTION_LINE_REGEX = r"\A(?:Caused by: )?([\w.$]+(?:Exception|Error))(?::|\z)"
STACK_FRAME_REGEX = r"\A\tat ([^(]+)\("


def get_continuation_lines(lines: DataFrame) -> DataFrame:
    """Return `file_id, line_no, line, entry_line_no` for each distinct non-entry line.

    `entry_line_no` is null before a file's first entry.
    """
    fill_columns = {"entry_line_no": F.col("entry.line_no")}
    filled_lines = forward_fill(
        _get_multiline_candidates(lines), ["file_id"], "line_no", fill_columns
    )
    return filled_lines.filter(F.col("entry").isNull()).drop("entry")


def multiline_records(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Return `file_id, line_no, level, last_line_no, n_lines, record_text` for every entry.

    Lines before a file's first entry belong to no record and are written to `quarantine_path`.
    """
    continuations = materialize(get_continuation_lines(lines), "continuations")
    has_entry = F.col("entry_line_no").isNotNull()
    save(continuations.filter(~has_entry).drop("entry_line_no"), quarantine_path)

    numbered_text = F.struct("line_no", F.coalesce("line", F.lit("")).alias("text"))
    continuations_by_entry = (
        continuations.filter(has_entry)
        .groupBy("file_id", "entry_line_no")
        .agg(F.sort_array(F.collect_list(numbered_text)).alias("tail"))
        .withColumnRenamed("entry_line_no", "line_no")
    )
    entries = (
        strict_entries(lines)
        .select(*LINE_KEY, "level", "line")
        .dropDuplicates(LINE_KEY)
    )
    return entries.join(continuations_by_entry, LINE_KEY, "left").select(
        *LINE_KEY,
        "level",
        F.greatest("line_no", F.array_max("tail.line_no")).alias("last_line_no"),
        (F.coalesce(F.array_size("tail"), F.lit(0)) + 1)
        .cast("bigint")
        .alias("n_lines"),
        F.concat_ws("\n", "line", "tail.text").alias("record_text"),
    )


def exception_signatures(lines: DataFrame) -> DataFrame:
    """Aggregate stack traces into `service, root_class, top_frame, n, n_hosts, first_date`.

    The root class comes from a trace's last exception line. The top frame is the first frame
    after that line, or an empty string if there is none.
    """
    parsed_columns = {
        "exception": _extract_first_group(EXCEPTION_LINE_REGEX),
        "frame": _extract_first_group(STACK_FRAME_REGEX),
    }
    line_no = F.col("line_no")
    exception = F.col("exception")
    frame = F.col("frame")
    current_exception = F.when(exception.isNotNull(), F.struct(line_no, exception))
    filled_lines = forward_fill(
        _get_multiline_candidates(lines).withColumns(parsed_columns),
        ["file_id"],
        "line_no",
        {"owner": F.col("entry"), "last_exception": current_exception},
    )
    # Field order makes max() prefer the last exception, then frame lines, then the earliest frame.
    candidate = F.struct(
        F.coalesce(current_exception, "last_exception").alias("root"),
        frame.isNotNull().alias("is_frame"),
        F.bitwise_not(line_no).alias("earliness"),
        F.coalesce(frame, F.lit("")).alias("top_frame"),
    )
    traces = (
        filled_lines.filter(F.col("entry").isNull() & F.col("owner").isNotNull())
        .groupBy("file_id", "owner")
        .agg(F.max(candidate).alias("best"))
        .filter(F.col("best.root.line_no") > F.col("owner.line_no"))
    )
    root_class = F.col("best.root.exception").alias("root_class")
    return traces.groupBy("owner.service", root_class, "best.top_frame").agg(
        F.count("*").alias("n"),
        F.count_distinct("owner.host").alias("n_hosts"),
        F.min("owner.log_date").alias("first_date"),
    )


def run_multiline_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge each entry with its stack trace or other continuation lines."""
    work_dir = work_dir or create_scratch_folder(spark, "records")
    return multiline_records(read_log_lines(spark, data_dir), f"{work_dir}/quarantine")


def run_exception_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stack traces by root exception and the frame that threw it."""
    return exception_signatures(read_log_lines(spark, data_dir))


def _get_multiline_candidates(lines: DataFrame) -> DataFrame:
    """Materialize each non-entry `line` and each `entry` that may have continuation lines.

    An entry immediately followed by another has no continuation lines. Such entries make up most
    of the input, so bitmaps are used to filter them out without shuffling them.
    """
    source_columns = ["service", "host", "log_date"]
    bitmap = F.col("bits")
    run_end_bits = bitmap.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(bitmap, 1)))
    candidate_entries = (
        lines.filter(is_entry(F.col("line")))
        .groupBy("file_id", *source_columns, line_word_index().alias("word"))
        .agg(F.bit_or(line_bit_mask()).alias("bits"))
        .withColumn(
            "line_no", F.explode(bitmap_to_line_numbers(F.col("word"), run_end_bits))
        )
        .select(*LINE_KEY, F.struct("line_no", *source_columns).alias("entry"))
    )
    non_entry_lines = deduplicate_lines(lines.filter(~is_entry(F.col("line"))), "line")
    return materialize(
        non_entry_lines.unionByName(candidate_entries, allowMissingColumns=True),
        "outline",
    )


def _extract_first_group(regex: str) -> Column:
    """Extract the first capture group of `regex` from `line`, or null if there is no match."""
    return F.get(F.regexp_extract_all("line", F.lit(regex), 1), 0)
