"""Line-level audits: format, unparseable times and disagreements between grammars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.functions import grammar
from loglathe.functions.patterns import DEFAULT_PATTERN
from loglathe.operators.aggregates import count_by
from loglathe.operators.columns import with_column_evaluated_once, with_time_of_day
from loglathe.operators.deliveries import count_distinct_lines, deduplicate_lines
from loglathe.operators.entries import error_entries, timed_entries
from loglathe.plans.reports.publishing import UnreadableTimeError
from loglathe.sources.folders import save, create_scratch_folder
from loglathe.sources.tables import read_log_lines

# A line that starts with an HH:mm:ss.SSS time and contains no line break is always parseable.
_VALID_TIME_REGEX = r"\A\d\d:\d\d:\d\d\.\d\d\d .*+\z"


def find_unparseable_times(
    lines: DataFrame, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Return `file_id, line_no, report, time_text, line` for lines that an interval report drops.

    Unparseable times are ignored on lines that the report would not have counted anyway.
    """
    candidates = lines.filter(~F.col("line").rlike(_VALID_TIME_REGEX))
    timed_rows = timed_entries(candidates, pattern).withColumn(
        "report", F.lit("level_distribution")
    )
    error_rows = error_entries(candidates, pattern).withColumn(
        "report", F.lit("error_interval")
    )
    invalid_lines = with_time_of_day(timed_rows.unionByName(error_rows), "keep").filter(
        F.col("ms").isNull()
    )
    return deduplicate_lines(invalid_lines, "report", "time_text", "line")


def unreadable_time_check(
    lines: DataFrame,
    quarantine_path: str,
    pattern: str = DEFAULT_PATTERN,
    strict: bool = False,
) -> DataFrame:
    """Quarantine and list the lines found by `find_unparseable_times`.

    With `strict`, any such line raises UnreadableTimeError, so this can be used to validate the
    input before reports are overwritten.
    """
    invalid_lines = save(find_unparseable_times(lines, pattern), quarantine_path)
    if strict and not invalid_lines.isEmpty():
        raise UnreadableTimeError(f"some times are unreadable; see {quarantine_path}")
    return invalid_lines.drop("line")


def grammar_disagreements(lines: DataFrame) -> DataFrame:
    """Count rows and files per combination of parse results from the three report grammars."""
    line, prefix = F.col("line"), F.col("head")
    parsed = with_column_evaluated_once(
        lines, "timed", grammar.extract_timed_span(line)
    )
    parsed = with_column_evaluated_once(
        parsed, "head", grammar.extract_timed_prefix(F.col("timed"))
    )
    parsed = with_column_evaluated_once(
        parsed, "untimed", grammar.extract_untimed_span(line)
    )
    is_error_match = grammar.may_have_level(line, "ERROR") & (
        grammar.extract_timed_span(line, ["ERROR"]) != ""
    )
    parse_results = {
        "timed_level": F.when(
            prefix != "", grammar.extract_prefix_level(prefix)
        ).otherwise("none"),
        "untimed_level": F.coalesce(
            grammar.untimed_level(F.col("untimed")), F.lit("none")
        ),
        "error_hit": F.coalesce(is_error_match, F.lit(False)),
    }
    file_counts = count_by(parsed.withColumns(parse_results), *parse_results, "file_id")
    return file_counts.groupBy(*parse_results).agg(
        F.sum("n").alias("n"), F.count("*").alias("n_files")
    )


def line_quality_audit(lines: DataFrame) -> DataFrame:
    """Count rows (`n_rows`) and distinct lines (`n_lines`) per service, day and `line_class`."""
    keys = ["service", "log_date", "line_class"]
    classified = lines.withColumn("line_class", grammar.line_class(F.col("line")))
    counts = count_distinct_lines(classified, keys, folds={"n_rows": (F.sum, F.lit(1))})
    return counts.select(*keys, "n_rows", F.col("n").alias("n_lines"))


def run_unreadable_time_check(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List lines whose unparseable time would fail an interval report in strict mode."""
    work_dir = work_dir or create_scratch_folder(spark, "time-check")
    return unreadable_time_check(
        read_log_lines(spark, data_dir), f"{work_dir}/quarantine"
    )


def run_grammar_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the parsing differences that cause the four reports' totals to differ."""
    return grammar_disagreements(read_log_lines(spark, data_dir))


def run_line_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count well-formed, stack trace, blank, malformed and resent lines per service and day."""
    return line_quality_audit(read_log_lines(spark, data_dir))
