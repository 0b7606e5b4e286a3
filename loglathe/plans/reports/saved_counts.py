"""Rebuild the interval reports from counts saved by earlier runs, without rereading the logs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.operators.columns import with_interval_start
from loglathe.operators.joins import attach
from loglathe.operators.sequences import exclusive_prefix_sum
from loglathe.sources.folders import save, create_scratch_folder
from loglathe.sources.parallel import write_concurrently
from loglathe.sources.tables import read_table
from loglathe.sources.text import read_report, write_report

# Maps each kind of count file to its full-line validation regex and schema.
LINE_LAYOUTS = {
    "levels": (
        r"\A-?\d{1,9}\t(?:INFO|ERROR|WARN|DEBUG)\t\d{1,10}\z",
        "bucket bigint, level string, n bigint",
    ),
    "errors": (r"\A-?\d{1,9}\t\d{1,10}\z", "bucket bigint, n bigint"),
}


def parse_valid_counts(saved_counts: DataFrame, kind: str) -> DataFrame:
    """Return the valid rows of the given kind, with `line` parsed into columns."""
    fields = F.from_csv("line", LINE_LAYOUTS[kind][1], {"sep": "\t"})
    valid_df = saved_counts.filter(
        (F.col("kind") == kind) & _rejection_reason(kind).isNull()
    )
    return valid_df.select("*", F.inline(F.array(fields)))


def get_invalid_counts(saved_counts: DataFrame, kind: str) -> DataFrame:
    """Return the invalid rows of the given kind, each with a rejection `reason`."""
    checked = saved_counts.filter(F.col("kind") == kind).withColumn(
        "reason", _rejection_reason(kind)
    )
    return checked.filter(F.col("reason").isNotNull())


def label_saved_counts(saved_counts: DataFrame) -> DataFrame:
    """Return valid `levels` rows as `save_id, bucket, interval_start, level, n`, unaggregated."""
    labelled = with_interval_start(
        parse_valid_counts(saved_counts, "levels"), F.col("interval_s")
    )
    return labelled.select("save_id", "bucket", "interval_start", "level", "n")


def rank_saved_counts(saved_counts: DataFrame) -> DataFrame:
    """Rank valid `errors` rows by count, returning `save_id, place, n, bucket, interval_start`.

    Ties share a rank. Ranks are computed from a histogram of the counts to avoid sorting all rows
    of a `save_id` in a single task.
    """
    counts = with_interval_start(
        parse_valid_counts(saved_counts, "errors"), F.col("interval_s")
    )
    histogram = counts.groupBy("save_id", "n").agg(F.count("*").alias("n_rows"))
    ranks = exclusive_prefix_sum(
        histogram.withColumn("descending", -F.col("n")),
        ["save_id"],
        "descending",
        {"n_greater": F.col("n_rows")},
    ).select("save_id", "n", (F.col("n_greater") + 1).alias("place"))
    ranked = attach(counts, ranks, ["save_id", "n"])
    return ranked.select("save_id", "place", "n", "bucket", "interval_start")


def run_label_saved_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the level distribution of every saved count file, and quarantine invalid rows."""
    saved_counts = read_table(spark, data_dir, "saved_counts")
    report = label_saved_counts(saved_counts).orderBy(
        "save_id", "interval_start", "level", "bucket"
    )
    return _publish_report(report, get_invalid_counts(saved_counts, "levels"), work_dir)


def run_rank_saved_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the error ranking of every saved count file, and quarantine invalid rows."""
    saved_counts = read_table(spark, data_dir, "saved_counts")
    report = rank_saved_counts(saved_counts).orderBy("save_id", "place", "bucket")
    return _publish_report(report, get_invalid_counts(saved_counts, "errors"), work_dir)


def _rejection_reason(kind: str) -> Column:
    interval_ok = F.coalesce(F.col("interval_s") > 0, F.lit(False))
    line_ok = F.coalesce(F.col("line").rlike(LINE_LAYOUTS[kind][0]), F.lit(False))
    return F.when(~interval_ok, "interval is not positive").when(
        ~line_ok, "line is malformed"
    )


def _publish_report(
    report: DataFrame, invalid_df: DataFrame, work_dir: str | None
) -> DataFrame:
    spark = report.sparkSession
    work_dir = work_dir or create_scratch_folder(spark, "saved-counts")
    write_concurrently(
        spark,
        lambda: write_report(report, f"{work_dir}/output"),
        lambda: save(invalid_df, f"{work_dir}/quarantine"),
    )
    return read_report(spark, f"{work_dir}/output", report.schema)
