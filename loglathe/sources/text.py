"""Readers and writers for raw text logs and tab-separated reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglathe.sources.folders import require_replaceable

VISIBLE_FILES_GLOB = "[!_.]*"


def read_logs(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Recursively read plain or gzipped text files into a single `line` column.

    Files whose names start with `_` or `.` are skipped. CRLF, LF and CR are all line terminators.
    """
    text_df = spark.read.text(
        path, recursiveFileLookup=True, pathGlobFilter=VISIBLE_FILES_GLOB
    )
    return text_df.withColumnRenamed("value", "line")


def write_logs(
    lines_df: DataFrame,
    path: str,
    folder_per: Sequence[str] = (),
    compression: str = "none",
) -> None:
    """Overwrite `path` with the non-null `line` values, without quoting or escaping."""
    require_replaceable(lines_df.sparkSession, path)
    (
        lines_df.filter(F.col("line").isNotNull())
        .select("line", *folder_per)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*folder_per)
        .text(path, compression=compression)
    )


def write_report(report_df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite `path` with headerless TSV files.

    Row order is preserved when the files are read in name order. `single_file` coalesces to one
    partition and is intended for final reports only.
    """
    require_replaceable(report_df.sparkSession, path)
    output_df = report_df.coalesce(1) if single_file else report_df
    output_df.write.mode("overwrite").csv(path, sep="\t")


def read_report(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read headerless TSV files, failing on any row that does not match the schema."""
    return spark.read.csv(path, schema=schema, sep="\t", mode="FAILFAST")


def read_bucket_counts(spark: SparkSession, path: str, by_level: bool) -> DataFrame:
    """Read saved `bucket, [level,] n` rows to label or rank them without rereading the logs."""
    level_field = "level string, " if by_level else ""
    return read_report(spark, path, f"bucket bigint, {level_field}n bigint")
