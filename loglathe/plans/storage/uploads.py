"""Ingest manually uploaded log files into a table of lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.sources.dropped_files import read_dropped_files, write_files
from loglathe.sources.folders import passing_folder, save, create_scratch_folder
from loglathe.sources.tables import read_table

N_DROP_FOLDERS = 32


def read_log_folder(uploads: DataFrame, work_dir: str) -> DataFrame:
    """Return `upload_id, line` for every uploaded line, including blanks and duplicates.

    The uploads are staged as files and read like any other landing folder, so hidden files are
    skipped and `.gz` files are decompressed. Files with null content or corrupt gzip data
    produce no lines. They are listed in `work_dir/quarantine` with the reason.
    """
    spark = uploads.sparkSession
    content = F.col("file_bytes")
    files = uploads.filter(content.isNotNull()).select(
        _relative_path().alias("relative_path"), content.alias("content")
    )
    upload_id = (
        F.regexp_extract("path", r"~(-?\d+)(\.gz)?\z", 1)
        .cast("bigint")
        .alias("upload_id")
    )
    with passing_folder(spark, "drop-off") as staging_dir:
        write_files(files, staging_dir)
        staged = read_dropped_files(spark, staging_dir)
        decoded = save(
            staged.select(upload_id, "lines", "problem"), f"{work_dir}/decoded"
        )

    corrupt = decoded.filter(F.col("problem").isNotNull())
    missing_content = uploads.filter(
        content.isNull() & ~F.col("file_name").rlike(r"\A[_.]")
    )
    unreadable = corrupt.select("upload_id", F.col("problem").alias("reason")).union(
        missing_content.select("upload_id", F.lit("content is missing"))
    )
    save(unreadable, f"{work_dir}/quarantine")
    return decoded.select("upload_id", F.explode("lines").alias("line"))


def run_read_log_folder(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read the lines of all uploaded log files, compressed or not."""
    uploads = read_table(spark, data_dir, "log_uploads")
    return read_log_folder(uploads, work_dir or create_scratch_folder(spark, "uploads"))


def _relative_path() -> Column:
    """Build a sanitised, unique path that preserves any hidden-file prefix and `.gz` extension."""
    name = F.col("file_name")
    upload_id = F.col("upload_id")
    safe_name = F.left(F.regexp_replace(name, r"[^\w.]", "-"), F.lit(100))
    suffix = F.when(name.endswith(".gz"), ".gz").otherwise("")
    folder_index = F.pmod(F.xxhash64(upload_id), F.lit(N_DROP_FOLDERS))
    return F.format_string("%02d/%s~%d%s", folder_index, safe_name, upload_id, suffix)
