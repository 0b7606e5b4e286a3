"""Streaming sources for log lines: watch a folder for new files or replay a stored table."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.sources.folders import (
    list_file_metadata,
    glob_paths,
    list_folder,
    save,
    set_marker,
)
from loglathe.sources.small import create_small_df
from loglathe.sources.tables import SCHEMAS, read_log_lines, table_path

REPLAY_BATCHES = 3
MAX_FILES_PER_BATCH = 4_096


def read_line_stream(
    spark: SparkSession, folder: str, files_per_batch: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Stream `log_lines` Parquet files directly from a folder as they arrive."""
    reader = spark.readStream.schema(SCHEMAS["log_lines"])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def replay_line_stream(
    spark: SparkSession, data_dir: str, staging_dir: str
) -> DataFrame:
    """Replay the `log_lines` table in several micro-batches, regardless of its file count.

    Each call rewrites any source files not yet staged into smaller files in `staging_dir`, and
    the stream reads only from there. Raises ValueError if a source file has changed since it was
    staged, because its new rows cannot be distinguished from the old ones.
    """
    while _deliver_next_batch(spark, data_dir, staging_dir):
        pass
    n_files = len(glob_paths(spark, f"{staging_dir}/lines/*/part-*"))
    files_per_batch = min(
        max(math.ceil(n_files / REPLAY_BATCHES), 1), MAX_FILES_PER_BATCH
    )
    return read_line_stream(spark, f"{staging_dir}/lines/*", files_per_batch)


def _deliver_next_batch(spark: SparkSession, data_dir: str, staging_dir: str) -> bool:
    """Stage the next batch or retry an interrupted one. Return whether more files may remain."""
    pending_df = list_file_metadata(spark, table_path(data_dir, "log_lines"))
    completed_batches = list_folder(spark, f"{staging_dir}/complete")
    if completed_batches:
        manifest_paths = [
            f"{staging_dir}/files/{batch_id}" for batch_id in completed_batches
        ]
        staged_df = spark.read.schema(pending_df.schema).parquet(*manifest_paths)
        pending_df = pending_df.subtract(staged_df)
        if modified_file := pending_df.join(staged_df, "path", "left_semi").first():
            raise ValueError(f"{modified_file.path} has changed since it was streamed")
    files = pending_df.orderBy("modified_ms", "path").take(MAX_FILES_PER_BATCH)
    if not files:
        return False

    batch_id = f"{len(completed_batches):010d}"
    is_in_batch = F.col("_metadata.file_path").isin([file.path for file in files])
    lines_df = read_log_lines(spark, data_dir).filter(is_in_batch)
    # Write enough files for every micro-batch to use all cores.
    n_files = REPLAY_BATCHES * spark.sparkContext.defaultParallelism
    writer = lines_df.write.option(
        "maxRecordsPerFile", math.ceil(lines_df.count() / n_files)
    )
    writer.mode("overwrite").parquet(f"{staging_dir}/lines/{batch_id}")
    save(
        create_small_df(spark, files, pending_df.schema).coalesce(1),
        f"{staging_dir}/files/{batch_id}",
    )
    set_marker(spark, f"{staging_dir}/complete/{batch_id}")
    return len(files) == MAX_FILES_PER_BATCH
