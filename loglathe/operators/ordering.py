"""Sorting, row numbering and top-k selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglathe.sources.folders import get_shared_folder

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def sort_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Order by the keys, ascending. Levels sort alphabetically, not by severity."""
    return df.orderBy(*keys)


def rank_by_count(counts: DataFrame) -> DataFrame:
    """Order buckets by `n`, descending, breaking ties by `bucket`. No rows are dropped."""
    return counts.orderBy(F.desc("n"), "bucket")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with their 1-based rank as `place`.

    Spark applies the limit in every task before the shuffle, so a hot group stays small.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def top_distinct_per_group(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str | Column], k: int
) -> DataFrame:
    """Apply `top_per_group` to the distinct rows. Only duplicates may tie on `order_cols`.

    A row in the overall top `k` is also in the top `k` of its own partition, so only those
    candidates are shuffled for deduplication, instead of the whole input.
    """
    partition_window = Window.partitionBy("_task", *keys).orderBy(*order_cols)
    candidates = (
        df.withColumn("_task", F.spark_partition_id())
        .withColumn("_rank", F.dense_rank().over(partition_window))
        .filter(F.col("_rank") <= k)
        .drop("_task", "_rank")
    )
    return top_per_group(candidates.distinct(), keys, order_cols, k)


def sort_and_checkpoint(df: DataFrame, *order_cols: str) -> DataFrame:
    """Range-partition, sort and checkpoint, so that downstream reads see the same partitions.

    Rows with equal `order_cols` fall in the same partition, where they are deduplicated.
    """
    get_shared_folder(df.sparkSession)
    sorted_df = (
        df.repartitionByRange(*order_cols)
        .dropDuplicates(order_cols)
        .sortWithinPartitions(*order_cols)
    )
    return sorted_df.withColumn("_id", F.monotonically_increasing_id()).checkpoint()


def with_output_folder(sorted_df: DataFrame) -> DataFrame:
    """Add `shelf`, one folder name per 10,000 partitions, to the result of `sort_and_checkpoint`.

    Spark pads file numbers to five digits, and only equal-length numbers sort correctly as text.
    """
    folder_name = F.format_string(
        "%06d", F.expr(f"shiftright(_id, {_ROW_BITS}) div 10000")
    )
    return sorted_df.withColumn("shelf", folder_name).sortWithinPartitions(
        "shelf", "_id"
    )


def with_global_row_number(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Number the result of `sort_and_checkpoint` consecutively from 1, without shuffling its rows.

    Each partition is offset by the number of rows before it, from a table with one row per partition.
    """
    partitioned = sorted_df.withColumn("_range", F.shiftright("_id", _ROW_BITS))
    partition_sizes = partitioned.groupBy("_range").agg(F.count("*").alias("_size"))
    rows_before = F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")
    offsets = partition_sizes.select("_range", rows_before.alias("_offset"))
    row_number = F.col("_offset") + F.col("_id").bitwiseAND(2**_ROW_BITS - 1) + 1
    numbered = partitioned.join(F.broadcast(offsets), "_range").withColumn(
        output_col, row_number
    )
    return numbered.drop("_id", "_range", "_offset")
