"""A small weighted sample of lines, for manual inspection and pattern testing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.operators.deliveries import LINE_KEY, count_distinct_lines
from loglathe.operators.entries import level_entries
from loglathe.operators.joins import attach
from loglathe.operators.ordering import top_distinct_per_group
from loglathe.sources.tables import read_log_lines


def stratified_sample_by_level(
    lines: DataFrame, size: int = 100, seed: int = 0
) -> DataFrame:
    """Sample up to `size` distinct lines per service and level, each with its sampling `weight`.

    Selects the lines with the smallest hash of their line key. The sample is uniform within each
    stratum and deterministic regardless of row order or task retries.
    """
    strata = ["service", "level"]
    entries = level_entries(lines)
    columns = [*LINE_KEY, *strata, "line"]
    hashed = entries.select(*columns, F.xxhash64(F.lit(seed), *LINE_KEY).alias("lot"))
    sampled = top_distinct_per_group(hashed, strata, ["lot", *LINE_KEY], size)
    weight = (F.col("n") / F.least("n", F.lit(size))).alias("weight")
    return attach(sampled, count_distinct_lines(entries, strata), strata).select(
        *columns, weight
    )


def run_level_balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 100 lines per service and level."""
    return stratified_sample_by_level(read_log_lines(spark, data_dir))
