"""Exact quantiles of an integer column over log lines, without sorting or collecting any group.

A coarse histogram locates the bin of each quantile, and a fine histogram of that bin then
locates the value. The size of both depends on the range of the values, not on the number of
lines. Duplicate lines are counted once.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglathe.functions.clock import floor_div, truncating_div
from loglathe.operators.deliveries import count_distinct_lines
from loglathe.operators.joins import attach
from loglathe.sources.folders import materialize

BIN_WIDTH = 512


def build_coarse_histogram(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    subsets: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Materialize the count `n` and any `subsets` counts per group and `bin`. Nulls get a null bin."""
    return materialize(
        count_distinct_lines(_with_bin(df, value_col), [*keys, "bin"], subsets),
        "histogram",
    )


def compute_exact_quantiles(
    df: DataFrame,
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute the named `percentiles` of `value_col` per group, using the nearest-rank method."""
    target_ranks = (
        histogram.filter(F.col("bin").isNotNull())
        .withColumn("total", F.sum("n").over(Window.partitionBy(*keys)))
        .withColumn("percent", F.explode(F.lit(sorted(set(percentiles.values())))))
        .withColumn("rank", truncating_div(F.col("total") * F.col("percent") + 99, 100))
    )
    target_bins = _find_bin_at_rank(target_ranks, keys, "bin").select(
        *keys, "bin", "percent", "rank"
    )
    candidates = attach(
        _with_bin(df, value_col),
        materialize(target_bins, "bins"),
        [*keys, "bin"],
        "inner",
    )
    fine_histogram = count_distinct_lines(
        candidates, [*keys, "percent", "rank", value_col]
    )
    quantile_cols = (
        F.min(F.when(F.col("percent") == percentile, F.col(value_col))).alias(name)
        for name, percentile in percentiles.items()
    )
    return (
        _find_bin_at_rank(fine_histogram, keys, value_col)
        .groupBy(*keys)
        .agg(*quantile_cols)
    )


def _with_bin(df: DataFrame, value_col: str) -> DataFrame:
    return df.withColumn("bin", floor_div(F.col(value_col), BIN_WIDTH))


def _find_bin_at_rank(
    histogram: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Return the bin of each histogram that contains `rank`, with `rank` relative to that bin."""
    cumulative_count = F.sum("n").over(
        Window.partitionBy(*keys, "percent").orderBy(order_col)
    )
    relative_ranks = histogram.withColumn(
        "rank", F.col("rank") - cumulative_count + F.col("n")
    )
    return relative_ranks.filter(F.col("rank").between(1, F.col("n")))
