"""Logger diagnostics: log volume, day-over-day changes and co-occurring failures."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.functions.clock import MINUTE_MS
from loglathe.operators.aggregates import get_date_range
from loglathe.operators.columns import with_period
from loglathe.operators.deliveries import count_distinct_lines, deduplicate_lines
from loglathe.operators.entries import strict_entries
from loglathe.sources.folders import materialize
from loglathe.sources.small import create_small_df
from loglathe.sources.tables import read_log_lines


def logger_tree_counts(lines: DataFrame) -> DataFrame:
    """Roll up entry, warning, error and byte counts by each dotted logger name `prefix`."""
    entries = deduplicate_lines(
        strict_entries(lines), "logger", "level", F.octet_length("line").alias("size")
    )
    logger_counts = entries.groupBy("logger").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("level") == "WARN").alias("n_warn"),
        F.count_if(F.col("level") == "ERROR").alias("n_error"),
        F.sum("size").alias("n_bytes"),
    )
    n_parts = F.size(F.split("logger", r"\."))
    return (
        logger_counts.withColumn("depth", F.explode(F.sequence(F.lit(1), n_parts)))
        .withColumn("prefix", F.expr("substring_index(logger, '.', depth)"))
        .groupBy("prefix", "depth")
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.when(F.col("depth") == n_parts, F.col("n")).otherwise(0)).alias(
                "n_own"
            ),
            *(F.sum(name).alias(name) for name in ("n_warn", "n_error", "n_bytes")),
        )
    )


def day_over_day_change(lines: DataFrame) -> DataFrame:
    """Compare daily entry counts per service, logger and level with the previous day's.

    A logger that stops logging appears once with `n` = 0. A new logger has null `growth`.
    """
    keys = ["service", "logger", "level"]
    date_range = get_date_range(lines)
    log_date = F.col("log_date")

    def count_at_offset(days_back: int) -> Column:
        return F.sum(F.when(F.col("days_back") == days_back, F.col("n")).otherwise(0))

    return (
        count_distinct_lines(strict_entries(lines), [*keys, "log_date"])
        .withColumn("days_back", F.explode(F.lit([0, 1])))
        .withColumn("log_date", F.date_add(log_date, "days_back"))
        .filter((log_date > date_range.first_day) & (log_date <= date_range.last_day))
        .groupBy(*keys, log_date)
        .agg(count_at_offset(0).alias("n"), count_at_offset(1).alias("n_before"))
        .withColumn("growth", F.try_divide(F.col("n") - F.col("n_before"), "n_before"))
    )


def frequent_logger_sets(
    lines: DataFrame, support_denominator: int = 1000, min_baskets: int = 2
) -> DataFrame:
    """Return `loggers, set_size, n, support` for loggers whose warnings or errors co-occur.

    A basket holds the distinct loggers with a warning or error in one minute on one host. An
    itemset must appear in at least `min_baskets` baskets and have a support of at least
    1 / `support_denominator`. Itemsets are mined with parallel FP-growth, which avoids
    enumerating the subsets of each basket.
    """
    warnings_and_errors = strict_entries(
        lines.filter(F.col("host").isNotNull()), ["WARN", "ERROR"]
    )
    by_host_minute = with_period(warnings_and_errors, "minute", MINUTE_MS).groupBy(
        "host", "minute"
    )
    # Partial aggregation deduplicates before the shuffle, so log bursts do not inflate a basket.
    logger_sets = by_host_minute.agg(F.collect_set("logger").alias("items")).select(
        "items"
    )
    baskets = materialize(logger_sets, "baskets")
    has_multiple_items = F.size("items") >= 2
    n_baskets, n_multi_item = baskets.agg(
        F.count("*"), F.count_if(has_multiple_items)
    ).first()

    min_count = max(min_baskets, math.ceil(n_baskets / support_denominator))
    if n_multi_item < min_count:
        itemsets = create_small_df(
            lines.sparkSession, [], "items array<string>, freq bigint"
        )
    else:
        fp_growth = FPGrowth(
            itemsCol="items", minSupport=(min_count - 0.5) / n_multi_item
        )
        itemsets = fp_growth.fit(baskets.filter(has_multiple_items)).freqItemsets
    return itemsets.filter(has_multiple_items).select(
        F.array_join(F.sort_array("items"), " ").alias("loggers"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("n"),
        (F.col("freq") / n_baskets).alias("support"),
    )


def run_logger_tree_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report log volume and errors for every package in the logger hierarchy."""
    return logger_tree_counts(read_log_lines(spark, data_dir))


def run_day_over_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the day-over-day change in each logger's volume."""
    return day_over_day_change(read_log_lines(spark, data_dir))


def run_frequent_logger_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of loggers that often log warnings or errors on one host in the same minute."""
    return frequent_logger_sets(read_log_lines(spark, data_dir))
