"""Reconciliation of each report rerun against the previous run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.operators.joins import broadcast_or_salted_join
from loglathe.operators.sequences import pair_consecutive_rows
from loglathe.plans.reports.saved_counts import LINE_LAYOUTS, parse_valid_counts
from loglathe.sources.folders import materialize
from loglathe.sources.tables import read_table

_REPORT_KEYS = ["service", "host", "log_date", "kind", "interval_s"]


def rerun_differences(saved_counts: DataFrame) -> DataFrame:
    """Return the report keys and `save_id, previous_save_id, bucket, level, n_before, n`.

    A row is emitted for each total that differs from the previous run's. A total is null, which
    is distinct from 0, where the run has no valid line. Duplicate rows are counted once, and runs
    with no valid lines are still compared.
    """
    is_valid_run = F.col("kind").isin(*LINE_LAYOUTS) & (F.col("interval_s") > 0)
    runs = saved_counts.filter(is_valid_run).select(*_REPORT_KEYS, "save_id").distinct()
    exploded_run_id = F.explode(F.array("previous.save_id", "save_id")).alias("run")
    run_pairs = pair_consecutive_rows(runs, _REPORT_KEYS, "save_id", []).select(
        *_REPORT_KEYS,
        "save_id",
        F.col("previous.save_id").alias("previous_save_id"),
        exploded_run_id
    )
    error_counts = parse_valid_counts(saved_counts, "errors").withColumn(
        "level", F.lit("ERROR")
    )
    counts = (
        parse_valid_counts(saved_counts, "levels")
        .unionByName(error_counts)
        .withColumnRenamed("save_id", "run")
    )
    paired_counts = broadcast_or_salted_join(
        counts, materialize(run_pairs, "reruns"), [*_REPORT_KEYS, "run"], "inner"
    )
    is_current_run = F.col("run") == F.col("save_id")
    return (
        paired_counts.distinct()
        .groupBy(*_REPORT_KEYS, "save_id", "previous_save_id", "bucket", "level")
        .agg(
            F.sum(F.when(~is_current_run, F.col("n"))).alias("n_before"),
            F.sum(F.when(is_current_run, F.col("n"))).alias("n"),
        )
        .filter(~F.col("n").eqNullSafe(F.col("n_before")))
    )


def run_rerun_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find saved counts that were added, removed or changed by a report rerun."""
    return rerun_differences(read_table(spark, data_dir, "saved_counts"))
