"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import functions as F

from loglathe.cli import discover_jobs
from loglathe.operators.deliveries import deduplicate_lines
from loglathe.operators.sequences import forward_fill
from loglathe.plans.search import hits
from loglathe.plans.storage import incremental
from loglathe.session import ROWS_PER_TASK, small_tasks, temporary_settings
from loglathe.sources import folders
from loglathe.sources.folders import materialize
from loglathe.sources.tables import read_log_lines
from tests.support import (
    assert_same_rows,
    entry,
    get_executed_plan,
    make_numbered_lines,
    collect_rows,
    write_test_tables,
)

JOBS = discover_jobs()
REPORTS = [
    "level_distribution",
    "error_intervals",
    "level_counts",
    "longest_matching_message",
]


@pytest.mark.parametrize("job", REPORTS)
def test_report_reads_one_column_and_shuffles_only_partial_aggregates(
    spark, small_dir, job
):
    plan = get_executed_plan(JOBS[job](spark, small_dir))
    assert re.findall(r"ReadSchema: (\S+)", plan) == ["struct<line:string>"]
    assert (
        len(re.findall(r"Exchange hashpartitioning.*\n.*HashAggregate.*partial_", plan))
        == 1
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("regexp_extract(line#") == 1
    assert "Python" not in plan


@pytest.mark.parametrize("job", ["dense_level_timeline", "outlier_hosts"])
def test_plan_branches_share_one_scan(spark, small_dir, job):
    plan = get_executed_plan(JOBS[job](spark, small_dir))
    assert plan.count("FileScan") == 1
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_forward_fill_over_deduplicated_lines_scans_once(spark, small_dir):
    lines = deduplicate_lines(read_log_lines(spark, small_dir), "host")
    filled_df = forward_fill(
        lines, ["file_id"], "line_no", {"earlier_host": F.col("host")}
    )
    assert get_executed_plan(filled_df).count("FileScan") == 1


def test_stack_traces_are_assembled_from_a_fraction_of_lines(spark, fleet_dir):
    intermediate_df = spark.read.parquet(
        *JOBS["exception_signatures"](spark, fleet_dir).inputFiles()
    )
    assert intermediate_df.count() < read_log_lines(spark, fleet_dir).count() / 5


def capture_write_plans(module, monkeypatch):
    """Patch the module's `materialize` and return a list that collects each call's executed plan."""
    plans = []

    def materialize_spy(df, label):
        plans.append(get_executed_plan(df))
        return materialize(df, label)

    monkeypatch.setattr(module, "materialize", materialize_spy)
    return plans


def test_context_search_drops_most_lines_before_any_shuffle(
    spark, fleet_dir, monkeypatch
):
    plans = capture_write_plans(hits, monkeypatch)
    shuffle_input_df = spark.read.parquet(
        *JOBS["error_context_lines"](spark, fleet_dir).inputFiles()
    )
    assert len(plans) == plans[0].count("FileScan") == 1 and "Exchange" not in plans[0]
    assert shuffle_input_df.count() < read_log_lines(spark, fleet_dir).count() / 2


def test_merged_timeline_shuffles_text_once(spark, small_dir, monkeypatch):
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: plans.append(get_executed_plan(df)) or original_checkpoint(df),
    )
    JOBS["merged_timeline"](spark, small_dir)
    assert [re.findall(r"Exchange (\w+)", plan) for plan in plans] == [
        ["rangepartitioning"]
    ]


def test_template_learning_materializes_one_row_per_distinct_message(
    spark, tmp_path, monkeypatch
):
    row_counts, original_save = [], folders.save

    def save_spy(df, path):
        saved_df = original_save(df, path)
        row_counts.append(saved_df.count())
        return saved_df

    monkeypatch.setattr(folders, "save", save_spy)
    messages = [
        f"sent part {n % 7} of {n % 11} to {n % 13} as {n}" for n in range(5_000)
    ]
    data_dir = write_test_tables(
        tmp_path, log_lines=make_numbered_lines(map(entry, messages * 2))
    )
    assert JOBS["learned_message_templates"](spark, data_dir).count() == 2 * len(
        messages
    )
    assert max(row_counts) == len(messages)
    assert sum(row_counts) < 4 * len(messages)


@pytest.mark.parametrize("n_rows, n_partitions", [(0, "8"), (90 * ROWS_PER_TASK, "90")])
def test_small_tasks_scales_shuffle_partitions_and_restores_config(
    spark, n_rows, n_partitions
):
    original_conf = spark.conf.getAll
    with small_tasks(spark, n_rows):
        assert spark.conf.get("spark.sql.shuffle.partitions") == n_partitions
    assert spark.conf.getAll == original_conf


def test_incremental_merge_skips_applied_loads_via_predicate_pushdown(
    spark, small_dir, tmp_path, monkeypatch
):
    JOBS["incremental_count_merge"](spark, small_dir, str(tmp_path))
    plans = capture_write_plans(incremental, monkeypatch)
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        JOBS["incremental_count_merge"](spark, small_dir, str(tmp_path))
    assert re.search(r"PushedFilters: \[[^]]*LessThan\(shipped_at", plans[0])


@pytest.mark.parametrize(
    "job", ["merged_timeline", "request_call_trees", "frequent_logger_sets"]
)
def test_result_survives_loss_of_shuffle_output_and_cached_blocks(
    spark, small_dir, job
):
    result = JOBS[job](spark, small_dir)
    before = collect_rows(result)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert before
    assert_same_rows(collect_rows(result), before)
