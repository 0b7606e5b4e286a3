"""Request time aggregated by service call path, for use in flame graphs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.operators.graphs import find_roots
from loglathe.operators.joins import salted_join
from loglathe.operators.sequences import exclusive_prefix_sum
from loglathe.plans.diagnostics.requests import NO_PARENT, get_request_timings
from loglathe.sources.folders import materialize
from loglathe.sources.tables import read_log_lines


def call_path_profile(lines: DataFrame) -> DataFrame:
    """Return `call_path, n, n_unfinished, total_ms, self_ms` for requests that resolve to a root.

    A path lists the services from the root down, joined by `;`, with consecutive duplicates
    collapsed. Self time is the part of a finished request's duration that does not overlap any
    of its finished direct child calls.
    """
    requests = materialize(
        get_request_timings(lines).withColumnRenamed("request_id", "node"), "runs"
    )
    callers = requests.filter(F.col("node") != NO_PARENT).select(
        F.col("node").alias("parent"),
        F.struct("service", "start_ms", "end_ms").alias("caller"),
    )
    calls = materialize(salted_join(requests, callers, ["parent"]), "calls")
    forest = calls.select(
        "node",
        F.when(F.col("caller").isNotNull(), F.col("parent")).alias("parent"),
        F.array_distinct(F.array_compact(F.array("caller.service", "service"))).alias(
            "path"
        ),
    )
    duration_ms = F.col("end_ms") - F.col("start_ms")
    return (
        requests.join(find_roots(forest), "node")
        .join(_compute_wait_times(calls), "node", "left")
        .groupBy(F.array_join("path", ";").alias("call_path"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(duration_ms.isNull()).alias("n_unfinished"),
            F.sum(duration_ms).alias("total_ms"),
            F.sum(duration_ms - F.coalesce("waiting_ms", F.lit(0))).alias("self_ms"),
        )
        .fillna(0, ["total_ms", "self_ms"])
    )


def run_call_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total time and self time (excluding child calls) per service call path."""
    return call_path_profile(read_log_lines(spark, data_dir))


def _compute_wait_times(calls: DataFrame) -> DataFrame:
    """Return `node, waiting_ms`: the time within a request with at least one active child call.

    This sweep line sums the times at which the active call count drops to zero and subtracts
    those at which it rises from zero. The running count is computed in time blocks, so it scales
    to any number of calls.
    """
    start = F.greatest("start_ms", "caller.start_ms")
    end = F.least("end_ms", "caller.end_ms")
    both_finished = F.col("end_ms").isNotNull() & F.col("caller.end_ms").isNotNull()
    boundary_events = (
        F.struct(
            (event_ms - F.col("caller.start_ms")).alias("at_ms"),
            F.lit(delta).alias("change"),
        )
        for event_ms, delta in ((start, 1), (end, -1))
    )
    deltas = (
        calls.filter(both_finished & (start < end))
        .select(F.col("parent").alias("node"), F.inline(F.array(*boundary_events)))
        .groupBy("node", "at_ms")
        .agg(F.sum("change").alias("change"))
    )
    active_before = F.col("running_before")
    sign = F.when(active_before + F.col("change") == 0, 1).when(active_before == 0, -1)
    active_counts = exclusive_prefix_sum(
        deltas, ["node"], "at_ms", {"running_before": F.col("change")}
    )
    return active_counts.groupBy("node").agg(
        F.sum(sign * F.col("at_ms")).alias("waiting_ms")
    )
