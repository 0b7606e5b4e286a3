"""Request latency, call trees and failure attribution, derived from begin and end lines.

If a request has several begin or end lines, the first by timestamp, file and line number is
used. Taking that minimum also makes the results insensitive to duplicate deliveries.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.operators.columns import with_column_evaluated_once
from loglathe.operators.deliveries import LINE_KEY
from loglathe.operators.entries import strict_entries
from loglathe.operators.graphs import find_roots, pagerank
from loglathe.operators.joins import attach, salted_join
from loglathe.operators.quantiles import build_coarse_histogram, compute_exact_quantiles
from loglathe.sources.folders import materialize
from loglathe.sources.tables import read_log_lines

# Matches the start of a request line's message. All fields after the id are optional.
REQUEST_LINE_REGEX = r"\A(?:begin req=\w++(?: parent=\w++(?: route=\S++)?)?|end req=\w++(?: status=\d++)?)"
NO_PARENT = "none"


def parse_request_events(lines: DataFrame) -> DataFrame:
    """Parse request begin and end entries, adding `is_begin, request_id, parent, route, status`.

    Fields missing from the line are null.
    """
    entries = strict_entries(lines.filter(F.col("line").contains(" req=")))
    tokens = F.split(F.regexp_extract("message", REQUEST_LINE_REGEX, 0), " ")
    is_begin = F.get("_words", 0) == "begin"

    def extract_field(position: int, name: str) -> Column:
        return F.substr(F.get("_words", position), F.lit(len(f"{name}=") + 1))

    fields = {
        "is_begin": is_begin,
        "request_id": extract_field(1, "req"),
        "parent": F.when(is_begin, extract_field(2, "parent")),
        "route": extract_field(3, "route"),
        "status": F.when(~is_begin, extract_field(2, "status")),
    }
    events = with_column_evaluated_once(entries, "_words", tokens).filter(
        F.size("_words") > 1
    )
    return events.withColumns(fields).drop("_words")


def request_latency(lines: DataFrame) -> DataFrame:
    """Return `service, route, n, n_unfinished, n_failed, p50_ms, p99_ms` with exact quantiles.

    A request is finished if its end event, in any file, is not earlier than its begin event, and
    has failed if that end event has a 5xx status.
    """
    event_pairs = (
        parse_request_events(lines)
        .groupBy("request_id")
        .agg(
            _first_event(F.col("route").isNotNull(), "service", "route").alias("begin"),
            _first_event(
                F.col("status").isNotNull(), _is_failure().alias("failed")
            ).alias("end"),
        )
        .filter(F.col("begin").isNotNull())
    )
    elapsed_ms = F.col("end.ts_ms") - F.col("begin.ts_ms")
    latency = F.when(elapsed_ms >= 0, elapsed_ms).alias("latency")
    requests = materialize(
        event_pairs.select("begin.*", latency, "end.failed"), "requests"
    )

    keys = ["service", "route"]
    is_finished = F.col("latency").isNotNull()
    count_conditions = {
        "n_unfinished": ~is_finished,
        "n_failed": is_finished & F.col("failed"),
    }
    histogram = build_coarse_histogram(requests, keys, "latency", count_conditions)
    totals = histogram.groupBy(keys).agg(
        *(F.sum(name).alias(name) for name in ("n", *count_conditions))
    )
    quantiles = compute_exact_quantiles(
        requests, histogram, keys, "latency", {"p50_ms": 50, "p99_ms": 99}
    )
    return attach(totals, quantiles, keys)


def request_call_trees(lines: DataFrame) -> DataFrame:
    """Return `request_id, root_id, depth, tree_size, orphaned` for every request.

    A request whose parent is unknown is the root of an `orphaned` tree. Requests in a cycle and
    their descendants have no root, so every column except `request_id` is null.
    """
    parent = F.col("parent")
    begin_events = parse_request_events(lines).filter(parent.isNotNull())
    first_begin_events = begin_events.groupBy(F.col("request_id").alias("node")).agg(
        _first_event(F.col("is_begin"), parent)["parent"].alias("parent")
    )
    requests = materialize(first_begin_events, "calls")

    parents = requests.filter(F.col("node") != NO_PARENT).select(
        F.col("node").alias("parent"), F.lit(True).alias("known")
    )
    parent_links = materialize(salted_join(requests, parents, ["parent"]), "parents")
    forest = parent_links.select("node", F.when(F.col("known"), parent).alias("parent"))
    rooted_nodes = materialize(find_roots(forest), "rooted")
    roots = parent_links.filter(F.col("known").isNull()).select(
        F.col("node").alias("root"), (parent != NO_PARENT).alias("orphaned")
    )
    trees = (
        rooted_nodes.groupBy("root")
        .agg(F.count("*").alias("tree_size"))
        .join(roots, "root")
    )
    return requests.join(
        salted_join(rooted_nodes, trees, ["root"]), "node", "left"
    ).select(
        F.col("node").alias("request_id"),
        F.col("root").alias("root_id"),
        "depth",
        "tree_size",
        "orphaned",
    )


def get_request_timings(lines: DataFrame) -> DataFrame:
    """Return `request_id, parent, service, start_ms, end_ms`. An end before the start is null."""
    first_events = (
        parse_request_events(lines)
        .groupBy("request_id")
        .agg(
            _first_event(F.col("parent").isNotNull(), "parent", "service").alias(
                "begin"
            ),
            F.min(F.when(F.col("status").isNotNull(), F.col("ts_ms"))).alias("end_ms"),
        )
    )
    start_ms = F.col("begin.ts_ms")
    end_ms = F.when(F.col("end_ms") >= start_ms, F.col("end_ms")).alias("end_ms")
    return first_events.filter(F.col("begin").isNotNull()).select(
        "request_id",
        "begin.parent",
        "begin.service",
        start_ms.alias("start_ms"),
        end_ms,
    )


def get_request_outcomes(lines: DataFrame) -> DataFrame:
    """Return `request_id, parent, service, host, failed`. Any 5xx end event marks a failure."""
    events = parse_request_events(lines).filter(
        F.col("parent").isNotNull() | _is_failure()
    )
    outcomes = events.groupBy("request_id").agg(
        _first_event(F.col("parent").isNotNull(), "parent", "service", "host").alias(
            "begin"
        ),
        (F.count_if(_is_failure()) > 0).alias("failed"),
    )
    started_requests = outcomes.filter(F.col("begin").isNotNull())
    return started_requests.select(
        "request_id", "begin.parent", "begin.service", "begin.host", "failed"
    )


def failure_origins(lines: DataFrame) -> DataFrame:
    """Count each service's failures by origin, returning `service, n_failed, n_own, n_inherited`.

    A failure is inherited if one of the request's direct child requests also failed. A request
    that is its own parent does not inherit from itself, but in a longer cycle of failed requests
    each inherits from the next.
    """
    failed_requests = materialize(
        get_request_outcomes(lines).filter("failed"), "failures"
    )
    parents_with_failed_child = failed_requests.filter(
        ~F.col("parent").isin(NO_PARENT, F.col("request_id"))
    ).select(F.col("parent").alias("request_id"), F.lit(True).alias("inherited"))
    return (
        failed_requests.join(parents_with_failed_child.distinct(), "request_id", "left")
        .groupBy("service")
        .agg(
            F.count("*").alias("n_failed"),
            F.count_if(F.col("inherited").isNull()).alias("n_own"),
            F.count("inherited").alias("n_inherited"),
        )
    )


def failed_calls(lines: DataFrame) -> DataFrame:
    """Count failed requests between different hosts as `source, target, weight` edges."""
    requests = materialize(
        get_request_outcomes(lines).filter(F.col("host").isNotNull()), "requests"
    )
    callers = requests.select(
        F.col("request_id").alias("parent"), F.col("host").alias("source")
    )
    failure_counts = (
        requests.filter("failed")
        .groupBy("parent", F.col("host").alias("target"))
        .count()
    )
    return (
        failure_counts.join(callers, "parent")
        .filter(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.sum("count").alias("weight"))
    )


def compute_host_blame_rank(lines: DataFrame) -> DataFrame:
    """Return `host, failed_calls, score` using PageRank over failed caller-to-callee edges."""
    edges = materialize(failed_calls(lines), "failed-calls")
    inbound_failures = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("failed_calls")
    )
    host_ranks = (
        pagerank(edges)
        .join(inbound_failures, "node", "left")
        .fillna(0, ["failed_calls"])
    )
    return host_ranks.select(F.col("node").alias("host"), "failed_calls", "score")


def run_request_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report latency, failures and unfinished requests per service and route."""
    return request_latency(read_log_lines(spark, data_dir))


def run_request_call_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each request's root, depth and call tree size across hosts."""
    return request_call_trees(read_log_lines(spark, data_dir))


def run_failure_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each service's failures, split into its own and those caused by downstream calls."""
    return failure_origins(read_log_lines(spark, data_dir))


def run_host_blame_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hosts as likely root causes of failures."""
    return compute_host_blame_rank(read_log_lines(spark, data_dir))


def _is_failure() -> Column:
    return F.col("status").startswith("5")


def _first_event(condition: Column, *fields: str | Column) -> Column:
    """Return the timestamp, line key and `fields` of a group's first event matching `condition`."""
    return F.min(F.when(condition, F.struct("ts_ms", *LINE_KEY, *fields)))
