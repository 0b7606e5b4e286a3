"""Positions, spread and co-occurrence groups of pattern instances (matched substrings)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglathe.functions.clock import ms_to_timestamp
from loglathe.functions.patterns import DEFAULT_PATTERN, split_on_matches, instances
from loglathe.functions.text import utf16_length
from loglathe.operators.columns import with_column_evaluated_once
from loglathe.operators.deliveries import LINE_KEY, deduplicate_lines
from loglathe.operators.entries import (
    error_entries,
    level_entries,
    matching,
    strict_entries,
    explode_matches,
)
from loglathe.operators.graphs import find_connected_components
from loglathe.operators.joins import salted_join
from loglathe.sources.folders import materialize
from loglathe.sources.tables import read_log_lines


def pattern_instances(lines: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Return `file_id, line_no, instance_no, level, start_pos, instance` for every match.

    Positions are 1-based, in UTF-16 code units. The pattern must not match the empty string.
    """
    message = F.col("message")
    matches = matching(level_entries(lines), pattern).select(
        *LINE_KEY, "level", "message"
    )
    segments = F.arrays_zip(
        split_on_matches(message, pattern).alias("before"),
        instances(message, pattern).alias("instance"),
    )
    match_length = utf16_length(F.col("piece.instance"))
    message_window = Window.partitionBy(*LINE_KEY).orderBy("index")
    end_pos = F.sum(utf16_length(F.col("piece.before")) + match_length).over(
        message_window
    )
    return (
        matches.dropDuplicates(LINE_KEY)
        .select(*LINE_KEY, "level", F.posexplode(segments).alias("index", "piece"))
        .filter(F.col("piece.instance").isNotNull())
        .select(
            *LINE_KEY,
            (F.col("index") + 1).alias("instance_no"),
            "level",
            (end_pos - match_length + 1).cast("int").alias("start_pos"),
            "piece.instance",
        )
    )


def instance_spread(lines: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Count entries, errors, hosts and services per instance.

    Also returns the first-seen and last-seen timestamps, and the service that logged it first.
    """
    matches = explode_matches(strict_entries(lines), pattern)
    is_error = (F.col("level") == "ERROR").alias("is_error")
    occurrences = deduplicate_lines(
        matches, "instance", "service", "host", "ts_ms", is_error
    )
    per_host = occurrences.groupBy("instance", "service", "host").agg(
        F.count("*").alias("n"),
        F.count_if("is_error").alias("n_errors"),
        F.min(F.struct("ts_ms", *LINE_KEY, "service")).alias("first"),
        F.max("ts_ms").alias("last_ms"),
    )
    return per_host.groupBy("instance").agg(
        F.sum("n").alias("n"),
        F.sum("n_errors").alias("n_errors"),
        F.count_distinct("host").alias("n_hosts"),
        F.count_distinct("service").alias("n_services"),
        ms_to_timestamp(F.min("first")["ts_ms"]).alias("first_ts"),
        ms_to_timestamp(F.max("last_ms")).alias("last_ts"),
        F.min("first")["service"].alias("first_service"),
    )


def instance_link_groups(lines: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Group instances that co-occur in error messages, directly or transitively.

    Returns `instance, group_id, group_size`, where `group_id` is the group's minimum instance.
    Linking each instance to the minimum in its message gives the same connected components as
    linking all pairs.
    """
    entries = with_column_evaluated_once(
        error_entries(lines), "found", instances(F.col("message"), pattern)
    )
    with_min = entries.select("found", F.array_min("found").alias("b"))
    edges = materialize(
        with_min.select(F.explode("found").alias("a"), "b").distinct(), "shared"
    )
    components = (
        edges.select(F.col("a").alias("node"))
        .distinct()
        .join(find_connected_components(edges), "node", "left")
        .select(
            F.col("node").alias("instance"),
            F.coalesce("component", "node").alias("group_id"),
        )
    )
    members = materialize(components, "members")
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return salted_join(members, group_sizes, ["group_id"])


def run_pattern_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every pattern instance with its position in the message."""
    return pattern_instances(read_log_lines(spark, data_dir))


def run_instance_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each instance's first occurrence, frequency and spread across hosts and services."""
    return instance_spread(read_log_lines(spark, data_dir))


def run_instance_link_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the instances in error messages into connected components by co-occurrence."""
    return instance_link_groups(read_log_lines(spark, data_dir))
