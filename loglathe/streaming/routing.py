"""Streaming routing of each error to every saved search pattern that it matches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.functions.grammar import may_have_level
from loglathe.operators.deliveries import deduplicate_lines
from loglathe.operators.entries import error_entries
from loglathe.operators.saved_patterns import (
    validate_patterns,
    explode_matching_patterns,
)
from loglathe.sources.folders import create_scratch_folder
from loglathe.sources.stores import AppendTable
from loglathe.sources.tables import read_table
from loglathe.streaming.jobs import DeduplicatingStreamJob


class PatternRouting(DeduplicatingStreamJob):
    """Appends matches to one partition per pattern. Invalid patterns are quarantined up front."""

    def __init__(self, spark: SparkSession, folder: str, patterns: DataFrame):
        super().__init__(spark, folder)
        self.patterns = validate_patterns(patterns, f"{folder}/quarantine")
        schema = "pattern_id bigint, file_id bigint, line_no bigint, service string, message string"
        self.hits = AppendTable(spark, f"{folder}/hits", schema, "pattern_id")

    def transform(self, lines: DataFrame) -> DataFrame:
        return lines.filter(may_have_level(F.col("line"), "ERROR")).drop(
            "host", "shipped_at"
        )

    def store_new(self, lines: DataFrame, batch_id: int, days: list[str]) -> None:
        errors = deduplicate_lines(error_entries(lines), "service", "message")
        matches = explode_matching_patterns(errors, self.patterns)
        # Rebalancing writes one file per batch for a rare pattern and still splits skewed ones.
        self.hits.append(batch_id, matches.hint("rebalance", "pattern_id"))

    def result(self) -> DataFrame:
        return self.hits.read()


def run_stream_pattern_routing(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay all log lines and return one row per error and matching saved pattern."""
    patterns = read_table(spark, data_dir, "search_patterns")
    folder = work_dir or create_scratch_folder(spark, "stream")
    return PatternRouting(spark, folder, patterns).replay(data_dir)
