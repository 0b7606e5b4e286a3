"""Parse raw lines once into a typed, date-partitioned table for downstream analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.functions.clock import ms_to_timestamp
from loglathe.functions.grammar import is_entry, line_class
from loglathe.operators.aggregates import collect_distinct_dates
from loglathe.operators.deliveries import deduplicate_lines
from loglathe.operators.entries import strict_entries
from loglathe.sources.folders import create_scratch_folder
from loglathe.sources.parallel import write_concurrently
from loglathe.sources.stores import DatePartitionedTable
from loglathe.sources.tables import read_log_lines

ENTRY_SCHEMA = (
    "file_id bigint, line_no bigint, service string, host string, log_date date, "
    "ts timestamp_ntz, thread string, level string, logger string, message string"
)
QUARANTINE_SCHEMA = (
    "file_id bigint, line_no bigint, service string, host string, log_date date, "
    "line string, reason string"
)
_PASSTHROUGH_COLUMNS = ("service", "host", "log_date", "line")


def parse_typed_entries(lines: DataFrame, keep_rejected: bool = False) -> DataFrame:
    """Parse lines in the strict log format into the columns of `ENTRY_SCHEMA`.

    `keep_rejected` keeps all other lines too, with null in the parsed columns.
    """
    entries = strict_entries(lines, keep_rejected=keep_rejected)
    return entries.withColumn("ts", ms_to_timestamp(F.col("ts_ms")))


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return lines that are null or fail strict parsing, with their line class as the `reason`."""
    return lines.filter(~is_entry(F.col("line"))).withColumn(
        "reason", line_class(F.col("line"))
    )


def load_structured_logs(
    lines: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Write each distinct line to either the entry table or quarantine, and return the entry table.

    In both outputs, only the date partitions present in `lines` are overwritten.
    """
    spark = lines.sparkSession
    days = collect_distinct_dates(lines)
    table = DatePartitionedTable(spark, table_path, ENTRY_SCHEMA)
    quarantine = DatePartitionedTable(spark, quarantine_path, QUARANTINE_SCHEMA)
    # Rebalance so each date partition gets a few well-sized files instead of one per task.
    deduplicated = deduplicate_lines(lines, *_PASSTHROUGH_COLUMNS).hint(
        "rebalance", "log_date"
    )
    rejected = deduplicate_lines(
        get_rejected_lines(lines), *_PASSTHROUGH_COLUMNS, "reason"
    ).hint("rebalance", "log_date")
    write_concurrently(
        spark,
        lambda: table.replace_days(parse_typed_entries(deduplicated), days),
        lambda: quarantine.replace_days(rejected, days),
    )
    return table.read()


def run_structured_log_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the typed entry table and quarantine malformed lines."""
    work_dir = work_dir or create_scratch_folder(spark, "structured")
    lines = read_log_lines(spark, data_dir)
    return load_structured_logs(lines, f"{work_dir}/entries", f"{work_dir}/quarantine")
