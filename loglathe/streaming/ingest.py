"""Streaming ingestion of log lines into a typed, deduplicated table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglathe.plans.storage.structured import (
    ENTRY_SCHEMA,
    QUARANTINE_SCHEMA,
    get_rejected_lines,
    parse_typed_entries,
)
from loglathe.sources.folders import create_scratch_folder
from loglathe.sources.parallel import write_concurrently
from loglathe.sources.stores import AppendTable
from loglathe.streaming.jobs import DeduplicatingStreamJob


class EntryIngest(DeduplicatingStreamJob):
    """Appends entries to a table partitioned by `log_date` and quarantines all other lines."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.entries = AppendTable(spark, f"{folder}/entries", ENTRY_SCHEMA, "log_date")
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", QUARANTINE_SCHEMA, "log_date"
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        return lines.drop("shipped_at")

    def store_new(self, lines: DataFrame, batch_id: int, days: list[str]) -> None:
        """Parse the lines in a single pass, writing most entries directly in their final form.

        Only rejected lines and those duplicated within the batch are shuffled for deduplication.
        """
        classified = _classify_lines(lines)
        with self.entries.staging(batch_id, "kind=plain") as staging_dir:
            classified.write.parquet(staging_dir, "append", ["kind", "log_date"])
            staged = self.spark.read.schema(classified.schema).parquet(staging_dir)
            deduplicated = parse_typed_entries(
                _extract_distinct_lines(staged, "repeated")
            ).select(_entry_columns())
            rejected = get_rejected_lines(_extract_distinct_lines(staged, "rejected"))
            write_concurrently(
                self.spark,
                lambda: deduplicated.write.parquet(
                    f"{staging_dir}/kind=plain", "append", "log_date"
                ),
                lambda: self.quarantine.append(batch_id, rejected),
            )

    def result(self) -> DataFrame:
        return self.entries.read().drop("log_date")


def run_stream_entry_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay all log lines and return the typed entries table."""
    return EntryIngest(
        spark, work_dir or create_scratch_folder(spark, "stream")
    ).replay(data_dir)


def _entry_columns() -> list[str]:
    return StructType.fromDDL(ENTRY_SCHEMA).names


def _classify_lines(lines: DataFrame) -> DataFrame:
    """Map every line to the entry schema and add its `kind`: plain, repeated or rejected.

    Repeated and rejected rows keep the raw line in `message`. Their date is stored in `ts` instead
    of `log_date`, so that these few rows do not produce a small file per date partition.
    """
    kind = F.when(F.col("level").isNull(), "rejected").when(
        F.col("may_repeat"), "repeated"
    )
    parsed = parse_typed_entries(lines, keep_rejected=True).withColumn(
        "kind", kind.otherwise("plain")
    )
    is_plain = F.col("kind") == "plain"
    raw_fields = {
        "message": F.col("line"),
        "ts": F.col("log_date").cast("timestamp_ntz"),
    }
    fields = {
        name: F.when(is_plain, F.col(name)).otherwise(raw_fields.get(name))
        for name in ("log_date", "ts", "thread", "level", "logger", "message")
    }
    return parsed.withColumns(fields).select(*_entry_columns(), "kind")


def _extract_distinct_lines(staged: DataFrame, kind: str) -> DataFrame:
    """Convert the repeated or rejected rows of `_classify_lines` back to distinct raw lines."""
    log_date = F.col("ts").cast("date").alias("log_date")
    line = F.col("message").alias("line")
    rows = staged.filter(F.col("kind") == kind)
    return rows.select(
        "file_id", "line_no", "service", "host", log_date, line
    ).distinct()
