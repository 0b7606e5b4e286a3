"""A catalog of the log folder's files, maintained by upserting change notices."""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.sources.folders import create_scratch_folder
from loglathe.sources.stores import KeyedTable
from loglathe.sources.tables import SCHEMAS, read_table

N_BATCHES = 3


class FileCatalog:
    """Stores the highest-revision notice for each file, regardless of arrival order.

    Removal notices are kept as tombstones, so a stale notice cannot restore a deleted file.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, SCHEMAS["file_notices"], ["file_id"])

    def apply(self, notices: DataFrame) -> None:
        """Apply inserts, updates and deletes atomically. Replaying notices is idempotent."""
        latest = notices.groupBy("file_id").agg(
            F.max_by(F.struct("*"), "revision").alias("notice")
        )
        existing = self._table.read().select(
            "file_id", F.col("revision").alias("known_revision")
        )
        is_newer = F.col("known_revision").isNull() | (
            F.col("revision") > F.col("known_revision")
        )
        joined = latest.join(existing, "file_id", "left").select(
            "notice.*", "known_revision"
        )
        self._table.apply(len(self._table.applied), joined.filter(is_newer))

    def files(self) -> DataFrame:
        """Return the current files, excluding tombstones."""
        return self._table.read().filter(F.col("file_state") != "removed")


def run_file_catalog_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert all notices in batches covering equal time ranges, and return the current files."""
    notices = read_table(spark, data_dir, "file_notices")
    catalog = FileCatalog(spark, work_dir or create_scratch_folder(spark, "catalog"))
    noticed_at = F.col("noticed_at")
    min_ts, max_ts = notices.agg(F.min(noticed_at), F.max(noticed_at)).first()
    if min_ts:
        boundaries = [
            min_ts + (max_ts - min_ts) * i / N_BATCHES for i in range(N_BATCHES + 1)
        ]
        for start, end in pairwise(boundaries):
            catalog.apply(
                notices.filter(
                    noticed_at.between(
                        _timestamp_literal(start), _timestamp_literal(end)
                    )
                )
            )
    return catalog.files()


def _timestamp_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
