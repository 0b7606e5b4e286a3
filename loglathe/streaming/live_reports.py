"""Streaming versions of the standard reports. As in the batch reports, duplicates are counted.

These are plain streaming aggregations. They need no watermark, because their state does not
grow with the input: it has a row per interval of the day, or per service, and level.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglathe.functions.clock import DEFAULT_INTERVAL_S
from loglathe.functions.patterns import DEFAULT_PATTERN
from loglathe.operators.aggregates import count_by, match_totals_by
from loglathe.operators.columns import with_interval_start
from loglathe.operators.entries import bucketed_errors, bucketed_matches, level_entries
from loglathe.operators.ordering import rank_by_count, top_per_group
from loglathe.session import temporary_settings
from loglathe.sources.folders import exists, create_scratch_folder
from loglathe.sources.small import create_small_df
from loglathe.sources.stores import KeyedTable
from loglathe.sources.text import read_report, write_report
from loglathe.streaming.jobs import StreamJob

STATE_PARTITIONS = 2


class BoundedAggregate(StreamJob):
    """An aggregation with small, bounded state. Lines are pre-aggregated before they reach it."""

    def start(
        self,
        lines: DataFrame,
        trigger_interval: str | None = None,
        state_partitions: int = STATE_PARTITIONS,
    ) -> StreamingQuery:
        """Start the query. `state_partitions` cannot change after the first start.

        Each state partition commits files in every batch.
        """
        with temporary_settings(
            self.spark, {"spark.sql.shuffle.partitions": state_partitions}
        ):
            return super().start(lines, trigger_interval)


class UpsertedAggregate(BoundedAggregate):
    """An aggregation that upserts each batch's changed rows into `table`."""

    output_mode = "update"
    table: KeyedTable

    def store(self, rows: DataFrame, batch_id: int) -> None:
        if self.table.has_applied(batch_id):
            # Spark commits the aggregation state only if the batch is computed.
            rows.write.format("noop").mode("overwrite").save()
        else:
            self.table.apply(batch_id, rows)

    def result(self) -> DataFrame:
        return self.table.read()


class LiveLevelDistribution(UpsertedAggregate):
    """Counts matching messages per interval and level."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        pattern: str = DEFAULT_PATTERN,
        interval_s: int = DEFAULT_INTERVAL_S,
    ):
        super().__init__(spark, folder)
        self.pattern = pattern
        self.interval_s = interval_s
        schema = "bucket bigint, level string, interval_start string, n bigint"
        self.table = KeyedTable(spark, f"{folder}/counts", schema, ["bucket", "level"])

    def transform(self, lines: DataFrame) -> DataFrame:
        entries = bucketed_matches(lines, self.pattern, self.interval_s)
        return with_interval_start(
            count_by(entries, "bucket", "level"), self.interval_s
        )


class LiveErrorRanking(BoundedAggregate):
    """Maintains a tab-separated ranking of the intervals with the most matching errors.

    State is kept for all intervals, so one that re-enters the ranking has its full count.
    """

    output_mode = "complete"
    SCHEMA = "place int, n bigint, bucket bigint, interval_start string"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        size: int = 20,
        pattern: str = DEFAULT_PATTERN,
        interval_s: int = DEFAULT_INTERVAL_S,
    ):
        super().__init__(spark, folder)
        self.size = size
        self.pattern = pattern
        self.interval_s = interval_s
        self.board_path = f"{folder}/board"

    def transform(self, lines: DataFrame) -> DataFrame:
        counts = count_by(
            bucketed_errors(lines, self.pattern, self.interval_s), "bucket"
        )
        return rank_by_count(counts).limit(self.size)

    def store(self, rows: DataFrame, batch_id: int) -> None:
        # Collect the few top rows first so the old report stays readable while the batch runs.
        top_intervals = create_small_df(self.spark, rows.collect(), rows.schema)
        ranked = top_per_group(top_intervals, [], [F.desc("n"), "bucket"], self.size)
        report = with_interval_start(ranked, self.interval_s)
        write_report(
            report.select("place", "n", "bucket", "interval_start"), self.board_path
        )

    def result(self) -> DataFrame:
        if not exists(self.spark, self.board_path):
            return create_small_df(self.spark, [], self.SCHEMA)
        return read_report(self.spark, self.board_path, self.SCHEMA)


class LiveLevelTotals(UpsertedAggregate):
    """Tracks the message count and maximum matching message length per service and level."""

    def __init__(
        self, spark: SparkSession, folder: str, pattern: str = DEFAULT_PATTERN
    ):
        super().__init__(spark, folder)
        self.pattern = pattern
        schema = "service string, level string, n bigint, max_length bigint"
        self.table = KeyedTable(spark, f"{folder}/totals", schema, ["service", "level"])

    def transform(self, lines: DataFrame) -> DataFrame:
        return match_totals_by(
            level_entries(lines), "service", "level", pattern=self.pattern
        )


def run_stream_level_distribution(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay all log lines and return the stored counts per interval and level."""
    folder = work_dir or create_scratch_folder(spark, "stream")
    return LiveLevelDistribution(spark, folder).replay(data_dir)


def run_stream_error_ranking(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay all log lines and return the 20 intervals with the most matching errors."""
    return LiveErrorRanking(
        spark, work_dir or create_scratch_folder(spark, "stream")
    ).replay(data_dir)


def run_stream_level_totals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay all log lines and return the stored totals per service and level."""
    return LiveLevelTotals(
        spark, work_dir or create_scratch_folder(spark, "stream")
    ).replay(data_dir)
