"""Sessionize each host's errors into episodes separated by an inactivity gap."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglathe.functions.clock import DAY_MS, SECOND_MS, date_to_ms, ms_to_timestamp
from loglathe.functions.grammar import may_have_level
from loglathe.functions.patterns import DEFAULT_PATTERN, has_match
from loglathe.operators.columns import with_period
from loglathe.operators.deliveries import count_distinct_lines
from loglathe.operators.entries import strict_entries
from loglathe.sources.folders import create_scratch_folder
from loglathe.sources.stores import KeyedTable
from loglathe.streaming.jobs import DeduplicatingStreamJob


class ErrorEpisodes(DeduplicatingStreamJob):
    """Maintains a table of error episodes, including those still open.

    A session window would need a watermark and drop late entries. Here a late entry can extend
    any stored episode or merge two. Each batch is pre-aggregated to one span per host and
    gap-sized time bucket, so a burst of errors does not increase the row count.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_ms: int = 30 * SECOND_MS,
        pattern: str = DEFAULT_PATTERN,
    ):
        super().__init__(spark, folder)
        self.quiet_ms, self.pattern = gap_ms, pattern
        schema = (
            "host string, first_ms bigint, last_ms bigint, n bigint, n_matching bigint"
        )
        self.episodes = KeyedTable(
            spark, f"{folder}/episodes", schema, ["host", "first_ms"]
        )

    def transform(self, lines_df: DataFrame) -> DataFrame:
        is_candidate = F.col("host").isNotNull() & may_have_level(
            F.col("line"), "ERROR"
        )
        return lines_df.filter(is_candidate).drop("service", "shipped_at")

    def store_new(self, lines_df: DataFrame, batch_no: int, days: list[str]) -> None:
        new_spans_df = count_distinct_lines(
            with_period(strict_entries(lines_df, ["ERROR"]), "slot", self.quiet_ms),
            ["host", "slot"],
            {"n_matching": has_match(F.col("message"), self.pattern)},
            {"first_ms": (F.min, F.col("ts_ms")), "last_ms": (F.max, F.col("ts_ms"))},
        )
        first_day_ms, last_day_ms = (
            date_to_ms(F.lit(day).cast("date")) for day in (days[0], days[-1])
        )
        existing_df = self.episodes.read().filter(
            (F.col("last_ms") >= first_day_ms - self.quiet_ms)
            & (F.col("first_ms") <= last_day_ms + DAY_MS + self.quiet_ms)
        )
        spans_df = existing_df.withColumn("is_new", F.lit(False)).unionByName(
            new_spans_df.drop("slot").withColumn("is_new", F.lit(True))
        )
        self.episodes.apply(batch_no, _compute_episode_changes(spans_df, self.quiet_ms))

    def result(self) -> DataFrame:
        return self.episodes.read().select(
            "host",
            ms_to_timestamp(F.col("first_ms")).alias("first_ts"),
            ms_to_timestamp(F.col("last_ms")).alias("last_ts"),
            "n",
            "n_matching",
        )


def run_stream_error_episodes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay all log lines and return each host's error episodes, using a 30-second gap."""
    return ErrorEpisodes(
        spark, work_dir or create_scratch_folder(spark, "stream")
    ).replay(data_dir)


def _compute_episode_changes(spans_df: DataFrame, gap_ms: int) -> DataFrame:
    """Return upserts for episodes with a new span and tombstones for those merged into them."""
    first_ms = F.col("first_ms")
    episode_start_ms = F.col("opened_ms")
    host_window = Window.partitionBy("host").orderBy(first_ms)
    prev_end_ms = F.max("last_ms").over(
        host_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_episode = F.coalesce(first_ms - prev_end_ms > gap_ms, F.lit(True))
    sessionized_df = spans_df.withColumn(
        "opened_ms", F.when(starts_episode, first_ms)
    ).withColumn("opened_ms", F.max(episode_start_ms).over(host_window))
    is_merged = ~F.col("is_new") & (first_ms != episode_start_ms)
    affected_keys = F.when(is_merged, F.array(episode_start_ms, first_ms)).otherwise(
        F.array(episode_start_ms)
    )
    return (
        sessionized_df.withColumn("first_ms", F.explode(affected_keys))
        .groupBy("host", first_ms, (first_ms != episode_start_ms).alias("deleted"))
        .agg(
            F.max("last_ms").alias("last_ms"),
            F.sum("n").alias("n"),
            F.sum("n_matching").alias("n_matching"),
            F.bool_or("is_new").alias("is_new"),
        )
        .filter(F.col("is_new") | F.col("deleted"))
    )
