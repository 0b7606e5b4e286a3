"""Base classes for streaming jobs: output folder, checkpointing and line deduplication."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglathe.operators.aggregates import collect_distinct_dates
from loglathe.operators.deliveries import (
    line_bit_mask,
    line_word_index,
    duplicate_candidate_bitmap,
)
from loglathe.operators.joins import attach, broadcast_if_small
from loglathe.sources.folders import passing_table
from loglathe.sources.stores import KeyedTable
from loglathe.streaming.arrivals import replay_line_stream

_BITMAP_WORD_KEYS = ["log_date", "file_id", "word"]


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and results in one folder.

    On restart, Spark replays the interrupted batch with the same batch ID, so `store` must be
    idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def transform(self, lines: DataFrame) -> DataFrame:
        """Apply the streaming transformations whose output is passed to `store`."""
        return lines

    @abstractmethod
    def store(self, rows: DataFrame, batch_id: int) -> None:
        """Update the stored results with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    def start(
        self, lines: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as "1 minute", or else `availableNow`."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.transform(lines)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.store)
            .trigger(**trigger)
            .start()
        )

    def replay(self, data_dir: str) -> DataFrame:
        """Replay the log lines in `data_dir` through the job and return the result."""
        lines = replay_line_stream(self.spark, data_dir, f"{self.folder}/arrivals")
        self.start(lines).awaitTermination()
        return self.result()


class DeduplicatingStreamJob(StreamJob):
    """A job that must process every line exactly once, however late a duplicate arrives.

    `dropDuplicates` would keep a key per line in executor state indefinitely, and a watermark would
    drop late lines. Instead, a persisted bitmap (`ledger`) holds one bit per line, 64 lines per
    row. It is partitioned by date and compacted as it grows, so a batch reads a bounded number of
    files from only the partitions it touches. `transform` may drop unneeded lines and columns.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "log_date date, file_id bigint, word bigint, seen bigint"
        self.ledger = KeyedTable(spark, f"{folder}/seen", schema, _BITMAP_WORD_KEYS)

    @abstractmethod
    def store_new(self, lines: DataFrame, batch_id: int, days: list[str]) -> None:
        """Like `store`, for lines not seen in earlier batches. `days` are their sorted ISO dates.

        A line may still be duplicated within the batch, but only if its `may_repeat` is true.
        """

    def store(self, rows: DataFrame, batch_id: int) -> None:
        """Pass the batch's new lines to `store_new`, and only then record them in the ledger."""
        if self.ledger.has_applied(batch_id):
            return
        rows = rows.withColumn("word", line_word_index())
        bitmap_aggs = F.bit_or(line_bit_mask()).alias(
            "seen"
        ), duplicate_candidate_bitmap().alias("repeated")
        with passing_table(
            rows.groupBy(_BITMAP_WORD_KEYS).agg(*bitmap_aggs), "words"
        ) as bitmaps:
            if not (days := collect_distinct_dates(bitmaps)):
                return
            batch_keys = broadcast_if_small(bitmaps.select(_BITMAP_WORD_KEYS))
            stored_bitmaps = (
                self.ledger.read(days)
                .join(batch_keys, _BITMAP_WORD_KEYS, "left_semi")
                .toDF(*_BITMAP_WORD_KEYS, "earlier")
            )
            joined = bitmaps.join(stored_bitmaps, _BITMAP_WORD_KEYS, "left").fillna(
                0, ["earlier"]
            )
            with passing_table(joined, "compared") as materialized:
                self.store_new(_filter_new_lines(rows, materialized), batch_id, days)
                merged = materialized.withColumn(
                    "seen", F.col("seen").bitwiseOR(F.col("earlier"))
                )
                self.ledger.apply(batch_id, merged, days)


def _filter_new_lines(rows: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Drop lines seen in earlier batches and flag possible in-batch duplicates as `may_repeat`.

    Only bitmap words with duplicates are joined. They are few, so the lines are rarely shuffled.
    """

    def is_bit_set(bitmap_col: str) -> Column:
        return F.coalesce(
            F.col(bitmap_col).bitwiseAND(line_bit_mask()) != 0, F.lit(False)
        )

    duplicate_bitmaps = bitmaps.filter("(seen & earlier) <> 0 OR repeated <> 0").drop(
        "seen"
    )
    new_lines = attach(
        rows, broadcast_if_small(duplicate_bitmaps), _BITMAP_WORD_KEYS
    ).filter(~is_bit_set("earlier"))
    return new_lines.withColumn("may_repeat", is_bit_set("repeated")).drop(
        "word", "earlier", "repeated"
    )
