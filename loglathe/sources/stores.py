"""Parquet tables with idempotent incremental writes that are safe to retry after a failure.

Each table assumes a single writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglathe.sources.folders import (
    OwnedFolders,
    exists,
    make_folder,
    list_folder,
    read_text_file,
    rename,
    save,
    set_marker,
    write_text_file,
)
from loglathe.sources.small import create_small_df

_DEFAULT_PARTITION = "all"


class DatePartitionedTable:
    """A table partitioned by `log_date` and loaded by overwriting whole partitions."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def days(self) -> list[str]:
        """Return the partition values as ISO dates in ascending order."""
        return _list_partition_values(self.spark, self.path, "log_date")

    def day_folder(self, day: str) -> str:
        """Return the partition path for a day."""
        return f"{self.path}/log_date={day}"

    def read(self) -> DataFrame:
        """Read all partitions."""
        if not exists(self.spark, self.path):
            return create_small_df(self.spark, [], self.schema)
        df = self.spark.read.schema(self.schema).parquet(self.path)
        return df.select(_column_names(self.schema))

    def replace_days(self, rows: DataFrame, days: Iterable[str]) -> None:
        """Overwrite the partitions for `days` with `rows`, leaving other partitions unchanged."""
        rows = rows.select(_column_names(self.schema))
        folders = [self.day_folder(day) for day in sorted(set(days) & set(self.days()))]
        files_before = {folder: list_folder(self.spark, folder) for folder in folders}
        _overwrite_partitions(rows, self.path, "log_date")
        for folder, files in files_before.items():
            # Dynamic overwrite skips partitions with no new rows, so clear them explicitly.
            if list_folder(self.spark, folder) == files:
                save(rows.drop("log_date").limit(0), folder)


class AppendTable:
    """A partitioned table with idempotent appends, keyed by batch number."""

    def __init__(self, spark: SparkSession, path: str, schema: str, partition: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition = partition

    def append(self, batch_no: int, rows: DataFrame) -> None:
        """Append a batch, overwriting any partial output from an interrupted attempt."""
        batch_df = rows.select(
            *_column_names(self.schema), F.lit(batch_no).alias("batch_no")
        )
        _overwrite_partitions(batch_df, self.path, self.partition, "batch_no")

    @contextmanager
    def staging(self, batch_no: int, subfolder: str) -> Iterator[str]:
        """Yield a sibling staging folder, so one write can produce both a batch and other output.

        If the `with` block succeeds, the files in `subfolder` are moved into the table as the batch
        without being reread. They must be partitioned like the table. The folder is always deleted.
        """
        owned_folders = OwnedFolders(self.spark)
        folder = f"{self.path}-staging-{uuid.uuid4().hex}"
        make_folder(self.spark, folder)
        try:
            yield owned_folders.add(folder)
            self._move_in(batch_no, f"{folder}/{subfolder}")
        finally:
            owned_folders.remove(folder)

    def read(
        self, partitions: Iterable[str] | None = None, batches: range | None = None
    ) -> DataFrame:
        """Read the given partitions and batches (default: all). Other partitions are not listed."""
        existing = set(_list_partition_values(self.spark, self.path, self.partition))
        selected = existing if partitions is None else existing.intersection(partitions)
        if not selected or batches == range(0):
            return create_small_df(self.spark, [], self.schema)
        rows = (
            self.spark.read.schema(f"{self.schema}, batch_no bigint")
            .option("basePath", self.path)
            .parquet(
                *(f"{self.path}/{self.partition}={value}" for value in sorted(selected))
            )
        )
        if batches:
            rows = rows.filter(F.col("batch_no").between(batches[0], batches[-1]))
        return rows.select(_column_names(self.schema))

    def _move_in(self, batch_no: int, folder: str) -> None:
        values = _list_partition_values(self.spark, folder, self.partition)
        partition_names = [f"{self.partition}={value}" for value in values]
        targets = {
            name: f"{self.path}/{name}/batch_no={batch_no}" for name in partition_names
        }
        if any(exists(self.spark, target) for target in targets.values()):
            # Fall back to Spark's writer to overwrite output from an interrupted attempt.
            self.append(batch_no, self.spark.read.schema(self.schema).parquet(folder))
            return
        for name, target in targets.items():
            make_folder(self.spark, f"{self.path}/{name}")
            rename(self.spark, f"{folder}/{name}", target)


class KeyedTable:
    """A merge-on-read table with a unique key, updated by atomic, idempotent named batches.

    A batch writes only its changed rows and is committed once its marker file exists. Reads
    return the latest version of each key. If `log_date` is a key column, the table is partitioned
    by day and a batch affects only the days it specifies. Each partition is compacted after
    `compact_every` batches have updated it. Two generations alternate over a fixed set of slot
    folders, so storage stays bounded and writes never overwrite live data. An instance sees only
    the batches committed before it was created and those it applies itself.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 12,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.compact_every = compact_every
        self.columns = _column_names(schema)
        self.applied = [
            name.split("_", 1)[1] for name in list_folder(spark, f"{path}/_applied")
        ]
        # Maps each day to (number of batches applied to it, slots holding its live rows).
        self._layout: dict[str, tuple[int, list[int]]] = {}
        if self.applied:
            self._layout = json.loads(
                read_text_file(spark, self._layout_file(len(self.applied) - 1))
            )

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """Read current rows for the given ISO dates (default: all). Key filters are pushed down."""
        read_all = days is None or "log_date" not in self.keys
        days = [
            day for day in (self._layout if read_all else days) if day in self._layout
        ]
        changes_df = self._changes(days)
        needs_dedup = any(len(self._layout[day][1]) > 1 for day in days)
        rows = self._latest(changes_df) if needs_dedup else changes_df
        return rows.filter(~F.col("deleted")).select(self.columns)

    def has_applied(self, batch_id: str | int) -> bool:
        """Return whether the batch has been committed."""
        return str(batch_id) in self.applied

    def apply(
        self, batch_id: str | int, changes_df: DataFrame, days: Iterable[str] = ()
    ) -> None:
        """Upsert rows, and delete those whose optional `deleted` column is true.

        Keys in `changes_df` must be unique and, if the table is partitioned by day, fall within
        `days`. Batches that are already committed are skipped.
        """
        if self.has_applied(batch_id):
            return
        step = len(self.applied)
        is_partitioned = "log_date" in self.keys
        days = days if is_partitioned else [_DEFAULT_PARTITION]
        affected_layout = {day: self._layout.get(day, (0, [])) for day in days}
        slots = {
            day: n % (2 * self.compact_every) for day, (n, _) in affected_layout.items()
        }
        days_to_compact = [
            day
            for day, (n, _) in affected_layout.items()
            if n and n % self.compact_every == 0
        ]

        deleted = F.col("deleted") if "deleted" in changes_df.columns else F.lit(False)
        rows = changes_df.select(
            *self.columns, deleted.alias("deleted"), F.lit(step).alias("step")
        )
        day_col = (
            F.col("log_date").cast("string")
            if is_partitioned
            else F.lit(_DEFAULT_PARTITION)
        )
        if days_to_compact:
            rows = self._latest(rows.union(self._changes(days_to_compact)))
            rows = rows.filter(~(F.col("deleted") & day_col.isin(days_to_compact)))
        written_days = self._write(rows.withColumn("day", day_col), slots)

        layout = dict(self._layout)
        for day, (n, live_slots) in affected_layout.items():
            layout[day] = (
                n + 1,
                ([] if day in days_to_compact else live_slots)
                + [slots[day]] * (day in written_days),
            )
        write_text_file(self.spark, self._layout_file(step), json.dumps(layout))
        set_marker(self.spark, f"{self.path}/_applied/{step:010d}_{batch_id}")
        self._layout = layout
        self.applied.append(str(batch_id))

    def accumulate(
        self,
        batch_id: str | int,
        rows: DataFrame,
        combine: Mapping[str, Callable[[Column, Column], Column]],
        days: Sequence[str],
    ) -> None:
        """Upsert rows for `days`, using `combine` to merge old and new values of existing keys."""
        existing_df = self.read(days).select(
            *self.keys, F.struct(*combine).alias("_old")
        )
        old = F.col("_old")
        merged_cols = {
            name: F.when(old.isNull(), F.col(name)).otherwise(
                merge_fn(old[name], F.col(name))
            )
            for name, merge_fn in combine.items()
        }
        self.apply(
            batch_id,
            rows.join(existing_df, self.keys, "left").withColumns(merged_cols),
            days,
        )

    def _write(self, rows: DataFrame, slots: Mapping[str, int]) -> list[str]:
        """Write each day's rows to its assigned slot and return the days that received rows."""
        slot_col = F.raise_error(
            F.concat(F.lit("a batch changes the unnamed day "), "day")
        )
        slot_col = F.coalesce(
            *(F.when(F.col("day") == day, slot) for day, slot in slots.items()),
            slot_col,
        )
        folders = {day: self._folder(day, slot) for day, slot in slots.items()}
        files_before = {
            day: list_folder(self.spark, folder) for day, folder in folders.items()
        }
        _overwrite_partitions(
            rows.withColumn("slot", slot_col.cast("int")), self.path, "day", "slot"
        )
        return [
            day
            for day in slots
            if list_folder(self.spark, folders[day]) != files_before[day]
        ]

    def _folder(self, day: str, slot: int) -> str:
        return f"{self.path}/day={day}/slot={slot}"

    def _layout_file(self, step: int) -> str:
        return f"{self.path}/_layout/{step % 2}"

    def _changes(self, days: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, deleted boolean, step int"
        folders = [
            self._folder(day, slot) for day in days for slot in self._layout[day][1]
        ]
        if not folders:
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        value_cols = [name for name in changes_df.columns if name not in self.keys]
        return changes_df.groupBy(self.keys).agg(
            *(F.max_by(c, "step").alias(c) for c in value_cols)
        )


def _column_names(schema: str) -> list[str]:
    return StructType.fromDDL(schema).names


def _list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    prefix = f"{column}="
    return [
        name.removeprefix(prefix)
        for name in list_folder(spark, path)
        if name.startswith(prefix)
    ]


def _overwrite_partitions(rows: DataFrame, path: str, *columns: str) -> None:
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*columns).parquet(path)
