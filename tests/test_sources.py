"""Test reading and writing text folders, scratch space and persistent tables."""

import gzip
import operator
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from loglathe.sources import stores
from loglathe.sources.folders import (
    OwnedFolders,
    materialize,
    passing_folder,
    require_disjoint_folders,
    get_shared_folder,
)
from loglathe.sources.small import collect_small, create_small_df
from loglathe.sources.stores import AppendTable, KeyedTable
from loglathe.sources.text import (
    read_bucket_counts,
    read_logs,
    write_logs,
    write_report,
)
from tests.support import (
    assert_same_rows,
    list_files_recursively,
    collect_rows,
    stopping_at,
    read_output_text,
)

KEY_VALUE_SCHEMA = "key string, value bigint"


def test_log_folder_is_read_line_by_line(spark, tmp_path):
    (tmp_path / "day=1").mkdir()
    (tmp_path / "a.log").write_bytes(b"one\r\ntwo\rthree\n\nlast")
    (tmp_path / "day=1" / "b.log.gz").write_bytes(gzip.compress(b"zipped\n"))
    for hidden_file in ("_SUCCESS", "_a=b.log", "_metadata", ".a.log.swp"):
        (tmp_path / hidden_file).write_text("hidden")
    logs = read_logs(spark, str(tmp_path))
    assert logs.columns == ["line"]
    assert_same_rows(
        collect_rows(logs), zip(["one", "two", "three", "", "last", "zipped"])
    )


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_logs_round_trip(spark, tmp_path, compression):
    texts = ['"quoted"\tand\\', "", "  ", "é\u2028\N{GRINNING FACE}", "twice", "twice"]
    lines = create_small_df(spark, zip([*texts, None]), "line string")
    write_logs(lines, str(tmp_path), compression=compression)
    assert_same_rows(collect_rows(read_logs(spark, str(tmp_path))), zip(texts))


def test_bucket_counts_round_trip(spark, tmp_path):
    counts = create_small_df(
        spark, [(-1, "INFO", 2**40)], "bucket bigint, level string, n bigint"
    )
    write_report(counts, str(tmp_path))
    assert collect_rows(
        read_bucket_counts(spark, str(tmp_path), by_level=True)
    ) == collect_rows(counts)
    write_report(counts.drop("level"), str(tmp_path))
    assert collect_rows(read_bucket_counts(spark, str(tmp_path), by_level=False)) == [
        (-1, 2**40)
    ]


def test_single_file_output_preserves_row_order(spark, tmp_path):
    write_report(spark.range(0, 40, 1, 4), str(tmp_path), single_file=True)
    assert len(list(tmp_path.glob("part-*"))) == 1
    assert read_output_text(tmp_path).split() == [str(number) for number in range(40)]


@pytest.mark.parametrize("name", ["thesis.txt", ".git"])
def test_folder_with_unrelated_files_is_not_overwritten(spark, tmp_path, name):
    (tmp_path / name).write_text("precious")
    with pytest.raises(ValueError, match="will not replace"):
        write_report(spark.range(1), str(tmp_path))
    assert (tmp_path / name).read_text() == "precious"


def test_require_disjoint_folders_rejects_overlapping_paths(spark):
    require_disjoint_folders(spark, "/data/logs", "/data/logs2")
    for overlapping_path in ("/data/logs/", "/data", "file:/data/x/../logs/out"):
        with pytest.raises(ValueError, match="separate"):
            require_disjoint_folders(spark, "/data/logs", overlapping_path)


def test_scratch_tables_use_checkpoint_dir_and_temp_folders_are_removed(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in materialize(spark.range(3), "numbers").inputFiles()
    )
    with passing_folder(spark, "brief") as folder:
        assert Path(folder.removeprefix("file:")).is_dir()
    assert not Path(folder.removeprefix("file:")).exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_unowned_folder_cannot_be_removed(spark, tmp_path):
    with pytest.raises(KeyError):
        OwnedFolders(spark).remove(str(tmp_path))
    assert tmp_path.exists()


def test_collect_small_raises_when_row_limit_is_exceeded(spark):
    assert len(collect_small(spark.range(3), "rows", limit=3)) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_small(spark.range(4), "rows", limit=3)


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, tmp_path):
    expected = {}
    for batch_id in range(9):
        table = KeyedTable(
            spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_every=2
        )
        changes = [
            ("abc"[batch_id % 3], batch_id, batch_id % 4 == 3),
            (f"new{batch_id}", None, False),
        ]
        table.apply(
            batch_id,
            create_small_df(spark, changes, f"{KEY_VALUE_SCHEMA}, deleted boolean"),
        )
        expected |= {key: value for key, value, _ in changes}
        expected = {k: v for k, v in expected.items() if (k, v, True) not in changes}
        assert_same_rows(collect_rows(table.read()), expected.items())
    assert len(list(tmp_path.glob("day=*/slot=*"))) == 4


def test_keyed_table_batches_are_atomic_and_idempotent(spark, tmp_path):
    def accumulate_batch(batch_id):
        table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
        df = create_small_df(spark, [("a", 1)], KEY_VALUE_SCHEMA)
        table.accumulate(batch_id, df, {"value": operator.add}, days=[])
        return collect_rows(table.read())

    assert accumulate_batch("first") == accumulate_batch("first") == [("a", 1)]
    with stopping_at(stores, "set_marker", lambda *_: True):
        accumulate_batch("second")
    assert accumulate_batch("first") == [("a", 1)]
    assert accumulate_batch("second") == [("a", 2)]


def test_keyed_table_compacts_only_affected_day_partitions(spark, tmp_path):
    schema = f"log_date date, {KEY_VALUE_SCHEMA}"
    first_day = date(2025, 1, 1)
    second_day = date(2025, 1, 2)
    table = KeyedTable(
        spark, str(tmp_path), schema, ["log_date", "key"], compact_every=2
    )
    table.apply(
        "old", create_small_df(spark, [(first_day, "a", 0)], schema), ["2025-01-01"]
    )
    first_day_files = list_files_recursively(tmp_path / "day=2025-01-01")
    for batch_id in range(6):
        changes = [(second_day, "a", batch_id)] * (batch_id < 5)
        table.apply(batch_id, create_small_df(spark, changes, schema), ["2025-01-02"])
    assert_same_rows(
        collect_rows(table.read()), [(first_day, "a", 0), (second_day, "a", 4)]
    )
    assert list_files_recursively(tmp_path / "day=2025-01-01") == first_day_files
    assert not any(
        "2025-01-01" in file for file in table.read(["2025-01-02"]).inputFiles()
    )
    with pytest.raises(Exception, match="unnamed day"):
        table.apply(
            "stray",
            create_small_df(spark, [(first_day, "b", 1)], schema),
            ["2025-01-02"],
        )


def test_append_table_batches_are_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA, "key")
    assert collect_rows(table.read()) == []
    for batch_no in (0, 1, 1):
        table.append(
            batch_no,
            create_small_df(spark, [("a", batch_no), ("b", 7)], KEY_VALUE_SCHEMA),
        )
    assert_same_rows(
        collect_rows(table.read()), [("a", 0), ("a", 1), ("b", 7), ("b", 7)]
    )
    assert collect_rows(table.read(["a", "absent"], range(1))) == [("a", 0)]
