"""Tests for storage jobs: table output and failure recovery."""

import gzip
import re
from datetime import date, datetime

from loglathe.operators.ordering import with_output_folder
from loglathe.plans.storage.catalog import FileCatalog
from loglathe.plans.storage.incremental import open_count_table, merge_loads
from loglathe.plans.storage.retention import LogArchive, run_expire_old_logs
from loglathe.plans.storage.structured import load_structured_logs
from loglathe.plans.storage.timeline import merged_timeline, run_merged_timeline
from loglathe.plans.storage.uploads import read_log_folder, run_read_log_folder
from loglathe.session import temporary_settings
from loglathe.sources import stores
from loglathe.sources.folders import OwnedFolders
from loglathe.sources.small import create_small_df
from loglathe.sources.tables import SCHEMAS, read_log_lines
from tests.support import (
    DAY,
    PATTERN_INSTANCE,
    Line,
    assert_same_rows,
    entry,
    list_files_recursively,
    make_lines_df,
    make_numbered_lines,
    collect_rows,
    stopping_at,
    read_table_rows,
    read_output_text,
)

NOON = datetime(2025, 1, 10, 12)
BOM = "\N{BYTE ORDER MARK}"


def split_upload_lines(name, content):
    if name.startswith(("_", ".")) or content is None:
        return []
    try:
        content = gzip.decompress(content) if name.endswith(".gz") else content
    except Exception:
        return []
    lines = re.split("\r\n|\r|\n", content.decode(errors="replace").removeprefix(BOM))
    return lines if lines[-1] else lines[:-1]


def test_upload_lines_match_python_decoding(spark, fleet_dir):
    expected = [
        (upload_id, line)
        for upload_id, name, _, content in read_table_rows(fleet_dir, "log_uploads")
        for line in split_upload_lines(name, content)
    ]
    assert_same_rows(collect_rows(run_read_log_folder(spark, fleet_dir)), expected)


def test_corrupt_uploads_are_fully_quarantined(spark, tmp_path):
    # Synthetic test files, some deliberately corrupted.
    long_lines = [f"{index} {'x' * 2_000}" for index in range(3_000)]
    compressed = gzip.compress("\r\n".join(long_lines).encode())
    files = [
        ("cut.gz", compressed[:-5], []),
        ("plain.gz", b"text", []),
        ("lost.log", None, []),
        ("a.log", f"{BOM}{BOM}a\r\n\rb\n\nc".encode(), [f"{BOM}a", "", "b", "", "c"]),
        ("a.log", "a\u2028b\x0c".encode(), ["a\u2028b\x0c"]),
        (
            "a.log",
            b"\xed\xa0\x80|\xf0\x9f\x98|\xff\n",
            ["\ufffd\ufffd\ufffd|\ufffd|\ufffd"],
        ),
        ("two.gz", gzip.compress(b"a\xc3") + gzip.compress(b"\xa9\nb\n"), ["aé", "b"]),
        ("long.gz", compressed, long_lines),
        ("UPPER.GZ", b"text", ["text"]),
        ("x/../..:*%é" * 40 + "._COPYING_", b"\xef\xbb", ["\ufffd"]),
        ("", b"nameless", ["nameless"]),
        ("empty.log", b"", []),
        ("bom.log", BOM.encode(), []),
        ("_metadata", b"hidden", []),
        (".hidden.gz", None, []),
    ]
    rows = [
        (-index, name, NOON, content) for index, (name, content, _) in enumerate(files)
    ]
    lines_df = read_log_folder(
        create_small_df(spark, rows, SCHEMAS["log_uploads"]), str(tmp_path)
    )
    expected = [
        (-index, line) for index, (*_, texts) in enumerate(files) for line in texts
    ]
    assert_same_rows(collect_rows(lines_df), expected)
    reasons = dict(collect_rows(spark.read.parquet(str(tmp_path / "quarantine"))))
    assert sorted(reasons) == [-2, -1, 0]
    assert (
        "cut short" in reasons[0]
        and "invalid" in reasons[-1]
        and "missing" in reasons[-2]
    )


def test_every_line_is_either_structured_or_quarantined(spark, awkward_dir, tmp_path):
    lines_df = read_log_lines(spark, awkward_dir)
    quarantine_path = str(tmp_path / "quarantine")
    structured_df = load_structured_logs(
        lines_df, str(tmp_path / "table"), quarantine_path
    )
    rejected_df = spark.read.parquet(quarantine_path).filter("reason <> 'entry'")
    stored_keys = [
        row[:2] for row in collect_rows(structured_df) + collect_rows(rejected_df)
    ]
    assert_same_rows(
        stored_keys, {row[:2] for row in read_table_rows(awkward_dir, "log_lines")}
    )


def test_reload_overwrites_only_the_affected_date_partition(spark, tmp_path):
    def load(rows):
        paths = str(tmp_path / "table"), str(tmp_path / "quarantine")
        structured_df = load_structured_logs(make_lines_df(spark, rows), *paths)
        return collect_rows(
            structured_df.select("message").union(
                spark.read.parquet(paths[1]).select("line")
            )
        )

    other_day_rows = make_numbered_lines(
        [entry("other"), "other junk"], file_id=2, log_date=date(2025, 1, 11)
    )
    load(make_numbered_lines([entry("old"), "old junk"]) + other_day_rows)
    other_day_files = list_files_recursively(tmp_path / "table" / "log_date=2025-01-11")
    assert_same_rows(
        load(make_numbered_lines([entry("new")])), zip(["new", "other", "other junk"])
    )
    assert_same_rows(
        load(make_numbered_lines([None])), zip([None, "other", "other junk"])
    )
    assert (
        list_files_recursively(tmp_path / "table" / "log_date=2025-01-11")
        == other_day_files
    )


def test_merge_resumes_after_mid_load_failure(spark, tmp_path):
    rows = [
        Line(
            line_no=line_no,
            shipped_at=datetime(2025, 1, day),
            line=entry(PATTERN_INSTANCE),
        )
        for line_no, day in [(1, 10), (2, 10), (2, 10), (3, 11), (4, 13)]
    ]
    rows.append(
        Line(line_no=5, shipped_at=datetime(2025, 1, 12), line=entry("no match"))
    )
    lines_df = make_lines_df(spark, rows)
    path = str(tmp_path)
    with stopping_at(
        stores, "set_marker", lambda _, marker: marker.endswith("2025-01-11")
    ):
        merge_loads(lines_df, open_count_table(spark, path))
    assert collect_rows(open_count_table(spark, path).read()) == [
        (DAY, 18_000, "INFO", 2, 1, DAY)
    ]

    for _ in range(2):
        merge_loads(lines_df, table := open_count_table(spark, path))
        assert collect_rows(table.read()) == [
            (DAY, 18_000, "INFO", 4, 3, date(2025, 1, 13))
        ]
        assert table.applied == ["2025-01-10", "2025-01-11", "2025-01-12", "2025-01-13"]


def test_expiry_preserves_daily_counts_and_retained_partitions(
    spark, awkward_dir, tmp_path
):
    archive = LogArchive(spark, str(tmp_path))
    archive.load(read_log_lines(spark, awkward_dir))
    counts_before = collect_rows(archive.daily_levels().drop("tier"))
    retained_files = list_files_recursively(tmp_path / "raw" / "log_date=2025-03-09")

    assert archive.expire(retention_days=2) == []
    assert archive.raw.days() == ["2025-03-09", "2025-03-10"]
    assert (
        list_files_recursively(tmp_path / "raw" / "log_date=2025-03-09")
        == retained_files
    )
    assert_same_rows(collect_rows(archive.daily_levels().drop("tier")), counts_before)


def test_expiry_rerun_after_failure_matches_uninterrupted_run(
    spark, awkward_dir, tmp_path
):
    interrupted, baseline = (LogArchive(spark, str(tmp_path / name)) for name in "ab")
    with stopping_at(OwnedFolders, "remove", lambda *_: True):
        run_expire_old_logs(spark, awkward_dir, str(tmp_path / "a"))
    assert interrupted.summaries.days() == interrupted.raw.days()[:1]

    for name in "ab":
        run_expire_old_logs(spark, awkward_dir, str(tmp_path / name))
    assert_same_rows(
        collect_rows(interrupted.raw.read()), collect_rows(baseline.raw.read())
    )
    assert_same_rows(
        collect_rows(interrupted.summaries.read()),
        collect_rows(baseline.summaries.read()),
    )


def test_expiry_reports_but_does_not_delete_partitions_from_previous_run(
    spark, awkward_dir, tmp_path
):
    LogArchive(spark, str(tmp_path)).load(read_log_lines(spark, awkward_dir))
    raw_files = list_files_recursively(tmp_path / "raw")
    reopened_archive = LogArchive(spark, str(tmp_path))
    assert reopened_archive.expire() == [f"{tmp_path}/raw/log_date=2025-03-06"]
    assert collect_rows(spark.read.parquet(reopened_archive.removable_path)) == [
        tuple(reopened_archive.expire())
    ]
    assert list_files_recursively(tmp_path / "raw") == raw_files
    tiers_df = (
        reopened_archive.daily_levels()
        .filter("log_date = '2025-03-06'")
        .select("tier")
        .distinct()
    )
    assert collect_rows(tiers_df) == [("summary",)]


def test_only_a_newer_revision_restores_a_removed_file(spark, tmp_path):
    def apply_notice_and_get_revisions(revision, state):
        catalog = FileCatalog(spark, str(tmp_path))
        notice = (1, revision, NOON, state, "/logs/a.log", None)
        catalog.apply(create_small_df(spark, [notice, notice], SCHEMAS["file_notices"]))
        return [row.revision for row in catalog.files().collect()]

    assert apply_notice_and_get_revisions(2, "open") == [2]
    assert apply_notice_and_get_revisions(5, "removed") == []
    assert apply_notice_and_get_revisions(4, "closed") == []
    assert apply_notice_and_get_revisions(6, "open") == [6]
    assert apply_notice_and_get_revisions(5, "removed") == [6]


def test_timeline_output_is_globally_sorted_across_part_files(
    spark, awkward_dir, tmp_path
):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        timeline = collect_rows(run_merged_timeline(spark, awkward_dir, str(tmp_path)))
    assert len(list((tmp_path / "output").rglob("part-*"))) > 1
    assert read_output_text(tmp_path / "output") == "".join(
        f"{row[-1]}\n" for row in sorted(timeline)
    )


def test_timeline_paths_sort_correctly_for_any_partition_count(spark):
    partition_ids = [0, 9_999, 10_000, 99_999, 100_000, 109_999, 999_999, 1_000_000]
    folders_df = with_output_folder(
        create_small_df(
            spark,
            [(partition_id << 33,) for partition_id in partition_ids],
            "_id bigint",
        )
    )
    paths = [
        f"shelf={folder}/part-{row_id >> 33:05d}"
        for row_id, folder in sorted(collect_rows(folders_df))
    ]
    assert paths == sorted(paths) and len(paths) == len(partition_ids)


def test_timeline_deduplicates_redelivered_lines(spark, tmp_path):
    lines_df = make_lines_df(
        spark, make_numbered_lines([entry("flood"), entry("single")])
    )
    duplicated_df = lines_df.selectExpr(
        "*", "explode(sequence(1, if(line_no = 1, 150000, 1)))"
    ).drop("col")
    timeline_df = merged_timeline(duplicated_df, str(tmp_path)).select("seq", "line_no")
    assert sorted(collect_rows(timeline_df)) == [(1, 1), (2, 2)]
