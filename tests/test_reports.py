"""Test the rows, output files and failure handling of the four standard reports."""

from collections import Counter

import pytest

from loglathe.plans.reports import publishing
from loglathe.plans.reports.configured import run_configured_report_runs
from loglathe.plans.reports.from_folders import (
    write_report_from_folder,
    run_all_reports_with_restart,
    write_all_reports,
)
from loglathe.plans.reports.publishing import UnreadableTimeError
from loglathe.plans.reports.saved_counts import (
    run_label_saved_counts,
    run_rank_saved_counts,
)
from loglathe.plans.reports.standard import (
    error_intervals,
    level_counts,
    level_distribution,
    longest_matching_message,
)
from loglathe.session import temporary_settings
from loglathe.sources.small import create_small_df
from loglathe.sources.tables import read_log_lines
from loglathe.sources.text import read_logs
from tests.support import (
    PATTERN_INSTANCE,
    entry,
    list_files_recursively,
    make_numbered_lines,
    collect_rows,
    stopping_at,
    read_table_rows,
    write_test_tables,
    read_output_text,
)

LINES = [
    entry(PATTERN_INSTANCE, "INFO", "10:46:52.000"),
    entry(f"xx{PATTERN_INSTANCE}yy", "INFO", "10:46:53.999"),
    entry(PATTERN_INSTANCE, "ERROR", "10:46:54.000"),
    entry("A5fbf1Z9wcg3M7k", "ERROR", "10:46:55.500"),
    entry(PATTERN_INSTANCE, "ERROR", "11:46:54.000"),
    entry("ae0" * 4, "WARN", "10:46:56.000"),
    entry(f"{PATTERN_INSTANCE} - tail", "WARN", "10:46:56.100"),
    entry("ae0" * 16, "DEBUG", "10:46:56.200"),
    entry(PATTERN_INSTANCE, "TRACE", "10:46:56.300"),
    "    at app.A.run(A.java:1)",
    f"WARN app.A - {PATTERN_INSTANCE}",
    entry(f"saw [w] ERROR b - {PATTERN_INSTANCE}", "INFO", "10:46:58.000"),
    entry(f"saw [w] INFO b - {PATTERN_INSTANCE}", "ERROR", "10:47:00.000"),
    entry("", "INFO", "10:47:02.000"),
    entry(f"{PATTERN_INSTANCE}\N{GRINNING FACE}", "WARN", "10:47:04.000"),
    entry(PATTERN_INSTANCE, "INFO", "noon"),
    entry(PATTERN_INSTANCE, "INFO", "25:00:00.000"),
    "",
]
EXPECTED = {
    "level_distribution": [
        ("00:00", "INFO", 1),
        ("46:52", "INFO", 2),
        ("46:54", "ERROR", 2),
        ("46:54", "ERROR", 1),
        ("46:56", "DEBUG", 1),
        ("46:58", "ERROR", 1),
        ("47:00", "INFO", 1),
        ("47:04", "WARN", 1),
    ],
    "error_interval": [(2, "46:54"), (1, "46:58"), (1, "47:00"), (1, "46:54")],
    "level_count": [("DEBUG", 1), ("ERROR", 4), ("INFO", 6), ("WARN", 4)],
    "longest_match": [("DEBUG", 48), ("ERROR", 15), ("INFO", 19), ("WARN", 17)],
}
REPORT_FUNCTIONS = dict(
    zip(
        EXPECTED,
        [level_distribution, error_intervals, level_counts, longest_matching_message],
    )
)


def format_as_tsv(rows):
    return "".join("\t".join(map(str, row)) + "\n" for row in rows)


@pytest.fixture
def logs(tmp_path):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "a.log").write_text("\n".join(LINES[:9]), encoding="utf-8")
    (tmp_path / "logs" / "b.log").write_text("\r\n".join(LINES[9:]), encoding="utf-8")
    return str(tmp_path / "logs")


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows_in_order(spark, name):
    lines = create_small_df(spark, zip(LINES), "line string")
    assert collect_rows(REPORT_FUNCTIONS[name](lines.repartition(5))) == EXPECTED[name]


@pytest.mark.parametrize("name", EXPECTED)
def test_report_overwrites_partial_output_of_interrupted_run(
    spark, logs, tmp_path, name
):
    output = tmp_path / "output"
    (output / "_temporary" / "0").mkdir(parents=True)
    (output / "part-99999").write_text("stale\n")
    n_dropped = write_report_from_folder(
        spark, name, logs, str(output), str(tmp_path / "temp")
    )
    assert read_output_text(output) == format_as_tsv(EXPECTED[name])
    assert n_dropped == (1 if name == "level_distribution" else 0)
    assert not (output / "_temporary").exists()


def test_temp_folder_contains_bucket_counts(spark, logs, tmp_path):
    output = str(tmp_path / "output")
    temp = str(tmp_path / "temp")
    write_report_from_folder(
        spark, "level_distribution", logs, output, temp, "^xx", 600
    )
    assert (read_output_text(temp), read_output_text(output)) == (
        "64\tINFO\t1\n",
        "40:00\tINFO\t1\n",
    )
    write_report_from_folder(
        spark, "error_interval", logs, output, temp, interval_s=600
    )
    assert sorted(read_output_text(temp).splitlines()) == ["64\t4", "70\t1"]


def test_sort_order_is_preserved_across_part_files(spark, logs, tmp_path):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_report_from_folder(
            spark, "level_distribution", logs, str(tmp_path / "output")
        )
    assert len(list((tmp_path / "output").glob("part-*"))) > 1
    assert read_output_text(tmp_path / "output") == format_as_tsv(
        EXPECTED["level_distribution"]
    )


@pytest.mark.parametrize("name", ["error_interval", "level_count"])
def test_failed_aggregation_preserves_existing_report(spark, logs, tmp_path, name):
    output = str(tmp_path / "output")
    write_report_from_folder(spark, name, logs, output)
    (tmp_path / "logs" / "broken.gz").write_text(
        "made up for the test, and no gzip data"
    )
    with pytest.raises(Exception, match="broken.gz"):
        write_report_from_folder(spark, name, logs, output)
    assert read_output_text(output) == format_as_tsv(EXPECTED[name])


def test_strict_mode_fails_before_overwriting_report(spark, logs, tmp_path):
    output = str(tmp_path / "output")
    write_report_from_folder(spark, "error_interval", logs, output, strict=True)
    with pytest.raises(UnreadableTimeError):
        write_report_from_folder(spark, "level_distribution", logs, output, strict=True)
    assert read_output_text(output) == format_as_tsv(EXPECTED["error_interval"])


def test_invalid_timestamp_raises_only_for_matching_lines(spark, logs):
    lines = read_logs(spark, logs)
    assert collect_rows(level_distribution(lines, "^xx", on_bad_time="fail")) == [
        ("46:52", "INFO", 1)
    ]
    with pytest.raises(Exception, match="unreadable time: noon"):
        level_distribution(lines, on_bad_time="fail").collect()


@pytest.mark.parametrize(
    "mistake",
    [{"name": "levels"}, {"pattern": "("}, {"interval_s": 0}, {"temp_path": "/"}],
)
def test_invalid_settings_are_rejected_before_writing(spark, logs, tmp_path, mistake):
    settings = {
        "name": "error_interval",
        "input_path": logs,
        "output_path": str(tmp_path / "out"),
    }
    with pytest.raises(ValueError):
        write_report_from_folder(spark, **settings | mistake)
    assert not (tmp_path / "out").exists()


def test_restart_reruns_only_incomplete_reports(spark, logs, tmp_path):
    lines = read_logs(spark, logs)
    root = tmp_path / "reports"
    with stopping_at(publishing, "set_marker", lambda _, marker: "/level_" in marker):
        write_all_reports(lines, str(root), "monday")
    completed_files = list_files_recursively(root / "error_interval")

    assert write_all_reports(lines, str(root), "monday") == [
        "level_distribution",
        "level_count",
    ]
    assert list_files_recursively(root / "error_interval") == completed_files
    assert all(
        read_output_text(root / name) == format_as_tsv(rows)
        for name, rows in EXPECTED.items()
    )
    assert write_all_reports(lines, str(root), "monday") == []
    assert write_all_reports(lines, str(root), "tuesday") == list(EXPECTED)


def test_changed_input_replaces_all_four_reports(spark, tmp_path):
    for n in (3, 7):
        lines = make_numbered_lines([entry(PATTERN_INSTANCE * n, "ERROR")] * n)
        data_dir = write_test_tables(tmp_path / "data", log_lines=lines)
        reports = run_all_reports_with_restart(spark, data_dir, str(tmp_path / "out"))
        assert dict(collect_rows(reports)) == {
            "level_distribution": f"00:00\tERROR\t{n}",
            "error_interval": f"{n}\t00:00",
            "level_count": f"ERROR\t{n}",
            "longest_match": f"ERROR\t{15 * n}",
        }


def test_configured_runs_handle_deep_regex_recursion_and_long_paths(spark, tmp_path):
    long_path = "/".join(["folder"] * 50)
    settings = [
        (1, "longest_match", r"^(.|\s)*timeout", None, "/logs", None, "out"),
        (2, "level_count", None, None, "/logs", None, long_path),
    ]
    lines = make_numbered_lines([entry("x" * 50_000 + "timeout"), entry("x" * 60_000)])
    data_dir = write_test_tables(
        tmp_path / "data", log_lines=lines, report_settings=settings
    )
    results = run_configured_report_runs(spark, data_dir, str(tmp_path / "runs"))
    assert sorted(collect_rows(results)) == [
        (1, True, "INFO\t50007"),
        (2, True, "INFO\t2"),
    ]
    assert (
        read_output_text(tmp_path / "runs" / "run_id=2" / "output" / long_path)
        == "INFO\t2\n"
    )


def test_reports_are_consistent_on_well_formed_lines(spark, fleet_dir):
    well_formed_regex = (
        r"\A[\d:.]{12} \[[a-z\d-]+\] [A-Z ]{5} [a-z.]+[A-Z][a-z]+ - [\w =]*\z"
    )
    all_lines = read_log_lines(spark, fleet_dir)
    lines = all_lines.filter(all_lines.line.rlike(well_formed_regex))
    distribution = collect_rows(level_distribution(lines, interval_s=600))
    ranking = collect_rows(error_intervals(lines, interval_s=600))
    assert Counter(ranking) == Counter(
        (n, interval) for interval, level, n in distribution if level == "ERROR"
    )
    assert [n for n, _ in ranking] == sorted((n for n, _ in ranking), reverse=True)
    for level, total in collect_rows(level_counts(lines)):
        assert (
            0
            < sum(n for _, row_level, n in distribution if row_level == level)
            <= total
        )


def test_configured_runs_write_to_isolated_folders(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(publishing, "REPORTS_PER_PASS", 4)
    runs_dir = tmp_path / "deep" / "runs"
    results = collect_rows(
        run_configured_report_runs(spark, awkward_dir, str(runs_dir))
    )
    reasons = dict(collect_rows(spark.read.parquet(str(runs_dir / "rejected"))))

    assert set(reasons) == {run_id for run_id, accepted, _ in results if not accepted}
    assert (
        "time_interval" in reasons[6]
        and "temp_path" in reasons[10]
        and "regex" in reasons[11]
    )
    folders = {
        file.relative_to(runs_dir).parts[0] for file in list_files_recursively(tmp_path)
    }
    assert folders == {"rejected", *(f"run_id={run_id}" for run_id in range(-1, 6))}


@pytest.mark.parametrize(
    "run, kind, order",
    [
        (run_label_saved_counts, "levels", lambda row: (int(row[0]), row[2], row[3])),
        (run_rank_saved_counts, "errors", lambda row: (int(row[0]), -int(row[2]))),
    ],
)
def test_saved_counts_are_sorted_and_invalid_rows_quarantined(
    spark, awkward_dir, tmp_path, run, kind, order
):
    run(spark, awkward_dir, str(tmp_path))
    output_rows = [
        line.split("\t") for line in read_output_text(tmp_path / "output").splitlines()
    ]
    assert output_rows == sorted(output_rows, key=order)
    n_invalid = (
        spark.read.parquet(str(tmp_path / "quarantine")).filter("reason <> ''").count()
    )
    n_rows = sum(kind in row for row in read_table_rows(awkward_dir, "saved_counts"))
    assert output_rows and n_invalid and len(output_rows) + n_invalid == n_rows
