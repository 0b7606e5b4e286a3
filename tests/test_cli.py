"""Tests for the command-line interface."""

import pytest

from loglathe.cli import main
from tests.support import PATTERN_INSTANCE, entry, read_output_text

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def folders(tmp_path):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "a.log").write_text(
        entry(PATTERN_INSTANCE, "ERROR", "10:07:30.000")
    )
    return ["--input", str(tmp_path / "logs"), "--output", str(tmp_path / "out")]


def test_report_reads_arguments_from_file(folders, tmp_path):
    (tmp_path / "settings").write_text("--interval=300\n--pattern=(ae0)+\n")
    assert (
        main(["report", "error_interval", *folders, f"@{tmp_path / 'settings'}"]) == 0
    )
    assert read_output_text(tmp_path / "out") == "1\t05:00\n"


def test_all_reports_writes_one_directory_per_report(folders, tmp_path):
    assert main(["all-reports", *folders, "--submission", "first"]) == 0
    assert read_output_text(tmp_path / "out" / "longest_match") == "ERROR\t15\n"


@pytest.mark.parametrize(
    "mistake", [["--pattern", "("], ["--input", "/no/such/folder"]]
)
def test_failure_returns_nonzero_exit_code(folders, tmp_path, mistake):
    assert main(["report", "longest_match", *folders, *mistake]) == 1
    assert not (tmp_path / "out").exists()


def test_jobs_can_be_listed_and_run(spark, small_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "level_counts" in capsys.readouterr().out
    assert (
        main(["run", "level_counts", "--data", small_dir, "--output", str(tmp_path)])
        == 0
    )
    assert spark.read.parquet(str(tmp_path)).count() == 4
