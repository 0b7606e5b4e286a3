"""Command-line interface. See `python -m loglathe --help`."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from loglathe import learning, plans, streaming
from loglathe.functions.clock import DEFAULT_INTERVAL_S
from loglathe.functions.patterns import DEFAULT_PATTERN
from loglathe.plans.reports.from_folders import (
    write_report_from_folder,
    write_all_reports,
)
from loglathe.plans.reports.tally import REPORT_NAMES
from loglathe.session import build_session
from loglathe.sources.folders import (
    compute_content_version,
    require_disjoint_folders,
    save,
)
from loglathe.sources.text import read_logs

log = logging.getLogger("loglathe")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the library's `run_<name>(spark, data_dir)` functions, keyed by job name."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, streaming, learning)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name.removeprefix("run_"): function
        for module in modules
        for name, function in vars(module).items()
        if name.startswith("run_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code (0 on success)."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    if options.command == "list":
        for name, job in sorted(discover_jobs().items()):
            print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")
        return 0
    try:
        options.action(build_session(options.master), options)
    except (ValueError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    return 0


def _write_one_report(spark: SparkSession, options: argparse.Namespace) -> None:
    write_report_from_folder(
        spark,
        options.name,
        options.input,
        options.output,
        options.temp,
        options.pattern,
        options.interval,
        options.strict,
        options.single_file,
    )
    log.info("wrote %s to %s", options.name, options.output)


def _write_all_reports(spark: SparkSession, options: argparse.Namespace) -> None:
    require_disjoint_folders(spark, options.input, options.output)
    written_reports = write_all_reports(
        read_logs(spark, options.input),
        options.output,
        f"{options.submission} of {compute_content_version(spark, options.input)}",
        options.pattern,
        options.interval,
        options.strict,
    )
    log.info(
        "wrote %s", ", ".join(written_reports) or "nothing: all reports were finished"
    )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = discover_jobs()[options.name]
    require_disjoint_folders(
        spark, *filter(None, [options.data, options.output, options.work_dir])
    )
    if not options.work_dir:
        result = job(spark, options.data)
    elif "work_dir" in inspect.signature(job).parameters:
        result = job(spark, options.data, options.work_dir)
    else:
        raise ValueError(f"{options.name} keeps no files, so it takes no --work-dir")
    if options.output:
        save(result, options.output)
    else:
        result.show(truncate=80)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="loglathe",
        description="Reports, searches and diagnostics over application logs.",
        epilog="@FILE reads further arguments from a file, one per line.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument(
        "--master", help="where Spark runs; by default spark-submit decides"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--input", required=True, help="folder of plain or gzip log files"
    )
    common.add_argument("--output", required=True, help="folder to replace")
    common.add_argument(
        "--pattern", default=DEFAULT_PATTERN, help="Java regex to look for"
    )
    common.add_argument(
        "--interval", type=int, default=DEFAULT_INTERVAL_S, help="in seconds"
    )
    common.add_argument(
        "--strict", action="store_true", help="fail on an unreadable time"
    )

    report_cmd = commands.add_parser(
        "report", parents=[common], help="write one standard report"
    )
    report_cmd.add_argument("name", choices=REPORT_NAMES)
    report_cmd.add_argument(
        "--temp", help="folder to replace with the counts per bucket"
    )
    report_cmd.add_argument(
        "--single-file", action="store_true", help="write exactly one file"
    )
    report_cmd.set_defaults(action=_write_one_report)

    all_cmd = commands.add_parser(
        "all-reports", parents=[common], help="write all four reports"
    )
    all_cmd.add_argument(
        "--submission", required=True, help="give the same name again to resume"
    )
    all_cmd.set_defaults(action=_write_all_reports)

    run_cmd = commands.add_parser("run", help="run any job over a folder of tables")
    run_cmd.add_argument("name", choices=sorted(discover_jobs()), metavar="name")
    run_cmd.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    run_cmd.add_argument(
        "--output", help="Parquet folder to replace; by default rows are shown"
    )
    run_cmd.add_argument(
        "--work-dir", help="folder in which the job keeps its own files"
    )
    run_cmd.set_defaults(action=_run_job)

    commands.add_parser("list", help="list the jobs that `run` knows")
    return parser
