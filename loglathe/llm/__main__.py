"""Command-line interface for the corpus jobs: `python -m loglathe.llm --help`."""

import argparse
import inspect
from collections.abc import Sequence

from loglathe.llm import jobs
from loglathe.session import build_session

JOBS = {name[4:]: job for name, job in vars(jobs).items() if name.startswith("run_")}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and show its result or write it to a new folder."""
    parser = argparse.ArgumentParser(
        prog="loglathe.llm",
        description="\n".join(
            f"{name:16} {inspect.getdoc(job)}" for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    parser.add_argument(
        "--output", help="new Parquet folder; by default rows are shown"
    )
    args = parser.parse_args(argv)
    result = JOBS[args.job](build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=80)


if __name__ == "__main__":
    main()
