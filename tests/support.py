"""Helpers for building test data and comparing results."""

import re
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from loglathe.functions.grammar import ENTRY_PATTERN
from loglathe.functions.patterns import DEFAULT_PATTERN
from loglathe.sources.small import create_small_df
from loglathe.sources.tables import SCHEMAS

PATTERN_INSTANCE = "ae0" * 5
DAY = date(2025, 1, 10)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


class Line(NamedTuple):
    """A row of `log_lines`."""

    file_id: int = 1
    line_no: int = 1
    service: str = "shop"
    host: str | None = "shop-1"
    log_date: date = DAY
    shipped_at: datetime = datetime(2025, 1, 10, 12)
    line: str | None = None


def entry(
    message="ok", level="INFO", clock="10:00:00.000", thread="main", logger="app.A"
) -> str:
    return f"{clock} [{thread}] {level:5} {logger} - {message}"


def make_numbered_lines(
    texts: Iterable[str | None], first: int = 1, **columns
) -> list[Line]:
    """Build consecutively numbered rows for one log file, starting at line `first`."""
    return [
        Line(line_no=line_no, line=text, **columns)
        for line_no, text in enumerate(texts, first)
    ]


def make_lines_df(spark, rows: Iterable[Line]) -> DataFrame:
    return create_small_df(spark, rows, SCHEMAS["log_lines"])


def make_arrow_table(name: str, rows) -> pa.Table:
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_test_tables(data_dir: Path, **tables) -> str:
    """Write every table to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[tuple]:
    return collect_rows(pq.read_table(f"{data_dir}/{name}.parquet"))


def create_duckdb_connection(data_dir: str):
    """Return a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


class LogEntry(NamedTuple):
    row: Line
    ts: datetime
    thread: str
    level: str
    logger: str
    message: str


def parse_log_entries(data_dir: str) -> list[LogEntry]:
    """Deduplicate the log lines in `data_dir` and parse the strict entries with Python's `re`."""
    entry_regex = re.compile(ENTRY_PATTERN.replace(r"\z", r"\Z"), re.ASCII)
    entries = []
    for row in map(Line._make, dict.fromkeys(read_table_rows(data_dir, "log_lines"))):
        if match := entry_regex.match(row.line or ""):
            ts = datetime.fromisoformat(f"{row.log_date} {match[1]}")
            entries.append(LogEntry(row, ts, *match.groups()[1:]))
    return entries


def find_pattern_instances(message: str) -> list[str]:
    return [match[0] for match in re.finditer(DEFAULT_PATTERN, message)]


def dense_pagerank(edges, damping=0.85):
    """Compute reference PageRank scores by solving the linear system directly."""
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] = weight
    weights[weights.sum(1) == 0] = 1
    transitions = weights / weights.sum(1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - damping * transitions.T, teleport
            ).tolist(),
        )
    )


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def format_schema(df: DataFrame) -> str:
    return ", ".join(map(" ".join, df.dtypes))


def get_expected_schema(job: str) -> str:
    """Return the column names and types that consumers of a job's output rely on."""
    schema_lines = (
        (Path(__file__).parent / "result_columns.txt").read_text().splitlines()
    )
    return dict(line.split(": ") for line in schema_lines)[job]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""

    def sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_values = (
                pytest.approx(v, 1e-8, 1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == tuple(approx_values), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def read_output_text(output_dir: Path) -> str:
    """Concatenate the part files under `output_dir`, sorted by path."""
    return "".join(
        part.read_bytes().decode() for part in sorted(Path(output_dir).rglob("part-*"))
    )


def list_files_recursively(directory: Path) -> set[Path]:
    return {path for path in Path(directory).rglob("*") if path.is_file()}


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(owner, function: str, when):
    """Patch `function` to raise SimulatedJobFailure if `when(*args)` is true, and expect the failure."""
    original = getattr(owner, function)

    def maybe_fail(*args, **kwargs):
        if when(*args):
            raise SimulatedJobFailure("stopped by the test")
        return original(*args, **kwargs)

    expect_failure = pytest.raises(Exception, match="stopped by the test")
    with pytest.MonkeyPatch.context() as patch, expect_failure:
        patch.setattr(owner, function, maybe_fail)
        yield
