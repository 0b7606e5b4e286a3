"""Tests that streaming results are unaffected by micro-batch boundaries or mid-batch failures."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loglathe.operators.deliveries import count_distinct_lines, deduplicate_lines
from loglathe.operators.joins import broadcast_if_small
from loglathe.plans.storage.structured import get_rejected_lines, parse_typed_entries
from loglathe.sources import stores
from loglathe.sources.tables import read_table
from loglathe.statements import load_statement
from loglathe.streaming import jobs
from loglathe.streaming.alerts import ErrorAlerts
from loglathe.streaming.arrivals import read_line_stream, replay_line_stream
from loglathe.streaming.episodes import ErrorEpisodes
from loglathe.streaming.ingest import EntryIngest
from loglathe.streaming.lateness import LateLineSplit
from loglathe.streaming.live_reports import (
    LiveErrorRanking,
    LiveLevelDistribution,
    LiveLevelTotals,
)
from loglathe.streaming.routing import PatternRouting
from loglathe.streaming.stuck_requests import StuckRequests
from tests.support import (
    PATTERN_INSTANCE,
    Line,
    SimulatedJobFailure,
    make_arrow_table,
    assert_same_rows,
    create_duckdb_connection,
    entry,
    make_lines_df,
    make_numbered_lines,
    collect_rows,
    stopping_at,
    read_table_rows,
    write_test_tables,
    read_output_text,
)

STATEMENTS = {
    LiveLevelDistribution: "live_level_distribution",
    LiveErrorRanking: "live_error_ranking",
    LiveLevelTotals: "live_level_totals",
    EntryIngest: "ingested_entries",
    PatternRouting: "routed_errors",
    LateLineSplit: "late_line_split",
    ErrorAlerts: "error_alerts",
    ErrorEpisodes: "error_episodes",
    StuckRequests: "stuck_requests",
}


def ingest_file_and_run(job, input_dir, rows):
    """Write a new input file, process all available data, and return the job's result rows."""
    input_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table("log_lines", rows),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )
    job.start(
        read_line_stream(job.spark, str(input_dir), files_per_batch=1)
    ).awaitTermination()
    return collect_rows(job.result())


def run_with_a_stop(spark, job_class, data_dir, folder):
    """Run three micro-batches, failing the second after its write but before Spark commits it."""

    def create_job():
        extra_args = [read_table(spark, data_dir, "search_patterns")] * (
            job_class is PatternRouting
        )
        return job_class(spark, str(folder / "job"), *extra_args)

    def store_then_fail(batch_df, batch_id):
        create_job().store(batch_df, batch_id)
        raise SimulatedJobFailure("stopped by the test")

    rows = read_table_rows(data_dir, "log_lines")
    ingest_file_and_run(create_job(), folder / "inbox", rows[0::3])
    failing_job = create_job()
    failing_job.store = store_then_fail
    with pytest.raises(Exception, match="stopped by the test"):
        ingest_file_and_run(failing_job, folder / "inbox", rows[1::3])
    return ingest_file_and_run(create_job(), folder / "inbox", rows[2::3])


@pytest.fixture(scope="module")
def results_after_a_stop(spark, awkward_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("streams")
    with ThreadPoolExecutor(5) as pool:
        return {
            job_class: pool.submit(
                run_with_a_stop,
                spark,
                job_class,
                awkward_dir,
                folder / job_class.__name__,
            )
            for job_class in STATEMENTS
        }


@pytest.mark.parametrize("job_class", STATEMENTS)
def test_restart_causes_no_data_loss_or_duplicates(
    results_after_a_stop, awkward_dir, job_class
):
    expected = (
        create_duckdb_connection(awkward_dir)
        .sql(load_statement(STATEMENTS[job_class]))
        .to_arrow_table()
    )
    assert expected.num_rows > 0
    assert_same_rows(results_after_a_stop[job_class].result(), collect_rows(expected))


def test_replay_uses_multiple_batches_and_is_idempotent(spark, small_dir, tmp_path):
    first_job = LiveLevelTotals(spark, str(tmp_path))
    totals = collect_rows(first_job.replay(small_dir))
    assert len(first_job.table.applied) >= 3
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert_same_rows(
        collect_rows(LiveLevelTotals(spark, str(tmp_path)).replay(small_dir)), totals
    )


def replays_of_a_growing_table(spark, job_class, source_dir, folder):
    """Replay the job after each file is appended to the table; return (actual, expected) pairs."""
    patterns, rows = (
        read_table_rows(source_dir, name) for name in ("search_patterns", "log_lines")
    )
    extra_args = [read_table(spark, source_dir, "search_patterns")] * (
        job_class is PatternRouting
    )
    (table_dir := folder / "data" / "log_lines.parquet").mkdir(parents=True)
    results, cumulative_rows = [], []
    for index in range(4):
        cumulative_rows += rows[index::4]
        pq.write_table(
            make_arrow_table("log_lines", rows[index::4]),
            table_dir / f"{index} é.parquet",
        )
        actual = job_class(spark, str(folder / "job"), *extra_args).replay(
            str(folder / "data")
        )
        snapshot_dir = write_test_tables(
            folder / f"whole-{index}",
            log_lines=cumulative_rows,
            search_patterns=patterns,
        )
        expected = (
            create_duckdb_connection(snapshot_dir)
            .sql(load_statement(STATEMENTS[job_class]))
            .to_arrow_table()
        )
        results.append((collect_rows(actual), collect_rows(expected)))
    return results


@pytest.fixture(scope="module")
def results_while_growing(spark, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("growing")
    with ThreadPoolExecutor(5) as pool:
        return {
            job_class: pool.submit(
                replays_of_a_growing_table, spark, job_class, awkward_dir, root / name
            )
            for job_class, name in STATEMENTS.items()
        }


@pytest.mark.parametrize("job_class", STATEMENTS)
def test_replay_ingests_every_appended_file(results_while_growing, job_class):
    for actual, expected in results_while_growing[job_class].result():
        assert_same_rows(actual, expected)
    assert expected


def test_replay_rejects_file_modified_after_streaming(spark, tmp_path):
    data_dir = write_test_tables(
        tmp_path / "data", log_lines=make_numbered_lines([entry()])
    )
    replay_line_stream(spark, data_dir, str(tmp_path / "inbox"))
    write_test_tables(
        tmp_path / "data", log_lines=make_numbered_lines([entry(), entry("more")])
    )
    with pytest.raises(ValueError, match="has changed"):
        replay_line_stream(spark, data_dir, str(tmp_path / "inbox"))


def test_ledger_compaction_bounds_files_read_per_batch(spark, tmp_path):
    job = EntryIngest(spark, str(tmp_path))
    file_counts = []
    emitted_rows = []
    job.ledger.compact_every = 2
    job.store_new = lambda lines_df, *_: emitted_rows.extend(
        collect_rows(lines_df.select("line_no", "may_repeat"))
    )
    for batch_id in range(8):
        previous_line, new_line = make_numbered_lines([entry()] * 2, first=batch_id)
        job.store(
            make_lines_df(spark, [previous_line, *[new_line] * (1 + batch_id % 3)]),
            batch_id,
        )
        file_counts.append(len(job.ledger.read().inputFiles()))
    assert file_counts == file_counts[:2] * 4 and job.ledger.read().count() == 1
    assert set(emitted_rows) == {(0, False), *((i + 1, i % 3 > 0) for i in range(8))}


def make_error_lines(*times, first):
    return make_numbered_lines(
        [entry(PATTERN_INSTANCE, "ERROR", time) for time in times], first
    )


def test_interval_reenters_ranking_with_cumulative_count(spark, tmp_path):
    job = LiveErrorRanking(spark, str(tmp_path / "job"), size=1)
    input_dir = tmp_path / "inbox"
    ingest_file_and_run(
        job,
        input_dir,
        make_error_lines("00:00:02.000", "00:00:04.000", "00:00:04.000", first=1),
    )
    assert read_output_text(job.board_path) == "1\t2\t2\t00:04\n"
    ingest_file_and_run(
        job, input_dir, make_error_lines("00:00:02.000", "00:00:03.000", first=10)
    )
    assert read_output_text(job.board_path) == "1\t3\t1\t00:02\n"


def test_late_error_adds_one_alert_and_retracts_the_next(spark, tmp_path):
    job = ErrorAlerts(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    times = ["10:00:00.000"] * 2 + ["10:05:00.000"] * 3 + ["10:10:00.000"] * 3
    assert [
        alert_ts.minute
        for _, alert_ts, _ in ingest_file_and_run(
            job, input_dir, make_error_lines(*times, first=1)
        )
    ] == [5]
    alerts = ingest_file_and_run(
        job, input_dir, make_error_lines("10:00:59.999", first=100)
    )
    assert sorted(alert_ts.minute for _, alert_ts, _ in alerts) == [0, 10]
    assert_same_rows(
        ingest_file_and_run(
            job, input_dir, make_error_lines(*["10:19:00.000"] * 3, first=200)
        ),
        alerts,
    )


def test_late_error_merges_two_episodes(spark, tmp_path):
    job = ErrorEpisodes(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    assert (
        len(
            ingest_file_and_run(
                job,
                input_dir,
                make_error_lines("10:00:00.000", "10:01:00.000", first=1),
            )
        )
        == 2
    )
    ((_, first_ts, last_ts, error_count, _),) = ingest_file_and_run(
        job, input_dir, make_error_lines("10:00:30.000", first=10)
    )
    assert ((last_ts - first_ts).seconds, error_count) == (60, 3)


def test_request_end_after_midnight_matches_in_any_arrival_order(spark, tmp_path):
    job = StuckRequests(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    begin_lines = make_numbered_lines(
        entry(f"begin req={request_id}", clock="23:59:30.000") for request_id in "ab"
    )
    texts = (
        entry(f"end req={request_id}", clock="00:00:30.000") for request_id in "ab"
    )
    end_lines = make_numbered_lines(texts, file_id=2, log_date=date(2025, 1, 11))
    assert ingest_file_and_run(job, input_dir, end_lines[:1]) == []
    assert [row[2] for row in ingest_file_and_run(job, input_dir, begin_lines)] == ["b"]
    assert ingest_file_and_run(job, input_dir, end_lines[1:]) == []


@pytest.mark.parametrize("max_rows", [0, 100])
def test_redelivered_invalid_lines_are_quarantined_once(
    spark, tmp_path, monkeypatch, max_rows
):
    monkeypatch.setattr(
        jobs, "broadcast_if_small", partial(broadcast_if_small, max_rows=max_rows)
    )
    job = EntryIngest(spark, str(tmp_path / "job"))
    rows = make_numbered_lines([entry(), None, "junk"])
    for _ in range(2):
        assert len(ingest_file_and_run(job, tmp_path / "inbox", rows * 2)) == 1
    assert_same_rows(
        collect_rows(job.quarantine.read().select("reason")), [("missing",), ("other",)]
    )
    assert (tmp_path / "job" / "entries" / "log_date=2025-01-10").is_dir()


def make_edge_case_batch():
    """Build a two-day batch with valid and malformed lines, nulls, duplicates and key conflicts."""
    texts = [
        entry(),
        entry("", "WARN", "11:55:00.000", ""),
        entry(clock="11:55:01.000"),
    ]
    texts += [None, "", "\tat a.B", "25:00:00.000 [main] INFO  app.A - no such hour"]
    rows = (
        make_numbered_lines(texts) * 3
        + make_numbered_lines(texts, first=100)
        + make_numbered_lines(texts, file_id=2, host=None)
    )
    rows += make_numbered_lines(
        texts, file_id=3, log_date=date(2025, 3, 9), service=None
    )
    rows += make_numbered_lines(texts, file_id=None) * 2 + make_numbered_lines(
        texts, file_id=4, shipped_at=None
    )
    rows += [
        Line(5, line_no, line=text) for line_no in (None, None, 1) for text in texts
    ]
    return [*rows, Line(6, shipped_at=datetime(2025, 1, 10, 10, 11), line=entry())]


def count_batch_scans(job, rows):
    """Store one micro-batch and return the number of times its rows were scanned."""
    rows_read = job.spark.sparkContext.accumulator(0)
    count_row_udf = F.udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    job.store(
        job.transform(
            make_lines_df(job.spark, rows).coalesce(2).filter(count_row_udf())
        ),
        0,
    )
    return rows_read.value / len(rows)


def assert_table_matches(table, expected_df):
    actual_df = table.read()
    assert_same_rows(
        collect_rows(actual_df), collect_rows(expected_df.select(actual_df.columns))
    )


def test_ingest_writes_both_tables_in_one_scan_after_ledger_scan(spark, tmp_path):
    job = EntryIngest(spark, str(tmp_path))
    lines_df = make_lines_df(spark, make_edge_case_batch())
    scan_count = count_batch_scans(job, make_edge_case_batch())
    # Entries with a null line number cannot be identified as duplicates.
    deduplicated_df = (
        lines_df.filter("line_no IS NOT NULL")
        .distinct()
        .union(lines_df.filter("line_no IS NULL"))
    )
    assert_table_matches(job.entries, parse_typed_entries(deduplicated_df))
    assert_table_matches(job.quarantine, get_rejected_lines(lines_df.distinct()))
    for file in (tmp_path / "entries").rglob("part-*"):
        assert pq.read_schema(file).names == job.result().columns
    assert scan_count == 2


def test_ingest_retry_after_failure_between_partitions_stores_each_entry_once(
    spark, tmp_path
):
    job = EntryIngest(spark, str(tmp_path))
    rows = make_numbered_lines([entry()]) * 2 + make_numbered_lines(
        [entry()], file_id=2, log_date=date(2025, 1, 11)
    )
    batch_df = job.transform(make_lines_df(spark, rows))
    with stopping_at(
        stores, "rename", lambda _, folder, __: folder.endswith("2025-01-11")
    ):
        job.store(batch_df, 0)
    job.store(batch_df, 0)
    assert_table_matches(job.entries, parse_typed_entries(batch_df.distinct()))
    assert {path.name for path in tmp_path.iterdir()} <= {
        "entries",
        "quarantine",
        "seen",
    }


@pytest.mark.parametrize(
    "rows",
    [
        make_edge_case_batch(),
        make_numbered_lines([None, "junk"]),
        make_numbered_lines([entry()]),
    ],
)
def test_late_line_split_writes_both_tables_in_one_scan_after_ledger_scan(
    spark, tmp_path, rows
):
    job = LateLineSplit(spark, str(tmp_path))
    keys = ["log_date", "service", "minute_start", "level"]
    scan_count = count_batch_scans(job, rows)
    minute_start = F.expr("ts - make_dt_interval(0, 0, 0, extract(SECOND FROM ts))")
    entries_df = parse_typed_entries(make_lines_df(spark, rows)).withColumn(
        "minute_start", minute_start
    )
    is_late = F.expr("shipped_at > minute_start + INTERVAL 11 MINUTES")
    assert_table_matches(
        job.late, deduplicate_lines(entries_df.filter(is_late), *keys, "line")
    )
    assert_table_matches(
        job.on_time, count_distinct_lines(entries_df.filter(~is_late), keys)
    )
    assert scan_count == 2
