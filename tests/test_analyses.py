"""Tests for what SQL references cannot cover: analyses checked by brute force, and side effects."""

import gzip
import random
import re
from collections import Counter, defaultdict
from datetime import timedelta
from functools import cache
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglathe.operators import saved_patterns
from loglathe.plans.diagnostics.requests import run_host_blame_rank
from loglathe.plans.diagnostics.traces import multiline_records
from loglathe.plans.quality.copies import find_duplicate_files
from loglathe.plans.quality.lines import unreadable_time_check
from loglathe.plans.reports.publishing import UnreadableTimeError
from loglathe.plans.reports.standard import longest_matching_message
from loglathe.plans.search import hits
from loglathe.plans.search.hits import export_matching_lines, run_multi_pattern_counts
from loglathe.plans.timeseries import correlation
from loglathe.plans.timeseries.change_points import (
    find_optimal_breakpoints,
    detect_error_change_points,
)
from loglathe.session import temporary_settings
from loglathe.sources.tables import read_log_lines
from loglathe.sources.text import read_logs
from loglathe.statements import load_statement
from tests.support import (
    PATTERN_INSTANCE,
    assert_same_rows,
    dense_pagerank,
    create_duckdb_connection,
    parse_log_entries,
    entry,
    make_lines_df,
    make_numbered_lines,
    collect_rows,
)

HOUR = timedelta(hours=1)


@pytest.mark.parametrize("tables", ["fleet_dir", "awkward_dir"])
def test_blame_rank_matches_pagerank_of_failed_calls(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    calls, failed_ids = {}, set()
    for record in sorted(
        parse_log_entries(data_dir), key=lambda record: (record.ts, record.row[:2])
    ):
        if begin := re.match(r"begin req=(\w+) parent=(\w+)", record.message, re.ASCII):
            calls.setdefault(begin[1], (begin[2], record.row.host))
        failed_ids.update(
            re.findall(r"\Aend req=(\w+) status=5", record.message, re.ASCII)
        )
    edge_counts = Counter(
        (calls[parent][1], host)
        for request_id, (parent, host) in calls.items()
        if request_id in failed_ids and parent in calls
    )
    edges = [
        (*edge, n)
        for edge, n in edge_counts.items()
        if None not in edge and edge[0] != edge[1]
    ]
    expected = [
        (host, sum(n for _, target, n in edges if target == host), score)
        for host, score in dense_pagerank(edges).items()
    ]
    assert_same_rows(collect_rows(run_host_blame_rank(spark, data_dir)), expected)


def squared_error(series, breakpoints):
    return sum(
        segment.var() * len(segment) for segment in np.split(series, breakpoints)
    )


def test_optimal_breakpoints_match_brute_force_cost():
    rng = random.Random(2)
    for _ in range(300):
        series = np.array(
            rng.choices([0.0, 0.0, 0.0, 1.0, 7.0], k=rng.randrange(1, 11))
        )
        n_segments = min(rng.randrange(1, 6), len(series))
        breakpoints = find_optimal_breakpoints(series, n_segments)
        assert len(breakpoints) == n_segments + 1 and (np.diff(breakpoints) > 0).all()
        candidates = combinations(range(1, len(series)), n_segments - 1)
        min_cost = min(
            squared_error(series, list(candidate)) for candidate in candidates
        )
        assert squared_error(series, breakpoints[1:-1]) == pytest.approx(min_cost)


def min_segmentation_error(series, n_segments):
    @cache
    def min_cost_from(start, n_remaining):
        if n_remaining == 1:
            return squared_error(series[start:], [])
        ends = range(start + 1, len(series) - n_remaining + 2)
        return min(
            squared_error(series[start:end], []) + min_cost_from(end, n_remaining - 1)
            for end in ends
        )

    return min_cost_from(0, n_segments)


def test_change_points_cover_all_hours_at_minimum_cost(spark, awkward_dir):
    entries = parse_log_entries(awkward_dir)
    first_hour = min(record.ts for record in entries).replace(
        minute=0, second=0, microsecond=0
    )
    n_hours = (max(record.ts for record in entries) - first_hour) // HOUR + 1
    series = defaultdict(lambda: np.zeros(n_hours))
    for record in entries:
        series[record.row.service][(record.ts - first_hour) // HOUR] += (
            record.level == "ERROR"
        )

    segments = sorted(
        collect_rows(detect_error_change_points(read_log_lines(spark, awkward_dir)))
    )
    assert [row[:2] for row in segments] == list(product(sorted(series), range(1, 6)))
    for service, errors in series.items():
        _, _, starts, ends, means, costs = zip(
            *(row for row in segments if row[0] == service)
        )
        assert [*starts, first_hour + n_hours * HOUR] == [
            first_hour,
            *(end + HOUR for end in ends),
        ]
        breakpoints = [(start - first_hour) // HOUR for start in starts[1:]]
        assert means == pytest.approx(
            [segment.mean() for segment in np.split(errors, breakpoints)]
        )
        assert [*costs, squared_error(errors, breakpoints)] == pytest.approx(
            [min_segmentation_error(errors, 5)] * 6
        )


def test_short_series_is_split_into_one_hour_segments(spark):
    rows = make_numbered_lines([entry(level="ERROR"), entry(clock="12:00:00.000")])
    segments = detect_error_change_points(make_lines_df(spark, rows)).select(
        "segment_no", "mean_errors"
    )
    assert sorted(collect_rows(segments)) == [(1, 1.0), (2, 0.0), (3, 0.0)]


def test_correlation_is_independent_of_band_size(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(correlation, "SERVICES_PER_BAND", 1)
    expected = (
        create_duckdb_connection(awkward_dir)
        .sql(load_statement("service_error_correlation"))
        .fetchall()
    )
    actual = correlation.run_service_error_correlation(spark, awkward_dir)
    assert_same_rows(collect_rows(actual), expected)


def test_correlation_is_null_for_constant_or_too_short_series(spark):
    error_minutes = {"steady": [0, 1, 2], "rising": [1, 2, 2], "falling": [0, 0, 1]}
    rows = [
        row
        for file_id, (service, minutes) in enumerate(error_minutes.items())
        for row in make_numbered_lines(
            (entry(level="ERROR", clock=f"10:0{minute}:00.000") for minute in minutes),
            file_id=file_id,
            service=service,
        )
    ]
    result = collect_rows(
        correlation.service_error_correlation(make_lines_df(spark, rows))
    )
    assert len(result) == 6 * 6
    pairs = [("rising", "falling"), ("falling", "rising")]
    expected = [(*pair, lag, -1.0) for pair in pairs for lag in (0, 1)]
    assert_same_rows([row for row in result if row[3] is not None], expected)


def test_duplicate_file_detection_handles_hash_collisions(spark):
    contents = [
        ["a", "b"],
        ["b", "a"],
        ["a", None],
        ["b", "a"],
        ["a", ""],
        ["a", None],
        ["a", "b"],
    ]
    rows = [
        row
        for file_id, texts in enumerate(contents)
        for row in make_numbered_lines(texts, file_id=file_id)
    ]
    duplicates = find_duplicate_files(
        make_lines_df(spark, rows * 2), line_digest=F.lit(0)
    )
    assert_same_rows(collect_rows(duplicates), [(3, 1, 2), (5, 2, 2), (6, 0, 2)])


def test_lines_before_the_first_entry_are_quarantined(spark, tmp_path):
    rows = make_numbered_lines(["stray", None, entry()]) + make_numbered_lines(
        ["far below"], first=500_000
    )
    records = multiline_records(make_lines_df(spark, rows * 2), str(tmp_path))
    assert collect_rows(records) == [
        (1, 3, "INFO", 500_000, 2, entry() + "\nfar below")
    ]
    assert_same_rows(
        collect_rows(spark.read.parquet(str(tmp_path))), [(1, 1, "stray"), (1, 2, None)]
    )


def test_strict_time_check_quarantines_and_then_fails(spark, tmp_path):
    unmatched_line = entry("no instance", clock="noon")
    matched_line = entry(PATTERN_INSTANCE, clock="noon")
    unreadable_time_check(
        make_lines_df(spark, make_numbered_lines([unmatched_line])),
        str(tmp_path),
        strict=True,
    )
    with pytest.raises(UnreadableTimeError):
        unreadable_time_check(
            make_lines_df(spark, make_numbered_lines([matched_line])),
            str(tmp_path),
            strict=True,
        )
    assert collect_rows(spark.read.parquet(str(tmp_path)).select("line")) == [
        (matched_line,)
    ]


def test_export_is_valid_report_input(spark, small_dir, tmp_path):
    lines = read_log_lines(spark, small_dir)
    matches = export_matching_lines(lines, str(tmp_path))
    exported = read_logs(spark, str(tmp_path))
    assert_same_rows(collect_rows(exported), collect_rows(matches.select("line")))
    assert collect_rows(longest_matching_message(exported)) == collect_rows(
        longest_matching_message(lines)
    )


def test_export_overwrites_output_unless_pattern_is_invalid(spark, tmp_path):
    quoted_line = entry('say\t"hi" \\', "WARN")
    lines = make_lines_df(
        spark, make_numbered_lines([entry(PATTERN_INSTANCE), quoted_line])
    )
    export_matching_lines(lines, str(tmp_path))
    export_matching_lines(lines, str(tmp_path), "^say")
    with pytest.raises(ValueError, match="invalid"):
        export_matching_lines(lines, str(tmp_path), "*say")
    (part_file,) = tmp_path.glob("*/part-*")
    assert part_file.parent.name == "level=WARN"
    assert gzip.decompress(part_file.read_bytes()).decode() == quoted_line + "\n"


@pytest.mark.parametrize("batch_rows", [3, 50])
def test_error_context_is_independent_of_partitioning_and_batch_size(
    spark, small_dir, batch_rows
):
    expected = (
        create_duckdb_connection(small_dir)
        .sql(load_statement("error_context_lines"))
        .fetchall()
    )
    lines = read_log_lines(spark, small_dir).repartition(3, F.expr("line_no div 9"))
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        assert_same_rows(collect_rows(hits.error_context_lines(lines)), expected)


def test_multi_pattern_counts_are_correct_across_multiple_passes(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(saved_patterns, "REGEXES_PER_PASS", 5)
    counts = run_multi_pattern_counts(spark, awkward_dir, str(tmp_path))
    expected = (
        create_duckdb_connection(awkward_dir)
        .sql(load_statement("multi_pattern_counts"))
        .fetchall()
    )
    assert_same_rows(collect_rows(counts), expected)
    invalid_patterns = spark.read.parquet(str(tmp_path / "quarantine")).filter(
        "reason LIKE 'regex is %'"
    )
    assert_same_rows(
        collect_rows(invalid_patterns.select("regex")), zip([None, "(", "*x"])
    )
