"""Tests for jobs on small inputs with hand-computed schemas and rows, mostly boundary cases."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from typing import NamedTuple

import pytest

from loglathe.cli import discover_jobs
from tests.support import (
    DAY,
    PATTERN_INSTANCE,
    Line,
    assert_same_rows,
    format_schema,
    entry,
    collect_rows,
    write_test_tables,
)

JOBS = discover_jobs()
NEXT_DAY = date(2025, 1, 11)
OLD_DAY = date(2024, 12, 1)
OTHER_MARK = "A5f" * 5
THIRD_MARK = "bf1" * 5
EMOJI = "\N{GRINNING FACE}"


class Example(NamedTuple):
    lines: list[Line]
    columns: str
    rows: list[tuple]
    other_tables: dict = {}
    where: str = "true"


def at(clock: str, day: date = DAY) -> datetime:
    return datetime.fromisoformat(f"{day} {clock}")


def log(
    message="ok", level="INFO", clock="10:00:00.000", logger="app.A", **columns
) -> Line:
    """Build a log entry. Its line number defaults to its position in the example."""
    return raw(entry(message, level, clock, logger=logger), **columns)


def error(clock="10:00:00.000", message=PATTERN_INSTANCE, **columns) -> Line:
    return log(message, "ERROR", clock, **columns)


def raw(line, line_no=None, **columns) -> Line:
    return Line(line_no=line_no, line=line, **columns)


def resent(line: Line) -> list[Line]:
    return [line._replace(line_no=line.line_no or 900)] * 2


def make_request_lines(
    request_id, parent_id, start_s, end_s=None, status=200, **columns
) -> list[Line]:
    messages = [
        f"begin req={request_id} parent={parent_id} route=/r",
        f"end req={request_id} status={status}",
    ]
    events = [
        (message, second)
        for message, second in zip(messages, (start_s, end_s))
        if second is not None
    ]
    return [
        log(message, clock=f"10:00:{second:02d}.000", **columns)
        for message, second in events
    ]


def saved(save_id, line, kind="levels", interval_s=2, day=OLD_DAY) -> tuple:
    return save_id, "shop", "shop-1", day, kind, interval_s, line


def make_ticket(incident_id, start, end, service="shop") -> tuple:
    return incident_id, service, at(start), end and at(end), None


def make_shipped_line(host, clock, lag_ms, **columns) -> Line:
    return log(
        clock=clock,
        host=host,
        shipped_at=at(clock) + timedelta(0, 0, 0, lag_ms),
        **columns,
    )


TIME_SERIES_EXAMPLES = {
    "dated_level_distribution": Example(
        [
            *resent(log(PATTERN_INSTANCE, clock="23:59:58.000")),
            log(PATTERN_INSTANCE * 4, clock="23:59:59.999", host=None),
            log(PATTERN_INSTANCE, clock="00:00:00.000", log_date=NEXT_DAY, host=None),
            log(PATTERN_INSTANCE, "TRACE"),
            log("ae0" * 4),
        ],
        "service string, interval_start timestamp_ntz, level string, n bigint, n_hosts bigint",
        [
            ("shop", at("23:59:58"), "INFO", 2, 1),
            ("shop", at("00:00", NEXT_DAY), "INFO", 1, 0),
        ],
    ),
    "dense_level_timeline": Example(
        [
            *resent(error("00:00:01.999")),
            log(PATTERN_INSTANCE, "WARN", "23:59:59.999"),
            error("24:00:00.000"),
        ],
        "bucket bigint, clock string, n_debug bigint, n_info bigint, n_warn bigint, "
        "n_error bigint, errors_so_far bigint",
        [
            (0, "00:00:00", 0, 0, 0, 2, 2),
            (1, "00:00:02", 0, 0, 0, 0, 2),
            (43_199, "23:59:58", 0, 0, 1, 0, 2),
        ],
        where="bucket NOT BETWEEN 2 AND 43198",
    ),
    "multi_resolution_counts": Example(
        [log(PATTERN_INSTANCE, clock="25:00:59.999"), error("25:01:00.000")],
        "interval_s int, bucket bigint, level string, n bigint, level_share double",
        [(2, 45_029, "INFO", 1, 1.0), (2, 45_030, "ERROR", 1, 1.0)]
        + [(60, 1_500, "INFO", 1, 1.0), (60, 1_501, "ERROR", 1, 1.0)]
        + [(600, 150, "INFO", 1, 0.5), (600, 150, "ERROR", 1, 0.5)]
        + [(3_600, 25, "INFO", 1, 0.5), (3_600, 25, "ERROR", 1, 0.5)],
    ),
    "top_error_intervals": Example(
        [
            *(error(f"00:00:0{second}.000") for second in (8, 6, 4, 2, 0)),
            *resent(error("01:00:10.000")),
        ],
        "service string, log_date date, place int, bucket bigint, interval_start string, n bigint",
        [("shop", DAY, 1, 1_805, "00:10", 2)]
        + [
            ("shop", DAY, bucket + 2, bucket, f"00:0{2 * bucket}", 1)
            for bucket in range(4)
        ],
    ),
    "peak_interval_lines": Example(
        [
            *(error(f"00:00:{2 * bucket:02d}.000") for bucket in range(10)),
            *resent(error("00:01:00.000")),
        ],
        "bucket bigint, n bigint, file_id bigint, line_no bigint, service string, log_date date, "
        "message string",
        [
            (bucket, 1, 1, bucket + 1, "shop", DAY, PATTERN_INSTANCE)
            for bucket in range(9)
        ]
        + [(30, 2, 1, 900, "shop", DAY, PATTERN_INSTANCE)] * 2,
    ),
    "error_bursts": Example(
        [*resent(error("23:59:58.000"))]
        + [
            error(clock, log_date=NEXT_DAY)
            for clock in ("00:00:01.999", "00:00:04.000")
        ],
        "service string, burst_start timestamp_ntz, burst_end timestamp_ntz, n bigint, "
        "peak_n bigint, peak_start timestamp_ntz",
        [
            ("shop", at("23:59:58"), at("00:00:02", NEXT_DAY), 2, 1, at("23:59:58")),
            (
                "shop",
                (start := at("00:00:04", NEXT_DAY)),
                at("00:00:06", NEXT_DAY),
                1,
                1,
                start,
            ),
        ],
    ),
    "sliding_error_rate": Example(
        [*resent(error("10:00:59.999")), log(clock="10:04:00.000")],
        "service string, window_start timestamp_ntz, n bigint, n_errors bigint, "
        "n_matching_errors bigint, error_share double",
        [("shop", at(f"09:5{minute}"), 1, 1, 1, 1.0) for minute in (6, 7, 8, 9)]
        + [("shop", at("10:00"), 2, 1, 1, 0.5)]
        + [("shop", at(f"10:0{minute}"), 1, 0, 0, 0.0) for minute in (1, 2, 3, 4)],
    ),
    "error_spikes": Example(
        [error("08:00:00.000")] * 60
        + [error("09:00:00.000")] * 6
        + [error("09:01:00.000")] * 5
        + [error("12:00:00.000")] * 4,
        "service string, minute_start timestamp_ntz, n bigint, baseline_mean double, "
        "baseline_sd double",
        [
            ("shop", at("08:00"), 60, 0.0, 0.0),
            ("shop", at("09:01"), 5, 0.1, math.sqrt(0.59)),
        ],
    ),
    "service_error_correlation": Example(
        [error(), error("10:01:00.000", service="pay"), log(clock="10:02:00.000")],
        "leader string, follower string, lag_minutes int, correlation double",
        [("shop", "pay", 0, -0.5), ("pay", "shop", 0, -0.5)]
        + [("shop", "pay", 1, 1.0), ("pay", "shop", 1, None)],
        where="lag_minutes < 2",
    ),
    "day_over_day_change": Example(
        [log(), log(), *resent(log(log_date=NEXT_DAY))]
        + [log(logger="B", log_date=date(2025, 1, 13))],
        "service string, logger string, level string, log_date date, n bigint, n_before bigint, "
        "growth double",
        [
            ("shop", "app.A", "INFO", NEXT_DAY, 1, 2, -0.5),
            ("shop", "app.A", "INFO", date(2025, 1, 12), 0, 1, -1.0),
            ("shop", "B", "INFO", date(2025, 1, 13), 1, 0, None),
        ],
    ),
    "count_history_rollup": Example(
        [
            *resent(log(PATTERN_INSTANCE, clock="10:59:59.999")),
            log(PATTERN_INSTANCE, "TRACE"),
        ],
        "service string, log_date date, hour_no bigint, level string, n bigint, origin string",
        [("shop", DAY, 10, "INFO", 1, "fresh")]
        + [
            ("shop", OLD_DAY, 0, "WARN", 3, "saved"),
            ("shop", OLD_DAY, 1, "WARN", 4, "saved"),
        ],
        {
            "saved_counts": [saved(1, "0\tWARN\t99"), saved(3, "0\tWARN\t99", day=DAY)]
            + [
                saved(2, line)
                for line in ("1799\tWARN\t3", "1799\tWARN\t3", "1800\tWARN\t4", "x")
            ]
        },
    ),
    "stream_late_line_split": Example(
        [
            *resent(log(shipped_at=at("10:11:00"))),
            log(shipped_at=at("10:11:00.000001")),
        ],
        "service string, minute_start timestamp_ntz, level string, n_on_time bigint, n_late bigint",
        [("shop", at("10:00"), "INFO", 1, 1)],
    ),
}

SEARCH_EXAMPLES = {
    "pattern_instances": Example(
        [log("ae0" * 19), *resent(log(EMOJI + "ae0" * 20)), log("ae0" * 4)],
        "file_id bigint, line_no bigint, instance_no int, level string, start_pos int, "
        "instance string",
        [
            (1, 1, 1, "INFO", 1, PATTERN_INSTANCE * 3),
            (1, 900, 1, "INFO", 3, PATTERN_INSTANCE * 3),
        ]
        + [(1, 900, 2, "INFO", 48, PATTERN_INSTANCE)],
    ),
    "longest_instance_messages": Example(
        [
            log(f"{PATTERN_INSTANCE} {PATTERN_INSTANCE} {PATTERN_INSTANCE}"),
            *resent(log(PATTERN_INSTANCE * 2)),
            log(PATTERN_INSTANCE * 2 + EMOJI),
        ],
        "level string, instance_length bigint, n bigint, min_length bigint, max_length bigint",
        [("INFO", 30, 3, 30, 32)],
    ),
    "instance_spread": Example(
        [
            log(
                f"{PATTERN_INSTANCE} {PATTERN_INSTANCE}",
                file_id=2,
                service="pay",
                host=None,
            ),
            *resent(error()),
            log(PATTERN_INSTANCE, clock="09:00:00.000", log_date=NEXT_DAY),
        ],
        "instance string, n bigint, n_errors bigint, n_hosts bigint, n_services bigint, "
        "first_ts timestamp_ntz, last_ts timestamp_ntz, first_service string",
        [(PATTERN_INSTANCE, 3, 1, 1, 2, at("10:00"), at("09:00", NEXT_DAY), "shop")],
    ),
    "instance_link_groups": Example(
        [
            error(message=f"{THIRD_MARK} {instance}")
            for instance in (PATTERN_INSTANCE, OTHER_MARK)
        ]
        + [
            error(message=PATTERN_INSTANCE * 2),
            log(f"{PATTERN_INSTANCE} {PATTERN_INSTANCE * 2}"),
        ],
        "instance string, group_id string, group_size bigint",
        [
            (instance, OTHER_MARK, 3)
            for instance in (PATTERN_INSTANCE, OTHER_MARK, THIRD_MARK)
        ]
        + [(PATTERN_INSTANCE * 2, PATTERN_INSTANCE * 2, 1)],
    ),
    "longest_messages": Example(
        [
            *[log(f"{PATTERN_INSTANCE}x")] * 10,
            *resent(log(PATTERN_INSTANCE + EMOJI)),
            log("x" * 99),
        ],
        "level string, place int, file_id bigint, line_no bigint, message_length bigint, "
        "message string",
        [("INFO", 1, 1, 900, 17, PATTERN_INSTANCE + EMOJI)]
        + [
            ("INFO", line_no + 1, 1, line_no, 16, f"{PATTERN_INSTANCE}x")
            for line_no in range(1, 10)
        ],
    ),
    "message_length_histogram": Example(
        [log(""), log("x" * 9), *resent(log("x" * 8 + EMOJI)), log(PATTERN_INSTANCE)],
        "level string, has_match boolean, bin_start bigint, n bigint, share_so_far double",
        [
            ("INFO", False, 0, 2, 0.5),
            ("INFO", False, 10, 2, 1.0),
            ("INFO", True, 10, 1, 1.0),
        ],
    ),
    "match_rate_subtotals": Example(
        [*resent(log(PATTERN_INSTANCE)), log("x" * 99), log(level="WARN"), raw(None)],
        "service string, log_date date, level string, n bigint, n_matching bigint, "
        "match_share double, max_length bigint",
        [
            (service, day, *totals)
            for service in ("shop", None)
            for day in (DAY, None)
            for totals in [("INFO", 3, 2, 2 / 3, 15), ("WARN", 1, 0, 0.0, None)]
            + [(None, 4, 2, 0.5, 15)]
        ],
    ),
    "error_context_lines": Example(
        [raw(f"line {line_no}", line_no) for line_no in (*range(1, 9), 12, 17, 18)]
        + [
            *resent(error(line_no=10)),
            raw(None, 11),
            error(line_no=14),
            raw("x", 10, file_id=2),
        ],
        "file_id bigint, line_no bigint, distance int, line string",
        [
            (1, line_no, distance, f"line {line_no}")
            for line_no, distance in [(7, 3), (8, 2), (12, 2), (17, 3)]
        ]
        + [(1, 10, 0, error().line), (1, 11, 1, None), (1, 14, 0, error().line)],
    ),
    "multi_pattern_counts": Example(
        [
            log("x" * 50_000 + " timeout"),
            log("y" * 60_000),
            log("a.b timeout"),
            log("aXb"),
        ],
        "pattern_id bigint, level string, n bigint, max_length bigint",
        [(0, "INFO", 2, 50_008), (1, "INFO", 4, 60_000)]
        + [(2, "INFO", 1, 11), (3, "INFO", 1, 60_000)],
        {
            "search_patterns": [
                (pattern_id, None, regex)
                for pattern_id, regex in enumerate(
                    [
                        r"^(.|\s)*timeout",
                        "",
                        r"^(a|y)+\Q.b",
                        r"(?xi) \A(Y|zz)+ \z # all y",
                        "(a)*(",
                    ]
                )
            ]
        },
        where="level = 'INFO'",
    ),
}

DIAGNOSTIC_EXAMPLES = {
    "message_templates": Example(
        [
            log(f"got x1 {PATTERN_INSTANCE}!"),
            *resent(log(f"got 22 {PATTERN_INSTANCE}!", clock="11:00:00.000")),
            log(""),
        ],
        "level string, template string, n bigint, n_variants bigint, first_ts timestamp_ntz, "
        "last_ts timestamp_ntz",
        [
            ("INFO", "got <N> <P>!", 2, 2, at("10:00"), at("11:00")),
            ("INFO", "", 1, 1, at("10:00"), at("10:00")),
        ],
    ),
    "new_message_templates": Example(
        [log("old 1"), log("new 1", service="pay"), log("calm", log_date=NEXT_DAY)]
        + [
            log(message, "WARN", log_date=NEXT_DAY)
            for message in ("old 2", "new 3", "new 2")
        ],
        "service string, template string, n bigint, first_ts timestamp_ntz, example string",
        [("shop", "new <N>", 2, at("10:00", NEXT_DAY), "new 3")],
    ),
    "repeated_message_runs": Example(
        [
            log(clock="10:00:05.000"),
            raw("junk"),
            log(),
            log(level="WARN"),
            *resent(log()),
        ],
        "file_id bigint, first_line_no bigint, last_line_no bigint, level string, logger string, "
        "message string, n bigint, span_ms bigint",
        [(1, 1, 3, "INFO", "app.A", "ok", 2, 5_000)],
    ),
    "multiline_records": Example(
        [raw("stray"), log(), raw(None), *resent(raw("\tat x"))],
        "file_id bigint, line_no bigint, level string, last_line_no bigint, n_lines bigint, "
        "record_text string",
        [(1, 2, "INFO", 900, 3, f"{entry()}\n\n\tat x")],
    ),
    "exception_signatures": Example(
        [
            error(),
            *map(raw, ["a.OuterException: x", "\tat a.b(A)", "Caused by: a.RootError"]),
        ]
        + [
            raw("\tat c.d(C)"),
            raw("\tat e.f(E)"),
            error(host=None),
            raw("a.BareException"),
        ]
        + [error(), raw("\tat g.h(G)")],
        "service string, root_class string, top_frame string, n bigint, n_hosts bigint, "
        "first_date date",
        [
            ("shop", "a.RootError", "c.d", 1, 1, DAY),
            ("shop", "a.BareException", "", 1, 0, DAY),
        ],
    ),
    "logger_tree_counts": Example(
        [log("é", "WARN", logger="a"), *resent(log("x", "ERROR", logger="a.B"))],
        "prefix string, depth int, n bigint, n_own bigint, n_warn bigint, n_error bigint, "
        "n_bytes bigint",
        [("a", 1, 2, 1, 1, 1, 65), ("a.B", 2, 1, 1, 0, 1, 33)],
    ),
    "frequent_logger_sets": Example(
        [
            error(clock, logger=name)
            for clock in ("10:00:59.999", "10:01:00.000")
            for name in "aB"
        ]
        + [error("10:01:30.000", logger="c"), error("10:02:00.000"), error(host=None)],
        "loggers string, set_size int, n bigint, support double",
        [("B a", 2, 2, 2 / 3)],
    ),
    "warning_before_error": Example(
        [log("loses", "WARN"), log("wins", "WARN"), error(), error("10:01:00.000")]
        + [error("10:01:00.001"), log(level="WARN", host=None), error(host=None)],
        "file_id bigint, line_no bigint, host string, ts timestamp_ntz, warn_logger string, "
        "warn_message string, lead_ms bigint",
        [
            (1, 3, "shop-1", at("10:00"), "app.A", "wins", 0),
            (1, 4, "shop-1", at("10:01"), "app.A", "wins", 60_000),
            (1, 5, "shop-1", at("10:01:00.001"), None, None, None),
            (1, 7, None, at("10:00"), None, None, None),
        ],
    ),
    "host_silences": Example(
        [log(), log(clock="10:30:00.000"), log(clock="11:00:00.001")]
        + [log(clock="12:00:00.001", host=None)],
        "host string, silent_from timestamp_ntz, resumed_at timestamp_ntz, silent_ms bigint",
        [
            ("shop-1", at("10:30"), at("11:00:00.001"), 1_800_001),
            ("shop-1", at("11:00:00.001"), None, 3_600_000),
        ],
    ),
    "outlier_hosts": Example(
        [*resent(error(host="a")), error(host="b"), log(host="b"), log(host=None)]
        + [log(service="pay")],
        "service string, host string, n bigint, n_errors bigint, peer_share double, z_score double",
        [("shop", "a", 1, 1, 0.5, 1.0), ("shop", "b", 2, 1, 1.0, None)]
        + [("pay", "shop-1", 1, 0, None, None)],
    ),
    "request_latency": Example(
        [
            *make_request_lines("a", "none", 0, 0),
            *make_request_lines("b", "none", 0, 2, 503),
        ]
        + [
            *make_request_lines("c", "none", 5, 4, 500),
            *make_request_lines("d", "none", 0),
        ],
        "service string, route string, n bigint, n_unfinished bigint, n_failed bigint, "
        "p50_ms bigint, p99_ms bigint",
        [("shop", "/r", 4, 2, 1, 0, 2_000)],
    ),
    "request_call_trees": Example(
        [
            make_request_lines(*edge, 0)[0]
            for edge in [("a", "none"), "ba", "cb", "dz", "ee", "fe", "ba"]
        ],
        "request_id string, root_id string, depth bigint, tree_size bigint, orphaned boolean",
        [(request_id, "a", depth, 3, False) for depth, request_id in enumerate("abc")]
        + [("d", "d", 0, 1, True), ("e", *[None] * 4), ("f", *[None] * 4)],
    ),
    "failure_origins": Example(
        [
            *make_request_lines("a", "none", 0, 1, 500),
            *make_request_lines("b", "a", 0, 1, 502, service="pay"),
        ]
        + [
            *make_request_lines("c", "b", 0, 1),
            *make_request_lines("d", "d", 0, 1, 500, service="loop"),
        ],
        "service string, n_failed bigint, n_own bigint, n_inherited bigint",
        [("shop", 1, 0, 1), ("pay", 1, 1, 0), ("loop", 1, 1, 0)],
    ),
    "call_path_profile": Example(
        [
            *make_request_lines("a", "none", 10, 30),
            *make_request_lines("b", "a", 5, 14, service="pay"),
        ]
        + [
            *make_request_lines("c", "a", 12, 16, service="pay"),
            *make_request_lines("d", "a", 28, 40),
        ]
        + [
            *make_request_lines("e", "c", 13, service="pay"),
            *make_request_lines("f", "e", 1),
            *make_request_lines("g", "g", 0, 9),
        ],
        "call_path string, n bigint, n_unfinished bigint, total_ms bigint, self_ms bigint",
        [("shop", 2, 0, 32_000, 24_000), ("shop;pay", 3, 1, 13_000, 13_000)]
        + [("shop;pay;shop", 1, 1, 0, 0)],
    ),
    "incident_impact": Example(
        [
            log(),
            *resent(error("10:30:00.000")),
            error("11:00:00.000", "plain", host=None),
        ],
        "incident_id bigint, n bigint, n_errors bigint, n_matching_errors bigint, n_hosts bigint, "
        "first_error_ts timestamp_ntz",
        [
            (1, 2, 1, 1, 1, at("10:30")),
            (2, 1, 1, 0, 0, at("11:00")),
            (3, 0, 0, 0, 0, None),
        ],
        {
            "incidents": [
                make_ticket(1, "10", "11"),
                make_ticket(2, "11", None),
                make_ticket(3, "12", "09"),
            ]
        },
    ),
    "unticketed_spikes": Example(
        [
            error(f"{minute}:00.000")
            for minute in ("03:09", "05:10", "07:49", "09:50", "23:00")
        ]
        * 5,
        "service string, minute_start timestamp_ntz, n bigint, baseline_mean double, "
        "baseline_sd double",
        [("shop", at("05:10"), 5, 0.0, 0.0), ("shop", at("07:49"), 5, 0.0, 0.0)],
        {
            "incidents": [
                make_ticket(1, "02", "03"),
                make_ticket(2, "04", "05"),
                make_ticket(3, "08", "09"),
            ]
            + [make_ticket(4, "10", None), make_ticket(5, "00", None, "pay")]
        },
    ),
    "pattern_alert_backtest": Example(
        [
            *resent(error("10:00:45.000")),
            *[error("10:02:00.000")] * 3,
            error("11:01:00.000"),
        ],
        "pattern_id bigint, threshold int, n_alarms bigint, n_false bigint, n_detected bigint, "
        "n_missed bigint, mean_delay_s double",
        [
            (1, 1, 3, 2, 2, 1, 105.0),
            (1, 3, 1, 0, 2, 1, 105.0),
            (1, 10, 0, 0, 0, 3, None),
        ],
        {
            "search_patterns": [(1, None, "ae0"), (2, None, "(")],
            "incidents": [
                make_ticket(1, "10:00:30", None),
                make_ticket(2, "10:02", "10:03"),
            ]
            + [make_ticket(3, "09:00", "10:00")],
        },
    ),
    "sequence_surprise": Example(
        [log(logger=name) for name in "ABA"]
        + [log(logger=name, file_id=2, log_date=NEXT_DAY) for name in "ABCA"],
        "file_id bigint, line_no bigint, previous_line_no bigint, surprise double",
        [(2, 5, 4, math.log(2)), (2, 6, 5, math.log(4)), (2, 7, 6, math.log(3))],
    ),
}

AUDIT_EXAMPLES = {
    "shipping_lag_by_host": Example(
        [make_shipped_line("a", "10:00:00.000", lag_ms) for lag_ms in (-0.5, 0, 7, 900)]
        + resent(make_shipped_line(None, "10:00:00.000", 3)),
        "host string, n bigint, n_ahead bigint, p50_ms bigint, p99_ms bigint, max_ms bigint",
        [("a", 4, 1, 0, 900, 900), (None, 1, 0, 3, 3, 3)],
    ),
    "host_clock_offsets": Example(
        [
            make_shipped_line(host, "10:00:00.000", lag_ms)
            for host in "ab"
            for lag_ms in (200, 3_600_000)
        ]
        + [
            make_shipped_line("ahead", "10:00:00.000", 200 - 90_000),
            make_shipped_line(None, "10:00:00.000", 0),
        ],
        "host string, n bigint, offset_ms double",
        [("a", 2, 0.0), ("b", 2, 0.0), ("ahead", 1, 90_000.0)],
    ),
    "clock_corrected_timeline": Example(
        [
            make_shipped_line(None, "00:00:00.000", -9),
            *resent(make_shipped_line("a", "00:01:00.000", -90_000)),
        ]
        + [make_shipped_line("a", "00:01:00.000", -300_001)],
        "seq bigint, file_id bigint, line_no bigint, service string, host string, "
        "ts timestamp_ntz, offset_ms bigint, corrected_ts timestamp_ntz, line string",
        [
            (
                seq,
                1,
                line_no,
                "shop",
                "a",
                at("00:01"),
                90_000,
                at("23:59:30", date(2025, 1, 9)),
                text,
            )
            for seq, line_no, text in zip(
                (1, 2), (4, 900), [entry(clock="00:01:00.000")] * 2
            )
        ]
        + [
            (
                3,
                1,
                1,
                "shop",
                None,
                at("00:00"),
                0,
                at("00:00"),
                entry(clock="00:00:00.000"),
            )
        ],
    ),
    "file_completeness_audit": Example(
        [*resent(raw(None, 2)), raw("x", 64), raw("x", 65)],
        "file_id bigint, expected bigint, received bigint, resent bigint, missing bigint, "
        "gaps array<string>",
        [(1, 70, 3, 1, 67, ["1-1", "3-63", "66-70"]), (2, None, 0, 0, 0, [])],
        {
            "file_notices": [
                (file_id, revision, at("12"), state, "/logs/a", line_count)
                for file_id, revision, state, line_count in [
                    (1, 1, "closed", 9),
                    (1, 2, "closed", 70),
                ]
                + [(1, 3, "closed", None), (1, 4, "open", 99), (2, 1, "open", 5)]
            ]
        },
    ),
    "line_quality_audit": Example(
        [
            *map(raw, [None, " \t", "\tat x", "a.BadError", "WARN - x", "x"]),
            *resent(log()),
        ],
        "service string, log_date date, line_class string, n_rows bigint, n_lines bigint",
        [
            ("shop", DAY, line_class, 1, 1)
            for line_class in ("missing", "blank", "loose", "other")
        ]
        + [("shop", DAY, "stack", 2, 2), ("shop", DAY, "entry", 2, 1)],
    ),
    "grammar_disagreements": Example(
        [
            *resent(log(f"saw {error().line}")),
            raw("WARN - x"),
            raw(None),
            raw("", file_id=2),
        ],
        "timed_level string, untimed_level string, error_hit boolean, n bigint, n_files bigint",
        [("ERROR", "INFO", True, 2, 1), ("none", "WARN", False, 1, 1)]
        + [("none", "none", False, 2, 2)],
    ),
    "unreadable_time_check": Example(
        [*resent(error("noon")), error("25:0:0.5x"), error("noon", "x")]
        + [log(PATTERN_INSTANCE, clock="1:2:3,4")],
        "file_id bigint, line_no bigint, report string, time_text string",
        [(1, 900, "level_distribution", "noon"), (1, 900, "error_interval", "noon")]
        + [(1, 5, "level_distribution", "1:2:3,4")],
    ),
    "level_count_inflation": Example(
        [
            *resent(log(line_no=1)),
            log(line_no=1, file_id=2),
            log("other", line_no=1, file_id=3),
        ],
        "level string, n_reported bigint, n_resent bigint, n_recopied bigint, n_logged bigint",
        [("INFO", 4, 1, 1, 2)],
    ),
    "rerun_differences": Example(
        [],
        "service string, host string, log_date date, kind string, interval_s int, save_id bigint, "
        "previous_save_id bigint, bucket bigint, level string, n_before bigint, n bigint",
        [
            ("shop", "shop-1", OLD_DAY, "errors", 2, *difference)
            for difference in [(5, 1, 8, "ERROR", None, 0)]
            + [(10**6, 5, 7, "ERROR", 3, None), (10**6, 5, 8, "ERROR", 0, None)]
        ],
        {
            "saved_counts": [saved(1, "7\t3", "errors")] * 2
            + [saved(5, line, "errors") for line in ("7\t1", "007\t2", "8\t0")]
            + [
                saved(10**6, None, "errors"),
                saved(9, "7\t9", "errors", 0),
                saved(3, "7\tINFO\t1"),
            ]
        },
    ),
}
EXAMPLES = TIME_SERIES_EXAMPLES | SEARCH_EXAMPLES | DIAGNOSTIC_EXAMPLES | AUDIT_EXAMPLES


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, since jobs on small tables are mostly idle."""

    def run_example(job, data_dir):
        example = EXAMPLES[job]
        lines = [
            row._replace(line_no=row.line_no or position)
            for position, row in enumerate(example.lines, 1)
        ]
        result_df = JOBS[job](
            spark, write_test_tables(data_dir, log_lines=lines, **example.other_tables)
        )
        return format_schema(result_df), collect_rows(result_df.filter(example.where))

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    jobs = [item.callspec.params["job"] for item in selected_tests]
    with ThreadPoolExecutor(6) as pool:
        return {
            job: pool.submit(run_example, job, tmp_path_factory.mktemp(job))
            for job in jobs
        }


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_returns_expected_schema_and_rows(results, job):
    schema, rows = results[job].result()
    assert schema == EXAMPLES[job].columns
    assert_same_rows(rows, EXAMPLES[job].rows)
