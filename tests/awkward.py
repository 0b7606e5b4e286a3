"""Generators for small test tables with a high density of edge cases.

All text here, including the deliberately corrupted lines, is synthetic.
"""

import random
from datetime import date, datetime, time, timedelta

from loglathe.functions.patterns import DEFAULT_PATTERN
from tests.support import PATTERN_INSTANCE, Line, entry

# One day is missing, and on the 9th many time zones skip the hour after 02:00 for DST.
DAYS = [date(2025, 3, 6), date(2025, 3, 8), date(2025, 3, 9), date(2025, 3, 10)]
BUSY_TIMES = [time(0, 0), time(2, 29), time(2, 39), time(3, 0), time(23, 58)]
SERVICES = ["shop", "shop", "shop", "mail", "a/b=c é", ""]
HOSTS = ["one", "one", "two", "three", "", None]
LOGGERS = [
    "app.A",
    "app.A",
    "app.web.B$",
    "app",
    ".x..y.",
    "é.Ü",
    "\N{GRINNING FACE}",
    "\uffee",
]
THREADS = ["main", "main", "main", "web-1", "", "a] b", "INFO - x", "[w] WARN"]
LEVELS = ["ERROR", "ERROR", "ERROR", "WARN", "WARN", "INFO", "INFO", "DEBUG", "TRACE"]
PATTERN_INSTANCES = [
    PATTERN_INSTANCE,
    "K7m" * 6,
    "bf1" * 15,
    "cg2" * 19,
    "ae0" * 20,
    "A5f" * 4,
]
PATTERN_INSTANCES += [f"{letter}5f" * 5 for letter in "BCDFGHJLMNOPQRSTUVXYZ"]
FRAGMENTS = [
    *("INFO", "ERROR", "WARN", "DEBUG", "TRACE", "error"),
    *(" [", "] ", "] ERROR", "] INFO", "[", "]"),
    *(
        "- ",
        " - ",
        "-",
        " ",
        "  ",
        "\t",
        "\x0b",
        "\x85",
        "\u2028",
        "\u2029",
        "\n",
        "\r",
        "\r\n",
    ),
    *(
        "x",
        "Y",
        "é",
        "\N{GRINNING FACE}",
        '"',
        "\\",
        "7",
        "10:00:00.000",
        "1:2:3.4",
        PATTERN_INSTANCE,
    ),
]
EDGE_CASE_TIMES = [
    *(
        "25:00:00.000",
        "1:2:3.4",
        " \x0b10:00:60.5 later",
        "noon",
        "",
        "10:00:00,000",
        "10:00:00",
    ),
    *(
        "2147483647:00:00.000",
        "2147483648:00:00.000",
        "00:00:00.0000000000001",
        "１0:00:00.000",
    ),
]
TRACE_LINES = [
    *(
        "lib.FooException: no",
        "lib.FooException",
        "Caused by: a.B$Error: x",
        "Caused by: none",
    ),
    *(
        "\tat a.b(B.java:1)",
        "\tat c.d(D.java)",
        "\tat (",
        "\t... 3 more",
        "lib.FooExceptional",
    ),
    *("", " \t", None),
]


def make_fuzzed_line(rng: random.Random) -> str:
    """Build a line from random fragments of log syntax."""
    return "".join(rng.choices(FRAGMENTS, k=rng.randrange(14)))


def tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    return {
        "log_lines": _make_log_lines(rng),
        "file_notices": _make_file_notices(rng),
        "saved_counts": _make_saved_counts(rng),
        "search_patterns": _make_search_patterns(),
        "report_settings": _make_report_settings(),
        "incidents": _make_incidents(rng),
    }


def _random_timestamp(rng: random.Random, day: date) -> datetime:
    offset_ms = rng.choice(
        [0, 0, 1, 1999, 2000, 4000, 30_000, 30_001, 60_000, 60_001, 119_999]
    )
    if rng.random() < 0.3:
        offset_ms = rng.randrange(120_000)
    return datetime.combine(day, rng.choice(BUSY_TIMES)) + timedelta(
        milliseconds=offset_ms
    )


def _random_message(rng: random.Random) -> str:
    def random_request_id() -> str:
        return "none" if rng.random() < 0.1 else f"r{rng.randrange(150)}"

    return rng.choice(
        [
            f"took {rng.randrange(3)} ms a1b {rng.choice(PATTERN_INSTANCES)}",
            f"\N{GRINNING FACE} {rng.choice(PATTERN_INSTANCES[:8])}, {rng.choice(PATTERN_INSTANCES[:8])} ",
            f"{rng.choice(PATTERN_INSTANCES)} - tail",
            PATTERN_INSTANCE,
            "",
            make_fuzzed_line(rng),
            f"begin req={random_request_id()} parent={random_request_id()} route=/{rng.choice('ab')}",
            f"begin req={random_request_id()}"
            + rng.choice(["", f" parent={random_request_id()}", " parent=-"]),
            f"end req={random_request_id()}"
            + rng.choice([" status=200", " status=503", " status=5x", ""]),
        ]
    )


def _file(rng: random.Random, file_id: int, n_lines: int) -> list[Line]:
    rows = []
    line_no = rng.choice([0, 0, -3, 50, 65_500])
    service = rng.choice(SERVICES)
    host = rng.choice(HOSTS)
    day = rng.choice(DAYS)
    entry_fields = {}
    for _ in range(n_lines):
        line_no += (
            140_000 if rng.random() < 0.002 else rng.choice([1] * 12 + [2, 5, 70])
        )
        if rng.random() < 0.02:
            service = rng.choice(SERVICES)
            host = rng.choice(HOSTS)
            day = rng.choice(DAYS)
        if not entry_fields or rng.random() < 0.8:
            entry_fields = {
                "message": _random_message(rng),
                "level": rng.choice(LEVELS),
                "logger": rng.choice(LOGGERS),
            }
        event_time = _random_timestamp(rng, day)
        time_str = event_time.time().isoformat("milliseconds")
        in_stack_trace = bool(rows) and rows[-1].line in TRACE_LINES
        candidates = [
            entry(clock=time_str, thread=rng.choice(THREADS), **entry_fields),
            entry(clock=rng.choice(EDGE_CASE_TIMES), **entry_fields),
            make_fuzzed_line(rng),
            rng.choice(TRACE_LINES),
        ]
        (text,) = rng.choices(candidates, [20, 1, 1, 60 if in_stack_trace else 2])
        lag_us = rng.choice(
            [-1500, 0, 999, 5_000_000, 660_000_000, 660_000_001, 90_000_000_000]
        )
        shipped_at = event_time + timedelta(microseconds=lag_us)
        rows.append(Line(file_id, line_no, service, host, day, shipped_at, text))
    return rows


def _make_log_lines(rng: random.Random) -> list[Line]:
    files = {
        file_id: _file(rng, file_id, rng.randrange(1, 120)) for file_id in range(-2, 28)
    }
    files[28] = _file(rng, 28, 1000)
    files[30] = [row._replace(file_id=30, host="copy") for row in files[3]]
    files[31] = [row._replace(file_id=31) for row in files[3]]
    files[32] = [row._replace(file_id=32) for row in files[3][1:]]
    for file_id, text in {33: None, 34: "", 35: None}.items():
        files[file_id] = [files[3][0]._replace(file_id=file_id, line=text)]
    rows = [row for file in files.values() for row in file]
    rows += (
        rng.choices(rows, k=300)
        + [next(row for row in rows if PATTERN_INSTANCE in (row.line or ""))] * 50
    )
    rng.shuffle(rows)
    return rows


def _make_file_notices(rng: random.Random) -> list[tuple]:
    rows = [
        (
            file_id,
            revision,
            _random_timestamp(rng, rng.choice(DAYS)),
            rng.choice(["open", "closed", "closed", "removed", "Removed"]),
            f"/logs/{file_id}.{revision}.log",
            rng.choice([None, -1, 0, 1, 63, 64, 200]),
        )
        for file_id in range(5, 50)
        for revision in rng.sample(range(-1, 9), rng.randrange(1, 6))
    ]
    return rows + rng.choices(rows, k=30)


def _make_saved_counts(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(600):
        kind = rng.choice(["levels", "levels", "errors", "Levels"])
        fields = [
            rng.choice(
                ["0", "7", "007", "1800", "999999999", "-5", "-0", "1234567890", "x"]
            ),
            *([rng.choice(["INFO", "ERROR", "info"])] if kind != "errors" else []),
            rng.choice(
                ["0", "3", "03", "10", "70000", "9999999999", "-1", "3\n", "3\t"]
            ),
        ]
        line = rng.choices(
            ["\t".join(fields), " ".join(fields), "", None], [20, 1, 1, 1]
        )[0]
        report_scope = (
            rng.choice(SERVICES),
            rng.choice("ab"),
            rng.choice([date(2025, 1, 1), DAYS[0]]),
        )
        interval_s = rng.choice([2, 2, 2, 7, 3600, 2**31 - 1, 0, -2, None])
        rows.append((rng.randrange(3), *report_scope, kind, interval_s, line))
    return rows + rng.choices(rows, k=100)


def _make_search_patterns() -> list[tuple]:
    regexes = [
        DEFAULT_PATTERN,
        DEFAULT_PATTERN,
        "",
        None,
        "(",
        "*x",
        "^took",
        "(?i)TAIL",
        PATTERN_INSTANCE,
    ]
    regexes += ["K7m" * 6, "ae0" * 20, "Z9w" * 5, "é", r"\\", "req=r1", "'%_"]
    ids = [2**40, *range(-1, len(regexes))]
    return [(pattern_id, None, regex) for pattern_id, regex in zip(ids, regexes)]


def _make_report_settings() -> list[tuple]:
    runs = [
        ("level_distribution", "", "007", "/logs", "same", "same"),
        (
            "error_interval",
            "took|tail",
            "999999999",
            "/logs/shop",
            "../../up",
            "/abs/../x",
        ),
        (
            "error_interval",
            PATTERN_INSTANCE,
            "2",
            "/logs/a/b=c é",
            "t",
            "s3://b/*{a}[x]?%20",
        ),
        ("level_count", "(", None, "/logs/", None, "_hidden/.too"),
        ("longest_match", "^begin", "0", "/logs", "", "/"),
        ("level_count", None, None, "/logs/shop/", None, "run_id=1"),
        ("level_count", None, None, "/elsewhere", None, "o" * 400),
        ("level_distribution", PATTERN_INSTANCE, "1", "/logs", "t", "o"),
        ("level_distribution", PATTERN_INSTANCE, "1000000000", "/logs", "t", "o"),
        ("level_distribution", PATTERN_INSTANCE, "2\n", "/logs", "t", "o"),
        ("error_interval", PATTERN_INSTANCE, "２", "/logs", "t", "o"),
        ("error_interval", PATTERN_INSTANCE, "2", "/logs", None, "o"),
        ("longest_match", "[", "2", "/logs", "t", "o"),
        ("longest_match", None, "2", "", "t", None),
        (None, None, None, None, None, None),
    ]
    return [(run_id, *run) for run_id, run in enumerate(runs, -1)]


def _make_incidents(rng: random.Random) -> list[tuple]:
    rows = []
    for incident_id in range(25):
        start = _random_timestamp(rng, rng.choice(DAYS)) + timedelta(
            microseconds=rng.choice([0, 0, 1])
        )
        minutes = rng.choice([None, -5, 0, 1, 1, 10, 25, 1500])
        end = None if minutes is None else start + timedelta(minutes=minutes)
        rows.append((incident_id, rng.choice([*SERVICES, "unknown"]), start, end, None))
    return [*rows, (99, "mail", datetime(1900, 1, 1), datetime(2999, 1, 1), "disk")]
