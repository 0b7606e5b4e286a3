"""Column expressions for parsing log lines.

Searching a line directly with `TIMED_PATTERN`, `ERROR_PATTERN` or `UNTIMED_PATTERN` takes
quadratic time or worse, and Spark repeats the search for every group it extracts. The expressions
here return the same captures in linear time. A single non-backtracking search finds the *span*
(the text the pattern would match), and plain string functions then split the span into fields.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglathe.functions.text import (
    after_last,
    before_last,
    remove_prefix,
    remove_suffix,
)

# Log line formats in Java regex syntax. The reports search a line for the first three,
# capturing (time, level, message) or (level, message). ENTRY_PATTERN, the strict format, must
# match the whole line and captures (clock, thread, level, logger, message).
TIMED_PATTERN = r"(.*) \[.*\] (INFO|ERROR|WARN|DEBUG).*- (.*)"
ERROR_PATTERN = r"(.*) \[.*\] (ERROR).*- (.*)"
UNTIMED_PATTERN = r"(INFO|ERROR|WARN|DEBUG).*- (.*)"
ENTRY_HEADER_PATTERN = (
    r"(?s)\A((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}) \[(.*?)\] "
    r"(TRACE|DEBUG|INFO|WARN|ERROR) +(\S+) - "
)
ENTRY_PATTERN = ENTRY_HEADER_PATTERN + r"(.*)\z"

REPORT_LEVELS = ("INFO", "ERROR", "WARN", "DEBUG")

_MESSAGE_DELIMITER = "- "
_THREAD_POSITION = len("HH:mm:ss.SSS [") + 1


def extract_timed_span(line: Column, levels: Sequence[str] = REPORT_LEVELS) -> Column:
    """Extract the `TIMED_PATTERN` match for the given `levels`, or an empty string if none."""
    level_regex = "|".join(levels)
    return F.regexp_extract(
        line, rf"(?m)^(?>.*? \[)(?>.*?\] (?:{level_regex}))(?>.*?- ).*", 0
    )


def extract_untimed_span(line: Column) -> Column:
    """Extract the `UNTIMED_PATTERN` match, or an empty string if none."""
    level_regex = "|".join(REPORT_LEVELS)
    # A level cannot start before the first uppercase letter, so skip time and thread in one step.
    return F.regexp_extract(
        line, rf"(?m)^[^A-Z]{{0,80}}+(?>.*?(?={level_regex}))((?>.*?- ).*)", 1
    )


def may_have_level(line: Column, level: str) -> Column:
    """Return a cheap prefilter that accepts every line with `level` right after `[thread]`."""
    return line.contains(f"] {level}")


def extract_span_message(span: Column) -> Column:
    """Extract the message from a span: the text after the last "- " delimiter."""
    return after_last(span, _MESSAGE_DELIMITER)


def untimed_level(span: Column) -> Column:
    """Extract the log level at the start of an untimed span."""
    return F.coalesce(
        *(F.when(span.startswith(level), level) for level in REPORT_LEVELS)
    )


def extract_timed_prefix(span: Column, levels: Sequence[str] = REPORT_LEVELS) -> Column:
    """Extract a timed span's prefix, through the last log level that precedes a "- " delimiter."""
    level_regex = "|".join(levels)
    return F.regexp_extract(
        before_last(span, _MESSAGE_DELIMITER), rf"\A.*\] (?:{level_regex})", 0
    )


def extract_prefix_level(prefix: Column) -> Column:
    """Extract the log level at the end of a timed prefix."""
    return after_last(prefix, " ")


def extract_prefix_time(prefix: Column) -> Column:
    """Extract the time text from a timed prefix: everything before the last `[thread]`."""
    return before_last(prefix, " [")


def extract_entry_header(line: Column) -> Column:
    """Extract the text before a strict entry's message, or an empty string for other lines."""
    return F.regexp_extract(line, ENTRY_HEADER_PATTERN, 0)


def is_entry(line: Column) -> Column:
    """Check whether the line matches the strict format. Returns false for null lines."""
    return F.coalesce(line.rlike(ENTRY_HEADER_PATTERN), F.lit(False))


def extract_entry_fields(line: Column, header: Column) -> dict[str, Column]:
    """Extract the `ENTRY_PATTERN` fields, given a non-empty header from `extract_entry_header`."""
    logger_suffix = F.substring_index(header, " ", -3)
    prefix = F.rtrim(remove_suffix(header, logger_suffix))
    return {
        "clock": F.substring(header, 1, len("HH:mm:ss.SSS")),
        "thread": F.substr(before_last(prefix, "] "), F.lit(_THREAD_POSITION)),
        "level": after_last(prefix, " "),
        "logger": F.substring_index(logger_suffix, " ", 1),
        "message": remove_prefix(line, header),
    }


def line_class(line: Column) -> Column:
    """Classify a line as missing, blank, entry, stack, loose or other.

    A `loose` line does not match the strict format but is still counted by the level report.
    """
    return (
        F.when(line.isNull(), "missing")
        .when(line.rlike(ENTRY_HEADER_PATTERN), "entry")
        .when(line.rlike(r"\A[ \t]*+\z"), "blank")
        .when(
            line.rlike(r"\A(?:\t|Caused by:|[\w.$]+(?:Exception|Error)(?::|\z))"),
            "stack",
        )
        .when(extract_untimed_span(line) != "", "loose")
        .otherwise("other")
    )
