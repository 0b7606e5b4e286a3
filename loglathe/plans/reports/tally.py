"""Compute the aggregates for any number of standard reports in a single pass over the lines."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglathe.functions import clock, grammar
from loglathe.functions.patterns import DEFAULT_PATTERN, has_match
from loglathe.functions.text import utf16_length
from loglathe.operators.columns import with_column_evaluated_once, with_time_of_day

_TIMED, _ERRORS, _UNTIMED = range(3)
_GRAMMARS = {
    "level_distribution": _TIMED,
    "error_interval": _ERRORS,
    "level_count": _UNTIMED,
    "longest_match": _UNTIMED,
}
REPORT_NAMES = tuple(_GRAMMARS)
INTERVAL_REPORTS = ("level_distribution", "error_interval")
PATTERN_REPORTS = (*INTERVAL_REPORTS, "longest_match")


@dataclass(frozen=True)
class Report:
    """Configuration for a standard report. `scope` is a predicate that filters the input lines."""

    name: str
    pattern: str = DEFAULT_PATTERN
    interval_s: int = clock.DEFAULT_INTERVAL_S
    scope: Column = field(default_factory=lambda: F.lit(True), compare=False)

    def __post_init__(self) -> None:
        if self.name not in REPORT_NAMES:
            raise ValueError(
                f"unknown report {self.name!r}; choose from {REPORT_NAMES}"
            )
        clock.require_interval(self.interval_s)


def tally(lines: DataFrame, reports: Sequence[Report]) -> DataFrame:
    """Aggregate the lines into `report_no, bucket, level, bad_time, n, max_length`.

    `report_no` is the 0-based index into `reports`. Each line is parsed once per grammar, however
    many reports use it. `bucket` is null for reports without intervals, and for lines with an
    unparseable time, which also have `bad_time` set.
    """
    in_scope = lines.filter(reduce(operator.or_, (report.scope for report in reports)))
    report_spans = _with_report_no(_extract_spans(in_scope, reports), reports)

    grammar_id = F.col("grammar")
    span = F.col("span")
    prefix = F.col("head")
    timed_prefix = F.when(
        grammar_id == _TIMED, grammar.extract_timed_prefix(span)
    ).when(grammar_id == _ERRORS, grammar.extract_timed_prefix(span, ["ERROR"]))
    level = F.coalesce(
        grammar.extract_prefix_level(prefix), grammar.untimed_level(span)
    )
    entries = with_column_evaluated_once(
        report_spans, "head", timed_prefix
    ).withColumns({"time_text": grammar.extract_prefix_time(prefix), "level": level})
    intervals_ms = F.lit([report.interval_s * clock.SECOND_MS for report in reports])
    return (
        with_time_of_day(entries, "keep")
        .groupBy(
            "report_no",
            clock.truncating_div(F.col("ms"), intervals_ms[F.col("report_no")]).alias(
                "bucket"
            ),
            "level",
            (prefix.isNotNull() & F.col("ms").isNull()).alias("bad_time"),
        )
        .agg(
            F.count("*").alias("n"),
            F.max(utf16_length(F.col("message"))).alias("max_length"),
        )
    )


def _extract_spans(lines: DataFrame, reports: Sequence[Report]) -> DataFrame:
    """Explode each line into one row per required grammar that matches it."""
    line = F.col("line")
    span_exprs = {
        _TIMED: grammar.extract_timed_span(line),
        _ERRORS: F.when(
            grammar.may_have_level(line, "ERROR"),
            grammar.extract_timed_span(line, ["ERROR"]),
        ),
        _UNTIMED: grammar.extract_untimed_span(line),
    }
    grammar_ids = sorted({_GRAMMARS[report.name] for report in reports})
    span_structs = [
        F.struct(F.lit(i).alias("grammar"), span_exprs[i].alias("span"))
        for i in grammar_ids
    ]
    return (
        lines.select("*", F.inline(F.array(*span_structs)))
        .filter(F.col("span") != "")
        .withColumn("message", grammar.extract_span_message(F.col("span")))
    )


def _with_report_no(spans: DataFrame, reports: Sequence[Report]) -> DataFrame:
    """Explode each span into one row per report that includes it, identified by `report_no`."""

    def build_filter(report: Report) -> Column:
        condition = (F.col("grammar") == _GRAMMARS[report.name]) & report.scope
        if report.name in PATTERN_REPORTS:
            return condition & has_match(F.col("message"), report.pattern)
        return condition

    indices = F.array(
        *(F.when(build_filter(report), i) for i, report in enumerate(reports))
    )
    return spans.withColumn("report_no", F.explode(indices)).filter(
        F.col("report_no").isNotNull()
    )
