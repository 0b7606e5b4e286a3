"""Tests comparing the linear-time parsers with their reference regexes."""

import random
import time

import pytest
from pyspark.sql import functions as F

from loglathe.functions import grammar
from loglathe.functions.patterns import (
    DEFAULT_PATTERN,
    has_match,
    get_regex_error,
    template,
)
from loglathe.operators.columns import (
    with_bucket,
    with_interval_start,
    with_message_length,
    with_time_of_day,
)
from loglathe.operators.entries import (
    error_entries,
    level_entries,
    matching,
    strict_entries,
    timed_entries,
)
from loglathe.sources.small import create_small_df
from tests.awkward import LEVELS, make_fuzzed_line
from tests.support import (
    PATTERN_INSTANCE,
    assert_same_rows,
    entry,
    make_lines_df,
    make_numbered_lines,
    collect_rows,
)

PARSERS = {
    "timed": (
        timed_entries,
        grammar.TIMED_PATTERN,
        {"time_text": 1, "level": 2, "message": 3},
    ),
    "errors": (
        error_entries,
        grammar.ERROR_PATTERN,
        {"time_text": 1, "level": 2, "message": 3},
    ),
    "untimed": (level_entries, grammar.UNTIMED_PATTERN, {"level": 1, "message": 2}),
    "strict": (
        strict_entries,
        grammar.ENTRY_PATTERN,
        {"thread": 2, "level": 3, "logger": 4, "message": 5},
    ),
}


@pytest.fixture(scope="module")
def scrambled(spark):
    # Synthetic, deliberately malformed lines for fuzz testing.
    rng = random.Random(7)

    def fuzz():
        return make_fuzzed_line(rng)

    texts = [None, "x" * 79 + "\nINFO - a", "x" * 200 + "WARN - b"]
    for _ in range(15_000):
        texts.append(fuzz() + fuzz())
        texts.append(
            entry(fuzz(), rng.choice(LEVELS), thread=fuzz(), logger=fuzz()[:4])
        )
        texts.append(fuzz() + entry(fuzz(), rng.choice(LEVELS)))
    return make_lines_df(spark, make_numbered_lines(texts))


@pytest.mark.parametrize("name", PARSERS)
def test_parser_matches_reference_regex(scrambled, name):
    parse, regex, groups = PARSERS[name]
    captures = (F.regexp_extract("line", regex, group) for group in groups.values())
    expected = collect_rows(
        scrambled.filter(F.col("line").rlike(regex)).select("line_no", *captures)
    )
    assert len(expected) > 3_000
    assert_same_rows(
        collect_rows(parse(scrambled).select("line_no", *groups)), expected
    )


@pytest.mark.parametrize("parse", [timed_entries, error_entries])
@pytest.mark.parametrize("pattern", [DEFAULT_PATTERN, "^x", ""])
def test_pattern_pushdown_matches_filtering_after_parsing(scrambled, parse, pattern):
    expected = matching(parse(scrambled), pattern)
    assert_same_rows(collect_rows(parse(scrambled, pattern)), collect_rows(expected))


def test_level_pushdown_matches_filtering_after_parsing(scrambled):
    expected = strict_entries(scrambled).filter("level IN ('WARN', 'TRACE')")
    assert_same_rows(
        collect_rows(strict_entries(scrambled, ["WARN", "TRACE"])),
        collect_rows(expected),
    )


@pytest.mark.parametrize("name", PARSERS)
def test_parser_avoids_catastrophic_backtracking(spark, name):
    brackets = " [] ERROR" * 10**5
    adversarial_lines = [
        "x" * 10**6,
        brackets,
        entry("a", "ERROR") + brackets,
        "\n" * 10**5,
    ]
    start_time = time.monotonic()
    assert (
        len(
            collect_rows(
                PARSERS[name][0](
                    make_lines_df(spark, make_numbered_lines(adversarial_lines))
                )
            )
        )
        == 1
    )
    assert time.monotonic() - start_time < 30


def test_times_are_parsed_leniently(spark):
    expected = {
        "10:46:54.000": 38_814_000,
        " 1:2:3.4 and more": 3_723_004,
        "00:00:00.5": 5,
        "25:00:60.000": 90_060_000,
        "2147483647:0:0.0": 2_147_483_647 * 3_600_000,
        "2147483648:0:0.0": None,
        "10:46:54,000": None,
        "2025-01-01 10:46:54.000": None,
        "": None,
        None: None,
    }
    times = create_small_df(spark, zip(expected), "time_text string")
    assert dict(collect_rows(with_time_of_day(times, "keep"))) == expected
    assert len(collect_rows(with_time_of_day(times))) == 5
    with pytest.raises(ValueError, match="on_bad_time"):
        with_time_of_day(times, "ignore")


def test_buckets_are_half_open_and_labels_drop_the_hour(spark):
    times = create_small_df(spark, zip([0, 6_999, 7_000, 3_605_000]), "ms bigint")
    assert collect_rows(with_interval_start(with_bucket(times, 7), 7).drop("ms")) == [
        (0, "00:00"),
        (0, "00:00"),
        (1, "00:07"),
        (515, "00:05"),
    ]


@pytest.mark.parametrize("interval_s", [0, -2, 1.5, "2", None, True])
def test_interval_must_be_a_positive_integer(spark, interval_s):
    with pytest.raises(ValueError, match="interval"):
        with_bucket(create_small_df(spark, [], "ms bigint"), interval_s)


def test_message_length_counts_utf16_code_units(spark):
    expected = {
        "": 0,
        " a ": 3,
        "é": 1,
        "e\N{COMBINING ACUTE ACCENT}": 2,
        "\N{GRINNING FACE}": 2,
    }
    messages = create_small_df(spark, zip(expected), "message string")
    assert dict(collect_rows(with_message_length(messages))) == expected


def test_template_masks_pattern_matches_then_tokens_with_digits(spark):
    message = F.lit(f"Took 12 ms, id=a1b x{PATTERN_INSTANCE}7 é9")
    assert (
        spark.range(1).select(template(message)).first()[0]
        == "Took <N> ms, id=<N> x<P><N> é<N>"
    )


@pytest.mark.parametrize("pattern", ["", "x Y", "é", "- ", "x.Y", "(?i)y"])
def test_has_match_is_equivalent_to_rlike(scrambled, pattern):
    line = F.col("line")
    assert scrambled.filter(
        ~has_match(line, pattern).eqNullSafe(line.rlike(pattern))
    ).isEmpty()


def test_regex_validation_uses_java_syntax(spark):
    assert get_regex_error(spark, r"\p{Alpha}\h(?<name>x)") is None
    assert "invalid" in get_regex_error(spark, "(?P<name>x)")
    assert "missing" in get_regex_error(spark, None)
