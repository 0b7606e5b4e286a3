"""Time parsing, bucketing and formatting.

Times are represented as integer milliseconds until output, so results do not depend on the
session time zone or on daylight saving time.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

DEFAULT_INTERVAL_S = 2


def require_interval(interval_s: int) -> int:
    """Return `interval_s`, or raise ValueError if it is not a positive integer."""
    if (
        isinstance(interval_s, bool)
        or not isinstance(interval_s, int)
        or interval_s < 1
    ):
        raise ValueError(
            f"the interval must be a positive number of seconds, not {interval_s!r}"
        )
    return interval_s


def floor_to_multiple(value: Column, step: int | Column) -> Column:
    """Round `value` down to the nearest multiple of `step`."""
    return value - F.pmod(value, F.lit(step))


def floor_div(value: Column, divisor: int | Column) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for every bigint."""
    return truncating_div(floor_to_multiple(value, divisor), divisor)


def truncating_div(value: Column, divisor: int | Column) -> Column:
    """Divide integers, rounding towards zero. Intended for non-negative values."""
    return F.call_function("div", value, F.lit(divisor))


def extract_leading_time(time_text: Column) -> Column:
    """Extract the leading `H:m:s.f` time (fields of any width), or an empty string if absent."""
    return F.regexp_extract(time_text, r"\A\s*+(\d++:\d++:\d++\.\d++)", 1)


def parse_time_ms_lenient(time_text: Column) -> Column:
    """Parse the output of `extract_leading_time` into milliseconds since midnight.

    Returns null unless all fields are below 2^31. Fields roll over rather than being validated:
    hour 25 falls on the next day, and `.5` is 5 ms.
    """
    hms = F.substring_index(time_text, ".", 1)
    fields = (
        F.substring_index(hms, ":", 1),
        F.substring_index(F.substring_index(hms, ":", 2), ":", -1),
        F.substring_index(hms, ":", -1),
        F.substring_index(time_text, ".", -1),
    )
    return F.when(
        time_text != "", _total_ms(*(field.try_cast("int") for field in fields))
    )


def parse_time_ms_strict(time_text: Column) -> Column:
    """Parse a time known to be in `HH:mm:ss.SSS` format into milliseconds since midnight."""
    slices = ((1, 2), (4, 2), (7, 2), (10, 3))
    return _total_ms(
        *(F.substring(time_text, start, width).cast("int") for start, width in slices)
    )


def format_mm_ss(seconds: Column) -> Column:
    """Format seconds since midnight as `mm:ss`, dropping the hours."""
    hour_offset_s = F.pmod(seconds, F.lit(3600))
    minutes = truncating_div(hour_offset_s, 60)
    return F.concat(
        _pad_two_digits(minutes), F.lit(":"), _pad_two_digits(hour_offset_s % 60)
    )


def format_hh_mm_ss(seconds: Column) -> Column:
    """Format seconds within a day as `HH:mm:ss`."""
    return F.concat(
        _pad_two_digits(truncating_div(seconds, 3600)),
        F.lit(":"),
        format_mm_ss(seconds),
    )


def date_to_ms(day: Column) -> Column:
    """Convert a date to epoch milliseconds at the start of that day."""
    return F.unix_date(day).cast("bigint") * DAY_MS


def ms_to_date(ms: Column) -> Column:
    """Convert epoch milliseconds to a date."""
    return F.date_from_unix_date(floor_div(ms, DAY_MS).cast("int"))


def ms_to_timestamp(ms: Column) -> Column:
    """Convert epoch milliseconds to a TIMESTAMP_NTZ."""
    return _epoch() + F.expr("INTERVAL '0.001' SECOND") * ms


def period_start(period_index: Column, width_ms: int) -> Column:
    """Return the start of a minute, hour or other period as a TIMESTAMP_NTZ, given its index."""
    return ms_to_timestamp(period_index * width_ms)


def timestamp_to_micros(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch microseconds."""
    return truncating_div(timestamp - _epoch(), F.expr("INTERVAL '0.000001' SECOND"))


def timestamp_to_ms(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch milliseconds, rounding down."""
    return floor_div(timestamp_to_micros(timestamp), 1_000)


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _total_ms(
    hours: Column, minutes: Column, seconds: Column, millis: Column
) -> Column:
    return ((hours.cast("bigint") * 60 + minutes) * 60 + seconds) * SECOND_MS + millis


def _pad_two_digits(number: Column) -> Column:
    return F.lpad(number.cast("string"), 2, "0")
