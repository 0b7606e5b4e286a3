"""String expressions that are not built into Spark."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf16_length(text: Column) -> Column:
    """Return the length in UTF-16 code units, as on the JVM (e.g. an emoji counts as two)."""
    n_bytes = F.octet_length(text)
    n_code_units = F.shiftright(F.octet_length(F.encode(text, "UTF-16BE")), 1)
    is_ascii = F.length(text) == n_bytes
    return F.when(is_ascii, n_bytes).otherwise(n_code_units).cast("bigint")


def after_last(text: Column, separator: str) -> Column:
    """Return the substring after the last `separator`."""
    return F.substring_index(text, separator, -1)


def before_last(text: Column, separator: str) -> Column:
    """Return the substring before the last `separator`, or an empty string if it is absent."""
    suffix_bytes = F.octet_length(after_last(text, separator)) + len(separator.encode())
    return _byte_slice(text, F.lit(1), F.octet_length(text) - suffix_bytes)


def remove_prefix(text: Column, prefix: Column) -> Column:
    """Remove `prefix` from a string that is known to start with it."""
    return _byte_slice(text, F.octet_length(prefix) + 1, F.octet_length(text))


def remove_suffix(text: Column, suffix: Column) -> Column:
    """Remove `suffix` from a string that is known to end with it."""
    return _byte_slice(text, F.lit(1), F.octet_length(text) - F.octet_length(suffix))


def _byte_slice(text: Column, start: Column, length: Column) -> Column:
    """Slice by byte offsets to avoid the string scan that character offsets require."""
    return F.substr(text.cast("binary"), start, length).cast("string")
