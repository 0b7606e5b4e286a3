"""Validation and matching of user-supplied Java regexes for searching log messages."""

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from loglathe.functions.deep_patterns import safe_rlike, may_recurse

# Default search pattern for jobs: 5 to 15 consecutive three-character tokens.
DEFAULT_PATTERN = r"([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}"

_REGEX_METACHARACTERS = frozenset(r"\^$.|?*+()[]{}")
_WORD_WITH_DIGIT = r"(?<!\p{Alpha})\p{Alpha}*+\d\p{Alnum}*+"


def get_regex_error(spark: SparkSession, regex: str | None) -> str | None:
    """Return an error message if `regex` is missing or invalid in Spark, otherwise None.

    The regex is compiled on the JVM because Python's regex dialect differs from Java's.
    """
    if regex is None:
        return "regex is missing"
    try:
        spark._jvm.java.util.regex.Pattern.compile(regex)
    except IllegalArgumentException as error:
        return f"regex is invalid: {str(error).splitlines()[0]}"
    return None


def validate_pattern(spark: SparkSession, pattern: str) -> str:
    """Return `pattern`, or raise ValueError if it is not a valid Java regex."""
    error = get_regex_error(spark, pattern)
    if error:
        raise ValueError(f"cannot search for {pattern!r}: {error}")
    return pattern


def has_match(message: Column, pattern: str = DEFAULT_PATTERN) -> Column:
    """Check whether the message contains a match. Literal patterns bypass the regex engine."""
    if _REGEX_METACHARACTERS.isdisjoint(pattern):
        return message.contains(pattern)
    if may_recurse(pattern):
        return safe_rlike(message, pattern)
    return message.rlike(pattern)


def instances(message: Column, pattern: str = DEFAULT_PATTERN) -> Column:
    """Extract all non-overlapping matches of the pattern, from left to right."""
    return F.regexp_extract_all(message, F.lit(pattern), 0)


def split_on_matches(message: Column, pattern: str = DEFAULT_PATTERN) -> Column:
    """Split the message into the substrings before, between and after the matches."""
    return F.split(message, pattern)


def template(message: Column, pattern: str = DEFAULT_PATTERN) -> Column:
    """Build a log template: mask matches as `<P>`, then words containing a digit as `<N>`."""
    masked_message = F.regexp_replace(message, pattern, "<P>")
    return F.regexp_replace(masked_message, _WORD_WITH_DIGIT, "<N>")
