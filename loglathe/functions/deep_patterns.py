r"""Matching for regexes that could overflow the JVM stack.

Java recurses on each repetition of a group, so `(.|\s)*` on a long message throws a
StackOverflowError that kills the executor and every other search in the same scan. These regexes
are evaluated with `try_reflect`, which turns the error into a null. Only the affected messages are
then searched again, in full, by a fallback engine that keeps its state on the heap.
"""

import logging
import re

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

_OFTEN_REPEATED_GROUP = re.compile(r"\)\s*(?:[*+]|\{\d+,\}|\{(?:\d+,)?\d{3,}\})")
_TOKEN = re.compile(
    r"(?s)\\Q(?P<quoted>.*?)(?:\\E|(?P<unclosed>\Z))|\\.|\[(?:\\.|[^\]])*\]|\."
)
_DOT_MATCHES_ALL = re.compile(r"\(\?[a-zU]*s")
_JAVA_DOT = r"[^\n\r\x85\u2028\u2029]"


def may_recurse(pattern: str) -> bool:
    """Check whether a group may repeat 100 or more times. False positives only cost performance."""
    return bool(_OFTEN_REPEATED_GROUP.search(pattern))


def safe_rlike(message: Column, pattern: str) -> Column:
    """Match like `rlike`, but handle messages of any length."""
    # Terminate any \Q quote or comment that runs to the end of the pattern.
    has_open_quote = any(
        token["unclosed"] is not None for token in _TOKEN.finditer(pattern)
    )
    wrapped = "(?s:.*?)(?:" + pattern + r"\E" * has_open_quote + "(?x)\n)(?s:.*)"
    jvm_match = F.try_reflect(
        *map(F.lit, ("java.util.regex.Pattern", "matches", wrapped)), message
    )
    fallback_regex = _translate_java_regex(pattern)

    def apply_fallback(jvm_matches: pa.Array, messages: pa.Array) -> pa.Array:
        matches = jvm_matches.to_pylist()
        for i in (i for i, is_match in enumerate(matches) if is_match is None):
            if messages[i].is_valid:
                matches[i] = bool(
                    fallback_regex and fallback_regex.search(messages[i].as_py())
                )
        return pa.array(matches, pa.bool_())

    return F.arrow_udf(apply_fallback, "boolean")(jvm_match.cast("boolean"), message)


def _translate_java_regex(pattern: str) -> regex.Pattern | None:
    """Compile a Java regex in Python, preserving quote, dot and character class semantics."""
    replacements = {
        r"\z": r"\Z",
        ".": "." if _DOT_MATCHES_ALL.search(pattern) else _JAVA_DOT,
    }

    def translate_token(token: re.Match) -> str:
        is_quoted = token["quoted"] is not None
        return (
            re.escape(token["quoted"])
            if is_quoted
            else replacements.get(token[0], token[0])
        )

    try:
        return regex.compile(
            _TOKEN.sub(translate_token, pattern), regex.ASCII | regex.VERSION1
        )
    except regex.error:
        log.warning(
            "%r cannot match messages that overflow the stack; raise -Xss", pattern
        )
        return None
