"""Match log entries against all of the users' saved patterns at once."""

from collections import defaultdict
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglathe.functions.patterns import has_match, get_regex_error
from loglathe.sources.folders import save
from loglathe.sources.small import collect_small, create_small_df

REGEXES_PER_PASS = 256


def validate_patterns(
    patterns: DataFrame, quarantine_path: str | None = None
) -> dict[int, str]:
    """Return valid regexes by `pattern_id`, optionally quarantining invalid ones with their error."""
    spark = patterns.sparkSession
    valid_patterns, invalid_patterns = {}, []
    for pattern_id, regex in collect_small(
        patterns.select("pattern_id", "regex"), "patterns"
    ):
        if error := get_regex_error(spark, regex):
            invalid_patterns.append((pattern_id, regex, error))
        else:
            valid_patterns[pattern_id] = regex
    if quarantine_path:
        invalid_df = create_small_df(
            spark, invalid_patterns, "pattern_id bigint, regex string, reason string"
        )
        save(invalid_df.coalesce(1), quarantine_path)
    return valid_patterns


def explode_matching_patterns(
    entries: DataFrame, patterns: Mapping[int, str]
) -> DataFrame:
    """Explode each entry into one row per `pattern_id` whose regex matches its message.

    The regexes become literals in the query plan, so each is compiled once per task rather than
    once per row. A regex saved by several users is evaluated only once.
    """
    ids_by_regex = defaultdict(list)
    for pattern_id, regex in sorted(patterns.items()):
        ids_by_regex[regex].append(pattern_id)
    empty_ids = F.array().cast("array<bigint>")
    match_exprs = [
        F.when(has_match(F.col("message"), regex), F.lit(ids)).otherwise(empty_ids)
        for regex, ids in ids_by_regex.items()
    ] or [empty_ids]
    passes = (
        entries.withColumn(
            "pattern_id",
            F.explode(F.concat(*match_exprs[start : start + REGEXES_PER_PASS])),
        )
        for start in range(0, len(match_exprs), REGEXES_PER_PASS)
    )
    return reduce(DataFrame.union, passes)
