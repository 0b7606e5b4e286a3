"""Suggest search patterns for incident-correlated messages that no saved pattern matches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.functions.patterns import has_match
from loglathe.operators.aggregates import get_date_range
from loglathe.operators.deliveries import count_distinct_lines
from loglathe.operators.entries import strict_entries
from loglathe.operators.joins import attach
from loglathe.operators.ordering import top_per_group
from loglathe.operators.saved_patterns import validate_patterns
from loglathe.plans.diagnostics.incidents import join_incidents
from loglathe.sources.folders import materialize
from loglathe.sources.tables import read_log_lines, read_table

# Phrases contain only words and numbers (normalized to 0), so they need no regex escaping.
_TERM = r"(?:\p{L}++|0)\b"
PHRASE_LENGTHS = (2, 3)

# Minimum lift and z-score of a phrase's frequency during incidents.
MIN_LIFT = 2.0
MIN_Z_SCORE = 4.0
# Minimum count and fraction of a phrase's incident entries that saved patterns must miss.
MIN_MISSED = 5
MIN_MISSED_SHARE = 0.2


def suggest_search_patterns(
    lines: DataFrame, incidents: DataFrame, patterns: DataFrame, k: int = 20
) -> DataFrame:
    """Return the top `k` new regexes: `place, regex, n_in_incidents, n_missed, n_elsewhere, lift`.

    A candidate is a two- or three-word phrase with wildcards for numbers. `lift` is the ratio of
    its count during closed incidents to the count expected from its services' baseline rates.
    `n_missed` counts its incident entries that no saved pattern matches. Each normalized message
    votes for its highest-scoring phrase, and a phrase needs the votes of a majority of its missed
    entries. This keeps fragments of a single log statement from filling the results.
    """
    occurrences = (
        _count_normalized_messages(lines, incidents, patterns)
        .withColumn("voter", F.xxhash64("service", "wording"))
        .withColumn("phrase", F.explode(_extract_phrases()))
    )
    observed = F.col("n_in_incidents")
    expected = F.col("expected")
    significant_phrases = (
        occurrences.groupBy("phrase")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n", "n_in_incidents", "n_missed", "expected")
            )
        )
        .filter(
            F.col("n_missed")
            >= F.greatest(F.lit(MIN_MISSED), observed * MIN_MISSED_SHARE)
        )
        .withColumn("lift", F.try_divide(observed, expected))
        .withColumn("z_score", F.try_divide(observed - expected, F.sqrt(expected)))
        .filter((F.col("lift") >= MIN_LIFT) & (F.col("z_score") >= MIN_Z_SCORE))
    )
    rank_order = [
        F.desc(F.col("z_score").cast("float")),
        F.desc(F.length("phrase")),
        "phrase",
    ]
    vote_weights = occurrences.select(
        "voter", "phrase", F.col("n_missed").alias("votes")
    )
    candidate_votes = attach(vote_weights, significant_phrases, ["phrase"], "inner")
    selected_phrases = (
        top_per_group(candidate_votes, ["voter"], rank_order, 1)
        .groupBy(significant_phrases.columns)
        .agg(F.sum("votes").alias("votes"))
        .filter(2 * F.col("votes") > F.col("n_missed"))
    )
    regex = F.concat(
        F.lit(r"\b"), F.replace("phrase", F.lit("0"), F.lit(r"\d+")), F.lit(r"\b")
    )
    return top_per_group(selected_phrases, [], rank_order, k).select(
        "place",
        regex.alias("regex"),
        observed,
        "n_missed",
        (F.col("n") - observed).alias("n_elsewhere"),
        "lift",
    )


def run_suggest_search_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest regexes for incident-correlated messages that saved patterns miss."""
    return suggest_search_patterns(
        read_log_lines(spark, data_dir),
        read_table(spark, data_dir, "incidents"),
        read_table(spark, data_dir, "search_patterns"),
    )


def _count_normalized_messages(
    lines: DataFrame, incidents: DataFrame, patterns: DataFrame
) -> DataFrame:
    """Count entries by `service, wording` and add the count `expected` in incidents by chance."""
    closed_incidents = incidents.filter(F.col("ended_at").isNotNull())
    entries = join_incidents(
        strict_entries(lines), closed_incidents, get_date_range(lines), "left"
    )
    masked_message = F.regexp_replace("message", r"\b\d++\b", "0")
    segments = F.regexp_extract_all(
        masked_message, F.lit(rf"\b{_TERM}(?:[ =/]{_TERM})++"), 0
    )
    in_incident = F.col("incident_id").isNotNull()
    subsets = {
        "n_in_incidents": in_incident,
        "n_missed": in_incident & ~F.col("is_watched"),
    }
    normalized = entries.withColumns(
        {
            "wording": F.array_join(segments, ","),
            "is_watched": _matches_saved_pattern(patterns),
        }
    )
    counts = materialize(
        count_distinct_lines(normalized, ["service", "wording"], subsets), "wordings"
    )
    rates = counts.groupBy("service").agg(
        (F.sum("n_in_incidents") / F.sum("n")).alias("rate")
    )
    return attach(counts, rates, ["service"]).withColumn(
        "expected", F.col("n") * F.col("rate")
    )


def _extract_phrases() -> Column:
    """Extract the distinct n-grams from the `wording` column, including overlapping ones."""
    regexes = (
        rf"\b(?=({_TERM}(?:[ =/]{_TERM}){{{length - 1}}}))" for length in PHRASE_LENGTHS
    )
    ngrams = (F.regexp_extract_all("wording", F.lit(regex), 1) for regex in regexes)
    return F.array_distinct(F.concat(*ngrams))


def _matches_saved_pattern(patterns: DataFrame) -> Column:
    """Check whether a saved pattern matches `message`, ignoring any that match the empty string."""
    matches = (
        has_match(F.col("message"), regex) & ~has_match(F.lit(""), regex)
        for regex in sorted(set(validate_patterns(patterns).values()))
    )
    return F.array_contains(F.array(F.lit(False), *matches), True)
