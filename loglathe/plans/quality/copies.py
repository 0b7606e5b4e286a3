"""Detection of duplicate log files, which every report would double-count."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.operators.deliveries import count_distinct_lines, deduplicate_lines
from loglathe.operators.entries import level_entries
from loglathe.operators.joins import attach, broadcast_or_salted_join
from loglathe.sources.folders import materialize
from loglathe.sources.tables import read_log_lines

_FINGERPRINT_KEYS = ["n_lines", "fingerprint"]


def find_duplicate_files(
    lines: DataFrame, line_digest: Column | None = None
) -> DataFrame:
    """Return `file_id, original_id, n_lines` for files whose numbered lines match an earlier file.

    Only a digest of each line is shuffled to find candidate duplicates. Each candidate is then
    compared line by line with the first file that has the same fingerprint. Hash collisions are
    resolved by repeating this on the mismatched files, so the result is exact for any `line_digest`.
    """
    if line_digest is None:
        line_digest = F.xxhash64("line_no", "line")
    unresolved_files = (
        deduplicate_lines(lines, line_digest.alias("digest"))
        .groupBy("file_id")
        .agg(F.count("*").alias("n_lines"), F.bit_xor("digest").alias("fingerprint"))
    )
    duplicate_dfs = []
    while True:
        originals = unresolved_files.groupBy(_FINGERPRINT_KEYS).agg(
            F.min("file_id").alias("original_id")
        )
        is_candidate = ~F.col("file_id").eqNullSafe(F.col("original_id"))
        candidates = materialize(
            attach(unresolved_files, originals, _FINGERPRINT_KEYS).filter(is_candidate),
            "suspects",
        )
        flagged_candidates = candidates.join(
            _find_mismatched_candidates(lines, candidates), "file_id", "left"
        )
        comparison_results = materialize(flagged_candidates, "judged")
        duplicate_dfs.append(comparison_results.filter(F.col("differs").isNull()))
        unresolved_files = comparison_results.filter("differs").select(
            "file_id", *_FINGERPRINT_KEYS
        )
        if unresolved_files.isEmpty():
            return reduce(DataFrame.union, duplicate_dfs).select(
                "file_id", "original_id", "n_lines"
            )


def level_count_inflation(lines: DataFrame) -> DataFrame:
    """Measure overcounting per level as `level, n_reported, n_resent, n_recopied, n_logged`.

    The reported count is split into duplicate deliveries, lines from duplicate files, and the
    messages that were actually logged.
    """
    row_count_agg = {"n_rows": (F.sum, F.lit(1))}
    file_counts = count_distinct_lines(
        level_entries(lines), ["file_id", "level"], folds=row_count_agg
    )
    n_distinct = F.col("n")
    is_duplicate = F.col("original_id").isNotNull()
    return (
        file_counts.join(find_duplicate_files(lines), "file_id", "left")
        .groupBy("level")
        .agg(
            F.sum("n_rows").alias("n_reported"),
            F.sum(F.col("n_rows") - n_distinct).alias("n_resent"),
            F.sum(F.when(is_duplicate, n_distinct).otherwise(0)).alias("n_recopied"),
            F.sum(F.when(is_duplicate, 0).otherwise(n_distinct)).alias("n_logged"),
        )
    )


def run_recopied_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that are exact duplicates of another file."""
    return find_duplicate_files(read_log_lines(spark, data_dir))


def run_level_count_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicate deliveries and duplicate files inflate each level's count."""
    return level_count_inflation(read_log_lines(spark, data_dir))


def _find_mismatched_candidates(lines: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find candidates with a line missing from their original, which has the same line count."""
    originals = candidates.select(F.col("original_id").alias("file_id")).distinct()
    original_lines = deduplicate_lines(
        broadcast_or_salted_join(lines, originals, ["file_id"], "left_semi"), "line"
    )
    unmatched_lines = attach(
        broadcast_or_salted_join(
            lines, candidates.select("file_id", "original_id"), ["file_id"], "inner"
        ),
        original_lines.withColumnRenamed("file_id", "original_id"),
        ["original_id", "line_no", "line"],
        "left_anti",
    )
    return unmatched_lines.select("file_id", F.lit(True).alias("differs")).distinct()
