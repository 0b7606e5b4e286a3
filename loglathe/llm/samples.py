"""Deterministic, size-limited stratified sampling for training classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglathe.operators.joins import broadcast_or_salted_join
from loglathe.operators.ordering import top_per_group
from loglathe.sources.folders import materialize


def in_fold(n_folds: int, fold: int) -> Column:
    """Test whether `crc32(str(doc_id)) % n_folds` equals `fold`. False for a null `doc_id`."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(checksum % n_folds == fold, F.lit(False))


def sampling_hash(value_col: str) -> Column:
    """Hash a column into a sampling key that is independent of partitioning and duplicates."""
    return F.xxhash64(F.col(value_col).cast("string")).alias("draw")


def sample_hashes_per_label(
    df: DataFrame, label_col: str, value_col: str, max_per_label: int
) -> DataFrame:
    """Sample and materialize up to `max_per_label` distinct value hashes (`draw`) per label.

    A hash threshold is applied first, so only about twice the requested number are ranked.
    """
    hashes = df.select(label_col, sampling_hash(value_col))
    distinct_counts = materialize(
        hashes.groupBy(label_col).agg(F.approx_count_distinct("draw").alias("n")), "n"
    )
    is_candidate = F.col("draw") / 2.0**64 + 0.5 <= (2 * max_per_label + 100) / F.col(
        "n"
    )
    candidates = (
        broadcast_or_salted_join(hashes, distinct_counts, [label_col])
        .filter(is_candidate)
        .drop("n")
        .distinct()
    )
    sampled = top_per_group(candidates, [label_col], ["draw"], max_per_label)
    return materialize(sampled.select(label_col, "draw"), "sample")
