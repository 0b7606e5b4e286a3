"""Line-level deduplication by exact match or bounded edit distance.

Two lines are within k edits only if deleting up to k characters from each can make them equal.
Candidate pairs are therefore generated by joining on hashes of these deletion variants. Each
pair's edit distance is verified, and the later line of a match is removed. Two lossless prefilters
avoid generating variants for most lines: exact duplicates are reduced to their first occurrence,
and a line is skipped if it shares none of its k + 1 segments with another line of similar length,
since it cannot have a near duplicate.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglathe.llm.batches import splitmix64
from loglathe.llm.exact_dedup import WHITE_SPACE
from loglathe.llm.tables import (
    Materializer,
    doc_rank,
    restore_passthrough_columns,
    alias_passthrough_columns,
    work_tables,
)
from loglathe.operators.columns import with_column_evaluated_once
from loglathe.operators.joins import attach, salted_join, broadcast_or_salted_join
from loglathe.operators.ordering import top_per_group
from loglathe.sources.folders import materialize

MAX_EDITS = 1
MIN_NEAR_CHARS = 20
# Initial and maximum number of leaders per round. Leaders are the earliest remaining lines that
# share a variant, and later lines are compared against them.
FIRST_LEADERS, MAX_LEADERS = 2, 512
VARIANTS_PER_BATCH = 500_000
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = np.uint64(pow(_BASE, -1, 2**64))


def remove_duplicate_lines(
    docs_df: DataFrame, max_edits: int = MAX_EDITS, min_near_chars: int = MIN_NEAR_CHARS
) -> DataFrame:
    """Deduplicate lines in `text` and add `n_lines`, `n_removed` and `removed_lines` (0-based).

    Text is split on line feeds, and lines are trimmed for comparison. A line is removed if an
    earlier input line, ordered by `doc_id` and line number, is identical, or if both have at least
    `min_near_chars` code points and are at most `max_edits` insertions, deletions or
    substitutions apart. A line of n code points has about n ** `max_edits` variants.

    Blank lines are always kept. Null text has no lines and stays null. Long texts and lines are
    never truncated. A null `doc_id` sorts last. Rows that share a `doc_id` are ordered by text
    hash, and identical rows get identical results. Empty input produces empty output.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    row_key = F.struct(doc_rank().alias("rank"), F.xxhash64("text").alias("text_hash"))
    keyed_df = alias_passthrough_columns(docs_df, "doc_id", "text").withColumn(
        "row", row_key
    )
    with work_tables(docs_df.sparkSession, "lines") as materializer:
        positions_df = _find_duplicate_lines(
            _explode_lines(keyed_df), max_edits, min_near_chars, materializer
        ).select("place.*")
        removed_lines = F.sort_array(F.collect_set("line_no")).alias("removed_lines")
        removals_df = materialize(
            positions_df.groupBy("row").agg(removed_lines), "removed-lines"
        )

    joined_df = with_column_evaluated_once(
        keyed_df.join(removals_df, "row", "left"), "lines", F.split("text", "\n")
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines"
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda index: F.get("lines", index)), "\n"
    )
    result_columns = {
        "n_lines": F.coalesce(F.array_size("lines"), F.lit(0)).cast("bigint"),
        "n_removed": F.coalesce(F.array_size("removed_lines"), F.lit(0)).cast("bigint"),
        "removed_lines": F.coalesce("removed_lines", F.array()),
    }
    text = F.when(F.col("removed_lines").isNull(), F.col("text")).otherwise(
        deduped_text
    )
    return restore_passthrough_columns(
        joined_df.withColumns({"text": text, **result_columns}),
        docs_df,
        *result_columns,
    )


def variant_hashes(code_points: np.ndarray, max_deletions: int) -> Iterator[np.ndarray]:
    """Yield hashes of all variants formed by deleting up to `max_deletions` code points.

    The hash is polynomial, so all single-deletion hashes can be derived from one prefix sum.
    """
    powers = np.cumprod(np.full(len(code_points), _BASE, np.uint64))
    prefix_sums = np.cumsum(
        np.append(np.uint64(0), splitmix64(code_points + np.uint64(1)) * powers)
    )
    yield np.append(
        prefix_sums[-1:],
        prefix_sums[:-1] + (prefix_sums[-1:] - prefix_sums[1:]) * _INVERSE_BASE,
    )
    if max_deletions > 1:
        for position in range(len(code_points)):
            yield from variant_hashes(
                np.delete(code_points, position), max_deletions - 1
            )


def is_within_edit_distance(
    first: np.ndarray, second: np.ndarray, max_edits: int
) -> bool:
    """Check in linear time whether two code point arrays are at most `max_edits` edits apart."""
    min_length, max_length = sorted((len(first), len(second)))
    if max_length - min_length > max_edits:
        return False
    is_mismatch = first[:min_length] != second[:min_length]
    if not is_mismatch.any():
        return True
    index = is_mismatch.argmax()
    suffix_starts = [(index + 1, index + 1), (index + 1, index), (index, index + 1)]
    return any(
        is_within_edit_distance(first[i:], second[j:], max_edits - 1)
        for i, j in suffix_starts
    )


def to_code_points(line: str) -> np.ndarray:
    """Convert a line to an array of Unicode code points."""
    return np.frombuffer(line.encode("utf-32-le"), "<u4")


def _explode_lines(docs_df: DataFrame) -> DataFrame:
    """Return `place, line` for each non-blank line. `place` is its position in corpus order."""
    raw_lines_df = docs_df.select(
        "row", F.posexplode(F.split("text", "\n")).alias("line_no", "raw")
    )
    line = F.btrim("raw", F.lit(WHITE_SPACE)).alias("line")
    return raw_lines_df.select(F.struct("row", "line_no").alias("place"), line).filter(
        F.col("line") != ""
    )


def _find_duplicate_lines(
    lines_df: DataFrame, max_edits: int, min_near_chars: int, materializer: Materializer
) -> DataFrame:
    """Return the `place` of every exact or near-duplicate line to remove."""
    is_near_dedup_eligible = (F.col("length") >= min_near_chars) & F.lit(max_edits > 0)
    segments = F.when(is_near_dedup_eligible, _segment_keys(max_edits)).alias(
        "segments"
    )
    with_length_df = with_column_evaluated_once(
        lines_df, "length", F.length("line").cast("bigint")
    )
    hashed_df = materializer(
        with_length_df.select("place", F.unhex(F.md5("line")).alias("digest"), segments)
    )
    first_occurrences_df = materializer(
        hashed_df.groupBy("digest").agg(
            F.min("place").alias("first"),
            F.count("*").alias("n"),
            F.first("segments").alias("segments"),
        )
    )
    duplicate_digests_df = first_occurrences_df.filter(F.col("n") > 1).select(
        "digest", "first"
    )
    occurrences_df = broadcast_or_salted_join(
        hashed_df.drop("segments"), duplicate_digests_df, ["digest"], "inner"
    )
    exact_duplicates_df = occurrences_df.filter(F.col("place") > F.col("first")).select(
        "place"
    )
    if not max_edits:
        return exact_duplicates_df

    segment_keys_df = first_occurrences_df.select(
        F.col("first").alias("place"), F.explode("segments").alias("key")
    )
    candidate_positions_df = materializer(
        _filter_duplicate_keys(segment_keys_df, materializer).select("place").distinct()
    )
    candidate_lines_df = broadcast_or_salted_join(
        lines_df, candidate_positions_df, ["place"], "inner"
    ).distinct()
    candidates_df = materializer(
        candidate_lines_df.withColumn("id", F.monotonically_increasing_id())
    )
    return exact_duplicates_df.union(
        _find_near_duplicate_lines(candidates_df, max_edits, materializer)
    )


def _segment_keys(max_edits: int) -> Column:
    """Return blocking keys such that any two lines within `max_edits` share at least one.

    If the shorter line is split into `max_edits` + 1 segments, at least one appears unchanged in
    the longer line: the first as a prefix, the last as a suffix, or another slightly shifted.
    """
    keys = []
    for length_diff in range(max_edits + 1):
        length = F.col("length") - length_diff
        boundaries = [
            F.floor(length * segment_index / (max_edits + 1))
            for segment_index in range(max_edits + 2)
        ]
        for segment_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            shifts = {0: [0], max_edits: [length_diff]}.get(
                segment_index, range(-max_edits, max_edits + 1)
            )
            for shift in shifts:
                segment = F.substr("line", start + shift + 1, end - start)
                keys.append(F.xxhash64(length, F.lit(segment_index), segment))
    return F.array_distinct(F.array(*keys))


def _filter_duplicate_keys(
    keyed_df: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return the rows whose `key` occurs more than once."""
    duplicate_keys_df = (
        keyed_df.groupBy("key").count().filter(F.col("count") > 1).select("key")
    )
    return broadcast_or_salted_join(
        keyed_df, materializer(duplicate_keys_df), ["key"], "inner"
    )


def _find_near_duplicate_lines(
    candidates_df: DataFrame, max_edits: int, materializer: Materializer
) -> DataFrame:
    """Return the `place` of each distinct line (`id, place, line`) with an earlier near duplicate.

    One verified match is enough to remove a line. Lines that share a variant are compared against
    the earliest few (the leaders), and only unmatched lines proceed to the next batch of leaders.
    """
    variants_df = _filter_duplicate_keys(
        _generate_variant_keys(candidates_df, max_edits), materializer
    ).distinct()
    leader_pool_df = pending_df = materializer(
        variants_df.join(candidates_df.drop("line"), "id")
    )
    duplicates_df = candidates_df.select("place").limit(0)
    n_leaders = FIRST_LEADERS
    while not pending_df.isEmpty():
        ranked_df = top_per_group(
            leader_pool_df.withColumnRenamed("place", "at"), ["key"], ["at"], n_leaders
        )
        leaders_df = materializer(
            ranked_df.select("key", "at", F.col("id").alias("leader"))
        )
        joined_df = broadcast_or_salted_join(pending_df, leaders_df, ["key"], "inner")
        pairs_df = materializer(
            joined_df.filter(F.col("at") < F.col("place"))
            .select("id", "leader")
            .distinct()
        )
        matched_df = materializer(
            _verify_candidate_pairs(pairs_df, candidates_df, max_edits)
        )
        duplicates_df = duplicates_df.union(matched_df.select("place"))

        processed_df = leaders_df.select("key", F.col("leader").alias("id"))
        leader_pool_df = materializer(
            leader_pool_df.join(processed_df, ["key", "id"], "left_anti")
        )
        unmatched_df = pending_df.join(matched_df, "id", "left_anti")
        pending_df = materializer(
            unmatched_df.join(processed_df, ["key", "id"], "left_anti")
        )
        n_leaders = min(8 * n_leaders, MAX_LEADERS)
    return duplicates_df


def _generate_variant_keys(candidates_df: DataFrame, max_edits: int) -> DataFrame:
    """Return `id, key` for every deletion variant of every line."""

    def build_batch(ids: list[int], keys: list[np.ndarray]) -> pa.RecordBatch:
        line_ids = np.repeat(ids, [len(chunk) for chunk in keys])
        return pa.record_batch(
            {"id": line_ids, "key": np.concatenate(keys).view(np.int64)}
        )

    def generate_variants(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ids, keys, n_keys = [], [], 0
        for batch in batches:
            for line_id, line in zip(batch["id"].to_pylist(), batch["line"]):
                for hashes in variant_hashes(to_code_points(line.as_py()), max_edits):
                    ids.append(line_id)
                    keys.append(np.unique_counts(hashes).values)
                    n_keys += len(hashes)
                    if n_keys >= VARIANTS_PER_BATCH:
                        yield build_batch(ids, keys)
                        ids, keys, n_keys = [], [], 0
        if ids:
            yield build_batch(ids, keys)

    return candidates_df.select("id", "line").mapInArrow(
        generate_variants, "id long, key long"
    )


def _verify_candidate_pairs(
    pairs_df: DataFrame, candidates_df: DataFrame, max_edits: int
) -> DataFrame:
    """Return `id, place` for lines within `max_edits` of at least one of their leaders."""

    def check_edit_distances(lines: pa.Array, leader_lines: pa.Array) -> pa.Array:
        code_point_pairs = (
            (to_code_points(a.as_py()), to_code_points(b.as_py()))
            for a, b in zip(lines, leader_lines)
        )
        return pa.array(
            [is_within_edit_distance(a, b, max_edits) for a, b in code_point_pairs],
            pa.bool_(),
        )

    leaders_df = candidates_df.select(
        F.col("id").alias("leader"), F.col("line").alias("leader_line")
    )
    line_pairs_df = attach(
        salted_join(pairs_df, leaders_df, ["leader"], "inner"),
        candidates_df,
        ["id"],
        "inner",
    )
    is_near_duplicate = F.arrow_udf(check_edit_distances, "boolean")(
        "line", "leader_line"
    )
    return line_pairs_df.filter(is_near_duplicate).select("id", "place").distinct()
