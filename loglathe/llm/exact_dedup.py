"""Two-pass exact deduplication that shuffles only candidate duplicates.

The first pass checks four bytes of each text's hash against a per-shard Bloom filter of previously
seen hashes. Probable duplicates are added to a second, much smaller filter. Only that filter is
broadcast, and its size is capped. In the second pass, rows that are not in the filter are
guaranteed to be unique and skip the shuffle. The remaining rows are grouped by SHA-256 digest.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglathe.llm.batches import HashGroups, flatten_lists, splitmix64
from loglathe.llm.shards import (
    ROUTING_SCHEMA,
    MIN_BLOCKS,
    build_shard_requests,
    assign_shards,
)
from loglathe.llm.tables import (
    doc_rank,
    restore_passthrough_columns,
    alias_passthrough_columns,
)
from loglathe.operators.columns import with_column_evaluated_once
from loglathe.operators.joins import salted_join
from loglathe.sources.folders import materialize

# ASCII whitespace: space, and tab through carriage return.
WHITE_SPACE = " \t\n\v\f\r"
MAX_FILTER_BYTES = 128 << 20
ROWS_PER_SHARD = 4_000_000
SEEN_BITS_PER_ROW = 24
REPEATED_BITS_PER_ROW = 6
BITS_PER_KEY = 5


def exact_copies(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return `doc_id, keep_id, group_size, kept, text_sha256` for every row.

    Texts are duplicates if they are identical after removing whitespace, and `text_sha256` is the
    digest of that normalized form. The longest text is kept, with ties broken by lowest `doc_id`.

    Null, empty and blank texts are all equal. A null `doc_id` sorts last in ties. Identical rows
    are each counted and get the same result. Other columns are ignored, and empty input produces
    empty output. An undersized filter shuffles more rows but does not change the result.
    """
    digests = docs.select(
        "doc_id", _dedup_sort_key().alias("preference"), _text_digest().alias("digest")
    )
    hashed_docs = materialize(digests, "digests")
    is_candidate = _build_duplicate_filter(hashed_docs, max_filter_bytes)(
        F.xxhash64("digest")
    )
    unique_docs = hashed_docs.filter(~is_candidate).withColumns(
        {"best": F.col("preference"), "n": F.lit(1)}
    )
    candidates = materialize(hashed_docs.filter(is_candidate), "suspects")
    groups = candidates.groupBy("digest").agg(
        F.min("preference").alias("best"), F.count("*").alias("n")
    )
    return unique_docs.unionByName(salted_join(candidates, groups, ["digest"])).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        F.col("n").alias("group_size"),
        (F.col("preference") == F.col("best")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return one copy of each full row that `exact_copies` keeps, shuffling only candidates."""
    hashed_docs = with_column_evaluated_once(
        alias_passthrough_columns(docs, "doc_id", "text"), "digest", _text_digest()
    )
    is_candidate = _build_duplicate_filter(hashed_docs, max_filter_bytes)(
        F.xxhash64("digest")
    )
    best_row = F.min_by(F.struct(*hashed_docs.columns), _dedup_sort_key()).alias("best")
    deduplicated = (
        hashed_docs.filter(is_candidate)
        .groupBy("digest")
        .agg(best_row)
        .select("best.*")
    )
    return restore_passthrough_columns(
        hashed_docs.filter(~is_candidate).unionByName(deduplicated), docs
    )


def _text_digest() -> Column:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character))
    return F.unhex(F.sha2(text, 256))


def _dedup_sort_key() -> Column:
    """Return a sort key that is lowest for the row to keep in each duplicate group."""
    negative_length = -F.coalesce(F.length("text"), F.lit(0))
    return F.struct(
        negative_length.alias("shortness"), doc_rank().alias("rank"), "doc_id"
    )


def _build_duplicate_filter(
    hashed_docs: DataFrame, max_filter_bytes: int
) -> Callable[[Column], Column]:
    """Run the first pass and return a predicate on hashed digests that matches all duplicates."""
    n_rows = hashed_docs.count()
    n_shards = max(MIN_BLOCKS, math.ceil(n_rows / ROWS_PER_SHARD))
    n_seen_words = max(1, n_rows * SEEN_BITS_PER_ROW // 64 // n_shards)
    n_duplicate_bits = min(n_rows * REPEATED_BITS_PER_ROW, max_filter_bytes * 8)
    n_duplicate_words = max(1, n_duplicate_bits // 64 // n_shards)

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, counts = np.unique(
                batch[0].to_numpy().view(np.uint64), return_counts=True
            )
            payload = {
                "keys": hashes.astype(np.int32),
                "counts": np.minimum(counts, 2).astype(np.int8),
            }
            yield from build_shard_requests(0, hashes, n_shards, **payload).to_batches()

    def build_shard_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen_filter = np.zeros(n_seen_words, np.uint64)
        duplicate_filter = np.zeros(n_duplicate_words, np.uint64)
        for batch in batches:
            groups = HashGroups(flatten_lists(batch["keys"]))
            (keys,) = groups.parts
            word_indices, masks = _bloom_positions(keys, n_seen_words)
            was_seen = seen_filter[word_indices] & masks == masks
            repeats_in_batch = (
                groups.reduce(np.add, flatten_lists(batch["counts"]).astype(np.int64))
                > 1
            )
            np.bitwise_or.at(
                duplicate_filter,
                *_bloom_positions(keys[was_seen | repeats_in_batch], n_duplicate_words),
            )
            np.bitwise_or.at(seen_filter, word_indices, masks)
        yield pa.record_batch(
            {"shard": batch["shard"][:1], "bits": [duplicate_filter.tobytes()]}
        )

    shard_requests = hashed_docs.select(F.xxhash64("digest").alias("hash")).mapInArrow(
        route_to_shards, f"{ROUTING_SCHEMA}, keys array<int>, counts array<tinyint>"
    )
    shard_filters = shard_requests.groupBy("shard").applyInArrow(
        build_shard_filter, "shard int, bits binary"
    )
    filters = np.zeros((n_shards, n_duplicate_words), np.uint64)
    for shard, bits in shard_filters.collect():
        filters[shard] = np.frombuffer(bits, np.uint64)
    broadcast_filters = hashed_docs.sparkSession.sparkContext.broadcast(filters)

    def might_contain(hash_array: pa.Array) -> pa.Array:
        hashes = hash_array.to_numpy().view(np.uint64)
        word_indices, masks = _bloom_positions(
            hashes.astype(np.int32), n_duplicate_words
        )
        return pa.array(
            broadcast_filters.value[assign_shards(hashes, n_shards), word_indices]
            & masks
            == masks
        )

    return F.arrow_udf(might_contain, "boolean")


def _bloom_positions(keys: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index in a blocked Bloom filter and its bitmask within that word."""
    hashes = splitmix64(keys.astype(np.uint64))
    masks = np.zeros(len(keys), np.uint64)
    for bit in range(BITS_PER_KEY):
        masks |= np.uint64(1) << (hashes >> 6 * bit & 63)
    return assign_shards(hashes, n_words), masks
