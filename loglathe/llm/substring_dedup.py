"""Cross-document substring deduplication with a count-min sketch prefilter.

Texts are shuffled once into blocks, and each block is then processed in three passes:

1. Send a sparse count-min sketch of the block's windows, five bytes per distinct window. The
   shards merge the sketches and return frequency estimates. Each shard has its own counters,
   so the sketch scales with the corpus, never saturates, and is never broadcast.
2. Group candidate duplicates exactly, by 128-bit digest, to find the first document containing
   each window. Count-min never underestimates, so there are no false negatives.
3. Remove the words covered by windows that occur in an earlier document.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from loglathe.llm.batches import (
    HashGroups,
    splitmix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    to_utf8_bytes,
    window_hashes,
    window_starts,
    word_digests,
)
from loglathe.llm.shards import (
    ROUTING_SCHEMA,
    choose_block_count,
    build_shard_requests,
    process_shard_requests,
    apply_shard_responses,
    with_blocks,
)
from loglathe.llm.tables import (
    doc_rank,
    restore_passthrough_columns,
    alias_passthrough_columns,
)

WINDOW_WORDS = 13
SKETCH_DEPTH = 3
# Counters per key in each sketch row. Gives about 1% false positives among unique windows.
COUNTERS_PER_KEY = 4
BLOCKS_PER_SHARD = 2
_SKETCH_SCHEMA = f"{ROUTING_SCHEMA}, keys array<int>, counts array<tinyint>"
_CANDIDATES_SCHEMA = f"{ROUTING_SCHEMA}, may_repeat array<boolean>, high array<long>, low array<long>, ranks array<long>"


def remove_duplicate_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove duplicate passages from `text`, adding `n_words` (before removal) and `n_removed`.

    A word is removed if it is in a window of `window_words` consecutive words that also occurs in
    a document with a smaller `doc_id`. Windows are matched against the original input. Each word
    is removed with its trailing whitespace, and all other bytes are preserved.

    Null, empty and short texts are returned unchanged, and long texts are not truncated. Repeats
    within a document are kept. Rows sharing a `doc_id` are all returned and are not deduplicated
    against each other. A null `doc_id` sorts last. Empty input produces empty output.
    """
    if window_words < 1:
        raise ValueError("a window must hold at least one word")
    df = alias_passthrough_columns(docs, "doc_id", "text").withColumn(
        "text", F.col("text").cast("string")
    )
    n_blocks = choose_block_count(df.agg(F.sum(F.octet_length("text"))).first()[0])
    n_shards = n_blocks // BLOCKS_PER_SHARD
    blocks = with_blocks(
        df.withColumn("rank", doc_rank()), n_blocks, ["doc_id"], "text"
    )

    def build_sketch(block: pa.Table) -> pa.Table:
        return _Windows(block, window_words).sketch(n_shards)

    def build_candidates(block: pa.Table, may_repeat: np.ndarray) -> pa.Table:
        return _Windows(block, window_words).suspects(may_repeat, n_shards)

    def remove_duplicates(block: pa.Table, occurs_earlier: np.ndarray) -> pa.Table:
        return _Windows(block, window_words).cut(occurs_earlier)

    sketches = blocks.groupBy("block").applyInArrow(build_sketch, _SKETCH_SCHEMA)
    candidates = apply_shard_responses(
        blocks,
        process_shard_requests(
            sketches,
            lambda keys, counts: count_min_estimates(keys, counts) > 1,
            "boolean",
        ),
        build_candidates,
        _CANDIDATES_SCHEMA,
    )
    fields = [StructField(field.name, field.dataType) for field in blocks.schema]
    schema = StructType(fields).add("n_words", "long").add("n_removed", "long")
    deduped_df = apply_shard_responses(
        blocks,
        process_shard_requests(candidates, _has_earlier_occurrence, "boolean"),
        remove_duplicates,
        schema,
    )
    return restore_passthrough_columns(deduped_df, docs, "n_words", "n_removed")


def count_min_estimates(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Merge sparse sketches and estimate each key's frequency as the minimum of its counters."""
    width = np.uint64(COUNTERS_PER_KEY * len(keys))
    keys = keys.astype(np.uint32).astype(np.uint64)
    counts = counts.astype(np.uint32)
    estimates = np.full(len(keys), np.iinfo(np.uint32).max, np.uint32)
    for row in range(SKETCH_DEPTH):
        buckets = ((splitmix64(keys + np.uint64(row << 32)) >> 32) * width >> 32).view(
            np.int64
        )
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, buckets, counts)
        np.minimum(estimates, counters[buckets], out=estimates)
    return estimates


def _has_earlier_occurrence(
    may_repeat: np.ndarray, high: np.ndarray, low: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Flag windows found in an earlier document of another block. Only candidates have digests."""
    groups = HashGroups(high, low)
    occurs_earlier = np.zeros(len(may_repeat), bool)
    occurs_earlier[may_repeat] = groups.spread(groups.reduce(np.minimum, ranks)) < ranks
    return occurs_earlier


class _Windows:
    """The distinct word windows of a block, ordered independently of its row order."""

    def __init__(self, block: pa.Table, width: int):
        self._block, self._width = block, width
        self._number = block["block"][0].as_py()
        digests, self._n_words = word_digests(to_utf8_bytes(block["text"]))
        self._starts = window_starts(self._n_words, width)
        self._equal = HashGroups(
            *(window_hashes(half, width)[self._starts] for half in digests)
        )

    def sketch(self, n_shards: int) -> pa.Table:
        """Build shard requests with each window's 32-bit sketch key and its count, capped at 2."""
        high = self._equal.parts[0]
        counts = np.minimum(self._equal.sizes, 2).astype(np.int8)
        return build_shard_requests(
            self._number, high, n_shards, keys=high.astype(np.int32), counts=counts
        )

    def suspects(self, may_repeat: np.ndarray, n_shards: int) -> pa.Table:
        """Build shard requests with each candidate's digest and its minimum rank in this block."""
        high, low = self._equal.parts
        min_ranks = self._equal.reduce(np.minimum, self._ranks())
        requests = build_shard_requests(
            self._number, high, n_shards, may_repeat=may_repeat
        )
        offsets = lengths_to_offsets(may_repeat)[
            requests["may_repeat"].chunk(0).offsets
        ].astype(np.int32)
        for name, values in {"high": high, "low": low, "ranks": min_ranks}.items():
            candidate_values = values[may_repeat].view(np.int64)
            requests = requests.append_column(
                name, pa.ListArray.from_arrays(offsets, candidate_values)
            )
        return requests

    def cut(self, occurs_earlier: np.ndarray) -> pa.Table:
        """Remove windows that occur in an earlier document, in this block or any other."""
        ranks, groups = self._ranks(), self._equal
        is_local_duplicate = groups.spread(groups.reduce(np.minimum, ranks)) < ranks
        starts = self._starts[is_local_duplicate | groups.spread(occurs_earlier)]
        offsets = lengths_to_offsets(self._n_words)
        coverage_deltas = np.zeros(offsets[-1] + 1, np.int32)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + self._width] -= 1
        is_removed = np.cumsum(coverage_deltas[:-1]) > 0
        n_removed = np.bincount(
            lengths_to_parent_indices(self._n_words)[is_removed],
            minlength=len(self._n_words),
        )

        texts = self._block["text"].cast(pa.large_binary()).to_pylist()
        for row in np.flatnonzero(n_removed):
            texts[row] = _remove_words(
                texts[row], is_removed[offsets[row] : offsets[row + 1]]
            )
        columns = dict(zip(self._block.column_names, self._block.columns))
        text = pa.array(texts, pa.binary()).view(pa.string())
        return pa.table(
            columns | {"text": text, "n_words": self._n_words, "n_removed": n_removed}
        )

    def _ranks(self) -> np.ndarray:
        n_windows = np.maximum(self._n_words - self._width + 1, 0)
        return np.repeat(self._block["rank"].to_numpy(), n_windows)


def _remove_words(text: bytes, is_removed: np.ndarray) -> bytes:
    """Remove flagged words and their trailing whitespace. Right-trim if the last one is removed."""
    data = np.frombuffer(text, np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts = np.flatnonzero(np.diff(in_word, prepend=False) & in_word)
    lengths = np.diff(starts, prepend=0, append=len(data))
    filtered_text = data[np.repeat(np.append(True, ~is_removed), lengths)].tobytes()
    return filtered_text.rstrip() if is_removed[-1] else filtered_text
