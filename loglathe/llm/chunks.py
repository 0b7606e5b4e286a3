"""Cached tokenization that encodes each distinct text chunk only once.

Tokens never cross certain boundaries, such as the start of a word. Splitting a text there yields
frequently repeated chunks, and the text's token ids are the concatenation of its chunks' ids.
"""

import os
from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from loglathe.llm.batches import list_array, lengths_to_offsets, to_utf8_bytes

MAX_REMEMBERED_CHUNKS = 600_000

# Returns, for each pair of adjacent bytes, whether they are guaranteed to be in different tokens.
SplitRule = Callable[[np.ndarray], np.ndarray]
Built = TypeVar("Built")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError("name the folder of the tokenizers, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


def cache_per_worker(
    spark: SparkSession, build: Callable[[], Built]
) -> Callable[[], Built]:
    """Cache the result of `build` across tasks that run on the same Python worker.

    A worker keeps its copy of a broadcast variable between tasks. If lost, the value is rebuilt.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_build() -> Built:
        if not cache.value:
            cache.value.append(build())
        return cache.value[0]

    return get_or_build


def safe_split_mask(
    data: bytes, text_offsets: np.ndarray, split_rule: SplitRule
) -> np.ndarray:
    """Return a mask of the byte offsets in concatenated texts where `split_rule` allows a split."""
    is_safe = np.zeros(len(data) + 1, bool)
    is_safe[1:-1] = split_rule(np.frombuffer(data, np.uint8))
    # Never split before a text's last byte: a rule's one-byte lookahead would read the next text.
    is_safe[text_offsets[1:] - 1] = False
    return is_safe


def split_at_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Split UTF-8 `data` into the strings between consecutive offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def concat_with_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of their boundaries."""
    return b"".join(to_utf8_bytes(texts)), lengths_to_offsets(
        pc.binary_length(texts).to_numpy()
    )


class ChunkEncoder:
    """Encodes texts chunk by chunk, caching the token ids of a bounded number of chunks."""

    def __init__(
        self, split_rule: SplitRule, encode_chunks: Callable[[pa.Array], pa.ListArray]
    ):
        self._may_cut = split_rule
        self._encode_each = encode_chunks
        self._chunks = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, text_offsets = concat_with_offsets(texts)
        split_mask = safe_split_mask(data, text_offsets, self._may_cut)
        split_mask[text_offsets] = True
        split_offsets = np.flatnonzero(split_mask)
        chunks = split_at_offsets(data, split_offsets).dictionary_encode()
        token_ids = self._ids_of(chunks.dictionary).take(chunks.indices)
        token_offsets = token_ids.offsets.to_numpy()[
            np.searchsorted(split_offsets, text_offsets)
        ]
        return list_array(token_ids.flatten(), np.diff(token_offsets))

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.ListArray:
        match_indices = (
            pc.index_in(self._chunks, distinct_chunks).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        cache_misses = distinct_chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(
            len(cache_misses)
        )
        token_ids = pa.concat_arrays([self._ids, self._encode_each(cache_misses)])
        # Frequent chunks tend to appear early, so keep the earliest entries when the cache is full.
        self._chunks = pa.concat_arrays([self._chunks, cache_misses])[
            :MAX_REMEMBERED_CHUNKS
        ]
        self._ids = token_ids[:MAX_REMEMBERED_CHUNKS]
        return token_ids.take(cache_indices)
