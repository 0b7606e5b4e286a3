"""Executor-side text processing: size-bounded Arrow batch slices and NumPy hashing."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from loglathe.llm.memory import release_memory, limit_arrow_batch_size
from loglathe.llm.tables import restore_passthrough_columns, alias_passthrough_columns

SLICE_BYTES = 2 << 20
SLICE_ROWS = 1_024
_ROLLING_BASE = np.uint64(0x9E3779B97F4A7C15)


def with_text_results(
    docs: DataFrame, func: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to size-bounded slices of whole texts.

    Null texts are passed as empty strings. Only the `text` column leaves the JVM.
    """
    result_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_schema)
    result = map_text_slices(
        docs.sparkSession,
        lambda texts: struct_array(func(texts), arrow_type),
        result_schema,
    )
    # Use a generator so that Spark does not re-evaluate the UDF for a downstream filter.
    with_results = alias_passthrough_columns(docs, "text").select(
        "*", F.inline(F.array(result))
    )
    return restore_passthrough_columns(with_results, docs, *result_schema.names)


def map_text_slices(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: DataType
) -> Column:
    """Return a column that maps `func` over `iter_text_slices`. Invalid UTF-8 is replaced first."""
    limit_arrow_batch_size(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, iter_text_slices(batches))

    return F.arrow_udf(process_batches, return_type)(
        F.make_valid_utf8(F.col("text").cast("string"))
    )


def iter_text_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield slices of texts in order, replacing nulls with empty strings.

    A slice exceeds the size limits by at most one text.
    """
    release_memory()
    for batch in batches:
        texts = batch.fill_null("")
        offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        start = 0
        while start < len(texts):
            end = min(
                int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES)),
                start + SLICE_ROWS,
            )
            yield texts[start:end]
            start = end
    release_memory()


def struct_array(columns: Sequence, struct_type: pa.StructType) -> pa.StructArray:
    """Build a struct array from one Arrow array, NumPy array or list per field."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, struct_type, strict=True)
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(struct_type))


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list array into a NumPy array, preserving order."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the UTF-8 bytes of each text, with empty bytes for nulls."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to, given the run lengths."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows with equal values in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def word_digests(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return both 64-bit halves of each word's digest, and the word count of each text.

    Words are split on ASCII whitespace (space, and tab through carriage return).
    """
    digests = [b"".join(map(xxhash.xxh3_128_digest, text.split())) for text in texts]
    n_words = np.array([len(digest) // 16 for digest in digests], np.int64)
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2).T, n_words


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive rolling hash of the `width` hashes starting at each position."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    combined = np.zeros(len(hashes), np.uint64)
    for shift in range(width):
        combined *= _ROLLING_BASE
        combined += padded[shift : shift + len(hashes)]
    return combined


def window_starts(n_words: np.ndarray, width: int) -> np.ndarray:
    """Return the flattened start indices of all `width`-word windows that fit within one text."""
    ends = np.repeat(np.cumsum(n_words), n_words)
    return np.flatnonzero(np.arange(width, len(ends) + width) <= ends)


class HashGroups:
    """Groups array positions by hash, in sorted order. A hash has one or more 64-bit parts."""

    def __init__(self, *parts: np.ndarray):
        self._order = np.argsort(parts[0])
        sorted_parts = [part[self._order] for part in parts]
        self._starts = run_starts(*sorted_parts)
        if len(self._starts) != len(run_starts(sorted_parts[0])):
            self._order = np.lexsort(parts[::-1])
            sorted_parts = [part[self._order] for part in parts]
            self._starts = run_starts(*sorted_parts)
        self.parts = [part[self._starts] for part in sorted_parts]
        self.sizes = np.diff(self._starts, append=len(self._order))

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate per-position values into one value per group."""
        return ufunc.reduceat(values[self._order], self._starts)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Scatter each group's value back to the group's original positions."""
        result = np.empty(len(self._order), values.dtype)
        result[self._order] = np.repeat(values, self.sizes)
        return result
