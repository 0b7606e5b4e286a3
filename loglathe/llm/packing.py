"""Packing documents into training sequences by vector best fit.

A sequence is a bin with three capacities: tokens, documents, and attention cost, which is the sum
of its pieces' squared lengths. Pieces are dealt by hash into groups of bounded size, so that each
group has the mix of lengths of the whole corpus. Within a group they are placed longest first,
each into the bin that it leaves with the smallest weighted residual norm.
"""

import json
import math
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructField, StructType
from tokenizers import Tokenizer

from loglathe.llm.batches import (
    list_array,
    map_text_slices,
    lengths_to_offsets,
    lengths_to_parent_indices,
    struct_array,
)
from loglathe.llm.chunks import (
    ChunkEncoder,
    concat_with_offsets,
    cache_per_worker,
    safe_split_mask,
    split_at_offsets,
)
from loglathe.llm.memory import release_memory
from loglathe.llm.shards import with_blocks
from loglathe.llm.tables import restore_passthrough_columns, alias_passthrough_columns
from loglathe.sources.folders import materialize

MAX_TOKENS = 2_048
PIECES_PER_GROUP = 8_000
CHUNKS_PER_RUN = 100
_PIECE_SCHEMA = "piece int, start long, length long, token_ids binary"
_LONGEST_FIRST = [
    ("length", "descending"),
    ("doc_id", "ascending"),
    ("piece", "ascending"),
]


@dataclass(frozen=True)
class PackingLimits:
    """What a sequence may hold, and how much each unused share counts when choosing among them.

    `attention` is a share of the cost of one piece that fills a sequence. Below 1 it evens out
    the time that training steps take. A piece that alone costs more gets a sequence to itself.
    """

    tokens: int = MAX_TOKENS
    documents: int = 256
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)

    def __post_init__(self):
        if (
            min(self.tokens, self.documents, self.attention) <= 0
            or min(self.weights) < 0
        ):
            raise ValueError(
                f"capacities must be positive, and weights not negative: {self}"
            )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int = MAX_TOKENS, end_id: int = 0
) -> DataFrame:
    """`doc_id, piece, start, length, token_ids`: each document's ids and `end_id`, in pieces.

    Only a document longer than `max_tokens` is cut, and only its first piece may be shorter than
    that. `start` counts the ids before a piece, and `token_ids` are little-endian 32-bit numbers.
    A null or empty text is the end id alone. Every row is cut by itself, whether its `doc_id` is
    null or repeated. Other columns are ignored, and an empty table gives an empty table.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    by_words = _has_byte_level_pretokenizer(json.loads(definition))
    encoder = cache_per_worker(
        docs.sparkSession, lambda: _build_encoder(definition, by_words)
    )
    schema = ArrayType(StructType.fromDDL(_PIECE_SCHEMA))
    kind = to_arrow_type(schema.elementType)

    def cut(texts: pa.Array) -> pa.Array:
        return _split_into_pieces(encoder()(texts), max_tokens, end_id, kind)

    return docs.select(
        "doc_id", F.inline(map_text_slices(docs.sparkSession, cut, schema))
    )


def pack_pieces(
    pieces: DataFrame,
    capacities: PackingLimits = PackingLimits(),
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with `doc_id, piece, length`.

    Offsets within a sequence run from 0 without gaps. Equal lengths are placed in the order of
    `doc_id`, nulls last, and `piece`, and equal fits go to the oldest sequence. Repeated rows are
    each placed. A null length counts as 0, and one that exceeds the capacity is an error.
    """
    rows = materialize(
        alias_passthrough_columns(pieces, "doc_id", "piece", "length"), "pieces"
    )
    n_groups = max(1, math.ceil(rows.count() / pieces_per_group))
    grouped = with_blocks(rows, n_groups, ["doc_id", "piece"], "length")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(batches)
        order = pc.sort_indices(group, _LONGEST_FIRST).to_numpy()
        bins, offsets = np.zeros((2, len(order)), np.int64)
        lengths = group["length"].fill_null(0).to_numpy()
        bins[order], offsets[order] = pack_best_fit(lengths[order], capacities)
        sequence_ids = bins * n_groups + group["block"][0].as_py()
        placed = group.append_column("sequence_id", pa.array(sequence_ids))
        yield from placed.append_column("offset", pa.array(offsets)).to_batches()
        release_memory()

    fields = [StructField(field.name, field.dataType) for field in grouped.schema]
    schema = StructType(fields).add("sequence_id", "long").add("offset", "long")
    placed = grouped.groupBy("block").applyInArrow(place, schema)
    return restore_passthrough_columns(placed, pieces, "sequence_id", "offset")


def build_training_sequences(packed: DataFrame) -> DataFrame:
    """`sequence_id, doc_ids, offsets, token_ids`: the packed pieces joined into their sequences."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("pieces")
    parts = F.array_compact("pieces.token_ids")
    joined = F.aggregate(parts, F.lit(b""), lambda ids, more: F.concat(ids, more))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            joined.alias("token_ids"),
        )
    )


def pack_best_fit(
    lengths: np.ndarray, capacities: PackingLimits
) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset of each piece, placed in the given order."""
    if not ((lengths >= 0) & (lengths <= capacities.tokens)).all():
        raise ValueError(
            f"every piece must have a length from 0 to {capacities.tokens}"
        )
    attention = capacities.attention * capacities.tokens**2
    full = np.array([[capacities.tokens], [capacities.documents], [attention]], float)
    weights = np.array(capacities.weights) / full[:, 0] ** 2
    residuals = np.repeat(full, len(lengths), axis=1)
    n_open = 0
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    for piece, length in enumerate(lengths.tolist()):
        demand = np.array([[length], [1], [length**2]])
        fitting = np.flatnonzero((residuals[:, :n_open] >= demand).all(axis=0))
        if len(fitting):
            chosen = fitting[(weights @ (residuals[:, fitting] - demand) ** 2).argmin()]
        else:
            chosen, n_open = n_open, n_open + 1
        bins[piece], offsets[piece] = chosen, capacities.tokens - residuals[0, chosen]
        residuals[:, chosen] -= demand[:, 0]
    return bins, offsets


def _has_byte_level_pretokenizer(definition: dict) -> bool:
    """Whether a tokenizer first splits its text as byte-level BPE commonly does, and only so."""
    usual = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
    added_tokens_stay_whole = all(
        re.fullmatch(r"(?a)<[\w|/>]*", token["content"])
        and not any(token[option] for option in ("lstrip", "rstrip", "single_word"))
        for token in definition["added_tokens"]
    )
    is_usual = usual.items() <= (definition["pre_tokenizer"] or {}).items()
    return is_usual and added_tokens_stay_whole and not definition["normalizer"]


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Before a space or line feed that borders on a word, and between a letter and `.` or `,`."""
    is_graphic = (data > 0x20) & (data < 0x7F)
    # Neither white space of any script nor an added token starts with one of these bytes.
    starts_word = is_graphic & (data != ord("<")) | (data > 0xC2) & (
        (data < 0xE1) | (data > 0xE3)
    )
    borders = is_graphic[:-1]
    borders[:-1] |= starts_word[2:]
    before, after = data[:-1] | 0x20, data[1:]
    is_letter = (before >= ord("a")) & (before <= ord("z"))
    is_gap = (after == ord(" ")) | (after == ord("\n"))
    is_stop = (after == ord(".")) | (after == ord(","))
    return is_gap & borders | is_letter & is_stop


def _build_encoder(
    definition: str, by_words: bool
) -> Callable[[pa.Array], pa.ListArray]:
    """A function from texts to their ids, for use within a task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def ids_of(texts: pa.Array) -> Iterator[list[int]]:
        for text in texts.to_pylist():
            yield tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    if not by_words:
        return lambda texts: pa.array(ids_of(texts), pa.list_(pa.int32()))
    # A byte-level token has a character for each byte.
    vocabulary = tokenizer.get_vocab()
    token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode_each(chunks: pa.Array) -> pa.ListArray:
        """Chunks that could be cut apart again are encoded as one text, which is much quicker."""
        data, bounds = concat_with_offsets(chunks)
        starts_run = ~safe_split_mask(data, bounds, _word_boundary_mask)[bounds]
        starts_run[::CHUNKS_PER_RUN] = True
        runs = split_at_offsets(data, bounds[starts_run])
        ids = np.fromiter(chain.from_iterable(ids_of(runs)), np.int32)
        return list_array(
            ids, np.diff(np.searchsorted(lengths_to_offsets(token_bytes[ids]), bounds))
        )

    return ChunkEncoder(_word_boundary_mask, encode_each)


def _split_into_pieces(
    ids: pa.ListArray, max_tokens: int, end_id: int, kind: pa.StructType
) -> pa.ListArray:
    """Per document, the list of its pieces."""
    bounds = ids.offsets.to_numpy()
    ended = np.insert(ids.flatten().to_numpy(), bounds[1:], end_id).astype("<u4")
    n_ids = np.diff(bounds).astype(np.int64) + 1
    n_pieces = -(-n_ids // max_tokens)
    owners = lengths_to_parent_indices(n_pieces)
    numbers = np.arange(len(owners)) - lengths_to_offsets(n_pieces)[owners]
    ends = n_ids[owners] - (n_pieces[owners] - 1 - numbers) * max_tokens
    starts = np.maximum(ends - max_tokens, 0)
    buffers = [
        None,
        pa.py_buffer(4 * lengths_to_offsets(ends - starts)),
        pa.py_buffer(ended),
    ]
    token_ids = pa.Array.from_buffers(pa.large_binary(), len(owners), buffers)
    return list_array(
        struct_array([numbers, starts, ends - starts, token_ids], kind), n_pieces
    )
