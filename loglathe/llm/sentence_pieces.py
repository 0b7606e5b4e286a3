"""SentencePiece encoding and decoding using an Aho-Corasick automaton and Viterbi search.

The automaton scans the text in a single pass and reports every piece that ends at each position.
Each match relaxes the best score up to that position, which is sufficient for unigram models.
BPE models instead use the unique segmentation in which every pair of adjacent pieces is stable
under the merge rules, so all other transitions are disallowed. In both cases the token ids match
the SentencePiece library's output, unless two scores differ by less than the library's
floating-point precision.
"""

import functools
import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from loglathe.llm.batches import list_array, with_text_results
from loglathe.llm.chunks import ChunkEncoder, cache_per_worker

SPACE_MARK = "\u2581"
UNKNOWN_TEXT = " \u2047 "
UNKNOWN_PENALTY = 10.0
MAX_CACHED_PAIRS = 200_000
# Protobuf field numbers and enum values from the SentencePiece model format.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE, _USER_DEFINED, _UNUSED = 3, 4, 5
_MODEL_TYPE, _UNIGRAM, _BPE = 3, 1, 2
_ADD_DUMMY_PREFIX_FIELD = 3


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """Add `token_ids`, `n_tokens`, and `lossless` (whether the ids decode back to the text).

    Encoding can be lossy due to normalization, unknown characters, or a literal space marker in
    the text. Null and empty texts yield no tokens, and long texts are not truncated. Rows are
    independent, so null or duplicate document ids are fine. Ties go to the longer final piece.
    """
    model = _read_model(model_path)

    def build_tokenizer() -> tuple[Vocabulary, ChunkEncoder]:
        vocabulary = Vocabulary(model)
        return vocabulary, ChunkEncoder(
            vocabulary.may_cut, Segmenter(vocabulary).segment_all
        )

    get_tokenizer = cache_per_worker(docs.sparkSession, build_tokenizer)

    def encode_batch(texts: pa.Array) -> tuple:
        vocabulary, encoder = get_tokenizer()
        ids = encoder(vocabulary.normalize(texts))
        return ids, ids.value_lengths(), pc.equal(vocabulary.decode(ids), texts)

    return with_text_results(
        docs, encode_batch, "token_ids array<int>, n_tokens long, lossless boolean"
    )


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add a `text` column decoded from `token_ids`.

    Null arrays, empty arrays and control ids decode to an empty string. An unknown, null or
    out-of-range id decodes to " \u2047 ", and invalid UTF-8 to the replacement character.
    """
    model = _read_model(model_path)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Vocabulary(model).decode, batches)

    return encoded.withColumn(
        "text", F.arrow_udf(decode_batches, "string")("token_ids")
    )


class Vocabulary:
    """A SentencePiece model's vocabulary, with text normalization and decoding."""

    def __init__(self, model: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model)
        specs = {
            field_number: dict(_iter_protobuf_fields(value))
            for field_number, value in _iter_protobuf_fields(model)
            if field_number > 1
        }
        self.is_bpe = specs[_TRAINER].get(_MODEL_TYPE, _UNIGRAM) == _BPE
        self._adds_space = specs.get(_NORMALIZER, {}).get(_ADD_DUMMY_PREFIX_FIELD, 1)
        self.unknown_id = processor.unk_id()
        self.ids, self.scores, self.byte_ids = {}, {}, {}
        surface_forms = [b""] * len(processor)
        for token_id, piece in enumerate(
            processor.id_to_piece(list(range(len(processor))))
        ):
            if processor.is_byte(token_id):
                surface_forms[token_id] = bytes.fromhex(piece[3:5])
                self.byte_ids[surface_forms[token_id][0]] = token_id
            elif not processor.is_control(token_id) and token_id != self.unknown_id:
                surface_forms[token_id] = piece.encode()
                self.ids[piece], self.scores[piece] = token_id, processor.get_score(
                    token_id
                )
        surface_forms[self.unknown_id] = UNKNOWN_TEXT.encode()
        self._surfaces = pa.array(surface_forms, pa.binary())

        self._are_apart = np.ones((256, 256), bool)
        self._are_apart[:, 0x80:0xC0] = False
        piece_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in self.ids), np.uint8
        )
        self._are_apart[piece_bytes[:-1], piece_bytes[1:]] = False
        if not self.byte_ids:
            # Consecutive unknown characters form one token, so only split before a known character.
            self._are_apart[
                :, [chr(byte) not in self.ids or byte > 127 for byte in range(256)]
            ] = 0

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalization, replacing each space with the space marker."""
        return pa.array(
            map(self._library.normalize, texts.to_pylist()), pa.large_string()
        )

    def may_cut(self, data: np.ndarray) -> np.ndarray:
        """Mark safe split points: character boundaries whose byte pair occurs in no piece."""
        return self._are_apart.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(self.unknown_id).to_numpy()
        flat_ids = np.where(
            (flat_ids < 0) | (flat_ids >= len(self._surfaces)),
            self.unknown_id,
            flat_ids,
        )
        pieces = list_array(
            self._surfaces.take(flat_ids), ids.value_lengths().fill_null(0).to_numpy()
        )
        dummy_prefix = SPACE_MARK * self._adds_space
        texts = (
            text.decode(errors="replace")
            for text in pc.binary_join(pieces, b"").to_pylist()
        )
        decoded = [
            text.removeprefix(dummy_prefix).replace(SPACE_MARK, " ") for text in texts
        ]
        return pa.array(decoded, pa.string())


class Segmenter:
    """Viterbi segmenter that matches vocabulary pieces with an Aho-Corasick automaton."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._automaton.add_word(piece, (piece, len(piece), score))
        self._automaton.make_automaton()
        self._characters = {piece for piece in vocabulary.ids if len(piece) == 1}
        self._unknown_score = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        self._merges = functools.cache(self._merges_within)
        is_valid_transition = (
            self._survive_merging if vocabulary.is_bpe else lambda left, right: True
        )
        self._may_follow = functools.lru_cache(MAX_CACHED_PAIRS)(is_valid_transition)

    def segment_all(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each normalized text."""
        return pa.array(map(self.segment, texts.to_pylist()), pa.list_(pa.int32()))

    def segment(self, text: str) -> list[int]:
        """Return the token ids for a single normalized text."""
        matches = self._automaton.iter(text)
        has_unknown = not self._characters.issuperset(text)
        if has_unknown:
            matches = sorted(
                [*matches, *self._unknown_characters(text)], key=lambda m: m[0]
            )
        # Both lists are indexed by a piece's last position. Index -1 is the start-of-text sentinel.
        best_scores = [-math.inf] * len(text) + [0.0]
        best_pieces = [None] * len(text) + [""]
        is_valid_transition = self._may_follow
        for end, (piece, length, score) in matches:
            path_score = best_scores[end - length] + score
            if path_score > best_scores[end] and is_valid_transition(
                best_pieces[end - length], piece
            ):
                best_scores[end], best_pieces[end] = path_score, piece

        pieces, end = [], len(text) - 1
        while end >= 0:
            pieces.append(best_pieces[end])
            end -= len(best_pieces[end])
        pieces.reverse()
        if has_unknown:
            return self._with_fallback(pieces)
        return list(map(self._vocabulary.ids.get, pieces))

    def _unknown_characters(self, text: str) -> Iterator[tuple]:
        for end, character in enumerate(text):
            if character not in self._characters:
                yield end, (character, 1, self._unknown_score)

    def _with_fallback(self, pieces: list[str]) -> list[int]:
        """Map pieces to ids. Unknowns use byte fallback if available, or one unknown id per run."""
        vocabulary, ids = self._vocabulary, []
        for piece in pieces:
            if piece in vocabulary.ids:
                ids.append(vocabulary.ids[piece])
            elif vocabulary.byte_ids:
                ids += (vocabulary.byte_ids[byte] for byte in piece.encode())
            elif ids[-1:] != [vocabulary.unknown_id]:
                ids.append(vocabulary.unknown_id)
        return ids

    def _merges_within(self, piece: str) -> list[tuple[float, str, str]] | None:
        """Return a piece's BPE merge history, or None if its characters do not merge into it.

        Each state holds the score of the next merge and the current first and last symbols.
        """
        scores = self._vocabulary.scores
        symbols = list(piece)
        states = []
        while len(symbols) > 1:
            pair_scores = [
                scores.get(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
            ]
            if (best_score := max(pair_scores)) == -math.inf:
                return None
            states.append((best_score, symbols[0], symbols[-1]))
            pos = pair_scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return [*states, (-math.inf, piece, piece)]

    def _survive_merging(self, left: str, right: str) -> bool:
        """Return whether greedy BPE builds both pieces without merging across their boundary."""
        left_merges = self._merges(left)
        right_merges = self._merges(right)
        if not right_merges or not left:
            return bool(right_merges)
        scores, i, j = self._vocabulary.scores, 0, 0
        while True:
            (left_score, _, left_symbol), (right_score, right_symbol, _) = (
                left_merges[i],
                right_merges[j],
            )
            boundary_score = scores.get(left_symbol + right_symbol, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)


def _read_model(path: str) -> bytes:
    """Read the model bytes to ship with tasks, rejecting models that would encode incorrectly."""
    with open(path, "rb") as file:
        model = file.read()
    for field_number, value in _iter_protobuf_fields(model):
        if field_number == _PIECES and dict(_iter_protobuf_fields(value)).get(
            _PIECE_TYPE
        ) in (_USER_DEFINED, _UNUSED):
            raise ValueError(
                f"{path} has user-defined or unused pieces, which are not supported"
            )
        if (
            field_number == _TRAINER
            and dict(_iter_protobuf_fields(value)).get(_MODEL_TYPE, _UNIGRAM) > _BPE
        ):
            raise ValueError(f"{path} is neither a unigram nor a BPE model")
    return model


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield `(field_number, value)` pairs from a protobuf message, such as a model file."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        start = pos
        while message[pos] & 0x80:
            pos += 1
        pos += 1
        return sum((byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:pos]))

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field_number, message[pos : pos + size]
            pos += size
