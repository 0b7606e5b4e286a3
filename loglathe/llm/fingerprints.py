"""Document fingerprints for paragraph-level diffs, using invertible Bloom lookup tables (IBLTs).

Each paragraph digest is added to three cells of a small table. Subtracting the tables of two
versions cancels their shared digests. The rest are decoded by peeling: a digest is recovered from
a pure cell (one holding a single digest) and removed from its other cells, which may become pure
in turn. If peeling stalls, the diff exceeds the table's capacity and a larger table is tried.

A paragraph is a non-blank line with leading and trailing whitespace stripped. Duplicate paragraphs
are counted separately, and order is ignored.
"""

import base64
import binascii
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from loglathe.llm.batches import (
    HashGroups,
    list_array,
    splitmix64,
    lengths_to_parent_indices,
    struct_array,
    to_utf8_bytes,
)

FINGERPRINT_CELLS = 24
CELLS_PER_DIGEST = 3
GROWTH = 4
# Each cell holds a digest sum and a tag sum. A tag packs a checksum into the high bits and a count
# of 1 into the low bits.
_COUNT_BITS = 32
_DIFFERENCE_SCHEMA = (
    "removed array<long>, added array<long>, likeness double, n_cells long"
)


def fingerprint(text: Column | str, n_cells: int = FINGERPRINT_CELLS) -> Column:
    """Return the base64-encoded sketch of a text, at 16 bytes per cell before encoding.

    Null and blank texts have the same fingerprint.
    """
    _validate_cell_count(n_cells)

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        tables = _build_sketches(
            [paragraph_digests(text) for text in to_utf8_bytes(texts)], n_cells
        )
        return pa.array(
            [base64.b64encode(table).decode() for table in tables], pa.string()
        )

    return F.arrow_udf(compute_fingerprints, "string")(text)


def text_difference(
    old: Column | str, new: Column | str, n_cells: int = FINGERPRINT_CELLS
) -> Column:
    """Diff two versions of a text and return a struct `removed, added, likeness, n_cells`.

    `removed` and `added` are sorted paragraph digests. `likeness` is the Jaccard similarity of the
    paragraphs, or 1 if neither version has any. `n_cells` is the sketch size at which decoding
    succeeded, growing from the given size. Null text is treated as empty.
    """
    _validate_cell_count(n_cells)
    schema = StructType.fromDDL(_DIFFERENCE_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def diff_texts(old_texts: pa.Array, new_texts: pa.Array) -> pa.Array:
        versions = [
            [*map(paragraph_digests, to_utf8_bytes(texts))]
            for texts in (old_texts, new_texts)
        ]
        pending_rows, sketch_size, decoded_rows, decoded_diffs = (
            np.arange(len(old_texts)),
            n_cells,
            [],
            [],
        )
        while len(pending_rows):
            sketches = [
                _build_sketches([digests[row] for row in pending_rows], sketch_size)
                for digests in versions
            ]
            diffs, is_decoded = _decode_differences(*sketches, arrow_type)
            decoded_diffs.append(diffs.filter(is_decoded))
            decoded_rows.append(pending_rows[is_decoded])
            pending_rows, sketch_size = pending_rows[~is_decoded], sketch_size * GROWTH
        return pa.concat_arrays(decoded_diffs).take(
            np.argsort(np.concatenate(decoded_rows))
        )

    return F.arrow_udf(diff_texts, schema)(old, new)


def fingerprint_difference(
    old: Column | str, new: Column | str, n_cells: int = FINGERPRINT_CELLS
) -> Column:
    """Compute `text_difference` from two stored fingerprints, without the original texts.

    Returns null if either fingerprint is null, truncated or the wrong size, or if the sketches are
    too small to decode the diff.
    """
    _validate_cell_count(n_cells)
    schema = StructType.fromDDL(_DIFFERENCE_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def diff_fingerprints(
        old_fingerprints: pa.Array, new_fingerprints: pa.Array
    ) -> pa.Array:
        tables = np.zeros((2, len(old_fingerprints), n_cells, 2), "<u8")
        is_valid = np.ones(len(old_fingerprints), bool)
        for sketches, fingerprints in zip(tables, (old_fingerprints, new_fingerprints)):
            for row, data in enumerate(
                map(_decode_fingerprint, to_utf8_bytes(fingerprints))
            ):
                if len(data) == sketches[row].nbytes:
                    sketches[row].flat = np.frombuffer(data, "<u8")
                else:
                    is_valid[row] = False
        diffs, is_decoded = _decode_differences(*tables, arrow_type)
        rows = np.arange(len(is_decoded))
        return diffs.take(pa.array(rows, mask=~(is_decoded & is_valid)))

    return F.arrow_udf(diff_fingerprints, schema)(old, new)


def paragraph_digests(text: bytes) -> np.ndarray:
    """Return a 64-bit digest per paragraph. Each occurrence of a duplicate gets its own digest."""
    counts = Counter(filter(None, map(bytes.strip, text.split(b"\n"))))
    digests = [
        xxhash.xxh3_64_intdigest(paragraph, occurrence)
        for paragraph, n in counts.items()
        for occurrence in range(n)
    ]
    return np.array(digests, np.uint64)


def _validate_cell_count(n_cells: int) -> None:
    if n_cells < 1 or n_cells % CELLS_PER_DIGEST:
        raise ValueError(
            f"the number of cells must be a positive multiple of {CELLS_PER_DIGEST}"
        )


def _decode_fingerprint(stored: bytes) -> bytes:
    """Decode a stored fingerprint to raw cell bytes, or return empty bytes for invalid base64."""
    try:
        return base64.b64decode(stored)
    except binascii.Error:
        return b""


def _checksum_tags(digests: np.ndarray) -> np.ndarray:
    return (splitmix64(digests) << _COUNT_BITS) + 1


def _update_tables(
    tables: np.ndarray, rows: np.ndarray, digests: np.ndarray, signs: np.ndarray
) -> None:
    """Add or subtract each digest in its row's table, updating one cell in each of 3 subtables."""
    subtable_size = tables.shape[1] // CELLS_PER_DIGEST
    deltas = (
        np.stack([digests, _checksum_tags(digests)], axis=1)
        * signs.astype(np.uint64)[:, None]
    )
    hashes = digests + np.uint64(subtable_size)
    for subtable in range(CELLS_PER_DIGEST):
        hashes = splitmix64(hashes)
        np.add.at(
            tables,
            (
                rows,
                subtable * subtable_size + (hashes % subtable_size).astype(np.int64),
            ),
            deltas,
        )


def _build_sketches(doc_digests: list[np.ndarray], n_cells: int) -> np.ndarray:
    tables = np.zeros((len(doc_digests), n_cells, 2), "<u8")
    rows = lengths_to_parent_indices([len(digests) for digests in doc_digests])
    _update_tables(
        tables, rows, np.concatenate(doc_digests), np.ones(len(rows), np.int64)
    )
    return tables


def _peel_tables(tables: np.ndarray) -> list[np.ndarray]:
    """Peel tables in place until no pure cell remains. Return recovered rows, digests and signs."""
    recovered = []
    active_rows = np.arange(len(tables))
    while len(active_rows):
        digests = tables[active_rows, :, 0]
        tags = tables[active_rows, :, 1]
        signs = (tags == _checksum_tags(digests)).astype(np.int64) - (
            -tags == _checksum_tags(-digests)
        )
        is_pure = signs != 0
        rows = active_rows[is_pure.nonzero()[0]]
        signs = signs[is_pure]
        # Deduplicate, since the same digest can appear in several pure cells at once.
        digests, rows, signs = HashGroups(
            digests[is_pure] * signs.astype(np.uint64), rows, signs
        ).parts
        _update_tables(tables, rows, digests, -signs)
        recovered.append((rows, digests.view(np.int64), signs))
        active_rows = np.unique(rows)
    return [np.concatenate(column) for column in zip(*recovered)]


def _decode_differences(
    old: np.ndarray, new: np.ndarray, arrow_type: pa.StructType
) -> tuple[pa.StructArray, np.ndarray]:
    """Return the diff of each pair of tables and a mask of the pairs that were fully decoded."""
    n_rows, n_cells, _ = old.shape
    n_old = (
        old[:, :, 1].astype(np.uint32).sum(axis=1, dtype=np.int64) // CELLS_PER_DIGEST
    )
    residual = old - new
    rows, digests, signs = _peel_tables(residual)
    order = np.lexsort((digests, rows))
    removed, added = (order[signs[order] == sign] for sign in (1, -1))
    n_removed, n_added = (
        np.bincount(rows[indices], minlength=n_rows) for indices in (removed, added)
    )
    n_union = n_old + n_added
    columns = [
        list_array(digests[removed], n_removed),
        list_array(digests[added], n_added),
        np.where(n_union > 0, (n_old - n_removed) / np.maximum(n_union, 1), 1.0),
        np.full(n_rows, n_cells),
    ]
    return struct_array(columns, arrow_type), ~residual.any(axis=(1, 2))
