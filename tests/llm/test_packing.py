import json
import math
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from loglathe.llm.chunks import resolve_tokenizer_path
from loglathe.llm.jobs import BYTE_BPE_FILE
from loglathe.llm.packing import (
    PackingLimits,
    pack_best_fit,
    pack_pieces,
    tokenize_into_pieces,
    build_training_sequences,
)
from loglathe.sources.small import create_small_df
from tests.llm.support import (
    assert_clashing_columns_kept,
    make_docs_df,
    make_edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows

FRAGMENTS = [
    *"ab Z9.,'!é日я\n\t\r\x00\x1c\x85\u00a0\u1680\u2003\u2028\u3000\N{GRINNING FACE}",
    *("  ", "\n\n", "'s", "'ll", "the", "...", "<|endoftext|>"),
]


def make_fuzzed_rows(n_rows):
    rng = random.Random(7)
    return [(doc_id, "".join(rng.choices(FRAGMENTS, k=40))) for doc_id in range(n_rows)]


def expected_pieces(rows, path, max_tokens):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        end_offsets = range(len(token_ids), 0, -max_tokens)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            yield doc_id, piece_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def make_lengths_df(spark, lengths):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return create_small_df(spark, rows, "doc_id bigint, piece int, length bigint")


def get_bin_contents(lengths, limits):
    bins = defaultdict(list)
    for length, bin_id in zip(lengths, pack_best_fit(np.array(lengths), limits)[0]):
        bins[bin_id].append(length)
    return list(bins.values())


def test_pieces_match_full_text_tokenization(spark):
    path = resolve_tokenizer_path(BYTE_BPE_FILE)
    rows = (
        make_fuzzed_rows(900)
        + make_edge_case_rows()
        + [(2_000 + n, " a" * n) for n in (2_047, 2_048)]
    )
    rows += [(3_000 + n, "ends in a blank line\n\n") for n in range(30)]
    pieces_df = tokenize_into_pieces(
        with_clashing_columns(make_docs_df(spark, rows), "length"), path
    )
    assert_same_rows(collect_rows(pieces_df), expected_pieces(rows, path, 2_048))


def test_tokenizer_with_normalizer_receives_unsplit_texts(spark, tmp_path):
    tokenizer_config = json.loads(
        Path(resolve_tokenizer_path(BYTE_BPE_FILE)).read_text(encoding="utf-8")
    )
    tokenizer_config["normalizer"] = {
        "type": "Strip",
        "strip_left": True,
        "strip_right": True,
    }
    (path := tmp_path / "stripping.json").write_text(json.dumps(tokenizer_config))
    pieces_df = tokenize_into_pieces(
        make_docs_df(spark, rows := make_fuzzed_rows(50)), str(path), max_tokens=16
    )
    assert_same_rows(collect_rows(pieces_df), expected_pieces(rows, str(path), 16))


def test_grouped_packing_is_contiguous_and_near_optimal(spark):
    rng = random.Random(1)
    lengths = [min(2_048, int(rng.lognormvariate(6, 1)) + 1) for _ in range(6_000)]
    packed_df = pack_pieces(
        with_clashing_columns(make_lengths_df(spark, lengths)), pieces_per_group=1_500
    )
    placements = sorted(
        collect_rows(packed_df.select("sequence_id", "offset", "length", "doc_id"))
    )
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length, _ in placements:
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert sorted(row[3] for row in placements) == list(range(6_000))
    assert max(sequence_lengths.values()) <= 2_048
    assert len(sequence_lengths) <= 1.005 * math.ceil(sum(lengths) / 2_048)
    assert_clashing_columns_kept(packed_df)


def test_enforces_token_document_and_attention_limits():
    assert get_bin_contents([6, 5, 4, 3, 2], PackingLimits(tokens=10)) == [
        [6, 4],
        [5, 3, 2],
    ]
    assert get_bin_contents([1] * 5, PackingLimits(tokens=10, documents=2)) == [
        [1, 1],
        [1, 1],
        [1],
    ]
    assert get_bin_contents(
        [9, 5, 5, 3, 1], PackingLimits(tokens=10, attention=0.4)
    ) == [[9], [5, 3, 1], [5]]


def test_weights_determine_best_fit_bin():
    lengths = [18, 5, 5, 5, 2]
    assert get_bin_contents(lengths, PackingLimits(20, 4, weights=(1, 0, 0))) == [
        [18, 2],
        [5, 5, 5],
    ]
    assert get_bin_contents(lengths, PackingLimits(20, 4, weights=(0, 1, 0))) == [
        [18],
        [5, 5, 5, 2],
    ]


@pytest.mark.parametrize("length", [11, math.nan])
def test_rejects_oversized_or_nan_piece_length(length):
    with pytest.raises(ValueError):
        pack_best_fit(np.array([length]), PackingLimits(tokens=10))


def test_null_length_piece_uses_no_tokens(spark):
    rows = [(1, 0, 1, b"abcd"), (None, None, None, None), (2, 0, 1, b"efgh")]
    pieces_df = create_small_df(
        spark, rows, "doc_id bigint, piece int, length bigint, token_ids binary"
    )
    assert collect_rows(build_training_sequences(pack_pieces(pieces_df))) == [
        (0, [1, 2, None], [0, 1, 2], b"abcdefgh")
    ]


def test_sequences_contain_every_piece_at_its_offset(spark):
    rows = [(doc_id, random_text(doc_id, doc_id)) for doc_id in range(40)] + [
        (None, None),
        (7, "x"),
    ] * 2
    path = resolve_tokenizer_path(BYTE_BPE_FILE)
    packed_df = pack_pieces(
        tokenize_into_pieces(make_docs_df(spark, rows), path, 64),
        PackingLimits(tokens=64),
    )
    actual = [
        (doc_id, token_bytes[4 * start : 4 * end])
        for _, doc_ids, offsets, token_bytes in collect_rows(
            build_training_sequences(packed_df)
        )
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], 64])
    ]
    assert_same_rows(
        actual, [(row[0], row[4]) for row in expected_pieces(rows, path, 64)]
    )


def test_handles_empty_input(spark):
    assert (
        collect_rows(
            pack_pieces(
                tokenize_into_pieces(
                    make_docs_df(spark, []), resolve_tokenizer_path(BYTE_BPE_FILE)
                )
            )
        )
        == []
    )
