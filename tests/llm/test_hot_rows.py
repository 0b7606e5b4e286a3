"""Tests for data skew caused by a few rows duplicated thousands of times, including their IDs."""

from collections import Counter

import pytest

from loglathe.llm.packing import pack_pieces
from loglathe.llm.shards import with_blocks
from loglathe.llm.substring_dedup import remove_duplicate_passages
from loglathe.sources.small import create_small_df
from tests.llm.support import make_docs_df, random_text
from tests.support import collect_rows


@pytest.mark.parametrize("hot_id", [7, None])
def test_duplicate_rows_are_balanced_across_blocks(spark, hot_id):
    rows = [(hot_id, "same")] * 2_000 + [
        (doc_id, "other") for doc_id in range(10, 4_010)
    ]
    blocks_df = with_blocks(make_docs_df(spark, rows), 20, ["doc_id"], "text")
    block_sizes = dict(collect_rows(blocks_df.groupBy("block").count()))
    assert (
        sum(block_sizes.values()) == len(rows)
        and max(block_sizes.values()) < 1.3 * len(rows) / 20
    )


def test_passages_are_not_deduplicated_between_identical_rows(spark):
    passage = random_text("passage", 20)
    suffix = random_text("rest", 15)
    rows = (
        [(1, passage)] * 2_000
        + [(None, f"{passage} {suffix}")] * 2_000
        + [(2, passage)]
    )
    assert Counter(
        collect_rows(remove_duplicate_passages(make_docs_df(spark, rows)))
    ) == {
        (1, passage, 20, 0): 2_000,
        (None, suffix, 35, 20): 2_000,
        (2, "", 20, 20): 1,
    }


def test_duplicate_pieces_fill_remaining_capacity_across_groups(spark):
    rows = [(None, 0, 548)] * 2_000 + [(doc_id, 0, 1_500) for doc_id in range(4_000)]
    pieces_df = create_small_df(spark, rows, "doc_id bigint, piece int, length bigint")
    packed_df = pack_pieces(pieces_df, pieces_per_group=500)
    sequence_lengths = collect_rows(
        packed_df.groupBy("sequence_id").sum("length").drop("sequence_id")
    )
    assert Counter(sequence_lengths) == {(2_048,): 2_000, (1_500,): 2_000}
