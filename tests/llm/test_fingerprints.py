import random
from collections import Counter

import numpy as np
import pytest

from loglathe.llm.fingerprints import (
    FINGERPRINT_CELLS,
    fingerprint,
    fingerprint_difference,
    paragraph_digests,
    text_difference,
)
from loglathe.sources.small import create_small_df
from tests.llm.support import (
    assert_clashing_columns_kept,
    make_edge_case_rows,
    with_clashing_columns,
)
from tests.support import collect_rows

BOOK_PARAGRAPHS = [f"paragraph {number}" for number in range(50_000)]


def make_versions_df(spark, pairs):
    return create_small_df(spark, pairs, "old string, new string")


def collect_diffs(spark, pairs):
    diff_df = make_versions_df(spark, pairs).select(
        text_difference("old", "new").alias("found")
    )
    return collect_rows(diff_df.select("found.*"))


def brute_force_diff(old, new):
    texts = [(text or "").encode() for text in (old, new)]
    old_counts, new_counts = (
        Counter(filter(None, map(bytes.strip, text.split(b"\n")))) for text in texts
    )
    similarity = (
        (old_counts & new_counts).total() / (old_counts | new_counts).total()
        if old_counts | new_counts
        else 1.0
    )
    old_digests, new_digests = (
        set(paragraph_digests(text).view(np.int64).tolist()) for text in texts
    )
    return (
        sorted(old_digests - new_digests),
        sorted(new_digests - old_digests),
        pytest.approx(similarity),
    )


def test_text_difference_matches_brute_force(spark):
    rng = random.Random(8)
    paragraphs = [*BOOK_PARAGRAPHS[:90], "", " "]
    texts = [
        "\n".join(rng.choices(paragraphs, k=rng.randrange(200))) for _ in range(400)
    ]
    texts += [text for _, text in make_edge_case_rows()] + ["\n".join(BOOK_PARAGRAPHS)]
    pairs = [*zip(texts, texts[1:]), *zip(texts, texts)]
    assert [row[:3] for row in collect_diffs(spark, pairs)] == [
        brute_force_diff(*pair) for pair in pairs
    ]


def test_sketch_size_scales_with_diff_size_not_text_length(spark):
    pairs = [
        ("\n".join(BOOK_PARAGRAPHS), "\n".join(BOOK_PARAGRAPHS[n_dropped:]))
        for n_dropped in (2, 500)
    ]
    small_diff_cells, large_diff_cells = (row[3] for row in collect_diffs(spark, pairs))
    assert small_diff_cells == FINGERPRINT_CELLS and 500 < large_diff_cells < 8_000


def test_recovers_small_diffs_from_fingerprints_alone(spark):
    pairs = [
        ("a\nb\nc", " c \r\n\na\nd"),
        (None, " \n"),
        ("a", "\n".join(BOOK_PARAGRAPHS[:99])),
    ]
    fingerprints_df = make_versions_df(spark, pairs).select(
        fingerprint("old"), fingerprint("new")
    )
    stored_df = make_versions_df(
        spark, [*collect_rows(fingerprints_df), (None, "AAAA")]
    )
    diff_df = stored_df.select(fingerprint_difference("old", "new"))
    small_diff, blank_diff, large_diff, null_diff = (
        diff for (diff,) in collect_rows(diff_df)
    )
    assert (
        small_diff["removed"],
        small_diff["added"],
        small_diff["likeness"],
    ) == brute_force_diff(*pairs[0])
    assert (blank_diff["likeness"], large_diff, null_diff) == (1.0, None, None)


def test_fingerprints_are_deterministic_and_fixed_length(spark):
    texts = [text for _, text in make_edge_case_rows()]
    versions_df = with_clashing_columns(
        make_versions_df(spark, zip(texts, texts)), "print"
    )
    fingerprints_df = versions_df.withColumn("print", fingerprint("old"))
    fingerprints = {
        ((row.old or "").strip(), row.print) for row in fingerprints_df.collect()
    }
    assert (
        len(fingerprints)
        == len(dict(fingerprints))
        == len({value for _, value in fingerprints})
    )
    assert {len(value) for _, value in fingerprints} == {512}
    assert_clashing_columns_kept(fingerprints_df)


def test_handles_empty_input_and_rejects_invalid_cell_count(spark):
    assert collect_diffs(spark, []) == []
    with pytest.raises(ValueError):
        fingerprint("old", n_cells=10)


def test_malformed_fingerprints_return_null(spark):
    ((valid,),) = collect_rows(
        make_versions_df(spark, [("a\nb", None)]).select(fingerprint("old"))
    )
    # The malformed fingerprints are synthetic.
    stored_df = make_versions_df(
        spark, [(valid, other) for other in (valid, valid[:-1], "é", "x")]
    )
    similarity_df = stored_df.select(fingerprint_difference("old", "new")["likeness"])
    assert collect_rows(similarity_df) == [(1.0,), (None,), (None,), (None,)]
