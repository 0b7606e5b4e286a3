import random
from itertools import combinations

import numpy as np
import pytest

from loglathe.llm import near_dedup
from loglathe.llm.batches import splitmix64
from loglathe.llm.near_dedup import (
    ERROR_PROBABILITY,
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicates,
)
from loglathe.llm.set_sketch import JointEstimate, merge_sketches, sketch_sets
from tests.llm.support import (
    assert_clashing_columns_kept,
    make_docs_df,
    make_edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows


def get_shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_near_dedup(rows):
    doc_shingles = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    components = {doc_id: {doc_id} for doc_id, _ in doc_shingles}
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in doc_shingles
        if shingles and doc_id is not None
    ]
    for (left_id, left), (right_id, right) in combinations(candidates, 2):
        n_common = len(left & right)
        if (
            100 * n_common >= 75 * (len(left) + len(right) - n_common)
            and right_id not in components[left_id]
        ):
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return [
        (i, len(shingles), min(components[i]), min(components[i]) == i)
        for i, shingles in doc_shingles
    ]


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def assign_shuffled_ids(texts):
    return list(zip(random.Random(0).sample(range(len(texts)), len(texts)), texts))


def test_matches_brute_force_on_chains_dense_clusters_and_edge_cases(spark):
    rng = random.Random(2)
    words = random_text("chain", 600).split()
    boilerplate = random_text("notice", 64)
    texts = [" ".join(words[start : start + 104]) for start in range(0, 480, 12)]
    texts += [
        f"{boilerplate} {random_text(seed, 4 + seed % 40)}" for seed in range(200)
    ]
    texts += [
        apply_random_edits(random_text("crowd", 120), rng, rng.randint(1, 4))
        for _ in range(200)
    ]
    texts += [
        "Two Words",
        "two\nwords",
        "words two",
        "É",
        "é",
        "a b c d e f g",
        "a b c d e f g h",
    ]
    rows = assign_shuffled_ids(texts) + make_edge_case_rows()
    rows.append((2_000, rows[-6][1][500_000:]))
    result_df = near_duplicates(
        with_clashing_columns(make_docs_df(spark, rows), "kept")
    )
    assert_same_rows(collect_rows(result_df), brute_force_near_dedup(rows))


def test_large_clusters_avoid_quadratic_comparisons(spark, monkeypatch):
    original_links = near_dedup._SimilaritySearch._links
    pair_counts = []

    def links_spy(search, pairs, sets):
        pair_counts.append(pairs.count())
        return original_links(search, pairs, sets)

    monkeypatch.setattr(near_dedup._SimilaritySearch, "_links", links_spy)
    monkeypatch.setattr(near_dedup, "PAIRS_PER_SALT", 200)
    rng = random.Random(3)
    boilerplate = random_text("notice", 100)
    texts = [
        apply_random_edits(random_text("crowd", 300), rng, 2) for _ in range(1_000)
    ]
    texts += [random_text("copy", 50)] * 1_000 + [
        f"{boilerplate} {random_text(seed, 20)}" for seed in range(1_000)
    ]
    result_df = near_duplicates(make_docs_df(spark, assign_shuffled_ids(texts)))
    assert result_df.filter("kept").count() == 1_002
    assert sum(pair_counts) < 3_000


def test_drop_near_duplicates_keeps_lowest_id_and_preserves_extra_columns(spark):
    text = random_text(1, 80)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (1, random_text(2, 80)),
        (None, text),
        (4, None),
        (5, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(make_docs_df(spark, rows))
    )
    assert_same_rows(collect_rows(deduplicated_df.select("doc_id", "text")), rows[1:])
    assert_clashing_columns_kept(deduplicated_df)


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert collect_rows(near_duplicates(make_docs_df(spark, []))) == []
    with pytest.raises(ValueError):
        SimilarityConfig(min_percent=101)


def sketch_ranges(n_sets, start, end):
    elements = np.arange(n_sets)[:, None] * 10**6 + np.arange(start, end)
    return sketch_sets(
        splitmix64(elements.ravel().astype(np.uint64)),
        np.full(n_sets, end - start),
        240,
    )


def test_merged_sketches_equal_sketch_of_union():
    merged = merge_sketches(sketch_ranges(20, 0, 3), sketch_ranges(20, 1, 5_000))
    assert (merged == sketch_ranges(20, 0, 5_000)).all()
    assert not sketch_ranges(2, 0, 0).any()


@pytest.mark.parametrize("scale", [1, 100])
def test_pairs_at_threshold_have_accurate_estimates_and_share_lsh_band(scale):
    left, right = (sketch_ranges(2_000, 0, size * scale) for size in (3, 4))
    estimate = JointEstimate(
        left, right, np.full(2_000, 3 * scale), np.full(2_000, 4 * scale)
    )
    assert estimate.similarity.mean() == pytest.approx(0.75, abs=0.01)
    assert estimate.may_reach(0.75, ERROR_PROBABILITY).all()
    assert (left == right).reshape(2_000, 48, 5).all(axis=2).any(axis=1).all()


def test_likelihood_filter_prunes_pairs_far_below_threshold():
    left = sketch_ranges(500, 0, 100)
    right = sketch_ranges(500, 40, 140)
    estimate = JointEstimate(left, right, np.full(500, 100), np.full(500, 100))
    assert estimate.similarity.mean() == pytest.approx(60 / 140, abs=0.01)
    assert not estimate.may_reach(0.75, ERROR_PROBABILITY).any()


def test_duplicate_rows_do_not_cause_join_fanout(spark):
    text = random_text("repeated", 100)
    other_text = random_text("other", 100)
    rows = [(1, text), (2, f"{text} more")] * 1_000 + [
        (2, other_text),
        (3, f"{other_text} more"),
    ]
    grouped = near_duplicates(make_docs_df(spark, rows)).groupBy(
        "doc_id", "component_id", "kept"
    )
    expected = [(1, 1, True, 1_000), (2, 1, False, 1_001), (3, 1, False, 1)]
    assert sorted(collect_rows(grouped.count())) == expected
