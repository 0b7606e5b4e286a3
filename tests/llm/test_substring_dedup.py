import random

import numpy as np
import pytest

from loglathe.llm import substring_dedup
from loglathe.llm.batches import HashGroups
from loglathe.llm.substring_dedup import count_min_estimates, remove_duplicate_passages
from tests.llm.support import (
    assert_clashing_columns_kept,
    make_docs_df,
    make_edge_case_rows,
    random_text,
    get_doc_rank,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows, get_executed_plan, collect_rows


def brute_force_substring_dedup(rows, width):
    min_rank_by_ngram = {}
    for doc_id, text in sorted(rows, key=lambda row: get_doc_rank(row[0])):
        words = split_words(text)
        for start in range(len(words) - width + 1):
            min_rank_by_ngram.setdefault(
                tuple(words[start : start + width]), get_doc_rank(doc_id)
            )
    for doc_id, text in rows:
        words, removed_indices = split_words(text), set()
        for start in range(len(words) - width + 1):
            if min_rank_by_ngram[tuple(words[start : start + width])] < get_doc_rank(
                doc_id
            ):
                removed_indices.update(range(start, start + width))
        remaining_words = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
        yield doc_id, remaining_words, len(words), len(removed_indices)


def collect_deduplicated_words(spark, rows, width):
    result = collect_rows(remove_duplicate_passages(make_docs_df(spark, rows), width))
    return [(doc_id, split_words(text), *counts) for doc_id, text, *counts in result]


def make_overlapping_docs(n_docs):
    rng = random.Random(1)
    passages = [random_text(seed, rng.randint(3, 40)) for seed in range(60)]
    return [
        (doc_id, " \n".join(rng.choices(passages, k=4))) for doc_id in range(n_docs)
    ]


def test_matches_brute_force_with_edge_cases(spark):
    rows = make_overlapping_docs(200) + make_edge_case_rows()
    rows.append((5_000, f"new start {rows[206][1][-3_000:]}"))
    assert_same_rows(
        collect_deduplicated_words(spark, rows, 13),
        brute_force_substring_dedup(rows, 13),
    )


@pytest.mark.parametrize("width", [1, 4])
def test_sketch_collisions_do_not_affect_results(spark, monkeypatch, width):
    monkeypatch.setattr(substring_dedup, "COUNTERS_PER_KEY", 1)
    monkeypatch.setattr(substring_dedup, "SKETCH_DEPTH", 1)
    rows = [(doc_id, random_text(doc_id, 50, "ab")) for doc_id in range(100)]
    assert_same_rows(
        collect_deduplicated_words(spark, rows, width),
        brute_force_substring_dedup(rows, width),
    )


def test_preserves_original_bytes_outside_removed_passages(spark):
    rows = [
        (1, "a b c a b c"),
        (2, "  x\t\ty\na  b\nc z\r\n"),
        (3, "A b c then\n\na b c\n"),
        (4, "b c z"),
        (5, " a b "),
        (6, None),
    ]
    assert sorted(
        collect_rows(remove_duplicate_passages(make_docs_df(spark, rows), 3))
    ) == [
        (1, "a b c a b c", 6, 0),
        (2, "  x\t\ty\nz\r\n", 6, 3),
        (3, "A b c then", 7, 3),
        (4, "", 3, 3),
        (5, " a b ", 2, 0),
        (6, None, 0, 0),
    ]


def test_count_min_never_underestimates_and_rarely_overestimates():
    keys = np.concatenate([np.arange(50_000), np.arange(1_000), np.zeros(700)]).astype(
        np.int32
    )
    estimates = count_min_estimates(keys, np.ones(len(keys), np.int8))
    true_counts = np.bincount(keys)[keys]
    assert (estimates >= true_counts).all()
    assert (estimates[true_counts == 1] > 1).mean() < 0.02


def test_hash_groups_distinguish_partial_digest_collisions():
    groups = HashGroups(np.array([7, 7, 7, 1]), np.array([2, 3, 2, 9]))
    assert groups.spread(groups.sizes).tolist() == [2, 1, 2, 1]


def test_plan_shuffles_texts_once_without_broadcast(spark):
    plan = get_executed_plan(
        remove_duplicate_passages(make_docs_df(spark, make_overlapping_docs(20)))
    )
    shuffles = [
        line for line in plan.splitlines() if "- Exchange hashpartitioning" in line
    ]
    assert plan.count("- ReusedExchange") == 2 and len(shuffles) == 5
    assert "Broadcast" not in plan


def test_preserves_extra_columns(spark):
    docs_df = with_clashing_columns(
        make_docs_df(spark, make_overlapping_docs(9)), "n_words"
    )
    assert_clashing_columns_kept(result_df := remove_duplicate_passages(docs_df))
    assert result_df.dtypes[-2:] == [("n_words", "bigint"), ("n_removed", "bigint")]


def test_handles_empty_input_and_rejects_invalid_window_size(spark):
    assert collect_rows(remove_duplicate_passages(make_docs_df(spark, []))) == []
    with pytest.raises(ValueError):
        remove_duplicate_passages(make_docs_df(spark, []), 0)
