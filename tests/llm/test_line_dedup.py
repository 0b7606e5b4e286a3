import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loglathe.llm.line_dedup import (
    to_code_points,
    remove_duplicate_lines,
    variant_hashes,
    is_within_edit_distance,
)
from loglathe.operators import joins
from tests.llm.support import (
    assert_clashing_columns_kept,
    make_docs_df,
    make_edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows

SHORT_TEXTS = st.text("abé", max_size=7)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def brute_force_line_dedup(rows, max_edits, min_chars):
    def is_duplicate(line, other):
        allow_fuzzy_match = min(len(line), len(other)) >= min_chars
        return (
            line == other
            or allow_fuzzy_match
            and edit_distance(line, other) <= max_edits
        )

    seen_lines = set()
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), []
        for index, line in enumerate(map(str.strip, lines)):
            if line and any(is_duplicate(line, other) for other in seen_lines):
                removed_indices.append(index)
            seen_lines.add(line)
        deduplicated_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        yield doc_id, deduplicated_text, len(lines), len(
            removed_indices
        ), removed_indices


@pytest.mark.parametrize("max_edits, letters", [(0, "ab"), (1, "abé"), (2, "abcdé")])
def test_matches_brute_force_with_many_similar_lines(spark, max_edits, letters):
    rng = random.Random(max_edits)

    def make_random_line():
        return "".join(
            rng.choices(letters, k=rng.choice([0, 3, 5, 6, 7]))
        ) + rng.choice(["", "\r"])

    rows = [
        (doc_id, "\n".join(make_random_line() for _ in range(8)))
        for doc_id in range(50)
    ]
    result_df = remove_duplicate_lines(
        make_docs_df(spark, rows), max_edits, min_near_chars=4
    )
    assert_same_rows(
        collect_rows(result_df), brute_force_line_dedup(rows, max_edits, 4)
    )


def test_handles_edge_cases_and_preserves_extra_columns_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    long_line = random_text("one line", 40_000)
    edited_line = long_line[:100_000] + "#" + long_line[100_000:]
    rows = [
        *make_edge_case_rows(),
        (1, long_line),
        (2, f"before\n{edited_line}\nafter"),
        (2, "same id"),
    ]
    result_df = remove_duplicate_lines(
        with_clashing_columns(make_docs_df(spark, rows), "n_lines")
    )
    expected_changes = {
        (None, random_text("repeated", 30)): (None, "", [0]),
        rows[-2]: (2, "before\nafter", [1]),
    }
    expected = [expected_changes.get(row, (*row, [])) for row in rows]
    assert_same_rows(
        collect_rows(result_df.select("doc_id", "text", "removed_lines")), expected
    )
    assert_clashing_columns_kept(result_df)


def test_handles_empty_input(spark):
    assert collect_rows(remove_duplicate_lines(make_docs_df(spark, []))) == []


@settings(database=None, deadline=None)
@given(SHORT_TEXTS, SHORT_TEXTS, st.integers(0, 3))
def test_bounded_edit_distance_matches_full_levenshtein(left, right, max_edits):
    expected = edit_distance(left, right) <= max_edits
    assert (
        is_within_edit_distance(to_code_points(left), to_code_points(right), max_edits)
        == expected
    )


@settings(database=None, deadline=None)
@given(SHORT_TEXTS, st.integers(1, 3))
def test_deletion_variant_hashes_match_direct_hashes(text, max_deletions):
    lengths = range(max(len(text) - max_deletions, 0), len(text) + 1)
    variants = {
        "".join(chars) for length in lengths for chars in combinations(text, length)
    }
    expected = {
        next(variant_hashes(to_code_points(variant), 1))[0] for variant in variants
    }
    assert (
        set(np.concatenate([*variant_hashes(to_code_points(text), max_deletions)]))
        == expected
    )
    assert len(expected) == len(variants)
