import hashlib
from collections import defaultdict

import pytest

from loglathe.llm.exact_dedup import (
    MAX_FILTER_BYTES,
    drop_exact_duplicates,
    exact_copies,
)
from loglathe.session import temporary_settings
from tests.llm.support import (
    assert_clashing_columns_kept,
    make_docs_df,
    make_edge_case_rows,
    random_text,
    get_doc_rank,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows

ROWS = [
    *(
        (doc_id, random_text(doc_id % 170, 8) + " " * (doc_id % 3))
        for doc_id in range(400)
    ),
    (500, "a b"),
    (501, "a\n\vb"),
    (502, "\tab\f"),
    (503, "a\u00a0b"),
    (504, "A b"),
]


def brute_force_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(split_words(text))].append(
            (-len(text or ""), get_doc_rank(doc_id), doc_id)
        )
    for normalized_text, members in groups.items():
        canonical = min(members, key=lambda member: member[:2])
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        for member in members:
            yield member[2], canonical[2], len(members), member == canonical, digest


@pytest.mark.parametrize("max_filter_bytes", [1, MAX_FILTER_BYTES])
def test_matches_brute_force_regardless_of_filter_size(spark, max_filter_bytes):
    rows = ROWS + make_edge_case_rows()
    docs = with_clashing_columns(make_docs_df(spark, rows), "kept")
    with temporary_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        assert_same_rows(
            collect_rows(exact_copies(docs, max_filter_bytes)),
            brute_force_exact_dedup(rows),
        )


def test_few_unique_rows_are_shuffled_as_duplicate_candidates(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "string(least(id, 19000)) AS text"
    )
    candidate_files = [
        path for path in exact_copies(docs).inputFiles() if "/suspects-" in path
    ]
    assert 1_000 <= spark.read.parquet(*candidate_files).count() < 1_100


def test_drop_exact_duplicates_keeps_canonical_rows_with_all_columns(spark):
    rows = ROWS + make_edge_case_rows()
    deduplicated = drop_exact_duplicates(
        with_clashing_columns(make_docs_df(spark, rows))
    )
    expected_ids = {row[0] for row in brute_force_exact_dedup(rows) if row[3]}
    assert_same_rows(
        collect_rows(deduplicated.select("doc_id", "text")),
        {r for r in rows if r[0] in expected_ids},
    )
    assert_clashing_columns_kept(deduplicated)


def test_empty_table(spark):
    assert collect_rows(exact_copies(make_docs_df(spark, []))) == []
    assert collect_rows(drop_exact_duplicates(make_docs_df(spark, []))) == []
