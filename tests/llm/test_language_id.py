import sys
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loglathe.llm import language_id
from loglathe.llm.batches import with_text_results
from loglathe.llm.jobs import run_language_id
from loglathe.llm.language_id import (
    identify_languages,
    reject_outliers,
    train_language_model,
)
from loglathe.llm.samples import in_fold
from loglathe.sources.small import create_small_df
from tests.llm.support import (
    assert_clashing_columns_kept,
    make_docs_df,
    make_edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows, read_table_rows

# Synthetic languages. "cc" uses two scripts.
ALPHABETS = [
    ("aa", "abcdefghijklmnop"),
    ("bb", "qrstuvwxyz"),
    ("cc", "абвгде"),
    ("cc", "αβγδεζ"),
]


def make_labelled_df(spark, rows):
    return create_small_df(spark, rows, "text string, lang string")


def collect_language_predictions(spark, model, texts):
    predictions_df = identify_languages(make_docs_df(spark, enumerate(texts)), model)
    return collect_rows(
        predictions_df.orderBy("doc_id").select("lang_pred", "rejected")
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (random_text(n, 40 + n, alphabet), lang)
        for lang, alphabet in ALPHABETS
        for n in range(120)
    ]
    rows += [
        (None, "aa"),
        ("123", "dd"),
        ("", "dd"),
        (random_text(0, 50, "日本語"), None),
        rows[0],
    ]
    return train_language_model(
        with_clashing_columns(make_labelled_df(spark, rows)), 100
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, fleet_dir, tmp_path
):
    documents = pq.read_table(f"{fleet_dir}/documents.parquet")
    true_labels = {row[0]: row[2] for row in read_table_rows(fleet_dir, "documents")}
    is_held_out = {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in true_labels
    }
    result = collect_rows(run_language_id(spark, fleet_dir))
    assert {row[0]: row[1] for row in result} == is_held_out
    assert np.mean([row[2] == true_labels[row[0]] for row in result if row[1]]) >= 0.98
    assert np.mean([row[5] for row in result]) < 0.005 and all(
        0 <= row[3] <= 1 for row in result
    )

    corrupted_labels = pa.array(
        ["xx" if is_held_out[doc_id] else lang for doc_id, lang in true_labels.items()]
    )
    pq.write_table(
        documents.set_column(2, "lang", corrupted_labels),
        tmp_path / "documents.parquet",
    )
    assert_same_rows(collect_rows(run_language_id(spark, str(tmp_path))), result)


def test_job_scores_each_text_once(spark, small_dir, monkeypatch):
    n_scored = spark.sparkContext.accumulator(0)

    def with_text_results_spy(docs, compute, schema):
        def count_and_compute(texts):
            n_scored.add(len(texts) if "distance" in schema else 0)
            return compute(texts)

        return with_text_results(docs, count_and_compute, schema)

    monkeypatch.setattr(language_id, "with_text_results", with_text_results_spy)
    assert len(collect_rows(run_language_id(spark, small_dir))) == n_scored.value


@pytest.mark.parametrize("size", [0, 60])
def test_deferred_radii_reject_the_same_rows(spark, size):
    # Synthetic texts. Rows with doc_id 3 are held out, so their incorrect label must not increase any radius.
    texts = [
        (random_text(n, 40 + n, alphabet), lang)
        for lang, alphabet in ALPHABETS
        for n in range(size)
    ]
    texts += [
        (None, "aa"),
        ("", "dd"),
        ("123", "dd"),
        (random_text(0, 100, "אבגדהוזח"), None),
    ]
    rows = [(doc_id, *text) for doc_id, text in enumerate(texts, 10)]
    rows += [rows[0], (None, *texts[0])]
    rows += [
        (3, f"qrstuvwxyz {random_text(n, 90, 'אבגדהוזח')}", "bb") for n in range(20)
    ]
    docs_df = create_small_df(spark, rows, "doc_id bigint, text string, lang string")
    docs_df = with_clashing_columns(docs_df, "radius").coalesce(2)
    is_training_row = ~in_fold(4, 2) & (F.col("doc_id") != 3)

    expected_df = identify_languages(
        docs_df, train_language_model(docs_df.filter(is_training_row))
    ).drop("text")
    deferred_model = train_language_model(
        docs_df.filter(is_training_row), defer_radii=True
    )
    actual_df = reject_outliers(
        identify_languages(docs_df, deferred_model), deferred_model, is_training_row
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert sorted(collect_rows(actual_df), key=repr) == sorted(
        collect_rows(expected_df), key=repr
    )
    assert actual_df.filter("rejected").count() == (24 if size else 5)


def test_multi_script_language_has_centroids_for_each_script(spark, model):
    assert model.languages == ["aa", "bb", "cc"]
    texts = [random_text("new", 100, alphabet).upper() for _, alphabet in ALPHABETS]
    assert collect_language_predictions(spark, model, texts) == [
        (lang, False) for lang, _ in ALPHABETS
    ]
    predictions_df = identify_languages(
        make_docs_df(spark, enumerate(texts[2:])), model
    )
    assert max(collect_rows(predictions_df.select("distance"))) < (0.2,)


def test_rejects_out_of_distribution_texts(spark, model):
    texts = [
        random_text(1, 100, "אבגדהוזח"),
        random_text(2, 3_000, "日本語のテキスト"),
        "12 + 34 ²",
        "",
        None,
    ]
    predictions = collect_language_predictions(spark, model, texts)
    assert [rejected for _, rejected in predictions] == [True] * 5
    assert [lang == "und" for lang, _ in predictions] == [
        False,
        False,
        True,
        True,
        True,
    ]


def test_handles_edge_cases_and_preserves_extra_columns(spark, model):
    rows = make_edge_case_rows()
    predictions_df = identify_languages(
        with_clashing_columns(make_docs_df(spark, rows), "score"), model
    )
    expected = [
        (doc_id, any(map(str.isalpha, text or "")), True) for doc_id, text in rows
    ]
    checks_df = predictions_df.selectExpr(
        "doc_id", "lang_pred <> 'und'", "score BETWEEN 0 AND 1"
    )
    assert_same_rows(collect_rows(checks_df), expected)
    assert_clashing_columns_kept(predictions_df)
    assert collect_language_predictions(spark, model, []) == []


def test_long_text_is_not_truncated(spark, model):
    assert (
        collect_language_predictions(
            spark, model, ["abc " * 50_000 + random_text(0, 2_000, "qrstuvwxyz")]
        )[0][0]
        == "bb"
    )


@pytest.mark.parametrize("rows, lang", [([], "und"), ([("one text", "aa")], "aa")])
def test_handles_empty_or_single_row_training_set(spark, rows, lang):
    model = train_language_model(make_labelled_df(spark, rows))
    assert collect_language_predictions(spark, model, ["я", None]) == [
        (lang, False),
        ("und", True),
    ]


def reference_ngram_counts(text):
    counts = Counter()
    for word in "".join(c if c.isalpha() else " " for c in text.lower()).split():
        ngrams = (
            f" {word} "[start : start + n]
            for n in (2, 3)
            for start in range(len(word) + 3 - n)
        )
        for ngram in (*word, *ngrams):
            ngram_hash = 0
            for character in ngram:
                ngram_hash = (ngram_hash ^ ord(character)) * 0x9E3779B1 % 2**32
            counts[ngram_hash >> 16] += 1
    return sorted(counts.items())


def test_lowercase_ngram_counts_match_reference_across_scripts():
    characters = map(chr, range(sys.maxunicode + 1))
    cased = "".join(c for c in characters if c.lower() != c.upper() and c not in "Σİ")
    # Synthetic texts, two of which exceed the block size.
    texts = [
        "",
        "12",
        "a",
        cased,
        f"{cased} Σ",
        "ΟΔΟΣ ΣΟΣ",
        "İki",
        "É\x00 日本語",
        "Ab " * 30_000,
    ]
    texts += ["", random_text(0, 15_000), "z", ""]
    actual = language_id._count_ngrams(
        pa.array(texts), language_id._build_lowercase_table()
    )
    expected = [reference_ngram_counts(text) for text in texts]
    assert actual.sizes.tolist() == [len(counts) for counts in expected]
    assert list(zip(actual.features, actual.weights)) == [
        pair for counts in expected for pair in counts
    ]


def test_ngram_counting_has_bounded_peak_memory():
    texts = pa.array([random_text(0, 2_000)] * 200)
    lowercase_table = language_id._build_lowercase_table()
    tracemalloc.start()
    try:
        language_id._count_ngrams(texts, lowercase_table)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 20 * texts.nbytes
