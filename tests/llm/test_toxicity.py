"""Tests for toxicity scoring. The insults and their obfuscated variants are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loglathe.llm.jobs import run_toxicity
from loglathe.llm.toxic_lexicon import STRONG, Lexicon, learn_tiers
from loglathe.llm.toxicity import score_toxicity, train_toxicity_model
from loglathe.llm.toxicity_features import FEATURE_NAMES, Tokens, dense_features
from loglathe.sources.small import create_small_df
from tests.llm.support import (
    assert_clashing_columns_kept,
    make_docs_df,
    make_edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows, read_table_rows

INSULTS = ["zurgle", "zurgling", "zurgface", "quux"]


def train_test_model(spark, rows, **options):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    edge_case_rows = [*rows_with_ids[:1], (None, "no id", 1)] * (len(rows) > 9)
    train_df = create_small_df(
        spark, rows_with_ids + edge_case_rows, "doc_id bigint, text string, toxic int"
    )
    train_df = with_clashing_columns(train_df, "draw", "fold", "weight")
    return train_toxicity_model(train_df, train_df, **options)


def make_text_with_insults(seed, insults):
    rng = random.Random(seed)
    words = [
        *random_text(seed, rng.randint(30, 90)).split(),
        *rng.choices(insults, k=rng.randint(3, 6)),
    ]
    return " ".join(rng.sample(words, len(words)))


def predictions(spark, model, texts):
    scored_df = score_toxicity(make_docs_df(spark, enumerate(texts)), model)
    return [
        predicted
        for (predicted,) in collect_rows(
            scored_df.orderBy("doc_id").select("predicted")
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(make_text_with_insults(n, INSULTS), 1) for n in range(80)] + [
        (random_text(-n, 60), 0) for n in range(400)
    ]
    rows += [(None, 0), ("", 0), ("zurgle", None), ("zurgle", 7), rows[0]]
    return train_test_model(spark, rows, sample_per_label=200, known_words=["wuzzock"])


def test_classifies_held_out_documents_without_label_leakage(
    spark, fleet_dir, tmp_path
):
    true_labels = {
        doc_id: toxic for doc_id, _, toxic in read_table_rows(fleet_dir, "labels")
    }
    result = collect_rows(run_toxicity(spark, fleet_dir))
    assert all(row[1] == (zlib.crc32(b"%d" % row[0]) % 3 == 1) for row in result)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for *_, score, predicted in result
    )
    held_out_results = [
        (true_labels[row[0]], row[3])
        for row in result
        if row[1] and row[0] in true_labels
    ]
    assert np.mean([predicted for toxic, predicted in held_out_results if toxic]) >= 0.8
    assert (
        np.mean([predicted for toxic, predicted in held_out_results if not toxic])
        <= 0.02
    )

    flipped_labels = [
        toxic ^ (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, toxic in true_labels.items()
    ]
    labels_table = pa.table(
        {"doc_id": list(true_labels), "toxic": pa.array(flipped_labels, pa.int32())}
    )
    pq.write_table(labels_table, tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{fleet_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert_same_rows(collect_rows(run_toxicity(spark, str(tmp_path))), result)


def test_detects_unseen_variants_obfuscations_and_known_words(spark, model):
    insult_groups = [
        INSULTS,
        ["Zurgmonger,"],
        ["Z.U.R.G.L.E!", "zurgl3", "zuuuurgle"],
        ["wuzzock"],
    ]
    texts = [
        make_text_with_insults(f"new {n}", insults)
        for n, insults in enumerate(insult_groups)
    ] + [random_text("new", 60)]
    assert predictions(spark, model, texts) == [1, 1, 1, 1, 0]
    assert (np.diff(model.calibration.predictions) >= 0).all()


def test_dense_features_match_hand_computed_values():
    texts = pa.array(["You ZURGLE!! what a qu*ux, really fine day", "you", "quux", ""])
    features = dense_features(Tokens(texts), Lexicon({"zurg*": STRONG, "quux": STRONG}))
    assert dict(zip(FEATURE_NAMES, features[0], strict=True)) == {
        "strong_density": 2 / 8,
        "weak_density": 2 / 8,
        "leaning_density": 2 / 8,
        "n_strong": 2,
        "n_distinct_listed": 2,
        "most_listed_in_a_passage": 2,
        "second_person_rate": 1 / 8,
        "second_person_proximity": 1 + 1 / 4,
        "capitalized_rate": 2 / 8,
        "all_capitals_rate": 1 / 8,
        "punctuation_rate": 3 / 8,
        "exclamation_rate": 2 / 8,
        "obfuscation_rate": 1 / 8,
        "obfuscated_listed_rate": 1 / 8,
    }
    assert features[2, FEATURE_NAMES.index("second_person_proximity")] == 0
    assert not features[3].any()


def test_learns_from_style_features_alone(spark):
    rows = [(random_text(n, 30).upper() + "!!!", 1) for n in range(40)]
    rows += [(random_text(n, 30), 0) for n in range(40)]
    model = train_test_model(spark, rows)
    assert predictions(
        spark, model, [random_text("new", 30).upper() + "!!!", random_text("new", 30)]
    ) == [1, 0]


def test_handles_edge_cases_and_preserves_extra_columns(spark, model):
    rows = make_edge_case_rows()
    scored_df = score_toxicity(
        with_clashing_columns(make_docs_df(spark, rows), "score"), model
    )
    checks_df = scored_df.selectExpr("doc_id", "score BETWEEN 0 AND 1", "predicted")
    assert_same_rows(collect_rows(checks_df), [(doc_id, True, 0) for doc_id, _ in rows])
    assert_clashing_columns_kept(scored_df)
    assert predictions(spark, model, []) == []


@pytest.mark.parametrize(
    "rows, score", [([], 0.5), ([("fine", 0)] * 4, 0.1), ([(None, 0), (None, 1)], 0.5)]
)
def test_score_equals_prior_when_training_data_has_no_signal(spark, rows, score):
    model = train_test_model(spark, rows)
    assert collect_rows(score_toxicity(make_docs_df(spark, [(1, "x")]), model)) == [
        (1, "x", score, 0)
    ]


def test_large_lexicon_is_not_truncated(spark):
    words_expr = "transform(sequence(1, 21000), n -> concat(if(id % 2 = 1, 'zurg', 'fine'), n)) AS words"
    sample_df = spark.range(48).selectExpr(
        words_expr, "id % 2 AS toxic", "id div 2 % 4 AS fold"
    )
    for tiers in learn_tiers(sample_df, n_folds=4, clean_weight=1.0):
        assert all(tiers.get(f"zurg{n}") == STRONG for n in range(1, 21_001))
        assert not any(term.startswith("fine") for term in tiers)
