"""Test the jobs against their reference SQL, and the pipeline end to end."""

import zlib

import pytest

import corpus_pipeline
from loglathe.llm import jobs
from loglathe.llm.__main__ import main
from loglathe.llm.tables import SCHEMAS
from loglathe.sources.folders import materialize
from loglathe.sources.small import create_small_df
from tests.llm.support import (
    connect_duckdb_to_corpus,
    make_edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows

STATEMENTS = {
    "repeated_passages": jobs.run_substring_dedup,
    "near_duplicates": jobs.run_near_dedup,
    "exact_copies": jobs.run_exact_dedup,
    "archived_pages": jobs.run_web_archive,
}


def make_documents_df(spark, rows):
    full_rows = [
        (doc_id, text, lang, None, text and len(text) or None)
        for doc_id, text, lang in rows
    ]
    return create_small_df(spark, full_rows, SCHEMAS["documents"])


def get_stage_outputs(spark, docs_df):
    """Chain the stages, adding unrelated columns to each input, and return the outputs by stage name."""
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = outputs[name] = materialize(
            stage(spark, with_clashing_columns(docs_df), ""), name
        )
    return outputs


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, fleet_dir, name):
    actual = STATEMENTS[name](spark, fleet_dir).toArrow()
    expected = (
        connect_duckdb_to_corpus(fleet_dir)
        .sql(jobs.get_reference_sql(name))
        .to_arrow_table()
    )
    assert expected.num_rows and actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def test_cli_writes_parquet_output(spark, small_dir, tmp_path):
    main(["packing", "--data", small_dir, "--output", str(tmp_path / "out")])
    first_pieces_df = spark.read.parquet(str(tmp_path / "out")).filter("piece = 0")
    assert (
        first_pieces_df.count()
        == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    )


def test_duplicate_documents_have_same_fingerprint(spark, small_dir):
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    fingerprints_df = docs_df.join(jobs.run_fingerprints(spark, small_dir), "doc_id")
    pairs = collect_rows(fingerprints_df.select("text", "fingerprint"))
    assert len(pairs) == docs_df.count() and len(set(pairs)) == len(dict(pairs))
    assert len({fingerprint for _, fingerprint in pairs}) > 0.9 * len(dict(pairs))


def test_each_stage_removes_only_its_target_content(spark):
    clean_texts = {doc_id: random_text(doc_id, 200) for doc_id in range(40)}
    footer = random_text("footer", 8)
    passage = random_text("passage", 60)
    dirty_texts = {
        100: random_text("foreign", 200, "אבגדהוזחטיכלמנסע"),
        101: f"{random_text(101, 50)}\n{footer}",
        102: f"{random_text(102, 50)}\n{footer}!",
        103: clean_texts[0],
        104: f"two words {clean_texts[1]}",
        105: f"{passage} {random_text(105, 90)}",
        106: f"{random_text(106, 90)} {passage}",
    }
    rows = [(*row, "aa") for row in clean_texts.items()] + [
        (*row, None) for row in dirty_texts.items()
    ]
    docs_df = make_documents_df(
        spark, rows + [(*row, None) for row in make_edge_case_rows()]
    )
    *filtered_dfs, packed_df = get_stage_outputs(spark, docs_df).values()
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in filtered_dfs)

    def collect_texts_by_id(df):
        return dict(
            collect_rows(df.filter("doc_id BETWEEN 0 AND 999").select("doc_id", "text"))
        )

    expected = clean_texts | dirty_texts
    changes = [
        {100: None},
        {102: random_text(102, 50), 103: None},
        {104: None},
        {106: random_text(106, 90)},
    ]
    for stage_df, change in zip(filtered_dfs, changes, strict=True):
        expected = {
            doc_id: text for doc_id, text in (expected | change).items() if text
        }
        assert collect_texts_by_id(stage_df) == expected
    assert filtered_dfs[-1].filter("lang IS NULL OR n_chars <> length(text)").isEmpty()
    first_pieces_df = packed_df.filter("piece = 0").select("doc_id")
    assert_same_rows(
        collect_rows(first_pieces_df), collect_rows(filtered_dfs[-1].select("doc_id"))
    )


def test_pipeline_packs_most_documents_and_tolerates_executor_loss(spark, small_dir):
    result_df = corpus_pipeline.run(spark, small_dir)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    pieces = result_df.collect()
    assert all(zlib.crc32(piece.token_ids) == piece.ids_crc32 for piece in pieces)
    n_documents = spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert 0.8 * n_documents < len({piece.doc_id for piece in pieces}) < n_documents


def test_all_stages_handle_empty_input(spark):
    assert all(
        stage_df.isEmpty()
        for stage_df in get_stage_outputs(spark, make_documents_df(spark, [])).values()
    )
