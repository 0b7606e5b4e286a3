"""Jobs that run each operator with production settings on the full tables in a data directory."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.llm import sentence_pieces
from loglathe.llm.archive import read_archive, write_archive
from loglathe.llm.chunks import resolve_tokenizer_path
from loglathe.llm.exact_dedup import exact_copies
from loglathe.llm.fingerprints import fingerprint
from loglathe.llm.language_id import (
    identify_languages,
    reject_outliers,
    train_language_model,
)
from loglathe.llm.line_dedup import remove_duplicate_lines
from loglathe.llm.near_dedup import near_duplicates
from loglathe.llm.packing import pack_pieces, tokenize_into_pieces
from loglathe.llm.samples import in_fold
from loglathe.llm.substring_dedup import remove_duplicate_passages
from loglathe.llm.tables import read_corpus_table
from loglathe.llm.toxicity import score_toxicity, train_toxicity_model
from loglathe.llm.warc import hex_to_base32, build_page_records, read_warc, write_warc
from loglathe.operators.columns import with_column_evaluated_once
from loglathe.sources.folders import passing_folder, create_scratch_folder

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"


def get_reference_sql(name: str) -> str:
    """Return the named DuckDB query that defines a job's expected result over the table views."""
    return (Path(__file__).parent / f"{name}.sql").read_text(encoding="utf-8")


def run_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts and a hash of its deduplicated text."""
    deduped_df = remove_duplicate_passages(_read_texts(spark, data_dir))
    # Skip single spaces: they are the common case, so this avoids most replacements.
    whitespace_pattern = r" [ \t-\r]++|[\t-\r][ \t-\r]*+"
    kept_sha256 = F.sha2(
        F.trim(
            F.regexp_replace(F.coalesce("text", F.lit("")), whitespace_pattern, " ")
        ),
        256,
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", kept_sha256.alias("kept_sha256")
    )


def run_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's token ID checksum and position in a 2,048-token sequence."""
    pieces_df = tokenize_into_pieces(
        _read_texts(spark, data_dir),
        resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir),
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def run_sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece IDs and whether they round-trip to the original text."""
    model_path = resolve_tokenizer_path(SENTENCE_PIECE_FILE, tokenizer_dir)
    return sentence_pieces.encode(_read_texts(spark, data_dir), model_path).drop("text")


def run_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the canonical copy."""
    return near_duplicates(_read_texts(spark, data_dir))


def run_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return exact_copies(_read_texts(spark, data_dir))


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing lines within one edit of an earlier line."""
    return remove_duplicate_lines(_read_texts(spark, data_dir))


def run_web_archive(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Round-trip pages through WARC and a content-addressed archive, and return their metadata."""
    archive_dir = archive_dir or create_scratch_folder(spark, "archive")
    with passing_folder(spark, "crawl") as crawl_dir:
        write_warc(
            build_page_records(read_corpus_table(spark, data_dir, "pages")),
            f"{crawl_dir}/warc",
        )
        write_archive(read_warc(spark, f"{crawl_dir}/warc"), archive_dir)
    return with_column_evaluated_once(
        read_archive(spark, archive_dir), "sha1", F.sha1("content")
    ).select(
        "page_id",
        F.octet_length("content").cast("bigint").alias("payload_bytes"),
        hex_to_base32(F.col("sha1")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def run_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fingerprint per document for paragraph-level diffs against later versions."""
    return _read_texts(spark, data_dir).select(
        "doc_id", fingerprint("text").alias("fingerprint")
    )


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training."""
    docs_df = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(4, 2)
    )
    model = train_language_model(docs_df.filter(~F.col("held_out")), defer_radii=True)
    return reject_outliers(
        identify_languages(docs_df, model), model, ~F.col("held_out")
    ).select("doc_id", "held_out", "lang_pred", "score", "distance", "rejected")


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. A third are held out of training."""
    docs_df = _read_texts(spark, data_dir)
    held_out = in_fold(3, 1)
    labels_df = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored_df = score_toxicity(docs_df, train_toxicity_model(docs_df, labels_df))
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
