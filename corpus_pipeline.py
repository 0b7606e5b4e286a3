"""Convert raw documents into packed training sequences in five stages.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage.
All but the last return the `documents` schema. Stages that remove text update `n_chars` and drop
documents left blank by the removal. Extra columns are dropped, and empty input yields empty
output. See the individual operators for how nulls, ties and duplicate rows are handled.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.llm.chunks import resolve_tokenizer_path
from loglathe.llm.exact_dedup import WHITE_SPACE
from loglathe.llm.jobs import BYTE_BPE_FILE
from loglathe.llm.language_id import identify_languages, train_language_model
from loglathe.llm.line_dedup import remove_duplicate_lines
from loglathe.llm.near_dedup import drop_near_duplicates
from loglathe.llm.packing import pack_pieces, tokenize_into_pieces
from loglathe.llm.substring_dedup import remove_duplicate_passages
from loglathe.llm.tables import read_corpus_table
from loglathe.session import build_session
from loglathe.sources.folders import RollingCheckpoint

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no labelled language and fill null `lang` with the prediction."""
    docs = docs.select(DOCUMENT_COLUMNS)
    accepted = identify_languages(docs, train_language_model(docs)).filter(
        ~F.col("rejected")
    )
    return accepted.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        DOCUMENT_COLUMNS
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line."""
    return _to_document_schema(remove_duplicate_lines(docs.select(DOCUMENT_COLUMNS)))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 13 or more words that appear in an earlier document."""
    return _to_document_schema(remove_duplicate_passages(docs.select(DOCUMENT_COLUMNS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a training sequence."""
    pieces = tokenize_into_pieces(docs, resolve_tokenizer_path(BYTE_BPE_FILE))
    packed = pack_pieces(pieces).withColumn("ids_crc32", F.crc32("token_ids"))
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, checkpointing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    ckpt = RollingCheckpoint(spark, "corpus")
    for _, stage in STAGES:
        docs = ckpt.replace(stage(spark, docs, sf_dir))
    return docs


def _to_document_schema(deduplicated: DataFrame) -> DataFrame:
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    retained = deduplicated.filter(
        is_unchanged | (F.btrim("text", F.lit(WHITE_SPACE)) != "")
    )
    return retained.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output_dir", help="new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output_dir)
