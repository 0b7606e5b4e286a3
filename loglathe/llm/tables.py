"""Corpus table schemas, with helpers for passthrough columns and intermediate tables."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.session import temporary_settings
from loglathe.sources.folders import passing_folder, save
from loglathe.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Binary labels (0 or 1) for a subset of the documents.
    "labels": "doc_id bigint, quality int, toxic int",
    # Raw crawled web pages.
    "pages": "page_id bigint, url string, html string",
}
NULL_ID_RANK = 2**63 - 1
# Upstream shuffle files are no longer needed once a table is materialized.
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Materializer = Callable[[DataFrame], DataFrame]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from `data_dir` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def doc_rank() -> Column:
    """Return the document sort key: `doc_id`, with nulls last."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_RANK))


def alias_passthrough_columns(df: DataFrame, *input_cols: str) -> DataFrame:
    """Alias all columns except `input_cols` to avoid name collisions with intermediate columns."""
    return df.toDF(*_passthrough_aliases(df, input_cols))


def restore_passthrough_columns(
    df: DataFrame, original_df: DataFrame, *output_cols: str
) -> DataFrame:
    """Undo `alias_passthrough_columns` on `df`: select the original columns, then `output_cols`."""
    alias_pairs = zip(_passthrough_aliases(original_df, ()), original_df.columns)
    restored_cols = (
        F.col(alias if alias in df.columns else name).alias(name)
        for alias, name in alias_pairs
        if name.lower() not in output_cols
    )
    return df.select(*restored_cols, *output_cols)


@contextmanager
def work_tables(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames to shared storage, cleaned up on exit."""
    table_ids = itertools.count()
    with passing_folder(spark, label) as temp_dir:

        def materialize(df: DataFrame) -> DataFrame:
            with temporary_settings(spark, _SHUFFLE_CLEANUP_CONFIG):
                return save(df, f"{temp_dir}/{next(table_ids)}")

        yield materialize


def _passthrough_aliases(df: DataFrame, input_cols: tuple[str, ...]) -> list[str]:
    return [
        name if name.lower() in input_cols else f"_aside_{position}"
        for position, name in enumerate(df.columns)
    ]
