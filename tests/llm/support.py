"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglathe.llm.tables import NULL_ID_RANK, SCHEMAS
from loglathe.sources.small import create_small_df

# Names that the operators use for their intermediate columns.
CLASHING_COLUMNS = """
    _aside_0 _aside_2 _salt best block digest features group key line lines n node place
    prediction probability rank rawPrediction row size
""".split()


def make_docs_df(spark, rows) -> DataFrame:
    return create_small_df(spark, rows, "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add `CLASHING_COLUMNS` and `extra_columns`, each with its own name as a literal value."""
    return df.withColumns(
        {name: F.lit(name) for name in (*CLASHING_COLUMNS, *extra_columns)}
    )


def assert_clashing_columns_kept(result: DataFrame) -> None:
    assert [
        tuple(row) for row in result.select(CLASHING_COLUMNS).distinct().collect()
    ] == [tuple(CLASHING_COLUMNS)]


def random_text(seed, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def make_edge_case_rows(first_id: int = 1_000) -> list[tuple]:
    """Build rows with null, empty, blank, non-ASCII and very long text, null IDs and a duplicate."""
    long_text = "\n".join(random_text(f"long {line}", 2_000) for line in range(250))
    texts = [
        None,
        None,
        "",
        " \t\r\n\v\f",
        "x",
        "É\u00a0é 日本語 \N{GRINNING FACE}\x00",
        long_text,
    ]
    rows = list(enumerate(texts, first_id))
    duplicate = (first_id + len(rows), random_text("repeated", 30))
    return [
        *rows,
        duplicate,
        duplicate,
        (None, duplicate[1]),
        (None, None),
        (-5, random_text("first", 20)),
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_doc_rank(doc_id: int | None) -> int:
    return NULL_ID_RANK if doc_id is None else doc_id


def connect_duckdb_to_corpus(data_dir: str):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection
