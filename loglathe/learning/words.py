"""Bag-of-words features for models that use only the message text."""

from pyspark.ml import Transformer
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Match words in any script, with an optional short code as in `status=503`. Other numbers, ids and
# the one- or two-letter ASCII fragments inside them are excluded because they vary between lines.
_WORD = r"(?U)(?<!\w)(?![a-z]{1,2}(?!\w))\p{L}[\p{L}\p{M}]*+(?:=\d{1,3})?(?!\w)"
_WORDS = f"regexp_extract_all(lower(message), r'{_WORD}', 0)"


def wording() -> Column:
    """Join the words of the `message` column into one string for efficient grouping."""
    return F.array_join(F.expr(_WORDS), " ").alias("wording")


def with_words(df: DataFrame) -> DataFrame:
    """Add a `words` array by splitting the `wording` column."""
    return df.withColumn("words", F.array_remove(F.split("wording", " "), ""))


def build_word_tokenizer() -> Transformer:
    """Build a persistable pipeline stage that tokenizes `message` into `words`."""
    return SQLTransformer(statement=f"SELECT *, {_WORDS} AS words FROM __THIS__")


def build_word_hasher(n_features: int, output_col: str) -> HashingTF:
    """Build a stage that vectorizes `words`. With feature hashing, no word is out of vocabulary."""
    return HashingTF(
        numFeatures=n_features, binary=True, inputCol="words", outputCol=output_col
    )
