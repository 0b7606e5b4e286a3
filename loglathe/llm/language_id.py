"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as a normalised TF-IDF vector of hashed character 1- to 3-grams. Vectors
are clustered per language, so different registers and text lengths get their own centroids. The
predicted language is that of the centroid with the highest cosine similarity. A text is rejected
as an outlier if its distance to that centroid is much greater than is typical for labelled texts
of the same language and length.

Document frequencies and distance statistics are computed from all labelled rows. Only clustering
uses a sample, of at most `sample_per_language` distinct texts per language.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglathe.llm.batches import (
    flatten_lists,
    list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    run_starts,
    iter_text_slices,
    with_text_results,
)
from loglathe.llm.samples import sampling_hash, sample_hashes_per_label
from loglathe.llm.tables import restore_passthrough_columns, alias_passthrough_columns
from loglathe.operators.joins import attach, broadcast_or_salted_join
from loglathe.sources.folders import materialize
from loglathe.sources.small import collect_small, create_small_df

UNDETERMINED = "und"
MAX_GRAM = 3
FEATURE_BITS = 16
N_FEATURES = 1 << FEATURE_BITS
# Count n-grams in blocks of whole texts that are small enough to fit in the CPU cache.
BLOCK_CHARACTERS = 1 << 16
SAMPLE_PER_LANGUAGE = 1_500
CENTROIDS_PER_LANGUAGE = 4
CLUSTERING_STEPS = 10
MAX_CENTROIDS = 2_000
# Texts are compared within length classes: power-of-two buckets of their distinct n-gram count.
N_LENGTH_CLASSES = FEATURE_BITS + 1
# Reject a text only if its cosine similarity is below this fraction of the mean and also this many
# standard deviations below the mean.
MIN_SHARE_OF_USUAL, MIN_DEVIATIONS = 0.5, 4.0
MIN_CLASS_SIZE = 5


@dataclass(frozen=True)
class LanguageModel:
    """Model fitted by `train_language_model`. Its size scales with languages, not corpus size."""

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    language_of_centroid: np.ndarray
    # Maximum accepted cosine distance, indexed by language and length class.
    radii: np.ndarray


class _SparseVectors(NamedTuple):
    """A batch of sparse vectors concatenated into flat arrays."""

    sizes: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-feature `values` within each vector."""
        sums = np.add.reduceat(
            np.append(values, np.float32(0)), lengths_to_offsets(self.sizes)[:-1]
        )
        return sums * (self.sizes > 0)

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return the cosine similarity matrix, with shape (n_vectors, n_centroids)."""
        dot_products = [
            self.sums(centroid.take(self.features) * self.weights)
            for centroid in centroids
        ]
        return np.array(dot_products).reshape(len(centroids), len(self.sizes)).T


def train_language_model(
    labelled_df: DataFrame,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    centroids_per_language: int = CENTROIDS_PER_LANGUAGE,
    defer_radii: bool = False,
) -> LanguageModel:
    """Train a model on `text, lang`, ignoring rows with a null `lang` or no letters.

    Fitting the rejection radii requires scoring every row. If the rows will be scored anyway, set
    `defer_radii` to leave that step to `reject_outliers`. Until then, no distance limit applies.
    """
    train_df = labelled_df.select("text", "lang").filter(_is_trainable())
    idf = _inverse_document_frequencies(train_df)
    sample_keys_df = sample_hashes_per_label(
        train_df, "lang", "text", sample_per_language
    )
    matched_df = broadcast_or_salted_join(
        train_df.select("*", sampling_hash("text")),
        sample_keys_df,
        sample_keys_df.columns,
        "inner",
    )
    sample_df = matched_df.dropDuplicates(sample_keys_df.columns)
    centroids_df = _fit_centroids(sample_df, idf, centroids_per_language)
    centroid_rows = sorted(collect_small(centroids_df, "centroids", MAX_CENTROIDS))
    languages = sorted({lang for lang, _ in centroid_rows})
    model = LanguageModel(
        languages,
        idf,
        centroids=np.array(
            [np.frombuffer(centroid, np.float32) for _, centroid in centroid_rows]
        ),
        language_of_centroid=np.array(
            [languages.index(lang) for lang, _ in centroid_rows]
        ),
        radii=np.ones((len(languages), N_LENGTH_CLASSES)),
    )
    if defer_radii:
        return model
    return replace(
        model, radii=_fit_rejection_radii(identify_languages(train_df, model), model)
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred, score, distance, length_class, rejected`, computed from `text` only.

    `distance` is the cosine distance to the nearest centroid. `score`, from 0 to 1, is the relative
    similarity margin over the second-best language. A `rejected` text matches no trained language,
    so its `lang_pred` is only the nearest one. Ties are broken alphabetically by language.

    Texts that are null or have no letters are labelled `und` with score 0 and rejected. If the
    model is empty, all other texts are also `und`, but not rejected. Texts are never truncated.
    Rows are scored independently, so null and duplicate IDs have no effect. Empty input produces
    empty output.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)
    radii = np.vstack([model.radii, np.ones(N_LENGTH_CLASSES)])
    lowercase_table = _build_lowercase_table()

    def predict(texts: pa.Array) -> tuple:
        vectors = _tf_idf(_count_ngrams(texts, lowercase_table), model.idf)
        # Pad with two zero columns in case the model has fewer than two languages.
        similarities = np.zeros((len(texts), len(model.languages) + 2))
        for lang_index, column in zip(
            model.language_of_centroid, vectors.cosines(model.centroids).T
        ):
            similarities[:, lang_index] = np.maximum(
                similarities[:, lang_index], np.minimum(column, 1)
            )
        second_best, best = np.sort(similarities)[:, -2:].T
        has_letter = vectors.sizes > 0
        nearest = np.where(has_letter, similarities.argmax(axis=1), -1)
        length_class = np.log2(np.maximum(vectors.sizes, 1)).astype(np.int32)
        rejected = ~has_letter | (1 - best > radii[nearest, length_class])
        score = (best - second_best) / np.where(best > 0, best, 1)
        return labels[nearest], score, 1 - best, length_class, rejected

    schema = "lang_pred string, score double, distance double, length_class int, rejected boolean"
    return with_text_results(docs_df, predict, schema)


def reject_outliers(
    predictions_df: DataFrame, model: LanguageModel, is_training_row: Column
) -> DataFrame:
    """Fit the deferred radii on the output of `identify_languages` and update `rejected`.

    `is_training_row` marks the rows the model was trained on. Predictions are materialized so that
    each text is scored only once. The `text` column is neither materialized nor returned.
    """
    join_keys = ["lang_pred", "length_class"]
    flagged_df = predictions_df.select("*", is_training_row & _is_trainable()).drop(
        "text"
    )
    scores_df = materialize(
        alias_passthrough_columns(
            flagged_df, *join_keys, "lang", "distance", "rejected"
        ),
        "scores",
    )
    radii = _fit_rejection_radii(scores_df.filter(scores_df.columns[-1]), model)
    radii_df = create_small_df(
        predictions_df.sparkSession,
        [
            (model.languages[lang_index], length_class, radius)
            for (lang_index, length_class), radius in np.ndenumerate(radii)
        ],
        "lang_pred string, length_class int, radius double",
    )
    is_outlier = F.coalesce(F.col("distance") > F.col("radius"), F.lit(False))
    result_df = attach(scores_df, F.broadcast(radii_df), join_keys)
    result_df = result_df.withColumn("rejected", F.col("rejected") | is_outlier)
    return restore_passthrough_columns(result_df, predictions_df.drop("text"))


def _is_trainable() -> Column:
    return F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")


def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and non-letters to a space."""
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    is_letter = np.char.isalpha(characters)
    lowercase_table = np.full(len(characters), ord(" "), np.uint32)
    lowercase_table[is_letter] = [
        ord(letter.lower()[0]) for letter in characters[is_letter].tolist()
    ]
    return lowercase_table


def _count_ngrams(texts: pa.Array, lowercase_table: np.ndarray) -> _SparseVectors:
    """Count the character n-grams in each text's lowercased, space-padded words."""
    # A lookup table cannot lowercase U+03A3 (position-dependent) or U+0130 (yields 2 code points).
    padded = [
        f" {t.lower() if 'Σ' in t or 'İ' in t else t} " for t in texts.to_pylist()
    ]
    block_starts = run_starts(
        lengths_to_offsets([len(text) for text in padded])[:-1] // BLOCK_CHARACTERS
    )
    blocks = [
        _count_block_ngrams(padded[start:end], lowercase_table)
        for start, end in pairwise([*block_starts, len(padded)])
    ]
    return _SparseVectors(*map(np.concatenate, zip(*blocks)))


def _count_block_ngrams(
    padded: list[str], lowercase_table: np.ndarray
) -> _SparseVectors:
    joined = "".join([*padded, " " * MAX_GRAM])
    code_points = lowercase_table.take(np.frombuffer(joined.encode("utf-32-le"), "<u4"))
    in_word = code_points != ord(" ")
    size = len(code_points) - MAX_GRAM
    # Rows are 1-based. Positions with no n-gram get key 0, which is cheaper than dropping them.
    row_keys = np.arange(1, len(padded) + 2, dtype=np.uint32) << FEATURE_BITS
    row_prefixes = np.repeat(row_keys[:-1], [len(text) for text in padded])

    keys = np.empty((MAX_GRAM, size), np.uint32)
    hashes = np.uint32(0)
    is_ngram = in_word[:size]
    for offset in range(MAX_GRAM):
        hashes = (hashes ^ code_points[offset : offset + size]) * np.uint32(0x9E3779B1)
        keys[offset] = (row_prefixes | hashes >> 32 - FEATURE_BITS) * is_ngram
        # A bigram needs at least one letter. Longer n-grams may have spaces only at their ends.
        is_ngram = (
            is_ngram & in_word[offset : offset + size]
            if offset
            else is_ngram | in_word[1 : 1 + size]
        )
    keys = keys.ravel()
    keys.sort()
    starts = run_starts(keys)[1:]
    distinct_keys = keys[starts]
    sizes = np.diff(np.searchsorted(distinct_keys, row_keys))
    features = (distinct_keys & (N_FEATURES - 1)).astype(np.int64)
    return _SparseVectors(sizes, features, np.diff(starts, append=len(keys)))


def _tf_idf(counts: _SparseVectors, idf: np.ndarray) -> _SparseVectors:
    weights = (1 + np.log(counts.weights.astype(np.float32))) * idf.take(
        counts.features
    )
    norms = np.sqrt(counts.sums(weights**2))
    return counts._replace(weights=weights / np.repeat(norms, counts.sizes))


def _inverse_document_frequencies(rows: DataFrame) -> np.ndarray:
    lowercase_table = _build_lowercase_table()

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the document count.
        counts = np.zeros(N_FEATURES + 1, np.int64)
        for texts in iter_text_slices(batch["text"] for batch in batches):
            counts += np.bincount(
                _count_ngrams(texts, lowercase_table).features, minlength=len(counts)
            )
            counts[-1] += len(texts)
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts_df = rows.select("text").mapInArrow(
        count_document_frequencies, "feature long, n long"
    )
    totals = partial_counts_df.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(N_FEATURES + 1)
    counts[totals["feature"].to_numpy()] = totals["n"].to_numpy()
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _fit_centroids(
    sample_df: DataFrame, idf: np.ndarray, n_centroids: int
) -> DataFrame:
    """Cluster each language's bounded sample within a single task and return `lang, centroid`."""
    lowercase_table = _build_lowercase_table()

    def vectorize(texts: pa.Array) -> tuple:
        sizes, features, weights = _tf_idf(_count_ngrams(texts, lowercase_table), idf)
        return sizes, list_array(features, sizes), list_array(weights, sizes)

    def cluster_language(group: pa.Table) -> pa.Table:
        sorted_group = group.sort_by("draw")
        flat_arrays = (
            flatten_lists(sorted_group[name]) for name in ("features", "weights")
        )
        centroids = _spherical_k_means(
            _SparseVectors(sorted_group["size"].to_numpy(), *flat_arrays), n_centroids
        )
        centroid_bytes = pa.array(
            [centroid.tobytes() for centroid in centroids], pa.binary()
        )
        return pa.table(
            {"lang": group["lang"][: len(centroids)], "centroid": centroid_bytes}
        )

    schema = "size long, features array<int>, weights array<float>"
    vectors_df = (
        with_text_results(sample_df, vectorize, schema)
        .drop("text")
        .filter(F.col("size") > 0)
    )
    return vectors_df.groupBy("lang").applyInArrow(
        cluster_language, "lang string, centroid binary"
    )


def _spherical_k_means(vectors: _SparseVectors, k: int) -> np.ndarray:
    """Fit up to `k` unit-norm centroids, with the initial clusters assigned by text length."""
    n = len(vectors.sizes)
    vector_indices = lengths_to_parent_indices(vectors.sizes)
    assignments = np.argsort(np.argsort(vectors.sizes, kind="stable")) * k // n
    for _ in range(CLUSTERING_STEPS):
        flat_indices = assignments[vector_indices] * N_FEATURES + vectors.features
        sums = np.bincount(flat_indices, vectors.weights, k * N_FEATURES).reshape(
            k, N_FEATURES
        )
        sums = sums[sums.any(axis=1)]
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(
            np.float32
        )
        prev_assignments = assignments
        assignments = vectors.cosines(centroids).argmax(axis=1)
        if (prev_assignments == assignments).all():
            break
    return centroids


def _fit_rejection_radii(predictions_df: DataFrame, model: LanguageModel) -> np.ndarray:
    """Fit the rejection radii. A length class with too few texts inherits from the next shorter."""
    similarity = 1 - F.col("distance")
    mean = F.avg(similarity)
    stddev = F.stddev(similarity)
    min_similarity = F.least(MIN_SHARE_OF_USUAL * mean, mean - MIN_DEVIATIONS * stddev)
    class_radii_df = (
        predictions_df.filter(F.col("lang_pred") == F.col("lang"))
        .groupBy("lang", "length_class")
        .agg(
            F.round(1 - F.greatest(min_similarity, F.lit(1e-3)), 4),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") >= MIN_CLASS_SIZE)
    )
    radii = model.radii.copy()
    for lang, length_class, radius, _ in sorted(
        collect_small(class_radii_df, "length classes")
    ):
        radii[model.languages.index(lang), length_class:] = radius
    return radii
