"""Learn a lexicon of words and stems that distinguish toxic from clean texts in a sample.

An occurrence is a distinct (text, word) pair, so a stem counts once for each of its forms in a
text. A term is included if nearly all its occurrences are in toxic texts and the association is
statistically significant.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglathe.sources.folders import passing_table
from loglathe.sources.small import collect_small

LEANING, WEAK, STRONG = 1, 2, 3
# Thresholds per tier: (minimum share of occurrences in toxic texts, minimum log-likelihood ratio).
TIERS = {STRONG: (0.9, 12.0), WEAK: (0.9, 6.0), LEANING: (0.5, 12.0)}
STEM_LENGTHS = (4, 5, 6)
# Lexicons are serialized with tasks. More terms per lexicon raise an error rather than truncate.
MAX_TERMS = 200_000


class Lexicon:
    """A mapping of words and stems to toxicity tiers. Stems end in `*`."""

    def __init__(self, tiers: dict[str, int]):
        self.tiers = tiers

    def tiers_of(self, words: pa.Array) -> np.ndarray:
        """Return the highest tier among each word and its stems, or 0 if there is no match."""
        tiers = np.array([*self.tiers.values(), 0], np.int8)
        terms = pa.array(self.tiers.keys(), pa.string())
        stems = (
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words, 0, length), "*", ""
            )
            for length in STEM_LENGTHS
        )
        term_indices = (
            pc.index_in(form, terms).fill_null(-1).to_numpy()
            for form in (words, *stems)
        )
        return np.maximum.reduce([tiers[indices] for indices in term_indices])


def learn_tiers(
    sample: DataFrame, n_folds: int, clean_weight: float
) -> list[dict[str, int]]:
    """Learn term tiers from `words, toxic, fold` rows.

    Return one mapping per held-out fold, followed by one learned from all folds. `clean_weight`
    is the sample weight of a clean text relative to a toxic one.
    """
    train_splits = [
        [fold for fold in range(n_folds) if fold != held_out]
        for held_out in range(n_folds + 1)
    ]
    with passing_table(
        _count_word_occurrences(sample, n_folds), "words"
    ) as word_counts:
        sums = [
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in word_counts.columns[1:]
        ]
        totals = word_counts.agg(*sums).first()
        term_counts = (
            word_counts.withColumn("term", F.explode(_word_and_stems("word")))
            .groupBy("term")
            .agg(*sums)
        )

        def score_on_folds(folds: Sequence[int]) -> Column:
            total_clean, total_toxic = _sum_fold_counts(totals, folds)
            base_rate = (total_toxic + 1) / (total_clean + total_toxic + 2)
            return _score_term(
                *_sum_fold_counts(term_counts, folds), base_rate, clean_weight
            )

        _, n_toxic = _sum_fold_counts(term_counts, range(n_folds))
        scores = F.posexplode(F.array(*map(score_on_folds, train_splits))).alias(
            "choice", "of"
        )
        selected_terms = (
            term_counts.filter(n_toxic > 1)
            .select("term", scores)
            .filter("of.tier IS NOT NULL")
        )
        tiers = selected_terms.select("choice", "term", "of.tier")
        rows = collect_small(
            tiers, "terms in all lexicons", MAX_TERMS * len(train_splits)
        )
    return [
        {term: tier for split_id, term, tier in rows if split_id == i}
        for i in range(len(train_splits))
    ]


def _count_word_occurrences(sample: DataFrame, n_folds: int) -> DataFrame:
    """Return the document frequency of each `word`, with one column per fold and label."""
    counts = (
        F.count_if((F.col("fold") == fold) & (F.col("toxic") == label)).alias(
            f"n_{fold}_{label}"
        )
        for fold in range(n_folds)
        for label in (0, 1)
    )
    occurrences = sample.withColumn("word", F.explode(F.array_distinct("words")))
    return occurrences.groupBy("word").agg(*counts)


def _sum_fold_counts(counts, folds: Sequence[int]) -> list:
    """Sum the clean and toxic counts over `folds`.

    `counts` is a DataFrame or Row with the count columns of `_count_word_occurrences`.
    """
    return [sum(counts[f"n_{fold}_{label}"] for fold in folds) for label in (0, 1)]


def _word_and_stems(word_col: str) -> Column:
    stems = (
        F.when(
            F.length(word_col) >= length,
            F.concat(F.left(word_col, F.lit(length)), F.lit("*")),
        )
        for length in STEM_LENGTHS
    )
    return F.array_compact(F.array(word_col, *stems))


def _score_term(
    n_clean: Column, n_toxic: Column, base_rate: float, clean_weight: float
) -> Column:
    """Return a struct of a term's `tier` (or null) and `evidence`, its log-likelihood ratio."""
    toxic_rate = F.try_divide(n_toxic, n_toxic + n_clean)
    clean_llr = F.coalesce(
        n_clean * F.log((1 - toxic_rate) / (1 - base_rate)), F.lit(0.0)
    )
    llr = F.when(
        toxic_rate > base_rate, n_toxic * F.log(toxic_rate / base_rate) + clean_llr
    )
    purity = F.try_divide(n_toxic, n_toxic + n_clean * clean_weight)
    tiers = (
        F.when((purity >= min_purity) & (llr >= min_llr), tier)
        for tier, (min_purity, min_llr) in TIERS.items()
    )
    return F.struct(F.coalesce(*tiers).alias("tier"), llr.alias("evidence"))
