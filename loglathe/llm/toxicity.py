"""Toxicity scoring with calibrated gradient-boosted trees over a small set of dense features.

The features are lexicon match densities, their proximity to second-person pronouns, and rates of
capitalization, punctuation and obfuscated spelling. There is no built-in word list: the lexicon
is learned from the words and stems that distinguish toxic from clean texts, in any language.
Training features use out-of-fold lexicons to prevent target leakage, so the classifier relies on
the lexicon only as far as it generalizes. Isotonic regression on held-out texts then calibrates
the classifier's output to a probability.

Training uses at most `sample_per_label` documents per label, weighted to represent the full set.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglathe.llm.batches import list_array, with_text_results
from loglathe.llm.samples import sampling_hash, sample_hashes_per_label
from loglathe.llm.tables import (
    restore_passthrough_columns,
    alias_passthrough_columns,
    work_tables,
)
from loglathe.llm.toxic_lexicon import STRONG, Lexicon, learn_tiers
from loglathe.llm.toxicity_features import Tokens, dense_features
from loglathe.operators.joins import broadcast_or_salted_join

THRESHOLD = 0.7
SAMPLE_PER_LABEL = 12_000
N_FOLDS = 4
CALIBRATION_FOLD = 0
N_TREES, TREE_DEPTH, STEP_SIZE = 16, 3, 0.3
TRAINING_PARTITIONS = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A model fitted by `train_toxicity_model`. Only `prior` is set unless both classes occur."""

    prior: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_per_label: int = SAMPLE_PER_LABEL,
    known_words: Iterable[str] = (),
) -> ToxicityModel:
    """Train a model on the documents that have a `doc_id, toxic` row in `labels`.

    Labels that are not 0 or 1, or have no matching document, are ignored. Null texts are treated
    as empty, and duplicates count once. `known_words` must be lowercase and are added to the
    lexicon regardless of the labels.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int"))
    labels = labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
    label_counts = dict(labels.groupBy("toxic").count().collect())
    prior = (label_counts.get(1, 0) + 0.5) / (sum(label_counts.values()) + 1)
    sampled_hashes = sample_hashes_per_label(
        labels, "toxic", "doc_id", sample_per_label
    )
    sampled_docs = broadcast_or_salted_join(
        docs.select(sampling_hash("doc_id"), "text"), sampled_hashes, ["draw"], "inner"
    )
    texts = sampled_docs.select("toxic", "text", F.xxhash64("text").alias("text_hash"))

    with work_tables(docs.sparkSession, "toxicity") as materialize:
        sample = materialize(texts.dropDuplicates(["toxic", "text_hash"]))
        sample_counts = dict(sample.groupBy("toxic").count().collect())
        if len(sample_counts) < 2:
            return ToxicityModel(prior)
        clean_weight, toxic_weight = (
            label_counts[label] / sample_counts[label] for label in (0, 1)
        )
        weight = F.when(F.col("toxic") == 1, toxic_weight).otherwise(clean_weight)
        fold_id = F.pmod(F.hash("text_hash"), F.lit(N_FOLDS))
        sample = sample.withColumns({"weight": weight, "fold": fold_id})

        learned_tiers = learn_tiers(
            _with_words(sample), N_FOLDS, clean_weight / toxic_weight
        )
        known_tiers = dict.fromkeys(known_words, STRONG)
        *oof_lexicons, lexicon = (
            Lexicon(tiers | known_tiers) for tiers in learned_tiers
        )
        folds = (
            _with_features(sample.filter(F.col("fold") == fold), oof_lexicon).drop(
                "text"
            )
            for fold, oof_lexicon in enumerate(oof_lexicons)
        )
        examples = materialize(reduce(DataFrame.union, folds))
        return ToxicityModel(prior, lexicon, *_fit_calibrated_classifier(examples))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a toxicity `score` in [0, 1] and `predicted`, which is 1 if `score >= threshold`.

    The score depends only on `text`, which is not truncated. Null texts are scored as empty, with
    all-zero features. Null and duplicate IDs have no effect. Empty input produces empty output.
    """
    df = alias_passthrough_columns(docs, "text")
    if model.trees:
        uncalibrated_df = model.trees.transform(_with_features(df, model.lexicon))
        scored_df = model.calibration.transform(uncalibrated_df)
    else:
        scored_df = df.withColumn("score", F.lit(model.prior))
    predicted = (F.col("score") >= threshold).cast("int")
    return restore_passthrough_columns(
        scored_df.withColumn("predicted", predicted), docs, "score", "predicted"
    )


def _with_words(df: DataFrame) -> DataFrame:
    return with_text_results(
        df, lambda texts: [Tokens(texts).words()], "words array<string>"
    )


def _with_features(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    def extract_features(texts: pa.Array) -> tuple:
        # Trees split at the midpoint between observed values. For counts, that midpoint is
        # better taken on the square-root scale.
        features = np.sqrt(dense_features(Tokens(texts), lexicon))
        return (list_array(features.ravel(), np.full(len(texts), features.shape[1])),)

    features_df = with_text_results(df, extract_features, "features array<double>")
    return features_df.withColumn("features", array_to_vector("features"))


def _fit_calibrated_classifier(
    examples: DataFrame,
) -> tuple[GBTClassificationModel, IsotonicRegressionModel]:
    """Fit the classifier and its calibrator. Both use all examples if too few exist to split."""
    sorted_df = examples.repartition(TRAINING_PARTITIONS).sortWithinPartitions(
        "text_hash", "toxic"
    )
    is_holdout = F.col("fold") == CALIBRATION_FOLD
    train_df = calibration_df = sorted_df
    if examples.select(is_holdout, "toxic").distinct().count() == 4:
        train_df = sorted_df.filter(~is_holdout)
        calibration_df = sorted_df.filter(is_holdout)
    column_params = {"labelCol": "toxic", "weightCol": "weight"}
    gbt_model = GBTClassifier(
        maxIter=N_TREES,
        maxDepth=TREE_DEPTH,
        stepSize=STEP_SIZE,
        featureSubsetStrategy="0.5",
        minWeightFractionPerNode=0.002,
        seed=1,
        **column_params,
    ).fit(train_df)
    calibrator = IsotonicRegression(
        featuresCol="probability",
        featureIndex=1,
        predictionCol="score",
        **column_params,
    )
    return gbt_model, calibrator.fit(gbt_model.transform(calibration_df))
