"""Predict log levels from message text to detect entries logged at the wrong level."""

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.learning.evaluation import Evaluation
from loglathe.learning.words import (
    with_words,
    build_word_hasher,
    build_word_tokenizer,
    wording,
)
from loglathe.operators.aggregates import get_date_range
from loglathe.operators.deliveries import (
    LINE_KEY,
    count_distinct_lines,
    deduplicate_lines,
)
from loglathe.operators.entries import strict_entries
from loglathe.sources.folders import materialize, create_scratch_folder
from loglathe.sources.models import save_model
from loglathe.sources.small import create_small_df
from loglathe.sources.tables import read_log_lines

N_FEATURES = 2**16
# Smoothing: each word gets a pseudo-count equal to this fraction of each level's entries. Unlike
# a fixed pseudo-count, this does not bias rare and unseen words towards any level.
BACKGROUND_SHARE = 2e-5


class LevelModel(NamedTuple):
    """A pipeline that derives `predicted_level` from `message`, and the majority-class baseline."""

    model: PipelineModel
    commonest_level: str


def train_level_model(lines: DataFrame) -> LevelModel | None:
    """Fit a naive Bayes classifier on all entries, or return None if there are none.

    Entries with the same words and level are aggregated into one weighted row before fitting.
    """
    entries = strict_entries(lines).select(*LINE_KEY, "level", wording())
    wording_counts = with_words(
        materialize(count_distinct_lines(entries, ["level", "wording"]), "wordings")
    )
    level_counts = dict(wording_counts.groupBy("level").sum("n").collect())
    if not level_counts:
        return None
    levels = sorted(level_counts, key=lambda level: (-level_counts[level], level))
    vectorizer = build_word_hasher(N_FEATURES, "features")
    ones_vector = array_to_vector(F.array_repeat(F.lit(1.0), N_FEATURES))
    smoothing_rows = create_small_df(
        lines.sparkSession, level_counts.items(), "level string, n bigint"
    ).select("level", F.col("n") * BACKGROUND_SHARE, ones_vector)
    train_df = (
        vectorizer.transform(wording_counts)
        .select("level", "n", "features")
        .union(smoothing_rows)
    )
    label = F.array_position(F.lit(levels), F.col("level")) - 1.0
    estimator = NaiveBayes(
        smoothing=0.0, weightCol="n", rawPredictionCol="", probabilityCol=""
    )
    nb_model = estimator.fit(train_df.withColumn("label", label))
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_level", labels=levels
    )
    return LevelModel(
        PipelineModel([build_word_tokenizer(), vectorizer, nb_model, label_decoder]),
        levels[0],
    )


def train_and_evaluate_level_model(lines: DataFrame, model_path: str) -> Evaluation:
    """Train on all days except the latest, save the model, and evaluate it on the latest day."""
    is_test = F.col("log_date") == get_date_range(lines).last_day
    test_df = deduplicate_lines(
        strict_entries(lines.filter(is_test)), "level", "message"
    )
    model, majority_level = train_level_model(lines.filter(~is_test)) or (None, None)
    if model:
        save_model(lines.sparkSession, model, model_path)
        scored = model.transform(test_df)
    else:
        scored = test_df.withColumn("predicted_level", F.lit(None).cast("string"))

    predictions = materialize(
        scored.select(*LINE_KEY, "level", "predicted_level"), "predictions"
    )
    level = F.col("level")
    metrics = predictions.agg(
        F.avg((level == F.col("predicted_level")).cast("int")).alias("accuracy"),
        F.avg((level == F.lit(majority_level)).cast("int")).alias("baseline_accuracy"),
    )
    return Evaluation(predictions, metrics.first().asDict())


def run_level_from_message(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the actual and predicted level for each entry of the latest day."""
    work_dir = work_dir or create_scratch_folder(spark, "level-model")
    evaluation = train_and_evaluate_level_model(
        read_log_lines(spark, data_dir), f"{work_dir}/model"
    )
    return evaluation.report(f"{work_dir}/metrics")
