"""Detect incidents from logs alone, using a classifier trained on past tickets."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from loglathe.functions.clock import MINUTE_MS, ms_to_date, period_start
from loglathe.functions.patterns import has_match
from loglathe.learning.evaluation import Evaluation
from loglathe.operators.aggregates import get_date_range
from loglathe.operators.columns import with_period
from loglathe.operators.deliveries import count_distinct_lines
from loglathe.operators.entries import strict_entries
from loglathe.operators.sequences import with_lookback_columns
from loglathe.plans.diagnostics.incidents import join_incidents
from loglathe.sources.folders import materialize, create_scratch_folder
from loglathe.sources.models import save_model
from loglathe.sources.tables import read_log_lines, read_table

TEST_DAYS = 2
# The current minute, two short windows, and a long window that captures the service's baseline.
WINDOW_SIZES_MINUTES = (1, 5, 15, 240)
_COUNT_COLUMNS = ("n", "n_warnings", "n_errors", "n_matching_errors")
FEATURE_COLUMNS = [
    f"{column}_{size}" for size in WINDOW_SIZES_MINUTES for column in _COUNT_COLUMNS
]


def build_minute_features(lines: DataFrame) -> DataFrame:
    """Build `FEATURE_COLUMNS` per `service, minute`: log-scaled counts over trailing windows.

    The log scale lets a linear model weight any ratio of these counts. Windows end at the current
    minute, so future entries never leak into a feature.
    """
    is_error = F.col("level") == "ERROR"
    filters = {
        "n_warnings": F.col("level") == "WARN",
        "n_errors": is_error,
        "n_matching_errors": is_error & has_match(F.col("message")),
    }
    entries = with_period(strict_entries(lines), "minute", MINUTE_MS)

    def build_rolling_counts(window: WindowSpec) -> dict[str, Column]:
        return {
            f"{column}_{size}": F.log1p(
                F.sum(column).over(window.rangeBetween(1 - size, 0))
            )
            for size in WINDOW_SIZES_MINUTES
            for column in _COUNT_COLUMNS
        }

    counts = count_distinct_lines(entries, ["service", "minute"], filters)
    features = with_lookback_columns(
        counts, ["service"], "minute", max(WINDOW_SIZES_MINUTES), build_rolling_counts
    )
    return features.select("service", "minute", *FEATURE_COLUMNS)


def score_minutes(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add `score`, the predicted incident probability, to the output of `build_minute_features`."""
    classifier = model.stages[-1]
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(FEATURE_COLUMNS, classifier.coefficients)
    )
    return features.withColumn(
        "score", 1 / (1 + F.exp(-sum(terms, F.lit(classifier.intercept))))
    )


def train_and_evaluate_incident_model(
    lines: DataFrame, incidents: DataFrame, model_path: str
) -> Evaluation:
    """Train on all but the last two days, save the model, and score the held-out minutes.

    Only closed incidents are used as labels. If the training set lacks either class, no model is
    trained and every minute gets the same score.
    """
    examples = materialize(_build_labelled_examples(lines, incidents), "examples")
    split_labels = {
        tuple(row) for row in examples.select("is_test", "label").distinct().collect()
    }
    test_df = examples.filter("is_test")
    if {(False, 0.0), (False, 1.0)} <= split_labels:
        model = _train_incident_model(examples.filter(~F.col("is_test")))
        save_model(lines.sparkSession, model, model_path)
        scored = score_minutes(model, test_df)
    else:
        scored = test_df.withColumn("score", F.lit(float((False, 1.0) in split_labels)))

    auc = None
    if {(True, 0.0), (True, 1.0)} <= split_labels:
        auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(scored)
    predictions = scored.select(
        "service",
        period_start(F.col("minute"), MINUTE_MS).alias("minute_start"),
        (F.col("label") == 1).alias("in_incident"),
        "score",
    )
    return Evaluation(predictions, {"area_under_roc": auc})


def run_incident_minute_classifier(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the label and incident score per service and minute for the last two days."""
    work_dir = work_dir or create_scratch_folder(spark, "incident-model")
    lines = read_log_lines(spark, data_dir)
    incidents = read_table(spark, data_dir, "incidents")
    evaluation = train_and_evaluate_incident_model(
        lines, incidents, f"{work_dir}/model"
    )
    return evaluation.report(f"{work_dir}/metrics")


def _build_labelled_examples(lines: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add a binary `label` and an `is_test` flag to the output of `build_minute_features`."""
    days = get_date_range(lines)
    start_ms = F.col("minute") * MINUTE_MS
    features = build_minute_features(lines)
    timestamped = features.withColumns(
        {"ts_ms": start_ms, "log_date": ms_to_date(start_ms)}
    )
    closed_incidents = incidents.filter(F.col("ended_at").isNotNull())
    labelled = join_incidents(timestamped, closed_incidents, days, "left").select(
        *features.columns,
        F.col("incident_id").isNotNull().cast("double").alias("label"),
        (F.col("log_date") > F.date_sub(days.last_day, TEST_DAYS)).alias("is_test"),
    )
    # Deduplicate so that overlapping incidents do not count a minute twice.
    return labelled.distinct()


def _train_incident_model(examples: DataFrame) -> PipelineModel:
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features")
    classifier = LogisticRegression(regParam=0.01, maxIter=20, tol=1e-4)
    return Pipeline(stages=[assembler, classifier]).fit(examples)
