"""Classify incident causes from the errors logged during them, training on past tickets."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.learning.words import with_words, wording
from loglathe.operators.aggregates import get_date_range
from loglathe.operators.deliveries import count_distinct_lines
from loglathe.operators.entries import strict_entries
from loglathe.plans.diagnostics.incidents import join_incidents, fill_missing_end_times
from loglathe.sources.folders import materialize, create_scratch_folder
from loglathe.sources.models import save_model
from loglathe.sources.small import collect_small
from loglathe.sources.tables import read_log_lines, read_table

N_FEATURES = 2**12


def extract_incident_symptoms(lines: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add `n_errors` and `symptoms`, the hashed words of the errors logged during each incident.

    Each hash is repeated floor(log2(count + 1)) times, which bounds the size of the array.
    """
    errors = strict_entries(lines, ["ERROR"]).select("*", wording())
    matched = join_incidents(
        errors, fill_missing_end_times(incidents), get_date_range(lines)
    )
    templates = materialize(
        count_distinct_lines(matched, ["incident_id", "wording"]), "wordings"
    )
    totals = templates.groupBy("incident_id").agg(F.sum("n").alias("n_errors"))
    repeated_hashes = F.array_repeat("symptom", F.log2(F.col("n") + 1).cast("int"))
    symptoms = (
        with_words(templates)
        .withColumn("word", F.explode(F.array_distinct("words")))
        .groupBy(
            "incident_id", F.pmod(F.hash("word"), F.lit(N_FEATURES)).alias("symptom")
        )
        .agg(F.sum("n").alias("n"))
        .groupBy("incident_id")
        .agg(F.flatten(F.collect_list(repeated_hashes)).alias("symptoms"))
    )
    enriched = incidents.join(totals, "incident_id", "left").join(
        symptoms, "incident_id", "left"
    )
    enriched = enriched.fillna(0, ["n_errors"])
    return enriched.withColumn("symptoms", F.coalesce("symptoms", F.array()))


def train_cause_model(examples: DataFrame) -> PipelineModel | None:
    """Train a model that adds `predicted_cause` to the output of `extract_incident_symptoms`.

    Returns None if there are no training examples.
    """
    cause_rows = collect_small(examples.select("cause").distinct(), "causes")
    causes = sorted(cause for (cause,) in cause_rows)
    if not causes:
        return None
    stages = [
        HashingTF(numFeatures=N_FEATURES, inputCol="symptoms", outputCol="counts"),
        IDF(inputCol="counts", outputCol="weights"),
        Normalizer(inputCol="weights", outputCol="features"),
        LogisticRegression(
            maxIter=15, regParam=0.001, standardization=False, family="multinomial"
        ),
        IndexToString(
            inputCol="prediction", outputCol="predicted_cause", labels=causes
        ),
    ]
    label = F.array_position(F.lit(causes), F.col("cause")) - 1.0
    return Pipeline(stages=stages).fit(examples.withColumn("label", label))


def classify_incident_causes(
    lines: DataFrame, incidents: DataFrame, model_path: str
) -> DataFrame:
    """Train and save a classifier, then predict causes for incidents outside the training set.

    The training set is the incidents with a known cause that started before the last two days of
    logs. If it is empty, all predictions are null.

    Returns `incident_id, cause, n_errors, predicted_cause`.
    """
    examples = materialize(extract_incident_symptoms(lines, incidents), "symptoms")
    is_before_cutoff = (
        F.col("started_at").cast("date") < get_date_range(lines).last_day - 1
    )
    is_train = F.coalesce(is_before_cutoff & F.col("cause").isNotNull(), F.lit(False))
    if model := train_cause_model(examples.filter(is_train)):
        save_model(lines.sparkSession, model, model_path)
        predictions = model.transform(examples.filter(~is_train))
    else:
        predictions = examples.withColumn("predicted_cause", F.lit(None).cast("string"))
    return predictions.select("incident_id", "cause", "n_errors", "predicted_cause")


def run_incident_cause_classifier(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Predict the cause of each recent or unlabelled incident."""
    work_dir = work_dir or create_scratch_folder(spark, "cause-model")
    lines = read_log_lines(spark, data_dir)
    incidents = read_table(spark, data_dir, "incidents")
    return classify_incident_causes(lines, incidents, f"{work_dir}/model")
