"""Cluster warnings and errors by message text so they can be reviewed in groups."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.learning.words import with_words, build_word_hasher, wording
from loglathe.operators.deliveries import LINE_KEY, deduplicate_lines
from loglathe.operators.entries import strict_entries
from loglathe.operators.joins import salted_join
from loglathe.sources.folders import materialize, save, create_scratch_folder
from loglathe.sources.tables import read_log_lines

N_FEATURES = 2**14
SPARE_ROWS_PER_POINT = 8
MAX_ROWS_PER_POINT = 1_000_000


def cluster_problem_messages(
    lines: DataFrame, summary_path: str, n_clusters: int = 50, seed: int = 0
) -> DataFrame:
    """Assign each WARN and ERROR entry to a cluster.

    k-means runs on distinct bag-of-words vectors weighted by entry count, so its iterations do not
    scan the log lines. Each cluster's size and a typical message are written to `summary_path`.

    Returns `file_id, line_no, logger, cluster_no`.
    """
    entries = deduplicate_lines(
        strict_entries(lines, ["WARN", "ERROR"]), "logger", "message"
    )
    messages = materialize(entries.select("*", wording()), "problems")
    template_counts = messages.groupBy("wording").agg(
        F.count("*").alias("n"), F.min("message").alias("example")
    )
    templates = with_words(materialize(template_counts, "wordings"))
    clusters = materialize(_with_cluster_no(templates, n_clusters, seed), "clusters")

    summary = clusters.groupBy("cluster_no").agg(
        F.sum("n").alias("size"),
        F.max(F.struct("n", "example"))["example"].alias("example"),
    )
    save(summary, summary_path)
    assignments = salted_join(
        messages, clusters.select("wording", "cluster_no"), ["wording"]
    )
    return assignments.select(*LINE_KEY, "logger", "cluster_no")


def run_problem_message_clusters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Assign each warning and error to one of at most 50 clusters."""
    work_dir = work_dir or create_scratch_folder(spark, "clusters")
    return cluster_problem_messages(
        read_log_lines(spark, data_dir), f"{work_dir}/clusters"
    )


def _with_cluster_no(templates: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    """Add `cluster_no` using k-means, capping k at the number of distinct bag-of-words vectors."""
    hashed_words = build_word_hasher(N_FEATURES, "present").transform(templates)
    vectors = Normalizer(inputCol="present", outputCol="features").transform(
        hashed_words
    )
    points = materialize(
        vectors.groupBy("features").agg(F.sum("n").alias("n")), "points"
    )
    n_points, n_entries = points.agg(F.count("*"), F.sum("n")).first()
    k = min(n_clusters, n_points)
    if k < 2:
        return templates.withColumn("cluster_no", F.lit(0))
    # Centroid initialization ignores weights, so split high-weight points across more rows.
    n_rows = 1 + (F.col("n") * (SPARE_ROWS_PER_POINT * n_points / n_entries)).cast(
        "int"
    )
    n_rows = F.least(n_rows, F.lit(MAX_ROWS_PER_POINT))
    train_df = points.withColumn(
        "n", F.explode(F.array_repeat(F.col("n") / n_rows, n_rows))
    )
    kmeans = KMeans(
        k=k, seed=seed, weightCol="n", predictionCol="cluster_no", maxIter=10
    )
    return (
        kmeans.fit(train_df).transform(vectors).select(*templates.columns, "cluster_no")
    )
