"""Versioned model storage. Each save adds a version and retains older ones for their readers."""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from loglathe.sources.folders import exists, list_folder, set_marker


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a model as a new version under `path`."""
    versions = [
        int(name.removeprefix("version-")) for name in _list_versions(spark, path)
    ]
    folder = f"{path}/version-{max(versions, default=0) + 1:06d}"
    model.save(folder)
    set_marker(spark, f"{folder}/_COMPLETE")


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest model version that has a `_COMPLETE` marker."""
    for name in reversed(_list_versions(spark, path)):
        if exists(spark, f"{path}/{name}/_COMPLETE"):
            return PipelineModel.load(f"{path}/{name}")
    raise FileNotFoundError(f"no model is stored in {path}")


def _list_versions(spark: SparkSession, path: str) -> list[str]:
    return [name for name in list_folder(spark, path) if name.startswith("version-")]
