"""Evaluation results for jobs that use a time-based train/test split."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from loglathe.sources.folders import save
from loglathe.sources.small import create_small_df

log = logging.getLogger(__name__)


class Evaluation(NamedTuple):
    """Test set predictions and their evaluation metrics. Undefined metrics are None."""

    predictions: DataFrame
    metrics: dict[str, float | None]

    def report(self, path: str) -> DataFrame:
        """Log the metrics, save them as `metric, value` rows, and return the predictions."""
        log.info("%s", self.metrics)
        spark = self.predictions.sparkSession
        metrics_df = create_small_df(
            spark, self.metrics.items(), "metric string, value double"
        )
        save(metrics_df.coalesce(1), path)
        return self.predictions
