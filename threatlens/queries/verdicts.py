"""Evaluate classifiers using their predictions on labeled cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threatlens.ml import evaluation
from threatlens.sources.tables import read_table


def prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's cases by actual and predicted class, including cases with no prediction."""
    return evaluation.prediction_distribution(
        read_table(spark, data_dir, "model_verdicts")
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy and weighted F1, along with a random-guess baseline."""
    return evaluation.compare_models(prediction_distribution(spark, data_dir))


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for each model and class."""
    return evaluation.per_class_metrics(prediction_distribution(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a square, zero-filled confusion matrix for each model."""
    return evaluation.confusion_matrix(prediction_distribution(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve for each outcome model."""
    return evaluation.roc_auc(read_table(spark, data_dir, "model_verdicts"))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC using about 1,000 thresholds, for high-cardinality scores."""
    return evaluation.approx_roc_auc(read_table(spark, data_dir, "model_verdicts"))
