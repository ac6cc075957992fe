"""Queries that monitor the performance of served models."""

from pyspark.sql import DataFrame, SparkSession

from hivegauge.config import Config
from hivegauge.models.run_log import get_validation_baselines
from hivegauge.operators import monitoring
from hivegauge.operators.metrics import build_confusion_matrix
from hivegauge.persistence.tables import read_table
from hivegauge.schema import MODEL_VERSION, SIZES

# The configuration used to train the served models.
SERVING_CONFIG = "configs/main.yaml"


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "past_predictions")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full 3x3 colony-size confusion matrix for each served model version."""
    outcomes = monitoring.count_outcomes_by_version(
        _read_prediction_log(spark, data_dir)
    )
    return build_confusion_matrix(outcomes, SIZES, [MODEL_VERSION])


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the configured metrics (accuracy and macro F1) for each served model version."""
    return monitoring.compute_metrics_by_version(
        _read_prediction_log(spark, data_dir), Config().training.metrics
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and AUC per model version and colony size."""
    return monitoring.per_class_report(_read_prediction_log(spark, data_dir))


def accuracy_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily accuracy per model version and flag days well below its validation baseline."""
    baselines = get_validation_baselines(
        read_table(spark, data_dir, "training_runs"), SERVING_CONFIG
    )
    return monitoring.daily_alerts(_read_prediction_log(spark, data_dir), baselines)


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model versions pairwise on the calls both scored, to inform promotion decisions."""
    return monitoring.compare_versions(_read_prediction_log(spark, data_dir))


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure calibration by comparing mean confidence with accuracy in ten confidence bins."""
    return monitoring.compute_calibration(_read_prediction_log(spark, data_dir))


def sensor_size_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent prediction per sensor and model version, with stability metrics."""
    return monitoring.summarise_sensor_predictions(
        _read_prediction_log(spark, data_dir)
    )
