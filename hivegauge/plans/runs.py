"""Queries on the run log and model artifacts of previous training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hivegauge.jobs.migrate import import_state, find_latest_readable_state, read_states
from hivegauge.models import run_log
from hivegauge.operators.features import transform
from hivegauge.persistence.tables import append, read_table
from hivegauge.persistence.workspace import new_scratch_path
from hivegauge.schema import ROW_ID, SENSOR
from hivegauge.sources import model_folders
from hivegauge.sources.saved_states import SavedStates


def latest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model that scoring would load from each folder, with its readiness status."""
    return model_folders.latest_models(read_table(spark, data_dir, "model_files"))


def append_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill records for saved models missing from the run log and return the updated log."""
    path = new_scratch_path(spark, "runs")
    append(read_table(spark, data_dir, "training_runs"), path)
    models = model_folders.saved_models(read_table(spark, data_dir, "model_files"))
    run_log.backfill_missing_runs(models, path)
    return run_log.read_run_log(spark, path).select(
        "run_timestamp",
        "model_path",
        "metrics.val_accuracy",
        "metrics.val_f1_macro",
        "features_used",
        # Only backfilled records have a null config_path.
        F.isnull("config_path").alias("appended"),
    )


def latest_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each configuration's latest metrics alongside those of its previous run."""
    training_runs = read_table(spark, data_dir, "training_runs")
    return run_log.publish_latest_runs(
        training_runs, new_scratch_path(spark, "latest-metrics")
    )


def read_saved_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read fitted parameters from saved JSON states, mapping each statistic back to its sensor."""
    return read_states(
        read_table(spark, data_dir, "model_files"),
        new_scratch_path(spark, "unreadable"),
    )


def transform_with_imported_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for the new readings from the latest run's JSON state, without refitting."""
    states = SavedStates(read_table(spark, data_dir, "model_files"))
    latest = find_latest_readable_state(
        states, read_table(spark, data_dir, "training_runs")
    )
    state = import_state(states, new_scratch_path(spark, "state"), latest)
    return transform(
        read_table(spark, data_dir, "new_readings"), state, [ROW_ID, SENSOR]
    )
