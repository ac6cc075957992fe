"""Queries that run a streaming job over all available data in a table and return its output."""

from pyspark.sql import DataFrame, SparkSession

from hivegauge.jobs.train import run_training
from hivegauge.persistence.tables import table_path
from hivegauge.persistence.workspace import new_scratch_path
from hivegauge.plans.features import save_fitted_state
from hivegauge.plans.training import standard_config
from hivegauge.schema import CSV_LINE, READING, REQUEST
from hivegauge.streaming import monitors
from hivegauge.streaming.exports import summarize_ingested_files, stream_exports
from hivegauge.streaming.runtime import read_rows, read_stream
from hivegauge.streaming.scoring import (
    read_responses,
    stream_features,
    stream_responses,
)


def _run_stream_to_completion(
    spark: SparkSession, monitor: monitors.Monitor, table: str
) -> DataFrame:
    output_path = new_scratch_path(spark, "stream")
    monitor.follow(spark, table, output_path).awaitTermination()
    return monitor.read(spark, output_path)


def stream_sensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running statistics per sensor, so new hives get features without refitting."""
    return _run_stream_to_completion(
        spark, monitors.SENSOR_STATS, table_path(data_dir, "readings")
    )


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run null and range checks on incoming readings in hourly tumbling windows."""
    return _run_stream_to_completion(
        spark, monitors.QUALITY_WINDOWS, table_path(data_dir, "new_readings")
    )


def stream_colony_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily mean temperatures that indicate a dead colony (low) or a faulty sensor (high)."""
    return _run_stream_to_completion(
        spark, monitors.COLONY_ALERTS, table_path(data_dir, "new_readings")
    )


def stream_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and predicted class counts per model version in 24-hour sliding windows."""
    return _run_stream_to_completion(
        spark, monitors.MODEL_ACCURACY, table_path(data_dir, "past_predictions")
    )


def stream_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest predicted colony size for each sensor."""
    return _run_stream_to_completion(
        spark, monitors.LATEST_PREDICTIONS, table_path(data_dir, "past_predictions")
    )


def stream_load_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV exports as a stream and return an ingestion summary for each file."""
    output_path = new_scratch_path(spark, "stream")
    # Read all available files in one micro-batch so no export is split across batches.
    lines = read_stream(
        spark, table_path(data_dir, "csv_lines"), CSV_LINE, files_per_batch=None
    )
    stream_exports(lines, output_path).awaitTermination()
    return summarize_ingested_files(spark, output_path)


def stream_transform_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14 features for each streamed reading from only that row and the fitted state."""
    output_path = new_scratch_path(spark, "stream")
    readings = read_stream(spark, table_path(data_dir, "new_readings"), READING)
    stream_features(
        readings, save_fitted_state(spark, data_dir), output_path
    ).awaitTermination()
    return read_rows(spark, output_path)


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per streamed request: the released model's prediction or a rejection."""
    config = standard_config(spark, data_dir)
    output_path = new_scratch_path(spark, "stream")
    run_training(spark, config)
    requests = read_stream(spark, table_path(data_dir, "score_requests"), REQUEST)
    stream_responses(requests, config.outputs.models, output_path).awaitTermination()
    return read_responses(spark, output_path)
