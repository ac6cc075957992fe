"""Append-only log of training runs and the reports derived from it."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hivegauge.functions.values import nan_to_null
from hivegauge.models.store import state_path
from hivegauge.persistence import files, tables
from hivegauge.persistence.workspace import create_small_dataframe
from hivegauge.schema import MODEL_VERSION, RUN_RECORD, RUN_SCORES


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    """Read all run records, or return an empty DataFrame if the log does not exist."""
    if not files.exists(spark, path):
        return create_small_dataframe(spark, [], RUN_RECORD)
    return spark.read.schema(RUN_RECORD).parquet(path).select(*RUN_RECORD.names)


def record_run(
    spark: SparkSession, path: str, folder: str, metadata: Mapping[str, Any]
) -> None:
    """Append a run record for the model version in ``folder``."""
    metrics = metadata["metrics"]
    importances = [
        {"feature": feature, "importance": importance}
        for feature, importance in metrics["feature_importances"].items()
    ]
    record = {
        "run_timestamp": metadata[MODEL_VERSION],
        "config_path": metadata["config_path"],
        "model_path": folder,
        "metrics": metrics | {"feature_importances": importances},
        "data_source_path": metadata["data"]["path"],
        "features_used": metadata["trained_features"],
        "preprocessor_state_path": state_path(folder),
    }
    tables.append(create_small_dataframe(spark, [record], RUN_RECORD), path)


def backfill_missing_runs(models: DataFrame, path: str) -> None:
    """Append a record for each of the ``saved_models`` that has readable metadata but no record.

    Fields not available in the metadata, such as the configuration, are left null.
    """
    logged_paths = (
        read_run_log(models.sparkSession, path).select("model_path").distinct()
    )
    missing_runs = (
        models.filter(F.col("metadata_status") == "ok")
        .join(logged_paths, "model_path", "left_anti")
        .withColumnsRenamed(
            {MODEL_VERSION: "run_timestamp", "features": "features_used"}
        )
    )
    tables.append(missing_runs.to(RUN_RECORD), path)


def deduplicate_runs(run_log: DataFrame) -> DataFrame:
    """Return one row per configuration and run timestamp, keeping the maximum of each score."""
    return run_log.groupBy("config_path", "run_timestamp").agg(
        *[F.max(nan_to_null(f"metrics.{name}")).alias(name) for name in RUN_SCORES]
    )


def get_latest_runs(run_log: DataFrame) -> DataFrame:
    """Return each configuration's latest scores and its previous run's validation accuracy."""
    runs = deduplicate_runs(run_log)
    rank = F.row_number().over(
        Window.partitionBy("config_path").orderBy(F.desc("run_timestamp"))
    )
    run = F.struct("run_timestamp", *RUN_SCORES)
    last_two_runs = (
        runs.withColumn("age", rank)
        .filter(F.col("age") <= 2)
        .groupBy("config_path")
        .agg(
            F.max(run).alias("latest"),
            F.max(F.when(F.col("age") == 2, run)).alias("previous"),
        )
    )
    run_counts = runs.groupBy("config_path").agg(F.count("*").alias("n_runs"))
    return run_counts.join(last_two_runs, "config_path").select(
        "config_path",
        "n_runs",
        "latest.*",
        F.col("previous.run_timestamp").alias("previous_run_timestamp"),
        F.col("previous.val_accuracy").alias("previous_val_accuracy"),
    )


def publish_latest_runs(run_log: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the output of ``get_latest_runs`` and return it."""
    table = tables.KeyedTable(run_log.sparkSession, path, ["config_path"])
    table.replace(get_latest_runs(run_log))
    return table.read()


def get_validation_baselines(run_log: DataFrame, config_path: str) -> DataFrame:
    """Return each model version's validation accuracy as ``baseline`` for one configuration."""
    return deduplicate_runs(run_log.filter(F.col("config_path") == config_path)).select(
        F.col("run_timestamp").alias(MODEL_VERSION),
        F.col("val_accuracy").alias("baseline"),
    )
