"""Queries that run the model jobs end to end. Each trains the models that it needs."""

from dataclasses import replace
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from hivegauge.config import Config, Source
from hivegauge.jobs import experiments
from hivegauge.jobs.evaluate import run_evaluation
from hivegauge.jobs.label import score_requests, run_labelling
from hivegauge.jobs.legacy import run_legacy_scoring, run_legacy_training
from hivegauge.jobs.retrain import run_retraining
from hivegauge.jobs.score import run_scoring
from hivegauge.jobs.train import prepare_training_set, run_training, train
from hivegauge.models.explain import explain_answers
from hivegauge.operators.split import SPLIT
from hivegauge.persistence.tables import read_table, table_path
from hivegauge.persistence.workspace import new_scratch_path, create_small_dataframe
from hivegauge.schema import (
    HIVE_TEMPERATURE,
    LABEL,
    LINE_ID,
    PREDICTION,
    ROW_ID,
    SENSOR,
)
from hivegauge.sources.readings import Dataset, load_readings_from_lines, open_source

BACKTEST_WEEKS = (date(2024, 4, 8), date(2024, 4, 15), date(2024, 4, 22))
PROMOTION_CUTOFF = datetime(2024, 5, 3, tzinfo=timezone.utc)


def _source(data_dir: str, table: str) -> Source:
    return Source(table_path(data_dir, table), "parquet")


def standard_config(spark: SparkSession, data_dir: str) -> Config:
    """Build a default config that reads the training data and writes to a new scratch directory."""
    config = Config().publishing_under(new_scratch_path(spark, "run"))
    return replace(config, source=_source(data_dir, "readings"))


def _load_dataset_and_config(
    spark: SparkSession, data_dir: str
) -> tuple[Dataset, Config]:
    config = standard_config(spark, data_dir)
    return open_source(spark, config.source, config), config


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and release the colony-size random forest, returning predictions for both splits."""
    run = run_training(spark, standard_config(spark, data_dir))
    return run.answers().select(ROW_ID, LABEL, SPLIT, PREDICTION)


def train_from_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full training job on raw CSV lines and return a prediction for each line used."""
    config = standard_config(spark, data_dir)
    lines = read_table(spark, data_dir, "csv_lines")
    run = train(
        load_readings_from_lines(lines, table_path(data_dir, "csv_lines"), config),
        config,
    )
    return run.answers().select(*LINE_ID, LABEL, SPLIT, PREDICTION)


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's confusion matrix, accuracy and macro F1 on the new readings."""
    config = standard_config(spark, data_dir)
    model_dir = run_training(spark, config).scorer.folder
    result = run_evaluation(spark, config, model_dir, _source(data_dir, "new_readings"))
    return result.cells(spark)


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the released model's prediction and class probabilities for each new reading."""
    config = standard_config(spark, data_dir)
    run_training(spark, config)
    source = _source(data_dir, "new_readings")
    output_path = new_scratch_path(spark, "predictions")
    predictions = run_scoring(spark, source, config.outputs.models, output_path, config)
    return predictions.drop("source", "source_hash")


def label_served_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each scored request with its hive's next observed colony size, for accuracy reports."""
    scorer = run_training(spark, standard_config(spark, data_dir)).scorer
    predictions = score_requests(read_table(spark, data_dir, "score_requests"), scorer)
    inspections = read_table(spark, data_dir, "new_readings")
    return run_labelling(predictions, inspections, new_scratch_path(spark, "labelled"))


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions to the predicted class probability for each new reading."""
    scorer = run_training(spark, standard_config(spark, data_dir)).scorer
    return explain_answers(
        read_table(spark, data_dir, "new_readings"), scorer, [ROW_ID, SENSOR]
    )


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their impurity-based importance in the random forest."""
    dataset, config = _load_dataset_and_config(spark, data_dir)
    forest = prepare_training_set(
        dataset, config, new_scratch_path(spark, "state")
    ).fit(config.forest)
    rows = [
        {
            "feature": name,
            "position": forest.features.index(name) + 1,
            "importance": importance,
            "importance_rank": rank,
        }
        for rank, (name, importance) in enumerate(forest.importances.items(), start=1)
    ]
    schema = "feature string, position int, importance double, importance_rank int"
    return create_small_dataframe(spark, rows, schema)


def hyperparameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search over three tree depths and two tree counts on a single split."""
    return experiments.search_settings(
        *_load_dataset_and_config(spark, data_dir), [5, 10, 15], [50, 100]
    )


def train_configured_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-class performance of default, class-weighted and pruned random forests."""
    dataset, config = _load_dataset_and_config(spark, data_dir)
    variants = {
        "default": config.forest,
        "balanced": replace(config.forest, class_weight="balanced"),
        "pruned": replace(config.forest, min_impurity_decrease=0.01),
    }
    return experiments.compare_settings(dataset, config, variants)


def feature_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track validation accuracy, dropping the two least important features per step (14 to 4)."""
    return experiments.eliminate_features(*_load_dataset_and_config(spark, data_dir))


def sensor_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-fold prediction for each training row, with folds grouped by sensor."""
    return experiments.cross_validate_by_sensor(
        *_load_dataset_and_config(spark, data_dir)
    )


def weekly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly retraining on the last three weeks of the training data."""
    return experiments.backtest_weeks(
        *_load_dataset_and_config(spark, data_dir), BACKTEST_WEEKS
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current model with one retrained with some new readings and report the winner."""
    historical_dataset, config = _load_dataset_and_config(spark, data_dir)
    train(historical_dataset, config)
    recent_dataset = open_source(spark, _source(data_dir, "new_readings"), config)
    return run_retraining(historical_dataset, recent_dataset, PROMOTION_CUTOFF, config)


def legacy_train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the legacy training job and return a prediction for each complete row."""
    return run_legacy_training(
        spark, _source(data_dir, "readings"), new_scratch_path(spark, "legacy")
    )


def legacy_score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the new readings with the legacy model, using statistics from the scoring batch."""
    model_dir = new_scratch_path(spark, "legacy")
    run_legacy_training(spark, _source(data_dir, "readings"), model_dir)
    predictions = run_legacy_scoring(
        read_table(spark, data_dir, "new_readings"), model_dir
    )
    return predictions.select(ROW_ID, SENSOR, f"{HIVE_TEMPERATURE}_mean", PREDICTION)
