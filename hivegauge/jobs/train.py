"""The training job: fit a model on labelled readings and release it."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hivegauge.config import DEFAULT_METRICS, Config, ForestSettings
from hivegauge.jobs.ingest import DatasetProfile, stage_dataset
from hivegauge.models.forest import WEIGHT, Forest, fit_forest, build_weighted_examples
from hivegauge.models.run_log import record_run
from hivegauge.models.store import ModelStore, Scorer, model_path, state_path
from hivegauge.operators.features import fit_training_table
from hivegauge.operators.impute import ColumnStats
from hivegauge.operators.metrics import (
    confusion_matrix,
    outcome_counts,
    compute_metrics,
)
from hivegauge.operators.split import SPLIT, TRAIN, VALIDATION, assign_holdout_split
from hivegauge.operators.state import FeatureState
from hivegauge.persistence import files
from hivegauge.persistence.workspace import checkpoint
from hivegauge.session import run_concurrently
from hivegauge.sources.readings import Dataset, open_source

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows with feature and ``split`` columns, plus their weighted examples."""

    state: FeatureState
    label: str
    rows: DataFrame
    examples: DataFrame

    def narrowed_to(self, features: Sequence[str]) -> "TrainingSet":
        """Return a copy restricted to ``features``, summing the weights of duplicate examples."""
        grouped = self.examples.groupBy(SPLIT, *features, self.label)
        merged_df = grouped.agg(F.sum(WEIGHT).alias(WEIGHT))
        state = replace(self.state, features=tuple(features))
        return replace(self, state=state, examples=checkpoint(merged_df))

    def fit(self, settings: ForestSettings, path: str | None = None) -> Forest:
        """Fit a forest on the ``train`` split only."""
        train_df = self.examples.filter(F.col(SPLIT) == TRAIN)
        return fit_forest(train_df, self.state.features, self.label, settings, path)

    def outcomes(self, forest: Forest, *splits: str) -> DataFrame:
        """Score the given splits and count the predictions by split and label."""
        predictions_df = forest.predict(
            self.examples.filter(F.col(SPLIT).isin(*splits))
        )
        return outcome_counts(predictions_df, self.label, [SPLIT], WEIGHT)


@dataclass(frozen=True)
class TrainingRun:
    """A saved model with its training and validation rows."""

    scorer: Scorer
    rows: DataFrame

    def answers(self) -> DataFrame:
        """Return the training and validation rows with their predictions."""
        return self.scorer.forest.predict(self.rows)


def prepare_training_set(
    dataset: Dataset, config: Config, path: str, column_stats: ColumnStats | None = None
) -> TrainingSet:
    """Fit the feature state, save it to ``path`` and split the labelled rows."""
    label = config.label
    training_config = config.training
    fit_result = fit_training_table(
        dataset.rows, config.preprocessing, path, label, dataset.ids, column_stats
    )
    split_df = assign_holdout_split(
        fit_result.rows.select(*dataset.ids, *fit_result.state.features, label),
        dataset.ids,
        training_config.test_size,
        config.forest.random_state,
        stratify_by=label if training_config.stratify else None,
        sizes=fit_result.class_sizes,
    )
    examples_df = build_weighted_examples(
        split_df, fit_result.state.features, label, [SPLIT]
    )
    return TrainingSet(fit_result.state, label, split_df, examples_df)


def measure(
    forest: Forest, training_set: TrainingSet, metric_names: Sequence[str]
) -> dict[str, Any]:
    """Return the requested training and validation metrics, plus the feature importances."""
    outcomes_df = checkpoint(training_set.outcomes(forest, TRAIN, VALIDATION))
    split_metrics = compute_metrics(outcomes_df, [SPLIT], metric_names).collect()
    metrics: dict[str, Any] = {
        f"{row[SPLIT]}_{name}": row[name]
        for name in DEFAULT_METRICS
        for row in sorted(split_metrics)
        if name in metric_names
    }
    log.info("Scores of the forest: %s", metrics)
    if "confusion_matrix" in metric_names:
        validation_df = outcomes_df.filter(F.col(SPLIT) == VALIDATION)
        metrics[f"{VALIDATION}_confusion_matrix"] = confusion_matrix(
            validation_df, forest.classes
        )
    return metrics | {"feature_importances": forest.importances}


def train(dataset: Dataset, config: Config, release: bool = True) -> TrainingRun:
    """Validate the readings, fit the feature state and forest, and save them as a new version.

    Logs the run and publishes its metrics. If ``release`` is true, scoring switches to the new
    version. A failure at any step leaves the released model unchanged.
    """
    spark = dataset.rows.sparkSession
    store = ModelStore(spark, config.outputs.models)
    version = store.reserve_version()
    version_dir = store.folder(version)
    dataset = stage_dataset(dataset, reports=f"{version_dir}/input")
    profile = DatasetProfile(
        dataset, config.validation, config.preprocessing.features.measures
    )

    def prepare_and_fit() -> tuple[TrainingSet, Forest]:
        prepared = prepare_training_set(
            dataset, config, state_path(version_dir), profile.census
        )
        return prepared, prepared.fit(config.forest, path=model_path(version_dir))

    report, (training_set, forest) = run_concurrently(
        spark, profile.report, prepare_and_fit
    )
    metrics = measure(forest, training_set, config.training.metrics)
    metadata = store.save(
        version,
        forest,
        config.forest,
        metrics=metrics,
        config_path=config.origin,
        data=report,
    )
    _publish_run(spark, config, version_dir, metadata)
    if release:
        store.release(version)
    return TrainingRun(
        Scorer(version, version_dir, training_set.state, forest, metadata),
        training_set.rows,
    )


def _publish_run(
    spark: SparkSession, config: Config, version_dir: str, metadata: Mapping[str, Any]
) -> None:
    outputs = config.outputs
    if outputs.run_log:
        record_run(spark, outputs.run_log, version_dir, metadata)
    if outputs.latest_metrics:
        files.write_json(spark, outputs.latest_metrics, metadata["metrics"])
    if not (outputs.run_log and outputs.latest_metrics):
        log.warning(
            "The run log or the latest metrics have no configured path and are not written"
        )


def run_training(spark: SparkSession, config: Config) -> TrainingRun:
    """Train on the configured source, falling back to its backup."""
    return train(open_source(spark, config.source, config), config)
