"""Legacy training and scoring jobs, kept as the baseline for newer models."""

import logging
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hivegauge.config import Config, ForestSettings, Source
from hivegauge.jobs.ingest import stage_dataset
from hivegauge.models.forest import (
    WEIGHT,
    Forest,
    class_counts,
    fit_forest,
    build_weighted_examples,
)
from hivegauge.models.store import ModelStore, model_path
from hivegauge.operators.legacy_features import (
    COMPLETE,
    LEGACY_FEATURES,
    with_legacy_features,
)
from hivegauge.operators.metrics import outcome_counts, compute_metrics
from hivegauge.operators.quality import MissingColumnsError
from hivegauge.operators.split import SPLIT, TRAIN, assign_holdout_split
from hivegauge.persistence import files
from hivegauge.persistence.workspace import checkpoint, materialize
from hivegauge.schema import LABEL, PREDICTION
from hivegauge.sources.readings import Dataset, backup_path, open_source

log = logging.getLogger(__name__)

LEGACY_FOREST = ForestSettings(max_depth=15)
TEST = "test"


def run_legacy_training(
    spark: SparkSession,
    source: Source,
    models_dir: str,
    settings: ForestSettings = LEGACY_FOREST,
) -> DataFrame:
    """Train on complete rows with an unstratified holdout split and return their predictions.

    The new model replaces the released one in ``models_dir``, and a summary is written to
    ``model_info.txt`` in the same directory.
    """
    dataset = stage_dataset(
        _open_source_with_fallback(spark, source), reports=f"{models_dir}/input"
    )
    complete_df = with_legacy_features(dataset.rows).filter(COMPLETE)
    features = [name for name in LEGACY_FEATURES if name in complete_df.columns]
    features_df = materialize(complete_df.select(*dataset.ids, LABEL, *features))
    split_df = assign_holdout_split(
        features_df, dataset.ids, seed=settings.random_state, name=TEST
    )
    examples_df = build_weighted_examples(split_df, features, LABEL, [SPLIT])
    forest = fit_forest(
        examples_df.filter(F.col(SPLIT) == TRAIN), features, LABEL, settings
    )

    outcomes_df = outcome_counts(forest.predict(examples_df), LABEL, [SPLIT], WEIGHT)
    split_metrics = compute_metrics(outcomes_df, [SPLIT]).collect()
    metrics = {
        "class_counts": class_counts(examples_df, LABEL, settings.max_fit_rows),
        **{f"{row[SPLIT]}_accuracy": row.accuracy for row in split_metrics},
        "feature_importances": forest.importances,
    }
    log.info("Legacy model: %s", metrics)
    for row in forest.predict(
        checkpoint(sample_preview_rows(split_df, dataset.ids))
    ).collect():
        log.info("Sample row: predicted %s, actual %s", row[PREDICTION], row[LABEL])

    store = ModelStore(spark, models_dir)
    version = store.reserve_version()
    store.save(version, forest, settings, metrics=metrics)
    store.release(version)
    summary = f"Trained at {version} UTC, with test accuracy {metrics['test_accuracy']}, on {features}"
    files.write_text(spark, f"{models_dir}/model_info.txt", summary + "\n")
    return forest.predict(split_df).select(*dataset.ids, LABEL, SPLIT, PREDICTION)


def _open_source_with_fallback(spark: SparkSession, source: Source) -> Dataset:
    """Open the source. Unlike newer jobs, also use the backup if the source is unreadable."""
    try:
        return open_source(spark, source, Config())
    except (MissingColumnsError, PySparkException, Py4JJavaError) as error:
        if not files.exists(spark, backup_path(source.path)):
            raise
        log.warning(
            "Cannot read %s (%s); trying its backup", source.path, type(error).__name__
        )
        return open_source(
            spark, Source(backup_path(source.path), source.type), Config()
        )


def sample_preview_rows(
    df: DataFrame, id_columns: Sequence[str], n_rows: int = 5, seed: int = 0
) -> DataFrame:
    """Return a small, deterministic, uniform sample of rows for spot checks."""
    return df.orderBy(F.xxhash64(F.lit(seed), *id_columns), *id_columns).limit(n_rows)


def run_legacy_scoring(readings_df: DataFrame, models_dir: str) -> DataFrame:
    """Score an export using its own statistics. Rows with a null feature get no prediction."""
    store = ModelStore(readings_df.sparkSession, models_dir)
    forest = Forest.load(
        readings_df.sparkSession, model_path(store.folder(store.current_version()))
    )
    return forest.predict(with_legacy_features(readings_df))
