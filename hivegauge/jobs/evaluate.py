"""Evaluation job: compute metrics for a saved model on a later labelled export."""

import logging
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hivegauge.config import DEFAULT_METRICS, Config, Source
from hivegauge.jobs.ingest import profile_dataset, stage_dataset
from hivegauge.models.store import Scorer, load_scorer
from hivegauge.operators.metrics import (
    confusion_matrix,
    outcome_counts,
    compute_metrics,
)
from hivegauge.persistence import files
from hivegauge.persistence.workspace import checkpoint, create_small_dataframe
from hivegauge.schema import PREDICTION
from hivegauge.session import run_concurrently
from hivegauge.sources.readings import open_source

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """Metrics over the labelled rows. Labels unseen in training count as misclassifications."""

    classes: tuple[str, ...]
    n_labelled: int
    n_unlabelled: int
    n_correct: int
    accuracy: float | None
    f1_macro: float | None
    confusion_matrix: list[list[int]]

    def cells(self, spark: SparkSession) -> DataFrame:
        """Return one row per confusion matrix cell, each including the overall metrics."""
        overall_metrics = {
            "n_labelled": self.n_labelled,
            "n_unlabelled": self.n_unlabelled,
            "test_accuracy": self.accuracy,
            "test_f1_macro": self.f1_macro,
        }
        rows = [
            {
                "label": true_label,
                PREDICTION: predicted_label,
                "n": n,
                **overall_metrics,
            }
            for true_label, counts in zip(self.classes, self.confusion_matrix)
            for predicted_label, n in zip(self.classes, counts)
        ]
        schema = f"""label string, {PREDICTION} string, n bigint, n_labelled bigint,
            n_unlabelled bigint, test_accuracy double, test_f1_macro double"""
        return create_small_dataframe(spark, rows, schema)


def evaluate(scorer: Scorer, readings_df: DataFrame, label_col: str) -> Evaluation:
    """Score raw readings without refitting, and compare the predictions with their labels."""
    if label_col not in readings_df.columns:
        readings_df = readings_df.withColumn(label_col, F.lit(None).cast("string"))
    outcomes_df = checkpoint(
        outcome_counts(scorer.score(readings_df, [label_col]), label_col)
    )
    metrics = compute_metrics(outcomes_df).first()
    return Evaluation(
        scorer.forest.classes,
        metrics.n_labelled,
        metrics.n_rows - metrics.n_labelled,
        metrics.n_correct,
        metrics.accuracy,
        metrics.f1_macro,
        confusion_matrix(outcomes_df, scorer.forest.classes),
    )


def run_evaluation(
    spark: SparkSession,
    config: Config,
    model_dir: str,
    source: Source,
    output_path: str | None = None,
) -> Evaluation:
    """Evaluate the model version in ``model_dir`` and write the configured metrics as JSON.

    ``output_path`` defaults to a file named after the version. No metrics are written if the input
    has no labels.
    """
    scorer = load_scorer(spark, model_dir)
    source_dataset = open_source(spark, source, config, labelled=False)
    dataset = stage_dataset(
        source_dataset, reports=f"{config.outputs.evaluations}/input"
    )
    # open_source has already validated the required columns, except for the label.
    rules = replace(config.validation, required_columns=())
    _, result = run_concurrently(
        spark,
        lambda: profile_dataset(dataset, rules),
        lambda: evaluate(scorer, dataset.rows, config.label),
    )
    if not result.n_labelled:
        log.warning("%s has no labels; no metrics are written", dataset.path)
        return result

    metric_names = [
        name
        for name in (*DEFAULT_METRICS, "confusion_matrix")
        if name in config.training.metrics
    ]
    metrics: dict[str, Any] = {
        f"test_{name}": getattr(result, name) for name in metric_names
    }
    output_path = (
        output_path
        or f"{config.outputs.evaluations}/evaluation_metrics_{scorer.version}.json"
    )
    files.write_json(spark, output_path, metrics)
    log.info(
        "Wrote %s to %s; %d rows had no label",
        metrics,
        output_path,
        result.n_unlabelled,
    )
    return result
