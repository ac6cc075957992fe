"""Retrain on newly labelled readings and release the new model only if it is more accurate."""

import logging
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hivegauge.config import Config
from hivegauge.jobs.evaluate import evaluate
from hivegauge.jobs.ingest import stage_dataset
from hivegauge.jobs.train import train
from hivegauge.models.store import ModelStore
from hivegauge.persistence.workspace import create_small_dataframe
from hivegauge.schema import SENSOR_TIME
from hivegauge.session import run_concurrently
from hivegauge.sources.readings import Dataset

log = logging.getLogger(__name__)


def union_datasets(*datasets: Dataset) -> Dataset:
    """Union datasets, adding a common ``origin`` key because their ID columns may differ."""
    keyed_dfs = [
        dataset.rows.withColumn("origin", F.concat_ws(":", F.lit(index), *dataset.ids))
        for index, dataset in enumerate(datasets)
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), keyed_dfs
    )
    return Dataset(
        combined_df, ("origin",), ",".join(dataset.path for dataset in datasets)
    )


def run_retraining(
    history: Dataset, recent: Dataset, cutoff: datetime, config: Config
) -> DataFrame:
    """Retrain on ``history`` plus ``recent`` before ``cutoff`` and compare with the released model.

    Both models are evaluated on recent readings at or after the cutoff, which neither was trained
    on. The new model is always saved and logged, but is released only if it makes strictly more
    correct predictions. Returns one row per candidate.
    """
    spark = history.rows.sparkSession
    store = ModelStore(spark, config.outputs.models)
    current_scorer = store.load()
    history, recent = stage_dataset(history), stage_dataset(recent)
    before_cutoff = recent._replace(
        rows=recent.rows.filter(F.col(SENSOR_TIME) < cutoff)
    )
    test_df = recent.rows.filter(F.col(SENSOR_TIME) >= cutoff)

    run, current_result = run_concurrently(
        spark,
        lambda: train(union_datasets(history, before_cutoff), config, release=False),
        lambda: evaluate(current_scorer, test_df, config.label),
    )
    retrained_result = evaluate(run.scorer, test_df, config.label)
    is_better = retrained_result.n_correct > current_result.n_correct
    if is_better:
        store.release(run.scorer.version)
    else:
        log.info(
            "Model %s is no better; %s stays released",
            run.scorer.version,
            current_scorer.version,
        )

    candidates = [
        ("current", current_scorer, current_result, not is_better),
        ("retrained", run.scorer, retrained_result, is_better),
    ]
    rows = [
        {
            "candidate": name,
            "n_input": scorer.metadata.get("data", {}).get("n_rows"),
            "n_test": result.n_labelled,
            "n_correct": result.n_correct,
            "accuracy": result.accuracy,
            "chosen": is_selected,
        }
        for name, scorer, result, is_selected in candidates
    ]
    schema = """candidate string, n_input bigint, n_test bigint, n_correct bigint,
        accuracy double, chosen boolean"""
    return create_small_dataframe(spark, rows, schema)
