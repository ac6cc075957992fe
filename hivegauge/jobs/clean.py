"""Cleaning job: apply outlier rules to readings without training a model."""

from dataclasses import replace

from pyspark.sql import DataFrame

from hivegauge.config import Preprocessing
from hivegauge.operators.features import fit_sensors
from hivegauge.operators.outliers import (
    drop_outliers,
    learn_bounds_sequentially,
    rule_report,
)
from hivegauge.operators.state import save_state


def run_outlier_rules(
    readings_df: DataFrame, settings: Preprocessing, output_dir: str
) -> DataFrame:
    """Apply the configured rules in order to the imputed readings and return a per-rule report.

    Writes ``state`` (with the learned bounds) and the ``remaining`` rows under ``output_dir``,
    which must be a new directory.
    """
    state_dir = f"{output_dir}/state"
    rules = settings.outlier_quantiles
    fit_result = fit_sensors(
        readings_df, settings.features, settings.fill_strategy, state_dir
    )
    state = fit_result.state
    features_df = fit_result.engineered()
    bounds = learn_bounds_sequentially(
        features_df, rules, state.sensors, state.n_sensors
    )
    save_state(readings_df.sparkSession, replace(state, bounds=bounds), state_dir)
    drop_outliers(features_df, bounds).write.parquet(f"{output_dir}/remaining")
    return rule_report(features_df, rules, bounds)
