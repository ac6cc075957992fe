"""Migrate the fitted feature state that legacy single-machine runs saved as JSON."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hivegauge.config import FeatureSpec
from hivegauge.operators.impute import LearnedFill
from hivegauge.operators.outliers import Bounds
from hivegauge.operators.sensor_stats import statistic_names
from hivegauge.operators.state import (
    FeatureState,
    NotFittedError,
    save_state,
    sensors_path,
)
from hivegauge.persistence.workspace import materialize
from hivegauge.schema import SENSOR, SIGNAL
from hivegauge.sources.saved_states import SavedStates

log = logging.getLogger(__name__)


def read_states(listing_df: DataFrame, report_path: str) -> DataFrame:
    """Return values from readable state files and list the rest in a new ``report_path`` table."""
    states = SavedStates(listing_df)
    unreadable_df = materialize(
        states.files().filter("NOT readable").select("file_path"), report_path
    )
    if example := unreadable_df.first():
        log.warning(
            "Cannot read %s; all such files are listed in %s",
            example.file_path,
            report_path,
        )
    return states.values()


def find_latest_readable_state(states: SavedStates, runs_df: DataFrame) -> str:
    """Return the state file path of the most recent logged run whose state is readable."""
    readable_df = states.files().filter("readable").select("file_path")
    (latest_path,) = (
        runs_df.groupBy(F.col("preprocessor_state_path").alias("file_path"))
        .agg(F.max("run_timestamp").alias("last_run"))
        .join(readable_df, "file_path")
        .agg(F.max_by("file_path", F.struct("last_run", "file_path")))
        .first()
    )
    if latest_path is None:
        raise NotFittedError("No logged run has a readable state file")
    log.info("The latest readable state of a logged run is %s", latest_path)
    return latest_path


def import_state(
    states: SavedStates, output_dir: str, file_path: str | None = None
) -> FeatureState:
    """Convert a legacy state file to a ``FeatureState`` and save it in a new ``output_dir``.

    ``file_path`` may be omitted if there is only one state file. Legacy runs stored fill values
    only for columns that contained nulls.
    """
    is_selected = F.col("file_path") == file_path if file_path else F.lit(True)
    matching_files = states.files().filter(is_selected).take(2)
    if len(matching_files) != 1 or not (features := matching_files[0].features):
        raise NotFittedError(
            "Expected exactly one readable state file that names its features"
        )
    spec = FeatureSpec(
        signal=SIGNAL if any(f.startswith(SIGNAL) for f in features) else None
    )

    values_df = states.values().filter(is_selected)
    scalars = dict(values_df.filter(F.isnull(SENSOR)).select("name", "value").collect())
    sensor_stats_df = (
        values_df.filter(F.isnotnull(SENSOR))
        .groupBy(SENSOR)
        .pivot("name", statistic_names(spec))
        .agg(F.max("value"))
    )
    sensor_stats_df = materialize(sensor_stats_df, sensors_path(output_dir))
    fills = {
        name.removesuffix("_fill_value"): LearnedFill(value, had_nulls=True)
        for name, value in scalars.items()
        if name.endswith("_fill_value")
    }
    bounds = {
        name: Bounds(scalars[f"{name}_lower_bound"], scalars.get(f"{name}_upper_bound"))
        for name in features
        if f"{name}_lower_bound" in scalars
    }
    state = FeatureState(
        spec, tuple(features), fills, bounds, sensor_stats_df, sensor_stats_df.count()
    )
    save_state(values_df.sparkSession, state, output_dir)
    return state
