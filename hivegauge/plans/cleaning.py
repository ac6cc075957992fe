"""Queries for missing-value imputation and outlier handling."""

from pyspark.sql import DataFrame, SparkSession

from hivegauge.config import OUTLIER_QUANTILES, FeatureSpec, Preprocessing
from hivegauge.jobs.clean import run_outlier_rules
from hivegauge.operators import outliers
from hivegauge.operators.features import fit_sensors
from hivegauge.operators.impute import (
    resolve_fill_values,
    fill_nulls,
    get_fill_values,
    nullify_non_finite,
    learn_fills,
)
from hivegauge.operators.quality import is_complete
from hivegauge.operators.sensor_stats import N_ROWS
from hivegauge.operators.state import FeatureState, load_state, save_state
from hivegauge.persistence.tables import read_table
from hivegauge.persistence.workspace import new_scratch_path
from hivegauge.schema import (
    GATEWAY,
    HIVE_TEMPERATURE,
    MEASURES,
    OUTSIDE_TEMPERATURE,
    ROW_ID,
    SENSOR,
    TEXT_COLUMNS,
)


def _save_and_reload_state(spark: SparkSession, state: FeatureState) -> FeatureState:
    """Save the fitted state and reload it as a downstream job would."""
    path = new_scratch_path(spark, "state")
    save_state(spark, state, path)
    return load_state(spark, path)


def _fill_measures(spark: SparkSession, data_dir: str, strategy: str) -> DataFrame:
    readings = nullify_non_finite(read_table(spark, data_dir, "readings"), MEASURES)
    state = _save_and_reload_state(
        spark, FeatureState(fills=learn_fills(readings, MEASURES, strategy))
    )
    return fill_nulls(
        readings.select(ROW_ID, *MEASURES), get_fill_values(state.fills), "n_filled"
    )


def fill_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing measures with the column mean, the default strategy."""
    return _fill_measures(spark, data_dir, "mean")


def fill_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing measures with the exact column median, which is robust to error codes."""
    return _fill_measures(spark, data_dir, "median")


def fill_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the text columns of the new readings with their mode in the training data."""
    fills = learn_fills(read_table(spark, data_dir, "readings"), TEXT_COLUMNS)
    state = _save_and_reload_state(spark, FeatureState(fills=fills))
    new_readings = read_table(spark, data_dir, "new_readings").select(
        ROW_ID, *TEXT_COLUMNS
    )
    return fill_nulls(
        new_readings,
        resolve_fill_values(new_readings, state.fills, TEXT_COLUMNS),
        "n_filled",
    )


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop readings with any null or NaN, for analyses that must not rely on imputed values."""
    readings = read_table(spark, data_dir, "readings")
    return readings.filter(is_complete(readings))


def clip_new_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the new readings' measures to exact quantile bounds fitted on the training data."""
    readings = read_table(spark, data_dir, "readings")
    bounds = outliers.learn_bounds(readings, MEASURES, OUTLIER_QUANTILES)
    state = _save_and_reload_state(spark, FeatureState(bounds=bounds))
    new_readings = nullify_non_finite(
        read_table(spark, data_dir, "new_readings"), MEASURES
    )
    return outliers.clip_outliers(new_readings, state.bounds).select(ROW_ID, *MEASURES)


def sequential_outlier_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome of five sequential quantile rules, two of which are not applicable."""
    columns = [
        f"{HIVE_TEMPERATURE}_mean",
        "humidity",
        f"{OUTSIDE_TEMPERATURE}_mean",
        GATEWAY,
        HIVE_TEMPERATURE,
    ]
    settings = Preprocessing(
        outlier_quantiles=dict.fromkeys(columns, OUTLIER_QUANTILES)
    )
    readings = read_table(spark, data_dir, "readings")
    return run_outlier_rules(readings, settings, new_scratch_path(spark, "outliers"))


def outlier_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sensors excluded from training as dead colonies or faulty devices, and by which rule."""
    spec = FeatureSpec(temperatures=(HIVE_TEMPERATURE,), signal=None)
    state = fit_sensors(read_table(spark, data_dir, "readings"), spec).state
    mean_col = f"{HIVE_TEMPERATURE}_mean"
    sensors = state.sensors.select(SENSOR, N_ROWS, mean_col)
    bounds = outliers.learn_bounds(
        sensors, [mean_col], OUTLIER_QUANTILES, N_ROWS, state.n_sensors
    )
    return outliers.excluded_sensors(sensors, mean_col, bounds[mean_col])


def repeated_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-sensor hive temperature statistics, removing error codes by sigma clipping."""
    readings = read_table(spark, data_dir, "readings")
    return outliers.sigma_clipped_statistics(readings, SENSOR, HIVE_TEMPERATURE)
