"""Queries that fit and apply the feature state and analyse the resulting features."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from hivegauge.config import FeatureSpec, Preprocessing
from hivegauge.jobs import refresh
from hivegauge.models.store import ModelStore, state_path
from hivegauge.operators.drift import compute_sensor_drift
from hivegauge.operators.feature_analysis import (
    compute_correlations,
    profile_features_by_class,
)
from hivegauge.operators.features import (
    FitResult,
    fit_sensors,
    fit_state,
    fit_training_table,
    transform,
)
from hivegauge.operators.history import (
    N_EARLIER,
    compute_point_in_time_features,
    trailing_statistics,
)
from hivegauge.operators.impute import (
    fill_nulls,
    get_fill_values,
    nullify_non_finite,
    learn_fills,
)
from hivegauge.operators.legacy_features import (
    COMPLETE,
    LEGACY_FEATURES,
    with_legacy_features,
)
from hivegauge.operators.sensor_stats import feature_names, sensor_statistics
from hivegauge.operators.state import FeatureState, load_state, save_state, scalar_table
from hivegauge.persistence.tables import read_table
from hivegauge.persistence.workspace import new_scratch_path
from hivegauge.schema import HIVE_TEMPERATURE, LABEL, ROW_ID, SENSOR, SENSOR_TIME


def _new_state_path(spark: SparkSession) -> str:
    store = ModelStore(spark, new_scratch_path(spark, "models"))
    return state_path(store.folder(store.reserve_version()))


def _build_training_table(spark: SparkSession, data_dir: str) -> FitResult:
    readings = read_table(spark, data_dir, "readings")
    return fit_training_table(
        readings, Preprocessing(), _new_state_path(spark), LABEL, [ROW_ID]
    )


def save_fitted_state(spark: SparkSession, data_dir: str) -> str:
    """Fit the default state on the training data, save it as a new version and return its path."""
    path = _new_state_path(spark)
    fit_state(read_table(spark, data_dir, "readings"), Preprocessing(), path)
    return path


def _transform_new_readings(
    spark: SparkSession, data_dir: str, state: FeatureState
) -> DataFrame:
    new_readings = read_table(spark, data_dir, "new_readings")
    return transform(new_readings, state, [ROW_ID, SENSOR])


def fit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table, with 14 features and the label for each eligible reading."""
    fit_result = _build_training_table(spark, data_dir)
    return fit_result.rows.select(ROW_ID, SENSOR, *fit_result.state.features, LABEL)


def transform_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14 features for the new readings using the state saved during training."""
    state = load_state(spark, save_fitted_state(spark, data_dir))
    return _transform_new_readings(spark, data_dir, state)


def transform_without_stored_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform new readings with saved fill values and bounds, but their own sensor statistics."""
    state = load_state(spark, save_fitted_state(spark, data_dir))
    return _transform_new_readings(spark, data_dir, replace(state, sensors=None))


def fitted_sensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted per-sensor statistics after a save/load round trip."""
    path = _new_state_path(spark)
    state = fit_sensors(
        read_table(spark, data_dir, "readings"), FeatureSpec(), path=path
    ).state
    save_state(spark, state, path)
    return load_state(spark, path).sensors


def fitted_scalars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted fill values and outlier bounds after a save/load round trip."""
    return scalar_table(spark, load_state(spark, save_fitted_state(spark, data_dir)))


def upsert_sensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored sensor statistics after incrementally merging in the new readings."""
    stats_dir = new_scratch_path(spark, "statistics")
    for name in ("readings", "new_readings"):
        refresh.merge_export_statistics(
            read_table(spark, data_dir, name), name, stats_dir, Preprocessing()
        )
    return refresh.read_statistics(spark, stats_dir)


def sensor_state_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sensors are new, silent or drifting since training, to decide when to refit."""
    spec = FeatureSpec(temperatures=(HIVE_TEMPERATURE,), signal=None)
    readings, new_readings = (
        nullify_non_finite(read_table(spark, data_dir, name), spec.measures)
        for name in ("readings", "new_readings")
    )
    fill_values = get_fill_values(learn_fills(readings, spec.measures))
    train_stats, new_stats = (
        sensor_statistics(fill_nulls(df, fill_values), spec)
        for df in (readings, new_readings)
    )
    return compute_sensor_drift(train_stats, new_stats, SENSOR, HIVE_TEMPERATURE)


def legacy_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the legacy model's ten features and flag the rows it would train on."""
    df = with_legacy_features(read_table(spark, data_dir, "readings"))
    feature_cols = [name for name in LEGACY_FEATURES if name in df.columns]
    return df.select(ROW_ID, SENSOR, *feature_cols, LABEL, COMPLETE)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training reading's features as of its event time."""
    spec = FeatureSpec()
    readings = read_table(spark, data_dir, "readings")
    df = compute_point_in_time_features(readings, spec, SENSOR_TIME, ROW_ID)
    return df.select(ROW_ID, SENSOR, N_EARLIER, *feature_names(spec))


def trailing_week_sensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sensor statistics over a rolling seven-day window to track colony changes."""
    return trailing_statistics(
        read_table(spark, data_dir, "readings"), FeatureSpec(), SENSOR_TIME
    )


def class_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each feature by colony size to show which features separate the classes."""
    fit_result = _build_training_table(spark, data_dir)
    return profile_features_by_class(fit_result.rows, fit_result.state.features, LABEL)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations to identify redundant features."""
    fit_result = _build_training_table(spark, data_dir)
    return compute_correlations(fit_result.rows, fit_result.state.features)
