"""Fit the feature state on labelled readings and apply it to new readings."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hivegauge.config import FeatureSpec, Preprocessing
from hivegauge.operators.impute import (
    ColumnStats,
    FillValue,
    column_stats_aggregates,
    resolve_fill_values,
    fill_nulls,
    get_fill_values,
    nullify_non_finite,
    learn_fills,
    parse_column_stats,
    compute_column_stats,
)
from hivegauge.operators.outliers import (
    clip_outliers,
    drop_outliers,
    learn_bounds_sequentially,
)
from hivegauge.operators.sensor_stats import (
    N_ROWS,
    attach_statistics,
    derive_features,
    feature_names,
    sensor_statistics,
    statistic_names,
    restrict_spec,
)
from hivegauge.operators.skew import fits_broadcast
from hivegauge.operators.state import (
    FeatureState,
    NotFittedError,
    save_state,
    sensors_path,
)
from hivegauge.persistence.workspace import checkpoint, materialize
from hivegauge.schema import ROW_NUMBERS

log = logging.getLogger(__name__)


class NoTrainingRowsError(ValueError):
    """Raised when no labelled rows remain for training."""


@dataclass(frozen=True)
class FitResult:
    """A fitted state and the feature rows that passed its outlier filters.

    If a label is given, ``class_sizes`` holds the ``count`` of those rows per class.
    """

    state: FeatureState
    rows: DataFrame
    n_input: int
    n_outliers: int
    n_unlabelled: int
    class_sizes: DataFrame | None


class SensorFitResult(NamedTuple):
    """A partially fitted state (no outlier bounds or feature fills) and its imputed readings."""

    state: FeatureState
    filled: DataFrame
    n_input: int

    def engineered(self, reused: bool = False) -> DataFrame:
        """Run ``engineer_features``, reusing the per-sensor row counts to detect hot keys."""
        key_counts = None
        if key := self.state.spec.key:
            sensor_counts = self.state.sensors.select(key, F.col(N_ROWS).alias("count"))
            null_key_count = sensor_counts.agg(
                (self.n_input - F.zeroifnull(F.sum("count"))).alias("count")
            )
            key_counts = sensor_counts.unionByName(
                null_key_count, allowMissingColumns=True
            )
        return engineer_features(self.filled, self.state, reused, key_counts)


def fit_sensors(
    readings: DataFrame,
    spec: FeatureSpec,
    fill_strategy: str = "mean",
    path: str | None = None,
    column_stats: ColumnStats | None = None,
) -> SensorFitResult:
    """Run the first fitting stage: impute the measures, then compute per-sensor statistics.

    The statistics are materialized before use: a quantile bound usually equals some sensor's mean
    exactly, and recomputing that mean in another summation order could move it across the bound.
    Pass precomputed ``column_stats`` for the measures to avoid a scan.
    """
    spec = restrict_spec(spec, readings)
    if not feature_names(spec):
        raise ValueError("No feature can be derived from the configured columns")
    clean = nullify_non_finite(readings, spec.measures)
    column_stats = column_stats or compute_column_stats(clean, spec.measures)
    fills = learn_fills(clean, spec.measures, fill_strategy, column_stats)
    filled = fill_nulls(clean, get_fill_values(fills))
    state = FeatureState(spec, tuple(feature_names(spec)), fills)
    if spec.key:
        state = _with_sensor_statistics(filled, state, path and sensors_path(path))
    return SensorFitResult(state, filled, column_stats.n_rows)


def _with_sensor_statistics(
    filled: DataFrame, state: FeatureState, path: str | None
) -> FeatureState:
    sensor_stats = materialize(sensor_statistics(filled, state.spec), path)
    return replace(state, sensors=sensor_stats, n_sensors=sensor_stats.count())


def engineer_features(
    filled: DataFrame,
    state: FeatureState,
    reused: bool = False,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join the state's sensor statistics to the imputed readings and derive the features.

    If the result will be ``reused`` and the join shuffles the readings, it is materialized.
    With a broadcast join, rescanning is cheaper than materializing.
    """
    if state.spec.key is None:
        return derive_features(filled, state.spec)
    sensor_stats = state.sensors.select(state.spec.key, *statistic_names(state.spec))
    joined = attach_statistics(
        filled, sensor_stats, state.spec.key, "left", state.n_sensors, key_counts
    )
    if reused and not fits_broadcast(sensor_stats, state.n_sensors):
        joined = materialize(joined)
    return derive_features(joined, state.spec)


def _select_required_columns(
    readings: DataFrame, spec: FeatureSpec, *extra_cols: str | None
) -> DataFrame:
    """Drop unused columns, since Spark cannot prune them from a materialized result."""
    required = {
        spec.key,
        *spec.measures,
        *feature_names(spec),
        *ROW_NUMBERS,
        *extra_cols,
    }
    return readings.select(*[name for name in readings.columns if name in required])


def fit_state(
    readings: DataFrame,
    settings: Preprocessing,
    path: str,
    label: str | None = None,
    passthrough_cols: Sequence[str] = (),
    column_stats: ColumnStats | None = None,
) -> FitResult:
    """Fit fill values, sensor statistics and outlier bounds, and save them to a new ``path``.

    Unlabelled rows contribute to all fitted values. The output rows contain the sensor key,
    ``label``, ``passthrough_cols`` and the features.
    """
    readings = _select_required_columns(
        readings,
        settings.features,
        label,
        *passthrough_cols,
        *settings.outlier_quantiles,
    )
    sensor_fit = fit_sensors(
        readings, settings.features, settings.fill_strategy, path, column_stats
    )
    state = sensor_fit.state
    n_input = sensor_fit.n_input
    features_df = sensor_fit.engineered(reused=label is not None)

    # A statistic shadowed by an input column is no longer constant per sensor.
    shadowed = set(state.features) & set(readings.columns)
    sensor_stats = None if shadowed else state.sensors
    bounds = learn_bounds_sequentially(
        features_df, settings.outlier_quantiles, sensor_stats, state.n_sensors
    )
    inliers = nullify_non_finite(drop_outliers(features_df, bounds), sorted(shadowed))

    column_stats, class_sizes = _compute_stats_and_class_sizes(
        inliers, state.features, label
    )
    fills = learn_fills(inliers, state.features, settings.fill_strategy, column_stats)
    state = replace(state, fills={**state.fills, **fills}, bounds=bounds)
    save_state(readings.sparkSession, state, path)
    return FitResult(
        state,
        _finalize_features(inliers, state.features, get_fill_values(fills)),
        n_input,
        n_outliers=n_input - column_stats.n_rows,
        n_unlabelled=column_stats.n_missing.get(label, 0),
        class_sizes=class_sizes,
    )


def _compute_stats_and_class_sizes(
    df: DataFrame, features: Sequence[str], label: str | None
) -> tuple[ColumnStats, DataFrame | None]:
    """Compute column statistics and class sizes in one scan by summing per-class aggregates."""
    if label is None:
        return compute_column_stats(df, features), None
    columns = [*features, label]
    class_stats = checkpoint(
        df.groupBy(label).agg(*column_stats_aggregates(df, columns))
    )
    totals = class_stats.selectExpr(
        *[f"sum({name}) AS {name}" for name in class_stats.columns[1:]]
    )
    class_sizes = class_stats.select(label, F.col("census_rows").alias("count")).filter(
        F.isnotnull(label)
    )
    return parse_column_stats(totals.first(), columns), class_sizes


def fit_training_table(
    readings: DataFrame,
    settings: Preprocessing,
    path: str,
    label: str,
    passthrough_cols: Sequence[str] = (),
    column_stats: ColumnStats | None = None,
) -> FitResult:
    """Run ``fit_state`` and keep only the labelled rows, raising an error if none remain."""
    if label not in readings.columns:
        raise ValueError(f"The label column {label!r} is absent")
    fit = fit_state(readings, settings, path, label, passthrough_cols, column_stats)
    log.info(
        "Of %d readings, %d are removed as outliers and %d as unlabelled",
        fit.n_input,
        fit.n_outliers,
        fit.n_unlabelled,
    )
    if fit.n_outliers + fit.n_unlabelled == fit.n_input:
        raise NoTrainingRowsError("No labelled reading is left after the outlier rules")
    return replace(fit, rows=fit.rows.filter(F.col(label).isNotNull()))


def transform(
    readings: DataFrame,
    state: FeatureState,
    passthrough_cols: Sequence[str] = (),
    stored_only: bool = False,
) -> DataFrame:
    """Return ``passthrough_cols`` followed by the features, in fitted order, for every reading.

    Values missing from the state are computed from the input, with a warning: fills for columns
    that had no nulls in training, and lost sensor statistics. With ``stored_only``, each output row
    depends only on its input row and the state, as streaming micro-batches require.
    """
    if not state.features:
        raise NotFittedError("The state has no fitted features")
    state = replace(state, spec=restrict_spec(state.spec, readings))
    measures = state.spec.measures
    shadowed = [name for name in state.features if name in readings.columns]
    clean = nullify_non_finite(
        _select_required_columns(readings, state.spec, *passthrough_cols, *shadowed),
        [*measures, *shadowed],
    )
    filled = fill_nulls(
        clean, resolve_fill_values(clean, state.fills, measures, stored_only)
    )

    if state.spec.key and state.sensors is None:
        if stored_only:
            raise NotFittedError("The state has lost its per-sensor statistics")
        log.warning(
            "The state has no per-sensor statistics; recomputed on the new readings"
        )
        state = _with_sensor_statistics(filled, state, None)
    features_df = engineer_features(filled, state, reused=not stored_only)
    features_df = clip_outliers(
        features_df, {n: b for n, b in state.bounds.items() if n in state.features}
    )

    if missing := [name for name in state.features if name not in features_df.columns]:
        log.warning("These features cannot be derived and are filled in: %s", missing)
        features_df = features_df.withColumns(
            dict.fromkeys(missing, F.lit(None).cast("double"))
        )
    fills = resolve_fill_values(features_df, state.fills, state.features, stored_only)
    return _finalize_features(
        features_df.select(*passthrough_cols, *state.features), state.features, fills
    )


def _finalize_features(
    df: DataFrame, features: Sequence[str], fills: Mapping[str, FillValue]
) -> DataFrame:
    """Move the feature columns to the end, in order, and fill their nulls, defaulting to 0."""
    other_cols = [name for name in df.columns if name not in features]
    feature_cols = [
        F.coalesce(name, F.lit(fills.get(name) or 0.0)).alias(name) for name in features
    ]
    return df.select(*other_cols, *feature_cols)
