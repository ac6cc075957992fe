"""Per-sensor statistics of the measures, and the row-level features derived from them."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from hivegauge.config import FeatureSpec
from hivegauge.functions import moments
from hivegauge.functions.values import exceeds_threshold
from hivegauge.operators.impute import numeric_columns
from hivegauge.operators.skew import lookup_join
from hivegauge.schema import ROW_NUMBERS

log = logging.getLogger(__name__)

N_ROWS = "n_rows"

# Feature name suffixes, in the order in which the model receives them.
TEMPERATURE_FEATURES = ("mean", "std", "min", "max", "range")
SIGNAL_FEATURES = (
    "high_signal",
    "mean_by_sensor",
    "std_by_sensor",
    "deviation_from_sensor_mean",
)


def feature_names(spec: FeatureSpec) -> list[str]:
    """Return the feature names for ``spec``. Without a key, only the signal flag is available."""
    if spec.key is None:
        return [f"{spec.signal}_high_signal"] if spec.signal else []
    names = [
        f"{name}_{suffix}"
        for name in spec.temperatures
        for suffix in TEMPERATURE_FEATURES
    ]
    return names + [
        f"{spec.signal}_{suffix}" for suffix in SIGNAL_FEATURES if spec.signal
    ]


def statistic_names(spec: FeatureSpec) -> list[str]:
    """Return the names of the features looked up per sensor, excluding derived features."""
    derived_suffixes = ("_range", "_high_signal", "_deviation_from_sensor_mean")
    return [name for name in feature_names(spec) if not name.endswith(derived_suffixes)]


def restrict_spec(spec: FeatureSpec, df: DataFrame) -> FeatureSpec:
    """Return ``spec`` without columns missing from ``df`` and without non-numeric measures."""
    numeric = numeric_columns(df)
    usable_spec = replace(
        spec,
        key=spec.key if spec.key in df.columns else None,
        temperatures=tuple(name for name in spec.temperatures if name in numeric),
        signal=spec.signal if spec.signal in numeric else None,
    )
    if skipped := {spec.key, *spec.measures} - {usable_spec.key, *usable_spec.measures}:
        log.warning(
            "No features are derived from absent or non-numeric %s", sorted(skipped)
        )
    return usable_spec


def summarise(
    readings: DataFrame,
    spec: FeatureSpec,
    group_by: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``n_rows`` and mergeable measure summaries per non-null sensor and ``group_by``."""
    return (
        readings.filter(F.col(spec.key).isNotNull())
        .groupBy(spec.key, *group_by)
        .agg(
            F.count("*").alias(N_ROWS),
            *also,
            *[
                moments.compute_moments(F.col(name)).alias(summary_name(name))
                for name in spec.measures
            ],
        )
    )


def summary_name(measure: str) -> str:
    return f"{measure}_summary"


def to_statistics(summaries: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Replace the summary columns with the named statistics that the features use."""
    columns = {}
    for name in spec.temperatures:
        summary = F.col(summary_name(name))
        columns |= {
            f"{name}_mean": moments.mean(summary),
            f"{name}_std": moments.std(summary),
            f"{name}_min": summary["min"],
            f"{name}_max": summary["max"],
            f"{name}_range": summary["max"] - summary["min"],
        }
    if spec.signal:
        summary = F.col(summary_name(spec.signal))
        columns[f"{spec.signal}_mean_by_sensor"] = moments.mean(summary)
        columns[f"{spec.signal}_std_by_sensor"] = moments.std(summary)
    return summaries.withColumns(columns).drop(*map(summary_name, spec.measures))


def sensor_statistics(readings: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Compute per-sensor statistics for all measures, with partial aggregation and one shuffle."""
    return to_statistics(summarise(readings, spec), spec)


def merge_summaries(stored: DataFrame, new: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Merge matching stored summaries into new ones; ``change_kind`` marks inserts and updates."""
    stored_count = F.col(f"stored.{N_ROWS}")
    new_count = F.col(f"new.{N_ROWS}")
    change_kind = F.when(stored_count.isNull(), "inserted")
    return (
        stored.alias("stored")
        .join(new.alias("new"), spec.key, "right")
        .select(
            spec.key,
            (F.zeroifnull(stored_count) + new_count).alias(N_ROWS),
            *[
                moments.merge(F.col(f"stored.{name}"), F.col(f"new.{name}")).alias(name)
                for name in map(summary_name, spec.measures)
            ],
            change_kind.otherwise("updated").alias("change_kind"),
        )
    )


def attach_statistics(
    readings: DataFrame,
    statistics: DataFrame,
    key: str,
    how: str = "left",
    n_sensors: int | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join stored statistics to readings without overwriting existing columns."""
    stat_columns = [
        name for name in statistics.columns if name not in (*readings.columns, N_ROWS)
    ]
    lookup = statistics.select(key, *stat_columns)
    salt_columns = [name for name in ROW_NUMBERS if name in readings.columns] or [
        field.name
        for field in readings.schema
        if isinstance(field.dataType, AtomicType)
    ]
    return lookup_join(readings, lookup, [key], salt_columns, how, n_sensors, sizes)


def derive_features(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add range, signal flag and deviation features to readings joined with their statistics."""
    columns = {}
    if spec.key:
        for name in spec.temperatures:
            columns[f"{name}_range"] = F.col(f"{name}_max") - F.col(f"{name}_min")
    if spec.signal:
        signal = F.col(spec.signal)
        columns[f"{spec.signal}_high_signal"] = exceeds_threshold(
            signal, spec.strong_signal
        ).cast("double")
        if spec.key:
            sensor_mean = F.col(f"{spec.signal}_mean_by_sensor")
            columns[f"{spec.signal}_deviation_from_sensor_mean"] = F.abs(
                signal - sensor_mean
            )
    return df.withColumns(columns)
