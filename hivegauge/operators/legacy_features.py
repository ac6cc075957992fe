"""The ten features of the first-generation model, the baseline for newer models.

There is no fitted state: statistics are computed from each export. The signal is not imputed,
readings without a sensor are dropped, and outliers are filtered using fixed thresholds.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hivegauge.config import FeatureSpec
from hivegauge.operators.impute import (
    fill_nulls,
    get_fill_values,
    nullify_non_finite,
    learn_fills,
)
from hivegauge.operators.outliers import (
    DEAD_COLONY_TEMPERATURE,
    FAULTY_SENSOR_TEMPERATURE,
)
from hivegauge.operators.quality import is_complete
from hivegauge.operators.sensor_stats import (
    attach_statistics,
    derive_features,
    sensor_statistics,
    restrict_spec,
)
from hivegauge.persistence.workspace import materialize
from hivegauge.schema import HIVE_TEMPERATURE, OUTSIDE_TEMPERATURE, SIGNAL

COMPLETE = "complete"

# Maps each legacy feature, in model input order, to its current equivalent.
LEGACY_FEATURES = {
    f"{HIVE_TEMPERATURE}_mean": f"{HIVE_TEMPERATURE}_mean",
    f"{OUTSIDE_TEMPERATURE}_mean": f"{OUTSIDE_TEMPERATURE}_mean",
    f"{HIVE_TEMPERATURE}_std": f"{HIVE_TEMPERATURE}_std",
    f"{OUTSIDE_TEMPERATURE}_std": f"{OUTSIDE_TEMPERATURE}_std",
    "sensor_temp_range": f"{HIVE_TEMPERATURE}_range",
    "gateway_temp_range": f"{OUTSIDE_TEMPERATURE}_range",
    f"{SIGNAL}_mean": f"{SIGNAL}_mean_by_sensor",
    f"{SIGNAL}_std": f"{SIGNAL}_std_by_sensor",
    "high_transmission": f"{SIGNAL}_high_signal",
    "transmission_deviation": f"{SIGNAL}_deviation_from_sensor_mean",
}


def with_legacy_features(readings: DataFrame) -> DataFrame:
    """Drop outlier sensors and add the legacy features (only six if there is no signal column).

    ``complete`` flags the rows used for legacy training: those with no nulls in any column.
    """
    spec = restrict_spec(FeatureSpec(), readings)
    clean = nullify_non_finite(readings, spec.measures)
    filled = fill_nulls(clean, get_fill_values(learn_fills(clean, spec.temperatures)))
    mean = F.col(f"{HIVE_TEMPERATURE}_mean")
    sensor_stats = sensor_statistics(filled, spec).filter(
        (mean > DEAD_COLONY_TEMPERATURE) & (mean < FAULTY_SENSOR_TEMPERATURE)
    )
    features_df = derive_features(
        attach_statistics(filled, materialize(sensor_stats), spec.key, "inner"), spec
    )
    feature_cols = [
        F.col(current)
        .cast("int" if legacy == "high_transmission" else "double")
        .alias(legacy)
        for legacy, current in LEGACY_FEATURES.items()
        if current in features_df.columns
    ]
    features_df = features_df.select(*readings.columns, *feature_cols)
    return features_df.withColumn(COMPLETE, is_complete(features_df))
