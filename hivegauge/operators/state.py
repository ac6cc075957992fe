"""Fitted feature state and its persistence.

A state directory holds ``sensors``, a Parquet table that grows with the number of sensors, and
``state.json`` with a few scalars per column. The JSON file is written last as a completion marker.
"""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hivegauge.config import FeatureSpec
from hivegauge.operators.impute import LearnedFill
from hivegauge.operators.outliers import Bounds
from hivegauge.persistence import files
from hivegauge.persistence.workspace import create_small_dataframe


class NotFittedError(FileNotFoundError):
    """Raised when a job requires a fitted state or trained model that does not exist."""


@dataclass(frozen=True)
class FeatureState:
    """The fitted state needed to compute the same features for new readings as in training."""

    spec: FeatureSpec = FeatureSpec()
    features: tuple[str, ...] = ()
    fills: Mapping[str, LearnedFill] = field(default_factory=dict)
    bounds: Mapping[str, Bounds] = field(default_factory=dict)
    sensors: DataFrame | None = None
    n_sensors: int | None = None


def sensors_path(state_path: str) -> str:
    """Return the path of the per-sensor statistics written during fitting."""
    return f"{state_path}/sensors"


def save_state(spark: SparkSession, state: FeatureState, path: str) -> None:
    """Write the sensor statistics unless they already exist, then write ``state.json``."""
    if state.sensors is not None and not files.exists(spark, sensors_path(path)):
        state.sensors.write.parquet(sensors_path(path))
    metadata = {
        "spec": asdict(state.spec),
        "features": state.features,
        "fills": {name: fill._asdict() for name, fill in state.fills.items()},
        "bounds": {name: bounds._asdict() for name, bounds in state.bounds.items()},
        "n_sensors": state.n_sensors,
        "sensor_schema": (
            None if state.sensors is None else state.sensors.schema.jsonValue()
        ),
    }
    files.write_json(spark, f"{path}/state.json", metadata)


def load_state(spark: SparkSession, path: str) -> FeatureState:
    """Load a state directory. If its statistics are missing, ``sensors`` is ``None``."""
    try:
        metadata = files.read_json(spark, f"{path}/state.json")
    except FileNotFoundError:
        raise NotFittedError(f"No fitted state at {path}") from None
    sensors = None
    if metadata["sensor_schema"] and files.exists(spark, sensors_path(path)):
        schema = StructType.fromJson(metadata["sensor_schema"])
        sensors = spark.read.schema(schema).parquet(sensors_path(path))
    spec = metadata["spec"]
    return FeatureState(
        spec=FeatureSpec(**spec | {"temperatures": tuple(spec["temperatures"])}),
        features=tuple(metadata["features"]),
        fills={name: LearnedFill(**fill) for name, fill in metadata["fills"].items()},
        bounds={name: Bounds(**bounds) for name, bounds in metadata["bounds"].items()},
        sensors=sensors,
        n_sensors=metadata["n_sensors"],
    )


def scalar_table(spark: SparkSession, state: FeatureState) -> DataFrame:
    """Return numeric fill values and bounds as rows of ``name``, ``value`` and ``had_nulls``."""
    rows = [
        {"name": f"{column}_fill_value", **fill._asdict()}
        for column, fill in state.fills.items()
        if not isinstance(fill.value, str)
    ]
    rows += [
        {"name": f"{column}_{side}_bound", "value": value}
        for column, bounds in state.bounds.items()
        for side, value in bounds._asdict().items()
    ]
    return create_small_dataframe(
        spark, rows, "name string, value double, had_nulls boolean"
    )
