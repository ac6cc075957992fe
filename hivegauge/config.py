"""Job configuration and YAML loading.

``Config()`` holds the defaults for hive readings, matching ``configs/main.yaml``. A config file
must declare its own validation checks, measures and outlier rules; any it omits are not applied.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace
from typing import Any

import yaml

from hivegauge.schema import (
    HIVE_TEMPERATURE,
    LABEL,
    OUTSIDE_TEMPERATURE,
    SENSOR,
    SENSOR_TIME,
    SIGNAL,
    TEMPERATURES,
    table_name,
)

log = logging.getLogger(__name__)

Intervals = Mapping[str, tuple[float, float]]

# Inclusive valid range of each measure, in degrees Celsius or dBm.
VALID_RANGES: Intervals = {
    HIVE_TEMPERATURE: (0, 60),
    OUTSIDE_TEMPERATURE: (0, 60),
    SIGNAL: (-150, 50),
}
REQUIRED_COLUMNS = (SENSOR, SENSOR_TIME, HIVE_TEMPERATURE, OUTSIDE_TEMPERATURE, LABEL)
OUTLIER_QUANTILES = (0.01, 0.99)
DEFAULT_METRICS = ("accuracy", "f1_macro")


@dataclass(frozen=True)
class Source:
    """Input source for readings: a file or directory in ``csv`` or ``parquet`` format."""

    path: str
    type: str = "csv"


@dataclass(frozen=True)
class Validation:
    """Data quality checks on loaded readings. Only a missing required column fails a job."""

    required_columns: tuple[str, ...] = REQUIRED_COLUMNS
    check_nulls: bool = True
    ranges: Intervals = field(default_factory=lambda: dict(VALID_RANGES))


@dataclass(frozen=True)
class FeatureSpec:
    """The columns that features are derived from."""

    key: str | None = SENSOR
    temperatures: tuple[str, ...] = TEMPERATURES
    signal: str | None = SIGNAL
    strong_signal: float = 10

    @property
    def measures(self) -> tuple[str, ...]:
        return (*self.temperatures, self.signal) if self.signal else self.temperatures


@dataclass(frozen=True)
class Preprocessing:
    """Feature preprocessing settings. Outlier rules are applied in the order given."""

    features: FeatureSpec = FeatureSpec()
    fill_strategy: str = "mean"
    outlier_quantiles: Intervals = field(
        default_factory=lambda: {f"{HIVE_TEMPERATURE}_mean": OUTLIER_QUANTILES}
    )


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters, following scikit-learn's names and semantics.

    Sample counts also accept a float, interpreted as a fraction of the rows used for fitting.
    ``max_depth=None`` uses Spark's maximum depth. ``class_weight`` is ``balanced`` or a weight
    per label. If the training set exceeds ``max_fit_rows``, the trees are fitted on about that
    many rows, sampled evenly from each class; statistics, the split, metrics and predictions
    still cover all rows.
    """

    n_estimators: int = 100
    max_depth: int | None = 10
    min_samples_leaf: int | float = 2
    min_samples_split: int | float = 5
    min_impurity_decrease: float = 0.0
    criterion: str = "gini"
    max_features: str | int | float | None = "sqrt"
    bootstrap: bool = True
    max_samples: int | float | None = 1.0
    class_weight: str | Mapping[str, float] | None = None
    max_bins: int = 32
    max_fit_rows: int = 50_000
    random_state: int = 42

    def __post_init__(self) -> None:
        weights = self.class_weight
        checks = {
            "n_estimators": _is_count(self.n_estimators),
            "max_depth": self.max_depth is None or _is_count(self.max_depth, least=0),
            "min_samples_leaf": _is_count_or_fraction(self.min_samples_leaf),
            "min_samples_split": _is_count_or_fraction(self.min_samples_split),
            "min_impurity_decrease": _is_weight(self.min_impurity_decrease),
            "criterion": self.criterion in ("gini", "entropy", "log_loss"),
            "max_features": self.max_features in ("sqrt", "log2", None)
            or _is_count_or_fraction(self.max_features),
            "max_samples": self.max_samples is None
            or _is_count_or_fraction(self.max_samples),
            "class_weight": weights in ("balanced", "balanced_subsample", None)
            or (
                isinstance(weights, Mapping) and all(map(_is_weight, weights.values()))
            ),
            "max_bins": _is_count(self.max_bins, least=2),
            "max_fit_rows": _is_count(self.max_fit_rows),
            "random_state": isinstance(self.random_state, int),
        }
        if invalid_settings := {
            name: getattr(self, name)
            for name, is_valid in checks.items()
            if not is_valid
        }:
            raise ValueError(f"Invalid forest settings: {invalid_settings}")


def _is_count(value: Any, least: int = 1) -> bool:
    return isinstance(value, int) and value >= least


def _is_count_or_fraction(value: Any) -> bool:
    return _is_count(value) or (isinstance(value, float) and 0 < value <= 1)


def _is_weight(value: Any) -> bool:
    return isinstance(value, (int, float)) and value >= 0


@dataclass(frozen=True)
class Training:
    """Train/test split settings and the metrics to report."""

    test_size: float = 0.2
    stratify: bool = True
    metrics: tuple[str, ...] = (*DEFAULT_METRICS, "confusion_matrix")


@dataclass(frozen=True)
class Outputs:
    """Job output paths. The run log and the latest metrics are optional."""

    models: str = "artifacts/models"
    run_log: str | None = "artifacts/metrics/runs"
    latest_metrics: str | None = "artifacts/metrics/latest_metrics.json"
    evaluations: str = "artifacts/metrics"


@dataclass(frozen=True)
class Config:
    """Top-level configuration for training, evaluation and scoring jobs."""

    source: Source | None = None
    label: str = LABEL
    validation: Validation = field(default_factory=Validation)
    preprocessing: Preprocessing = field(default_factory=Preprocessing)
    forest: ForestSettings = ForestSettings()
    training: Training = Training()
    outputs: Outputs = Outputs()
    origin: str = "built-in"

    def publishing_under(self, output_dir: str) -> "Config":
        """Return a copy of this config with all output paths under ``output_dir``."""
        outputs = Outputs(
            models=f"{output_dir}/models",
            run_log=f"{output_dir}/metrics/runs",
            latest_metrics=f"{output_dir}/metrics/latest_metrics.json",
            evaluations=f"{output_dir}/metrics",
        )
        return replace(self, outputs=outputs)


def load_config(path: str) -> Config:
    """Load the config from a YAML file on the machine that submits the job."""
    with open(path, encoding="utf-8") as file:
        return parse_config(yaml.safe_load(file) or {}, origin=path)


def parse_config(raw_config: Mapping[str, Any], origin: str = "inline") -> Config:
    """Build a config from nested mappings. Both CSV and table column names are accepted."""

    def get_setting(key_path: str, default: Any = None) -> Any:
        node: Any = raw_config
        for key in key_path.split("."):
            node = node.get(key) if isinstance(node, Mapping) else None
        return default if node is None else node

    def get_intervals(key_path: str) -> Intervals:
        return {
            table_name(name): (low, high)
            for name, (low, high) in get_setting(key_path, {}).items()
        }

    supported_values = {
        "model.type": "RandomForestClassifier",
        "model.version_strategy": "timestamp",
    }
    for name, supported in supported_values.items():
        if get_setting(name, supported) != supported:
            log.warning(
                "%s %r is not supported; using %s", name, get_setting(name), supported
            )

    sources = get_setting("data.sources", [])
    return Config(
        source=(
            Source(sources[0].get("path"), sources[0].get("type")) if sources else None
        ),
        label=table_name(get_setting("data.target_column", LABEL)),
        validation=Validation(
            tuple(map(table_name, get_setting("data.validation.required_columns", ()))),
            get_setting("data.validation.check_nulls", False),
            get_intervals("data.validation.sensor_ranges"),
        ),
        preprocessing=Preprocessing(
            FeatureSpec(
                temperatures=tuple(
                    get_setting("preprocessing.feature_engineering.base_temp_cols", ())
                ),
                signal=get_setting(
                    "preprocessing.feature_engineering.transmission_col"
                ),
            ),
            get_setting("preprocessing.fillna_strategy", "mean"),
            get_intervals("preprocessing.outlier_quantiles"),
        ),
        forest=_parse_forest_settings(get_setting("model.hyperparameters", {})),
        training=Training(
            get_setting("training.test_size", Training.test_size),
            get_setting("training.stratify_by_target", Training.stratify),
            tuple(get_setting("training.metrics_to_log", DEFAULT_METRICS)),
        ),
        outputs=Outputs(
            models=get_setting("model.save_path", Outputs.models),
            run_log=get_setting("training.experiment_tracking_file"),
            latest_metrics=get_setting("training.metrics_file_path"),
            evaluations=get_setting("evaluation.metrics_path", Outputs.evaluations),
        ),
        origin=origin,
    )


def _parse_forest_settings(params: Mapping[str, Any]) -> ForestSettings:
    """Parse forest hyperparameters. Tree growth is unconstrained unless the config sets limits."""
    supported_keys = {f.name for f in fields(ForestSettings)}
    if unsupported_keys := sorted(params.keys() - supported_keys):
        log.warning(
            "Spark's random forest has no setting for %s; ignored", unsupported_keys
        )
    defaults = ForestSettings(max_depth=None, min_samples_leaf=1, min_samples_split=2)
    return replace(
        defaults, **{name: params[name] for name in params.keys() & supported_keys}
    )
