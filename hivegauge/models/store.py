"""Versioned model store. Each version includes the feature state that it was trained with.

    VERSION/state/           fitted feature state
    VERSION/model/           trained forest
    VERSION/metadata.json    settings, metrics and training data details
    VERSION/input/           input files and quarantined lines (CSV sources only)
    releases/NUMBER-VERSION  empty marker files; the latest selects the version used for scoring

A version is released only when it is complete, so readers never see a partially written model. To
roll back, release an earlier version again.
"""

import logging
import time
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timedelta, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hivegauge import __version__
from hivegauge.config import ForestSettings
from hivegauge.models.forest import Forest
from hivegauge.operators.features import transform
from hivegauge.operators.state import FeatureState, NotFittedError, load_state
from hivegauge.persistence import files
from hivegauge.schema import MODEL_VERSION

log = logging.getLogger(__name__)

VERSION_FORMAT = "%Y%m%d_%H%M%S"


def state_path(version_folder: str) -> str:
    return f"{version_folder}/state"


def model_path(version_folder: str) -> str:
    return f"{version_folder}/model"


@dataclass(frozen=True)
class Scorer:
    """A forest bundled with the feature state needed to score raw readings."""

    version: str
    folder: str
    state: FeatureState
    forest: Forest
    metadata: Mapping[str, Any] = field(default_factory=dict)

    def score(
        self,
        readings: DataFrame,
        extra_cols: Sequence[str] = (),
        stored_only: bool = False,
    ) -> DataFrame:
        """Apply ``transform`` to raw readings; add prediction, probabilities and model version."""
        predictions = self.forest.predict(
            transform(readings, self.state, extra_cols, stored_only)
        )
        return predictions.withColumn(MODEL_VERSION, F.lit(self.version))


def load_scorer(spark: SparkSession, folder: str) -> Scorer:
    """Load a scorer from a version folder. State and model are required; metadata is optional."""
    folder = folder.rstrip("/")
    state = load_state(spark, state_path(folder))
    forest = Forest.load(spark, model_path(folder))
    try:
        metadata = files.read_json(spark, f"{folder}/metadata.json")
    except (FileNotFoundError, ValueError):
        log.warning(
            "%s has no readable metadata; features and classes come from the model",
            folder,
        )
        metadata = {}
    if state.features != forest.features:
        log.warning(
            "The state has features %s, the model %s", state.features, forest.features
        )
        state = replace(state, features=state.features or forest.features)
    version = metadata.get(MODEL_VERSION, folder.rpartition("/")[2])
    return Scorer(version, folder, state, forest, metadata)


@dataclass(frozen=True)
class ModelStore:
    """Manages the model versions stored under a root path."""

    spark: SparkSession
    path: str

    def folder(self, version: str) -> str:
        return files.qualify_path(self.spark, f"{self.path}/{version}")

    def reserve_version(self) -> str:
        """Reserve a version named after the current UTC second, or the next available one."""
        timestamp = datetime.now(timezone.utc)
        while True:
            version = timestamp.strftime(VERSION_FORMAT)
            if files.create_marker(self.spark, f"{self.path}/{version}/_CLAIMED"):
                return version
            timestamp += timedelta(seconds=1)

    def save(
        self,
        version: str,
        forest: Forest,
        settings: ForestSettings,
        **extra_metadata: Any,
    ) -> dict[str, Any]:
        """Save the forest and metadata under a reserved version, and return the metadata."""
        metadata = {
            "model_name": "RandomForestClassifier",
            MODEL_VERSION: version,
            "save_timestamp_utc": time.time(),
            "hyperparameters": asdict(settings),
            "trained_features": list(forest.features),
            "model_classes": list(forest.classes),
            "library_versions": {"hivegauge": __version__, "spark": self.spark.version},
            **extra_metadata,
        }
        if forest.path != model_path(self.folder(version)):
            files.copy_folder(self.spark, forest.path, model_path(self.folder(version)))
        files.write_json(self.spark, f"{self.folder(version)}/metadata.json", metadata)
        return metadata

    def release(self, version: str) -> None:
        """Promote a saved version to be the one used for scoring."""
        if not files.exists(self.spark, model_path(self.folder(version))):
            raise NotFittedError(f"No model of version {version} in {self.path}")
        release_number = len(self._releases()) + 1
        files.create_marker(
            self.spark, f"{self.path}/releases/{release_number:08d}-{version}"
        )
        log.info("Released model %s in %s", version, self.path)

    def current_version(self) -> str:
        releases = self._releases()
        if not releases:
            raise NotFittedError(f"No model has been released in {self.path}")
        return releases[-1].rpartition("-")[2]

    def load(self) -> Scorer:
        """Load the scorer for the currently released version."""
        return load_scorer(self.spark, self.folder(self.current_version()))

    def _releases(self) -> list[str]:
        return files.glob_paths(self.spark, self.path, "releases/[0-9]*")
