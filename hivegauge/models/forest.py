"""Colony-size classifier: a Spark ML random forest with named features and string labels."""

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hivegauge.config import ForestSettings
from hivegauge.models.trees import (
    Trees,
    make_leaf_sum_udf,
    pruned,
    read_trees,
    read_tree_nodes,
)
from hivegauge.operators.features import NoTrainingRowsError
from hivegauge.operators.state import NotFittedError
from hivegauge.persistence import files
from hivegauge.persistence.workspace import checkpoint, new_scratch_path
from hivegauge.schema import PREDICTION, PROBABILITIES

log = logging.getLogger(__name__)

WEIGHT = "weight"

_SIGNATURE_FILE = "signature.json"
_MAX_TREE_DEPTH = 30
_FLOAT_MAX = float(np.finfo(np.float32).max)


def _to_float32(name: str) -> Column:
    """Clamp and cast a column to float32, so summation order in a mean cannot affect the model."""
    return F.expr(
        f"float(least(greatest(`{name}`, -{_FLOAT_MAX}), {_FLOAT_MAX}))"
    ).alias(name)


def feature_array(features: Sequence[str]) -> Column:
    """Assemble the feature columns into the float32 array that the trees expect."""
    return F.array(*map(_to_float32, features))


@dataclass(frozen=True, eq=False)
class Forest:
    """A trained forest: a Spark ML model folder and a signature listing its features and classes.

    ``classes`` are in ascending order.
    """

    spark: SparkSession
    path: str
    features: tuple[str, ...]
    classes: tuple[str, ...]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        try:
            signature = files.read_json(spark, f"{path}/{_SIGNATURE_FILE}")
        except FileNotFoundError:
            raise NotFittedError(f"No trained model at {path}") from None
        return cls(
            spark, path, tuple(signature["features"]), tuple(signature["classes"])
        )

    @cached_property
    def trees(self) -> Trees:
        return read_trees(self.spark, self.path, len(self.classes))

    @cached_property
    def importances(self) -> dict[str, float]:
        """Feature importances in descending order, with ties kept in feature order."""
        scores = self.trees.importances(len(self.features)).tolist()
        return dict(sorted(zip(self.features, scores), key=lambda entry: -entry[1]))

    @cached_property
    def _probabilities(self) -> Callable[[Column], Column]:
        # Floating-point error can push a unanimous vote slightly above 1.
        return make_leaf_sum_udf(self.spark, self.trees, self.trees.votes, at_most=1.0)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add class probabilities and the predicted class, choosing the first class on a tie.

        Non-feature columns are ignored. Rows with a null feature get a null prediction.
        """
        if missing := [name for name in self.features if name not in df.columns]:
            raise ValueError(f"The rows lack trained features: {missing}")
        has_all_features = F.expr(
            " AND ".join(f"`{name}` IS NOT NULL" for name in self.features)
        )
        probabilities = self._probabilities(feature_array(self.features))
        classes = F.lit(list(self.classes))
        predicted_index = (
            F.array_position("_shares", F.array_max("_shares")).cast("int") - 1
        )
        return (
            df.withColumn("_shares", F.when(has_all_features, probabilities))
            .withColumn(PREDICTION, F.get(classes, predicted_index))
            .withColumn(PROBABILITIES, F.map_from_arrays(classes, "_shares"))
            .drop("_shares")
        )


def build_weighted_examples(
    df: DataFrame, features: Sequence[str], label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Group rows by features, label and ``by``, using each group's row count as its ``weight``.

    Most features are constant per sensor, so there are far fewer examples than readings, and a
    high-volume sensor contributes about as many examples as any other.
    """
    keys = [*by, *map(_to_float32, features), F.col(label).cast("string").alias(label)]
    return checkpoint(df.groupBy(*keys).agg(F.count("*").alias(WEIGHT)))


def class_counts(examples: DataFrame, label: str, max_classes: int) -> dict[str, int]:
    """Count the source rows per class in ``build_weighted_examples`` output, sorted by class.

    Raises ``ValueError`` if there are more than ``max_classes`` classes.
    """
    counts = (
        examples.groupBy(label).agg(F.sum(WEIGHT)).take(min(max_classes + 1, 1 << 30))
    )
    if len(counts) > max_classes:
        raise ValueError(
            f"{label} has more classes than the {max_classes} rows that may be fitted"
        )
    return dict(sorted(counts))


def compute_class_weights(
    settings: ForestSettings, counts: Mapping[str, int]
) -> dict[str, float]:
    """Return the sample weight for each class. Balancing gives all classes equal total weight."""
    if isinstance(settings.class_weight, str):
        mean_class_size = sum(counts.values()) / len(counts)
        return {name: mean_class_size / n_rows for name, n_rows in counts.items()}
    configured = {
        str(name): weight for name, weight in (settings.class_weight or {}).items()
    }
    return {name: float(configured.get(name, 1)) for name in counts}


def fit_forest(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    settings: ForestSettings,
    path: str | None = None,
) -> Forest:
    """Fit a forest on ``build_weighted_examples`` output and save it to ``path`` or a scratch path.

    Bootstrapping samples individual rows regardless of dataset size. Training is deterministic:
    Spark seeds its bootstrap per partition, so partitioning depends only on row content and row
    count, not on the cluster or the input files.
    """
    counts = class_counts(examples, label, settings.max_fit_rows)
    if not counts:
        raise NoTrainingRowsError("There are no rows to fit a forest on")
    n_fit_rows = min(sum(counts.values()), settings.max_fit_rows)
    log.info("Fitting the forest on %d of %d rows", n_fit_rows, sum(counts.values()))

    # This metadata saves Spark ML a scan to infer the sizes. It requires at least two classes.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(2, len(counts))}}
    vector_metadata = {"ml_attr": {"num_attrs": len(features)}}
    weights = F.lit(list(compute_class_weights(settings, counts).values()))
    # Checkpoint because fitting evaluates its input twice and would repeat the shuffle.
    train_df = checkpoint(
        _sample_stratified_rows(examples, features, label, counts, settings)
        .repartition(_choose_num_partitions(n_fit_rows), *features, "_class", "_copy")
        .sortWithinPartitions(*features, "_class")
        .select(
            array_to_vector(feature_array(features)).alias(
                "features", metadata=vector_metadata
            ),
            F.col("_class").cast("double").alias("label", metadata=label_metadata),
            F.get(weights, "_class").alias(WEIGHT),
        )
    )
    model = _build_estimator(settings, n_fit_rows).fit(train_df)

    spark = examples.sparkSession
    unpruned_path = new_scratch_path(spark, "grown")
    path = path or new_scratch_path(spark, "model")
    model.write().session(spark).save(unpruned_path)
    min_rows = _resolve_row_count(settings.min_samples_split, n_fit_rows)
    nodes = pruned(
        read_tree_nodes(spark, unpruned_path), min_rows, settings.min_impurity_decrease
    )
    nodes.write.parquet(f"{path}/data")
    for subfolder in ("metadata", "treesMetadata"):
        files.copy_folder(spark, f"{unpruned_path}/{subfolder}", f"{path}/{subfolder}")
    signature = {"features": list(features), "classes": list(counts)}
    # Write the signature last, because it also marks the model as complete.
    files.write_json(spark, f"{path}/{_SIGNATURE_FILE}", signature)
    return Forest.load(spark, path)


def _sample_stratified_rows(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    counts: Mapping[str, int],
    settings: ForestSettings,
) -> DataFrame:
    """Sample each class's proportion of ``max_fit_rows``, rounded up, and add the class index.

    Each example's weight is scaled by its class's sampling rate and rounded up or down using a
    seeded hash. All rows in a class are equally likely to be sampled, and unsampled rows are never
    materialised.
    """
    fraction = min(1, settings.max_fit_rows / sum(counts.values()))
    rate = F.get(
        F.lit([math.ceil(n * fraction) / n for n in counts.values()]), "_class"
    )
    seeded_hash = F.xxhash64(F.lit(settings.random_state), *features, "_class")
    n_copies = F.floor(
        F.col(WEIGHT) * rate + F.pmod(seeded_hash, F.lit(1 << 30)) / (1 << 30)
    )
    class_index = (F.array_position(F.lit(list(counts)), F.col(label)) - 1).cast("int")
    return (
        examples.withColumn("_class", class_index)
        .filter(n_copies > 0)
        .select(
            *features,
            "_class",
            F.explode(F.sequence(F.lit(1), n_copies)).alias("_copy"),
        )
    )


def _choose_num_partitions(n_rows: int) -> int:
    """Balance parallelism against the cost of shuffling one histogram per partition and tree node.

    The partition count grows with the square root of the row count, then linearly once partitions
    would be too large to cache.
    """
    sqrt_partitions = 2 ** round(math.log2(max(1, n_rows / 500)) / 2)
    return max(sqrt_partitions, math.ceil(n_rows / 100_000))


def _resolve_row_count(size: int | float, n_rows: int) -> int:
    return math.ceil(size * n_rows) if isinstance(size, float) else size


def _build_estimator(settings: ForestSettings, n_rows: int) -> RandomForestClassifier:
    depth = settings.max_depth
    if depth is None or depth > _MAX_TREE_DEPTH:
        log.warning(
            "max_depth is %s, but Spark grows trees only %d deep",
            depth,
            _MAX_TREE_DEPTH,
        )
        depth = _MAX_TREE_DEPTH
    return RandomForestClassifier(
        weightCol=WEIGHT,
        numTrees=settings.n_estimators,
        maxDepth=depth,
        minInstancesPerNode=_resolve_row_count(settings.min_samples_leaf, n_rows),
        # Spark does not weight the gain by node size, so ``pruned`` applies the weighted check.
        minInfoGain=settings.min_impurity_decrease,
        impurity="gini" if settings.criterion == "gini" else "entropy",
        featureSubsetStrategy=str(settings.max_features or "all"),
        bootstrap=settings.bootstrap,
        subsamplingRate=min(
            1.0, _resolve_row_count(settings.max_samples or 1.0, n_rows) / n_rows
        ),
        maxBins=settings.max_bins,
        seed=settings.random_state,
        # Cache each row's current node to avoid traversing every tree again at each level.
        cacheNodeIds=True,
    )
