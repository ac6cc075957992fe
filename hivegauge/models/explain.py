"""Explain random forest predictions with decision-path feature contributions.

Along the path from a tree's root to a leaf, every split changes the class distribution, and that
change is attributed to the split's feature (Palczewska et al., "Interpreting random forest models
using a feature contribution method", 2013). Averaged over the trees, the root distribution plus all
contributions equals the forest's probability exactly.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hivegauge.models.forest import feature_array
from hivegauge.models.store import Scorer
from hivegauge.models.trees import Trees, make_leaf_sum_udf
from hivegauge.schema import MODEL_VERSION, PREDICTION, PROBABILITIES


def explain_answers(
    readings: DataFrame,
    scorer: Scorer,
    passthrough_cols: Sequence[str],
    target_class: str | None = None,
) -> DataFrame:
    """Score readings and decompose the probability of one class, by default the predicted one.

    Returns ``explained_size``, its ``probability``, the ``base_probability`` before any split, the
    per-feature ``contributions``, and the ``top_feature``, which contributes most to that class.
    """
    forest = scorer.forest
    if target_class is not None and target_class not in forest.classes:
        raise ValueError(
            f"{target_class!r} is not one of the trained classes {forest.classes}"
        )
    trees = forest.trees
    n_features = len(forest.features)
    contributions_udf = make_leaf_sum_udf(
        readings.sparkSession, trees, _compute_path_contributions(trees, n_features)
    )
    base_probabilities = F.lit(trees.votes[trees.roots].sum(axis=0).tolist())

    explained_class = F.col(PREDICTION) if target_class is None else F.lit(target_class)
    class_index = (
        F.array_position(F.lit(list(forest.classes)), explained_class) - 1
    ).cast("int")
    all_contributions = contributions_udf(feature_array(forest.features))
    feature_names = F.lit(list(forest.features))
    top_position = F.array_position("_parts", F.array_max("_parts")).cast("int")
    return (
        scorer.score(readings, passthrough_cols)
        .withColumn(
            "_parts",
            F.slice(all_contributions, class_index * n_features + 1, n_features),
        )
        .select(
            *passthrough_cols,
            PREDICTION,
            explained_class.alias("explained_size"),
            F.col(PROBABILITIES)[explained_class].alias("probability"),
            F.get(base_probabilities, class_index).alias("base_probability"),
            F.map_from_arrays(feature_names, "_parts").alias("contributions"),
            F.element_at(feature_names, top_position).alias("top_feature"),
            F.element_at(F.array(*forest.features), top_position).alias(
                "top_feature_value"
            ),
            MODEL_VERSION,
        )
    )


def _compute_path_contributions(trees: Trees, n_features: int) -> np.ndarray:
    """Return each node's cumulative feature contributions from the root, in class-major order."""
    contributions = np.zeros((*trees.votes.shape, n_features))
    for parents in trees.levels():
        for children in trees.children[parents].T:
            contributions[children] = contributions[parents]
            delta = trees.votes[children] - trees.votes[parents]
            contributions[children, :, trees.feature[parents]] += delta
    return contributions.reshape(len(contributions), -1)
