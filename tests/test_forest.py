from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from hivegauge.config import ForestSettings
from hivegauge.models.explain import explain_answers
from hivegauge.models.forest import (
    Forest,
    feature_array,
    fit_forest,
    build_weighted_examples,
)
from hivegauge.operators.features import NoTrainingRowsError
from hivegauge.operators.metrics import confusion_matrix, compute_metrics
from hivegauge.operators.state import NotFittedError
from hivegauge.persistence.workspace import create_small_dataframe
from hivegauge.schema import READING
from tests.support import make_dataframe, make_hive_readings, session_settings

FEATURES = ["x", "noise", "constant"]
# No minimum split size, to match Spark ML's behaviour.
SMALL_FOREST_SETTINGS = ForestSettings(n_estimators=7, max_depth=5, min_samples_split=2)


@pytest.fixture(scope="module")
def rows(spark):
    label_expr = "CASE WHEN id % 17 = 0 THEN 'm' WHEN id % 40 < 25 THEN 'S' ELSE 'L' END AS label"
    return spark.range(600).selectExpr(
        "id % 40 / 3 AS x", "hash(id) % 9 / 7 AS noise", "1D AS constant", label_expr
    )


def fit_test_forest(rows, settings=SMALL_FOREST_SETTINGS):
    return fit_forest(
        build_weighted_examples(rows, FEATURES, "label"), FEATURES, "label", settings
    )


@pytest.fixture(scope="module")
def forest(rows):
    return fit_test_forest(rows)


@pytest.mark.parametrize(
    "limit", [{}, {"min_samples_split": 100}, {"min_impurity_decrease": 0.002}], ids=str
)
def test_batch_scoring_matches_spark_ml_probabilities(spark, rows, forest, limit):
    if limit:
        unpruned, forest = forest, fit_test_forest(
            rows, replace(SMALL_FOREST_SETTINGS, **limit)
        )
        assert forest.trees.mean_leaves() < unpruned.trees.mean_leaves()
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "32"}
    ):
        predictions_df = forest.predict(rows).withColumn(
            "features", array_to_vector(feature_array(FEATURES))
        )
        scored_rows = (
            RandomForestClassificationModel.load(forest.path)
            .transform(predictions_df)
            .collect()
        )
    assert forest.classes == ("L", "S", "m")
    for row in scored_rows:
        probabilities = [row.prediction_probabilities[size] for size in forest.classes]
        assert probabilities == pytest.approx(list(row.probability), abs=1e-12)
        assert row.predicted_strength == forest.classes[np.argmax(probabilities)]


def test_fit_is_independent_of_row_order_and_partitioning(spark, rows, forest):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        refitted = fit_test_forest(rows.orderBy(F.desc("noise")).repartition(5))
    assert all(map(np.array_equal, refitted.trees, forest.trees))


def test_feature_importances_are_sorted_and_normalised(forest):
    assert list(forest.importances) == FEATURES
    assert sum(forest.importances.values()) == pytest.approx(1)
    assert forest.importances["constant"] == 0
    expected = RandomForestClassificationModel.load(forest.path).featureImportances
    assert list(forest.importances.values()) == pytest.approx(
        expected.toArray(), abs=1e-12
    )


@pytest.mark.parametrize(("n_rows", "share", "said"), [(4, 0.5, "L"), (5, 1, "S")])
def test_node_split_requires_five_rows(spark, n_rows, share, said):
    data = [(1, 0, 0, "S")] * 2 + [(0, 0, 0, "L")] * (n_rows - 2)
    df = make_dataframe(
        spark, data, "x double, noise double, constant double, label string"
    )
    forest = fit_test_forest(
        df, ForestSettings(n_estimators=2, bootstrap=False, max_features=None)
    )
    prediction = forest.predict(df).first()
    assert prediction.prediction_probabilities["S"] == share
    # Ties resolve to the first class.
    assert prediction.predicted_strength == said
    assert forest.importances["x"] == n_rows - 4


@pytest.mark.parametrize(("n_rare", "answer"), [(1, "L"), (2, "S")])
def test_leaf_requires_two_rows_counting_duplicates(spark, n_rare, answer):
    data = [(0, 0, 0, "L")] * 9 + [(1, 0, 0, "S")] * n_rare
    df = make_dataframe(
        spark, data, "x double, noise double, constant double, label string"
    )
    forest = fit_test_forest(
        df, ForestSettings(n_estimators=2, bootstrap=False, max_features=None)
    )
    assert forest.predict(df.filter("x = 1")).first().predicted_strength == answer


def count_rows_per_tree(spark, forest):
    roots_df = spark.read.parquet(f"{forest.path}/data").filter("nodeData.id = 0")
    return np.array(
        [row[0] for row in roots_df.select("nodeData.impurityStats").collect()]
    )


@pytest.mark.parametrize("n_distinct", [4, 12_000])
def test_bootstrap_samples_duplicate_rows_independently(spark, n_distinct):
    df = spark.range(24_000).selectExpr(
        f"double(if(id < 12000, 0, id % {n_distinct})) AS x",
        "0D AS noise",
        "0D AS constant",
    )
    forest = fit_test_forest(
        df.withColumn("label", F.lit("L")), replace(SMALL_FOREST_SETTINGS, max_depth=1)
    )
    assert count_rows_per_tree(spark, forest)[:, 0] == pytest.approx(
        [24_000] * 7, rel=0.03
    )


def test_max_fit_rows_downsamples_classes_proportionally(spark, rows):
    examples_df = build_weighted_examples(rows, FEATURES, "label")
    upweighted_df = examples_df.withColumn("weight", F.col("weight") * 10**9)
    forest = fit_forest(
        upweighted_df,
        FEATURES,
        "label",
        replace(SMALL_FOREST_SETTINGS, max_fit_rows=6000, bootstrap=False),
    )
    expected_counts = [
        10 * n for _, n in sorted(rows.groupBy("label").count().collect())
    ]
    assert count_rows_per_tree(spark, forest)[0] == pytest.approx(
        expected_counts, rel=0.01
    )


def test_class_weights_increase_minority_class_probability(rows, forest):
    def get_mean_minority_probability(model):
        minority_df = model.predict(rows.filter("label = 'm'"))
        return minority_df.agg(F.avg(F.col("prediction_probabilities")["m"])).first()[0]

    for weights in ("balanced", {"m": 10}):
        weighted = fit_test_forest(
            rows, replace(SMALL_FOREST_SETTINGS, class_weight=weights)
        )
        assert get_mean_minority_probability(
            weighted
        ) > 2 * get_mean_minority_probability(forest)


@pytest.mark.parametrize(
    "limit",
    [
        {"min_samples_leaf": 0.3},
        {"min_samples_split": 0.8},
        {"min_impurity_decrease": 0.05},
    ],
    ids=str,
)
def test_fractional_limits_restrict_trees_to_one_split(rows, limit):
    assert (
        fit_test_forest(
            rows, replace(SMALL_FOREST_SETTINGS, max_features=None, **limit)
        ).trees.mean_leaves()
        == 2
    )


def test_settings_are_converted_to_spark_ml_params(spark, rows, caplog):
    settings = replace(
        SMALL_FOREST_SETTINGS,
        max_depth=40,
        criterion="log_loss",
        max_samples=100,
        max_features=0.5,
    )
    sample_sizes = count_rows_per_tree(spark, fit_test_forest(rows, settings)).sum(
        axis=1
    )
    assert sample_sizes.mean() == pytest.approx(100, rel=0.2)
    assert "max_depth is 40, but Spark grows trees only 30 deep" in caplog.text


def test_oversized_forest_raises_before_collect(spark, forest, monkeypatch):
    monkeypatch.setattr("hivegauge.models.trees.MAX_BROADCAST_BYTES", 100)
    with pytest.raises(ValueError, match="too large"):
        Forest.load(spark, forest.path).trees.levels()


def test_single_class_forest_always_predicts_that_class(rows):
    forest = fit_test_forest(rows.filter("label = 'S'"))
    assert forest.predict(rows).first().prediction_probabilities == {
        "S": pytest.approx(1)
    }
    assert set(forest.importances.values()) == {0}


def test_prediction_is_null_for_null_feature_but_not_extreme_value(rows, forest):
    edge_cases_df = rows.limit(1).withColumn(
        "x", F.explode(F.array(F.lit(None), F.lit(1e300)))
    )
    null_row, extreme_row = forest.predict(edge_cases_df).collect()
    assert (
        null_row.predicted_strength is None
        and extreme_row.predicted_strength in forest.classes
    )


def test_invalid_usage_raises(spark, rows, forest, tmp_path):
    with pytest.raises(ValueError, match=r"lack trained features: \['noise'\]"):
        forest.predict(rows.drop("noise"))
    with pytest.raises(NoTrainingRowsError):
        fit_test_forest(rows.limit(0))
    with pytest.raises(NotFittedError):
        Forest.load(spark, str(tmp_path))


@pytest.mark.parametrize("size", [None, "S"])
def test_contributions_sum_to_probability(spark, trained, size):
    scorer = trained[1].scorer
    readings_df = create_small_dataframe(
        spark, make_hive_readings(32, 2, seed=9), READING
    )
    explanations = explain_answers(readings_df, scorer, ["row_id"], size).collect()
    assert len(explanations) == 64
    for row in explanations:
        assert row.explained_size == (size or row.predicted_strength)
        total = row.base_probability + sum(row.contributions.values())
        assert total == pytest.approx(row.probability, abs=1e-12)
        assert row.contributions[row.top_feature] == max(row.contributions.values())
        # The synthetic signal is never high, so no tree can have split on this feature.
        assert row.contributions["ihs_to_gw_transmission_strength_high_signal"] == 0


def test_metrics_match_hand_computed_values(spark):
    cells = [
        ("L", "L", 6),
        ("L", "M", 2),
        ("M", "M", 3),
        ("XL", "L", 1),
        (None, "S", 4),
    ]
    outcomes_df = make_dataframe(
        spark, cells, "label string, predicted_strength string, n bigint"
    )
    assert compute_metrics(outcomes_df).first().asDict() == {
        "n_rows": 16,
        "n_labelled": 12,
        "n_correct": 9,
        "n_classes": 3,
        "accuracy": 0.75,
        "f1_macro": pytest.approx((12 / 15 + 6 / 8 + 0) / 3),
    }
    assert "f1_macro" not in compute_metrics(outcomes_df, metrics=["accuracy"]).columns
    assert compute_metrics(outcomes_df.limit(0)).first() == (0, 0, 0, 0, None, None)
    assert confusion_matrix(outcomes_df, "LMS") == [[6, 2, 0], [0, 3, 0], [0, 0, 0]]
