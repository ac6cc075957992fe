"""Tests for model queries with their full settings: output completeness and holdout accuracy."""

import math

import pandas as pd
import pytest

from hivegauge.cli import get_named_queries
from hivegauge.plans import features_sql, intake_sql, streams, training
from tests.support import data_dir, run_sql


@pytest.fixture(scope="module")
def result(request, in_background):
    """Return a function that fetches query results, prefetching for tests named `test_<query>`."""
    input_dir = data_dir("sf0.01")
    queries = get_named_queries()
    for test in request.session.items:
        if (
            test.module is request.module
            and (name := test.name.removeprefix("test_")) in queries
        ):
            in_background(queries[name], input_dir)
    return lambda query: in_background(query, input_dir).result().to_pandas()


def sql(statement):
    return run_sql(statement, data_dir("sf0.01")).to_pandas()


def accuracy(df):
    df = df.dropna(subset=["colony_size", "predicted_strength"])
    return (df.colony_size == df.predicted_strength).mean()


def macro_f1(df):
    y_true = df.colony_size
    y_pred = df.predicted_strength
    true_positives = y_true[y_true == y_pred].value_counts()
    combined_counts = pd.concat([y_true, y_pred]).value_counts()
    return (2 * true_positives / combined_counts).fillna(0).mean()


def join_delayed_labels(predictions_df):
    return predictions_df.merge(
        sql("SELECT row_id, colony_size FROM new_readings"), validate="1:1"
    )


def held_out(df, split_name):
    holdout_df = df[df.split == split_name]
    assert len(holdout_df) == math.ceil(len(df) / 5)
    return holdout_df


def test_train_model(result):
    df = result(training.train_model)
    assert sorted(df.row_id) == sorted(sql(features_sql.FIT_FEATURES).row_id)
    assert (
        accuracy(held_out(df, "val")) >= 0.8 and macro_f1(held_out(df, "val")) >= 0.75
    )


def test_train_from_csv_exports(result):
    df = result(training.train_from_csv_exports)
    expected_df = sql(f"""WITH readings AS (
            SELECT *, file_path || line_no AS row_id FROM ({intake_sql.LOAD_CSV_EXPORTS}))
        SELECT row_id FROM ({features_sql.FIT_FEATURES})""")
    assert sorted(df.file_path + df.line_no.astype(str)) == sorted(expected_df.row_id)
    assert accuracy(held_out(df, "val")) >= 0.75


def test_score_batch(result):
    df = join_delayed_labels(result(training.score_batch))
    assert len(df) == len(sql("FROM new_readings")) and accuracy(df) >= 0.75
    assert df.model_version.nunique() == 1
    probabilities_df = pd.DataFrame(map(dict, df.prediction_probabilities))
    assert list(probabilities_df.columns) == ["L", "M", "S"]
    assert list(probabilities_df.sum(axis=1)) == pytest.approx([1] * len(df))
    assert list(probabilities_df.idxmax(axis=1)) == list(df.predicted_strength)


def test_evaluate_model(result):
    """The two queries train separately, so this also checks that training is reproducible."""
    confusion_df = result(training.evaluate_model)
    df = join_delayed_labels(result(training.score_batch))
    labelled_df = df.dropna(subset="colony_size")
    counts = labelled_df.groupby(["colony_size", "predicted_strength"]).size()
    assert len(confusion_df) == 9
    for cell in confusion_df.itertuples():
        assert cell.n == counts.get((cell.label, cell.predicted_strength), 0)
        assert (cell.n_labelled, cell.n_unlabelled) == (
            len(labelled_df),
            len(df) - len(labelled_df),
        )
        assert cell.test_accuracy == pytest.approx(accuracy(labelled_df))
        assert cell.test_f1_macro == pytest.approx(macro_f1(labelled_df))


def test_explain_predictions(result):
    df = result(training.explain_predictions).merge(
        result(training.score_batch), on=["row_id", "predicted_strength"]
    )
    assert len(df) == len(sql("FROM new_readings"))
    contributions_df = pd.DataFrame(map(dict, df.contributions))
    expected = pd.DataFrame(map(dict, df.prediction_probabilities)).max(axis=1)
    assert list(df.base_probability + contributions_df.sum(axis=1)) == pytest.approx(
        list(expected)
    )
    assert contributions_df.shape[
        1
    ] == 14 and contributions_df.abs().mean().idxmax().startswith("temperature_sensor")


def test_score_request_stream(result):
    df = result(streams.score_request_stream)
    requests_df = sql(intake_sql.VALIDATE_REQUESTS)
    statuses = requests_df.valid.map({True: 200, False: 422})
    assert sorted(zip(df.request_id, df.status)) == sorted(
        zip(requests_df.request_id, statuses)
    )
    assert df[df.status == 422].iloc[:, 2:].isna().all(axis=None)
    single_label_sensors_df = sql(
        """SELECT sensor_id, min(colony_size) AS colony_size FROM readings
        GROUP BY sensor_id HAVING count(DISTINCT colony_size) = 1"""
    )
    assert accuracy(df.merge(single_label_sensors_df)) >= 0.75


def test_label_served_answers(result):
    df = result(training.label_served_answers)
    served_df = result(streams.score_request_stream)
    expected_df = sql(
        f"""SELECT request_id, received_at AS served_at, colony_size,
            timestamp_sensor AS labelled_at
        FROM (SELECT DISTINCT request_id, received_at FROM score_requests)
        JOIN (FROM ({intake_sql.VALIDATE_REQUESTS}) WHERE valid) v USING (request_id)
        LEFT JOIN new_readings r ON r.sensor_id = v.sensor_id AND timestamp_sensor >= received_at
            AND colony_size IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY labelled_at, row_id DESC) = 1"""
    ).merge(served_df[["request_id", "predicted_strength"]])
    assert len(df) == len(expected_df) == len(df.merge(expected_df, validate="1:1"))
    assert (
        df.correct.dropna().mean() == pytest.approx(accuracy(df))
        and accuracy(df) >= 0.75
    )


def test_train_configured_forests(result):
    df = (
        result(training.train_configured_forests)
        .set_index(["setting", "label"])
        .sort_index()
    )
    totals_df = df.groupby("setting").sum()
    baseline_df = result(training.train_model)
    assert (totals_df.n_hit / totals_df.n_val).min() >= 0.75 and totals_df.n_val.equals(
        totals_df.n_predicted
    )
    assert totals_df.n_hit["default"] / totals_df.n_val["default"] == accuracy(
        held_out(baseline_df, "val")
    )
    weighted_counts = (df.class_weight * df.n_train)["balanced"]
    assert list(weighted_counts) == pytest.approx(
        [(baseline_df.split == "train").sum() / 3] * 3
    )
    assert df.own_probability["balanced", "S"] > df.own_probability["default", "S"]
    assert df.mean_leaves["pruned"].max() <= 20 < df.mean_leaves.drop("pruned").min()


def test_feature_importances(result):
    df = result(training.feature_importances).sort_values("importance_rank")
    assert sorted(df.position) == list(df.importance_rank) == list(range(1, 15))
    assert (
        df.importance.is_monotonic_decreasing
        and df.importance.sum() == pytest.approx(1)
    )
    assert df[df.position <= 5].importance.sum() >= 0.5


def test_hyperparameter_search(result):
    df = (
        result(training.hyperparameter_search)
        .set_index(["max_depth", "n_trees"])
        .sort_index()
    )
    assert len(df) == 6 and df.val_accuracy.min() >= 0.75
    assert list(df[df.best].index) == [df.val_f1_macro.idxmax()]
    baseline_accuracy = accuracy(held_out(result(training.train_model), "val"))
    assert df.val_accuracy[10, 100] == pytest.approx(baseline_accuracy)


def test_feature_elimination(result):
    rows = list(result(training.feature_elimination).itertuples())
    assert [row.n_features for row in rows] == [14, 12, 10, 8, 6, 4]
    assert min(row.val_accuracy for row in rows) >= 0.75
    for before, after in zip(rows, rows[1:]):
        threshold = sorted(before.importances)[1]
        assert list(after.features) == list(
            before.features[before.importances > threshold]
        )


def test_sensor_cross_validation(result):
    df = result(training.sensor_cross_validation)
    assert sorted(df.row_id) == sorted(sql(features_sql.FIT_FEATURES).row_id)
    assert df.groupby("sensor_id").fold.nunique().max() == 1 and accuracy(df) >= 0.65


def test_weekly_retrain_backtest(result):
    df = result(training.weekly_retrain_backtest)
    expected_df = sql(
        "FROM readings WHERE timestamp_sensor::DATE BETWEEN '2024-04-08' AND '2024-04-28'"
    )
    assert sorted(df.row_id) == sorted(expected_df.row_id)
    assert [accuracy(week_df) >= 0.75 for _, week_df in df.groupby("week_start")] == [
        True
    ] * 3


def test_retrain_and_promote(result):
    current, retrained = result(training.retrain_and_promote).itertuples()
    assert current.n_input == len(sql("FROM readings")) < retrained.n_input
    assert min(current.accuracy, retrained.accuracy) >= 0.75
    assert (
        retrained.chosen == (retrained.n_correct > current.n_correct) != current.chosen
    )


def test_legacy_train_model(result):
    df = result(training.legacy_train_model)
    features_df = sql(features_sql.LEGACY_FEATURES)
    assert sorted(df.row_id) == sorted(features_df[features_df.complete].row_id)
    assert accuracy(held_out(df, "test")) >= 0.8


def test_legacy_score_batch(result):
    df = (
        join_delayed_labels(result(training.legacy_score_batch))
        .set_index("row_id")
        .sort_index()
    )
    features_df = sql(
        f"WITH readings AS (FROM new_readings) FROM ({features_sql.LEGACY_FEATURES})"
    )
    features_df = (
        features_df.set_index("row_id").sort_index().drop(columns="colony_size")
    )
    assert df.predicted_strength.isna().equals(features_df.isna().any(axis=1))
    assert accuracy(df) >= 0.6
