"""Tests on small inputs with known expected values."""

import pytest

from hivegauge.config import Preprocessing
from hivegauge.operators.features import fit_training_table
from hivegauge.operators.metrics import confusion_matrix, compute_metrics
from hivegauge.operators.outliers import drop_outliers, learn_bounds
from hivegauge.schema import LABEL, MEASURES, SIGNAL
from tests.support import make_dataframe


def test_fit_on_three_sensors_with_one_null_per_measure(spark, tmp_path):
    columns = {
        "sensor_id bigint": [1, 1, 2, 2, 3, 3],
        "temperature_sensor int": [20, 22, 30, None, 25, 26],
        "temperature_gateway int": [18, None, 28, 30, 23, 24],
        f"{SIGNAL} int": [5, 7, 12, 15, None, 10],
        f"{LABEL} string": "SSMMLL",
    }
    readings_df = make_dataframe(spark, zip(*columns.values()), ", ".join(columns))
    fit = fit_training_table(readings_df, Preprocessing(), str(tmp_path), LABEL)

    assert [fit.state.fills[name].value for name in MEASURES] == pytest.approx(
        [24.6, 24.6, 9.8]
    )
    sensor_1, sensor_2, sensor_3 = sorted(fit.state.sensors.collect())
    assert (sensor_1.temperature_sensor_mean, sensor_1.temperature_sensor_range) == (
        21,
        2,
    )
    assert sensor_2.temperature_sensor_std == pytest.approx(3.818376618)
    assert sensor_2[f"{SIGNAL}_mean_by_sensor"] == 13.5
    assert sensor_3[f"{SIGNAL}_std_by_sensor"] == pytest.approx(0.141421356)
    # Each bound equals a sensor's mean. Bounds are inclusive, so those sensors are retained.
    assert fit.state.bounds["temperature_sensor_mean"] == pytest.approx((21, 27.3))
    assert fit.rows.count() == 6


def test_interpolated_bounds_drop_outliers_in_both_tails(spark):
    df = make_dataframe(spark, [(x,) for x in [*range(1, 10), 100]], "x bigint")
    bounds = learn_bounds(df, ["x"], (0.1, 0.9))
    assert bounds["x"] == pytest.approx((1.9, 18.1))
    assert [row.x for row in drop_outliers(df, bounds).collect()] == list(range(2, 10))


def test_metrics_from_validation_confusion_matrix(spark):
    # Rows are the true sizes L, M and S; columns are the predicted ones.
    matrix = [[3600, 43, 5], [267, 1996, 27], [14, 77, 853]]
    cells = [
        (t, p, n) for t, counts in zip("LMS", matrix) for p, n in zip("LMS", counts)
    ]
    outcomes_df = make_dataframe(
        spark, cells, "label string, predicted_strength string, n bigint"
    )
    metrics = compute_metrics(outcomes_df).first()
    assert metrics.accuracy == 0.9370822435338564
    assert metrics.f1_macro == pytest.approx(0.9316965521462216, abs=1e-15)
    assert confusion_matrix(outcomes_df, "LMS") == matrix
