import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from hivegauge.config import FeatureSpec, Preprocessing
from hivegauge.operators.features import (
    NoTrainingRowsError,
    fit_training_table,
    transform,
)
from hivegauge.operators.impute import (
    LearnedFill,
    resolve_fill_values,
    get_fill_values,
    learn_fills,
)
from hivegauge.operators.outliers import (
    Bounds,
    clip_outliers,
    drop_outliers,
    learn_bounds_sequentially,
)
from hivegauge.operators.state import FeatureState, NotFittedError, load_state
from hivegauge.schema import LABEL, MEASURES, SIGNAL
from tests.support import assert_same_rows, make_dataframe

READINGS_SCHEMA = f"""row_id bigint, sensor_id bigint, temperature_sensor double,
    temperature_gateway double, {SIGNAL} double, colony_size string"""


@pytest.fixture
def readings(spark):
    rows = [
        (0, 1, 32, 10, 4, "L"),
        (1, 1, 36, None, 12, "L"),
        (2, 2, 24, 14, 10, "S"),
        (3, 2, math.nan, 16, 20, "S"),
        (4, 2, 28, 12, None, None),
        (5, 3, 31, 28, -1, "M"),
    ]
    return make_dataframe(spark, rows, READINGS_SCHEMA)


@pytest.fixture
def fit(tmp_path):
    def fit_features(df, **settings):
        state_path = str(tmp_path / "state")
        return fit_training_table(
            df, Preprocessing(**settings), state_path, LABEL, ["row_id"]
        )

    return fit_features


def collect_by_row_id(df):
    return {row.row_id: row for row in df.collect()}


@pytest.mark.parametrize(
    ("strategy", "expected"),
    [("mean", [30.2, 16, 9]), ("median", [31, 14, 10]), ("midrange", [30.2, 16, 9])],
)
def test_imputation_strategies(readings, caplog, strategy, expected):
    fill_values = get_fill_values(learn_fills(readings, MEASURES, strategy))
    assert list(fill_values.values()) == pytest.approx(expected)
    assert ("Unknown fill strategy" in caplog.text) == (strategy == "midrange")


def test_mode_imputation_breaks_ties_by_code_point(spark):
    df = make_dataframe(spark, [(v, None) for v in "aBéaB"], "tied string, void string")
    fills = learn_fills(df, df.columns)
    assert fills == {
        "tied": LearnedFill("B", False),
        "void": LearnedFill("Unknown", True),
    }


def test_column_without_training_nulls_is_imputed_from_new_data(spark, caplog):
    new_df = make_dataframe(spark, [(1.0,), (3.0,), (None,)], "x double")
    assert resolve_fill_values(new_df, {"x": LearnedFill(9.0, True)}, ["x"]) == {"x": 9}
    assert resolve_fill_values(
        new_df, {"x": LearnedFill(9.0, False)}, ["x"], stored_only=True
    ) == {"x": 9}
    assert "No fill is stored" not in caplog.text
    assert resolve_fill_values(new_df, {"x": LearnedFill(9.0, False)}, ["x"]) == {
        "x": 2
    }
    assert "No fill is stored for x" in caplog.text


def test_outlier_rules_are_applied_sequentially(spark, caplog):
    df = spark.range(11).withColumns(
        {"square": F.col("id") * F.col("id"), "text": F.lit("a")}
    )
    rules = {"id": (0.15, 1), "absent": (0, 0), "text": (0, 0), "square": (0, 0.5)}
    bounds = learn_bounds_sequentially(df, rules)
    assert bounds == {"id": (1.5, 10), "square": (4, 36)}
    assert [row.id for row in drop_outliers(df, bounds).collect()] == [2, 3, 4, 5, 6]
    assert (
        "rule on absent: absent" in caplog.text
        and "rule on text: not numeric" in caplog.text
    )


def test_clipping_preserves_nulls_and_skips_unset_bounds(spark):
    df = make_dataframe(spark, [(v, v) for v in (-5, 1, 9, None)], "x double, y double")
    clipped_df = clip_outliers(df, {"x": Bounds(0.0, 2.0), "y": Bounds(None, None)})
    assert clipped_df.collect() == [(0, -5), (1, 1), (2, 9), (None, None)]


def test_features_match_hand_computed_values(readings, fit):
    result = fit(readings)
    rows = collect_by_row_id(result.rows)
    assert sorted(rows) == [0, 1, 2, 3, 5]
    assert (result.n_input, result.n_outliers, result.n_unlabelled) == (6, 0, 1)
    assert [rows[1][name] for name in result.state.features] == pytest.approx(
        [34, 8**0.5, 32, 36, 4, 13, 18**0.5, 10, 16, 6, 1, 8, 32**0.5, 4]
    )
    # The sensor mean includes the unlabelled row, and the high-signal threshold of 10 is exclusive.
    assert rows[2].temperature_sensor_mean == pytest.approx((24 + 30.2 + 28) / 3)
    assert rows[2][f"{SIGNAL}_high_signal"] == 0
    # The stddev of a single reading is undefined, so it is imputed with the mean of the other rows.
    assert rows[5].temperature_gateway_std == pytest.approx((2 * 18**0.5 + 3 * 2) / 5)


def test_median_strategy_also_imputes_derived_features(readings, fit):
    assert (
        collect_by_row_id(fit(readings, fill_strategy="median").rows)[
            5
        ].temperature_gateway_std
        == 2
    )


def test_loaded_and_fitted_states_produce_same_features(spark, readings, fit, tmp_path):
    state = fit(readings).state
    loaded = load_state(spark, str(tmp_path / "state"))
    assert replace(loaded, sensors=None) == replace(state, sensors=None)
    actual, expected = (
        transform(readings, s, ["row_id"]).toArrow() for s in (loaded, state)
    )
    assert_same_rows(actual, expected)
    assert actual.column_names == ["row_id", *state.features]


def test_unseen_sensors_and_missing_values_produce_non_null_features(
    spark, readings, fit
):
    state = fit(readings).state
    new_df = make_dataframe(
        spark, [(0, 99, *[None] * 4), (1, None, math.inf, 1, 11, None)], READINGS_SCHEMA
    )
    default_rows, stored_only_rows = (
        collect_by_row_id(transform(new_df, state, ["row_id"], stored_only))
        for stored_only in (False, True)
    )
    assert default_rows[0].temperature_sensor_mean == 0
    assert stored_only_rows[0].temperature_sensor_mean == pytest.approx(30.2)
    assert all(
        None not in row for row in [*default_rows.values(), *stored_only_rows.values()]
    )


@pytest.mark.parametrize(("absent", "n_features"), [(SIGNAL, 10), ("sensor_id", 1)])
def test_missing_columns_yield_fewer_features(
    readings, fit, caplog, absent, n_features
):
    state = fit(readings.drop(absent)).state
    assert len(transform(readings, state).first()) == len(state.features) == n_features
    assert f"absent or non-numeric ['{absent}']" in caplog.text


def test_transform_aligns_schema_and_warns_when_signal_is_missing(
    readings, fit, caplog
):
    state = fit(readings).state
    row = transform(readings.drop(SIGNAL), state).first()
    assert row[10:] == (0, 0, state.fills[f"{SIGNAL}_std_by_sensor"].value, 0)
    assert f"filled in: ['{SIGNAL}_high_signal'" in caplog.text


def test_input_column_overrides_statistic_with_same_name(readings, fit):
    input_df = readings.withColumn("temperature_sensor_max", F.lit(40.0))
    row = collect_by_row_id(fit(input_df).rows)[0]
    assert (row.temperature_sensor_max, row.temperature_sensor_range) == (40, 8)


def test_missing_sensor_statistics_are_recomputed_unless_stored_only(
    readings, fit, caplog
):
    state = replace(fit(readings).state, sensors=None)
    assert transform(readings, state).count() == 6
    assert "recomputed on the new readings" in caplog.text
    with pytest.raises(NotFittedError):
        transform(readings, state, stored_only=True)


def test_raises_on_unfitted_state_or_invalid_training_data(
    spark, readings, fit, tmp_path
):
    with pytest.raises(NotFittedError):
        load_state(spark, str(tmp_path / "nothing"))
    with pytest.raises(NotFittedError):
        transform(readings, FeatureState())
    with pytest.raises(ValueError, match="label column"):
        fit(readings.drop(LABEL))
    with pytest.raises(ValueError, match="No feature"):
        fit(readings, features=FeatureSpec(temperatures=(LABEL,), signal=None))
    with pytest.raises(NoTrainingRowsError):
        fit(readings.filter(F.isnull(LABEL)))
