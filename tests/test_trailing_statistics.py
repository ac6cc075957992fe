"""Tests for trailing sensor statistics: shuffle size and correctness on uniform and skewed data."""

import math
from datetime import timedelta

import pytest

from hivegauge.plans.features import trailing_week_sensor_stats
from hivegauge.plans.features_sql import TRAILING_WEEK_SENSOR_STATS
from hivegauge.schema import HIVE_TEMPERATURE, READING, SENSOR, SENSOR_TIME, SIGNAL
from tests.support import (
    START,
    assert_same_rows,
    make_hive_readings,
    run_sql,
    get_shuffle_row_counts,
    write_rows,
)

UNIFORM_ROWS = make_hive_readings(n_sensors=200, n_each=6)
HOT_KEY_ROWS = [row | {SENSOR: -1} for row in UNIFORM_ROWS]

# Synthetic edge cases: null keys, error codes, duplicate rows and backward clock jumps.
EDGE_CASE_OVERRIDES = [
    {},
    {SENSOR: None},
    {SENSOR_TIME: None},
    {HIVE_TEMPERATURE: math.nan, SIGNAL: -math.inf},
    {HIVE_TEMPERATURE: -127.0},
    {SENSOR_TIME: START - timedelta(days=6)},
    {SENSOR_TIME: START - timedelta(days=6, microseconds=1)},
    {SENSOR_TIME: START.replace(year=1969), HIVE_TEMPERATURE: None, SIGNAL: None},
]


def verify_and_count_shuffle_rows(spark, input_dir, rows):
    write_rows(input_dir / "readings.parquet", rows, READING)
    stats_df = trailing_week_sensor_stats(spark, str(input_dir))
    assert_same_rows(
        stats_df.toArrow(), run_sql(TRAILING_WEEK_SENSOR_STATS, str(input_dir))
    )
    return get_shuffle_row_counts(stats_df)


def test_low_volume_sensor_readings_are_shuffled_once(spark, tmp_path):
    assert verify_and_count_shuffle_rows(spark, tmp_path, UNIFORM_ROWS) == [
        len(UNIFORM_ROWS)
    ]


def test_hot_sensor_is_preaggregated_by_day_before_shuffle(spark, tmp_path):
    assert verify_and_count_shuffle_rows(spark, tmp_path, HOT_KEY_ROWS) == [6, 6]


def test_hot_sensor_is_handled_separately_from_low_volume_sensors(spark, tmp_path):
    assert sum(
        verify_and_count_shuffle_rows(spark, tmp_path, UNIFORM_ROWS + HOT_KEY_ROWS)
    ) < 1.1 * len(UNIFORM_ROWS)


@pytest.mark.parametrize(
    "rows",
    [UNIFORM_ROWS, HOT_KEY_ROWS, UNIFORM_ROWS + HOT_KEY_ROWS, []],
    ids=["quiet", "busy", "both", "empty"],
)
def test_edge_cases_match_reference_sql_with_and_without_skew(spark, tmp_path, rows):
    edge_case_rows = [
        row | overrides
        for row in rows[:: len(UNIFORM_ROWS)]
        for overrides in EDGE_CASE_OVERRIDES
    ]
    verify_and_count_shuffle_rows(spark, tmp_path, rows + edge_case_rows)
