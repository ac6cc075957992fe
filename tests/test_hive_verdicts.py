"""Tests for per-hive prediction summaries: shuffle volume, duplicates, nulls and hot keys."""

from collections import Counter
from datetime import timedelta

from pyspark.sql import functions as F

from hivegauge.operators.monitoring import summarise_sensor_predictions
from hivegauge.operators.skew import split_hot_buckets
from tests.support import START, make_dataframe, get_shuffle_row_counts

PREDICTION_SCHEMA = (
    "call_id long, model_version string, sensor_id long, served_at timestamp, "
    "predicted_strength string"
)
LATER = START + timedelta(seconds=1)

UNIFORM_ROWS = [
    (call_id, "a", call_id // 3, START, "LLM"[call_id % 3]) for call_id in range(900)
]
HOT_KEY_ROWS = [
    (call_id, "a", -1, START, "SSSM"[call_id % 4]) for call_id in range(1000, 1400)
]


def collect_row_counts(df):
    return Counter(tuple(row.values()) for row in df.toArrow().to_pylist())


def test_summary_deduplicates_log_in_single_shuffle(spark):
    log_rows = UNIFORM_ROWS + UNIFORM_ROWS[:50]
    summary_df = summarise_sensor_predictions(
        make_dataframe(spark, log_rows, PREDICTION_SCHEMA)
    )
    assert collect_row_counts(summary_df) == Counter(
        (sensor_id, "a", 3, "L", 2 / 3, 1, START) for sensor_id in range(300)
    )
    assert get_shuffle_row_counts(summary_df) == [len(log_rows)]


def test_hot_key_adds_no_shuffle_for_other_keys(spark, as_if_huge):
    summary_df = summarise_sensor_predictions(
        make_dataframe(
            spark, UNIFORM_ROWS + HOT_KEY_ROWS + HOT_KEY_ROWS[:50], PREDICTION_SCHEMA
        )
    )
    expected = [(sensor_id, "a", 3, "L", 2 / 3, 1, START) for sensor_id in range(300)]
    assert collect_row_counts(summary_df) == Counter(
        [*expected, (-1, "a", 400, "S", 0.75, 199, START)]
    )
    assert sum(get_shuffle_row_counts(summary_df)) < 1.1 * len(UNIFORM_ROWS)


def test_hot_buckets_contain_hot_keys_and_few_other_rows(spark, as_if_huge):
    key = F.expr("CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id END")
    regular_df, hot_df = split_hot_buckets(
        spark.range(6000).select(key.alias("key")), ["key"]
    )
    assert regular_df.filter("key < 0 OR key IS NULL").count() == 0
    assert 6000 - regular_df.count() == hot_df.count() < 4200


def test_nulls_and_reused_call_ids_are_not_treated_as_duplicates(spark, any_scale):
    # Synthetic corrupt log, in which one prediction is also duplicated 100 times.
    log_rows = [
        (1, "a", 1, None, "S"),
        (1, "a", 1, START, "L"),
        (1, "a", 1, START, None),
        (None, "a", 1, LATER, "L"),
        (1, None, 1, START, "M"),
        (1, "a", None, None, None),
    ]
    assert collect_row_counts(
        summarise_sensor_predictions(
            make_dataframe(spark, 2 * log_rows + 100 * log_rows[:1], PREDICTION_SCHEMA)
        )
    ) == Counter(
        [
            (1, "a", 4, "L", 0.5, 1, LATER),
            (1, None, 1, "M", 1.0, 0, START),
            (None, "a", 1, None, 1.0, 0, None),
        ]
    )
    assert (
        summarise_sensor_predictions(
            make_dataframe(spark, [], PREDICTION_SCHEMA)
        ).count()
        == 0
    )
