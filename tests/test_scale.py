"""Tests for skew-handling operators: correct results and balanced partitions."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hivegauge.config import FeatureSpec
from hivegauge.operators import skew
from hivegauge.operators.components import find_connected_components
from hivegauge.operators.features import fit_sensors
from hivegauge.operators.ordered import latest, total, with_running_aggregates
from hivegauge.operators.quantiles import exact_quantiles
from hivegauge.operators.sensor_stats import sensor_statistics
from hivegauge.persistence.tables import read_table
from hivegauge.persistence.workspace import create_small_dataframe
from hivegauge.plans.features import fit_features
from hivegauge.plans.splits import stratified_split
from tests.support import assert_same_rows, data_dir, session_settings

N_ROWS = 6000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: one third key 7, one third null, the rest low-frequency keys."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 500 END")
    return spark.range(0, N_ROWS, 1, 4).withColumns(
        {"key": key, "value": F.col("id") % 11}
    )


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_only_high_frequency_keys_are_detected_as_hot(as_if_huge, skewed):
    _, hot_df = skew.find_hot_keys(skewed, ["key"]).split(skewed)
    assert {row.key for row in hot_df.collect()} == {7, None}


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    with session_settings(spark, {skew.BROADCAST_BYTES: "10000"}):
        assert skew.fits_broadcast(spark.range(100))
        assert not skew.fits_broadcast(spark.range(1000))
        assert not skew.fits_broadcast(
            spark.range(100).withColumn("text", F.lit("x" * 200))
        )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join_and_balances_partitions(
    spark, as_if_huge, skewed, how
):
    lookup_df = spark.range(400).selectExpr("int(id) AS key", "-id AS x")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = skew.lookup_join(skewed, lookup_df, ["key"], ["id"], how)
        partition_sizes = [
            n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert_same_rows(joined_df.toArrow(), skewed.join(lookup_df, "key", how).toArrow())
    assert len(partition_sizes) == 8 and max(partition_sizes) < sum(partition_sizes) / 4


def test_fit_sensors_balances_hot_and_null_keys_across_partitions(
    spark, as_if_huge, skewed
):
    readings_df = skewed.selectExpr(
        "id AS row_id", "key AS sensor_id", "30D AS temperature_sensor"
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        features_df = fit_sensors(readings_df, FeatureSpec()).engineered()
        partition_stats_df = features_df.groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("n"), F.max("temperature_sensor_mean")
        )
        partition_sizes = [row.n for row in partition_stats_df.collect()]
    assert (
        len(partition_sizes) == 8
        and sum(partition_sizes) == N_ROWS
        and max(partition_sizes) < N_ROWS / 4
    )


def test_small_input_prefilters_large_lookup_with_semi_join(spark, skewed, capsys):
    small_df = skewed.filter("id < 30")
    lookup_df = spark.range(5, 100_000).selectExpr("id AS key", "-id AS x")
    with session_settings(spark, {skew.BROADCAST_BYTES: "10000"}):
        joined_df = skew.lookup_join(small_df, lookup_df, ["key"], ["id"])
    assert "LeftSemi" in get_query_plan(joined_df, capsys)
    assert_same_rows(
        joined_df.toArrow(), small_df.join(lookup_df, "key", "left").toArrow()
    )


def test_running_aggregates_match_window_functions(any_scale, skewed):
    window = Window.partitionBy("key").orderBy("id")
    expected_df = skewed.withColumns(
        {
            "sum": F.sum("value").over(window) - F.col("value"),
            "previous": F.lag("value").over(window),
        }
    )
    aggregates = {"sum": total(F.col("value")), "previous": latest(F.col("value"))}
    assert_same_rows(
        with_running_aggregates(skewed, ["key"], ["id"], aggregates).toArrow(),
        expected_df.toArrow(),
    )


def test_group_aggregates_match_window_functions(any_scale, skewed):
    expected_df = skewed.withColumn(
        "sum", F.sum("value").over(Window.partitionBy("key"))
    )
    actual_df = skew.with_group_aggregates(skewed, ["key"], {"sum": F.sum("value")})
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())


def test_weighted_quantiles_match_quantiles_of_repeated_values(spark, any_scale):
    rng = random.Random(5)
    rows = [
        {"x": round(rng.gauss(0, 5), 1), "n": rng.randint(1, 4)} for _ in range(400)
    ]
    rows.append({"x": 0.1, "n": 500})
    invalid_rows = [{"x": value, "n": 9} for value in (None, np.nan, np.inf)]
    df = create_small_dataframe(
        spark, rows + invalid_rows, "x double, empty double, n bigint"
    )
    probabilities = [0, 0.001, 0.01, 0.5, 0.777, 0.9999, 1]

    quantiles = exact_quantiles(df, ["x", "empty"], probabilities, weight="n")
    values = np.repeat([row["x"] for row in rows], [row["n"] for row in rows])
    assert quantiles["x"] == pytest.approx(
        np.quantile(values, probabilities), abs=1e-12
    )
    assert quantiles["x"][3] == 0.1
    assert quantiles["empty"] == [None] * len(probabilities)


def test_connected_components_of_long_chains_with_random_ids(spark):
    nodes = random.Random(2).sample(range(10_000), 600)
    chains = [nodes[:500], nodes[500:598], nodes[598:]]
    edges = [{"node": max(e), "root": min(e)} for c in chains for e in zip(c, c[1:])]
    roots = find_connected_components(
        create_small_dataframe(spark, edges, "node bigint, root bigint")
    ).collect()
    assert sorted(roots) == sorted(
        (n, min(c)) for c in chains for n in c if n != min(c)
    )


def test_connected_components_of_star_graph(spark, as_if_huge):
    edges_df = spark.range(200).selectExpr("1000L AS node", "id AS root")
    assert sorted(find_connected_components(edges_df).collect()) == [
        (n, 0) for n in [*range(1, 200), 1000]
    ]


def test_sensor_statistics_shuffle_once_and_prune_columns(spark, capsys):
    readings_df = read_table(spark, data_dir("sf0.001"), "readings")
    plan = get_query_plan(sensor_statistics(readings_df, FeatureSpec()), capsys)
    assert plan.count("Exchange") == 1
    assert "IsNotNull(sensor_id)" in plan and "gateway_id" not in plan


@pytest.mark.parametrize("query", [fit_features, stratified_split])
def test_output_plan_has_no_shuffle_or_python_udf(spark, capsys, query):
    plan = get_query_plan(query(spark, data_dir("sf0.001")), capsys)
    assert "partitioning" not in plan and "Python" not in plan
