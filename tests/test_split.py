import logging
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hivegauge.operators.split import _find_sampling_thresholds, assign_holdout_split
from hivegauge.persistence.tables import read_table
from hivegauge.plans import splits
from tests.support import data_dir, make_dataframe


def assert_uniform_across_deciles(mask):
    for decile in np.array_split(np.array(mask), 10):
        assert abs(decile.mean() - 0.2) <= 5 * math.sqrt(0.16 / len(decile))


def allocate_by_largest_remainder(counts):
    n_rows = sum(counts.values())
    n_val = math.ceil(n_rows / 5)
    quotas = Counter({label: n_val * n // n_rows for label, n in counts.items()})
    ranked_labels = sorted(
        counts, key=lambda label: (-(n_val * counts[label] % n_rows), label)
    )
    return quotas + Counter(ranked_labels[: n_val - quotas.total()])


def count_validation_rows_per_class(spark, counts, fraction=0.2):
    df = make_dataframe(
        spark, enumerate(Counter(counts).elements()), "id long, label string"
    )
    split_rows = assign_holdout_split(
        df, ["id"], fraction, stratify_by="label"
    ).collect()
    assert len(split_rows) == sum(counts.values())
    return Counter(row.label for row in split_rows if row.split == "val")


def test_quotas_use_largest_remainder_with_label_tiebreak(spark):
    assert count_validation_rows_per_class(spark, {"S": 4, "M": 4, "L": 3}) == {
        "S": 1,
        "M": 1,
        "L": 1,
    }
    assert count_validation_rows_per_class(spark, {"m": 2, "S": 2, "L": 1}) == {"S": 1}
    # In floating point, 0.07 * 100 is slightly greater than 7.
    assert count_validation_rows_per_class(spark, {"L": 100}, 0.07) == {"L": 7}
    assert count_validation_rows_per_class(spark, {}) == {}


def test_split_is_exact_with_high_cardinality_labels(spark, any_scale):
    counts = {f"label {i}": 1 + i % 7 for i in range(2000)} | {"L": 4000}
    assert count_validation_rows_per_class(
        spark, counts
    ) == allocate_by_largest_remainder(counts)


def test_class_distribution_is_logged_for_both_splits(spark, caplog):
    caplog.set_level(logging.INFO, "hivegauge")
    count_validation_rows_per_class(spark, {"L": 7, "S": 3})
    assert "train {'L': 0.75, 'S': 0.25}, val {'L': 0.5, 'S': 0.5}" in caplog.text


def test_stratified_split_is_exact_and_uniform(spark, odd_dir):
    rows = sorted(splits.stratified_split(spark, odd_dir).collect())
    val_counts = Counter(row.colony_size for row in rows if row.split == "val")
    assert val_counts == allocate_by_largest_remainder(
        Counter(row.colony_size for row in rows)
    )
    assert val_counts.total() == math.ceil(len(rows) / 5)
    assert_uniform_across_deciles([row.split == "val" for row in rows])


def test_random_split_is_exact_and_uniform(spark, odd_dir):
    val_mask = [
        row.split == "val"
        for row in sorted(splits.random_split(spark, odd_dir).collect())
    ]
    assert sum(val_mask) == math.ceil(len(val_mask) / 5)
    assert_uniform_across_deciles(val_mask)


def test_split_depends_on_seed_but_not_on_row_order_or_partitioning(spark, caplog):
    labeled_df = spark.range(500).withColumn("label", F.lit("L"))

    def get_val_rows(df, seed):
        return set(
            assign_holdout_split(df, ["id"], 0.3, seed, "label")
            .filter("split = 'val'")
            .collect()
        )

    assert (
        get_val_rows(labeled_df, 1)
        == get_val_rows(labeled_df.orderBy(F.desc("id")).repartition(7), 1)
        != get_val_rows(labeled_df, 2)
    )
    assert "only one class" in caplog.text


def test_sampling_threshold_is_found_for_skewed_draws(spark):
    skewed_key = F.struct((F.col("id") / 1e6).alias("draw"), "id").alias("_ticket")
    sampling_keys_df = spark.range(10_000).select(
        F.lit("L").alias("_stratum"), skewed_key
    )
    quotas_df = make_dataframe(
        spark, [("L", 10_000, 2000)], "_stratum string, n long, quota long"
    )
    assert (
        _find_sampling_thresholds(sampling_keys_df, quotas_df, 2000, 1)
        .first()["_cut"]
        .id
        == 1999
    )


def test_split_rejects_duplicate_row_ids(spark):
    with pytest.raises(ValueError, match="identify each row"):
        assign_holdout_split(spark.range(10).withColumn("id", F.lit(1)), ["id"])


def test_folds_are_grouped_by_sensor_and_stratified_by_label(spark, any_scale):
    readings_df = read_table(spark, data_dir("sf0.01"), "readings")
    counts = Counter(readings_df.select("sensor_id", "colony_size").dropna().collect())
    rows = sorted(splits.sensor_folds(spark, data_dir("sf0.01")).collect())

    assert [row.sensor_id for row in rows] == sorted(
        {sensor_id for sensor_id, _ in counts}
    )
    for row in rows:
        label_counts = {label: counts[row.sensor_id, label] for label in "LMS"}
        assert (row.n_rows, row.majority_label) == (
            sum(label_counts.values()),
            max(label_counts, key=label_counts.get),
        )
    fold_sizes = Counter((row.majority_label, row.fold) for row in rows)
    for label in "LMS":
        assert np.ptp([fold_sizes[label, fold] for fold in range(5)]) <= 1
    for fold in range(5):
        assert_uniform_across_deciles([row.fold == fold for row in rows])
