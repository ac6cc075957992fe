"""End-to-end tests for the batch jobs, using synthetic readings and small forests."""

import json
import logging
import re
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from hivegauge.cli import main
from hivegauge.config import Preprocessing, Source
from hivegauge.jobs.clean import run_outlier_rules
from hivegauge.jobs.evaluate import run_evaluation
from hivegauge.jobs.label import to_serving_log, run_labelling
from hivegauge.jobs.legacy import (
    sample_preview_rows,
    run_legacy_scoring,
    run_legacy_training,
)
from hivegauge.jobs.retrain import run_retraining
from hivegauge.jobs.score import run_scoring
from hivegauge.jobs.train import prepare_training_set, train
from hivegauge.models.run_log import read_run_log
from hivegauge.models.store import ModelStore, load_scorer, model_path, state_path
from hivegauge.operators.features import NoTrainingRowsError, transform
from hivegauge.operators.monitoring import compute_metrics_by_version
from hivegauge.operators.state import NotFittedError, load_state, save_state
from hivegauge.persistence import files
from hivegauge.persistence.workspace import create_small_dataframe
from hivegauge.schema import LABEL, READING
from hivegauge.sources.readings import Dataset
from tests.support import (
    START,
    make_dataframe,
    make_hive_readings,
    write_csv,
    write_rows,
)


def dataset(spark, rows):
    return Dataset(create_small_dataframe(spark, rows, READING))


def test_training_publishes_metrics_consistent_with_predictions(spark, trained):
    config, run = trained
    metrics = json.loads(Path(config.outputs.latest_metrics).read_text())
    predictions = run.answers().collect()
    val_counts = Counter(
        (p.colony_size, p.predicted_strength) for p in predictions if p.split == "val"
    )

    assert metrics["val_confusion_matrix"] == [
        [val_counts[t, p] for p in "LMS"] for t in "LMS"
    ]
    assert (
        metrics["val_accuracy"]
        == sum(val_counts[size, size] for size in "LMS") / val_counts.total()
        > 0.9
    )
    assert list(metrics["feature_importances"].values()) == sorted(
        metrics["feature_importances"].values(), reverse=True
    )

    metadata = ModelStore(spark, config.outputs.models).load().metadata
    assert re.fullmatch(r"\d{8}_\d{6}", metadata["model_version"])
    assert metadata["metrics"] == metrics and metadata["model_classes"] == [
        "L",
        "M",
        "S",
    ]
    assert metadata["hyperparameters"]["n_estimators"] == 12
    assert len(metadata["data"]["fingerprint"]) == 64

    (record,) = read_run_log(spark, config.outputs.run_log).collect()
    assert (record.run_timestamp, record.model_path) == (
        run.scorer.version,
        run.scorer.folder,
    )
    assert record.metrics.val_accuracy == metrics["val_accuracy"]
    assert len(record.features_used) == 14


def test_training_warns_on_invalid_values_and_scans_input_at_most_seven_times(
    spark, config, caplog
):
    rows = make_hive_readings()
    rows[0]["temperature_gateway"], rows[1]["temperature_sensor"] = None, 85.0
    n_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    run = train(
        Dataset(dataset(spark, rows).rows.mapInArrow(count_rows_read, READING)), config
    )
    run.answers().collect()
    assert len(rows) <= n_read.value <= 7 * len(rows)
    assert "temperature_gateway has 1 null values" in caplog.text
    assert "temperature_sensor has 1 values out of range, such as [85.0]" in caplog.text


def test_validation_labels_do_not_leak_into_training(spark, config, tmp_path):
    data = prepare_training_set(
        dataset(spark, make_hive_readings()), config, str(tmp_path / "state")
    )
    relabelled_df = data.examples.withColumn(
        LABEL, F.expr(f"if(split = 'val', 'XL', {LABEL})")
    )
    baseline = data.fit(config.forest)
    refitted = replace(data, examples=relabelled_df).fit(config.forest)
    assert all(map(np.array_equal, baseline.trees, refitted.trees))


def test_training_without_labelled_rows_publishes_nothing(spark, config):
    with pytest.raises(NoTrainingRowsError):
        train(
            dataset(spark, [row | {LABEL: None} for row in make_hive_readings()]),
            config,
        )
    with pytest.raises(NotFittedError):
        run_scoring(
            spark, config.source, config.outputs.models, config.outputs.evaluations
        )
    assert read_run_log(spark, config.outputs.run_log).isEmpty()


def test_scoring_with_reloaded_model_is_reproducible_and_idempotent(
    spark, trained, tmp_path
):
    config, run = trained
    for _ in range(2):
        predictions_df = run_scoring(
            spark, config.source, config.outputs.models, str(tmp_path / "out")
        )
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(
        make_hive_readings()
    )
    columns = ["row_id", "prediction_probabilities"]
    assert dict(predictions_df.select(columns).collect()) == dict(
        run.answers().select(columns).collect()
    )


def test_new_export_with_reused_filename_is_scored(spark, trained, tmp_path):
    for day in (1, 2, 2):
        source = Source(
            write_csv(tmp_path / "today.csv", make_hive_readings(3, 1, seed=day))
        )
        run_scoring(spark, source, trained[0].outputs.models, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 6


def test_corrected_or_truncated_export_returns_one_current_prediction_per_row(
    spark, trained, tmp_path
):
    def score_export(rows):
        source = Source(write_csv(tmp_path / "today.csv", rows))
        predictions_df = run_scoring(
            spark, source, trained[0].outputs.models, str(tmp_path / "out")
        )
        return sorted(predictions_df.select("line_no", "sensor_id").collect())

    first, second = make_hive_readings(2, 1)
    assert score_export([first, second]) == [(2, 0), (3, 1)]
    assert score_export([first | {"sensor_id": 5}, second]) == [(2, 5), (3, 1)]
    assert score_export([first]) == [(2, 0)]
    assert score_export([first, second]) == [(2, 0), (3, 1)]
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5


def test_new_inspections_update_labels_of_stored_predictions(
    spark, any_scale, tmp_path
):
    def make_timestamp(hour):
        return START + timedelta(hours=hour)

    predictions_df = make_dataframe(
        spark,
        [
            (hour, 1 + hour // 40, make_timestamp(hour), "v", "L", [("L", 1.0)])
            for hour in range(41)
        ],
        """request_id long, sensor_id long, served_at timestamp, model_version string,
        predicted_strength string, prediction_probabilities map<string, double>""",
    )

    def apply_inspections(*inspections):
        rows = [
            (row_id, 1, make_timestamp(hour), size)
            for row_id, (hour, size) in enumerate(inspections)
        ]
        schema = "row_id long, sensor_id long, timestamp_sensor timestamp, colony_size string"
        labelled_df = run_labelling(
            predictions_df, make_dataframe(spark, rows, schema), str(tmp_path)
        )
        return (
            "".join(row.colony_size or "-" for row in sorted(labelled_df.collect())),
            labelled_df,
        )

    assert apply_inspections((9, "M"), (9, "L"), (20, None))[0] == "L" * 10 + "-" * 31
    labels, labelled_df = apply_inspections((2, "S"), (29, "M"))
    assert labels == "S" * 3 + "L" * 7 + "M" * 20 + "-" * 11
    assert (
        compute_metrics_by_version(to_serving_log(labelled_df)).first().accuracy
        == 7 / 30
    )


def test_load_scorer_requires_state_but_not_metadata(spark, trained, tmp_path, caplog):
    scorer = trained[1].scorer
    model_dir = str(tmp_path / "20240101_000000")
    files.copy_folder(spark, model_path(scorer.folder), model_path(model_dir))
    with pytest.raises(NotFittedError, match="state"):
        load_scorer(spark, model_dir)

    reordered_state = replace(scorer.state, features=scorer.state.features[::-1])
    save_state(spark, reordered_state, state_path(model_dir))
    loaded = load_scorer(spark, model_dir)
    assert (loaded.version, loaded.forest.classes) == (
        "20240101_000000",
        ("L", "M", "S"),
    )
    assert (
        "no readable metadata" in caplog.text
        and "The state has features" in caplog.text
    )


def test_evaluation_writes_nothing_without_labels(spark, trained, tmp_path):
    config, run = trained
    rows = [
        {name: row[name] for name in row if name != LABEL}
        for row in make_hive_readings(3, 2)
    ]
    source = Source(write_csv(tmp_path / "may.csv", rows))
    output = tmp_path / "metrics.json"
    result = run_evaluation(spark, config, run.scorer.folder, source, str(output))
    assert (result.n_unlabelled, result.accuracy) == (6, None) and not output.exists()


def test_retrained_model_is_released_only_if_more_accurate(spark, config):
    store = ModelStore(spark, config.outputs.models)
    history = dataset(spark, make_hive_readings())
    cutoff = START + timedelta(days=12)
    new_hives = [
        row | {"sensor_id": row["sensor_id"] + 300}
        for row in make_hive_readings(seed=4)
    ]
    first_version = train(history, config).scorer.version

    current, retrained = run_retraining(
        history, dataset(spark, new_hives), cutoff, config
    ).collect()
    assert (current.n_input, retrained.n_input, retrained.n_test) == (360, 540, 180)
    assert retrained.chosen and not current.chosen
    second_version = store.current_version()
    assert second_version > first_version

    current, retrained = run_retraining(
        history, dataset(spark, new_hives), cutoff, config
    ).collect()
    assert current.n_correct == retrained.n_correct and current.chosen
    assert store.current_version() == second_version
    assert read_run_log(spark, config.outputs.run_log).count() == 3

    assert main(["release", "--models", store.path, "--version", first_version]) == 0
    assert store.load().version == first_version


def test_versions_reserved_in_same_second_are_unique(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    assert len({store.reserve_version() for _ in range(3)}) == 3


def test_legacy_training_overwrites_previous_model(spark, config, tmp_path):
    model_dir = str(tmp_path / "legacy")
    readings_df = dataset(spark, make_hive_readings()).rows
    with pytest.raises(NotFittedError):
        run_legacy_scoring(readings_df, model_dir)
    run_legacy_training(spark, config.source, model_dir, config.forest)

    # Simulate a corrupt source whose backup contains only small colonies.
    (tmp_path / "later.parquet").write_text("not Parquet")
    small_colonies = [row | {LABEL: "S"} for row in make_hive_readings()]
    write_rows(tmp_path / "backup_later.parquet", small_colonies, READING)
    corrupt_source = Source(f"{tmp_path}/later.parquet", "parquet")
    run_legacy_training(spark, corrupt_source, model_dir, config.forest)

    assert {
        row.predicted_strength
        for row in run_legacy_scoring(readings_df, model_dir).collect()
    } == {"S"}
    assert "test accuracy 1.0" in Path(model_dir, "model_info.txt").read_text()


def test_legacy_training_logs_five_sample_rows(spark, config, tmp_path, caplog):
    caplog.set_level(logging.INFO, "hivegauge")
    run_legacy_training(spark, config.source, str(tmp_path / "legacy"), config.forest)
    assert (
        len(re.findall("Sample row: predicted [LMS], actual [LMS]", caplog.text)) == 5
    )

    sample = sample_preview_rows(spark.range(1000), ["id"]).collect()
    assert (
        sample
        == sample_preview_rows(spark.range(1000).repartition(7), ["id"]).collect()
    )
    assert len(set(sample)) == 5 and max(sample).id > 200


def test_cleaning_saves_rows_and_bounds_matching_its_report(spark, tmp_path):
    settings = Preprocessing(outlier_quantiles={"temperature_gateway": (0.1, 0.9)})
    readings_df = dataset(spark, make_hive_readings()).rows
    (rule,) = run_outlier_rules(readings_df, settings, str(tmp_path)).collect()
    assert (rule.rows_in, rule.rows_removed) == (360, 72)
    assert spark.read.parquet(f"{tmp_path}/remaining").count() == 288
    bounds = load_state(spark, f"{tmp_path}/state").bounds
    assert bounds == {"temperature_gateway": (rule.lower_bound, rule.upper_bound)}


def test_migrate_state_imports_json_state(spark, tmp_path):
    mean_col = "temperature_sensor_mean"
    fit_params = {
        "statistics": {"index": [0, 1], "columns": [mean_col], "data": [[31.5], [80]]},
        f"{mean_col}_fill_value": 29,
        f"{mean_col}_lower_bound": 20,
        f"{mean_col}_upper_bound": 36,
    }
    input_dir = tmp_path / "old"
    input_dir.mkdir()
    (input_dir / "forest.model").write_bytes(b"\x00")
    command = [
        "migrate-state",
        "--input",
        str(input_dir),
        "--output",
        f"{tmp_path}/state",
    ]
    assert main(command) == 1
    json_state = {"base_features": [mean_col], "fit_params": fit_params}
    (input_dir / "preprocessor_state.json").write_text(json.dumps(json_state))
    assert main(command) == 0

    state = load_state(spark, f"{tmp_path}/state")
    features_df = transform(
        dataset(spark, make_hive_readings(3, 1)).rows, state, ["sensor_id"]
    )
    assert sorted(features_df.collect()) == [(0, 31.5), (1, 36), (2, 29)]
