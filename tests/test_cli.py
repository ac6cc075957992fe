"""Tests for the CLI, run in the shared test Spark session."""

import json

import pytest
import yaml

from hivegauge.cli import main
from tests.support import make_hive_readings, write_csv


def test_trains_evaluates_and_scores_csv(spark, tmp_path, capsys):
    train_csv = write_csv(tmp_path / "april.csv", make_hive_readings())
    test_csv = write_csv(tmp_path / "may.csv", make_hive_readings(n_each=2, seed=2))
    models_dir = str(tmp_path / "models")
    config_path = tmp_path / "settings.yaml"
    raw_config = {
        "data": {"sources": [{"type": "csv", "path": train_csv}]},
        "preprocessing": {
            "feature_engineering": {"base_temp_cols": ["temperature_sensor"]}
        },
        "model": {"save_path": models_dir, "hyperparameters": {"n_estimators": 5}},
        "training": {
            "test_size": 0.3,
            "stratify_by_target": False,
            "metrics_to_log": ["accuracy"],
        },
        "evaluation": {"metrics_path": str(tmp_path)},
    }
    config_path.write_text(yaml.safe_dump(raw_config))

    assert main(["status", "--models", models_dir]) == 1
    assert main(["train", "--config", str(tmp_path / "absent.yaml")]) == 1
    assert main(["train", "--config", str(config_path)]) == 0
    assert main(["status", "--models", models_dir]) == 0
    model_path, version = capsys.readouterr().out.split()

    assert (
        main(
            [
                "evaluate",
                "--config",
                str(config_path),
                "--model",
                model_path,
                "--input",
                test_csv,
            ]
        )
        == 0
    )
    metrics = json.loads((tmp_path / f"evaluation_metrics_{version}.json").read_text())
    assert metrics == {"test_accuracy": 1}
    assert (
        main(
            [
                "score",
                "--input",
                test_csv,
                "--models",
                models_dir,
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 60


def test_runs_queries_by_name(spark, odd_dir, tmp_path):
    output = str(tmp_path / "out")
    assert (
        main(
            ["query", "--name", "model_metrics", "--data", odd_dir, "--output", output]
        )
        == 0
    )
    assert "f1_macro" in spark.read.parquet(output).columns
    assert main(["query", "--name", "standard_config", "--data", odd_dir]) == 1


@pytest.fixture
def run(spark, config, trained, odd_dir, tmp_path):
    """Return a CLI runner that replaces ``{name}`` placeholders with this test's paths."""
    raw_config = {
        "data": {"sources": [{"type": "parquet", "path": config.source.path}]},
        "preprocessing": {
            "feature_engineering": {"base_temp_cols": ["temperature_sensor"]}
        },
        "model": {
            "save_path": config.outputs.models,
            "hyperparameters": {"n_estimators": 3},
        },
        "evaluation": {"metrics_path": str(tmp_path)},
    }
    (tmp_path / "settings.yaml").write_text(yaml.safe_dump(raw_config))
    paths = {
        "settings": tmp_path / "settings.yaml",
        "csv": write_csv(tmp_path / "may.csv", make_hive_readings(n_each=2)),
        "table": config.source.path,
        "models": trained[0].outputs.models,
        "requests": f"{odd_dir}/score_requests.parquet/odd.parquet",
        "answers": f"{odd_dir}/past_predictions.parquet/odd.parquet",
        "tmp": tmp_path,
    }
    return lambda command: main([arg.format(**paths) for arg in command.split()])


@pytest.mark.parametrize(
    ("line", "table", "n_rows"),
    [
        ("explain --input {csv} --models {models} --size S", "", 60),
        ("search --config {settings} --depths 1,2 --trees 3", "", 2),
        ("eliminate-features --config {settings}", "", 1),
        ("cross-validate --config {settings}", "", 360),
        ("backtest --config {settings} --weeks 2024-04-08", "", 90),
        ("load-exports --input {csv}", "readings", 60),
        ("check-exports --input {csv}", "profiles", 1),
        ("merge --name april --input {table}", "readings/0*/*/*.parquet", 360),
        ("refresh-stats --name may --input {csv}", "summaries/0*/*/*.parquet", 30),
        ("check-requests --input {requests}", "valid=false", 12),
        ("clean --config {settings}", "remaining", 360),
        ("served-metrics --input {answers}", "", 3),
        ("stream-features --input {table} --models {models}", "rows", 360),
        ("stream-responses --input {requests} --models {models}", "rows", 17),
        ("stream-retrain --config {settings} --input {table}", "readings", 360),
    ],
    ids=lambda value: str(value).partition(" ")[0],
)
def test_command_writes_expected_row_count(spark, run, tmp_path, line, table, n_rows):
    assert run(line + " --output {tmp}/out") == 0
    assert spark.read.parquet(f"{tmp_path}/out/{table}").count() == n_rows


def test_retrains_with_recent_export(run, capsys):
    assert run("train --config {settings}") == 0
    assert run("retrain --config {settings} --input {csv} --cut 2024-04-02") == 0
    assert "retrained" in capsys.readouterr().out


def test_runs_legacy_jobs(spark, run, tmp_path):
    assert run("legacy-train --input {csv} --models {tmp}/legacy") == 0
    assert (
        run("legacy-score --input {csv} --models {tmp}/legacy --output {tmp}/out") == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").dropna().count() == 60


def test_reports_metrics_for_labelled_predictions(spark, run, tmp_path):
    input_args = "--input {requests} --readings {table} --models {models}"
    assert run(f"label-answers {input_args} --output {{tmp}}/labelled") == 0
    assert run("served-metrics --input {tmp}/labelled --output {tmp}/out") == 0
    assert spark.read.parquet(f"{tmp_path}/out").first().n_calls == 5
