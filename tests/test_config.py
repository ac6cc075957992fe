from dataclasses import replace
from pathlib import Path

import pytest

from hivegauge.config import Config, Source, load_config, parse_config


def test_bundled_config_matches_defaults():
    path = str(Path(__file__).parent.parent / "configs" / "main.yaml")
    assert load_config(path) == replace(
        Config(), source=Source("data/exports"), origin=path
    )


def test_omitted_sections_disable_optional_steps():
    config = parse_config({"data": None})
    assert config.source is None
    assert config.label == "colony_size"
    assert not config.validation.required_columns and not config.validation.check_nulls
    assert not config.preprocessing.features.measures
    assert not config.preprocessing.outlier_quantiles
    assert (config.forest.max_depth, config.forest.random_state) == (None, 42)
    assert config.training.metrics == ("accuracy", "f1_macro")
    assert config.outputs.run_log is None


def test_unsupported_options_warn_without_failing(caplog):
    model_config = {
        "type": "Boosting",
        "version_strategy": "counter",
        "hyperparameters": {"n_jobs": -1, "max_depth": 3},
    }
    assert parse_config({"model": model_config}).forest.max_depth == 3
    for option in ("Boosting", "counter", "n_jobs"):
        assert option in caplog.text


@pytest.mark.parametrize(
    "given",
    [
        {"criterion": "mse"},
        {"min_samples_leaf": 1.5},
        {"class_weight": "even"},
        {"max_depth": -1},
    ],
    ids=str,
)
def test_parse_config_rejects_invalid_forest_hyperparameters(given):
    with pytest.raises(ValueError, match=next(iter(given))):
        parse_config({"model": {"hyperparameters": given}})
