"""Run the hive-reading jobs. Every command exits with a non-zero status if its job fails."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hivegauge.config import Config, Source, load_config
from hivegauge.jobs import experiments
from hivegauge.jobs.clean import run_outlier_rules
from hivegauge.jobs.evaluate import run_evaluation
from hivegauge.jobs.ingest import (
    merge_export,
    run_export_check,
    run_export_load,
    run_request_validation,
    stage_dataset,
)
from hivegauge.jobs.label import (
    score_requests,
    to_serving_log,
    get_labelled_predictions_table,
    run_labelling,
)
from hivegauge.jobs.legacy import run_legacy_scoring, run_legacy_training
from hivegauge.jobs.migrate import import_state
from hivegauge.jobs.refresh import merge_export_statistics
from hivegauge.jobs.retrain import run_retraining
from hivegauge.jobs.score import run_scoring
from hivegauge.jobs.train import run_training
from hivegauge.models.explain import explain_answers
from hivegauge.models.store import ModelStore, state_path
from hivegauge.operators.monitoring import compute_metrics_by_version
from hivegauge.persistence.workspace import temporary_scratch
from hivegauge.plans import (
    cleaning,
    features,
    intake,
    monitoring,
    quality,
    runs,
    splits,
    streams,
    training,
)
from hivegauge.schema import READING, REQUEST, SENSOR
from hivegauge.session import start_session
from hivegauge.sources.csv_exports import read_lines
from hivegauge.sources.model_folders import list_files
from hivegauge.sources.readings import Dataset, open_source
from hivegauge.sources.saved_states import SavedStates
from hivegauge.streaming import exports, monitors, retraining, scoring
from hivegauge.streaming.runtime import read_stream

log = logging.getLogger(__name__)

Options = argparse.Namespace

_OPTION_HELP = {
    "config": "YAML file with the settings",
    "input": "file or folder to read",
    "type": "format of the input: csv (the default) or parquet",
    "models": "folder of model versions",
    "model": "folder of one model version",
    "version": "a model version, YYYYMMDD_HHMMSS",
    "output": "where to write the result",
    "cut": "ISO 8601 time, UTC without an offset; later readings only test the models",
    "every": "trigger interval such as '1 minute'; without it, stop when caught up",
    "name": "name of the query, monitor or export",
    "size": "the class to explain; by default the predicted one",
    "depths": "tree depths to try, separated by commas",
    "trees": "numbers of trees to try, separated by commas",
    "weeks": "first days of the weeks, YYYY-MM-DD, separated by commas",
    "readings": "Parquet table of labelled readings",
    "growth": "retrain once the labelled rows have grown by this share; 0.1 by default",
    "data": "folder of Parquet tables",
}

_MONITORS = {
    "sensor-stats": monitors.SENSOR_STATS,
    "quality": monitors.QUALITY_WINDOWS,
    "alerts": monitors.COLONY_ALERTS,
    "accuracy": monitors.MODEL_ACCURACY,
    "latest-predictions": monitors.LATEST_PREDICTIONS,
}


def _load_cli_config(options: Options) -> Config:
    return load_config(options.config) if options.config else Config()


def _build_source(options: Options) -> Source:
    return Source(options.input, options.type or "csv")


def _load_training_input(
    spark: SparkSession, options: Options
) -> tuple[Dataset, Config]:
    config = _load_cli_config(options)
    return stage_dataset(open_source(spark, config.source, config)), config


def _load_scoring_input(spark: SparkSession, options: Options) -> Dataset:
    return stage_dataset(
        open_source(
            spark, _build_source(options), _load_cli_config(options), labelled=False
        )
    )


def _write_or_show(df: DataFrame, options: Options) -> None:
    """Write all rows to a new Parquet directory, or show the first rows if no output is set."""
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=40)


def train(spark: SparkSession, options: Options) -> None:
    """Train on the configured source and release the model."""
    print(run_training(spark, _load_cli_config(options)).scorer.folder)


def evaluate(spark: SparkSession, options: Options) -> None:
    """Evaluate a saved model on a labelled export."""
    run_evaluation(
        spark,
        _load_cli_config(options),
        options.model,
        _build_source(options),
        options.output,
    )


def score(spark: SparkSession, options: Options) -> None:
    """Score every reading in an export with the released model."""
    run_scoring(
        spark,
        _build_source(options),
        options.models,
        options.output,
        _load_cli_config(options),
    )


def explain(spark: SparkSession, options: Options) -> None:
    """Compute feature contributions to the released model's prediction for each reading."""
    scorer = ModelStore(spark, options.models).load()
    dataset = _load_scoring_input(spark, options)
    _write_or_show(
        explain_answers(dataset.rows, scorer, [*dataset.ids, SENSOR], options.size),
        options,
    )


def search(spark: SparkSession, options: Options) -> None:
    """Grid-search tree depth and count on one split; save the best model without releasing it."""
    depths, tree_counts = (
        [int(n) for n in arg.split(",")] for arg in (options.depths, options.trees)
    )
    _write_or_show(
        experiments.search_settings(
            *_load_training_input(spark, options), depths, tree_counts
        ),
        options,
    )


def eliminate_features(spark: SparkSession, options: Options) -> None:
    """Run recursive feature elimination to find how many features the forest needs."""
    _write_or_show(
        experiments.eliminate_features(*_load_training_input(spark, options)), options
    )


def cross_validate(spark: SparkSession, options: Options) -> None:
    """Cross-validate by sensor to estimate accuracy on unseen hives."""
    _write_or_show(
        experiments.cross_validate_by_sensor(*_load_training_input(spark, options)),
        options,
    )


def backtest(spark: SparkSession, options: Options) -> None:
    """Backtest weekly retraining: score each week with a model trained on earlier readings."""
    week_starts = [date.fromisoformat(day) for day in options.weeks.split(",")]
    _write_or_show(
        experiments.backtest_weeks(*_load_training_input(spark, options), week_starts),
        options,
    )


def retrain(spark: SparkSession, options: Options) -> None:
    """Retrain with a recent export, and release the new model if it outperforms the current one."""
    config = _load_cli_config(options)
    cutoff = datetime.fromisoformat(options.cut)
    history, recent = (
        open_source(spark, source, config)
        for source in (config.source, _build_source(options))
    )
    run_retraining(
        history, recent, cutoff.replace(tzinfo=cutoff.tzinfo or timezone.utc), config
    ).show()


def release(spark: SparkSession, options: Options) -> None:
    """Release a saved model version for scoring, or roll back to an earlier one."""
    ModelStore(spark, options.models).release(options.version)


def status(spark: SparkSession, options: Options) -> None:
    """Print the released version; fail if its model or state cannot be loaded."""
    print(ModelStore(spark, options.models).load().version)


def load_exports(spark: SparkSession, options: Options) -> None:
    """Load CSV exports into tables of readings, quarantined lines and files."""
    required_columns = _load_cli_config(options).validation.required_columns
    run_export_load(read_lines(spark, options.input), options.output, required_columns)


def check_exports(spark: SparkSession, options: Options) -> None:
    """Load CSV exports, and record each file's shape, hash, nulls and out-of-range values."""
    run_export_check(
        read_lines(spark, options.input),
        options.output,
        _load_cli_config(options).validation,
    )


def merge(spark: SparkSession, options: Options) -> None:
    """Upsert a Parquet export into the merged readings; idempotent per export name."""
    merge_export(spark.read.parquet(options.input), options.name, options.output)


def refresh_stats(spark: SparkSession, options: Options) -> None:
    """Merge an export into the stored per-sensor statistics; idempotent per export name."""
    export_df = _load_scoring_input(spark, options).rows
    merge_export_statistics(
        export_df, options.name, options.output, _load_cli_config(options).preprocessing
    )


def check_requests(spark: SparkSession, options: Options) -> None:
    """Validate a table of scoring requests against the request schema, saving rejected rows."""
    run_request_validation(spark.read.parquet(options.input), options.output)


def clean(spark: SparkSession, options: Options) -> None:
    """Apply the outlier rules to the configured source, and write the remaining rows."""
    dataset, config = _load_training_input(spark, options)
    run_outlier_rules(dataset.rows, config.preprocessing, options.output).show(
        truncate=False
    )


def label_answers(spark: SparkSession, options: Options) -> None:
    """Score stored requests and label each prediction with the next inspection's colony size."""
    scorer = ModelStore(spark, options.models).load()
    predictions_df = score_requests(spark.read.parquet(options.input), scorer)
    run_labelling(predictions_df, spark.read.parquet(options.readings), options.output)


def served_metrics(spark: SparkSession, options: Options) -> None:
    """Compute the configured metrics per model version from a table of served predictions."""
    table = get_labelled_predictions_table(spark, options.input)
    predictions_df = (
        to_serving_log(table.read())
        if table.exists()
        else spark.read.parquet(options.input)
    )
    _write_or_show(
        compute_metrics_by_version(
            predictions_df, _load_cli_config(options).training.metrics
        ),
        options,
    )


def migrate_state(spark: SparkSession, options: Options) -> None:
    """Convert the preprocessor_state.json of an earlier run into a state folder."""
    import_state(SavedStates(list_files(spark, options.input)), options.output)


def legacy_train(spark: SparkSession, options: Options) -> None:
    """Train the legacy model."""
    run_legacy_training(spark, _build_source(options), options.models)


def legacy_score(spark: SparkSession, options: Options) -> None:
    """Score an export with the legacy model."""
    _write_or_show(
        run_legacy_scoring(_load_scoring_input(spark, options).rows, options.models),
        options,
    )


def stream_exports(spark: SparkSession, options: Options) -> StreamingQuery:
    """Ingest CSV exports as they land in a directory."""
    required_columns = _load_cli_config(options).validation.required_columns
    lines_df = exports.read_csv_lines_stream(spark, options.input)
    return exports.stream_exports(
        lines_df, options.output, options.every, required_columns
    )


def stream_features(spark: SparkSession, options: Options) -> StreamingQuery:
    """Compute the released model's features for a stream of readings."""
    store = ModelStore(spark, options.models)
    state_dir = state_path(store.folder(store.current_version()))
    readings_df = read_stream(spark, options.input, READING)
    return scoring.stream_features(
        readings_df, state_dir, options.output, options.every
    )


def stream_responses(spark: SparkSession, options: Options) -> StreamingQuery:
    """Score a stream of requests, switching to each newly released model."""
    requests_df = read_stream(spark, options.input, REQUEST)
    return scoring.stream_responses(
        requests_df, options.models, options.output, options.every, follow_releases=True
    )


def stream_retrain(spark: SparkSession, options: Options) -> StreamingQuery:
    """Retrain and release models as labelled readings are appended to a table."""
    readings_df = read_stream(spark, options.input, READING, files_per_batch=None)
    config = _load_cli_config(options)
    schedule = retraining.Schedule()
    if options.growth:
        schedule = retraining.Schedule(growth=float(options.growth))
    return retraining.stream_retraining(
        readings_df, config, options.output, options.every, schedule
    )


def monitor(spark: SparkSession, options: Options) -> StreamingQuery:
    """Run a streaming monitor: sensor-stats, quality, alerts, accuracy or latest-predictions."""
    if options.name not in _MONITORS:
        raise ValueError(
            f"Unknown monitor {options.name!r}; choose from {sorted(_MONITORS)}"
        )
    return _MONITORS[options.name].follow(
        spark, options.input, options.output, options.every
    )


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the predefined queries in ``hivegauge.plans``, keyed by name."""
    modules = (
        cleaning,
        features,
        intake,
        monitoring,
        quality,
        runs,
        splits,
        streams,
        training,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and function.__annotations__["return"] is DataFrame
        and not name.startswith("_")
    }


def query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query; show its first rows, or write all rows to a new directory."""
    queries = get_named_queries()
    if options.name not in queries:
        raise ValueError(
            f"Unknown query {options.name!r}; choose from {sorted(queries)}"
        )
    _write_or_show(queries[options.name](spark, options.data), options)


# (handler, required options, optional options) for each command.
_COMMANDS: list[tuple[Callable, list[str], list[str]]] = [
    (train, ["config"], []),
    (evaluate, ["config", "model", "input"], ["type", "output"]),
    (score, ["input", "models", "output"], ["type", "config"]),
    (explain, ["input", "models"], ["type", "config", "size", "output"]),
    (search, ["config", "depths", "trees"], ["output"]),
    (eliminate_features, ["config"], ["output"]),
    (cross_validate, ["config"], ["output"]),
    (backtest, ["config", "weeks"], ["output"]),
    (retrain, ["config", "input", "cut"], ["type"]),
    (release, ["models", "version"], []),
    (status, ["models"], []),
    (load_exports, ["input", "output"], ["config"]),
    (check_exports, ["input", "output"], ["config"]),
    (merge, ["name", "input", "output"], []),
    (refresh_stats, ["name", "input", "output"], ["type", "config"]),
    (check_requests, ["input", "output"], []),
    (clean, ["config", "output"], []),
    (label_answers, ["input", "readings", "models", "output"], []),
    (served_metrics, ["input"], ["config", "output"]),
    (migrate_state, ["input", "output"], []),
    (legacy_train, ["input", "models"], ["type"]),
    (legacy_score, ["input", "models"], ["type", "config", "output"]),
    (stream_exports, ["input", "output"], ["config", "every"]),
    (stream_features, ["input", "models", "output"], ["every"]),
    (stream_responses, ["input", "models", "output"], ["every"]),
    (stream_retrain, ["config", "input", "output"], ["every", "growth"]),
    (monitor, ["name", "input", "output"], ["every"]),
    (query, ["name", "data"], ["output"]),
]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hivegauge", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for handler, required, optional in _COMMANDS:
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required + optional:
            is_required = option in required
            subparser.add_argument(
                f"--{option}", required=is_required, help=_OPTION_HELP[option]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hivegauge").setLevel(logging.INFO)
    try:
        spark = start_session(f"hivegauge {options.command}")
        with temporary_scratch(spark):
            if streaming_query := options.run(spark, options):
                streaming_query.awaitTermination()
    except Exception:
        log.exception("%s failed", options.command)
        return 1
    return 0
