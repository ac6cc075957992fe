"""Load readings from the configured data source."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from hivegauge.config import Config, Source
from hivegauge.operators.quality import MissingColumnsError, require_columns
from hivegauge.operators.sensor_stats import feature_names
from hivegauge.persistence import files
from hivegauge.persistence.tables import APPEND_ID
from hivegauge.schema import (
    EXTRA_FIELDS,
    LINE_ID,
    READING_VALUES,
    ROW_ID,
    export_name,
    nullable_struct,
)
from hivegauge.sources.csv_exports import (
    BACKUP_PREFIX,
    ExportLoadResult,
    load_exports,
    read_lines,
)

log = logging.getLogger(__name__)


class Dataset(NamedTuple):
    """Readings with their key columns and source metadata."""

    rows: DataFrame
    ids: tuple[str, ...] = (ROW_ID,)
    path: str = "unknown"
    exports: ExportLoadResult | None = None


def backup_path(path: str) -> str:
    """Return a source's backup path: the same folder and name, with the backup prefix."""
    folder, separator, name = path.rstrip("/").rpartition("/")
    return f"{folder}{separator}{BACKUP_PREFIX}{name}"


def resolve_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, falling back to its backup if it does not exist."""
    backup = backup_path(path)
    if files.exists(spark, path):
        return files.qualify_path(spark, path)
    if not files.exists(spark, backup):
        raise FileNotFoundError(f"Neither {path} nor its backup {backup} exists")
    log.warning("%s is absent; reading its backup %s", path, backup)
    return files.qualify_path(spark, backup)


def open_source(
    spark: SparkSession, source: Source | None, config: Config, labelled: bool = True
) -> Dataset:
    """Load a source and validate its required columns, including the label only if ``labelled``."""
    if source is None or not source.path:
        raise ValueError("No data source with a path is configured")
    if source.type not in ("csv", "parquet"):
        raise NotImplementedError(f"Sources of type {source.type!r} are not supported")
    path = resolve_path(spark, source.path)
    if source.type == "csv":
        lines = read_lines(spark, path).withColumn(
            "file_path", _source_relative_path(path, "file_path")
        )
        return load_readings_from_lines(lines, path, config, labelled)
    df = spark.read.parquet(path).drop(APPEND_ID)
    require_columns(df, _get_required_columns(config, labelled))
    if ROW_ID in df.columns:
        return Dataset(df, (ROW_ID,), path)
    if not set(LINE_ID) <= set(df.columns):
        key_exprs = (
            _source_relative_path(path, "_metadata.file_path"),
            F.col("_metadata.row_index"),
        )
        df = df.withColumns(dict(zip(LINE_ID, key_exprs)))
    return Dataset(df, LINE_ID, path)


def _source_relative_path(source_path: str, path_column: str) -> Column:
    """Make paths relative to the source's parent, so moving a source preserves its data split."""
    parent_depth = len([part for part in source_path.split("/") if part]) - 1
    return F.regexp_replace(path_column, rf"\A(?:[^/]++/++){{{parent_depth}}}", "")


def load_readings_from_lines(
    lines: DataFrame, path: str, config: Config, labelled: bool = True
) -> Dataset:
    """Load CSV lines as readings. Raise ``MissingColumnsError`` if no file has all required columns.

    The result includes only the columns present in at least one loaded file.
    """
    required_columns = _get_required_columns(config, labelled)
    schema = _build_csv_schema(config)
    exports = load_exports(lines, required_columns, schema)
    is_loaded = F.col("status") == "loaded"
    missing_required = F.when(F.col("status") == "rejected", F.col("missing_columns"))
    known_columns = F.array_intersect(
        "header", F.lit([export_name(name) for name in schema.names])
    )
    n_loaded, fewest_missing, *presence_flags = exports.files.agg(
        F.count_if(is_loaded),
        F.min_by(missing_required, F.array_size(missing_required)),
        *[
            F.bool_or(is_loaded & F.array_contains("header", export_name(c)))
            for c in schema.names
        ],
        F.bool_or(is_loaded & (F.array_size("header") > F.array_size(known_columns))),
    ).first()
    if not n_loaded:
        raise MissingColumnsError(
            fewest_missing or [export_name(name) for name in required_columns]
        )
    columns = [*schema.names, EXTRA_FIELDS]
    absent_columns = [
        name for name, is_present in zip(columns, presence_flags) if not is_present
    ]
    return Dataset(exports.readings.drop(*absent_columns), LINE_ID, path, exports)


def _get_required_columns(config: Config, labelled: bool) -> Sequence[str]:
    return [
        name
        for name in config.validation.required_columns
        if labelled or name != config.label
    ]


def _build_csv_schema(config: Config) -> StructType:
    """Extend the standard reading schema with any other columns referenced in the config."""
    settings = config.preprocessing
    numeric_columns = [
        *settings.features.measures,
        *config.validation.ranges,
        *settings.outlier_quantiles,
    ]
    extra_types = dict.fromkeys(
        [config.label, *config.validation.required_columns], StringType()
    )
    extra_types |= {
        c: DoubleType()
        for c in numeric_columns
        if c not in feature_names(settings.features)
    }
    extra_types = {
        name: dtype
        for name, dtype in extra_types.items()
        if name not in READING_VALUES.names
    }
    return StructType([*READING_VALUES.fields, *nullable_struct(**extra_types).fields])
