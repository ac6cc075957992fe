"""Ingestion jobs: load CSV exports, validate readings and requests, and upsert readings."""

import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hivegauge.config import REQUIRED_COLUMNS, Validation
from hivegauge.functions.values import nan_to_null
from hivegauge.operators.fingerprint import content_hash
from hivegauge.operators.impute import column_stats_aggregates, parse_column_stats
from hivegauge.operators.quality import (
    applicable_ranges,
    violation_counts,
    out_of_range_examples,
    require_columns,
)
from hivegauge.persistence.tables import (
    KeyedTable,
    append_idempotent,
    partition_by_day,
    read_appended,
)
from hivegauge.persistence.workspace import new_scratch_path, materialize
from hivegauge.schema import (
    EXTRA_FIELDS,
    LINE_ID,
    MEASURES,
    ROW_ID,
    SENSOR,
    SENSOR_TIME,
    export_name,
)
from hivegauge.session import run_concurrently
from hivegauge.sources.csv_exports import (
    ExportLoadResult,
    load_exports,
    profile_exports,
)
from hivegauge.sources.readings import Dataset
from hivegauge.sources.requests import parse_requests

log = logging.getLogger(__name__)

READING_KEY_COLUMNS = (SENSOR, SENSOR_TIME)

# These limits only apply to logging; the files and profiles tables hold the full results.
_MAX_LOGGED_FILES = 10
_MAX_LOGGED_COLUMNS = 100


def store_exports(
    exports: ExportLoadResult, output_dir: str, batch_id: str = ""
) -> None:
    """Append idempotently to the ``readings``, ``quarantine`` and ``files`` tables."""
    run_concurrently(
        exports.files.sparkSession,
        lambda: append_idempotent(
            exports.readings, f"{output_dir}/readings", LINE_ID, batch_id
        ),
        lambda: _store_quarantine(
            exports.quarantine, f"{output_dir}/quarantine", batch_id
        ),
        lambda: _store_files(exports.files, f"{output_dir}/files", batch_id),
    )


def _store_quarantine(malformed_df: DataFrame, table_path: str, batch_id: str) -> None:
    append_idempotent(malformed_df, table_path, LINE_ID, batch_id)
    if n_lines := read_appended(
        malformed_df.sparkSession, table_path, batch_id
    ).count():
        log.warning("%d broken lines are quarantined in %s", n_lines, table_path)


def _store_files(files_df: DataFrame, table_path: str, batch_id: str) -> None:
    append_idempotent(files_df, table_path, ["file_path", "status"], batch_id)
    is_skipped = ~F.col("status").isin("loaded", "superseded")
    is_fallback = (F.col("status") == "loaded") & F.col("is_backup")
    flagged = (
        files_df.filter(is_skipped | is_fallback)
        .orderBy("file_path")
        .take(_MAX_LOGGED_FILES + 1)
    )
    for file in flagged[:_MAX_LOGGED_FILES]:
        if file.status == "rejected":
            log.warning("Skipped %s: it lacks %s", file.file_path, file.missing_columns)
        elif file.status != "loaded":
            log.warning(
                "Skipped %s: it is %s", file.file_path, file.status.replace("_", " ")
            )
        else:
            log.warning(
                "Loaded the backup %s in place of its absent original", file.file_path
            )
    if len(flagged) > _MAX_LOGGED_FILES:
        log.warning(
            "More files were skipped or read from backups; all are listed in %s",
            table_path,
        )


def run_export_load(
    lines_df: DataFrame,
    output_dir: str,
    required_columns: Sequence[str] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Load CSV lines into the tables under ``output_dir`` and return all stored readings.

    Lines are deduplicated by path and line number, so files may be added or appended to but must
    not be edited.
    """
    store_exports(load_exports(lines_df, required_columns), output_dir)
    return read_appended(lines_df.sparkSession, f"{output_dir}/readings")


def run_export_check(
    lines_df: DataFrame, output_dir: str, rules: Validation
) -> DataFrame:
    """Load CSV lines like ``run_export_load`` and validate every column of each loaded file.

    Returns the file profiles. The ``profiles`` table keeps one row per file path and content hash.
    Violations are logged as warnings and do not cause rows to be dropped.
    """
    exports = load_exports(lines_df, rules.required_columns)
    profiles_df, _ = run_concurrently(
        lines_df.sparkSession,
        lambda: materialize(profile_exports(lines_df, exports.files, rules.ranges)),
        lambda: store_exports(exports, output_dir),
    )
    append_idempotent(
        profiles_df, f"{output_dir}/profiles", ["file_path", "content_hash"]
    )

    column_stats = F.arrays_zip("column_names", "null_counts", "range_counts")
    column_stats_df = profiles_df.select(F.inline(column_stats)).toDF(
        "name", "n_null", "n_outside"
    )
    is_unchecked = F.col("name").isin(*map(export_name, rules.ranges)) & F.isnull(
        "n_outside"
    )
    agg_exprs = F.sum("n_null"), F.sum("n_outside"), F.count_if(is_unchecked)
    totals_df = column_stats_df.groupBy("name").agg(
        F.count("*").alias("n_files"), *agg_exprs
    )
    most_common_columns = totals_df.orderBy(F.desc("n_files"), "name").take(
        _MAX_LOGGED_COLUMNS
    )
    for name, _, n_null, n_out_of_range, n_unchecked in most_common_columns:
        if n_null and rules.check_nulls:
            log.warning("%s has %d null values", name, n_null)
        if n_out_of_range:
            log.warning("%s has %d values out of range", name, n_out_of_range)
        if n_unchecked:
            log.warning(
                "Skipped the range check of %s in %d files: not numeric",
                name,
                n_unchecked,
            )
    return profiles_df


def stage_dataset(dataset: Dataset, reports: str | None = None) -> Dataset:
    """Materialize a CSV dataset in scratch storage so that it is parsed only once.

    Malformed lines and file statuses are appended to the ``quarantine`` and ``files`` tables under
    ``reports``. Non-CSV datasets are returned unchanged.
    """
    spark = dataset.rows.sparkSession
    exports = dataset.exports
    if exports is None:
        return dataset
    reports = reports or new_scratch_path(spark, "input")
    staged_df, _, _ = run_concurrently(
        spark,
        lambda: materialize(dataset.rows),
        lambda: _store_quarantine(
            exports.quarantine, f"{reports}/quarantine", dataset.path
        ),
        lambda: _store_files(exports.files, f"{reports}/files", dataset.path),
    )
    return dataset._replace(rows=staged_df, exports=None)


class DatasetProfile:
    """A dataset's content hash, violation counts and measure statistics, computed in one scan."""

    def __init__(
        self, dataset: Dataset, rules: Validation, measures: Sequence[str] = ()
    ):
        df = dataset.rows
        require_columns(df, rules.required_columns)
        self._dataset = dataset
        self._check_nulls = rules.check_nulls
        self._ranges = applicable_ranges(df, rules.ranges)
        measures = [name for name in measures if name in df.columns]
        self._figures = df.agg(
            # Exclude the path so that renaming a file does not change the content hash.
            content_hash(df.drop("file_path")).alias("fingerprint"),
            violation_counts(
                df.drop(EXTRA_FIELDS), rules.check_nulls, self._ranges
            ).alias("faults"),
            *column_stats_aggregates(df, measures),
        ).first()
        self.census = parse_column_stats(self._figures, measures)

    def report(self) -> dict[str, Any]:
        """Log warnings for nulls and out-of-range values and return the data quality report."""
        df, id_columns, path, _ = self._dataset
        n_total = self.census.n_rows
        fingerprint = self._figures.fingerprint
        log.info("%s has %d rows and the content hash %s", path, n_total, fingerprint)
        violations = [
            violation for violation in self._figures.faults if violation.n_rows
        ]
        if self._check_nulls and EXTRA_FIELDS in df.columns:
            violations += _count_extra_field_nulls(df).collect()
        violated_ranges = {
            name: self._ranges[name]
            for name, check, _ in violations
            if check == "range"
        }
        example_rows = (
            out_of_range_examples(df, violated_ranges, id_columns).collect()
            if violated_ranges
            else []
        )
        examples_by_check = {
            (row.column_name, row.check_name): row.examples for row in example_rows
        }

        findings = []
        for violation in sorted(violations):
            (column, check, n_rows), examples = violation, examples_by_check.get(
                violation[:2], []
            )
            if check == "null":
                log.warning("%s has %d null values", column, n_rows)
            else:
                log.warning(
                    "%s has %d values out of range, such as %s",
                    column,
                    n_rows,
                    examples,
                )
            findings.append(
                violation.asDict() | {"share": n_rows / n_total, "examples": examples}
            )
        return {
            "path": path,
            "n_rows": n_total,
            "fingerprint": fingerprint,
            "findings": findings,
        }


def _count_extra_field_nulls(df: DataFrame) -> DataFrame:
    """Return the null count of each CSV column that is not in the schema and contains nulls."""
    counts_df = (
        df.select(F.inline(EXTRA_FIELDS))
        .filter(F.isnull("value"))
        .groupBy("name")
        .count()
    )
    return counts_df.selectExpr(
        "name AS column_name", "'null' AS check_name", "count AS n_rows"
    )


def profile_dataset(dataset: Dataset, rules: Validation) -> dict[str, Any]:
    """Hash a dataset, warn about nulls and out-of-range values, and return the quality report."""
    return DatasetProfile(dataset, rules).report()


def run_request_validation(requests_df: DataFrame, output_dir: str) -> DataFrame:
    """Deduplicate and validate requests, write them to a new ``output_dir`` and return the table.

    Rejected requests are stored with their ``body`` and ``errors`` in partition ``valid=false``.
    """
    parsed_df = parse_requests(requests_df.select("request_id", "body").distinct())
    result_df = parsed_df.withColumn("body", F.when(~F.col("valid"), F.col("body")))
    return materialize(result_df, output_dir, partition_by=["valid"]).select(
        *result_df.columns
    )


def get_merged_readings_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Return the table in which ``merge_export`` keeps the latest version of each reading."""
    path = f"{base_dir}/readings"
    partitioning = partition_by_day(SENSOR_TIME)
    return KeyedTable(
        spark, path, READING_KEY_COLUMNS, summed=["n_versions"], part=partitioning
    )


def merge_export(export_df: DataFrame, export_id: str, base_dir: str) -> None:
    """Upsert an export's readings by sensor and timestamp. Idempotent per ``export_id``.

    Later exports overwrite earlier ones, and within an export the highest ``row_id`` is kept.
    Updates replace the entire reading. Rows with a null sensor or timestamp go to ``quarantine``.
    """
    has_key = F.isnotnull(SENSOR) & F.isnotnull(SENSOR_TIME)
    source_col = F.lit(export_id).alias("source")
    missing_key_df = export_df.filter(~has_key).select("*", source_col)
    value_columns = [
        column
        for column in export_df.columns
        if column not in (*READING_KEY_COLUMNS, ROW_ID)
    ]
    latest_df = (
        export_df.filter(has_key)
        .withColumns(
            {
                column: nan_to_null(column)
                for column in value_columns
                if column in MEASURES
            }
        )
        .groupBy(*READING_KEY_COLUMNS)
        .agg(
            F.max_by(F.struct(*value_columns), ROW_ID).alias("winner"),
            F.max(ROW_ID).alias(ROW_ID),
            F.count("*").alias("n_versions"),
        )
        .select(*READING_KEY_COLUMNS, "winner.*", source_col, ROW_ID, "n_versions")
    )
    run_concurrently(
        export_df.sparkSession,
        lambda: append_idempotent(
            missing_key_df, f"{base_dir}/quarantine", [ROW_ID], export_id
        ),
        lambda: get_merged_readings_table(export_df.sparkSession, base_dir).upsert(
            latest_df, export_id
        ),
    )
