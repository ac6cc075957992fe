"""Ingestion queries for CSV exports, scoring requests and resent readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hivegauge.config import Validation
from hivegauge.jobs.ingest import (
    merge_export,
    get_merged_readings_table,
    run_export_check,
    run_export_load,
    run_request_validation,
)
from hivegauge.operators.fingerprint import file_fingerprints, table_fingerprint
from hivegauge.persistence.tables import read_table
from hivegauge.persistence.workspace import new_scratch_path
from hivegauge.schema import EXTRA_FIELDS
from hivegauge.sources.csv_exports import infer_types, load_exports, resolve_sources


def load_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all usable CSV exports and return the typed readings stored by the load job."""
    lines = read_table(spark, data_dir, "csv_lines")
    return run_export_load(lines, new_scratch_path(spark, "exports")).drop(EXTRA_FIELDS)


def validate_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each loaded file's shape, hash, nulls and out-of-range values.

    Columns outside the expected schema are also checked.
    """
    lines = read_table(spark, data_dir, "csv_lines")
    return run_export_check(lines, new_scratch_path(spark, "exports"), Validation())


def quarantined_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined lines with their rejection reason so that a site can fix them."""
    return load_exports(read_table(spark, data_dir, "csv_lines")).quarantine


def resolve_export_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each source's input file and report missing header columns before loading."""
    return resolve_sources(read_table(spark, data_dir, "csv_lines"))


def infer_export_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column types to find measures that contain non-numeric text."""
    return infer_types(read_table(spark, data_dir, "csv_lines"))


def export_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each CSV file to check whether backups and re-uploads have the same content."""
    return file_fingerprints(read_table(spark, data_dir, "csv_lines"))


def dataset_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute content hashes of the training and new readings to identify a run's input data."""
    train_fingerprint, new_fingerprint = (
        table_fingerprint(read_table(spark, data_dir, name)).withColumn(
            "dataset", F.lit(name)
        )
        for name in ("readings", "new_readings")
    )
    return train_fingerprint.union(new_fingerprint).select(
        "dataset", "n_rows", "fingerprint"
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated scoring requests with typed values if valid, or their invalid fields."""
    requests = read_table(spark, data_dir, "score_requests")
    return run_request_validation(requests, new_scratch_path(spark, "requests")).drop(
        "body"
    )


def merge_reading_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new readings into the stored readings, replacing resent or corrected records."""
    output_dir = new_scratch_path(spark, "merged")
    for name in ("readings", "new_readings"):
        merge_export(read_table(spark, data_dir, name), name, output_dir)
    return get_merged_readings_table(spark, output_dir).read()
