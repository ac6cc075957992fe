"""Incrementally ingest CSV exports from a landing folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hivegauge.config import REQUIRED_COLUMNS
from hivegauge.jobs.ingest import store_exports
from hivegauge.persistence import files
from hivegauge.persistence.tables import read_appended
from hivegauge.schema import SENSOR, SENSOR_TIME
from hivegauge.sources.csv_exports import (
    SKIPPED,
    is_backup,
    load_exports,
    number_lines,
    filter_csv_files,
    skipped_files,
    with_file_metadata,
)
from hivegauge.streaming.runtime import FILE_SOURCE_OPTIONS, for_each_batch

# Key in the ``file_path`` column's metadata that holds the stream's source folder.
_WATCHED_FOLDER_COLUMN = "watched_folder"


def read_csv_lines_stream(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the lines of CSV files arriving under ``folder``. Files must be added atomically."""
    reader = spark.readStream.options(
        **FILE_SOURCE_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    lines = with_file_metadata(filter_csv_files(reader.text(folder)))
    return lines.withMetadata("file_path", {_WATCHED_FOLDER_COLUMN: folder})


def stream_exports(
    lines: DataFrame,
    output: str,
    trigger_interval: str | None = None,
    required_columns: Sequence[str] = REQUIRED_COLUMNS,
) -> StreamingQuery:
    """Load each new file once into the ``readings``, ``quarantine`` and ``files`` tables.

    ``lines`` comes from ``read_csv_lines_stream``, or is a stream of numbered lines in which each
    file arrives within one micro-batch. Backups are ignored because the original may arrive later.
    Skipped files in a watched folder are recorded with their skip reason in the next micro-batch.
    """
    folder = lines.schema["file_path"].metadata.get(_WATCHED_FOLDER_COLUMN)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        numbered_lines = (
            batch_df if "line_no" in batch_df.columns else number_lines(batch_df)
        )
        if folder:
            unrecorded = _get_unrecorded_skipped_files(
                skipped_files(batch_df.sparkSession, folder), f"{output}/files"
            )
            numbered_lines = numbered_lines.unionByName(
                unrecorded, allowMissingColumns=True
            )
        store_exports(
            load_exports(numbered_lines, required_columns), output, f"batch {batch_id}"
        )

    return for_each_batch(
        lines.filter(~is_backup(F.col("file_path"))),
        process_batch,
        output,
        trigger_interval,
    )


def _get_unrecorded_skipped_files(skipped: DataFrame, table_path: str) -> DataFrame:
    spark = skipped.sparkSession
    if skipped.isEmpty() or not files.exists(spark, table_path):
        return skipped
    recorded = spark.read.schema("file_path string, status string").parquet(table_path)
    return skipped.subtract(
        recorded.select("file_path", F.col("status").alias(SKIPPED))
    )


def summarize_ingested_files(spark: SparkSession, output: str) -> DataFrame:
    """Compute per-file ingestion statistics from the tables stored under ``output``."""
    reading_stats = (
        read_appended(spark, f"{output}/readings")
        .groupBy("file_path")
        .agg(
            F.count("*").alias("n_loaded"),
            F.count_if(F.isnull(SENSOR)).alias("n_without_sensor"),
            F.max(SENSOR_TIME).alias("last_timestamp"),
        )
    )
    quarantine_counts = (
        read_appended(spark, f"{output}/quarantine").groupBy("file_path").count()
    )
    return (
        read_appended(spark, f"{output}/files")
        .join(reading_stats, "file_path", "left")
        .join(quarantine_counts, "file_path", "left")
        .select(
            "file_path",
            "status",
            F.zeroifnull("n_loaded").alias("n_loaded"),
            F.zeroifnull("count").alias("n_quarantined"),
            F.zeroifnull("n_without_sensor").alias("n_without_sensor"),
            "last_timestamp",
        )
    )
