"""Load CSV exports through a DataFrame of lines: ``file_path``, ``line_no`` and ``line``.

Headers vary by file, so Spark's CSV reader, which applies one column order to all files, cannot be
used. Instead, headers are extracted into one row per file and joined back to the lines, so a large
file is still parsed in parallel, with one task per block.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hivegauge.config import REQUIRED_COLUMNS, Intervals
from hivegauge.functions import text
from hivegauge.functions.values import once, build_struct
from hivegauge.operators.fingerprint import content_hash
from hivegauge.operators.skew import lookup_join
from hivegauge.persistence import files
from hivegauge.persistence.workspace import (
    checkpoint,
    materialize,
    create_small_dataframe,
)
from hivegauge.schema import EXTRA_FIELDS, LINE_ID, READING_VALUES, SIGNAL, export_name

BACKUP_PREFIX = "backup_"

# Column holding the skip reason. Each skipped file has a single row with a null line.
SKIPPED = "skipped"

_EXPORT_NAME_PATTERN = r"(?i)\.csv(?-i:\.gz|\.bz2)?$"


class ExportLoadResult(NamedTuple):
    """The status of every file, with loaded files' data lines split into readings and quarantine."""

    files: DataFrame
    readings: DataFrame
    quarantine: DataFrame


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a file, or of all CSV files under a folder, and append ``skipped_files``."""
    text_df = spark.read.option("recursiveFileLookup", "true").text(path)
    lines = with_file_metadata(
        text_df if files.is_file(spark, path) else filter_csv_files(text_df)
    )
    return number_lines(lines).unionByName(
        skipped_files(spark, path), allowMissingColumns=True
    )


def filter_csv_files(text_df: DataFrame) -> DataFrame:
    """Scan only files ending in ``.csv`` (case-insensitive) plus an optional ``.gz`` or ``.bz2``."""
    return text_df.filter(F.col("_metadata.file_name").rlike(_EXPORT_NAME_PATTERN))


def skipped_files(spark: SparkSession, path: str) -> DataFrame:
    """List files that yield no lines, with the reason: ``hidden``, ``not_csv`` or ``empty``.

    Spark neither reads nor lists files and folders whose names mark them as hidden or still being
    copied, so this walks the folder directly and applies the same rules as Spark.
    """

    def get_skip_reason(path_parts: list[str], size: int) -> str | None:
        if any(re.search(r"^\.|^_[^=]*$|\._COPYING_$", part) for part in path_parts):
            return "hidden"
        if path_parts and not re.search(_EXPORT_NAME_PATTERN, path_parts[-1]):
            return "not_csv"
        return None if size else "empty"

    entries = (
        {"file_path": uri, SKIPPED: get_skip_reason(*rest)}
        for uri, *rest in files.walk(spark, path)
    )
    skipped = (entry for entry in entries if entry[SKIPPED])
    return create_small_dataframe(spark, skipped, f"file_path string, {SKIPPED} string")


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the file path and block offset to each line of a batch or streaming text source."""
    return text_df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"),
    )


def number_lines(df: DataFrame) -> DataFrame:
    """Add 1-based per-file line numbers to ``with_file_metadata`` output without sorting lines."""
    block_keys = ["file_path", "block_start"]
    lines = materialize(df.withColumn("position", F.monotonically_increasing_id()))
    cumulative_window = Window.partitionBy("file_path").orderBy("block_start")
    offsets = (
        lines.groupBy(*block_keys)
        .agg(F.count("*").alias("n"), F.max("position").alias("last"))
        .select(
            *block_keys,
            (F.sum("n").over(cumulative_window) - F.col("last")).alias("shift"),
        )
    )
    return lookup_join(
        lines, checkpoint(offsets), block_keys, ["position"], "inner"
    ).select("file_path", (F.col("position") + F.col("shift")).alias("line_no"), "line")


def is_backup(path: Column) -> Column:
    return text.file_name(path).startswith(BACKUP_PREFIX)


def _source_path(path: Column) -> Column:
    """Strip the backup prefix from the file name, if present."""
    return F.regexp_replace(path, rf"(\A|/){BACKUP_PREFIX}(?=[^/]*\z)", "$1")


def _parse_headers(lines: DataFrame, required_columns: Sequence[str] = ()) -> DataFrame:
    """Return one row per file with its header, missing required columns and data line count.

    Spark falls back to sort-based aggregation for strings, so only numeric values are aggregated
    and the header lines are retrieved with a join.
    """
    file_stats = lines.groupBy("file_path").agg(
        F.min("line_no").alias("line_no"),
        F.count_if(F.col("line") != "").alias("n_lines"),
    )
    header_lines = lookup_join(
        lines, checkpoint(file_stats), LINE_ID, ["line_no"], "inner"
    )
    expected = F.array(*[F.lit(export_name(name)) for name in required_columns]).cast(
        "array<string>"
    )
    return header_lines.select(
        "file_path",
        F.col("line_no").alias("header_no"),
        text.header_names(F.col("line")).alias("header"),
        (F.col("n_lines") - (F.col("line") != "").cast("int")).alias("n_lines"),
    ).withColumn("missing_columns", F.array_except(expected, "header"))


def resolve_sources(
    lines: DataFrame, required_columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Resolve each source to its original file or backup, and report that file's header checks."""
    headers = checkpoint(_parse_headers(lines, required_columns))
    path = F.col("file_path")
    source_path = F.col("source_path")
    # A file is a candidate for its own path and the path it backs up. Only the latter is a source.
    candidates = headers.withColumn(
        "source_path", F.explode(F.array(path, _source_path(path)))
    )
    file_info = F.struct(
        path.alias("used_path"),
        (path != source_path).alias("used_backup"),
        "missing_columns",
        F.array_contains("header", SIGNAL).alias("has_signal"),
        "n_lines",
    )
    return (
        candidates.groupBy("source_path")
        .agg(
            F.min_by(file_info, path != source_path).alias("used"),
            F.bool_or(source_path == _source_path(path)).alias("is_source"),
        )
        .filter("is_source")
        .select("source_path", "used.*")
    )


def _data_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the non-empty lines after each header, inner-joined to their file's layout."""
    non_empty_lines = lines.select(*LINE_ID, "line").filter(F.col("line") != "")
    with_layout = lookup_join(
        non_empty_lines, layouts, ["file_path"], ["line_no"], "inner"
    )
    return with_layout.filter(F.col("line_no") > F.col("header_no"))


def _parse_records(data_lines: DataFrame) -> DataFrame:
    """Split each line into ``fields`` and set ``reason`` if the line is malformed."""
    reason = F.when(F.col("fields").isNull(), "broken_quoting").when(
        F.array_size("fields") > F.col("width"), "too_many_fields"
    )
    return data_lines.withColumn(
        "fields", once(text.split_csv_fields(F.col("line")))
    ).withColumn("reason", reason)


def _explode_fields(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Explode well-formed lines into rows of 1-based field ``position`` and nullable ``value``."""
    layouts = headers.select(
        "file_path", "header_no", F.array_size("header").alias("width")
    )
    position = F.explode(F.sequence(F.lit(1), "width")).alias("position")
    return (
        _parse_records(_data_lines(lines, layouts))
        .filter(F.col("reason").isNull())
        .select("file_path", "fields", F.xxhash64("line").alias("line_hash"), position)
        .withColumn("value", text.unquote(F.try_element_at("fields", "position")))
        .withColumn("value", text.unless_null_token(F.col("value")))
    )


def _explode_headers(headers: DataFrame) -> DataFrame:
    columns = headers.select(
        "file_path", F.posexplode("header").alias("position", "column_name")
    )
    return columns.withColumn("position", F.col("position") + 1)


def _extra_columns(schema: StructType) -> Column:
    """Return the ``name`` and index (``at``) of each header field not mapped to a schema column."""
    mapped_indexes = F.array(
        *[F.array_position("header", export_name(name)) - 1 for name in schema.names]
    )
    fields = F.transform(
        "header", lambda name, index: build_struct(name=name, at=index)
    )
    return F.filter(
        fields, lambda field: ~F.array_contains(mapped_indexes, field["at"])
    )


def load_exports(
    lines: DataFrame,
    required_columns: Sequence[str] = REQUIRED_COLUMNS,
    schema: StructType = READING_VALUES,
) -> ExportLoadResult:
    """Parse the lines of all usable files into typed readings.

    A backup is ``superseded`` if its original is present, a file is ``rejected`` if its header lacks
    a required column, and the rest are ``loaded``. Lines with malformed quoting or too many fields
    are quarantined. Missing fields, null tokens and unparseable values become null. Fields not in
    the schema are kept as strings in ``extra_fields``. A skipped file's status is its skip reason.
    """
    headers = checkpoint(_parse_headers(lines, required_columns))
    originals = headers.select(F.col("file_path").alias("original"))
    path = F.col("file_path")
    status = (
        F.when(F.col("original") != path, "superseded")
        .when(F.array_size("missing_columns") > 0, "rejected")
        .otherwise("loaded")
    )
    classified_files = checkpoint(
        headers.join(originals, _source_path(path) == F.col("original"), "left")
        .withColumns({"status": status, "is_backup": is_backup(path)})
        .drop("original")
    )

    # Map each column to its field index in the file, or -1 if it is missing from the header.
    indexes = {
        name: F.array_position("header", export_name(name)) - 1 for name in schema.names
    }
    layouts = classified_files.filter(F.col("status") == "loaded").select(
        "file_path",
        "header_no",
        F.array_size("header").alias("width"),
        _extra_columns(schema).alias("extras"),
        *[index.cast("int").alias(f"{name}_at") for name, index in indexes.items()],
    )
    data_lines = _data_lines(lines, layouts)
    line = F.col("line")

    def extract_extra_field(field: Column) -> Column:
        value = text.unless_null_token(text.unquote(F.get("fields", field["at"])))
        return build_struct(name=field["name"], value=value)

    readings = (
        _parse_records(data_lines)
        .filter(F.col("reason").isNull())
        .select(
            *LINE_ID,
            *[F.get("fields", f"{name}_at").alias(name) for name in schema.names],
            F.transform("extras", extract_extra_field).alias(EXTRA_FIELDS),
        )
        .withColumns({name: text.unquote(F.col(name)) for name in schema.names})
        .withColumns({f.name: text.parse_as(F.col(f.name), f.dataType) for f in schema})
    )
    # Only lines with a quote or too many commas can be malformed, so avoid re-parsing the rest.
    has_extra_commas = F.expr("substring_index(line, ',', width)") != line
    quarantine_candidates = _parse_records(
        data_lines.filter(line.contains('"') | has_extra_commas)
    )
    file_statuses = classified_files
    if SKIPPED in lines.columns:
        skipped = lines.select("file_path", F.col(SKIPPED).alias("status")).dropna()
        file_statuses = file_statuses.unionByName(skipped, allowMissingColumns=True)
    malformed = quarantine_candidates.filter(F.col("reason").isNotNull())
    return ExportLoadResult(
        file_statuses, readings, malformed.select(*LINE_ID, "reason", "line")
    )


def profile_exports(
    lines: DataFrame,
    file_statuses: DataFrame,
    ranges: Intervals,
    schema: StructType = READING_VALUES,
) -> DataFrame:
    """Compute the shape, content hash, null counts and out-of-range counts of each loaded file.

    The counts are arrays with one entry per header field. An out-of-range count is null if no range
    applies, or if unparseable values show that the column is not numeric.
    """
    headers = file_statuses.filter(F.col("status") == "loaded")
    value = F.col("value")
    cells = _explode_fields(lines, headers).withColumn(
        "number", text.parse_decimal(value)
    )
    out_of_range_counts = [
        F.count_if(~F.col("number").between(*bounds)) for bounds in ranges.values()
    ]
    counts = cells.groupBy("file_path", "position").agg(
        F.count("*").alias("n_rows"),
        F.count_if(value.isNull()).alias("n_null"),
        (F.count(value) - F.count("number")).alias("n_unreadable"),
        F.array(*out_of_range_counts).alias("outside"),
        content_hash(cells.select("line_hash", "value")).alias("hash"),
    )
    range_columns = F.lit([export_name(name) for name in ranges]).cast("array<string>")

    def get_out_of_range_count(stats: Column) -> Column:
        name = stats["column_name"]
        range_index = F.array_position(range_columns, name).cast("int") - 1
        is_first_occurrence = (
            F.array_position("column_names", name) == stats["position"]
        )
        range_applies = (
            (range_index >= 0) & is_first_occurrence & (stats["n_unreadable"] == 0)
        )
        return F.when(range_applies, F.zeroifnull(F.get(stats["outside"], range_index)))

    column_stats = (
        _explode_headers(headers)
        .join(counts, ["file_path", "position"], "left")
        .fillna(0)
    )
    sorted_stats = F.sort_array(
        F.collect_list(F.struct(*column_stats.columns[1:]))
    ).alias("columns")
    return (
        column_stats.groupBy("file_path")
        .agg(F.max("n_rows").alias("n_rows"), sorted_stats)
        .withColumns(
            dict.fromkeys(["header", "column_names"], F.col("columns.column_name"))
        )
        .select(
            "file_path",
            "n_rows",
            "column_names",
            _extra_columns(schema)["name"].alias("extra_columns"),
            F.col("columns.n_null").alias("null_counts"),
            F.transform("columns", get_out_of_range_count).alias("range_counts"),
            F.sha2(F.to_json(F.array("header", "columns.hash")), 256).alias(
                "content_hash"
            ),
        )
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the type of each column in each file: ``integer``, ``float`` or ``text``.

    Any non-numeric value makes a column text, and any null promotes an integer column to float.
    """
    headers = checkpoint(_parse_headers(lines))
    value = F.col("value")
    counts = (
        _explode_fields(lines, headers)
        .groupBy("file_path", "position")
        .agg(
            F.count(value).alias("n_values"),
            F.count_if(value.isNull()).alias("n_null"),
            F.count_if(~text.is_decimal(value)).alias("n_unreadable"),
            F.count_if(text.is_integer(value)).alias("n_integers"),
        )
    )
    n_rows = F.col("n_values") + F.col("n_null")
    inferred_type = (
        F.when((F.col("n_unreadable") > 0) | (n_rows == 0), "text")
        .when(F.col("n_integers") == n_rows, "integer")
        .otherwise("float")
    )
    return (
        _explode_headers(headers)
        .join(counts, ["file_path", "position"], "left")
        .fillna(0)
        .withColumn("inferred_type", inferred_type)
        .drop("n_integers")
    )
