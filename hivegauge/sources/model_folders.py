"""Read model folders from legacy single-machine runs as ``file_path`` and ``content`` rows.

Each folder contains ``NAME.model`` binaries, a ``NAME_metadata.json`` sidecar for each, and one
``preprocessor_state.json`` with all fitted parameters.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hivegauge.functions import json_values as json
from hivegauge.functions.text import file_name, get_parent_dir
from hivegauge.functions.values import once, build_struct
from hivegauge.schema import RUN_SCORES

MODEL_SUFFIX = ".model"
METADATA_SUFFIX = "_metadata.json"
STATE_FILENAME = "preprocessor_state.json"


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List a file, or all files under a folder. Content is read only for JSON files."""
    all_files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    file_path = F.col("path").alias("file_path")
    is_json = F.col("path").endswith(".json")
    json_files = all_files.filter(is_json).select(
        file_path, F.col("content").cast("string")
    )
    return json_files.unionByName(
        all_files.filter(~is_json).select(file_path), allowMissingColumns=True
    )


def saved_models(listing: DataFrame) -> DataFrame:
    """Return one row per model file with its metadata. Missing or wrongly typed fields are null."""
    path = F.col("file_path")
    document = F.col("document")
    stem = F.left(path, F.length(path) - len(METADATA_SUFFIX))
    features = F.transform(
        json.as_list(json.member(document, "trained_features")), json.as_string
    )
    metadata = (
        listing.filter(path.endswith(METADATA_SUFFIX))
        .withColumn("content", json.deduplicate_json_keys(F.col("content")))
        .withColumn("document", once(json.parse_object(F.col("content"))))
        .select(
            F.concat(stem, F.lit(MODEL_SUFFIX)).alias("model_path"),
            F.when(document.isNull(), "unreadable")
            .otherwise("ok")
            .alias("metadata_status"),
            json.as_string(json.member(document, "model_version")).alias(
                "model_version"
            ),
            features.alias("features"),
            _parse_metrics(json.member(document, "metrics")).alias("metrics"),
        )
    )
    models = listing.filter(path.endswith(MODEL_SUFFIX)).select(
        path.alias("model_path")
    )
    return models.join(metadata, "model_path", "left").fillna(
        {"metadata_status": "absent"}
    )


def _parse_metrics(document: Column) -> Column:
    confusion_matrix = json.member(document, "val_confusion_matrix")
    importances = F.transform(
        F.map_entries(json.as_map(json.member(document, "feature_importances"))),
        lambda entry: build_struct(
            feature=entry["key"], importance=json.as_number(entry["value"])
        ),
    )
    return build_struct(
        **{name: json.as_number(json.member(document, name)) for name in RUN_SCORES},
        val_confusion_matrix=confusion_matrix.try_cast("array<array<bigint>>"),
        feature_importances=importances,
    )


def latest_models(listing: DataFrame) -> DataFrame:
    """Return each folder's latest model by file name, and whether it is ready for scoring."""
    path = F.col("file_path")
    folders = listing.groupBy(get_parent_dir(path).alias("folder")).agg(
        F.count_if(path.endswith(MODEL_SUFFIX)).alias("n_models"),
        F.bool_or(file_name(path) == STATE_FILENAME).alias("has_state"),
    )
    n_features = F.array_size("features").alias("n_features")
    model = F.struct("model_path", "metadata_status", "model_version", n_features)
    latest_per_folder = (
        saved_models(listing)
        .groupBy(get_parent_dir(F.col("model_path")).alias("folder"))
        .agg(F.max(model).alias("model"))
    )
    return folders.join(latest_per_folder, "folder", "left").select(
        "folder",
        "n_models",
        "model.model_path",
        F.coalesce("model.metadata_status", F.lit("absent")).alias("metadata_status"),
        F.coalesce("model.model_version", F.lit("unknown")).alias("model_version"),
        "model.n_features",
        "has_state",
    )
