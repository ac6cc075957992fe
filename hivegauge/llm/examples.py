"""Bounded, deterministic sampling of labelled texts for classifier training."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hivegauge.llm.rows import text_or_empty
from hivegauge.persistence.workspace import materialize, create_small_dataframe


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample ``hash``, ``label`` and full ``text``, up to ``max_rows`` and ``max_bytes`` per label.

    Texts are selected in hash order, so the sample does not depend on partitioning. Duplicate texts
    count once. Null labels, empty texts and texts that exceed the remaining byte budget are
    skipped.
    """
    texts = docs.select("doc_id", text_or_empty()).withColumn(
        "hash", F.xxhash64("text")
    )
    sizes = texts.select("doc_id", "hash", F.octet_length("text").alias("size")).filter(
        "size > 0"
    )
    labelled = sizes.join(get_valid_labels(labels, label_col), "doc_id")
    candidates = materialize(labelled.drop("doc_id").distinct())
    selected = []
    for label in (0, 1):
        remaining_bytes = max_bytes
        for row in (
            candidates.filter(F.col("label") == label).sort("hash").take(max_rows)
        ):
            if row.size <= remaining_bytes:
                remaining_bytes -= row.size
                selected.append(row.asDict())
    sample_keys = F.broadcast(
        create_small_dataframe(
            docs.sparkSession, selected, "hash long, size int, label int"
        )
    )
    return texts.join(sample_keys, "hash").select("hash", "label", "text").distinct()


def collect_examples(examples: DataFrame) -> pa.Table:
    """Collect the sample, or rows derived from it, into an Arrow table in deterministic order."""
    return examples.toArrow().sort_by([("hash", "ascending"), ("label", "ascending")])


def get_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping non-0/1 values and conflicting labels."""
    value = F.col(label_col).try_cast("double")
    binary_labels = labels.filter(value.isin(0, 1)).select(
        "doc_id", value.cast("int").alias("label")
    )
    bounds = binary_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("most")
    )
    return bounds.filter("label = most").drop("most")
