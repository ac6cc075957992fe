"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the ``documents`` schema. ``labels`` and ``benchmark`` come from ``sf_dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hivegauge.llm.decontamination import drop_contaminated
from hivegauge.llm.line_dedup import drop_boilerplate_lines
from hivegauge.llm.near_dedup import NearDedupConfig, drop_near_duplicates
from hivegauge.llm.packing import pack_documents
from hivegauge.llm.quality import drop_low_quality
from hivegauge.llm.queries import PACKING_TOKENIZER, read_corpus_table, document_address
from hivegauge.llm.rows import unpack_rows, pack_row
from hivegauge.llm.tokens import get_tokenizer_path
from hivegauge.persistence.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts."""
    return drop_low_quality(
        docs, read_corpus_table(spark, sf_dir, "labels"), document_address()
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines. Rows are kept even if their text becomes empty."""
    cleaned_df = drop_boilerplate_lines(
        docs.select("doc_id", "source", "text", pack_row())
    )
    return unpack_rows(
        cleaned_df, {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest ``doc_id`` per cluster.

    Texts without words are never treated as duplicates.
    """
    return drop_near_duplicates(docs, NearDedupConfig(shingle_words=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per chunk with its token IDs and position.

    An empty text yields a single end-of-text token.
    """
    return pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER), capacity=2048, end_id=0
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``; an empty table yields an empty result.

    Each stage's output is materialized in the session's shared directory, so losing an executor
    does not force earlier stages to be recomputed.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
