"""Queries that run each corpus operator with its standard settings, given ``(spark, data_dir)``.

The data directory contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages``
and ``embeddings``, which the queries read in full. When an operator returns long texts or token
ids, its query reports their size and a checksum so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hivegauge.llm.decontamination import flag_contamination
from hivegauge.llm.html_extraction import extract_main_text
from hivegauge.llm.line_dedup import drop_boilerplate_lines
from hivegauge.llm.near_dedup import NearDedupConfig, group_near_duplicates
from hivegauge.llm.packing import pack_documents
from hivegauge.llm.quality import score_quality
from hivegauge.llm.suffix_dedup import remove_repeated_passages
from hivegauge.llm.token_files import read_token_files, write_token_files
from hivegauge.llm.tokens import get_tokenizer_path
from hivegauge.llm.top_k import top_inner_products
from hivegauge.llm.toxicity import fit_toxicity, score_toxicity
from hivegauge.persistence.workspace import new_scratch_path

PACKING_TOKENIZER = "word_bpe_49k.json"
EXPORT_TOKENIZER = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def document_address() -> Column:
    """Build a synthetic URL (documents have none) with source as the host and lang as the path."""
    host, section = (F.coalesce(name, F.lit("")) for name in ("source", "lang"))
    return F.concat(F.lit("//"), host, F.lit("/"), section, F.lit("/"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items each document contains, verbatim or with substituted values."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; report counts and a kept-text digest."""
    deduped = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=50
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each chunk."""
    docs = read_corpus_table(spark, data_dir, "documents")
    chunks = pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER), capacity=2048, end_id=0
    )
    return _with_checksum(chunks)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 inner-product neighbours, among all embeddings, of every hundredth one."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return top_inner_products(
        vectors, vectors.filter("vec_id % 100 = 0"), k=10, scale=1024
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in more than 1% of the pages from the same source."""
    cleaned = drop_boilerplate_lines(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, based on text and site, and its keep flag."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = score_quality(docs, labels, document_address())
    return scored.select("doc_id", "evidence", "site_prior", "quality_score", "kept")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.8 over four-word shingles."""
    config = NearDedupConfig(shingle_words=4, threshold=0.8)
    return group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), config
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out 20% of the labels for evaluation."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    model = fit_toxicity(docs, labels.filter(~held_out))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    score = F.col("toxicity")
    predicted = (score >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), predicted
    )


def exported_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as binary shards, then read them back and checksum them."""
    docs = read_corpus_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(docs, output_dir, get_tokenizer_path(EXPORT_TOKENIZER), end_id=2)
    return _with_checksum(read_token_files(spark, output_dir))


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
