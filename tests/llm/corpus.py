"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import data_dir, make_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string"
DOCUMENT_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = (
    *"row key_high host line n count block shard member label hash size share start length".split(),
    *"items lines dropped original url_ _salt _pieces a.b".split(),
)

EDGE_CASE_TEXTS = [None, "", " ", "\n\n", "x", "Ünï 漢字 😀 é   end ", "a\x00b\r\nc\td"]


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random nonsense words, different for each seed."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu na pe ri so tu ver wan".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 11]) for start in range(0, n_words, 11))
    return " ".join(sentence.capitalize() + "." for sentence in sentences)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Build a DataFrame of at most two partitions, with extra columns to test name collisions."""
    df = make_dataframe(spark, rows, schema).coalesce(2)
    return df.select(
        "*", *[F.lit("own").alias(n) for n in COLLIDING_COLUMNS if n not in df.columns]
    )


def preserves_colliding_columns(rows: Iterable) -> bool:
    return all(row[name] == "own" for row in rows for name in COLLIDING_COLUMNS)


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def supplied(table_name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{data_dir(scale)}/{table_name}.parquet").to_pylist()
