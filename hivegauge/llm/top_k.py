"""Exact top-k search by inner product, over bit-sliced indexes of quantised vectors.

Rows and queries are hash-partitioned into blocks of bounded size. Each row block is indexed once,
every (row block, query block) pair is searched independently, and the top ``k`` results of each
pair are merged. Nothing is broadcast, so there may be as many queries as rows.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hivegauge.llm.arrays import lengths_to_parent_indices, ranges
from hivegauge.llm.bit_slices import BitSlicedIndex, build_index, find_top_k_rows
from hivegauge.llm.tasks import prepare_workers
from hivegauge.operators.skew import shuffle_partitions

_INDEX_SCHEMA = pa.schema(
    {
        "row_block": pa.int64(),
        "vec_ids": pa.list_(pa.int64()),
        "minimum": pa.list_(pa.int64()),
        "slices": pa.binary(),
    }
)

# Number of (query, row) pairs scored per batch, sized to keep the adder's bitmaps in CPU cache.
_PAIRS_PER_BATCH = 1 << 18


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: float = 1024,
    block_rows: int = 8192,
    block_queries: int = 256,
) -> DataFrame:
    """Return each query's top ``k`` vectors: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``embedding``. Each component ``x`` is quantised to
    ``floor(scale * x)``, the score is the integer inner product, and ties are broken by ascending
    ``vec_id``. Rows with the query's own id are excluded, and a query returns fewer than ``k`` rows
    only if there are not enough candidates.

    Rows are dropped if their id or vector is null, if a component is null or not finite, or if the
    norm is so large that a score might overflow 64 bits. Shorter vectors are zero-padded. Exact
    duplicates are removed; distinct rows that share an id are separate candidates, and as queries
    they share one ranking. Other columns are ignored, and empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    prepare_workers(spark)
    rows, n_row_blocks = _quantize_into_blocks(vectors, scale, block_rows, "row_block")
    query_blocks, n_query_blocks = _quantize_into_blocks(
        queries, scale, block_queries, "query_block"
    )

    def explode_block_ids(n_blocks: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_pair in batch.to_struct_array():
                yield from _search_block(block_pair, k)

    indexes = rows.groupBy("row_block").applyInArrow(
        _index_block,
        "row_block long, vec_ids array<long>, minimum array<long>, slices binary",
    )
    query_list = F.collect_list(F.struct("vec_id", "vector")).alias("queries")
    query_blocks = (
        query_blocks.groupBy("query_block")
        .agg(query_list)
        .withColumn("row_block", explode_block_ids(n_row_blocks))
    )
    indexes = indexes.withColumn("query_block", explode_block_ids(n_query_blocks))
    # Use a fixed partition count, because a block pair's byte size is a poor proxy for its cost.
    join_keys = ["row_block", "query_block"]
    n_tasks = shuffle_partitions(spark)
    block_pairs = indexes.repartition(n_tasks, *join_keys).join(
        query_blocks.repartition(n_tasks, *join_keys), join_keys
    )
    candidates = block_pairs.mapInArrow(
        search, "query_id long, vec_id long, score long"
    )

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(rank_window).alias("rank")
    return candidates.select("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _quantize_into_blocks(
    df: DataFrame, scale: float, block_size: int, block_col: str
) -> tuple[DataFrame, int]:
    """Return the valid rows, quantised, deduplicated and given block ids, and the block count."""
    n_blocks = max(1, math.ceil(df.count() / block_size))
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # Null or non-finite if any component is. The larger squared norm bounds the inner product.
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    valid_df = df.filter(F.col("vec_id").isNotNull() & (squared_norm < 9e18))
    rows = valid_df.select(
        F.col("vec_id").cast("long"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    ).distinct()
    return (
        rows.withColumn(
            block_col, F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_blocks))
        ),
        n_blocks,
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), min_width)), np.int64)
    matrix[lengths_to_parent_indices(lengths), ranges(0, lengths)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _index_block(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    index = build_index(_to_matrix(rows["vector"]))
    values = (
        rows["row_block"][0],
        rows["vec_id"].to_numpy(),
        index.minimum,
        index.slices.tobytes(),
    )
    return pa.table([[value] for value in values], schema=_INDEX_SCHEMA)


def _search_block(block_pair: pa.StructScalar, k: int) -> Iterator[pa.RecordBatch]:
    vec_ids = block_pair["vec_ids"].values.to_numpy()
    minimum = block_pair["minimum"].values.to_numpy()
    words = np.frombuffer(block_pair["slices"].as_py(), "<u8")
    slices = words.reshape(len(minimum), -1, math.ceil(len(vec_ids) / 64))
    index = BitSlicedIndex(len(vec_ids), minimum, slices)
    queries = block_pair["queries"].values
    batch_size = max(1, _PAIRS_PER_BATCH // len(vec_ids))
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        query_ids = batch.field("vec_id").to_numpy()
        weights = _to_matrix(batch.field("vector"), len(minimum))[:, : len(minimum)]
        query_idx, row_idx, scores = find_top_k_rows(
            index, weights, query_ids[:, None] != vec_ids, k
        )
        results = {
            "query_id": query_ids[query_idx],
            "vec_id": vec_ids[row_idx],
            "score": scores,
        }
        yield pa.record_batch(results)
