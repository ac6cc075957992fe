"""Pack tokenised documents into training sequences using bounded-space online best fit.

The algorithm follows Csirik and Johnson, "Bounded space on-line bin packing: best is better than
first" (2001). Chunks are hash-partitioned into streams of bounded length, and each stream is packed
independently, so the result depends only on the documents and not on the input partitioning.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hivegauge.llm.arrays import (
    build_binary_array,
    build_list_array,
    lengths_to_parent_indices,
    ranges,
)
from hivegauge.llm.rows import text_or_empty
from hivegauge.llm.tasks import map_texts
from hivegauge.llm.tokens import ENCODE_BYTES, make_document_encoder, get_max_token_id

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class OpenBins:
    """Open bins indexed by free space. Bit ``s`` is set if any bin has exactly ``s`` free."""

    def __init__(self) -> None:
        self._bitset = 0
        self._with_space: dict[int, list[int]] = defaultdict(list)
        self.count = 0

    def add(self, bin_id: int, free_space: int) -> None:
        self._with_space[free_space].append(bin_id)
        self._bitset |= 1 << free_space
        self.count += 1

    def take_fullest(self, min_space: int) -> tuple[int, int] | None:
        """Pop the fullest bin with at least ``min_space`` free; return its id and free space."""
        candidate_bits = self._bitset >> min_space
        if not candidate_bits:
            return None
        free_space = min_space + (candidate_bits & -candidate_bits).bit_length() - 1
        bin_ids = self._with_space[free_space]
        if len(bin_ids) == 1:
            self._bitset ^= 1 << free_space
        self.count -= 1
        return bin_ids.pop(), free_space


class BestFitPacker:
    """Online best-fit bin packer that keeps at most ``open_bins`` bins open.

    Each item goes into the fullest open bin it fits in, or into a new bin if there is none. When a
    new bin would exceed the limit, the fullest open bin is closed permanently.
    """

    def __init__(self, capacity: int, open_bins: int):
        self._capacity = capacity
        self._open_bins = open_bins
        self._bins, self._numbers = OpenBins(), count()

    def place(self, length: int) -> tuple[int, int]:
        """Place an item and return its bin id and its offset within that bin."""
        bin_id, free_space = self._bins.take_fullest(length) or (
            next(self._numbers),
            self._capacity,
        )
        if free_space > length:
            if self._bins.count == self._open_bins:
                self._bins.take_fullest(1)
            self._bins.add(bin_id, free_space - length)
        return bin_id, self._capacity - free_space


def _to_smallints(ids: np.ndarray) -> np.ndarray:
    """Encode 16-bit ids as smallints that sort like the binary ``ids`` column, low byte first."""
    return (ids.astype(np.uint16).byteswap() - 2**15).astype(np.int16)


def _from_smallints(smallints: np.ndarray) -> np.ndarray:
    return (smallints.astype(np.uint16) + 2**15).byteswap().astype("<u4")


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    small_ids: bool = False,
) -> DataFrame:
    """Tokenise documents, append ``end_id``, and split those longer than ``capacity`` into chunks.

    ``small_ids`` adds a column of that name, which holds 16-bit ids as an array of smallints.
    """
    encode = make_document_encoder(docs.sparkSession, tokenizer_path, end_id)

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, n_tokens = encode(batch["text"])
        n_chunks = -(-n_tokens // capacity)
        row_indices = lengths_to_parent_indices(n_chunks)
        chunk_indices = ranges(0, n_chunks)
        lengths = np.minimum(n_tokens[row_indices] - chunk_indices * capacity, capacity)
        columns = {
            "doc_id": batch["doc_id"].take(row_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * capacity,
            "length": lengths,
            "ids": build_binary_array(ids, lengths),
        }
        if small_ids:
            columns["small_ids"] = build_list_array(_to_smallints(ids), lengths)
        return pa.record_batch(columns)

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty())
    schema = (
        f"{_CHUNK_SCHEMA}, small_ids array<smallint>" if small_ids else _CHUNK_SCHEMA
    )
    return map_texts(texts, chunk_batch, schema, ENCODE_BYTES)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    open_bins: int = 4096,
    stream_documents: int = 8192,
    stream_bytes: int = 32 << 20,
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns one row per chunk: ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token
    offset in the document), ``length``, ``ids`` (little-endian uint32), ``sequence_id`` and
    ``offset`` (contiguous from 0). On average, a stream holds at most ``stream_documents``
    documents and ``stream_bytes`` of text. Its chunks are packed longest first to minimise padding.

    A null or empty text produces one chunk containing only ``end_id``. The chunks of a very long
    text are distributed across all streams. Duplicate rows and rows with a null ``doc_id`` are
    packed like any other. Other columns are ignored, and empty input returns no rows.
    """
    if min(capacity, open_bins) < 1:
        raise ValueError("capacity and open_bins must be at least 1")
    n_docs, n_bytes = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    n_streams = math.ceil(
        max(1, n_docs / stream_documents, (n_bytes or 0) / stream_bytes)
    )
    # Token ids dominate the shuffle and sort volume, so use 16 bits per id when they fit.
    small_ids = max(get_max_token_id(tokenizer_path), end_id) < 2**16

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_stream = None
        for batch in batches:
            placements = np.empty((2, batch.num_rows), np.int64)
            chunks = zip(batch["stream"].to_pylist(), batch["length"].to_pylist())
            for row, (stream, length) in enumerate(chunks):
                if stream != current_stream:
                    current_stream = stream
                    packer = BestFitPacker(capacity, open_bins)
                bin_id, offset = packer.place(length)
                placements[:, row] = bin_id * n_streams + stream, offset
            if small_ids:
                ids = _from_smallints(batch["ids"].flatten().to_numpy())
                binary_ids = build_binary_array(ids, batch["length"].to_numpy())
                batch = batch.set_column(
                    batch.schema.get_field_index("ids"), "ids", binary_ids
                )
            packed = batch.drop_columns("stream").append_column(
                "sequence_id", pa.array(placements[0])
            )
            yield packed.append_column("offset", pa.array(placements[1]))

    chunks_df = tokenize_and_chunk(
        docs, tokenizer_path, capacity, end_id, small_ids
    ).withColumn(
        "stream", F.pmod(F.xxhash64("doc_id", "piece", "ids"), F.lit(n_streams))
    )
    if small_ids:
        chunks_df = chunks_df.drop("ids").withColumnRenamed("small_ids", "ids")
    # Spark does the sorting, so a worker holds one batch and the open bins, never a whole stream.
    return (
        chunks_df.repartition("stream")
        .sortWithinPartitions("stream", F.desc("length"), "doc_id", "piece", "ids")
        .mapInArrow(pack_partition, f"{_CHUNK_SCHEMA}, sequence_id long, offset long")
    )
