"""Token ids stored as compact binary shards with random access for training jobs.

A directory contains ``shards/*.tok`` and ``manifest``, a Parquet table with each shard's ``file``,
``n_documents``, ``n_tokens`` and ``start``, the token count of all preceding shards. A shard has
these sections, all little-endian; the last four are described in ``pfor``:

=================== =======================================================================
header              ``HGTOKEN1``, then 64-bit document count, id count, bytes per exception
documents           ``doc_id`` (64 bits), token count (64 bits), ``doc_id`` null flag
block index         minimum, first plane and first exception (32 bits each)
bit planes          16 bytes each
exception positions 1 byte each
exception high bits 1, 2 or 4 bytes each
=================== =======================================================================

Each task attempt writes to unique file names, and Spark commits the manifest rows of only one
attempt. Orphaned files from a lost executor are therefore never read.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hivegauge.llm import pfor
from hivegauge.llm.arrays import build_binary_array, lengths_to_offsets
from hivegauge.llm.rows import text_or_empty
from hivegauge.llm.tasks import resolve_filesystem, prepare_workers, iter_text_slices
from hivegauge.llm.tokens import ENCODE_BYTES, make_document_encoder
from hivegauge.operators.ordered import total, with_running_aggregates
from hivegauge.operators.skew import shuffle_partitions
from hivegauge.persistence import files
from hivegauge.persistence.workspace import materialize, unique_name

_MAGIC = b"HGTOKEN1"
_HEADER = struct.Struct("<8sQQQ")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("is_null", "?")])


def serialize_shard(
    doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray, percentile: float
) -> bytes:
    """Serialise documents and their flattened token ids into the shard format."""
    documents = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
    documents["doc_id"], documents["n_tokens"] = doc_ids.fill_null(0), lengths
    documents["is_null"] = doc_ids.is_null()
    blocks = pfor.encode(token_ids, percentile)
    header = _HEADER.pack(
        _MAGIC, len(documents), len(token_ids), blocks.exception_highs.itemsize
    )
    return b"".join(
        [header, documents.tobytes(), *(section.tobytes() for section in blocks)]
    )


class ShardReader:
    """Random-access reader for an open shard that loads only the requested blocks."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        magic, n_documents, self.n_tokens, high_size = _HEADER.unpack(
            file.read_at(_HEADER.size, 0)
        )
        if magic != _MAGIC:
            raise ValueError("Not a token shard")
        self.documents = self._section(_HEADER.size, _DOCUMENT_DTYPE, 0, n_documents)
        n_blocks = -(-self.n_tokens // pfor.BLOCK_SIZE)
        self._index_at = _HEADER.size + self.documents.nbytes
        sentinel = self._section(
            self._index_at, pfor.INDEX_ENTRY, n_blocks, n_blocks + 1
        )[0]
        self._planes_at = self._index_at + (n_blocks + 1) * pfor.INDEX_ENTRY.itemsize
        self._places_at = self._planes_at + int(sentinel["plane"]) * pfor.PLANE_BYTES
        self._highs_at = self._places_at + int(sentinel["exception"])
        self._high = np.dtype(f"<u{high_size}")

    def _section(
        self, offset: int, dtype: np.dtype, start: int, end: int
    ) -> np.ndarray:
        buffer = self._file.read_at(
            (end - start) * dtype.itemsize, offset + start * dtype.itemsize
        )
        return np.frombuffer(buffer, dtype, end - start)

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the shard's token ids in the range ``[start, end)``."""
        if not 0 <= start <= end <= self.n_tokens:
            raise IndexError(
                f"{start} to {end} is not within the shard's {self.n_tokens} ids"
            )
        first = start // pfor.BLOCK_SIZE
        last = -(-end // pfor.BLOCK_SIZE)
        index = self._section(self._index_at, pfor.INDEX_ENTRY, first, last + 1)
        planes = index["plane"][[0, -1]].tolist()
        exceptions = index["exception"][[0, -1]].tolist()
        blocks = pfor.EncodedBlocks(
            index,
            self._section(
                self._planes_at, np.dtype((np.uint8, pfor.PLANE_BYTES)), *planes
            ),
            self._section(self._places_at, np.dtype(np.uint8), *exceptions),
            self._section(self._highs_at, self._high, *exceptions),
        )
        return pfor.decode(blocks)[
            start - first * pfor.BLOCK_SIZE : end - first * pfor.BLOCK_SIZE
        ]


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    percentile: float = 95,
    shard_tokens: int = 1 << 22,
) -> None:
    """Tokenise full texts, append ``end_id`` to each, and write the ids by ascending ``doc_id``.

    ``output_dir`` must be shared by all executors and must not already contain a manifest. Each
    block's bit width fits ``percentile`` per cent of its ids. Documents never span shards, and a
    shard is closed once it reaches ``shard_tokens`` ids.

    A null or empty text is encoded as just ``end_id``. Rows with a null ``doc_id`` sort first, ties
    on ``doc_id`` are ordered by text, and duplicate rows are kept. Other columns are ignored. Empty
    input produces an empty manifest.
    """
    if not 0 <= percentile <= 100:
        raise ValueError("percentile must be between 0 and 100")
    spark = docs.sparkSession
    if files.exists(spark, f"{output_dir}/manifest"):
        raise FileExistsError(f"{output_dir} already holds token files")
    prepare_workers(spark)
    encode = make_document_encoder(spark, tokenizer_path, end_id)
    shards_dir = files.qualify_path(spark, f"{output_dir}/shards")

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = resolve_filesystem(shards_dir)
        fs.create_dir(path)
        partition_id = TaskContext.get().partitionId()
        slices = iter_text_slices(batches, min(ENCODE_BYTES, shard_tokens))
        encoded = ((batch["doc_id"], *encode(batch["text"])) for batch in slices)
        for shard_idx, (doc_ids, token_ids, lengths) in enumerate(
            _batch_into_shards(encoded, shard_tokens)
        ):
            file_name = unique_name(f"{partition_id:08d}-{shard_idx:06d}") + ".tok"
            with fs.open_output_stream(f"{path}/{file_name}") as file:
                file.write(serialize_shard(doc_ids, token_ids, lengths, percentile))
            row = {
                "file": file_name,
                "n_documents": len(lengths),
                "n_tokens": len(token_ids),
            }
            yield pa.RecordBatch.from_pylist([row])

    # Sort before tokenising, because range partitioning reads its input twice to sample the bounds.
    # Sampled keys must be short, so partition on a text prefix and use the full text only to sort.
    shard_stats = materialize(
        docs.select(F.col("doc_id").cast("long"), text_or_empty())
        .repartitionByRange(
            shuffle_partitions(spark), "doc_id", F.left("text", F.lit(32))
        )
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write_shards, "file string, n_documents long, n_tokens long")
    )
    offset_aggs = {"start": total(F.col("n_tokens"))}
    manifest = with_running_aggregates(
        shard_stats.withColumn("corpus", F.lit(0)), ["corpus"], ["file"], offset_aggs
    )
    manifest.drop("corpus").write.parquet(f"{output_dir}/manifest")


def _batch_into_shards(encoded: Iterator[tuple], shard_tokens: int) -> Iterator[tuple]:
    """Concatenate consecutive (doc ids, token ids, lengths) batches until they fill a shard."""
    for first_batch in encoded:
        batches = [first_batch]
        n_tokens = len(first_batch[1])
        while n_tokens < shard_tokens and (batch := next(encoded, None)):
            batches.append(batch)
            n_tokens += len(batch[1])
        doc_ids, token_ids, lengths = zip(*batches)
        yield pa.concat_arrays(doc_ids), np.concatenate(token_ids), np.concatenate(
            lengths
        )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read token shards into a DataFrame of ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` is binary, little-endian uint32.
    """
    prepare_workers(spark)
    shards_dir = files.qualify_path(spark, f"{input_dir}/shards")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = resolve_filesystem(shards_dir)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{path}/{entry['file']}") as file:
                reader = ShardReader(file)
                documents, token_ids = reader.documents, reader.read(0, reader.n_tokens)
            doc_id, n_tokens, is_null = (
                documents[name].copy() for name in _DOCUMENT_DTYPE.names
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_id, mask=is_null),
                    "start": entry["start"] + lengths_to_offsets(n_tokens)[:-1],
                    "n_tokens": n_tokens,
                    "ids": build_binary_array(token_ids, n_tokens),
                }
            )

    manifest = spark.read.parquet(f"{input_dir}/manifest").select("file", "start")
    return manifest.repartition(shuffle_partitions(spark), "file").mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )
