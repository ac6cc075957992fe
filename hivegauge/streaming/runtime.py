"""Shared streaming utilities: file sources, sinks, triggers and deduplication.

Every job takes an optional trigger interval such as ``"1 minute"``. Without one, the job processes
all available data and stops, which suits scheduled runs. Either way it resumes from its checkpoint.

Hive clocks are unreliable and gateways deliver days late, so the jobs set no watermark and never
drop late data. State is kept in RocksDB, unless the session configures another state store, so its
size is not limited by the executor heap.
"""

import threading
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from hivegauge.persistence import files
from hivegauge.persistence.tables import KeyedTable, append_idempotent, read_appended
from hivegauge.persistence.workspace import temporary_scratch

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()

# By default, Spark ignores files a week older than the newest it has seen. Files moved or synced
# into place keep their modification time, so that default would skip late-arriving files.
FILE_SOURCE_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "365000d"}


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = 10_000,
) -> DataFrame:
    """Read a Parquet table as a stream, splitting any backlog into multiple micro-batches."""
    reader = spark.readStream.schema(schema).options(**FILE_SOURCE_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob, so pass a single file as a glob.
    parent, sep, name = files.escape_glob(path).rpartition("/")
    return reader.parquet(
        f"{parent}{sep}{{{name}}}" if files.is_file(spark, path) else path
    )


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a streaming query, checkpointing under ``output_dir``."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    # A query copies the session config on start, so the defaults only need to be set temporarily.
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
        try:
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{output_dir}/checkpoint"
            )
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch and clean up its scratch tables afterwards."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.foreachBatch(process_with_cleanup)
    return _start_query(stream_df.sparkSession, writer, output_dir, trigger_interval)


def append_rows(
    stream_df: DataFrame,
    transform_batch: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Transform each micro-batch and append it to the Parquet table ``rows`` under ``output_dir``.

    Writes are idempotent: a replayed batch adds only the ``keys`` earlier attempts did not write.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_idempotent(
            transform_batch(batch_df), f"{output_dir}/rows", keys, f"batch {batch_id}"
        )

    return for_each_batch(stream_df, append_batch, output_dir, trigger_interval)


def read_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the table written by ``append_rows``."""
    return read_appended(spark, f"{output_dir}/rows")


def wait_until_caught_up(query: StreamingQuery) -> None:
    """Block until a running query has processed all data that arrived before this call."""
    # The first call may return after a trigger that listed the source before the last file arrived.
    query.processAllAvailable()
    query.processAllAvailable()


def get_keyed_table(
    spark: SparkSession, output_dir: str, keys: Sequence[str], partition_by: str
) -> KeyedTable:
    """Return the table maintained by ``upsert_rows``."""
    return KeyedTable(spark, f"{output_dir}/rows", keys, part=partition_by)


def upsert_rows(
    aggregates_df: DataFrame,
    keys: Sequence[str],
    partition_by: str,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert the aggregates updated by each micro-batch. Replayed batches are written only once."""

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        table = get_keyed_table(updates_df.sparkSession, output_dir, keys, partition_by)
        delivery_id = f"batch {batch_id}"
        if table.has(delivery_id):
            # The rows are already written, but Spark commits state only if the batch is computed.
            updates_df.write.format("noop").mode("append").save()
        table.upsert(updates_df, delivery_id)

    writer = aggregates_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return _start_query(
        aggregates_df.sparkSession, writer, output_dir, trigger_interval
    )


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``keys``, no matter how late the duplicates arrive.

    Stateful deduplication shuffles all rows with the same key to one task. A producer stuck in a
    retry loop would cause skew, so each Arrow batch is deduplicated map-side first.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                {"_row": np.arange(len(batch)), **{k: batch[k] for k in keys}}
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )
