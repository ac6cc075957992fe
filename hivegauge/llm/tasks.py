"""Python task utilities: shipping this package, bounding batch sizes and accessing shared files."""

import io
import re
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from hivegauge.llm.arrays import iter_bounded_slices
from hivegauge.persistence import files
from hivegauge.persistence.workspace import get_checkpoint_dir, unique_name

# Vectorised code uses tens of bytes per byte of text and is fastest when that fits in CPU cache.
SLICE_BYTES = 1 << 17

# Spark's default 64 MB batch is buffered several times across the executor and its Python workers.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000

_prepared_contexts: WeakSet = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Make the library importable on current and future executors, once per application.

    Also caps the Arrow batch size in bytes, unless the session already sets a limit.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    sc = spark.sparkContext
    if sc in _prepared_contexts:
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for name, source in _iter_source_files(
            resources.files("hivegauge"), "hivegauge"
        ):
            zip_file.writestr(name, source)
    path = files.qualify_path(
        spark, f"{get_checkpoint_dir(spark)}/{unique_name('hivegauge')}.zip"
    )
    files.write_bytes(spark, path, archive.getvalue())
    sc.addPyFile(path)
    _prepared_contexts.add(sc)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices with at most ``max_bytes`` of ``text``, or a single oversized row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1
        for row_slice in iter_bounded_slices(sizes, max_bytes):
            yield batch[row_slice]


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each size-bounded Arrow batch of a DataFrame with a ``text`` column."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(
        lambda batches: map(func, iter_text_slices(batches, max_bytes)), schema
    )


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Spark URI to a PyArrow filesystem and path for use in a task."""
    if uri.startswith("file:"):
        return FileSystem.from_uri(re.sub("^file:/+", "/", uri))
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
