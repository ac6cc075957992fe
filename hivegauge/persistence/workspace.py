"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hivegauge.persistence import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class _ScratchScope(NamedTuple):
    folder: str
    checkpoints: list[DataFrame]


_scope: ContextVar[_ScratchScope | None] = ContextVar("temporary scratch", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hivegauge-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    scope = _scope.get()
    parent = scope.folder if scope else f"{get_checkpoint_dir(spark)}/hivegauge"
    return f"{parent}/{unique_name(prefix)}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Clean up a job's or micro-batch's scratch paths and checkpoints on exit.

    DataFrames created inside the context must not be used afterwards.
    """
    with files.temporary_folder(
        spark, f"{get_checkpoint_dir(spark)}/hivegauge"
    ) as scratch_dir:
        scope = _ScratchScope(scratch_dir, [])
        token = _scope.set(scope)
        try:
            yield
        finally:
            _scope.reset(token)
            _clean_checkpoints(spark, scope.checkpoints)


def _clean_checkpoints(spark: SparkSession, checkpoints: Iterable[DataFrame]) -> None:
    """Delete checkpoint files immediately using Spark's ContextCleaner.

    On its own, the cleaner deletes them only after garbage collection, and only if configured to.
    """
    cleaner = spark.sparkContext._jsc.sc().cleaner()
    if cleaner.isDefined():
        for df in checkpoints:
            cleaner.get().doCleanCheckpoint(df._jdf.logicalPlan().rdd().id())


def materialize(
    df: DataFrame,
    path: str | None = None,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Use for wide results that need column pruning."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "table")
    df.write.partitionBy(*partition_by).parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly write a reliable checkpoint. Use for narrow results that are read back in full."""
    get_checkpoint_dir(df.sparkSession)
    checkpointed = df.checkpoint()
    if scope := _scope.get():
        scope.checkpoints.append(checkpointed)
    return checkpointed


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few records, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
