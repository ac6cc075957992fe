"""Parquet tables whose failed writes can be retried without duplicating or losing rows.

Every write goes to its own directory, so nothing is overwritten or deleted, and a partial write
leaves the existing data readable.
"""

import hashlib
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hivegauge.persistence import files

APPEND_ID = "append_id"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``, stored as either a single file or a directory."""
    return spark.read.parquet(table_path(data_dir, name))


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:20]


def append(df: DataFrame, path: str, delivery: str = "") -> None:
    """Add rows to an append-only table as a new partition. Safe for concurrent writers."""
    df.write.parquet(f"{path}/{APPEND_ID}={_digest(delivery)}_{uuid.uuid4().hex}")


def append_idempotent(
    df: DataFrame, path: str, keys: Sequence[str], delivery: str = ""
) -> None:
    """Append rows, skipping keys already written by earlier attempts at the same delivery.

    Only that delivery's partitions are read, so the cost does not grow with the table.
    """
    if attempt_paths := _list_attempt_paths(df.sparkSession, path, delivery):
        existing_keys = df.sparkSession.read.schema(df.select(*keys).schema).parquet(
            *attempt_paths
        )
        df = df.join(existing_keys, list(keys), "left_anti").select(*df.columns)
    append(df, path, delivery)


def read_appended(
    spark: SparkSession, path: str, delivery: str | None = None
) -> DataFrame:
    """Read an append-only table, optionally restricted to one delivery."""
    if delivery is None:
        return spark.read.parquet(path).drop(APPEND_ID)
    return spark.read.parquet(*_list_attempt_paths(spark, path, delivery))


def _list_attempt_paths(spark: SparkSession, path: str, delivery: str) -> list[str]:
    return files.glob_paths(spark, path, f"{APPEND_ID}={_digest(delivery)}_*")


def partition_by_day(time_col: str) -> str:
    """Build a ``KeyedTable.part`` expression by UTC day, as a delivery touches only a few days."""
    return f"coalesce(floor(unix_seconds(`{time_col}`) / 86400), 0)"


def partition_by_bucket(key: str, n_buckets: int = 16) -> str:
    """Build a ``KeyedTable.part`` expression that hash-buckets keys with no useful ordering."""
    return f"pmod(xxhash64(string(`{key}`)), {n_buckets})"


class _TableVersion(NamedTuple):
    """Snapshot metadata listing each partition's base write, then its upserts, oldest first."""

    number: int = 0
    delivery: str | None = None
    schema: Mapping[str, Any] | None = None
    writes: Mapping[str, list[str]] = {}


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key. Supports one writer at a time.

    An upsert writes only the changed rows, and reads return the latest row per key, except that
    columns in ``summed`` are added up. ``part`` is a SQL expression that derives the partition
    number from the keys. Only partitions with more than ``max_pending`` upserts are compacted.
    A write is committed once its metadata file in ``_versions`` is complete, and each ``delivery``
    is applied only once. Finding the latest version needs no directory listing, regardless of the
    number of versions.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    summed: Sequence[str] = ()
    max_pending: int = 16
    part: str = "0"

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._newest().number > 0

    def last_delivery(self) -> str | None:
        return self._newest().delivery

    def has(self, delivery: str) -> bool:
        """Return whether this delivery has been committed."""
        return delivery == self.last_delivery() or files.exists(
            self.spark, self._marker(delivery)
        )

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``."""
        self._write(rows, None, kept={})

    def upsert(self, changes: DataFrame, delivery: str | None = None) -> None:
        """Insert or update rows. ``changes`` must have at most one row per key."""
        if delivery is not None and self.has(delivery):
            return
        version = self._write(changes, delivery, kept=self._newest().writes)
        to_compact = {
            part
            for part, names in version.writes.items()
            if len(names) > self.max_pending
        }
        if to_compact:
            retained = {
                part: names
                for part, names in version.writes.items()
                if part not in to_compact
            }
            self._write(self._rows(version, to_compact), delivery, kept=retained)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the latest snapshot, optionally pruned to the partitions of the keys in ``near``.

        Later writes do not affect the returned DataFrame.
        """
        version = self._newest()
        if not version.number:
            raise FileNotFoundError(f"No table at {self.path}")
        parts = version.writes.keys()
        if near is not None:
            parts &= {
                str(part) for (part,) in near.selectExpr(self.part).distinct().collect()
            }
        return self._rows(version, parts)

    def replaced_folders(self) -> list[str]:
        """List unreferenced data directories, safe to delete while no job is reading or writing."""
        referenced = {
            f"{n}/_part={part}"
            for part, names in self._newest().writes.items()
            for n in names
        }
        folders = files.glob_paths(self.spark, self.path, "[0-9]*/_part=*")
        return [
            folder
            for folder in folders
            if "/".join(folder.split("/")[-2:]) not in referenced
        ]

    def _rows(self, version: _TableVersion, parts: Iterable[str]) -> DataFrame:
        """Merge the base data and pending upserts of the given partitions.

        Base data is joined only to the changed keys, which avoids shuffling it if there are few.
        """
        schema = StructType.fromJson(version.schema)
        reader = self.spark.read.schema(StructType([*schema]).add("_write", "long"))
        partition_paths = [
            [f"{self.path}/{name}/_part={part}" for name in version.writes[part]]
            for part in parts
        ]
        base = reader.parquet(*[base_path for base_path, *_ in partition_paths])
        upsert_paths = [path for _, *paths in partition_paths for path in paths]
        if not upsert_paths:
            return base.select(*schema.names)
        changes = reader.parquet(*upsert_paths)
        changed_keys = changes.select(
            *[F.col(key).alias(f"_{key}") for key in self.keys]
        )
        join_condition = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in self.keys]
        if self.summed:
            counts = base.select(*self.keys, *self.summed).join(
                changed_keys, join_condition, "semi"
            )
            changes = changes.unionByName(counts, allowMissingColumns=True)

        value_cols = [
            name for name in schema.names if name not in (*self.keys, *self.summed)
        ]
        merged = changes.groupBy(*self.keys).agg(
            F.max_by(F.struct(*value_cols), "_write").alias("_newest"),
            *[F.sum(name).alias(name) for name in self.summed],
        )
        unchanged = base.select(*schema.names).join(
            changed_keys, join_condition, "anti"
        )
        return unchanged.unionByName(
            merged.select(*self.keys, *self.summed, "_newest.*")
        )

    def _write(
        self, rows: DataFrame, delivery: str | None, kept: Mapping[str, list[str]]
    ) -> _TableVersion:
        """Commit a new version consisting of the ``kept`` writes followed by ``rows``."""
        previous = self._newest()
        version_number = previous.number + 1
        write_id = f"{version_number:010d}-{uuid.uuid4().hex[:12]}"
        rows = rows.withColumns(
            {column: F.col(column).cast("bigint") for column in self.summed}
        )
        output = rows.selectExpr(
            "*", f"{version_number}L AS _write", f"{self.part} AS _part"
        )
        # Rebalance to write one file per small partition while splitting large ones across tasks.
        output.hint("rebalance", "_part").write.partitionBy("_part").parquet(
            f"{self.path}/{write_id}"
        )

        writes = dict(kept)
        for folder in files.glob_paths(
            self.spark, f"{self.path}/{write_id}", "_part=*"
        ):
            part = folder.rpartition("=")[2]
            writes[part] = [*writes.get(part, []), write_id]
        if previous.delivery is not None:
            files.create_marker(self.spark, self._marker(previous.delivery))
        version = _TableVersion(
            version_number, delivery, rows.schema.jsonValue(), writes
        )
        files.write_json(
            self.spark,
            f"{self.path}/_versions/{version_number}.json",
            version._asdict(),
        )
        files.write_json(
            self.spark, f"{self.path}/_versions/recent.json", version._asdict()
        )
        return version

    def _newest(self) -> _TableVersion:
        """Find the latest version by scanning forward from ``recent.json``.

        That file is only a hint, as a crash may leave it stale or partially written.
        """
        latest = self._version("recent") or _TableVersion()
        while next_version := self._version(latest.number + 1):
            latest = next_version
        return latest

    def _version(self, name: int | str) -> _TableVersion | None:
        path = f"{self.path}/_versions/{name}.json"
        try:
            return _TableVersion(**files.read_json(self.spark, path))
        except (FileNotFoundError, ValueError):
            return None

    def _marker(self, delivery: str) -> str:
        return f"{self.path}/_deliveries/{_digest(delivery)}"
