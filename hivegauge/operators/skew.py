"""Skew-aware joins and group aggregations for tables with hot keys.

Two session settings control them:

``spark.hivegauge.broadcastBytes``
    The maximum measured size of a broadcast table (64 MiB). Size-based broadcasts are disabled
    if the session has disabled Spark's automatic broadcast joins. A job with many lookups
    divides this limit among them with ``sharing_broadcasts``.
``spark.hivegauge.taskRows``
    The number of rows that is always acceptable in one task (50,000). Smaller groups are never
    split, regardless of their share of the table.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from hivegauge.persistence.workspace import checkpoint, create_small_dataframe

BROADCAST_BYTES = "spark.hivegauge.broadcastBytes"
TASK_ROWS = "spark.hivegauge.taskRows"

_FIELD_BYTES = 8
_BUCKETS_PER_PARTITION = 8

_n_broadcast_joins: ContextVar[int] = ContextVar(
    "joins that share the broadcast limit", default=1
)


def task_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS, "50000"))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def key_bucket(spark: SparkSession, keys: Sequence[str]) -> Column:
    """Assign each key to a hash bucket, using a few buckets per shuffle partition.

    Counting by bucket shuffles little data; counting many small groups shuffles nearly every row.
    """
    return F.pmod(
        F.xxhash64(*keys), F.lit(_BUCKETS_PER_PARTITION * shuffle_partitions(spark))
    )


@contextmanager
def sharing_broadcasts(n_joins: int) -> Iterator[None]:
    """Divide the broadcast limit among ``n_joins`` runs of lookup joins planned in this context.

    A broadcast table passes through the driver again for every action that uses it.
    """
    token = _n_broadcast_joins.set(n_joins)
    try:
        yield
    finally:
        _n_broadcast_joins.reset(token)


def fits_broadcast(df: DataFrame, n_rows: int | None = None, n_joins: int = 1) -> bool:
    """Check if ``df`` fits the broadcast limit; ``n_rows`` avoids a scan for fixed-width rows."""
    conf = df.sparkSession.conf
    if conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    max_bytes = int(conf.get(BROADCAST_BYTES, str(64 << 20))) // n_joins
    fixed_bytes = _FIELD_BYTES * (len(df.columns) + 1)
    variable_sizes = []
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            variable_sizes.append(F.octet_length(field.name))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            variable_sizes.append(_FIELD_BYTES * F.octet_length(F.to_json(field.name)))
    if n_rows is not None and (not variable_sizes or n_rows * fixed_bytes > max_bytes):
        return n_rows * fixed_bytes <= max_bytes
    row_bytes = sum(
        (F.coalesce(size, F.lit(0)) for size in variable_sizes), F.lit(fixed_bytes)
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


@dataclass(frozen=True)
class HotKeys:
    """The keys with too many rows for one task, and the number of salt values for each.

    Keys are identified by their hash. A collision only causes a regular key to be treated as hot.
    """

    spark: SparkSession
    keys: tuple[str, ...]
    pieces: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.pieces)

    @cached_property
    def _table(self) -> DataFrame:
        rows = [
            {"_hash": key_hash, "_pieces": n} for key_hash, n in self.pieces.items()
        ]
        return create_small_dataframe(self.spark, rows, "_hash bigint, _pieces int")

    def with_pieces(self, df: DataFrame) -> DataFrame:
        """Add ``_pieces``, the number of salt values for hot keys and null for all other keys."""
        join_condition = F.xxhash64(*self.keys) == F.col("_hash")
        return df.join(F.broadcast(self._table), join_condition, "left").drop("_hash")

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with regular keys and rows with hot keys."""
        tagged = self.with_pieces(df)
        is_hot = F.col("_pieces").isNotNull()
        return tagged.filter(~is_hot).drop("_pieces"), tagged.filter(is_hot).drop(
            "_pieces"
        )


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    n_rows: int | None = None,
    sizes: DataFrame | None = None,
    row_cost: int = 1,
) -> HotKeys:
    """Find the keys whose rows would fill more than half of an average shuffle partition.

    There are fewer than twice as many hot keys as partitions, which bounds what is collected here
    and broadcast later. ``n_rows``, the row count or an upper bound on it, avoids a count, and
    ``sizes``, a materialized ``df.groupBy(keys).count()``, avoids a shuffle. ``row_cost``, the
    relative cost of processing a row, lowers the per-task row limit by that factor.
    """
    spark = df.sparkSession
    n_rows = df.count() if n_rows is None else n_rows
    threshold = max(
        math.ceil(task_rows(spark) / row_cost), n_rows / (2 * shuffle_partitions(spark))
    )
    if n_rows <= threshold:
        return HotKeys(spark, tuple(keys), {})
    hash_expr = F.xxhash64(*keys)
    sizes = (
        df.groupBy(hash_expr).count()
        if sizes is None
        else sizes.select(hash_expr, "count")
    )
    hot_counts = sizes.filter(F.col("count") > threshold).collect()
    # Several salted keys can hash to one partition, so keep them small to balance the load.
    return HotKeys(
        spark,
        tuple(keys),
        {key_hash: math.ceil(4 * n / threshold) for key_hash, n in hot_counts},
    )


def split_hot_buckets(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows in regular buckets and rows in hot buckets (``None`` if none is hot).

    Every hot key is in a hot bucket, along with the few other keys that hash to it.
    """
    bucketed = df.withColumn("_bucket", key_bucket(df.sparkSession, keys))
    sizes = checkpoint(bucketed.groupBy("_bucket").count())
    n_rows = sizes.agg(F.sum("count")).first()[0] or 0
    hot_buckets = find_hot_keys(bucketed, ["_bucket"], n_rows, sizes)
    if not hot_buckets:
        return df, None
    regular_df, hot_df = hot_buckets.split(bucketed)
    return regular_df.drop("_bucket"), hot_df.drop("_bucket")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    lookup_rows: int | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Left or inner join ``df`` to a materialized lookup table with one row per join key.

    The lookup is broadcast if its measured size allows. Otherwise both sides are shuffled, with
    hot keys, including null, salted by a hash of the ``spread_by`` columns. If ``df`` is small, as
    in a micro-batch, a semi join first filters the lookup to matching keys to reduce the shuffle.
    ``lookup_rows`` and ``sizes``, the per-key row counts of ``df``, are computed unless provided.
    """
    n_joins = _n_broadcast_joins.get()
    if fits_broadcast(lookup, lookup_rows, n_joins):
        return df.join(F.broadcast(lookup), list(keys), how)
    in_memory = n_joins > 1 and fits_broadcast(lookup, lookup_rows)
    keys_df, n_rows = df.select(*keys), df.count()
    if fits_broadcast(keys_df, n_rows, n_joins):
        lookup = lookup.join(F.broadcast(keys_df), list(keys), "left_semi")
    hot_keys = find_hot_keys(df, keys, n_rows, sizes)
    return salted_join(df, lookup, hot_keys, spread_by, how, in_memory=in_memory)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    hot_keys: HotKeys,
    spread_by: Sequence[str],
    how: str = "left",
    n_partitions: int | None = None,
    in_memory: bool = False,
) -> DataFrame:
    """Run a shuffle join that salts hot keys and replicates their lookup rows for each salt value.

    The salt is deterministic, so a retried task sends every row to the same partition.
    ``n_partitions`` fixes the number of tasks, for narrow rows that the lookup makes much wider.
    A lookup that is known to fit ``in_memory`` uses a shuffle hash join, which avoids a sort.
    """

    def shuffle_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        right = right.hint("shuffle_hash") if in_memory else right
        return (left.repartition(n_partitions, *on) if n_partitions else left).join(
            right, on, how
        )

    keys = list(hot_keys.keys)
    if not hot_keys:
        return shuffle_join(df, lookup, keys)
    # Align the join key types, because equal numbers of different widths hash differently.
    lookup = lookup.withColumns(
        {k: F.col(k).try_cast(df.schema[k].dataType) for k in keys}
    )
    n_salts = F.coalesce("_pieces", F.lit(1))
    salted = hot_keys.with_pieces(df).withColumn(
        "_salt", F.pmod(F.hash(*spread_by), n_salts)
    )
    replicated = hot_keys.with_pieces(lookup).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return shuffle_join(
        salted.drop("_pieces"), replicated.drop("_pieces"), [*keys, "_salt"]
    ).drop("_salt")


def join_hot_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast join a hot-key summary, bounded in size by the partition count. Null keys match."""
    lookup = summary.withColumn("_group", F.struct(*keys)).drop(*keys)
    return df.join(F.broadcast(lookup), F.struct(*keys) == F.col("_group")).drop(
        "_group"
    )


def aggregates_by_window(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add group aggregates to rows with regular keys, using a window and one shuffle."""
    window = Window.partitionBy(*keys)
    return df.withColumns(
        {name: expr.over(window) for name, expr in aggregates.items()}
    )


def aggregates_by_broadcast(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add group aggregates to rows with hot keys by broadcast join, without shuffling the rows."""
    summary = df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return join_hot_summary(df, checkpoint(summary), keys)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    n_rows: int | None = None,
) -> DataFrame:
    """Add aggregates of each row's group as new columns, for groups of any size."""
    hot_keys = find_hot_keys(df, keys, n_rows)
    if not hot_keys:
        return aggregates_by_window(df, keys, aggregates)
    regular_df, hot_df = hot_keys.split(df)
    return aggregates_by_window(regular_df, keys, aggregates).unionByName(
        aggregates_by_broadcast(hot_df, keys, aggregates)
    )
