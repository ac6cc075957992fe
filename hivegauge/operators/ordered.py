"""Skew-tolerant running totals, ranks and previous values within ordered groups.

A window sorts each group in a single task, which is fine for regular groups. Hot groups are instead
range-partitioned into consecutive blocks. Each block is scanned independently, and its results are
then merged with the aggregate of all preceding blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hivegauge.operators.skew import find_hot_keys, join_hot_summary, shuffle_partitions
from hivegauge.persistence.workspace import materialize


class RunningAggregate(NamedTuple):
    """An associative aggregate of ``value``.

    ``over`` evaluates it over a window frame; ``merge`` combines two consecutive partial results.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Build a running sum of a non-null value over preceding rows, 0 for the first row.

    ``total(lit(1))`` gives a zero-based rank.
    """
    return RunningAggregate(
        value,
        lambda column, window: F.coalesce(F.sum(column).over(window), F.lit(0)),
        lambda earlier, later: earlier + later,
    )


def latest(value: Column) -> RunningAggregate:
    """Build an aggregate for the last non-null value in preceding rows, null for the first row."""
    return RunningAggregate(
        value,
        lambda column, window: F.last(column, ignorenulls=True).over(window),
        lambda earlier, later: F.coalesce(later, earlier),
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    n_rows: int | None = None,
) -> DataFrame:
    """Add one column per aggregate, computed over the strictly preceding rows in each group.

    ``order_cols`` sort ascending with nulls first and must uniquely identify rows within a group.
    """
    hot_keys = find_hot_keys(df, keys, n_rows)
    if not hot_keys:
        return _scan_by_window(df, keys, order_cols, aggregates)
    regular_df, hot_df = hot_keys.split(df)
    return _scan_by_window(regular_df, keys, order_cols, aggregates).unionByName(
        scan_in_blocks(hot_df, keys, order_cols, aggregates)
    )


def scan_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Compute ``with_running_aggregates`` block by block for a DataFrame of hot groups only."""
    block_keys = [*keys, "_block"]
    blocks = df.repartitionByRange(
        shuffle_partitions(df.sparkSession), *keys, *order_cols
    )
    blocks = blocks.withColumn("_block", F.spark_partition_id())
    is_last = (
        F.lead("_block")
        .over(Window.partitionBy(*block_keys).orderBy(*order_cols))
        .isNull()
    )
    # Range boundaries vary between executions, so materialize to give both consumers the same blocks.
    scanned = materialize(
        _scan_by_window(blocks, block_keys, order_cols, aggregates).withColumn(
            "_is_last", is_last
        )
    )
    block_totals = scanned.filter("_is_last").select(
        *block_keys,
        *[agg.merge(F.col(n), agg.value).alias(n) for n, agg in aggregates.items()],
    )
    prefix_aggregates = {
        f"_before_{name}": agg._replace(value=F.col(name))
        for name, agg in aggregates.items()
    }
    block_prefixes = _scan_by_window(
        block_totals, keys, ["_block"], prefix_aggregates
    ).drop(*aggregates)
    merged_cols = {
        name: agg.merge(F.col(f"_before_{name}"), F.col(name))
        for name, agg in aggregates.items()
    }
    joined = join_hot_summary(scanned, block_prefixes, block_keys)
    return joined.withColumns(merged_cols).drop(
        "_block", "_is_last", *prefix_aggregates
    )


def _scan_by_window(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {
            name: agg.over(agg.value, preceding_window)
            for name, agg in aggregates.items()
        }
    )
