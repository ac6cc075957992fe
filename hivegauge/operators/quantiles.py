"""Exact quantiles with linear interpolation, and approximate quantiles with bounded rank error."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hivegauge.functions.values import finite, build_struct
from hivegauge.operators.ordered import total, with_running_aggregates
from hivegauge.operators.skew import lookup_join, task_rows
from hivegauge.persistence.workspace import checkpoint


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    group_by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count each finite value, returning ``group_by``, ``column_name``, ``value`` and ``n``."""
    values = F.posexplode(F.array(*map(finite, columns))).alias("_position", "value")
    return (
        df.select(*group_by, values, (F.col(weight) if weight else F.lit(1)).alias("n"))
        .filter(F.col("value").isNotNull())
        .groupBy(*group_by, "_position", "value")
        .agg(F.sum("n").alias("n"))
        .select(
            *group_by,
            F.lit(list(columns))[F.col("_position")].alias("column_name"),
            "value",
            "n",
        )
    )


def quantiles_from_counts(
    counts: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Compute exact quantiles per group of ``value_counts`` rows, as a ``quantiles`` array column.

    Spark's ``percentile`` holds all distinct values of a group in one task, so it is used only when
    the measured cardinality is low. Otherwise the values are ranked by a distributed running total.
    """
    counts = checkpoint(counts)
    n_distinct = counts.count()
    if n_distinct <= task_rows(counts.sparkSession):
        quantiles = F.percentile("value", list(probabilities), F.col("n"))
        return counts.groupBy(*keys).agg(quantiles.alias("quantiles"))
    group_sizes = checkpoint(counts.groupBy(*keys).agg(F.sum("n").alias("group_n")))
    with_sizes = lookup_join(counts, group_sizes, keys, spread_by=["value"])
    ranked = with_running_aggregates(
        with_sizes, keys, ["value"], {"first_rank": total(F.col("n"))}, n_distinct
    )
    quantiles = F.array(*map(_interpolate_quantile, probabilities))
    return ranked.groupBy(*keys).agg(quantiles.alias("quantiles"))


def _interpolate_quantile(probability: float) -> Column:
    position = (F.col("group_n") - 1) * float(probability)
    lower = F.max(F.when(F.col("first_rank") <= F.floor(position), F.col("value")))
    upper = F.max(F.when(F.col("first_rank") <= F.ceil(position), F.col("value")))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    weight: str | None = None,
    n_rows: int | None = None,
) -> dict[str, list[float | None]]:
    """Compute exact quantiles of each column's finite values; they are ``None`` if it has none.

    ``weight`` names an optional column of frequency weights. ``n_rows`` is a known upper bound on
    the row count of ``df``; if it is small, all quantiles are computed in a single aggregation.
    """
    probabilities = [float(p) for p in probabilities]
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError(f"Quantiles must lie between 0 and 1, not {probabilities}")
    if n_rows is not None and n_rows <= task_rows(df.sparkSession):
        frequency = F.col(weight) if weight else 1
        row = df.agg(
            *[F.percentile(finite(c), probabilities, frequency) for c in columns]
        ).first()
        quantiles = dict(zip(columns, row))
    else:
        counts = value_counts(df, columns, weight=weight)
        quantiles = dict(
            quantiles_from_counts(counts, ["column_name"], probabilities).collect()
        )
    return {
        name: quantiles.get(name) or [None] * len(probabilities) for name in columns
    }


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quantiles in one scan: ``measure``, ``percent``, ``n_values`` and ``estimate``.

    An estimate's rank is off by at most ``rank_error`` times the number of finite values.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    accuracy = math.ceil(2 / rank_error)
    sketches = [
        build_struct(
            measure=F.lit(name),
            n_values=F.count(finite(name)),
            estimates=F.percentile_approx(finite(name), probabilities, accuracy),
        )
        for name in columns
    ]
    return (
        df.agg(F.array(*sketches).alias("sketches"))
        .select(F.inline("sketches"))
        .select(
            "*", F.posexplode(F.lit(list(percentiles))).alias("position", "percent")
        )
        .select(
            "measure",
            "percent",
            "n_values",
            F.get("estimates", "position").alias("estimate"),
        )
    )
