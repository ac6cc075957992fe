"""Missing value imputation: learn fill values and apply them."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from hivegauge.functions.values import finite
from hivegauge.operators.quantiles import exact_quantiles

log = logging.getLogger(__name__)

# Fill value for a string column with no non-null values.
MODE_FALLBACK = "Unknown"

FillValue = float | str | None


class LearnedFill(NamedTuple):
    """A column's fill value and whether the column had nulls at fit time."""

    value: FillValue
    had_nulls: bool


class ColumnStats(NamedTuple):
    """A DataFrame's row count, missing value counts per column and numeric column means."""

    n_rows: int
    n_missing: dict[str, int]
    means: dict[str, float | None]


def numeric_columns(df: DataFrame) -> set[str]:
    return {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }


def nullify_non_finite(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Replace NaN and infinities with null, so downstream steps only need to handle nulls."""
    return df.withColumns({name: finite(name) for name in measures})


def column_stats_aggregates(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Build the additive aggregate expressions for ``ColumnStats``, for use in a shared scan."""
    numeric_cols = numeric_columns(df)
    aggregates = [F.count("*").alias("census_rows")]
    for index, name in enumerate(columns):
        value = finite(name) if name in numeric_cols else F.col(name)
        aggregates.append(F.count(value).alias(f"census_count_{index}"))
        if name in numeric_cols:
            aggregates.append(F.sum(value).alias(f"census_sum_{index}"))
    return aggregates


def parse_column_stats(row: Row, columns: Sequence[str]) -> ColumnStats:
    """Parse a row of ``column_stats_aggregates`` results computed for the same ``columns``."""
    column_stats = ColumnStats(row.census_rows or 0, {}, {})
    for index, name in enumerate(columns):
        n_values = row[f"census_count_{index}"] or 0
        column_stats.n_missing[name] = column_stats.n_rows - n_values
        if f"census_sum_{index}" in row:
            column_stats.means[name] = (
                row[f"census_sum_{index}"] / n_values if n_values else None
            )
    return column_stats


def compute_column_stats(df: DataFrame, columns: Sequence[str]) -> ColumnStats:
    """Compute column counts and means in one scan. NaN and infinities count as missing."""
    return parse_column_stats(
        df.agg(*column_stats_aggregates(df, columns)).first(), columns
    )


def learn_fills(
    df: DataFrame,
    columns: Sequence[str],
    strategy: str = "mean",
    column_stats: ColumnStats | None = None,
) -> dict[str, LearnedFill]:
    """Learn the mean or exact median of numeric columns, and the mode of string columns.

    Pass precomputed ``column_stats`` for the same DataFrame to avoid a scan.
    """
    if strategy not in ("mean", "median"):
        log.warning("Unknown fill strategy %r; using the mean", strategy)
    column_stats = column_stats or compute_column_stats(df, columns)
    values: dict[str, FillValue] = {
        c: column_stats.means[c] for c in columns if c in column_stats.means
    }
    if strategy == "median" and values:
        medians = exact_quantiles(df, list(values), [0.5], n_rows=column_stats.n_rows)
        values = {name: median for name, (median,) in medians.items()}
    if string_cols := [name for name in columns if name not in values]:
        values |= compute_modes(df, string_cols)
    return {
        name: LearnedFill(values[name], column_stats.n_missing[name] > 0)
        for name in columns
    }


def compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the mode of each string column, breaking ties by ascending code point order."""
    modes = (
        df.unpivot([], list(columns), "column_name", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(F.min_by("value", F.struct(-F.col("count"), "value")))
    )
    return dict.fromkeys(columns, MODE_FALLBACK) | dict(modes.collect())


def resolve_fill_values(
    df: DataFrame,
    learned_fills: Mapping[str, LearnedFill],
    columns: Sequence[str],
    stored_only: bool = False,
) -> dict[str, FillValue]:
    """Choose the fill values to apply to new data.

    A column that had no nulls at fit time falls back to the mean or mode of ``df``, with a
    warning. With ``stored_only``, only learned values are used, so no row's result depends on
    other rows in the batch, as streaming requires.
    """
    fills = {name: learned_fills[name] for name in columns if name in learned_fills}
    if stored_only:
        return {name: fill.value for name, fill in fills.items()}
    resolved = {
        n: f.value for n, f in fills.items() if f.had_nulls and f.value is not None
    }
    if unresolved_cols := [name for name in columns if name not in resolved]:
        for name, fallback in learn_fills(df, unresolved_cols).items():
            if fallback.had_nulls and fallback.value is not None:
                log.warning(
                    "No fill is stored for %s; using %r from the new rows",
                    name,
                    fallback.value,
                )
                resolved[name] = fallback.value
    return resolved


def fill_nulls(
    df: DataFrame, values: Mapping[str, FillValue], count_col: str | None = None
) -> DataFrame:
    """Replace nulls with ``values``, optionally counting the fills per row in ``count_col``."""
    non_null_fills = {
        name: value for name, value in values.items() if value is not None
    }
    columns = {
        name: F.coalesce(name, F.lit(value)) for name, value in non_null_fills.items()
    }
    if count_col:
        columns[count_col] = sum(
            (F.isnull(name).cast("int") for name in non_null_fills), F.lit(0)
        )
    return df.withColumns(columns)


def get_fill_values(fills: Mapping[str, LearnedFill]) -> dict[str, FillValue]:
    return {name: fill.value for name, fill in fills.items()}
