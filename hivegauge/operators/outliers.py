"""Outlier rules: quantile bounds, fixed thresholds and iterative sigma clipping."""

import logging
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hivegauge.config import Intervals
from hivegauge.functions.values import clip, finite
from hivegauge.operators.impute import numeric_columns
from hivegauge.operators.quantiles import exact_quantiles
from hivegauge.operators.sensor_stats import N_ROWS
from hivegauge.operators.skew import (
    aggregates_by_broadcast,
    aggregates_by_window,
    find_hot_keys,
)
from hivegauge.persistence.workspace import materialize, create_small_dataframe

log = logging.getLogger(__name__)

# Mean hive temperature thresholds, in degrees Celsius, for a dead colony and a faulty sensor.
DEAD_COLONY_TEMPERATURE = 10
FAULTY_SENSOR_TEMPERATURE = 50


class Bounds(NamedTuple):
    """Fitted bounds of a column; both are ``None`` if it had no values."""

    lower: float | None
    upper: float | None

    def admit(self, column: str) -> Column:
        """Return a predicate for values within the inclusive bounds; never true for null."""
        return F.col(column).between(F.lit(self.lower), F.lit(self.upper))


def rule_status(df: DataFrame, column: str) -> str:
    """Return the status of a rule on this column: ``applied``, ``absent`` or ``not_numeric``."""
    if column not in df.columns:
        return "absent"
    return "applied" if column in numeric_columns(df) else "not_numeric"


def learn_bounds(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: tuple[float, float],
    weight: str | None = None,
    n_rows: int | None = None,
) -> dict[str, Bounds]:
    """Fit bounds for each column independently in one scan; see ``exact_quantiles``."""
    quantiles_by_column = exact_quantiles(df, columns, quantiles, weight, n_rows)
    return {name: Bounds(*pair) for name, pair in quantiles_by_column.items()}


def learn_bounds_sequentially(
    df: DataFrame,
    rules: Intervals,
    sensor_stats: DataFrame | None = None,
    n_sensors: int | None = None,
) -> dict[str, Bounds]:
    """Fit each rule's bounds on the rows that pass all preceding rules.

    ``sensor_stats`` holds the statistics that were joined to ``df``. Rules on those columns keep or
    drop whole sensors, so until the first row-level rule, quantiles are computed from that much
    smaller table with each sensor weighted by its row count.
    """
    bounds = {}
    for column, quantiles in rules.items():
        if (status := rule_status(df, column)) != "applied":
            log.warning(
                "Skipping the outlier rule on %s: %s", column, status.replace("_", " ")
            )
            continue
        if sensor_stats is not None and column in sensor_stats.columns:
            bounds |= learn_bounds(sensor_stats, [column], quantiles, N_ROWS, n_sensors)
            sensor_stats = sensor_stats.filter(bounds[column].admit(column))
        else:
            bounds |= learn_bounds(df, [column], quantiles)
            sensor_stats = None
        df = df.filter(bounds[column].admit(column))
    return bounds


def drop_outliers(df: DataFrame, bounds: Mapping[str, Bounds]) -> DataFrame:
    """Keep the rows within all bounds. Rows with a null in a bounded column are dropped."""
    for column, limits in bounds.items():
        df = df.filter(limits.admit(column))
    return df


def clip_outliers(df: DataFrame, bounds: Mapping[str, Bounds]) -> DataFrame:
    """Clip values to their bounds, keeping every row."""
    clipped = {}
    for column, limits in bounds.items():
        if rule_status(df, column) == "applied" and None not in limits:
            clipped[column] = clip(F.col(column), *limits)
        else:
            log.warning(
                "Not clipping %s: it is absent, not numeric or has no bounds", column
            )
    return df.withColumns(clipped)


def rule_report(
    df: DataFrame, rules: Intervals, bounds: Mapping[str, Bounds]
) -> DataFrame:
    """Return one row per rule with its bounds and its input and removed row counts, in one scan."""
    predicates = [bounds[c].admit(c) if c in bounds else F.lit(True) for c in rules]
    row_counts = df.agg(
        *map(F.count_if, accumulate(predicates, and_, initial=F.lit(True)))
    ).first()
    report = []
    for index, column in enumerate(rules):
        lower, upper = bounds.get(column, (None, None))
        report.append(
            {
                "rule_no": index + 1,
                "column_name": column,
                "status": rule_status(df, column),
                "lower_bound": lower,
                "upper_bound": upper,
                "rows_in": row_counts[index],
                "rows_removed": row_counts[index] - row_counts[index + 1],
            }
        )
    schema = """rule_no int, column_name string, status string, lower_bound double,
        upper_bound double, rows_in bigint, rows_removed bigint"""
    return create_small_dataframe(df.sparkSession, report, schema)


def temperature_alert(mean: Column) -> Column:
    """Return ``dead`` or ``error`` if the mean hive temperature reaches a threshold, else null."""
    return F.when(mean <= DEAD_COLONY_TEMPERATURE, "dead").when(
        mean >= FAULTY_SENSOR_TEMPERATURE, "error"
    )


def excluded_sensors(sensor_stats: DataFrame, column: str, bounds: Bounds) -> DataFrame:
    """Return the sensors excluded by quantile bounds or fixed thresholds, with both results."""
    mean = F.col(column)
    quantile_flag = F.when(mean < F.lit(bounds.lower), "low").when(
        mean > F.lit(bounds.upper), "high"
    )
    threshold_flag = temperature_alert(mean)
    return sensor_stats.filter(
        quantile_flag.isNotNull() | threshold_flag.isNotNull()
    ).withColumns(
        {
            "quantile_verdict": F.coalesce(quantile_flag, F.lit("kept")),
            "fixed_verdict": F.coalesce(threshold_flag, F.lit("kept")),
        }
    )


def sigma_clipped_statistics(
    readings: DataFrame,
    key: str,
    measure: str,
    sigmas: float = 3,
    max_iterations: int = 10,
) -> DataFrame:
    """Compute per-sensor statistics after iterative sigma clipping around each sensor's mean.

    Rows of regular keys are shuffled once, and all iterations run in that stage. Rows of hot keys
    are not shuffled; their aggregates are recomputed and broadcast in each iteration.
    """
    values = readings.select(
        key, finite(measure).alias("kept"), F.lit(0).alias("removed_in")
    )
    values = values.dropna()

    def clip_and_summarise(
        df: DataFrame, with_aggregates: Callable[..., DataFrame]
    ) -> DataFrame:
        aggregates = {"mean": F.avg("kept"), "std": F.stddev_samp("kept")}
        # The tolerance stops rounding error in the mean from removing identical values.
        is_outlier = F.abs(F.col("kept") - F.col("mean")) > sigmas * F.col("std") + 1e-9
        inlier_value = F.when(is_outlier, None).otherwise(F.col("kept")).alias("kept")
        for iteration in range(1, max_iterations + 1):
            removed_in = (
                F.when(is_outlier, iteration)
                .otherwise(F.col("removed_in"))
                .alias("removed_in")
            )
            df = with_aggregates(df, [key], aggregates).select(
                key, inlier_value, removed_in
            )
        return df.groupBy(key).agg(
            F.count("*").alias("n_values"),
            F.count("kept").alias("n_kept"),
            F.max("removed_in").alias("rounds"),
            F.avg("kept").alias("kept_mean"),
            F.stddev_samp("kept").alias("kept_std"),
            F.min("kept").alias("kept_min"),
            F.max("kept").alias("kept_max"),
        )

    hot_keys = find_hot_keys(values, [key])
    if not hot_keys:
        return clip_and_summarise(values, aggregates_by_window)
    regular_df, hot_df = hot_keys.split(values)
    return clip_and_summarise(regular_df, aggregates_by_window).unionByName(
        clip_and_summarise(materialize(hot_df), aggregates_by_broadcast)
    )
