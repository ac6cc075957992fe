"""Mergeable summary statistics of a measure: ``struct(n, mean, m2, min, max)``.

``m2`` is the sum of squared deviations from the mean. Summaries are merged with the pairwise update
of Chan, Golub and LeVeque (1979). A naive sum of squares would suffer catastrophic cancellation on
low-variance hive readings.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from hivegauge.functions.values import build_struct


def _apply_window(aggregates: list[Column], window: WindowSpec | None) -> list[Column]:
    return (
        aggregates
        if window is None
        else [aggregate.over(window) for aggregate in aggregates]
    )


def compute_moments(value: Column, window: WindowSpec | None = None) -> Column:
    """Compute summary statistics over the non-null values in a group or window frame."""
    aggregates = [
        F.count(value),
        F.avg(value),
        F.var_pop(value),
        F.min(value),
        F.max(value),
    ]
    n, average, variance, min_value, max_value = _apply_window(aggregates, window)
    return build_struct(
        n=n, mean=average, m2=variance * n, min=min_value, max=max_value
    )


def merge(a: Column, b: Column) -> Column:
    """Merge two summaries, either of which may be null or empty."""
    n = a["n"] + b["n"]
    delta = b["mean"] - a["mean"]
    weight_b = F.try_divide(b["n"], n)
    merged = build_struct(
        n=n,
        mean=a["mean"] + delta * weight_b,
        m2=a["m2"] + b["m2"] + delta * delta * a["n"] * weight_b,
        min=F.least(a["min"], b["min"]),
        max=F.greatest(a["max"], b["max"]),
    )
    return (
        F.when(delta.isNotNull(), merged)
        .when(a["n"] > 0, a)
        .otherwise(F.coalesce(b, a))
    )


def merge_moments(
    summary: Column, reference_mean: Column, window: WindowSpec | None = None
) -> Column:
    """Merge the summaries in a group or window frame.

    Deviations are measured from ``reference_mean``, which must be the mean of any one of the
    summaries and constant across their rows.
    """
    count = summary["n"]
    delta = summary["mean"] - reference_mean
    aggregates = [
        F.sum(count),
        F.max(reference_mean),
        F.sum(count * delta),
        F.sum(summary["m2"] + count * delta * delta),
        F.min(summary["min"]),
        F.max(summary["max"]),
    ]
    n, base_mean, sum_deltas, sum_squares, min_value, max_value = _apply_window(
        aggregates, window
    )
    shift = F.try_divide(sum_deltas, n)
    return build_struct(
        n=n,
        mean=base_mean + shift,
        m2=F.abs(sum_squares - sum_deltas * shift),
        min=min_value,
        max=max_value,
    )


def pool_from_start(summary: Column, window: WindowSpec) -> Column:
    """Apply ``merge_moments`` over frames that begin at the start of their partition.

    These frames share their first non-null mean, so it serves as the reference mean.
    """
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return merge_moments(
        summary,
        F.first(summary["mean"], ignorenulls=True).over(cumulative_window),
        window,
    )


def mean(summary: Column) -> Column:
    """Return the mean, exact for constant values so that stuck sensors compare equal."""
    return F.when(summary["min"] == summary["max"], summary["min"]).otherwise(
        summary["mean"]
    )


def std(summary: Column) -> Column:
    """Return the sample standard deviation, or null for fewer than two values."""
    return F.when(summary["n"] > 1, F.sqrt(summary["m2"] / (summary["n"] - 1)))
