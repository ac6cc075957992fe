"""Scalar column expressions for measurements and timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def finite(name: str) -> Column:
    """Cast the column to double, replacing NaN and infinities with null."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return F.expr(
        f"if(abs(double(`{name}`)) < double('Infinity'), double(`{name}`), NULL)"
    )


def nan_to_null(name: str) -> Column:
    """Replace NaN with null, preserving infinities."""
    return F.when(~F.isnan(name), F.col(name))


def is_out_of_range(name: str, low: float, high: float) -> Column:
    """Flag values outside the inclusive bounds. Null and NaN are never flagged."""
    value = F.col(name)
    return ((value < low) | (value > high)) & ~F.isnan(value)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to the bounds. Unlike ``greatest``/``least``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def exceeds_threshold(value: Column, threshold: float) -> Column:
    """Return 1 if the value exceeds the threshold, otherwise 0 (including for null)."""
    return F.when(value > threshold, 1).otherwise(0)


def to_utc_date(name: str) -> Column:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(name) / SECONDS_PER_DAY).cast("int")
    )


def build_struct(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def once(value: Column) -> Column:
    """Force ``value`` to be evaluated only once per row. Use at most once per ``select``.

    Predicate pushdown through a plain projection inlines the expression at every reference, which
    would parse the same text repeatedly. A generator acts as a barrier to that pushdown.
    """
    return F.explode(F.array(value))
