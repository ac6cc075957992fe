"""Data quality checks and profiling of raw readings. Only ``require_columns`` rejects input."""

import logging
import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from hivegauge.config import Intervals, Validation
from hivegauge.functions.values import is_out_of_range, build_struct
from hivegauge.operators.impute import numeric_columns

log = logging.getLogger(__name__)

N_EXAMPLES = 3


class MissingColumnsError(ValueError):
    """Raised when the input is missing columns that the configuration requires."""

    def __init__(self, columns: Sequence[str]):
        super().__init__(f"The input is missing required columns: {list(columns)}")


def require_columns(df: DataFrame, required: Sequence[str]) -> None:
    """Raise ``MissingColumnsError`` listing all missing required columns, if there are any."""
    if missing := [name for name in required if name not in df.columns]:
        raise MissingColumnsError(missing)


def is_missing(df: DataFrame, column: str) -> Column:
    """Return a predicate for null or floating-point NaN. Empty strings do not count as missing."""
    can_be_nan = isinstance(df.schema[column].dataType, (DoubleType, FloatType))
    return F.isnull(column) | F.isnan(column) if can_be_nan else F.isnull(column)


def applicable_ranges(df: DataFrame, ranges: Intervals) -> Intervals:
    """Return the range rules on existing numeric columns, warning about non-numeric ones."""
    numeric = numeric_columns(df)
    for name in ranges.keys() & set(df.columns) - numeric:
        log.warning("Skipping the range check of %s: not numeric", name)
    return {name: limits for name, limits in ranges.items() if name in numeric}


def violation_counts(df: DataFrame, check_nulls: bool, ranges: Intervals) -> Column:
    """Build an aggregate listing ``column_name``, ``check_name`` and ``n_rows`` for each check."""
    checks = {
        (name, "null"): is_missing(df, name) for name in df.columns if check_nulls
    }
    checks |= {
        (name, "range"): is_out_of_range(name, *limits)
        for name, limits in ranges.items()
    }
    count_structs = [
        build_struct(
            column_name=F.lit(name),
            check_name=F.lit(check),
            n_rows=F.count_if(is_violation),
        )
        for (name, check), is_violation in checks.items()
    ]
    return F.array(*count_structs).cast(
        "array<struct<column_name:string,check_name:string,n_rows:long>>"
    )


def findings(df: DataFrame, rules: Validation, order_by: Sequence[str]) -> DataFrame:
    """Return one row per column and check (``null`` or ``range``) with violations.

    All counts come from one scan. ``examples`` are the first out-of-range values by ``order_by``.
    """
    require_columns(df, rules.required_columns)
    ranges = applicable_ranges(df, rules.ranges)
    counts_expr = violation_counts(df, rules.check_nulls, ranges).alias("counts")
    counts = (
        df.agg(counts_expr, F.count("*").alias("n_all"))
        .select(F.inline("counts"), "n_all")
        .filter(F.col("n_rows") > 0)
    )
    examples = out_of_range_examples(df, ranges, order_by)
    return counts.join(examples, ["column_name", "check_name"], "left").select(
        "column_name",
        "check_name",
        "n_rows",
        (F.col("n_rows") / F.col("n_all")).alias("share"),
        F.coalesce("examples", F.array().cast("array<double>")).alias("examples"),
    )


def out_of_range_examples(
    df: DataFrame, ranges: Intervals, order_by: Sequence[str]
) -> DataFrame:
    """Return the first out-of-range values as ``examples`` for each ``column_name`` that has any.

    Spark applies the rank limit inside each scan task, so only a few rows per task are shuffled.
    """
    violations = [
        F.struct(
            F.lit(name),
            F.when(is_out_of_range(name, *limits), F.col(name).cast("double")),
        )
        for name, limits in ranges.items()
    ]
    rank = F.row_number().over(Window.partitionBy("column_name").orderBy(*order_by))
    violations_type = "array<struct<column_name:string,value:double>>"
    out_of_range = [is_out_of_range(name, *limits) for name, limits in ranges.items()]
    return (
        df.filter(reduce(or_, out_of_range, F.lit(False)))
        .select(*order_by, F.inline(F.array(*violations).cast(violations_type)))
        .filter(F.col("value").isNotNull())
        .withColumn("rank", rank)
        .filter(F.col("rank") <= N_EXAMPLES)
        .groupBy("column_name")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "value")))["value"].alias(
                "examples"
            )
        )
        .withColumn("check_name", F.lit("range"))
    )


def count_violations_by_device(
    readings: DataFrame, dimensions: Sequence[str], ranges: Intervals, key: str
) -> DataFrame:
    """Count rows with a missing or out-of-range measure per value of each dimension column."""
    missing = reduce(or_, [is_missing(readings, name) for name in ranges])
    out_of_range = reduce(
        or_, [is_out_of_range(name, *limits) for name, limits in ranges.items()]
    )
    counts = {
        "n_rows": F.count("*"),
        "n_missing": F.count_if(missing),
        "n_out_of_range": F.count_if(out_of_range),
        "n_bad": F.count_if(missing | out_of_range),
    }
    # A sensor uses few devices, so pre-aggregating leaves far fewer rows to unpivot.
    sensor_counts = readings.groupBy(key, *dimensions).agg(
        *[v.alias(n) for n, v in counts.items()]
    )
    return (
        sensor_counts.unpivot([key, *counts], list(dimensions), "dimension", "device")
        .groupBy("dimension", "device")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count_distinct(key).alias("n_sensors"),
            F.sum("n_missing").alias("n_missing"),
            F.sum("n_out_of_range").alias("n_out_of_range"),
            (F.sum("n_bad") / F.sum("n_rows")).alias("bad_share"),
        )
    )


def is_complete(df: DataFrame) -> Column:
    """Return a predicate for rows with no missing values."""
    return ~reduce(or_, [is_missing(df, name) for name in df.columns])


def count_missing_patterns(
    df: DataFrame, label: str, classes: Sequence[str]
) -> DataFrame:
    """Count rows, in total and per class, for each observed combination of missing columns."""
    columns = sorted(df.columns)
    class_counts = {
        f"n_{value.lower()}": F.count_if(F.col(label) == value) for value in classes
    }
    missing_flags = [is_missing(df, name).alias(f"lacks_{name}") for name in columns]
    pattern = F.concat_ws(
        ",", *[F.when(F.col(f"lacks_{name}"), name) for name in columns]
    )
    total_rows = df.agg(F.count("*")).scalar()
    return (
        df.groupBy(*missing_flags)
        .agg(
            F.count("*").alias("n_rows"),
            *[n.alias(name) for name, n in class_counts.items()],
        )
        .select(
            pattern.alias("missing_columns"),
            "n_rows",
            (F.col("n_rows") / total_rows).alias("share"),
            *class_counts,
            (pattern == "").alias("kept"),
        )
    )


def approx_profile(
    df: DataFrame, columns: Sequence[str], count_error: float = 0.001
) -> DataFrame:
    """Estimate each column's distinct count and most frequent value in one scan, using sketches.

    Distinct counts have a standard error below 1 %. Value counts are off by at most
    ``count_error`` times the column's non-null count.
    """
    max_items_tracked = math.ceil(8 / count_error)
    profiles = []
    for name in columns:
        # Hash the values first: the HLL sketch skips empty strings, which must be counted here.
        hashed = F.when(F.isnotnull(name), F.xxhash64(name))
        top_k_sql = f"approx_top_k(`{name}`, 1, {max_items_tracked}) FILTER (WHERE `{name}` IS NOT NULL)"
        most_frequent = F.get(F.expr(top_k_sql), 0)
        profiles.append(
            build_struct(
                column_name=F.lit(name),
                n_values=F.count(name),
                n_null=F.count_if(F.isnull(name)),
                n_distinct=F.hll_sketch_estimate(F.hll_sketch_agg(hashed, 14)),
                # If no frequency exceeds the sketch's error bound, any value is a valid fallback.
                top_value=F.coalesce(most_frequent["item"], F.min(name)).cast("string"),
                top_count=F.coalesce(
                    most_frequent["count"], F.least(F.count(name), F.lit(1))
                ),
            )
        )
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))
