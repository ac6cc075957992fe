"""Point-in-time and trailing-window sensor statistics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hivegauge.config import FeatureSpec
from hivegauge.functions import moments
from hivegauge.functions.values import to_utc_date
from hivegauge.operators.impute import nullify_non_finite
from hivegauge.operators.ordered import RunningAggregate, scan_in_blocks, total
from hivegauge.operators.sensor_stats import (
    N_ROWS,
    derive_features,
    summarise,
    summary_name,
    to_statistics,
)
from hivegauge.operators.skew import (
    find_hot_keys,
    key_bucket,
    salted_join,
    shuffle_partitions,
)

N_EARLIER = "n_earlier"

# A summary has five fields per measure, so up to this many readings are cheaper to shuffle and sort.
_READINGS_PER_SUMMARY = 3


def compute_point_in_time_features(
    readings: DataFrame, spec: FeatureSpec, time_col: str, row_id_col: str
) -> DataFrame:
    """Compute features for each timestamped reading from its sensor's strictly earlier readings.

    Nulls are not imputed, and readings that share a timestamp are not in each other's history.
    """
    valid_df = nullify_non_finite(
        readings.dropna(subset=[spec.key, time_col]), spec.measures
    )
    hot_keys = find_hot_keys(valid_df, [spec.key])
    regular_df, hot_df = hot_keys.split(valid_df) if hot_keys else (valid_df, None)
    history = _history_by_window(regular_df, spec, time_col)
    if hot_keys:
        history = history.unionByName(
            _history_in_blocks(hot_df, spec, time_col, row_id_col)
        )
    return derive_features(history, spec)


def _history_by_window(
    readings: DataFrame, spec: FeatureSpec, time_col: str
) -> DataFrame:
    preceding_window = (
        Window.partitionBy(spec.key)
        .orderBy(F.unix_micros(time_col))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    summaries = {
        summary_name(m): moments.compute_moments(F.col(m), preceding_window)
        for m in spec.measures
    }
    history = readings.withColumns(
        {N_EARLIER: F.count("*").over(preceding_window), **summaries}
    )
    return to_statistics(history, spec)


def _history_in_blocks(
    readings: DataFrame, spec: FeatureSpec, time_col: str, row_id_col: str
) -> DataFrame:
    """Compute point-in-time statistics for hot sensors.

    Pre-aggregates by timestamp, since a stuck clock can give most of a sensor's rows the same one.
    """
    summary_cols = [summary_name(measure) for measure in spec.measures]
    per_timestamp = summarise(readings, spec, [time_col]).withColumnsRenamed(
        {n: f"own_{n}" for n in summary_cols}
    )
    aggregates = {
        n: RunningAggregate(F.col(f"own_{n}"), moments.pool_from_start, moments.merge)
        for n in summary_cols
    }
    aggregates[N_EARLIER] = total(F.col(N_ROWS))
    history = scan_in_blocks(per_timestamp, [spec.key], [time_col], aggregates).select(
        spec.key, time_col, *aggregates
    )
    hot_keys = find_hot_keys(readings, [spec.key, time_col])
    return salted_join(
        readings, to_statistics(history, spec), hot_keys, [row_id_col], "inner"
    )


def trailing_statistics(
    readings: DataFrame, spec: FeatureSpec, time_col: str, n_days: int = 7
) -> DataFrame:
    """Compute trailing ``n_days`` statistics for each sensor and UTC day that has a reading.

    Readings are aggregated by day first, so the window sees one row per sensor and calendar day.
    Sensors with dense readings use map-side aggregation. For sparse ones that would enlarge the
    data, so their raw readings are shuffled once instead.
    """
    timestamped = nullify_non_finite(readings.dropna(subset=[time_col]), spec.measures)
    dated = timestamped.filter(F.col(spec.key).isNotNull()).withColumn(
        "_day", F.unix_date(to_utc_date(time_col))
    )
    is_dense = _is_in_dense_bucket(dated, spec.key)
    dense_summaries = _merge_daily_summaries(
        summarise(dated.filter(is_dense), spec, ["_day"]), spec, n_days
    )
    sparse_summaries = _merge_daily_summaries(
        _summarise_days_by_window(dated.filter(~is_dense), spec), spec, n_days
    )
    return to_statistics(dense_summaries.unionByName(sparse_summaries), spec)


def _is_in_dense_bucket(dated: DataFrame, key: str) -> Column:
    """Return a predicate for sensors in buckets where daily aggregation reduces the data size.

    The estimate only selects the execution strategy; both produce the same statistics.
    """
    bucket = key_bucket(dated.sparkSession, [key])
    n_summaries = F.approx_count_distinct(F.xxhash64(key, "_day"), rsd=0.1)
    reduces_size = F.count("*") > _READINGS_PER_SUMMARY * n_summaries
    buckets = dated.groupBy(bucket).agg(reduces_size).collect()
    dense_buckets = [bucket_id for bucket_id, is_dense in buckets if is_dense]
    # When all buckets are dense or all are sparse, a literal lets Spark prune the unused scan.
    return (
        bucket.isin(dense_buckets)
        if 0 < len(dense_buckets) < len(buckets)
        else F.lit(bool(dense_buckets))
    )


def _summarise_days_by_window(dated: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Compute daily summaries, already partitioned and sorted for ``_merge_daily_summaries``."""
    sensor_window = Window.partitionBy(spec.key).orderBy("_day")
    day_window = sensor_window.rangeBetween(Window.currentRow, Window.currentRow)
    summaries = {
        summary_name(m): moments.compute_moments(F.col(m), day_window)
        for m in spec.measures
    }
    is_first_of_day = F.row_number().over(sensor_window) == F.rank().over(sensor_window)
    # Rows get much wider after the shuffle, so AQE must not coalesce partitions by size.
    return (
        dated.select(spec.key, "_day", *spec.measures)
        .repartition(shuffle_partitions(dated.sparkSession), spec.key)
        .withColumns(
            {
                N_ROWS: F.count("*").over(day_window),
                **summaries,
                "_opens_day": is_first_of_day,
            }
        )
        .filter("_opens_day")
        .select(spec.key, "_day", N_ROWS, *summaries)
    )


def _merge_daily_summaries(
    daily_summaries: DataFrame, spec: FeatureSpec, n_days: int
) -> DataFrame:
    """Merge each daily summary with the sensor's summaries for the previous ``n_days - 1`` days."""
    trailing_window = (
        Window.partitionBy(spec.key)
        .orderBy("_day")
        .rangeBetween(1 - n_days, Window.currentRow)
    )
    summary_cols = [summary_name(measure) for measure in spec.measures]
    origins = [
        F.array_min(f"days.{name}.mean").alias(f"{name}_origin")
        for name in summary_cols
    ]
    return (
        daily_summaries.withColumn(
            "days",
            F.collect_list(F.struct(N_ROWS, *summary_cols)).over(trailing_window),
        )
        .select(
            spec.key,
            F.date_from_unix_date("_day").alias("reading_day"),
            "days",
            *origins,
        )
        .select("*", F.inline("days"))
        .groupBy(spec.key, "reading_day")
        .agg(
            F.sum(N_ROWS).alias(N_ROWS),
            *[
                moments.merge_moments(F.col(name), F.col(f"{name}_origin")).alias(name)
                for name in summary_cols
            ],
        )
    )
