"""Monitoring tables updated incrementally from streams of readings and served predictions.

Each is a streaming aggregation whose changed groups are upserted, so late data corrects earlier
results and the final table does not depend on arrival order, batching or restarts.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hivegauge.config import VALID_RANGES, FeatureSpec, Intervals
from hivegauge.functions.values import finite, build_struct, to_utc_date, nan_to_null
from hivegauge.operators.impute import nullify_non_finite
from hivegauge.operators.monitoring import PREDICTION_KEY, is_right
from hivegauge.operators.outliers import temperature_alert
from hivegauge.operators.sensor_stats import summarise, to_statistics
from hivegauge.persistence.tables import partition_by_bucket, partition_by_day
from hivegauge.schema import (
    GATEWAY_TIME,
    HIVE_TEMPERATURE,
    LABEL,
    MODEL_VERSION,
    PREDICTION,
    PROBABILITIES,
    READING,
    SENSOR,
    SENSOR_TIME,
    SERVED_PREDICTION,
    SIZES,
)
from hivegauge.streaming.runtime import (
    deduplicate_stream,
    get_keyed_table,
    read_stream,
    upsert_rows,
)


@dataclass(frozen=True)
class Monitor:
    """A streaming aggregation with its upsert keys, partition expression and read filter."""

    input_schema: StructType
    aggregate: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    part: str
    shown_where: str = "true"

    def start(
        self, stream: DataFrame, output: str, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on any streaming source that matches the input schema."""
        return upsert_rows(self.aggregate(stream), self.keys, self.part, output, every)

    def follow(
        self, spark: SparkSession, table: str, output: str, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on rows appended to a Parquet table."""
        return self.start(read_stream(spark, table, self.input_schema), output, every)

    def read(self, spark: SparkSession, output: str) -> DataFrame:
        return (
            get_keyed_table(spark, output, self.keys, self.part)
            .read()
            .filter(self.shown_where)
        )


def running_statistics(
    readings: DataFrame, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Compute running statistics without imputation, keeping small fixed-size state per sensor."""
    last_seen = F.max(SENSOR_TIME).alias("last_timestamp")
    summaries = summarise(
        nullify_non_finite(readings, spec.measures), spec, also=[last_seen]
    )
    return to_statistics(summaries, spec)


def hourly_quality(readings: DataFrame, ranges: Intervals = VALID_RANGES) -> DataFrame:
    """Count null and out-of-range values per measure and UTC hour of arrival at the gateway."""
    checks = [
        build_struct(
            measure=F.lit(name),
            n_rows=F.count("*"),
            n_null=F.count_if(nan_to_null(name).isNull()),
            n_below=F.count_if(nan_to_null(name) < low),
            n_above=F.count_if(nan_to_null(name) > high),
        )
        for name, (low, high) in ranges.items()
    ]
    return (
        readings.groupBy(F.window(GATEWAY_TIME, "1 hour"))
        .agg(F.array(*checks).alias("checks"))
        .select(F.col("window.start").alias("hour_start"), F.inline("checks"))
    )


def colony_alerts(readings: DataFrame) -> DataFrame:
    """Flag days on which a hive's mean temperature indicates a dead colony or a faulty sensor.

    If later readings invalidate an alert, it is retracted by rewriting the day with a null ``alert``.
    Days with no extreme values cannot have triggered an alert and are never written.
    """
    dedup_keys = [SENSOR, SENSOR_TIME, "degrees"]
    # Adding zero normalizes -0.0 to 0.0 so they deduplicate as the same reading.
    temperature = (finite(HIVE_TEMPERATURE) + 0.0).alias("degrees")
    valid_readings = readings.select(SENSOR, SENSOR_TIME, temperature).dropna()
    min_temp, mean_temp, max_temp = (
        F.round(agg_fn("degrees"), 6) for agg_fn in (F.min, F.avg, F.max)
    )
    return (
        deduplicate_stream(valid_readings, dedup_keys)
        .groupBy(SENSOR, to_utc_date(SENSOR_TIME).alias("reading_day"))
        .agg(
            F.count("*").alias("n_readings"),
            F.avg("degrees").alias("mean_temperature"),
            temperature_alert(mean_temp).alias("alert"),
            F.coalesce(temperature_alert(min_temp), temperature_alert(max_temp)).alias(
                "extreme"
            ),
        )
        .filter(F.col("extreme").isNotNull())
        .drop("extreme")
    )


def sliding_accuracy(
    answers: DataFrame, span: str = "24 hours", step: str = "6 hours"
) -> DataFrame:
    """Compute prediction counts and accuracy per model version over sliding ``served_at`` windows."""
    predictions = answers.select(*PREDICTION_KEY, "served_at", PREDICTION, LABEL)
    metrics = {
        "n_calls": F.count("*"),
        **{
            f"n_{size.lower()}": F.count_if(F.col(PREDICTION) == size) for size in SIZES
        },
        "n_labelled": F.count(LABEL),
        "accuracy": F.avg(is_right().cast("int")),
    }
    return (
        deduplicate_stream(predictions, PREDICTION_KEY)
        .groupBy(MODEL_VERSION, F.window("served_at", span, step))
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .select(MODEL_VERSION, F.col("window.start").alias("window_start"), *metrics)
    )


def latest_answers(answers: DataFrame) -> DataFrame:
    """Return each sensor's latest served prediction, breaking ties by call ID, then model version."""
    probabilities = [
        F.col(PROBABILITIES)[size.lower()].alias(f"probability_{size.lower()}")
        for size in SIZES
    ]
    latest = F.max(F.struct("served_at", *PREDICTION_KEY, PREDICTION, *probabilities))
    return (
        answers.groupBy(SENSOR).agg(latest.alias("newest")).select(SENSOR, "newest.*")
    )


SENSOR_STATS = Monitor(
    READING, running_statistics, (SENSOR,), partition_by_bucket(SENSOR)
)
QUALITY_WINDOWS = Monitor(
    READING, hourly_quality, ("hour_start", "measure"), partition_by_day("hour_start")
)
COLONY_ALERTS = Monitor(
    READING,
    colony_alerts,
    (SENSOR, "reading_day"),
    "unix_date(reading_day)",
    "alert IS NOT NULL",
)
MODEL_ACCURACY = Monitor(
    SERVED_PREDICTION,
    sliding_accuracy,
    (MODEL_VERSION, "window_start"),
    partition_by_day("window_start"),
)
LATEST_PREDICTIONS = Monitor(
    SERVED_PREDICTION, latest_answers, (SENSOR,), partition_by_bucket(SENSOR)
)
