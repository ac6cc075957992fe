"""Label served predictions with the ground truth from each hive's next inspection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hivegauge.functions.values import build_struct
from hivegauge.models.store import Scorer
from hivegauge.operators.monitoring import is_right
from hivegauge.operators.ordered import latest, with_running_aggregates
from hivegauge.persistence.tables import KeyedTable, partition_by_day
from hivegauge.persistence.workspace import materialize
from hivegauge.schema import (
    LABEL,
    MEASURES,
    MODEL_VERSION,
    PREDICTION,
    PROBABILITIES,
    ROW_ID,
    SENSOR,
    SENSOR_TIME,
    SERVED_PREDICTION,
    SIZES,
)
from hivegauge.sources.requests import parse_requests

_PREDICTION_COLUMNS = (
    "request_id",
    SENSOR,
    "served_at",
    MODEL_VERSION,
    PREDICTION,
    PROBABILITIES,
)


def score_requests(requests_df: DataFrame, scorer: Scorer) -> DataFrame:
    """Score distinct valid requests the same way as the scoring stream, adding ``served_at``."""
    valid_df = parse_requests(requests_df.distinct()).filter("valid")
    served_at = F.col("received_at").alias("served_at")
    readings_df = materialize(
        valid_df.select("request_id", SENSOR, served_at, *MEASURES)
    )
    return scorer.score(readings_df, _PREDICTION_COLUMNS[:3], stored_only=True).select(
        *_PREDICTION_COLUMNS
    )


def with_next_inspection(
    predictions_df: DataFrame, readings_df: DataFrame
) -> DataFrame:
    """Add the label and timestamp of the sensor's first labelled reading at or after ``served_at``.

    Timestamp ties are broken by the highest ``row_id``. If no reading matches, the label,
    ``labelled_at`` and ``correct`` are null. This forward as-of join avoids pairing predictions
    with readings: it unions both inputs and scans each sensor in reverse time order, splitting
    hot keys into several blocks.
    """
    inspections_df = (
        readings_df.dropna(subset=[SENSOR, SENSOR_TIME, LABEL])
        .groupBy(SENSOR, F.col(SENSOR_TIME).alias("labelled_at"))
        .agg(F.max_by(LABEL, ROW_ID).alias(LABEL))
        .select(SENSOR, F.struct(LABEL, "labelled_at").alias("found"))
    )
    events_df = predictions_df.unionByName(inspections_df, allowMissingColumns=True)
    reverse_time_key = -F.unix_micros(F.coalesce("served_at", "found.labelled_at"))
    # Inspections have a null request_id, so they sort before predictions with the same timestamp.
    backfilled_df = with_running_aggregates(
        materialize(events_df.withColumn("backwards", reverse_time_key)),
        [SENSOR],
        ["backwards", "request_id"],
        {"next": latest(F.col("found"))},
    )
    labelled_df = backfilled_df.filter(F.isnull("found")).select(
        *predictions_df.columns, "next.*"
    )
    return labelled_df.withColumn("correct", is_right())


def get_labelled_predictions_table(spark: SparkSession, table_path: str) -> KeyedTable:
    """Return the table maintained by ``run_labelling``."""
    return KeyedTable(
        spark,
        table_path,
        ["request_id", "served_at"],
        part=partition_by_day("served_at"),
    )


def run_labelling(
    predictions_df: DataFrame, readings_df: DataFrame, table_path: str
) -> DataFrame:
    """Upsert predictions labelled with their next inspection and return the full table.

    A rerun accepts either all readings or only new ones. It inserts new predictions and updates
    existing ones when it finds a different inspection that is no later than the stored one.
    """
    table = get_labelled_predictions_table(predictions_df.sparkSession, table_path)
    updates_df = with_next_inspection(predictions_df, readings_df)
    if table.exists():
        updates_df = materialize(updates_df)
        inspection = F.struct("labelled_at", LABEL)
        stored_df = table.read(near=updates_df).select(
            *table.keys, inspection.alias("stored")
        )
        stored_ts = F.col("stored.labelled_at")
        new_ts = F.col("labelled_at")
        should_update = (new_ts <= F.coalesce(stored_ts, new_ts)) & (
            inspection != F.col("stored")
        )
        joined_df = updates_df.join(stored_df, list(table.keys), "left")
        updates_df = joined_df.filter(F.isnull("stored") | should_update).select(
            *updates_df.columns
        )
    table.upsert(updates_df)
    return table.read()


def to_serving_log(labelled_df: DataFrame) -> DataFrame:
    """Convert labelled predictions to the serving log schema used by the accuracy reports."""
    class_probs = {
        size.lower(): F.try_element_at(PROBABILITIES, F.lit(size)) for size in SIZES
    }
    log_columns = {
        "call_id": F.col("request_id"),
        PROBABILITIES: build_struct(**class_probs),
    }
    return labelled_df.withColumns(log_columns).select(*SERVED_PREDICTION.names)
