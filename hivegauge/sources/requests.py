"""Validate JSON scoring requests against the request schema, in batch or streaming mode."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hivegauge.functions import json_values as json
from hivegauge.functions.text import parse_decimal, parse_whole
from hivegauge.functions.values import once
from hivegauge.schema import (
    GATEWAY,
    GATEWAY_FIRMWARE,
    GATEWAY_TIME,
    INSPECTION,
    MEASURES,
    SENSOR,
    SENSOR_FIRMWARE,
)

REQUIRED_FIELDS = (SENSOR, "timestamp")
OPTIONAL_TEXT_FIELDS = (
    SENSOR_FIRMWARE,
    GATEWAY,
    GATEWAY_TIME,
    GATEWAY_FIRMWARE,
    INSPECTION,
)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add ``valid``, ``errors`` and the typed fields of ``body`` (null for invalid requests).

    ``errors`` lists the invalid fields in ascending order, or ``body`` if the body is not a single
    JSON object. Numeric fields accept strings, but string fields do not accept numbers. Unknown
    fields are ignored, and timestamps are passed through as strings.
    """
    names = [*REQUIRED_FIELDS, *MEASURES, *OPTIONAL_TEXT_FIELDS]
    raw_fields = {name: json.member(F.col("document"), name) for name in names}
    text_fields = {name: F.col(f"{name}_as_text") for name in names}
    typed_fields = {
        name: F.when(json.is_string(raw_fields[name]), text_fields[name])
        for name in names
    }
    typed_fields[SENSOR] = parse_whole(text_fields[SENSOR])
    for name in MEASURES:
        typed_fields[name] = F.coalesce(
            parse_decimal(text_fields[name]), json.as_number(raw_fields[name])
        )

    def is_invalid(name: str) -> Column:
        is_required = name in REQUIRED_FIELDS
        if name in (SENSOR, *MEASURES):
            return F.isnull(name) & (text_fields[name].isNotNull() | is_required)
        # A type check is enough, so the string is only extracted if the caller uses the column.
        return ~json.has_type(raw_fields[name], "STRING", or_null=not is_required)

    invalid_fields = [F.when(is_invalid(name), name) for name in sorted(names)]
    errors = F.when(F.isnull("document"), "body").otherwise(
        F.concat_ws(",", *invalid_fields)
    )
    is_valid = F.col("faults") == ""
    return (
        requests.withColumn("document", once(json.parse_object(F.col("body"))))
        .withColumns(
            {f"{name}_as_text": json.as_text(raw_fields[name]) for name in names}
        )
        .withColumns(typed_fields)
        .withColumn("faults", once(errors))
        .select(
            *requests.columns,
            is_valid.alias("valid"),
            F.array_remove(F.split("faults", ","), "").alias("errors"),
            *[F.when(is_valid, F.col(name)).alias(name) for name in names],
        )
        .withColumnRenamed("timestamp", "timestamp_text")
    )
