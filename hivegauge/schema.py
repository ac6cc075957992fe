"""Column names and schemas shared across jobs."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ROW_ID = "row_id"
SENSOR = "sensor_id"
GATEWAY = "gateway_id"
SENSOR_TIME = "timestamp_sensor"
GATEWAY_TIME = "timestamp_gateway"
HIVE_TEMPERATURE = "temperature_sensor"
OUTSIDE_TEMPERATURE = "temperature_gateway"
SIGNAL = "ihs_to_gw_transmission_strength"
SENSOR_FIRMWARE = "firmware_version_sensor"
GATEWAY_FIRMWARE = "firmware_version_gateway"
INSPECTION = "experiment_point_id"
LABEL = "colony_size"
PREDICTION = "predicted_strength"
PROBABILITIES = "prediction_probabilities"
MODEL_VERSION = "model_version"

TEMPERATURES = (HIVE_TEMPERATURE, OUTSIDE_TEMPERATURE)
MEASURES = (*TEMPERATURES, SIGNAL)
TEXT_COLUMNS = (SENSOR_FIRMWARE, GATEWAY, GATEWAY_FIRMWARE, INSPECTION)
SIZES = ("L", "M", "S")

# Composite key of a reading loaded from CSV.
LINE_ID = ("file_path", "line_no")

# Holds CSV fields that are not in the schema, as an array of ``name`` and ``value`` structs.
EXTRA_FIELDS = "extra_fields"

# Row identifier columns that distinguish a sensor's readings, across all source types.
ROW_NUMBERS = (ROW_ID, "line_no", "request_id")

# Maps table columns to their CSV/JSON field names, where the two differ.
EXPORT_NAMES = {SENSOR_TIME: "timestamp", LABEL: "size"}


def export_name(column: str) -> str:
    """Return the CSV/JSON field name for a table column."""
    return EXPORT_NAMES.get(column, column)


def table_name(field: str) -> str:
    """Return the table column name for a CSV/JSON field."""
    return next(
        (column for column, name in EXPORT_NAMES.items() if name == field), field
    )


def nullable_struct(**types: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


READING_VALUES = nullable_struct(
    sensor_id=LongType(),
    timestamp_sensor=TimestampType(),
    temperature_sensor=DoubleType(),
    firmware_version_sensor=StringType(),
    gateway_id=StringType(),
    timestamp_gateway=TimestampType(),
    ihs_to_gw_transmission_strength=DoubleType(),
    firmware_version_gateway=StringType(),
    temperature_gateway=DoubleType(),
    experiment_point_id=StringType(),
    colony_size=StringType(),
)

READING = StructType([StructField(ROW_ID, LongType()), *READING_VALUES.fields])

CSV_LINE = nullable_struct(
    file_path=StringType(), line_no=LongType(), line=StringType()
)

REQUEST = nullable_struct(
    request_id=LongType(), received_at=TimestampType(), body=StringType()
)

SERVED_PREDICTION = nullable_struct(
    call_id=LongType(),
    model_version=StringType(),
    sensor_id=LongType(),
    served_at=TimestampType(),
    predicted_strength=StringType(),
    prediction_probabilities=nullable_struct(
        l=DoubleType(), m=DoubleType(), s=DoubleType()
    ),
    colony_size=StringType(),
)

RUN_SCORES = ("train_accuracy", "val_accuracy", "train_f1_macro", "val_f1_macro")

RUN_METRICS = nullable_struct(
    **dict.fromkeys(RUN_SCORES, DoubleType()),
    val_confusion_matrix=ArrayType(ArrayType(LongType())),
    feature_importances=ArrayType(
        nullable_struct(feature=StringType(), importance=DoubleType())
    ),
)

RUN_RECORD = nullable_struct(
    run_timestamp=StringType(),
    config_path=StringType(),
    model_path=StringType(),
    metrics=RUN_METRICS,
    data_source_path=StringType(),
    features_used=ArrayType(StringType()),
    preprocessor_state_path=StringType(),
)
