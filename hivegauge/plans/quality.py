"""Data quality queries for readings and their labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hivegauge.config import VALID_RANGES, Validation
from hivegauge.operators.drift import compute_distribution_drift
from hivegauge.operators.labels import class_balance, label_histories
from hivegauge.operators.quality import (
    count_violations_by_device,
    findings,
    count_missing_patterns,
    approx_profile,
)
from hivegauge.operators.quantiles import approx_quantiles
from hivegauge.persistence.tables import read_table
from hivegauge.schema import (
    GATEWAY,
    GATEWAY_FIRMWARE,
    LABEL,
    MEASURES,
    ROW_ID,
    SENSOR,
    SENSOR_FIRMWARE,
    SENSOR_TIME,
    SIZES,
    TEXT_COLUMNS,
)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pre-training null and range checks per column, with sample out-of-range values."""
    return findings(read_table(spark, data_dir, "readings"), Validation(), [ROW_ID])


def quality_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with missing or out-of-range measures by gateway and by firmware version."""
    device_columns = [GATEWAY, SENSOR_FIRMWARE, GATEWAY_FIRMWARE]
    return count_violations_by_device(
        read_table(spark, data_dir, "readings"), device_columns, VALID_RANGES, SENSOR
    )


def incomplete_row_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per combination of null columns to show the impact of dropping incomplete rows."""
    return count_missing_patterns(read_table(spark, data_dir, "readings"), LABEL, SIZES)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of the training readings and the new readings."""
    datasets = {
        name: read_table(spark, data_dir, name) for name in ("readings", "new_readings")
    }
    return class_balance(datasets, "readings", LABEL, SENSOR)


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors with conflicting labels, which sensor-level features cannot distinguish."""
    labelled_df = read_table(spark, data_dir, "readings").dropna(subset=[SENSOR, LABEL])
    return (
        label_histories(labelled_df, [SENSOR], [SENSOR_TIME, ROW_ID], LABEL)
        .filter(F.array_size("labels") > 1)
        .select(
            SENSOR,
            "labels",
            "n_rows",
            "majority_label",
            (F.col("n_rows") - F.col("n_majority")).alias("n_minority"),
            "n_changes",
            F.col("last")[LABEL].alias("last_label"),
        )
    )


def approx_quantile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's outlier bounds and median in one scan, within 0.1% rank error."""
    return approx_quantiles(
        read_table(spark, data_dir, "readings"), MEASURES, [1, 50, 99]
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts and most frequent values of key and string columns in one scan."""
    return approx_profile(
        read_table(spark, data_dir, "readings"), [SENSOR, *TEXT_COLUMNS, LABEL]
    )


def measure_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's drift between training and new readings. Does not require labels."""
    readings = read_table(spark, data_dir, "readings")
    return compute_distribution_drift(
        readings, read_table(spark, data_dir, "new_readings"), MEASURES
    )
