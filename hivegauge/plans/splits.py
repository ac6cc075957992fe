"""Queries that split the readings for model validation."""

from pyspark.sql import DataFrame, SparkSession

from hivegauge.operators.components import group_connected_sensors
from hivegauge.operators.split import assign_folds, assign_holdout_split
from hivegauge.persistence.tables import read_table
from hivegauge.schema import GATEWAY, LABEL, ROW_ID, SENSOR


def _read_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings").select(ROW_ID, LABEL).dropna()


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled readings 80/20 deterministically, preserving exact class proportions."""
    return assign_holdout_split(
        _read_labelled_rows(spark, data_dir), [ROW_ID], stratify_by=LABEL
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled readings exactly 80/20 without stratification."""
    return assign_holdout_split(_read_labelled_rows(spark, data_dir), [ROW_ID])


def sensor_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign five stratified folds, grouped by sensor to prevent feature leakage across folds."""
    return assign_folds(read_table(spark, data_dir, "readings"), SENSOR, LABEL)


def gateway_linked_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sensors connected by shared gateways, whose ambient temperatures leak across splits."""
    return group_connected_sensors(
        read_table(spark, data_dir, "readings"), SENSOR, GATEWAY
    )
