"""Helpers for building small inputs and for comparing results."""

import csv
import math
import os
import random
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hivegauge.operators.skew import TASK_ROWS
from hivegauge.persistence.workspace import get_checkpoint_dir, create_small_dataframe
from hivegauge.schema import SIGNAL, export_name

START = datetime(2024, 4, 1, tzinfo=timezone.utc)

# Spark settings that force small inputs through the large-scale code paths.
LARGE_SCALE_CONF = {TASK_ROWS: "20", "spark.sql.autoBroadcastJoinThreshold": "-1"}


def data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def list_scratch_files(spark: SparkSession) -> set[Path]:
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    return {path for path in checkpoint_dir.rglob("*") if path.is_file()}


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Return the number of rows written by each shuffle of an already collected DataFrame."""
    return _get_shuffle_metric(df, "shuffleRecordsWritten")


def get_shuffle_bytes(df: DataFrame) -> list[int]:
    """Return the uncompressed size in bytes of each shuffle of an already collected DataFrame."""
    return _get_shuffle_metric(df, "dataSize")


def _get_shuffle_metric(df: DataFrame, metric: str) -> list[int]:
    values = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            values.append(node.metrics().apply(metric).value())
        elif node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return values


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in ``input_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(input_dir).glob("*.parquet"):
            files = table_path / "**/*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def write_rows(
    path: Path, rows: Iterable[Mapping[str, Any]], schema: StructType
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)
    return str(path)


def write_csv(path: Path, rows: list[Mapping[str, Any]]) -> str:
    with path.open("w", newline="") as file:
        csv.writer(file).writerows(
            [map(export_name, rows[0]), *(row.values() for row in rows)]
        )
    return str(path)


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return create_small_dataframe(
        spark, [dict(zip(columns, row)) for row in rows], schema
    )


def _is_close(a: Any, b: Any) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_is_close, a, b))
    return a == b


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [str(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.6f}" for value in row if isinstance(value, float)
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _type_names(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            f.name,
            f"list<{f.type.value_type}>" if pa.types.is_list(f.type) else str(f.type),
        )
        for f in table.schema
    ]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order; floats may differ by 1e-9."""
    assert _type_names(actual) == _type_names(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} differs from {expected_row}"


def make_hive_readings(
    n_sensors: int = 30, n_each: int = 12, seed: int = 1
) -> list[dict[str, Any]]:
    """Generate synthetic readings with no nulls, where hive temperature rises with colony size."""
    rng = random.Random(seed)
    rows = []
    for reading_index in range(n_each):
        for sensor_id in range(n_sensors):
            colony_size, mean_temperature = [("L", 35), ("M", 31), ("S", 27)][
                sensor_id % 3
            ]
            timestamp = START + timedelta(days=2 * reading_index, minutes=sensor_id)
            rows.append(
                {
                    "row_id": len(rows),
                    "sensor_id": sensor_id,
                    "timestamp_sensor": timestamp,
                    "temperature_sensor": rng.gauss(mean_temperature, 0.5),
                    "firmware_version_sensor": "1.0",
                    "gateway_id": f"gw-{sensor_id // 4}",
                    "timestamp_gateway": timestamp + timedelta(seconds=5),
                    SIGNAL: float(rng.randint(-80, -70)),
                    "firmware_version_gateway": "2.0",
                    "temperature_gateway": rng.gauss(15, 3),
                    "experiment_point_id": f"ep-{sensor_id}",
                    "colony_size": colony_size,
                }
            )
    return rows
