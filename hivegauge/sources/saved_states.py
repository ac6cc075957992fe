"""The ``preprocessor_state.json`` files of earlier, single-machine runs, as rows.

A file's ``fit_params`` maps names to numbers, or to frames in which ``data[i][j]`` is statistic
``columns[j]`` of sensor ``index[i]``. Frames grow with the fleet, beyond what Spark's variant type
holds, so each file is parsed once in Python and at once broken up into a row per sensor.
"""

import json
from collections.abc import Iterator
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hivegauge.functions.text import file_name, parse_whole
from hivegauge.functions.values import nan_to_null
from hivegauge.persistence.workspace import materialize
from hivegauge.schema import SENSOR
from hivegauge.sources.model_folders import STATE_FILENAME

# Each file yields one row with ``readable`` and ``features``, plus one per scalar and frame row.
_PARSED_STATE_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "readable": pa.bool_(),
        "features": pa.list_(pa.string()),
        "index": pa.string(),
        "names": pa.list_(pa.string()),
        "values": pa.list_(pa.float64()),
    }
)


class SavedStates:
    """The state files in a listing, parsed once and materialized to scratch storage.

    A file is readable if it is a single JSON object of any size. A bare ``NaN`` is treated as null,
    and duplicate keys keep the last value. Parameters with unsupported shapes are ignored, as are
    frames whose data does not match their index and columns, and rows with a non-integer index.
    """

    def __init__(self, listing: DataFrame):
        state_files = listing.where(file_name(F.col("file_path")) == STATE_FILENAME)
        # Rebalance to spread a large file's rows across tasks before their values are exploded.
        self._rows = materialize(_parse_state_files(state_files).hint("rebalance"))

    def files(self) -> DataFrame:
        """Return each ``file_path`` with its ``readable`` flag and ``features`` list."""
        return self._rows.select("file_path", "readable", "features").dropna(
            subset="readable"
        )

    def values(self) -> DataFrame:
        """Return ``file_path``, ``name``, ``sensor_id`` (null for scalars) and ``value``."""
        df = self._rows.withColumn(SENSOR, parse_whole(F.col("index")))
        cells = F.inline(F.arrays_zip("names", "values")).alias("name", "value")
        return (
            df.where(F.isnull("index") | F.isnotnull(SENSOR))
            .select("file_path", SENSOR, cells)
            .select("file_path", "name", SENSOR, nan_to_null("value").alias("value"))
        )


def _parse_state_files(state_files: DataFrame) -> DataFrame:
    # Nested helpers are serialized with the task, so executors do not need the package installed.
    def to_float(value: Any) -> float | None:
        return (
            float(str(value))
            if type(value) is int
            else value if type(value) is float else None
        )

    def is_list(value: Any, length: int | None = None) -> bool:
        return isinstance(value, list) and length in (None, len(value))

    def parse_frame(frame: dict[str, Any]) -> Iterator[dict[str, Any]]:
        index, columns, data = map(frame.get, ("index", "columns", "data"))
        if is_list(index) and is_list(columns) and is_list(data, len(index)):
            names = list(map(str, columns))
            if all(is_list(cells, len(names)) for cells in data):
                for sensor_id, cells in zip(index, data):
                    yield {
                        "index": str(sensor_id),
                        "names": names,
                        "values": [*map(to_float, cells)],
                    }

    def parse_file(content: bytes | None) -> Iterator[dict[str, Any]]:
        try:
            document = json.loads((content or b"").decode())
        except (ValueError, RecursionError):
            document = None
        if not isinstance(document, dict):
            yield {"readable": False}
            return
        features = document.get("base_features")
        fit_params = document.get("fit_params")
        yield {
            "readable": True,
            "features": [*map(str, features)] if is_list(features) else None,
        }
        for name, entry in fit_params.items() if isinstance(fit_params, dict) else ():
            if isinstance(entry, dict):
                yield from parse_frame(entry)
            elif to_float(entry) is not None:
                yield {"names": [name], "values": [to_float(entry)]}

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            rows = (
                row | {"file_path": file["file_path"]}
                for row in parse_file(file["content"])
            )
            while chunk := list(islice(rows, 10_000)):
                yield pa.RecordBatch.from_pylist(chunk, _PARSED_STATE_SCHEMA)

    contents = state_files.select("file_path", F.col("content").cast("binary"))
    return contents.mapInArrow(parse_batches, from_arrow_schema(_PARSED_STATE_SCHEMA))
