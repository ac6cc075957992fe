"""Extend the smallest sample tables with synthetic edge-case rows."""

import json
import math
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hivegauge.schema import MEASURES, SIGNAL
from tests.support import START, data_dir

HEADER = "sensor_id,timestamp,temperature_sensor,temperature_gateway,size"


def _make_readings(first_sensor: int) -> list[dict]:
    def make_reading(sensor_id, minute=0, value=30.0, **overrides):
        timestamp = None if minute is None else START + timedelta(minutes=minute)
        return {
            "sensor_id": sensor_id,
            "timestamp_sensor": timestamp,
            "timestamp_gateway": timestamp,
            "colony_size": "L",
            **dict.fromkeys(MEASURES, value),
            **overrides,
        }

    skewed_id, non_finite_id, singleton_id, outlier_id, boundary_id, chain_start_id = (
        range(first_sensor, first_sensor + 6)
    )
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, timezone.utc)
    rows = [
        {},
        # Skew: one sensor has a third of the rows, mostly at one timestamp, with a changing label.
        *[
            make_reading(
                skewed_id,
                i if i % 4 == 0 else 500,
                30 + i % 7 / 3,
                colony_size="LM"[i % 5 // 4],
            )
            for i in range(1100)
        ],
        *[
            make_reading(non_finite_id, i, v)
            for i, v in enumerate([math.inf, -math.inf, math.nan, None])
        ],
        make_reading(singleton_id, None, -0.0, colony_size="", gateway_id=""),
        *[
            make_reading(outlier_id, i, 30 + 1.6 ** max(i - 40, 0) / 1000)
            for i in range(60)
        ],
        *[
            make_reading(boundary_id, 1440 * i, 10.0, colony_size="é")
            for i in (0, 0, 6, 7, 14)
        ],
        *[
            make_reading(chain_start_id + i + j, gateway_id=f"link-{i}")
            for i in range(9)
            for j in (0, 1)
        ],
        make_reading(
            -(2**63), gateway_id="", timestamp_sensor=before_epoch, **{SIGNAL: 50.0}
        ),
        make_reading(
            2**63 - 1, value=60.0, timestamp_gateway=before_epoch, colony_size="é"
        ),
    ]
    return [{"row_id": -3 * index, **row} for index, row in enumerate(rows)]


def _make_csv_lines() -> list[dict]:
    # Synthetic malformed CSV exports.
    data_lines = [
        "7.0,2024-04-01 10:00:00,1e1, .5 ,L",
        '"8","2024-04-01T10:00:00+02:00","NA",+5.,"a ""b"", c"',
        "7.5,2024-02-30T10:00:00Z,1d,Infinity, NA",
        "9223372036854775807,2024-04-01T10:00:00.123456-0330,0x10,-,",
        "9223372036854775808,2024-04-01T25:00:00Z",
        "9007199254740993.0",
        "",
        " ",
        ",,,,",
        ",,,,,",
        '1,"open',
        '1,a"b,2',
        '1,"a"b,2',
        HEADER,
    ]
    files = {
        "odd/values.csv": [HEADER, *data_lines],
        "odd/backup_values.csv": [HEADER, *reversed(data_lines)],
        "odd/backup_alone.csv": ["\ufeff" + HEADER + ",size", "1,,2,3,S,M"],
        "odd/backup_backup_alone.csv": [HEADER, "2,,2,3,S"],
        "backup_odd/rootless.csv": [HEADER],
        "backup_top.csv": [HEADER],
        "odd/broken_header.csv": ['"' + HEADER, "1,,2,3,S"],
        "odd/backup_broken_header.csv": [HEADER, "1,,2,3,S"],
        "odd/empty_header.csv": ["", HEADER, "1"],
        "odd/large.csv": [
            HEADER,
            *[f"{i % 3},,{i},{i % 2 or ''},L" for i in range(200)],
        ],
    }
    return [
        {"file_path": path, "line_no": 5 * index - 7, "line": line}
        for path, lines in files.items()
        for index, line in enumerate(lines)
    ]


def _make_requests() -> list[dict]:
    # Synthetic malformed request bodies.
    valid_body = '{"sensor_id": 1, "timestamp": ""}'
    bodies = [
        *[valid_body] * 2,
        valid_body + " x",
        valid_body + valid_body,
        valid_body + "," + valid_body,
        valid_body + "]",
        f"[{valid_body}]",
        f" \n{valid_body}\t",
        valid_body.replace('"', "'"),
        "{}",
        "7",
        '"text"',
        '{"sensor_id": "7.0", "timestamp": "t", "temperature_sensor": "-1e2", "gateway_id": "NA"}',
        '{"sensor_id": 9007199254740993, "timestamp": "\\u00e9", "temperature_gateway": 1E2}',
        '{"sensor_id": 9223372036854775808, "timestamp": null, "gateway_id": [], "extra": 1}',
        '{"sensor_id": 7.5, "timestamp": 5, "temperature_sensor": {}, "timestamp_gateway": true}',
        '{"inner": {"sensor_id": 1, "timestamp": "t"}}',
    ]
    rows = [
        {"request_id": -i, "received_at": START, "body": b}
        for i, b in enumerate(bodies)
    ]
    return rows + [rows[0]] * 150


def _make_predictions() -> list[dict]:
    def make_prediction(
        call_id, version, predicted="L", actual="L", probabilities=(0.7, 0.2, 0.1)
    ):
        return {
            "call_id": call_id,
            "model_version": version,
            "sensor_id": 1,
            "served_at": START + timedelta(hours=-call_id // 40 * 6),
            "predicted_strength": predicted,
            "prediction_probabilities": dict(zip("lms", probabilities)),
            "colony_size": actual,
        }

    return [
        *[make_prediction(-1, "a")] * 200,
        make_prediction(-1, "b", "M", probabilities=(math.nan, None, -0.0)),
        make_prediction(-1, "never labelled", actual=None),
        make_prediction(-2, "a", "XL", "XL", (1.5, 0, 0)),
        make_prediction(-2, "b", "", "m", (-1, -1, -1)),
        *[
            make_prediction(-i, "a", "LMS"[i % 3], "LM"[i % 2], (i / 300, 0.3, 0))
            for i in range(3, 300)
        ],
    ]


def _make_runs() -> list[dict]:
    def make_run(timestamp, config_path, accuracy):
        return {
            "run_timestamp": timestamp,
            "config_path": config_path,
            **dict.fromkeys(
                ["model_path", "data_source_path", "preprocessor_state_path"], ""
            ),
            "metrics": {"val_accuracy": accuracy},
            "features_used": [],
        }

    path = "configs/main.yaml"
    return [
        make_run("a", path, 0.5),
        make_run("a", path, math.nan),
        make_run("a", path, 0.9),
        make_run("b", "", None),
    ]


def _make_model_files() -> list[dict]:
    # Synthetic malformed model metadata and preprocessor state.
    serialized_frame = {
        "index": [1, 2],
        "columns": ["a", "a"],
        "data": [[1, None], [math.nan, 2.5]],
    }
    fit_params = {
        "n": 1,
        "gap": math.nan,
        "text": "3",
        "list": [1],
        "other": {},
        "frame": serialized_frame,
    }
    fit_params["no columns"] = {"index": [1], "data": [[1]]}
    invalid_metadata = {
        "model_version": 7,
        "trained_features": "x",
        "metrics": {"val_accuracy": "0.9"},
    }
    contents = {
        "top.model": None,
        "top_metadata.json": json.dumps(invalid_metadata),
        "preprocessor_state.json": json.dumps({"fit_params": fit_params}),
        "odd/a.model": None,
        "odd/a_metadata.json": '{"trained_features": [], "metrics": {"val_f1_macro": 1}}',
        "odd/b.model": None,
        "odd/b_metadata.json": '{"model_version": "1"} trailing',
        "odd/preprocessor_state.json": '{"fit_params": {"n": 1}} trailing',
        "odd/deep/c.model.model": None,
        "odd/deep/c.model_metadata.json": "[]",
        "odd/deep/old_preprocessor_state.json": '{"fit_params": {"n": 1}}',
    }
    return [
        {"file_path": path, "content": content} for path, content in contents.items()
    ]


def write_edge_case_tables(output_dir: Path) -> None:
    """Write each table as a directory of two Parquet files: sample rows and edge-case rows."""
    edge_case_rows = {
        "readings": _make_readings(first_sensor=1),
        "new_readings": _make_readings(first_sensor=3),
        "csv_lines": _make_csv_lines(),
        "score_requests": _make_requests(),
        "past_predictions": _make_predictions(),
        "training_runs": _make_runs(),
        "model_files": _make_model_files(),
    }
    for name, rows in edge_case_rows.items():
        sample_table = pq.read_table(f"{data_dir('sf0.001')}/{name}.parquet")
        table_dir = output_dir / f"{name}.parquet"
        table_dir.mkdir()
        pq.write_table(sample_table, table_dir / "supplied.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, sample_table.schema), table_dir / "odd.parquet"
        )
