"""Tests that final streaming output is independent of arrival order, batching and crashes."""

import json
import os
import time
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from hivegauge.cli import main
from hivegauge.operators.state import NotFittedError
from hivegauge.plans import streams_sql
from hivegauge.plans.features import save_fitted_state
from hivegauge.schema import READING, REQUEST
from hivegauge.streaming import monitors, scoring
from hivegauge.streaming.exports import summarize_ingested_files
from hivegauge.streaming.runtime import read_rows, read_stream
from tests.odd_tables import HEADER
from tests.support import (
    START,
    assert_same_rows,
    make_hive_readings,
    run_sql,
    list_scratch_files,
    write_rows,
)


def simulate_crash_before_commit(output_dir):
    """Delete the last micro-batch's commit marker so that the batch is replayed on restart."""
    commits_dir = Path(output_dir, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def backdate(path, days):
    """Backdate a file's timestamps to simulate a move or sync that preserves its mtime."""
    os.utime(path, (time.time() - days * 86_400,) * 2)


def feed_in_shuffled_parts(table_path, input_dir, output_dir, start_query):
    """Stream shuffled rows as three files of decreasing mtime, with a restart each and one crash."""
    table = pq.read_table(table_path)
    input_dir.mkdir()
    shuffled_indices = np.random.default_rng(0).permutation(table.num_rows)
    for i, part_indices in enumerate(np.array_split(shuffled_indices, 3)):
        pq.write_table(table.take(part_indices), input_dir / f"{i}.parquet")
        backdate(input_dir / f"{i}.parquet", days=30 * i)
        start_query().awaitTermination()
        if i == 1:
            simulate_crash_before_commit(output_dir)


def make_requests(sensor_ids, first_id=0):
    """Build synthetic scoring requests without measure fields."""
    bodies = [
        json.dumps({"sensor_id": sensor_id, "timestamp": "now"})
        for sensor_id in sensor_ids
    ]
    return [
        {"request_id": request_id, "received_at": START, "body": body}
        for request_id, body in enumerate(bodies, first_id)
    ]


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("SENSOR_STATS", "readings"),
        ("QUALITY_WINDOWS", "new_readings"),
        ("COLONY_ALERTS", "new_readings"),
        ("MODEL_ACCURACY", "past_predictions"),
        ("LATEST_PREDICTIONS", "past_predictions"),
    ],
)
def test_monitors_handle_out_of_order_data_and_crashes(
    spark, odd_dir, tmp_path, name, table
):
    monitor = getattr(monitors, name)
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    table_path = f"{odd_dir}/{table}.parquet"
    feed_in_shuffled_parts(
        table_path,
        input_dir,
        output_dir,
        lambda: monitor.follow(spark, str(input_dir), output_dir),
    )
    expected = run_sql(getattr(streams_sql, f"STREAM_{name}"), odd_dir)
    assert_same_rows(monitor.read(spark, output_dir).toArrow(), expected)


def test_feature_stream_handles_out_of_order_data_and_crashes(spark, odd_dir, tmp_path):
    state = save_fitted_state(spark, odd_dir)
    input_dir = tmp_path / "in"
    output_dir = f"{tmp_path}/out"
    feed_in_shuffled_parts(
        f"{odd_dir}/new_readings.parquet",
        input_dir,
        output_dir,
        lambda: scoring.stream_features(
            read_stream(spark, str(input_dir), READING), state, output_dir
        ),
    )
    expected = run_sql(streams_sql.STREAM_TRANSFORM_FEATURES, odd_dir)
    assert_same_rows(read_rows(spark, output_dir).toArrow(), expected)


def test_late_reading_retracts_alert(spark, tmp_path):
    (reading,), output_dir = make_hive_readings(1, 1), f"{tmp_path}/out"
    command = [
        "monitor",
        "--name",
        "alerts",
        "--input",
        f"{tmp_path}/in",
        "--output",
        output_dir,
    ]
    for temperature, expected_alerts in [
        (4.0, ["dead"]),
        (30.0, []),
        (200.0, ["error"]),
    ]:
        late_rows = [reading | {"temperature_sensor": temperature}]
        write_rows(tmp_path / "in" / f"{temperature}.parquet", late_rows, READING)
        assert main(command) == 0
        assert [
            row.alert
            for row in monitors.COLONY_ALERTS.read(spark, output_dir).collect()
        ] == expected_alerts


def test_requests_are_scored_exactly_once_and_match_batch_scoring(
    spark, trained, odd_dir, tmp_path
):
    config, run = trained
    input_dir = tmp_path / "in"
    output_dir = f"{tmp_path}/out"
    table_path = f"{odd_dir}/score_requests.parquet"

    def start_query(models=config.outputs.models):
        return scoring.stream_responses(
            read_stream(spark, str(input_dir), REQUEST), models, output_dir
        )

    initial_files = list_scratch_files(spark)
    feed_in_shuffled_parts(table_path, input_dir, output_dir, start_query)
    assert list_scratch_files(spark) == initial_files
    batch_df = scoring.score_requests(
        spark.read.parquet(table_path).distinct(), run.scorer
    )
    expected = batch_df.select(*scoring.RESPONSE_COLUMNS).collect()
    assert sorted(scoring.read_responses(spark, output_dir).collect()) == sorted(
        expected
    )
    assert (-10, "7", ["body"]) in scoring.read_rejections(spark, output_dir).collect()
    with pytest.raises(NotFittedError):
        start_query(models=f"{tmp_path}/none")


def test_csv_files_are_ingested_exactly_once_on_arrival(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = f"{tmp_path}/out"
    input_dir.mkdir()
    # Synthetic malformed exports.
    batches = [
        {
            "a.csv": f'{HEADER}\n1,,30,9,L\n\nx,,30,9,L\n2,"open\n',
            "backup_b.csv": f"{HEADER}\n1\n",
        },
        {"b.csv": f"{HEADER}\n1\n1\n", "c.csv": "sensor_id\n1\n"},
        {"_d.csv": HEADER, "e.txt": HEADER, "f.csv": ""},
        {"G.CSV": f"{HEADER}\n1\n"},
    ]
    for i, batch in enumerate(batches):
        for name, content in batch.items():
            (input_dir / name).write_text(content)
            backdate(input_dir / name, days=30 * i)
        assert (
            main(["stream-exports", "--input", str(input_dir), "--output", output_dir])
            == 0
        )
        simulate_crash_before_commit(output_dir)
    file_rows = summarize_ingested_files(spark, output_dir).collect()
    summary_by_file = {Path(row[0]).name: row[1:5] for row in file_rows}
    assert len(summary_by_file) == len(file_rows)
    assert summary_by_file == {
        "a.csv": ("loaded", 2, 1, 1),
        "b.csv": ("loaded", 2, 0, 0),
        "c.csv": ("rejected", 0, 0, 0),
        "_d.csv": ("hidden", 0, 0, 0),
        "e.txt": ("not_csv", 0, 0, 0),
        "f.csv": ("empty", 0, 0, 0),
        "G.CSV": ("loaded", 1, 0, 0),
    }
