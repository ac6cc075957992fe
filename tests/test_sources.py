import gzip
import json
import random
from dataclasses import replace
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from hivegauge.config import Config, FeatureSpec, Preprocessing, Source
from hivegauge.functions import text
from hivegauge.functions.json_values import parse_object
from hivegauge.jobs.ingest import profile_dataset, run_export_check, run_export_load
from hivegauge.persistence.tables import read_appended
from hivegauge.persistence.workspace import create_small_dataframe
from hivegauge.plans import intake, intake_sql
from hivegauge.schema import READING_VALUES, SIGNAL
from hivegauge.sources.csv_exports import _parse_headers, read_lines
from hivegauge.sources.model_folders import STATE_FILENAME, list_files, saved_models
from hivegauge.sources.readings import open_source
from hivegauge.sources.requests import parse_requests
from hivegauge.sources.saved_states import SavedStates
from tests.odd_tables import HEADER
from tests.support import (
    assert_same_rows,
    make_dataframe,
    make_hive_readings,
    run_sql,
    session_settings,
    write_rows,
)

LISTING_SCHEMA = "file_path string, content string"

# Synthetic test data, as are the malformed lines and bodies below.
EXPORT_CSV = f"{HEADER}\n1,2024-04-01T00:00:00Z,30.5,NA,L\n\n2,,31,12,M\n"


def applied(spark, column_fn, values):
    df = create_small_dataframe(
        spark, [{"text": value} for value in values], "text string"
    )
    return df.select(column_fn(F.col("text"))).toArrow()[0].to_pylist()


def test_integers_are_parsed_without_precision_loss(spark):
    cases = {
        " +7 ": 7,
        "7.0": 7,
        "7e3": 7000,
        "-0.0e5": 0,
        "9007199254740993.0": 2**53 + 1,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            ["7.5", "1e-999999999", "1e999999999", "1e19", "7L", "٧", "7\n", ""]
        ),
    }
    assert applied(spark, text.parse_whole, cases) == list(cases.values())


def test_timestamps_default_to_utc(spark):
    noon = datetime(2024, 4, 1, 12, tzinfo=timezone.utc)
    valid = ["2024-04-01 12:00:00", " 2024-04-01T12:00Z ", "2024-04-01T14:00:00.000+02"]
    invalid = [
        "2024-04-31T12:00:00Z",
        "2024-04-01T12:00:00 CET",
        "now",
        "12:00:00",
        "2024",
    ]
    assert applied(spark, text.parse_time, valid + invalid) == [noon] * 3 + [None] * 5


def test_long_quoted_lines_are_parsed_without_truncation(spark):
    field = 'a,"' * 100_000
    line = ",".join(['"' + field.replace('"', '""') + '"', *["x"] * 50_000])
    (fields,) = applied(spark, text.header_names, [line])
    assert fields == [field, *["x"] * 50_000]


def test_json_object_validation_matches_strict_parser(spark):
    # Synthetic JSON bodies with random mutations.
    rng = random.Random(3)
    body = '{"a": [1, -2.5e1, {"b": null}], "c": "x\\n"}'
    bodies = []
    for _ in range(3000):
        position = rng.randrange(len(body) + 1)
        insertion = rng.choice(["", *"{}[],:\"'\\ \t0.e-x"])
        bodies.append(body[:position] + insertion + body[position + rng.randrange(3) :])

    def is_json_object(candidate):
        try:
            return isinstance(json.loads(candidate), dict)
        except ValueError:
            return False

    expected = [is_json_object(candidate) for candidate in bodies]
    assert applied(spark, lambda c: parse_object(c).isNotNull(), bodies) == expected
    listing = [(f"{i:04}/{STATE_FILENAME}", body) for i, body in enumerate(bodies)]
    states = SavedStates(make_dataframe(spark, listing, LISTING_SCHEMA))
    assert [file.readable for file in sorted(states.files().collect())] == expected


def test_duplicate_json_keys_are_accepted_and_ragged_frames_are_ignored(spark):
    # Synthetic serialized frames, some with mismatched dimensions.
    format_frame = '{{"index": {}, "columns": ["c"], "data": {}}}'.format
    state = f"""{{"fit_params": {{"n": 1, "n": 2, "good": {format_frame('[7.0, "x"]', "[[NaN], [1]]")},
        "long": {format_frame("[1]", "[[1], [2]]")}, "wide": {format_frame("[1]", "[[1, 2]]")}}}}}"""
    metadata = (
        '{"model_version": "1", "metrics": {"val_accuracy": 0, "val_accuracy": 0.5}}'
    )
    rows = [(STATE_FILENAME, state), ("a.model", None), ("a_metadata.json", metadata)]
    listing_df = make_dataframe(spark, rows, LISTING_SCHEMA)
    values = sorted(row[1:] for row in SavedStates(listing_df).values().collect())
    assert values == [("c", 7, None), ("n", None, 2)]
    (model,) = saved_models(listing_df).collect()
    assert (model.metadata_status, model.metrics.val_accuracy) == ("ok", 0.5)


def test_reads_very_large_state_file(spark, tmp_path):
    frame = {"index": list(range(30_000)), "columns": ["c"], "data": [[0.5]] * 30_000}
    document = {"note": ["x" * 2**20] * 130, "fit_params": {"statistics": frame}}
    (tmp_path / STATE_FILENAME).write_text(json.dumps(document))
    assert SavedStates(list_files(spark, str(tmp_path))).values().count() == 30_000


def test_request_validation_reports_all_invalid_fields(spark):
    body = '{"timestamp": 1, "gateway_id": 2, "temperature_sensor": "warm"}'
    row = parse_requests(
        create_small_dataframe(spark, [{"body": body}], "body string")
    ).first()
    assert row.errors == ["gateway_id", "sensor_id", "temperature_sensor", "timestamp"]
    assert (row.valid, row.body) == (False, body)


def test_line_numbers_are_contiguous_across_file_splits(spark, any_scale, tmp_path):
    lines = [
        "" if line_no % 7 == 0 else f"line {line_no}" for line_no in range(1, 2001)
    ]
    (tmp_path / "site").mkdir()
    (tmp_path / "site" / "a.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"first\nsecond\n"))
    (tmp_path / "notes.txt").write_text("not an export")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        rows = sorted(read_lines(spark, str(tmp_path)).collect())
    numbered_lines = [row[1:3] for row in rows if not row.skipped]
    assert numbered_lines == [(1, "first"), (2, "second"), *enumerate(lines, start=1)]
    assert [row.skipped for row in rows if row.skipped] == ["not_csv"]


def test_every_file_is_loaded_or_recorded_with_skip_reason(spark, tmp_path, caplog):
    statuses = {"UP.CSV": "loaded", "_site.csv": "hidden", "_old/a.csv": "hidden"}
    statuses |= {"notes.txt": "not_csv", "empty.csv": "empty"}
    (tmp_path / "in" / "_old").mkdir(parents=True)
    for name, status in statuses.items():
        (tmp_path / "in" / name).write_text("" if status == "empty" else EXPORT_CSV)
    assert (
        run_export_load(read_lines(spark, f"{tmp_path}/in"), f"{tmp_path}/out").count()
        == 2
    )
    file_rows = read_appended(spark, f"{tmp_path}/out/files").collect()
    assert {
        row.file_path.partition("/in/")[2]: row.status for row in file_rows
    } == statuses
    assert "_site.csv: it is hidden" in caplog.text


def test_header_parsing_uses_hash_aggregate_without_sort(
    spark, odd_dir, capsys, monkeypatch
):
    monkeypatch.setattr("hivegauge.sources.csv_exports.checkpoint", lambda df: df)
    _parse_headers(spark.read.parquet(f"{odd_dir}/csv_lines.parquet")).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Sort" not in plan


def test_extra_columns_are_preserved_hashed_and_validated(spark, tmp_path, caplog):
    hashes = set()
    path = tmp_path / "hives.csv"
    output_dir = f"{tmp_path}/out"
    for humidity in ("55", "56", "NA"):
        path.write_text(f"{HEADER},humidity\n1,,warm,70,L,{humidity}\n")
        dataset_profile = profile_dataset(
            open_source(spark, Source(str(path)), Config()), Config().validation
        )
        lines_df = read_lines(spark, str(path))
        export_profile = run_export_check(
            lines_df, output_dir, Config().validation
        ).first()
        hashes |= {dataset_profile["fingerprint"], export_profile.content_hash}
    assert (
        len(hashes) == 6 and read_appended(spark, f"{output_dir}/profiles").count() == 3
    )
    assert "humidity" in [
        finding["column_name"] for finding in dataset_profile["findings"]
    ]
    assert read_appended(spark, f"{output_dir}/readings").first().extra_fields == [
        ("humidity", "55")
    ]
    assert caplog.text.count("humidity has 1 null values") == 2
    assert "Skipped the range check of temperature_sensor" in caplog.text


def test_export_profiles_match_reference_sql(spark, odd_dir):
    profiles = (
        intake.validate_csv_exports(spark, odd_dir).drop("content_hash").toArrow()
    )
    assert_same_rows(profiles, run_sql(intake_sql.EXPORT_PROFILES, odd_dir))


def test_csv_source_columns_come_from_header(spark, tmp_path):
    (tmp_path / "hives.csv").write_text(EXPORT_CSV)
    dataset = open_source(spark, Source(str(tmp_path / "hives.csv")), Config())
    assert SIGNAL not in dataset.rows.columns
    df = dataset.rows.select(
        "line_no", "sensor_id", "temperature_gateway", "colony_size"
    )
    assert sorted(df.collect()) == [(2, 1, None, "L"), (4, 2, 12.0, "M")]


def test_configured_custom_measures_are_loaded(spark, tmp_path):
    (tmp_path / "hives.csv").write_text(f"{HEADER},humidity\n1,,30,12,L,55.5\n")
    preprocessing = Preprocessing(FeatureSpec(temperatures=("humidity",)))
    config = replace(Config(), preprocessing=preprocessing)
    df = open_source(spark, Source(str(tmp_path / "hives.csv")), config).rows
    assert df.first().humidity == 55.5


def test_missing_source_falls_back_to_backup(spark, tmp_path, caplog):
    (tmp_path / "backup_hives.csv").write_text(EXPORT_CSV)
    dataset = open_source(spark, Source(str(tmp_path / "hives.csv")), Config())
    assert dataset.rows.count() == 2
    assert (
        dataset.path.endswith("backup_hives.csv")
        and "reading its backup" in caplog.text
    )


def test_moving_source_preserves_row_ids_and_fingerprint(spark, tmp_path):
    results = []
    for parent_dir in ("here", "over/there now"):
        site_dir = tmp_path / parent_dir / "exports" / "site"
        site_dir.mkdir(parents=True)
        (site_dir / "hives.csv").write_text(EXPORT_CSV)
        dataset = open_source(spark, Source(str(site_dir.parent)), Config())
        ids = sorted(dataset.rows.select(*dataset.ids).collect())
        results.append(
            (ids, profile_dataset(dataset, Config().validation)["fingerprint"])
        )
    assert results[0] == results[1] and ids[0] == ("exports/site/hives.csv", 2)


def test_parquet_rows_without_id_are_identified_by_position(spark, tmp_path):
    path = write_rows(
        tmp_path / "hives.parquet", make_hive_readings()[:1] * 3, READING_VALUES
    )
    dataset = open_source(spark, Source(path, "parquet"), Config())
    assert dataset.rows.select(*dataset.ids).distinct().count() == 3


def test_invalid_sources_raise_errors(spark, tmp_path):
    (tmp_path / "bare.csv").write_text(EXPORT_CSV.replace("sensor_id", "Sensor_ID"))
    with pytest.raises(ValueError, match=r"missing required columns: \['sensor_id'\]"):
        open_source(spark, Source(str(tmp_path / "bare.csv")), Config())
    with pytest.raises(FileNotFoundError):
        open_source(spark, Source(str(tmp_path / "absent.csv")), Config())
    with pytest.raises(NotImplementedError):
        open_source(spark, Source("hives.xlsx", "spreadsheet"), Config())
    with pytest.raises(ValueError, match="No data source"):
        open_source(spark, None, Config())


def test_reload_appends_only_new_data(spark, tmp_path, caplog):
    exports_dir = tmp_path / "exports"
    output_dir = str(tmp_path / "loaded")
    exports_dir.mkdir()
    (exports_dir / "backup_a.csv").write_text(EXPORT_CSV + '3,"unclosed\n')
    (exports_dir / "b.csv").write_text("sensor_id,timestamp\n1,\n")
    assert run_export_load(read_lines(spark, str(exports_dir)), output_dir).count() == 2
    assert "b.csv: it lacks ['temperature_sensor'" in caplog.text
    assert "backup_a.csv in place of" in caplog.text and "1 broken lines" in caplog.text

    (exports_dir / "c.csv").write_text(EXPORT_CSV)
    assert run_export_load(read_lines(spark, str(exports_dir)), output_dir).count() == 4
    assert read_appended(spark, f"{output_dir}/files").count() == 3
    quarantine_df = read_appended(spark, f"{output_dir}/quarantine")
    assert quarantine_df.select("line_no", "reason").collect() == [
        (5, "broken_quoting")
    ]
