from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from hivegauge.config import Preprocessing
from hivegauge.jobs import refresh
from hivegauge.jobs.ingest import merge_export, get_merged_readings_table
from hivegauge.models import run_log
from hivegauge.persistence import files
from hivegauge.persistence.tables import (
    KeyedTable,
    append_idempotent,
    read_appended,
    read_table,
)
from hivegauge.persistence.workspace import (
    checkpoint,
    new_scratch_path,
    materialize,
    get_checkpoint_dir,
    create_small_dataframe,
    temporary_scratch,
)
from hivegauge.schema import READING, SIGNAL
from hivegauge.session import run_concurrently
from hivegauge.sources.model_folders import saved_models
from tests.support import (
    assert_same_rows,
    data_dir,
    make_hive_readings,
    list_scratch_files,
)


def make_failing_dataframe(spark):
    """Return a DataFrame whose last partition raises an error when written."""
    return spark.range(0, 8, 1, 4).withColumn(
        "n", F.expr("if(id < 7, 1, raise_error('lost'))")
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(get_checkpoint_dir(spark))
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")


def test_temporary_scratch_removes_only_its_own_tables(spark, tmp_path):
    existing_df = materialize(spark.range(3))
    with temporary_scratch(spark):
        named_df = materialize(spark.range(3), str(tmp_path / "named"))
        (scratch_file,) = run_concurrently(
            spark, lambda: materialize(spark.range(3)).inputFiles()[0]
        )
        assert files.exists(spark, scratch_file)
    assert not files.exists(spark, scratch_file)
    assert existing_df.count() == named_df.count() == 3


def test_temporary_scratch_removes_only_its_own_checkpoints(spark):
    existing_df = checkpoint(spark.range(3))
    initial_files = list_scratch_files(spark)
    with temporary_scratch(spark):
        checkpoint(spark.range(3))
        assert list_scratch_files(spark) > initial_files
    assert list_scratch_files(spark) == initial_files and existing_df.count() == 3


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_idempotent_append_completes_partial_writes(spark, tmp_path):
    path = str(tmp_path / "table")
    df = spark.range(8).withColumn("n", F.lit(1))
    with pytest.raises(Exception, match="lost"):
        append_idempotent(make_failing_dataframe(spark), path, ["id"], "monday")
    append_idempotent(df.filter("id < 3"), path, ["id"], "monday")
    for batch_id in ("monday", "monday", "tuesday"):
        append_idempotent(df, path, ["id"], batch_id)
    assert sorted(read_appended(spark, path, "monday").collect()) == df.collect()
    assert spark.read.parquet(path).count() == 16


def test_upserts_overwrite_and_accumulate_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], summed=["n"], max_pending=2)
    for batch_no in (1, 2, 2, 3, 4, 1):
        updates_df = spark.range(5 - batch_no).withColumns(
            {"turn": F.lit(batch_no), "n": F.lit(1)}
        )
        table.upsert(updates_df, f"turn {batch_no}")
    assert sorted(table.read().collect()) == [
        (0, 4, 4),
        (1, 3, 3),
        (2, 2, 2),
        (3, 1, 1),
    ]


def test_compaction_rewrites_only_upserted_partitions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], max_pending=2, part="id % 4")
    table.upsert(spark.range(8).withColumn("turn", F.lit(0)))
    unchanged_files = set(table.read(near=spark.range(1, 4)).inputFiles())
    for batch_no in range(1, 5):
        table.upsert(spark.range(1).withColumn("turn", F.lit(batch_no)))
    assert sorted(table.read().collect()) == [
        (0, 4),
        *((key, 0) for key in range(1, 8)),
    ]
    assert len(set(table.read().inputFiles()) - unchanged_files) == 1
    assert {Path(folder).name for folder in table.replaced_folders()} == {"_part=0"}


def test_crash_during_commit_causes_no_data_loss_or_duplicates(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], ["n"])
    df = spark.range(1)
    table.upsert(df.selectExpr("id", "1 AS n").limit(0), "empty")
    assert table.read().collect() == []
    table.upsert(df.selectExpr("id", "1 AS n"), "first")
    for truncated_version in ("recent", "3"):
        files.write_text(
            spark, f"{tmp_path}/_versions/{truncated_version}.json", '{"number": '
        )
    for batch_id in ("first", "second", "first"):
        table.upsert(df.selectExpr("id", "1 AS n"), batch_id)
    assert table.read().collect() == [(0, 2)]


def test_failed_write_leaves_keyed_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2).withColumn("n", F.lit(0)))
    with pytest.raises(Exception, match="lost"):
        table.upsert(make_failing_dataframe(spark), "second")
    assert not table.has("second")
    assert sorted(table.read().collect()) == [(0, 0), (1, 0)]


def test_merge_export_is_idempotent(spark, odd_dir, tmp_path):
    exports = {
        name: read_table(spark, odd_dir, name) for name in ("readings", "new_readings")
    }
    output_dir = str(tmp_path)
    for name, export_df in exports.items():
        merge_export(export_df, name, output_dir)
    merged = get_merged_readings_table(spark, output_dir).read().toArrow()
    merge_export(exports["new_readings"], "new_readings", output_dir)

    assert_same_rows(
        get_merged_readings_table(spark, output_dir).read().toArrow(), merged
    )
    n_quarantined = read_appended(spark, f"{output_dir}/quarantine").count()
    n_input_rows = sum(export_df.count() for export_df in exports.values())
    assert sum(merged["n_versions"].to_pylist()) + n_quarantined == n_input_rows


def test_merge_export_statistics_is_idempotent(spark, tmp_path):
    export_df = create_small_dataframe(spark, make_hive_readings(3, 4), READING)
    null_signal_df = export_df.withColumn(SIGNAL, F.lit(None).cast("double"))
    refresh.merge_export_statistics(
        null_signal_df, "april", str(tmp_path), Preprocessing()
    )
    for _ in range(2):
        refresh.merge_export_statistics(
            export_df, "may", str(tmp_path), Preprocessing()
        )

    signal_means = dict(export_df.groupBy("sensor_id").avg(SIGNAL).collect())
    for row in refresh.read_statistics(spark, str(tmp_path)).collect():
        assert (row.n_rows, row.change_kind) == (8, "updated")
        assert row[f"{SIGNAL}_mean_by_sensor"] == pytest.approx(
            signal_means[row.sensor_id]
        )


def test_single_sensor_export_writes_one_summary_row(spark, tmp_path):
    for name, rows in [
        ("april", make_hive_readings()),
        ("may", make_hive_readings(1, 2)),
    ]:
        export_df = create_small_dataframe(spark, rows, READING)
        refresh.merge_export_statistics(export_df, name, str(tmp_path), Preprocessing())
    assert (
        spark.read.parquet(*map(str, tmp_path.glob("summaries/*/*/*.parquet"))).count()
        == 31
    )
    change_counts_df = (
        refresh.read_statistics(spark, str(tmp_path))
        .groupBy("change_kind", "n_rows")
        .count()
    )
    assert sorted(change_counts_df.collect()) == [
        ("unchanged", 12, 29),
        ("updated", 14, 1),
    ]


def test_backfill_creates_run_log_and_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "runs")
    models_df = saved_models(read_table(spark, data_dir("sf0.001"), "model_files"))
    n_readable = models_df.filter("metadata_status = 'ok'").count()
    for _ in range(2):
        run_log.backfill_missing_runs(models_df, path)
        assert run_log.read_run_log(spark, path).count() == n_readable


def test_publishing_overwrites_latest_metrics(spark, tmp_path):
    runs_df = read_table(spark, data_dir("sf0.001"), "training_runs")
    assert run_log.publish_latest_runs(runs_df, str(tmp_path)).count() > 1
    assert run_log.publish_latest_runs(runs_df.limit(1), str(tmp_path)).count() == 1
