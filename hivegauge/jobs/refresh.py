"""Update per-sensor statistics incrementally from new exports, without rescanning old readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hivegauge.config import Preprocessing
from hivegauge.operators.impute import (
    fill_nulls,
    get_fill_values,
    nullify_non_finite,
    learn_fills,
)
from hivegauge.operators.sensor_stats import (
    merge_summaries,
    summarise,
    to_statistics,
    restrict_spec,
)
from hivegauge.operators.state import (
    FeatureState,
    NotFittedError,
    load_state,
    save_state,
)
from hivegauge.persistence.tables import KeyedTable, partition_by_bucket
from hivegauge.persistence.workspace import materialize


def merge_export_statistics(
    export_df: DataFrame, export_id: str, stats_dir: str, settings: Preprocessing
) -> None:
    """Merge an export into the statistics in ``stats_dir``. Idempotent per ``export_id``.

    The measures and fill values are derived from the first export using ``settings`` and reused
    for all later exports. Only sensors present in the export are upserted.
    """
    spark = export_df.sparkSession
    try:
        state = load_state(spark, stats_dir)
    except NotFittedError:
        spec = restrict_spec(settings.features, export_df)
        state = FeatureState(
            spec, fills=learn_fills(export_df, spec.measures, settings.fill_strategy)
        )
        save_state(spark, state, stats_dir)
    table = _table(spark, stats_dir, state)
    if table.has(export_id):
        return
    imputed_df = fill_nulls(
        nullify_non_finite(export_df, state.spec.measures), get_fill_values(state.fills)
    )
    updates_df = summarise(imputed_df, state.spec)
    stored_df = updates_df.limit(0)
    if table.exists():
        updates_df = materialize(updates_df)
        stored_df = table.read(near=updates_df)
    table.upsert(
        merge_summaries(stored_df, updates_df, state.spec).withColumn(
            "export", F.lit(export_id)
        ),
        export_id,
    )


def read_statistics(spark: SparkSession, stats_dir: str) -> DataFrame:
    """Return cumulative statistics, with each sensor's ``change_kind`` for the latest export."""
    state = load_state(spark, stats_dir)
    table = _table(spark, stats_dir, state)
    stats_df = to_statistics(table.read(), state.spec)
    in_latest_export = F.col("export") == table.last_delivery()
    change_kind = (
        F.when(in_latest_export, F.col("change_kind"))
        .otherwise("unchanged")
        .alias("change_kind")
    )
    return stats_df.select(*stats_df.drop("change_kind", "export").columns, change_kind)


def _table(spark: SparkSession, stats_dir: str, state: FeatureState) -> KeyedTable:
    key = state.spec.key
    return KeyedTable(
        spark, f"{stats_dir}/summaries", [key], part=partition_by_bucket(key)
    )
