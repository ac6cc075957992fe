"""The batch scoring job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hivegauge.config import Config, Source
from hivegauge.jobs.ingest import stage_dataset
from hivegauge.models.store import ModelStore
from hivegauge.operators.fingerprint import table_fingerprint
from hivegauge.persistence.tables import append_idempotent, read_appended
from hivegauge.schema import SENSOR, SENSOR_TIME
from hivegauge.sources.readings import open_source


def run_scoring(
    spark: SparkSession,
    source: Source,
    models_dir: str,
    output_dir: str,
    config: Config | None = None,
) -> DataFrame:
    """Score every reading in ``source`` with the released model in ``models_dir``.

    Predictions are appended idempotently to the table at ``output_dir``, keyed by reading,
    ``source``, ``source_hash`` and model version. A corrected or truncated export has a new hash
    and is rescored. Returns the predictions for the source's current contents. CSV lines and files
    that fail to load are recorded under ``_input``, which is hidden from readers of the table.
    """
    scorer = ModelStore(spark, models_dir).load()
    raw_dataset = open_source(spark, source, config or Config(), labelled=False)
    dataset = stage_dataset(raw_dataset, reports=f"{output_dir}/_input")
    df, state = dataset.rows, scorer.state
    passthrough_columns = [
        name for name in (*dataset.ids, SENSOR, SENSOR_TIME) if name in df.columns
    ]
    input_columns = [
        name for name in (*state.spec.measures, *state.features) if name in df.columns
    ]
    source_hash = (
        table_fingerprint(df.select(*passthrough_columns, *input_columns))
        .first()
        .fingerprint
    )
    predictions_df = (
        scorer.score(df, passthrough_columns)
        .drop(*state.features)
        .withColumns({"source": F.lit(dataset.path), "source_hash": F.lit(source_hash)})
    )
    batch_id = f"{scorer.version} {dataset.path} {source_hash}"
    append_idempotent(predictions_df, output_dir, dataset.ids, batch_id)
    return read_appended(spark, output_dir, batch_id)
