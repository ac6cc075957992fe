"""Streaming feature computation for readings and model scoring for requests.

Each micro-batch is processed as a batch DataFrame, so its join to the sensor statistics can be
planned from that batch's size and skewed sensor keys.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hivegauge.models.store import ModelStore, Scorer
from hivegauge.operators.features import transform
from hivegauge.operators.state import load_state
from hivegauge.persistence.workspace import materialize
from hivegauge.schema import MODEL_VERSION, PREDICTION, PROBABILITIES, ROW_ID, SENSOR
from hivegauge.sources.requests import parse_requests
from hivegauge.streaming.runtime import append_rows, deduplicate_stream, read_rows

log = logging.getLogger(__name__)

STATUS_OK = 200
STATUS_REJECTED = 422

RESPONSE_COLUMNS = (
    "request_id",
    "status",
    SENSOR,
    PREDICTION,
    PROBABILITIES,
    MODEL_VERSION,
)


def stream_features(
    readings_df: DataFrame,
    state_dir: str,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Compute and append features, which depend only on each reading and the fitted state.

    ``row_id`` must uniquely identify a reading within the stream.
    """
    state = load_state(readings_df.sparkSession, state_dir)

    def compute_features(batch_df: DataFrame) -> DataFrame:
        return transform(batch_df, state, [ROW_ID, SENSOR], stored_only=True)

    return append_rows(
        readings_df, compute_features, [ROW_ID], output_dir, trigger_interval
    )


def score_requests(requests_df: DataFrame, scorer: Scorer) -> DataFrame:
    """Score valid requests. Rejected requests keep their ``body`` and ``errors`` instead."""
    is_valid = F.col("valid")
    passthrough_cols = ["request_id", "body", "valid", "errors", SENSOR]
    parsed_df = parse_requests(requests_df).withColumn(
        "body", F.when(~is_valid, F.col("body"))
    )
    required_cols = {
        *passthrough_cols,
        scorer.state.spec.key,
        *scorer.state.spec.measures,
    }
    parsed_df = parsed_df.select(
        *[name for name in parsed_df.columns if name in required_cols]
    )
    # Join planning may rescan the requests. Materialize them so that parsing and any stream
    # deduplication run only once.
    return scorer.score(
        materialize(parsed_df), passthrough_cols, stored_only=True
    ).select(
        "request_id",
        F.when(is_valid, STATUS_OK).otherwise(STATUS_REJECTED).alias("status"),
        *[F.when(is_valid, F.col(name)).alias(name) for name in RESPONSE_COLUMNS[2:]],
        "body",
        "errors",
    )


def stream_responses(
    requests_df: DataFrame,
    models_dir: str,
    output_dir: str,
    trigger_interval: str | None = None,
    follow_releases: bool = False,
) -> StreamingQuery:
    """Score each request once with the model released in ``models_dir``; fail if there is none.

    With ``follow_releases``, the stream checks for a new release before each micro-batch. It never
    waits for one, and keeps using the current model until the next is fully published.
    """
    store = ModelStore(requests_df.sparkSession, models_dir)
    scorer = store.load()

    def score_batch(batch_df: DataFrame) -> DataFrame:
        nonlocal scorer
        if follow_releases and store.current_version() != scorer.version:
            scorer = store.load()
            log.info("Answering with model %s from now on", scorer.version)
        return score_requests(batch_df, scorer)

    deduplicated_df = deduplicate_stream(
        requests_df.select("request_id", "body"), ["request_id"]
    )
    return append_rows(
        deduplicated_df, score_batch, ["request_id"], output_dir, trigger_interval
    )


def read_responses(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one row per processed request, whether scored or rejected."""
    return read_rows(spark, output_dir).select(*RESPONSE_COLUMNS)


def read_rejections(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the rejected requests with their bodies and validation errors."""
    rejected_df = read_rows(spark, output_dir).filter(
        F.col("status") == STATUS_REJECTED
    )
    return rejected_df.select("request_id", "body", "errors")
