"""Results must not change when an executor's shuffle output is lost and stages are retried."""

import random
import threading
from contextlib import contextmanager

import pytest

from hivegauge.jobs.train import run_training
from hivegauge.plans import (
    features,
    features_sql,
    quality,
    quality_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_rows, run_sql


@contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss by repeatedly unregistering all shuffle output."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def inject_shuffle_loss():
        rng = random.Random(0)
        # Cap the number of failures so the job can finish even on a slow machine.
        for _ in range(30):
            if stop_event.wait(rng.expovariate(3)):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    injector_thread = threading.Thread(target=inject_shuffle_loss)
    injector_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        injector_thread.join()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (features.fit_features, features_sql.FIT_FEATURES),
        (features.point_in_time_features, features_sql.POINT_IN_TIME_FEATURES),
        (quality.label_conflicts, quality_sql.LABEL_CONFLICTS),
        (streams.stream_model_accuracy, streams_sql.STREAM_MODEL_ACCURACY),
    ],
    ids=["fit", "history", "labels", "stream"],
)
def test_query_results_are_unchanged_by_shuffle_loss(
    spark, as_if_huge, odd_dir, query, sql
):
    with losing_shuffle_output(spark):
        actual = query(spark, odd_dir).toArrow()
    assert_same_rows(actual, run_sql(sql, odd_dir))


def test_trained_forest_is_unchanged_by_shuffle_loss(spark, trained, config):
    with losing_shuffle_output(spark):
        run = run_training(spark, config)
    assert run.scorer.forest.importances == trained[1].scorer.forest.importances
