"""Helpers for creating a Spark session and running independent jobs concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def start_session(app_name: str = "hivegauge") -> SparkSession:
    """Get or create the session for a CLI run. ``spark-submit`` sets the master and resources."""
    return SparkSession.getActiveSession() or (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], max_workers: int = 6
) -> list[Any]:
    """Run independent steps in a thread pool to make use of idle executor cores.

    Waits for all steps, then returns their results in order or raises the first failed step's error.
    """
    targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
