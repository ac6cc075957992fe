from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest
from pyspark.sql import SparkSession

from hivegauge.config import Config, ForestSettings, Source
from hivegauge.jobs.train import run_training
from hivegauge.schema import READING
from tests.odd_tables import write_edge_case_tables
from tests.support import (
    LARGE_SCALE_CONF,
    make_hive_readings,
    session_settings,
    write_rows,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("hivegauge tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "3000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.stage.maxConsecutiveAttempts", "1000")
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(params=[{}, LARGE_SCALE_CONF], ids=["small", "as_if_huge"])
def any_scale(request, spark):
    """Run a test twice, covering the code paths for small inputs and for large, skewed inputs."""
    with session_settings(spark, request.param):
        yield


@pytest.fixture
def as_if_huge(spark):
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="module")
def in_background(spark):
    """Yield a memoized function that submits a query on a data directory and returns its future.

    Small queries leave most cores idle, so a module runs its selected tests' queries concurrently.
    """
    pool = ThreadPoolExecutor(4)
    yield cache(
        lambda query, input_dir: pool.submit(lambda: query(spark, input_dir).toArrow())
    )
    pool.shutdown(cancel_futures=True)


def _make_small_config(base_dir):
    source = Source(
        write_rows(base_dir / "readings.parquet", make_hive_readings(), READING),
        "parquet",
    )
    forest = ForestSettings(n_estimators=12, max_depth=4)
    return Config(source=source, forest=forest).publishing_under(str(base_dir))


@pytest.fixture
def config(tmp_path):
    """Return a config for a small forest on synthetic readings, with output under ``tmp_path``."""
    return _make_small_config(tmp_path)


@pytest.fixture(scope="session")
def trained(spark, tmp_path_factory):
    """Return the config and training result of a small forest. Tests must not modify either."""
    training_config = _make_small_config(tmp_path_factory.mktemp("trained"))
    return training_config, run_training(spark, training_config)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(edge_case_dir)
    return str(edge_case_dir)
