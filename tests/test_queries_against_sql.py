"""Check that every query expressible in SQL returns the same rows as its reference SQL."""

from importlib import import_module

import pytest

from tests.support import assert_same_rows, data_dir, run_sql

TOPICS = (
    "intake",
    "quality",
    "cleaning",
    "features",
    "splits",
    "monitoring",
    "runs",
    "streams",
)

QUERY_SQL_PAIRS = {
    name.lower(): (
        getattr(import_module(f"hivegauge.plans.{topic}"), name.lower()),
        sql,
    )
    for topic in TOPICS
    for name, sql in vars(import_module(f"hivegauge.plans.{topic}_sql")).items()
    if name.isupper()
    and not name.startswith("_")
    and callable(getattr(import_module(f"hivegauge.plans.{topic}"), name.lower(), None))
}

# One query for each operator that uses a different code path for large or skewed input.
SCALE_SENSITIVE_QUERIES = (
    "load_csv_exports",
    "label_conflicts",
    "measure_drift",
    "fill_median",
    "repeated_outlier_trim",
    "transform_features",
    "legacy_features",
    "point_in_time_features",
    "class_feature_profile",
    "gateway_linked_groups",
    "class_report",
    "sensor_size_verdicts",
    "stream_transform_features",
)


@pytest.fixture(scope="module")
def folders(request, in_background, odd_dir):
    input_dirs = {"supplied": data_dir("sf0.01"), "with_odd_rows": odd_dir}
    for test in request.session.items:
        if test.originalname == "test_query_equals_sql":
            params = test.callspec.params
            in_background(
                QUERY_SQL_PAIRS[params["name"]][0], input_dirs[params["tables"]]
            )
    return input_dirs


@pytest.mark.parametrize("tables", ["supplied", "with_odd_rows"])
@pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
def test_query_equals_sql(in_background, folders, name, tables):
    (query, sql), input_dir = QUERY_SQL_PAIRS[name], folders[tables]
    assert_same_rows(in_background(query, input_dir).result(), run_sql(sql, input_dir))


@pytest.mark.parametrize("name", SCALE_SENSITIVE_QUERIES)
def test_query_equals_sql_on_large_input_code_path(spark, as_if_huge, odd_dir, name):
    query, sql = QUERY_SQL_PAIRS[name]
    assert_same_rows(query(spark, odd_dir).toArrow(), run_sql(sql, odd_dir))
