from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hivegauge.config import Validation
from hivegauge.operators.fingerprint import table_fingerprint
from hivegauge.operators.quality import MissingColumnsError, findings, approx_profile
from hivegauge.persistence.tables import read_table
from hivegauge.plans import intake, quality
from tests.support import data_dir, make_dataframe


def test_findings_report_violations_of_applicable_rules(spark, caplog):
    values = [70, 60, -1, float("nan"), float("inf"), 0, 99]
    df = make_dataframe(
        spark, [(-i, v, "") for i, v in enumerate(values)], "i int, x double, t string"
    )
    rules = Validation((), True, dict.fromkeys(["x", "t", "absent"], (0, 60)))
    assert sorted(findings(df, rules, ["i"]).collect()) == [
        ("x", "null", 1, 1 / 7, []),
        ("x", "range", 4, 4 / 7, [99, float("inf"), -1]),
    ]
    assert "range check of t" in caplog.text and "absent" not in caplog.text
    assert findings(df, Validation((), False, {}), ["i"]).isEmpty()
    with pytest.raises(MissingColumnsError, match=r"\['b', 'a'\]"):
        findings(df, Validation(("b", "x", "a")), ["i"])


def test_fingerprint_depends_only_on_content(spark):
    def compute_fingerprint(rows, n_partitions=1):
        df = make_dataframe(spark, rows, "a string, b string").repartition(n_partitions)
        return table_fingerprint(df).first().fingerprint

    rows = [("x", None), ("y", "z")]
    variants = [
        [],
        [("x", ""), ("y", "z")],
        [(None, "x"), ("y", "z")],
        [("x", "z"), ("y", None)],
        [("x", None), ("yz", "")],
        [("X", None), ("y", "z")],
        rows + rows[:1] * 2,
    ]
    assert compute_fingerprint(rows) == compute_fingerprint(rows[::-1], n_partitions=3)
    fingerprints = {compute_fingerprint(variant) for variant in [rows, *variants]}
    assert len(fingerprints) == len(variants) + 1 and {
        len(digest) for digest in fingerprints
    } == {64}


def test_both_exports_are_fingerprinted(spark, odd_dir):
    first, second = intake.dataset_fingerprint(spark, odd_dir).collect()
    assert first.fingerprint != second.fingerprint
    assert first.n_rows == read_table(spark, odd_dir, first.dataset).count()


def test_file_fingerprints_match_iff_lines_are_identical(spark, any_scale, odd_dir):
    content_by_path = defaultdict(tuple)
    paths_by_content = defaultdict(list)
    for path, _, line in sorted(read_table(spark, odd_dir, "csv_lines").collect()):
        content_by_path[path] += (line,)
    for path, content in content_by_path.items():
        paths_by_content[content].append(path)

    rows = intake.export_fingerprints(spark, odd_dir).collect()
    assert (
        len({row.fingerprint for row in rows})
        == len(paths_by_content)
        < len(rows)
        == len(content_by_path)
    )
    for row in rows:
        content = content_by_path[row.file_path]
        expected = (
            len(content),
            min(paths_by_content[content]),
            len(paths_by_content[content]),
        )
        assert (row.n_lines, row.same_as, row.n_copies) == expected


def test_approx_quantiles_are_within_rank_error(spark):
    readings = read_table(spark, data_dir("sf0.1"), "readings").toArrow()
    rows = quality.approx_quantile_bounds(spark, data_dir("sf0.1")).collect()
    assert len(rows) == 9
    for measure, percentile, n_values, estimate in rows:
        values = readings[measure].to_numpy()
        assert n_values == np.isfinite(values).sum()
        assert (values < estimate).sum() <= (percentile / 100 + 0.001) * n_values + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.001) * n_values - 1


def assert_profile_matches(profile_df, table):
    for row in profile_df.collect():
        values = table[row.column_name].drop_null().to_pylist()
        counts = Counter(map(str, values))
        tolerance = 0.001 * len(values)
        assert (row.n_values, row.n_null) == (len(values), table.num_rows - len(values))
        assert abs(row.n_distinct - len(counts)) <= max(2, 0.05 * len(counts))
        assert (row.top_value in counts) if values else (row.top_value is None)
        assert counts[row.top_value] >= max(counts.values(), default=0) - tolerance
        assert abs(row.top_count - counts[row.top_value]) <= tolerance


def test_approx_profile_of_readings_is_within_tolerance(spark):
    readings = read_table(spark, data_dir("sf0.1"), "readings").toArrow()
    assert_profile_matches(
        quality.approx_column_profile(spark, data_dir("sf0.1")), readings
    )


def test_approx_profile_handles_edge_case_columns(spark):
    df = spark.range(0, 300_000, 1, 5).select(
        F.col("id").alias("all_different"),
        F.when(F.col("id") % 300 == 0, -1).otherwise(F.col("id")).alias("one_common"),
        F.lit("").alias("empty_text"),
        F.lit(None).cast("string").alias("no_values"),
    )
    assert_profile_matches(approx_profile(df, df.columns), df.toArrow())
