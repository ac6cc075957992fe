"""Tests that table fingerprints are exact and have a low per-row cost."""

import hashlib

import pytest
from pyspark.sql import functions as F

from hivegauge.operators.fingerprint import table_fingerprint


@pytest.mark.parametrize("n_rows", [0, 1, 3000])
def test_row_hashes_sum_exactly_without_per_row_decimal_arithmetic(
    spark, capsys, n_rows
):
    df = spark.range(n_rows).selectExpr("nullif(id % 700, 3) AS x")
    hashes_df = df.select(
        *[F.xxhash64(F.lit(salt), F.isnull("x"), "x") for salt in ("low", "high")]
    )
    sums = [str(sum(hash_column)) for hash_column in zip(*hashes_df.collect())]
    expected = hashlib.sha256(
        "|".join(["x bigint", str(n_rows), *sums]).encode()
    ).hexdigest()

    fingerprint_df = table_fingerprint(df)
    assert fingerprint_df.first().fingerprint == expected
    fingerprint_df.explain()
    partial_sum_lines = [
        line for line in capsys.readouterr().out.splitlines() if "partial_sum" in line
    ]
    assert partial_sum_lines and "decimal" not in "".join(partial_sum_lines)
