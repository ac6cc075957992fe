import math
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from hivegauge.llm import queries, queries_sql
from hivegauge.llm.bit_slices import build_index, find_top_k_rows
from hivegauge.llm.top_k import top_inner_products
from tests.llm.corpus import table
from tests.support import assert_same_rows, data_dir, run_sql

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


@settings(deadline=None, max_examples=60)
@given(st.integers(0, 999), st.integers(1, 150), st.sampled_from([1, 3, 900, 2**29]))
def test_bit_sliced_top_k_matches_full_sort(seed, n_rows, max_abs):
    rng = np.random.default_rng(seed)
    vectors, query_vectors = (
        rng.integers(-max_abs, max_abs, (n, 3)) for n in (n_rows, 4)
    )
    candidate_mask = rng.random((4, n_rows)) < 0.9
    scores = query_vectors @ vectors.T
    expected = {
        (query, row, scores[query, row])
        for query in range(4)
        for row in sorted(
            np.flatnonzero(candidate_mask[query]), key=lambda r: -scores[query, r]
        )[:5]
    }
    assert (
        set(
            zip(
                *find_top_k_rows(build_index(vectors), query_vectors, candidate_mask, 5)
            )
        )
        == expected
    )


def test_handles_ties_and_edge_case_vectors_across_blocks(spark):
    rng = random.Random(0)
    valid_rows = [
        (i, [rng.randint(-2, 2) / 3 for _ in range(4)]) for i in range(-10, 70)
    ]
    valid_rows += [
        (100, []),
        (101, [0.5]),
        (102, [0.1] * 9),
        (103, [0.0] * 4),
        (104, [2e6, -1e6]),
    ]
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan],
        [math.inf, 1.0],
        [-math.inf],
        [1e30],
    ]
    rows = [*valid_rows, valid_rows[0], *enumerate(invalid_vectors, 200), (None, [1.0])]
    vectors_df = table(spark, rows, VECTOR_SCHEMA)
    actual = top_inner_products(
        vectors_df, vectors_df, 7, block_rows=20, block_queries=30
    ).collect()

    quantized = {i: [math.floor(1024 * x) for x in vector] for i, vector in valid_rows}
    expected = []
    for query_id, query in quantized.items():
        scored = [
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in quantized.items()
            if i != query_id
        ]
        expected += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scored)[:7], 1)
        ]
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_handles_fewer_than_k_rows_and_empty_input(spark):
    small_df = table(spark, [(1, [1.0]), (2, [-1.0])], VECTOR_SCHEMA)
    empty_df = table(spark, [], VECTOR_SCHEMA)
    actual = sorted(top_inner_products(small_df, small_df).collect())
    assert actual == [(1, 1, 2, -(2**20)), (2, 1, 1, -(2**20))]
    assert (
        top_inner_products(small_df, empty_df).count()
        == top_inner_products(empty_df, small_df).count()
        == 0
    )


def test_nearest_vectors_matches_sql_on_sample_embeddings(spark):
    input_dir = data_dir("sf0.1")
    expected = run_sql(queries_sql.NEAREST_VECTORS, input_dir)
    assert_same_rows(queries.nearest_vectors(spark, input_dir).toArrow(), expected)
