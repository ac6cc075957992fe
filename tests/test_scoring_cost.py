"""Tests that request scoring avoids unnecessary per-row work and matches a naive implementation."""

import numpy as np
import pytest

from hivegauge.models.trees import Trees, make_leaf_sum_udf
from hivegauge.schema import MEASURES, SENSOR
from hivegauge.sources.requests import parse_requests
from tests.support import make_dataframe


def make_random_trees(rng, depths):
    children = []

    def build_subtree(depth):
        node = len(children)
        children.append([node, node])
        if depth:
            child_depths = rng.permutation([depth - 1, rng.integers(depth)])
            children[node] = list(map(build_subtree, child_depths))
        return node

    roots = np.array(list(map(build_subtree, depths)))
    n_nodes = len(children)
    split_conditions = rng.integers(4, size=n_nodes), rng.integers(
        9, size=n_nodes
    ).astype(float)
    return Trees(
        roots,
        np.array(children),
        *split_conditions,
        rng.random((n_nodes, 2)),
        np.zeros(n_nodes),
    )


def predict_by_traversal(trees, features):
    total = np.zeros(2)
    for node in trees.roots:
        while trees.children[node, 0] != node:
            node = trees.children[
                node, int(features[trees.feature[node]] > trees.threshold[node])
            ]
        total += trees.votes[node]
    return total


@pytest.mark.parametrize("depths", [[0], [0, 3, 1], [14, 0, 10, 2, 11]], ids=str)
def test_batched_scoring_matches_per_row_tree_traversal(spark, depths):
    trees = make_random_trees(np.random.default_rng(1), depths)
    features_expr = "transform(sequence(1, 4), i -> float(pmod(hash(id, i), 10))) AS x"
    df = spark.range(0, 2100, 1, 1).selectExpr(features_expr)
    for features, actual in df.select(
        "x", make_leaf_sum_udf(spark, trees, trees.votes, 3)("x")
    ).collect():
        assert actual == np.minimum(predict_by_traversal(trees, features), 3).tolist()


def test_string_fields_are_validated_without_extraction(spark, capsys):
    # Synthetic requests.
    values = ['"a"', '""', "null", "1", "true", "[]", "{}"]
    bodies = [
        (f'{{"sensor_id": 1, "timestamp": {v}, "gateway_id": {v}}}',) for v in values
    ]
    parsed_df = parse_requests(make_dataframe(spark, bodies, "body string"))
    validated_df = parsed_df.select("errors", SENSOR, *MEASURES)
    validated_df.explain()
    plan = capsys.readouterr().out
    assert "gateway_id_as_text" not in plan and "sensor_id_as_text" in plan
    both_fields = ["gateway_id", "timestamp"]
    assert [row.errors for row in validated_df.collect()] == [
        [],
        [],
        ["timestamp"],
        *[both_fields] * 4,
    ]
