"""Flat-array representation of a saved Spark ML forest, for scoring Arrow batches.

Spark ML traverses linked node objects one row at a time. Vectorised traversal of a whole batch with
array lookups gives the same probabilities several times faster, and scoring is the most expensive
step in processing a reading.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Broadcast size depends on the number and depth of the trees, not on the rows to be scored.
MAX_BROADCAST_BYTES = 2 << 30

# Number of levels covered by each tree's precomputed path lookup table.
_TOP_LEVELS = 10
# Rows per scoring block: a multiple of 64, and small enough for the bitsets to fit in CPU cache.
_BLOCK_ROWS = 1024

# Schema of the node table in a saved Spark ML model.
_NODES_SCHEMA = """
    treeID int,
    nodeData struct<
        id: int, prediction: double, impurity: double, impurityStats: array<double>,
        rawCount: long, gain: double, leftChild: int, rightChild: int,
        split: struct<
            featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int
        >
    >
"""


class Trees(NamedTuple):
    """All nodes of a forest as flat arrays. Both child indices of a leaf point to itself."""

    roots: np.ndarray
    children: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    votes: np.ndarray
    decrease: np.ndarray

    def importances(self, n_features: int) -> np.ndarray:
        """Return each feature's impurity decrease, normalised per tree and averaged over trees."""
        tree_ids = (
            np.searchsorted(self.roots, np.arange(len(self.feature)), side="right") - 1
        )
        per_tree = np.zeros((len(self.roots), n_features))
        np.add.at(per_tree, (tree_ids, self.feature), self.decrease)
        nonzero_trees = per_tree[per_tree.any(axis=1)]
        normalised = nonzero_trees / nonzero_trees.sum(axis=1, keepdims=True)
        return normalised.sum(axis=0) / max(len(normalised), 1)

    def mean_leaves(self) -> float:
        return 1 + sum(map(len, self.levels())) / len(self.roots)

    def levels(self) -> list[np.ndarray]:
        """Return the internal nodes at each depth, starting from the roots."""
        levels, nodes = [], self.roots
        while (nodes := nodes[self.children[nodes, 0] != nodes]).size:
            levels.append(nodes)
            nodes = self.children[nodes].ravel()
        return levels


def read_tree_nodes(spark: SparkSession, model_folder: str) -> DataFrame:
    return spark.read.schema(_NODES_SCHEMA).parquet(f"{model_folder}/data")


def pruned(nodes: DataFrame, min_rows: int, min_decrease: float) -> DataFrame:
    """Prune splits with fewer than ``min_rows`` rows or a weighted gain below ``min_decrease``.

    Gain is weighted by the node's fraction of the root's sample weight. Spark supports neither
    rule, but trees grow top-down, so converting these nodes to leaves is equivalent to never
    splitting them. Unreachable descendants are kept because Spark ML requires contiguous node ids.
    """
    node = F.col("nodeData")
    should_prune = node.rawCount < min_rows
    if min_decrease:
        weight = F.aggregate(node.impurityStats, F.lit(0.0), lambda acc, x: acc + x)
        root_weight = F.max(weight).over(Window.partitionBy("treeID"))
        should_prune |= node.gain * weight < min_decrease * root_weight
    leaf = node
    for name, sentinel in {"gain": -1.0, "leftChild": -1, "rightChild": -1}.items():
        leaf = leaf.withField(name, F.lit(sentinel))
    return nodes.withColumn("nodeData", F.when(should_prune, leaf).otherwise(node))


def read_trees(spark: SparkSession, model_folder: str, n_classes: int) -> Trees:
    """Load a saved model's nodes as flat arrays. The ``votes`` of one leaf per tree sum to 1."""
    nodes_df = read_tree_nodes(spark, model_folder)
    if (n_nodes := nodes_df.count()) * 8 * (n_classes + 4) > MAX_BROADCAST_BYTES:
        raise ValueError(f"A forest of {n_nodes} nodes is too large; limit its depth")
    nodes = (
        nodes_df.select("treeID", "nodeData.*")
        .select(
            "treeID",
            "id",
            F.array("leftChild", "rightChild").alias("children"),
            F.greatest("split.featureIndex", F.lit(0)).alias("feature"),
            F.zeroifnull(F.get("split.leftCategoriesOrThreshold", 0)).alias(
                "threshold"
            ),
            "gain",
            "rawCount",
            F.slice("impurityStats", 1, n_classes).alias("counts"),
        )
        .toArrow()
        .sort_by([("treeID", "ascending"), ("id", "ascending")])
    )
    children, counts = (
        nodes[name].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
        for name in ("children", "counts")
    )
    # Node ids restart at 0 in each tree.
    flat_index = np.arange(len(nodes))[:, None]
    node_id = nodes["id"].to_numpy()[:, None]
    roots = np.flatnonzero(node_id == 0)
    totals = counts.sum(axis=1, keepdims=True)
    decrease = totals * nodes["gain"].to_numpy()[:, None]
    is_leaf = children[:, :1] < 0
    return Trees(
        roots,
        np.where(is_leaf, flat_index, flat_index - node_id + children),
        nodes["feature"].to_numpy().astype(np.intp),
        nodes["threshold"].to_numpy(),
        # Trees with an empty bootstrap sample are excluded from the vote.
        counts
        / np.where(totals > 0, totals, 1)
        / max(np.count_nonzero(totals[roots]), 1),
        np.where(is_leaf, 0, decrease)[:, 0],
    )


def _compile_top_levels(
    trees: Trees,
) -> tuple[np.ndarray, np.ndarray, list[tuple], np.ndarray]:
    """Precompute the lookup tables for traversing the top levels of the trees.

    Returns the feature and threshold of each distinct split, one step per level, and the end node
    of each path. A step holds the split ids of the level's internal nodes, their slots among the
    previous level's children (all left, then all right), the ids of the trees that contain them,
    and the offset of each such tree's first node.
    """
    levels = trees.levels()[:_TOP_LEVELS]
    top_nodes = np.concatenate([trees.roots, *levels])
    splits = np.stack([trees.feature[top_nodes], trees.threshold[top_nodes]], axis=1)
    split_ids, slots = np.zeros((2, len(trees.feature)), np.intp)
    unique_splits, split_ids[top_nodes] = np.unique(splits, axis=0, return_inverse=True)
    steps, end_nodes = [], trees.roots[:, None]
    for nodes in levels:
        tree_ids = np.searchsorted(trees.roots, nodes, side="right") - 1
        steps.append(
            (split_ids[nodes], slots[nodes], *np.unique(tree_ids, return_index=True))
        )
        slots[trees.children[nodes].T.ravel()] = np.arange(2 * len(nodes))
        end_nodes = trees.children[end_nodes].reshape(len(end_nodes), -1)
    return unique_splits[:, 0].astype(np.intp), unique_splits[:, 1:], steps, end_nodes


def make_leaf_sum_udf(
    spark: SparkSession, trees: Trees, node_values: np.ndarray, at_most: float = np.inf
) -> Callable[[Column], Column]:
    """Build a UDF that sums ``node_values`` over the leaves reached by a feature array.

    A forest reuses a few hundred split conditions, so each is evaluated once per row. In the top
    levels, the rows at a node are stored as a bitset and split 64 at a time. Deeper levels are
    traversed with per-row lookups.
    """
    arrays = (trees.children.ravel(), trees.feature, trees.threshold, node_values)
    if sum(array.nbytes for array in arrays) > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"A forest of {len(node_values)} nodes is too large; limit its depth"
        )
    broadcast = spark.sparkContext.broadcast((arrays, _compile_top_levels(trees)))
    depth = len(trees.levels())

    def traverse_top_levels(
        values: np.ndarray, scratch: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Return, for each tree, the node that each row reaches after the top levels."""
        feature, threshold, steps, end_nodes = broadcast.value[1]
        split_masks = np.zeros((len(feature), _BLOCK_ROWS), bool)
        np.greater(
            values.T.copy()[feature], threshold, out=split_masks[:, : len(values)]
        )
        split_masks = np.packbits(split_masks, axis=1).view(np.uint64)
        paths = np.zeros((len(end_nodes), len(values)), np.uint16)
        node_masks, child_masks = scratch
        child_masks[0] = ~np.uint64(0)
        for split_ids, slots, active_trees, tree_offsets in steps:
            parent, left, right = node_masks[: len(split_ids)], *np.split(
                child_masks[: 2 * len(split_ids)], 2
            )
            child_masks.take(slots, axis=0, out=parent, mode="clip")
            split_masks.take(split_ids, axis=0, out=right, mode="clip")
            right &= parent
            np.bitwise_xor(parent, right, out=left)
            branch_bits = np.bitwise_or.reduceat(right, tree_offsets).view(np.uint8)
            paths += paths
            paths[active_trees] += np.unpackbits(branch_bits, axis=1, count=len(values))
        return map(np.take, end_nodes, paths)

    @F.arrow_udf("array<double>")
    def sum_over_trees(vectors: pa.Array) -> pa.Array:
        (children, feature, threshold, leaf_values), (_, _, steps, _) = broadcast.value
        max_width = max((len(split_ids) for split_ids, *_ in steps), default=1)
        scratch = np.empty((2, 2 * max_width, _BLOCK_ROWS // 64), np.uint64)
        sums = np.zeros((len(vectors), leaf_values.shape[1]))
        for start in range(0, len(vectors), _BLOCK_ROWS):
            block = vectors.slice(start, _BLOCK_ROWS)
            totals = sums[start : start + _BLOCK_ROWS]
            values = block.flatten().to_numpy().reshape(len(block), -1)
            row_starts = np.arange(len(block)) * values.shape[1]
            for node in traverse_top_levels(values, scratch):
                for _ in range(depth - len(steps)):
                    goes_right = values.take(
                        row_starts + feature.take(node)
                    ) > threshold.take(node)
                    node = children.take(2 * node + goes_right)
                totals += leaf_values.take(node, axis=0)
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * leaf_values.shape[1]
        return pa.ListArray.from_arrays(offsets, np.minimum(sums, at_most).ravel())

    return sum_over_trees
