"""Portable node table representation and scoring for random forests and boosted trees.

Node 1 is a tree's root and the children of node k are 2k and 2k + 1. A row goes left if its feature value is at most
the node's `cut`, or if the value is missing and `missing_left` is set. A node without a feature is a leaf.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.frames import create_local_df
from riskloom.operators.partials import to_arrow_list_array, arrow_to_matrix

MAX_NODES = 5_000_000
NODE_COLUMNS = (
    "tree_no int, node_no bigint, feature_name string, cut double, missing_left boolean, n_rows bigint, "
    "leaf_value double"
)

# Up to this depth, evaluating each split on a whole column is faster than looking up the split per row.
_MAX_SHALLOW_DEPTH = 5


class Node(NamedTuple):
    """One row of a node table."""

    tree_no: int
    node_no: int
    feature_name: str | None = None
    cut: float | None = None
    missing_left: bool | None = None
    n_rows: int | None = None
    leaf_value: float | None = None


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble whose leaf values are averaged ('forest') or added to `intercept` as log-odds ('boost')."""

    kind: str
    feature_names: Sequence[str]
    nodes: Sequence[Node]
    intercept: float = 0.0

    @property
    def size(self) -> int:
        """The number of trees."""
        return len({node.tree_no for node in self.nodes})

    def score(self) -> Column:
        """Return the probability of default, or null if traversal hits an undefined node, feature, cut or leaf value."""
        return self.staged_scores([self.size])[0]

    def staged_scores(self, tree_counts: Sequence[int]) -> Column:
        """Return an array with the score of the first n trees for each n in `tree_counts`, which must be ascending.

        Thousands of nested conditions exceed JVM compilation limits, so the trees are evaluated on Arrow batches.
        """
        flat_trees = _FlatTrees(self.nodes, self.feature_names)
        is_forest = self.kind == "forest"
        intercept = self.intercept
        n_features = len(self.feature_names)
        stages = set(tree_counts)

        @F.arrow_udf("array<double>")
        def tree_scores(features: pa.Array) -> pa.Array:
            leaf_sum, scores = np.zeros(len(features)), []
            with np.errstate(over="ignore", invalid="ignore"):
                for n_trees, leaf_values in enumerate(
                    flat_trees.leaf_values(arrow_to_matrix(features, n_features)),
                    start=1,
                ):
                    leaf_sum += leaf_values
                    if n_trees in stages:
                        scores.append(
                            leaf_sum / n_trees
                            if is_forest
                            else 1 / (1 + np.exp(-intercept - leaf_sum))
                        )
            return to_arrow_list_array(
                pa.array(np.column_stack(scores).ravel(), from_pandas=True), len(scores)
            )

        return tree_scores("features")

    def first_trees(self, n_trees: int) -> "TreeEnsemble":
        """Return the ensemble truncated to trees 1 through `n_trees`."""
        return replace(
            self, nodes=[node for node in self.nodes if node.tree_no <= n_trees]
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the node table as a DataFrame."""
        return create_local_df(spark, self.nodes, NODE_COLUMNS)


class _ShallowTree:
    """A tree whose splits all have a threshold and a known feature, and whose node numbers fit in one byte."""

    def __init__(self, nodes: dict[int, Node], feature_indices: dict[str, int]):
        self._splits = []
        self._values = np.full(2 << _MAX_SHALLOW_DEPTH, np.nan)
        node_queue = [1]
        for node in filter(None, map(nodes.get, node_queue)):
            if node.feature_name is None:
                self._values[node.node_no] = node.leaf_value
            else:
                self._splits.append(
                    (
                        node.node_no,
                        feature_indices[node.feature_name],
                        node.cut,
                        node.missing_left,
                    )
                )
                node_queue += 2 * node.node_no, 2 * node.node_no + 1

    def leaf_values(
        self, get_column: Callable[[int], np.ndarray], n_rows: int
    ) -> np.ndarray:
        """Return the leaf value for each row, or NaN where a node or its value is missing."""
        current_nodes = np.ones(n_rows, np.uint8)
        for node_no, feature_idx, threshold, missing_left in self._splits:
            goes_right = (
                get_column(feature_idx) > threshold
                if missing_left
                else ~(get_column(feature_idx) <= threshold)
            )
            current_nodes += (current_nodes == node_no).view(np.uint8) * (
                goes_right.view(np.uint8) + np.uint8(node_no)
            )
        return self._values.take(current_nodes)


class _FlatTrees:
    """A node table stored as flat arrays. Leaves point to themselves, and invalid branches to a sentinel NaN leaf."""

    def __init__(self, nodes: Sequence[Node], feature_names: Sequence[str]):
        sentinel_idx = len(nodes)
        node_indices = {
            (node.tree_no, node.node_no): idx for idx, node in enumerate(nodes)
        }
        feature_indices = {name: idx for idx, name in enumerate(feature_names)}

        def get_child_indices(node_idx: int, node: Node) -> tuple[int, int, int]:
            """Return the next node indices for values at or below the threshold, above it, and missing."""
            if node.feature_name not in feature_indices:
                return (node_idx if node.feature_name is None else sentinel_idx,) * 3
            left, right = (
                node_indices.get((node.tree_no, 2 * node.node_no + side), sentinel_idx)
                for side in (0, 1)
            )
            has_threshold = node.cut is not None and not np.isnan(node.cut)
            return *(
                (left, right) if has_threshold else (sentinel_idx, sentinel_idx)
            ), (left if node.missing_left else right)

        self._exits = np.array(
            [*map(get_child_indices, range(sentinel_idx), nodes), (sentinel_idx,) * 3]
        ).ravel()
        self._columns = np.array(
            [*(feature_indices.get(node.feature_name, 0) for node in nodes), 0]
        )
        self._cuts = np.array([*(node.cut for node in nodes), None], float)
        self._values = np.array([*(node.leaf_value for node in nodes), None], float)
        depths = dict.fromkeys(sorted(node.tree_no for node in nodes), 0)
        shallow_trees = {tree_no: {} for tree_no in depths}
        for node in nodes:
            if node.feature_name is not None:
                depths[node.tree_no] = max(
                    depths[node.tree_no], node.node_no.bit_length()
                )
                is_valid_split = (
                    node.feature_name in feature_indices
                    and node.cut is not None
                    and not np.isnan(node.cut)
                )
                if depths[node.tree_no] > _MAX_SHALLOW_DEPTH or not is_valid_split:
                    shallow_trees.pop(node.tree_no, None)
            if node.tree_no in shallow_trees:
                shallow_trees[node.tree_no][node.node_no] = node
        self._shallow = {
            tree_no: _ShallowTree(tree_nodes, feature_indices)
            for tree_no, tree_nodes in shallow_trees.items()
        }
        self._trees = [
            (tree_no, node_indices.get((tree_no, 1), sentinel_idx), depth)
            for tree_no, depth in depths.items()
        ]

    def leaf_values(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one array per tree with the leaf value for each row."""
        flat_matrix = matrix.ravel()
        row_offsets = np.arange(len(matrix)) * matrix.shape[1]
        get_column = cache(lambda feature_idx: matrix[:, feature_idx].copy())
        for tree_no, root_idx, depth in self._trees:
            if tree_no in self._shallow:
                yield self._shallow[tree_no].leaf_values(get_column, len(matrix))
                continue
            current_nodes = np.full(len(matrix), root_idx)
            for _ in range(depth):
                values = flat_matrix[row_offsets + self._columns[current_nodes]]
                current_nodes = self._exits[
                    3 * current_nodes
                    + (
                        (values > self._cuts[current_nodes])
                        + np.uint8(2) * np.isnan(values)
                    )
                ]
            yield self._values[current_nodes]
