"""Connected components by randomised contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.skew import join_lookup
from riskloom.session import checkpoint_frame
from riskloom.settings import SKEW_THRESHOLD_ROWS


def connected_components(edges: DataFrame, level: int = 0) -> DataFrame:
    """Label each `node` in the undirected `edges` (`a`, `b`) with its `component`, identified by a member node.

    Each iteration merges every node into its lowest-hash neighbour. This removes a steady fraction of the nodes
    regardless of topology, so the iteration count is logarithmic in the graph size, even for long chains. Once the
    edge count is within the skew threshold, the remaining iterations run in a single task.
    """
    edges = checkpoint_frame(edges.select("a", "b"))
    if edges.count() <= SKEW_THRESHOLD_ROWS.of(edges.sparkSession):
        return edges.coalesce(1).mapInArrow(
            _local_connected_components, "node long, component long"
        )
    neighbours = edges.selectExpr("stack(4, a, b, b, a, a, a, b, b) AS (node, other)")
    parent = F.min_by("other", F.xxhash64("other", F.lit(level)))
    parents = checkpoint_frame(neighbours.groupBy("node").agg(parent.alias("parent")))
    for endpoint in ("a", "b"):
        edges = join_lookup(
            edges, parents.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = edges.withColumn(endpoint, F.col("parent")).drop("parent")
    contracted = (
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    parent_components = connected_components(contracted, level + 1).withColumnRenamed(
        "node", "parent"
    )
    labelled = join_lookup(parents, parent_components, ["parent"], "left")
    return labelled.selectExpr("node", "coalesce(component, parent) AS component")


def _local_connected_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = np.hstack(
        [np.empty((2, 0), np.int64), *([batch["a"], batch["b"]] for batch in batches)]
    )
    nodes, edges = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        edges = parent[edges]
    yield pa.record_batch({"node": nodes, "component": nodes[parent]})
