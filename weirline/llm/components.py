"""Connected components by graph contraction, for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from weirline.llm.arrays import mix64
from weirline.llm.tasks import Columns, map_partitions
from weirline.sources.scratch import materialise, materialise_result

# Maximum number of edges that a task merges at a time.
EDGES_PER_FOREST = 1 << 20
_FOREST_SCHEMA = "node bigint, root bigint"


def connected_components(
    edges_df: DataFrame, edges_per_forest: int = EDGES_PER_FOREST
) -> DataFrame:
    """Label each ``node`` in the edge list ``(a, b)`` with its ``component``, the smallest reachable node id."""

    def label_components() -> DataFrame:
        roots_df = materialise(_find_roots(edges_df, edges_per_forest, depth=0))
        labels_df = materialise(
            roots_df.groupBy("root").agg(F.min("node").alias("component"))
        )
        return roots_df.join(labels_df, "root").select("node", "component")

    return materialise_result(edges_df.sparkSession, label_components)


def _find_roots(edges_df: DataFrame, edges_per_forest: int, depth: int) -> DataFrame:
    """Map each node to a representative root of its component.

    Each task merges its edges into trees. A node in several trees links their roots, producing a smaller
    graph. Root priorities are reseeded at each depth, so a long chain shrinks by a constant fraction per
    round regardless of its node ids. Recursion stops when the remaining edges fit in a single forest.
    """

    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        edge_buffer = np.empty((2, 0), np.int64)
        for batch in batches:
            edge_buffer = np.hstack(
                [edge_buffer, [batch["a"].to_numpy(), batch["b"].to_numpy()]]
            )
            while edge_buffer.shape[1] >= edges_per_forest:
                yield _build_forest(edge_buffer[:, :edges_per_forest], depth)
                edge_buffer = edge_buffer[:, edges_per_forest:]
        yield _build_forest(edge_buffer, depth)

    if edges_df.count() <= edges_per_forest:
        return map_partitions(
            edges_df.select("a", "b").coalesce(1), build_forests, _FOREST_SCHEMA
        )
    # Rebalance to co-locate each node's edges while still splitting skewed partitions.
    rebalanced_df = (
        edges_df.select("a", "b").hint("rebalance", "a").sortWithinPartitions("a")
    )
    trees_df = materialise(map_partitions(rebalanced_df, build_forests, _FOREST_SCHEMA))
    min_roots_df = materialise(
        trees_df.groupBy("node").agg(F.min("root").alias("chosen"))
    )
    root_edges_df = (
        trees_df.join(min_roots_df, "node")
        .where("root != chosen")
        .selectExpr("root AS a", "chosen AS b")
    )
    parents_df = _find_roots(
        materialise(root_edges_df.distinct()), edges_per_forest, depth + 1
    )
    parents_df = materialise(parents_df.withColumnRenamed("node", "chosen"))
    return min_roots_df.join(parents_df, "chosen", "left").select(
        "node", coalesce("root", "chosen").alias("root")
    )


def _build_forest(edges: np.ndarray, seed: int) -> Columns:
    """Find each node's root with vectorised union-find, using min-hooking and path compression."""
    priorities = mix64(edges.ravel().view(np.uint64) + np.uint64(seed))
    _, first_indices, inverse = np.unique(
        priorities, return_index=True, return_inverse=True
    )
    nodes = edges.ravel()[first_indices]
    pairs = inverse.reshape(2, -1)
    parent = np.arange(len(first_indices))
    while (pairs := pairs[:, pairs[0] != pairs[1]]).size:
        np.minimum.at(parent, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        pairs = parent[pairs]
    return {"node": nodes, "root": nodes[parent]}
