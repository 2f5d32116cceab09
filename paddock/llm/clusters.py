"""Cluster duplicates by computing connected components from an edge list.

Duplicate graphs consist of dense stars and cliques. Each task first contracts its local edges into stars, which removes
nearly all edges before any shuffle. A few iterations then merge the stars across tasks.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from paddock.llm.frames import lookup
from paddock.sources.scratch import materialize

EDGE_SCHEMA = "node bigint, root bigint"

_LINKS_AT_ONCE = 1_000_000


def cluster_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root node to the smallest id in its component, ``root``, given undirected ``(node, root)`` edges.

    Each iteration co-locates a node's candidate roots, merges them, and repoints every node to its root's root. Edges
    are never grouped by root, so a huge cluster causes no skew, provided the upstream tasks ``contract`` their edges.
    """
    forest = edges.select("node", "root")
    while True:
        forest = materialize(
            forest.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(contract, EDGE_SCHEMA)
        )
        if _is_star_forest(forest):
            return forest
        parents = materialize(
            forest.groupBy("node").agg(F.min("root")).toDF("root", "above")
        )
        forest = lookup(forest, parents, "root", spread_by="node").selectExpr(
            "node", "coalesce(above, root) AS root"
        )


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node from 0 to ``n_nodes`` - 1 with the smallest node in its connected component."""
    labels = np.arange(n_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        is_unmerged = labels[left] != labels[right]
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
    return labels


def to_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge set with the same connectivity, linking each id to the smallest in its component."""
    ids, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = ids[label_components(len(ids), *np.split(endpoints, 2))]
    return pa.record_batch({"node": ids[roots != ids], "root": roots[roots != ids]})


def contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into stars, buffering a bounded number of edges at a time."""

    def contract_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        return to_star_edges(
            *(column.to_numpy() for column in pa.Table.from_batches(buffer).columns)
        )

    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= _LINKS_AT_ONCE:
            # The last node's edges may continue in the next batch, so carry its edge over to merge with them.
            stars = contract_buffer(buffer)
            carryover_mask = stars["node"].to_numpy() == batch["node"][-1].as_py()
            yield stars.filter(~carryover_mask)
            buffer, n_buffered = [stars.filter(carryover_mask).cast(batch.schema)], 0
    if buffer:
        yield contract_buffer(buffer)


def _is_star_forest(forest: DataFrame) -> bool:
    """Check that every node has exactly one root and that no root has a parent."""
    endpoints = forest.selectExpr("stack(2, node, 1, root, 0) AS (id, as_node)")
    node_stats = endpoints.groupBy("id").agg(
        F.max("as_node").alias("as_node"), count("*").alias("n_links")
    )
    return node_stats.filter("as_node = 1 AND n_links > 1").count() == 0
