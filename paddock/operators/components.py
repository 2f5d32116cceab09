"""Compute connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from paddock.operators.slicing import Slicing
from paddock.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the undirected bigint edges ``(a, b)`` with its component's ``lowest`` node and ``size``.

    A self-loop includes a node without connecting it to another. Each iteration merges every node into the
    neighbour with the smallest hash, shrinking the graph by a constant factor regardless of topology, so even a
    long chain needs only a logarithmic number of iterations. Iteration stops when no edges remain.
    """
    edges = materialize(
        edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    )
    labels = (
        edges.selectExpr("explode(array(a, b)) AS node")
        .distinct()
        .withColumn("label", col("node"))
    )
    active_edges = edges.filter("a != b")
    iteration = 0
    while not active_edges.isEmpty():
        iteration += 1
        node_mapping = materialize(
            _find_min_hash_neighbours(active_edges, seed=iteration)
        )
        labels = materialize(_relabel_nodes(labels, "label", "node", node_mapping))
        active_edges = _relabel_nodes(
            materialize(_relabel_nodes(active_edges, "a", "b", node_mapping)),
            "b",
            "a",
            node_mapping,
        )
        active_edges = materialize(
            active_edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )

    components = labels.groupBy("label").agg(
        F.min("node").alias("lowest"), count("*").alias("size")
    )
    label_slicing = Slicing.plan(labels, ["label"], ["node"])
    return label_slicing.lookup(label_slicing.assign(labels), components).select(
        "node", "lowest", "size"
    )


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each endpoint ``old`` to the node ``new`` with the smallest hash among itself and its neighbours."""
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS old",
        f"IF(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS new",
    )
    return candidates.groupBy("old").agg(
        expr(f"min_by(new, xxhash64({seed}, new)) AS new")
    )


def _relabel_nodes(
    rows: DataFrame, node_column: str, other_column: str, node_mapping: DataFrame
) -> DataFrame:
    """Remap ``node_column`` from ``old`` to ``new``, splitting high-degree nodes across tasks to avoid skew."""
    slicing = Slicing.plan(rows, [node_column], [other_column])
    joined = slicing.lookup(
        slicing.assign(rows), node_mapping.withColumnRenamed("old", node_column)
    )
    return joined.select(coalesce("new", node_column).alias(node_column), other_column)
