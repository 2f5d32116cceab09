"""Find near-duplicate embeddings with an exact, tiled cosine similarity search along principal axes.

Unit vectors are rotated so that their leading dimensions carry the most energy. A tile of dot products is first
computed over those dimensions alone. The remaining dimensions contribute at most the product of the two suffix norms,
so a pair is pruned once it cannot reach the threshold, and only the remaining candidates are evaluated further.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from paddock.llm.arrays import from_binary_column
from paddock.llm.clusters import cluster_roots, label_components
from paddock.llm.frames import (
    lookup,
    deduplicate_by_id,
    stored_result,
    sum_partition_vectors,
)
from paddock.sources.scratch import materialize

TILE_VECTORS = 2048
# Rotate at most this many dimensions to cap the broadcast axes at 32 MB. Remaining dimensions are compared last.
MOST_AXES = 2048

_STRIP_ROWS = 256
_PRUNING_STEPS = 4
# Below this fraction of candidate pairs, per-pair dot products are cheaper than a matrix multiplication.
_SPARSE_DENSITY_THRESHOLD = 1 / 64
# Pruning bounds are computed in float32, so relax them by a margin well above its rounding error.
_PRUNING_TOLERANCE = 1e-3
_TILE_SCHEMA = "group_key binary, tile bigint, n_tiles bigint, ids binary, copies binary, vectors binary"


@stored_result
def embedding_duplicates(
    vectors: DataFrame, *, threshold: float = 0.95, within: str | None = None
) -> DataFrame:
    """Link every pair of rows whose ``embedding`` cosine similarity is at least ``threshold`` in float64 (exact search).

    With ``within``, only rows sharing a non-null value in that column are compared. Cost is quadratic in a group's
    distinct vectors and is split into tiles distributed evenly across tasks; identical vectors are compared once.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the connected component) and ``kept``. Vectors
    that are null, empty or zero, or contain a null or non-finite element, never match, nor do two vectors of different
    lengths. Null ids are dropped, duplicate ids count once and other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine threshold lies between -1 and 1")
    label = col(within) if within else lit(0)
    deduped = deduplicate_by_id(
        vectors, "vec_id", embedding=col("embedding").cast("array<double>"), label=label
    )
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    valid = deduped.filter(
        f"label IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    ).selectExpr(
        "vec_id",
        "embedding",
        "unhex(md5(to_json(struct(label, size(embedding))))) AS group_key",
        "struct(xxhash64(1, label, embedding) AS high, xxhash64(2, label, embedding) AS low) AS copy_key",
    )
    copy_counts = valid.groupBy("copy_key").agg(
        F.min("vec_id").alias("first_id"), count("*").alias("copies")
    )
    valid = lookup(
        valid,
        materialize(copy_counts.filter("copies > 1")),
        "copy_key",
        spread_by="vec_id",
    )
    valid = valid.withColumns(
        {"node": coalesce("first_id", "vec_id"), "copies": coalesce("copies", lit(1))}
    )
    valid = materialize(
        valid.select("vec_id", "node", "copies", "group_key", "embedding")
    )

    edges = materialize(_compare_tiles(valid.filter("node = vec_id"), threshold))
    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = materialize(degrees.join(cluster_roots(edges), "node", "left"))
    assignments = lookup(
        valid.select("vec_id", "node", "copies"), components, "node", spread_by="vec_id"
    )
    assignments = deduped.select("vec_id").join(assignments, "vec_id", "left")
    return assignments.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) + coalesce(copies - 1, 0) AS n_links",
        "coalesce(root, node, vec_id) AS component_id",
        "coalesce(root, node, vec_id) = vec_id AS kept",
    )


def _compare_tiles(distinct_vectors: DataFrame, threshold: float) -> DataFrame:
    """Compare all tile pairs in each group, returning each matched ``node``'s local ``n_links`` and ``root``."""
    axes = distinct_vectors.sparkSession.sparkContext.broadcast(
        _compute_principal_axes(distinct_vectors)
    )
    large_groups = (
        distinct_vectors.groupBy("group_key")
        .count()
        .filter(col("count") > TILE_VECTORS)
    )
    tile_counts = materialize(
        large_groups.select(
            "group_key", ceil(col("count") / TILE_VECTORS).alias("n_tiles")
        )
    )
    bucketed = lookup(
        distinct_vectors, tile_counts, "group_key", spread_by="vec_id"
    ).fillna(1, "n_tiles")
    bucketed = bucketed.withColumn("tile", pmod(xxhash64("vec_id"), "n_tiles"))
    tiles = bucketed.groupBy("group_key", "tile").applyInArrow(_pack_tile, _TILE_SCHEMA)
    replicated = tiles.withColumn(
        "other", explode(sequence(lit(0), col("n_tiles") - 1))
    )
    replicated = replicated.withColumns(
        {"first": least("tile", "other"), "second": greatest("tile", "other")}
    )

    def compare(pair: pa.Table) -> pa.Table:
        return _compare_tile_pair(pair, axes.value, threshold)

    tile_pairs = replicated.groupBy("group_key", "first", "second")
    return tile_pairs.applyInArrow(compare, "node bigint, root bigint, n_links bigint")


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two to keep squares in range without changing cosines."""
    matrix = embeddings.flatten().to_numpy().reshape(len(embeddings), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the uncentered principal axes of vectors of the most common length, as columns by descending eigenvalue."""
    length_counts = vectors.groupBy(size("embedding").alias("length")).count()
    dim = length_counts.agg(max_by("length", struct("count", "length"))).first()[0]
    if dim is None:
        return np.empty((0, 0))
    n_axes = min(dim, MOST_AXES)

    def sum_moments(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        blocks = (
            _l2_normalize(_to_scaled_matrix(batch["embedding"]))[:, :n_axes]
            for batch in batches
        )
        return sum((block.T @ block for block in blocks), np.zeros((n_axes, n_axes)))

    gram = sum_partition_vectors(
        vectors.select("embedding").filter(size("embedding") == dim),
        sum_moments,
        n_axes**2,
    )
    return np.linalg.eigh(gram.reshape(n_axes, n_axes)).eigenvectors[:, ::-1]


def _rotate_to_axes(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Normalize vectors and, if they are long enough, rotate their leading dimensions onto ``axes``, keeping cosines."""
    unit_vectors = _l2_normalize(vectors)
    if len(axes) <= unit_vectors.shape[1]:
        unit_vectors[:, : len(axes)] = unit_vectors[:, : len(axes)] @ axes
    return unit_vectors.astype(np.float32)


def _pack_tile(rows: pa.Table) -> pa.Table:
    arrays = (
        rows["vec_id"].to_numpy(),
        rows["copies"].to_numpy(),
        _to_scaled_matrix(rows["embedding"].combine_chunks()),
    )
    packed = {
        name: [array.tobytes()]
        for name, array in zip(("ids", "copies", "vectors"), arrays)
    }
    return pa.table(
        {name: rows[name][:1] for name in ("group_key", "tile", "n_tiles")} | packed
    )


def _compare_tile_pair(pair: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    (ids, sizes), (copy_counts, _) = from_binary_column(
        pair["ids"], "i8"
    ), from_binary_column(pair["copies"], "i8")
    vectors = from_binary_column(pair["vectors"], "f8")[0].reshape(len(ids), -1)
    norms = np.linalg.norm(vectors, axis=1)
    rotated = _rotate_to_axes(vectors, axes)
    same_tile = pair["first"][0] == pair["second"][0]

    degrees = np.zeros(len(ids), np.int64)
    labels = np.arange(len(ids))
    for start in range(0, sizes[0], _STRIP_ROWS):
        end = min(start + _STRIP_ROWS, sizes[0])
        offset = start if same_tile else sizes[0]
        candidates = _candidate_pair_mask(
            rotated[start:end], rotated[offset:], threshold - _PRUNING_TOLERANCE
        )
        if same_tile:
            candidates = np.triu(candidates, 1)
        left = start + np.flatnonzero(candidates.any(axis=1))
        right = offset + np.flatnonzero(candidates.any(axis=0))
        cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        is_match = (cosines >= threshold) & candidates[
            np.ix_(left - start, right - offset)
        ]
        degrees[left] += is_match @ copy_counts[right]
        degrees[right] += copy_counts[left] @ is_match
        rows, columns = np.nonzero(is_match)
        labels = label_components(len(ids), labels[left[rows]], labels[right[columns]])[
            labels
        ]
    has_match = degrees > 0
    return pa.table(
        {
            "node": ids[has_match],
            "root": ids[labels[has_match]],
            "n_links": degrees[has_match],
        }
    )


def _candidate_pair_mask(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the rotated unit vector pairs not pruned while accumulating dot products, leading axes first."""
    blocks = _iter_dimension_blocks(left, right)
    products = np.zeros((len(left), len(right)), np.float32)
    candidates = None
    for left_block, right_block, left_suffix_norm, right_suffix_norm in blocks:
        products += left_block @ right_block.T
        candidates = (
            products + np.outer(left_suffix_norm, right_suffix_norm) >= threshold
        )
        if np.count_nonzero(candidates) <= _SPARSE_DENSITY_THRESHOLD * candidates.size:
            break
    rows, columns = np.nonzero(candidates)
    sums = products[rows, columns]
    for left_block, right_block, left_suffix_norm, right_suffix_norm in blocks:
        sums += np.einsum("ij,ij->i", left_block[rows], right_block[columns])
        candidates[rows, columns] = keep_mask = (
            sums + left_suffix_norm[rows] * right_suffix_norm[columns] >= threshold
        )
        rows = rows[keep_mask]
        columns = columns[keep_mask]
        sums = sums[keep_mask]
    return candidates


def _iter_dimension_blocks(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield successive dimension blocks of both matrices, with the norms of the remaining dimensions."""
    width = math.ceil(left.shape[1] / _PRUNING_STEPS)
    for start in range(0, left.shape[1], width):
        end = start + width
        suffix_norms = np.linalg.norm(left[:, end:], axis=1), np.linalg.norm(
            right[:, end:], axis=1
        )
        yield left[:, start:end], right[:, start:end], *suffix_norms
