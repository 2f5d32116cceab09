"""Near-duplicate detection using a Chosen Path set similarity join (Christiani, Pagh and Sivertsen, 2018).

Every distinct shingle set gets a MinHash signature. In each of several independent trees, a *node* samples on average
1 / threshold signature coordinates and partitions its documents into child nodes by their MinHash value at each one.
Similar documents are likely to share a path, while dissimilar ones are quickly separated. Small nodes are compared
pairwise, first on signatures and then on full sets, and large nodes are split further.

A dense cluster of near-duplicates would never split, so it is removed from its nodes instead: its members are linked
tile by tile, and every other document in those nodes is compared with all of them.

Each level can separate a similar pair, so tree depth is capped at the depth used to choose the number of trees.
Documents still in large nodes at that depth are joined with an exact prefix filter (Xiao, Wang, Lin and Yu, 2008).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial, reduce
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from paddock.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_column,
    from_binary_column,
    to_list_column,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_start_mask,
)
from paddock.llm.clusters import (
    EDGE_SCHEMA,
    to_star_edges,
    cluster_roots,
    contract,
    label_components,
)
from paddock.llm.frames import documents, is_broadcastable, lookup, stored_result
from paddock.llm.words import Words, iter_chunks
from paddock.sources.scratch import materialize

LEAF_SIZE = 192
TASK_NODE_SIZE = 50_000

_SIGNATURE_LENGTH = 128
# Number of levels expanded between node size checks, and the maximum tree depth.
_STRIDE = 3
_PLANNED_DEPTH = 2 * _STRIDE
# For pairs at the threshold, the signature filter's false negative rate is one in tens of thousands.
_FILTER_DEVIATIONS = 4.3
_SHINGLES_PER_BATCH = 1 << 16
_SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, set_key binary, signature binary"
_MEMBER_TYPE = pa.struct({"doc_id": pa.int64(), "label": pa.int64()})
_CELL_SCHEMA = "members array<struct<doc_id: bigint, label: bigint>>"


@dataclass(frozen=True)
class _SearchContext:
    """Similarity search parameters and the signatures of the distinct shingle sets to search."""

    sets: DataFrame
    shingle_words: int
    threshold: float


@stored_result
def near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    seed: int = 0,
) -> DataFrame:
    """Cluster documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    ASCII letters are lowercased, and shingles are identified by 64-bit hashes. Every match is verified on the full
    sets. Enough trees are used to find a pair exactly at the threshold with probability ``recall`` at depth six. Nodes
    that are still large at that depth fall back to an exact join, so recall does not drop as a cluster grows.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``kept``. A
    text with fewer than ``shingle_words`` words is a single shingle; a null text or one without words matches nothing.
    Null ids are dropped, repeated ids are deduplicated and other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and shingle_words >= 1):
        raise ValueError(
            "the threshold must be in (0, 1], the recall in (0, 1), and shingles need a word"
        )
    docs = documents(docs)
    sketches = _build_labelled_sketches(docs, shingle_words, seed)
    sets = materialize(
        sketches.filter("n_shingles > 0 AND label = doc_id").select(
            "doc_id", "n_shingles", "signature"
        )
    )
    context = _SearchContext(sets, shingle_words, threshold)

    tree_ids = explode(sequence(lit(1), lit(choose_tree_count(threshold, recall))))
    roots = sets.withColumn("node", tree_ids).withColumn(
        "node", xxhash64("node", lit(seed))
    )
    nodes, n_large = _assign_tiles(
        _expand_nodes(roots.withColumn("label", col("doc_id")), threshold), LEAF_SIZE
    )
    candidates = materialize(
        _merge_cells(
            _filter_candidate_cells(_merge_cells(_build_cells(nodes)), context)
        )
    )
    candidate_ids = candidates.selectExpr("explode(members.doc_id) AS doc_id")
    if n_large:
        large_nodes = materialize(
            nodes.filter("n_tiles > 1").select("node", "doc_id", "label")
        )
        candidate_ids = candidate_ids.union(large_nodes.select("doc_id"))
    candidate_ids = materialize(candidate_ids.distinct())
    candidate_ids = (
        broadcast(candidate_ids) if is_broadcastable(candidate_ids) else candidate_ids
    )
    texts = materialize(docs.join(candidate_ids, "doc_id", "left_semi"))

    root_maps = [cluster_roots(_find_verified_edges(candidates, texts, context))]
    if n_large:
        context = replace(context, sets=sets.join(candidate_ids, "doc_id", "left_semi"))
        cells = reduce(
            DataFrame.union,
            _split_large_nodes(
                materialize(_relabel(large_nodes, root_maps[0])),
                root_maps[0],
                texts,
                context,
            ),
        )
        new_edges = materialize(
            _find_verified_edges(
                _filter_candidate_cells(cells, context).distinct(), texts, context
            )
        )
        root_maps += [] if new_edges.isEmpty() else [cluster_roots(new_edges)]
    labelled = reduce(
        _relabel, root_maps, sketches.select("doc_id", "n_shingles", "label")
    )
    return labelled.selectExpr(
        "doc_id", "n_shingles", "label AS component_id", "label = doc_id AS kept"
    )


def choose_tree_count(threshold: float, recall: float) -> int:
    """Return the number of trees needed to reach ``recall`` at the maximum depth for pairs at ``threshold``."""
    p_extra, n_chosen = math.modf(1 / threshold)
    p_collision = 1.0
    for _ in range(_PLANNED_DEPTH):
        p_miss = 1 - threshold * p_collision
        p_collision = 1 - p_miss**n_chosen * (1 - p_extra + p_extra * p_miss)
    return math.ceil(math.log(1 - recall, 1 - p_collision)) if p_collision < 1 else 1


def _build_labelled_sketches(
    docs: DataFrame, shingle_words: int, seed: int
) -> DataFrame:
    """Compute each document's ``n_shingles``, ``signature`` and ``label`` (the smallest id with an identical set)."""
    sketch_fn = partial(_compute_sketches, shingle_words=shingle_words, seed=seed)
    sketches = materialize(docs.mapInArrow(sketch_fn, _SKETCH_SCHEMA))
    by_set_key = sketches.filter("n_shingles > 0").groupBy("set_key")
    duplicates = (
        by_set_key.agg(F.min("doc_id").alias("first_id"), count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    sketches = lookup(sketches, materialize(duplicates), "set_key", spread_by="doc_id")
    return sketches.withColumn("label", coalesce("first_id", "doc_id"))


def _split_large_nodes(
    nodes: DataFrame, roots: DataFrame, texts: DataFrame, context: _SearchContext
) -> Iterator[DataFrame]:
    """Yield cells covering the cross-tile pairs in large nodes that are not yet in the same component.

    After dense clusters are removed, each node is expanded to the maximum depth in a single task, or across executors
    if it is too large for one. Documents that remain in a large node go through one exact join shared by all trees.
    """
    threshold = context.threshold

    def expand_node(node: pa.Table) -> pa.Table:
        return _expand_to_leaves(node, threshold)

    nodes = nodes.withColumn("party", xxhash64("node", "label"))
    dense_clusters = materialize(
        nodes.groupBy("party", "node", "label")
        .count()
        .filter(col("count") > LEAF_SIZE // 8)
    )
    yield _build_dense_cluster_cells(
        nodes, dense_clusters.selectExpr("node", "label AS crowd"), roots
    )
    nodes = lookup(
        nodes, dense_clusters.select("party", "count"), "party", spread_by="doc_id"
    ).filter("count IS NULL")
    nodes, n_oversized = _assign_tiles(
        materialize(nodes.select("node", "doc_id", "label")), TASK_NODE_SIZE
    )
    nodes = nodes.join(context.sets, "doc_id")
    leaves = materialize(
        nodes.filter("n_tiles = 1")
        .groupBy("node")
        .applyInArrow(expand_node, f"{_CELL_SCHEMA}, small boolean")
    )
    yield leaves.filter("small").select("members")
    unresolved = leaves.filter("NOT small").selectExpr("inline(members)")
    if n_oversized:
        expanded = _assign_tiles(
            materialize(_expand_nodes(nodes.filter("n_tiles > 1"), threshold)),
            LEAF_SIZE,
        )[0]
        yield _build_cells(expanded.filter("n_tiles = 1"))
        unresolved = unresolved.union(
            expanded.filter("n_tiles > 1").select("doc_id", "label")
        )
    if not unresolved.isEmpty():
        yield _build_prefix_filter_cells(
            materialize(unresolved.distinct()), texts, context
        )


def _build_prefix_filter_cells(
    members: DataFrame, texts: DataFrame, context: _SearchContext
) -> DataFrame:
    """Build cells covering every pair of ``members`` that meets the similarity threshold.

    Documents are hashed into tiles. Each pair of tiles gets one cell, holding the documents from either tile whose
    prefix allows a match in the other. This bounds the work at one comparison per tile pair, regardless of how many
    shingles the documents share.
    """
    tile = pmod(xxhash64("doc_id"), lit(math.ceil(members.count() / LEAF_SIZE)))
    members = broadcast(members) if is_broadcastable(members) else members
    prefixes = materialize(
        _compute_prefixes(texts.join(members, "doc_id"), context).withColumn(
            "tile", tile
        )
    )
    bounds_expr = "struct(min(size) AS size, max(reach) AS reach, min(label) AS low, max(label) AS high) AS own"
    tile_bounds = prefixes.groupBy("shingle", "tile").agg(expr(bounds_expr))
    tile_pairs = tile_bounds.join(
        tile_bounds.selectExpr("shingle", "tile AS other_tile", "own AS other"),
        "shingle",
    )
    tile_pairs = tile_pairs.filter(
        "own.size <= other.reach AND other.size <= own.reach"
    ).drop("own")
    can_match = "size <= other.reach AND other.size <= reach AND (label != other.low OR label != other.high)"
    candidates = prefixes.join(tile_pairs, ["shingle", "tile"]).filter(can_match)
    candidates = candidates.selectExpr(
        "sort_array(array(tile, other_tile)) AS tiles", "doc_id", "label"
    ).distinct()
    return (
        candidates.groupBy("tiles")
        .agg(_collect_members())
        .filter("size(members) > 1")
        .select("members")
    )


def _compute_prefixes(texts: DataFrame, context: _SearchContext) -> DataFrame:
    """Return each document's prefix: the shingles that could be the rarest one it shares with a similar document.

    The overlap of two sets is at most ``rest``, which counts that shingle and the more frequent ones. This gives
    ``reach``, an upper bound on the ``size`` of the other set.
    """
    shingle_words, (numerator, denominator) = (
        context.shingle_words,
        _to_fraction(context.threshold).as_integer_ratio(),
    )

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            sets = _build_shingle_sets(chunk["text"], shingle_words)
            sizes = np.array([len(shingles) for shingles in sets])
            rows = (
                chunk.select(["doc_id", "label"])
                .append_column("size", pa.array(sizes))
                .take(lengths_to_run_ids(sizes))
            )
            yield rows.append_column(
                "shingle", pa.array(np.concatenate(sets).view(np.int64))
            )

    shingles = texts.mapInArrow(
        explode_shingles, "doc_id bigint, label bigint, size bigint, shingle bigint"
    )
    doc_freqs = materialize(shingles.groupBy("shingle").count().filter("count > 1"))
    shared = lookup(shingles, doc_freqs, "shingle", spread_by="doc_id").filter(
        "count IS NOT NULL"
    )
    ranked = shared.selectExpr(
        "*",
        "bigint(row_number() OVER (PARTITION BY doc_id ORDER BY -count, shingle)) AS rest",
    )
    prefixes = ranked.filter(f"rest * {denominator} >= size * {numerator}")
    max_size_expr = (
        f"rest * {numerator + denominator} div {max(numerator, 1)} - size AS reach"
    )
    return prefixes.selectExpr("shingle", "doc_id", "label", "size", max_size_expr)


def _to_fraction(threshold: float) -> Fraction:
    return Fraction(threshold).limit_denominator(1_000_000)


def _build_dense_cluster_cells(
    nodes: DataFrame, clusters: DataFrame, roots: DataFrame
) -> DataFrame:
    """Build cells pairing every member of a dense cluster with each non-member in its nodes, once across all trees."""
    non_members = (
        nodes.join(clusters, "node")
        .filter("label != crowd")
        .select("crowd", "doc_id", "label")
    )
    members = roots.selectExpr("root AS crowd", "node", "root").join(
        clusters.select("crowd"), "crowd", "left_semi"
    )
    candidates = materialize(
        non_members.union(members).union(clusters.select("crowd", "crowd", "crowd"))
    ).distinct()
    flagged = candidates.selectExpr("*", "label = crowd AS inside").withColumn(
        "node", xxhash64("crowd", "inside")
    )
    tiles = (
        _assign_tiles(materialize(flagged), LEAF_SIZE)[0]
        .groupBy("crowd", "inside", "tile")
        .agg(_collect_members())
    )
    tile_pairs = tiles.filter("inside").join(
        tiles.filter("NOT inside").selectExpr("crowd", "members AS others"), "crowd"
    )
    return tile_pairs.selectExpr("sort_array(concat(members, others)) AS members")


def _relabel(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = lookup(
        rows, roots.withColumnRenamed("node", "label"), "label", spread_by="doc_id"
    )
    return joined.withColumn("label", coalesce("root", "label")).drop("root")


def _assign_tiles(nodes: DataFrame, size: int) -> tuple[DataFrame, int]:
    """Hash each node's documents into tiles of about ``size`` rows.

    Returns the rows with ``n_tiles`` and ``tile`` added, and the number of nodes with more than one tile.
    """
    sizes = nodes.groupBy("node").count().filter(col("count") > size)
    large_nodes = materialize(
        sizes.select("node", ceil(col("count") / size).alias("n_tiles"))
    )
    nodes = lookup(nodes, large_nodes, "node", spread_by="doc_id").fillna(1, "n_tiles")
    return (
        nodes.withColumn("tile", pmod(xxhash64("node", "doc_id"), "n_tiles")),
        large_nodes.count(),
    )


def _collect_members() -> Column:
    return sort_array(collect_list(struct("doc_id", "label"))).alias("members")


def _build_cells(tiled: DataFrame) -> DataFrame:
    """Collect each tile into a *cell*: a small group of documents whose pairs are compared if their labels differ."""
    cells = (
        tiled.repartition("node", "tile")
        .groupBy("node", "tile")
        .agg(_collect_members())
    )
    return cells.filter("size(members) > 1").select("members")


def _filter_candidate_cells(cells: DataFrame, context: _SearchContext) -> DataFrame:
    """Reduce cells to the candidate groups that pass the signature filter. Only these need their full texts."""
    return _join_member_values(cells, context.sets).mapInArrow(
        partial(_split_candidate_components, threshold=context.threshold), _CELL_SCHEMA
    )


def _merge_cells(cells: DataFrame) -> DataFrame:
    """Merge cells that start with the same document, provided the merged cell stays small.

    First-pass cells overlap heavily across trees. A document appears in at most one cell per path, a few dozen in
    total, and its label still equals its id at this stage.
    """
    grouped = cells.groupBy(expr("members[0].doc_id")).agg(
        collect_set("members").alias("cells")
    )
    grouped = grouped.selectExpr(
        "cells", "sort_array(array_distinct(flatten(cells).doc_id)) AS ids"
    )
    merged_expr = "array(transform(ids, id -> struct(id AS doc_id, id AS label)))"
    return grouped.selectExpr(
        f"explode(IF(size(ids) <= {2 * LEAF_SIZE}, {merged_expr}, cells)) AS members"
    )


def _find_verified_edges(
    candidates: DataFrame, texts: DataFrame, context: _SearchContext
) -> DataFrame:
    verify_fn = partial(
        _verify_candidates,
        shingle_words=context.shingle_words,
        threshold=context.threshold,
    )
    return _join_member_values(candidates, texts).mapInArrow(verify_fn, EDGE_SCHEMA)


def _join_member_values(cells: DataFrame, values: DataFrame) -> DataFrame:
    members = cells.selectExpr("xxhash64(members) AS cell", "inline(members)")
    return (
        members.join(values, "doc_id")
        .repartition("cell")
        .sortWithinPartitions("cell", "doc_id")
    )


def _expand_nodes(nodes: DataFrame, threshold: float) -> DataFrame:
    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch["node"].to_numpy()
            rows = np.arange(len(batch))
            signatures = _unpack_signatures(batch)
            for _ in range(_STRIDE):
                paths, rows = _compute_child_paths(paths, rows, signatures, threshold)
            yield batch.select(["doc_id", "label"]).take(rows).add_column(
                0, "node", pa.array(paths)
            )

    inputs = nodes.select("node", "doc_id", "label", "signature")
    return inputs.mapInArrow(expand_batches, "node bigint, doc_id bigint, label bigint")


def _compute_child_paths(
    paths: np.ndarray, rows: np.ndarray, signatures: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Extend each path by one level, using the row's MinHash values at coordinates chosen by the path's hash."""
    paths = paths.view(np.uint64)
    n_chosen = (1 / threshold + mix64(paths) / 2.0**64).astype(np.int64)
    branch_hashes = mix64(
        np.repeat(paths, n_chosen)
        + concat_ranges(1, n_chosen).view(np.uint64) * GOLDEN_RATIO_64
    )
    rows = np.repeat(rows, n_chosen)
    return (
        mix64(
            branch_hashes
            + signatures[rows, branch_hashes % np.uint64(_SIGNATURE_LENGTH)]
        ).view(np.int64),
        rows,
    )


def _expand_to_leaves(node: pa.Table, threshold: float) -> pa.Table:
    """Expand one node to the maximum depth.

    Returns one cell per ``small`` descendant, followed by one row with all members of the nodes that are still large.
    """
    members = node.select(["doc_id", "label"]).to_struct_array().combine_chunks()
    paths = node["node"].to_numpy()
    rows = np.argsort(node["doc_id"].to_numpy())
    signatures = _unpack_signatures(node)
    cells = []
    for _ in range(_STRIDE, _PLANNED_DEPTH + 1):
        order = np.argsort(paths, kind="stable")
        paths, rows, sizes = (
            paths[order],
            rows[order],
            np.unique(paths, return_counts=True)[1],
        )
        is_cell = (sizes > 1) & (sizes <= LEAF_SIZE)
        in_large_node = np.repeat(sizes > LEAF_SIZE, sizes)
        cells.append(
            to_list_column(
                members.take(rows[np.repeat(is_cell, sizes)]), sizes[is_cell]
            )
        )
        unresolved = rows[in_large_node]
        paths, rows = _compute_child_paths(
            paths[in_large_node], unresolved, signatures, threshold
        )
    unresolved = np.unique(unresolved)
    leaves = pa.concat_arrays(
        [*cells, to_list_column(members.take(unresolved), [len(unresolved)])]
    )
    return pa.table(
        {
            "members": leaves.cast(pa.list_(_MEMBER_TYPE)),
            "small": np.arange(len(leaves)) < len(leaves) - 1,
        }
    )


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    hashes, counts = Words.of(texts, lower=True).windows(shingle_words, keep_short=True)
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_mask = run_start_mask(hashes)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return np.split(
        hashes[distinct_mask], lengths_to_offsets(distinct_mask)[offsets[1:-1]]
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], shingle_words: int, seed: int
) -> Iterator[pa.RecordBatch]:
    multipliers = (
        np.random.default_rng(seed).integers(
            1 << 32, size=_SIGNATURE_LENGTH, dtype=np.uint32
        )
        | 1
    )
    for chunk in iter_chunks(batches):
        sets = _build_shingle_sets(chunk["text"], shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        shingles, starts = (
            np.concatenate(sets).astype(np.uint32),
            lengths_to_offsets(sizes)[:-1][sizes > 0],
        )
        signatures = np.zeros((len(sets), _SIGNATURE_LENGTH), "<u2")
        signatures[sizes > 0] = np.transpose(
            [
                np.minimum.reduceat(shingles * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": sizes,
                "set_key": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "signature": to_binary_column(
                    signatures, np.full(len(sets), _SIGNATURE_LENGTH)
                ),
            }
        )


def _unpack_signatures(batch: pa.RecordBatch) -> np.ndarray:
    return from_binary_column(batch["signature"], "<u2")[0].reshape(
        -1, _SIGNATURE_LENGTH
    )


def _group_by_cell(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Group rows by their first field, the cell id, and yield the remaining columns. Rows must be sorted by cell."""
    for _, members in groupby(rows, itemgetter(0)):
        yield list(zip(*members))[1:]


def _numbers(batch: pa.RecordBatch, *names: str) -> list[list[int]]:
    return [batch[name].to_numpy().tolist() for name in names]


def _split_candidate_components(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Split each cell into connected components of the pairs that pass the size and signature filters."""
    min_matches = _SIGNATURE_LENGTH * threshold - _FILTER_DEVIATIONS * math.sqrt(
        _SIGNATURE_LENGTH * threshold * (1 - threshold)
    )
    columns = "cell", "doc_id", "label", "n_shingles"
    rows = (
        row
        for batch in batches
        for row in zip(*_numbers(batch, *columns), _unpack_signatures(batch))
    )

    def iter_components() -> Iterator[list[dict]]:
        for doc_ids, *values in _group_by_cell(rows):
            labels, sizes, signatures = map(np.array, values)
            signature_mask = (signatures[:, None] == signatures).sum(
                axis=2, dtype=np.uint8
            ) >= min_matches
            size_mask = sizes[:, None] + 1 >= threshold * sizes
            left, right = np.nonzero(
                signature_mask & size_mask & size_mask.T & (labels[:, None] < labels)
            )
            if len(left):
                component_ids = label_components(len(labels), left, right)
                for component_id in set(component_ids[left].tolist()):
                    yield [
                        {"doc_id": doc_ids[row], "label": labels[row]}
                        for row in np.flatnonzero(component_ids == component_id)
                    ]

    for components in batched(iter_components(), 1000):
        yield pa.record_batch({"members": components})


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], shingle_words: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    ratio = _to_fraction(threshold)
    rows = (
        row
        for chunk in iter_chunks(batches)
        for row in zip(
            *_numbers(chunk, "cell", "label"),
            _build_shingle_sets(chunk["text"], shingle_words),
        )
    )

    def iter_edges() -> Iterator[np.ndarray]:
        for labels, sets in _group_by_cell(rows):
            labels = np.array(labels)
            sizes = np.array(list(map(len, sets)))
            overlaps = _count_intersections(sets)
            is_similar = (
                overlaps * ratio.denominator
                >= (sizes[:, None] + sizes - overlaps) * ratio.numerator
            )
            yield labels[np.argwhere(is_similar & (labels[:, None] < labels))]

    return contract(
        to_star_edges(*np.concatenate(edge_batch).T)
        for edge_batch in batched(iter_edges(), 8)
    )


def _count_intersections(sets: tuple[np.ndarray, ...]) -> np.ndarray:
    """Compute pairwise intersection sizes of sorted sets, using one incidence matrix product per hash range.

    Only the off-diagonal entries are meaningful.
    """
    n_ranges = math.ceil(sum(map(len, sets)) / _SHINGLES_PER_BATCH)
    boundaries = np.array(
        [i * 2**64 // n_ranges for i in range(1, n_ranges)], np.uint64
    )
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for subsets in zip(
        *(
            np.split(shingles, np.searchsorted(shingles, boundaries))
            for shingles in sets
        )
    ):
        _, columns, counts = np.unique(
            np.concatenate(subsets), return_inverse=True, return_counts=True
        )
        is_shared = (counts > 1)[columns]
        incidence = np.zeros((len(sets), np.count_nonzero(counts > 1)), np.float32)
        incidence[
            lengths_to_run_ids([len(subset) for subset in subsets])[is_shared],
            lengths_to_offsets(counts > 1)[columns[is_shared]],
        ] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
