"""Main text extraction from web pages using a site style tree (Yi, Liu and Li, 2003).

The outlines of a host's pages are merged into a tree in which each node is a path of element styles. Two entropies
measure how much a node varies across the pages that contain it: one for its *presentation* (the styles of its children)
and one for its *content* (its text blocks). Templates vary little, so low-importance subtrees are pruned from each page.

The tree is a table with one row per node, built with regular aggregations, so a host never has to fit in a single task.
"""

import operator
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    trim,
    when,
    xxhash64,
)

from paddock.llm.frames import (
    is_broadcastable,
    lookup,
    deduplicate_by_id,
    text_or_empty,
)
from paddock.llm.outlines import Node, Outline, parse_outline
from paddock.llm.words import iter_chunks
from paddock.sources.scratch import materialize

# A node's children contribute to its importance with weight _ATTENUATION ** n_presentations.
_ATTENUATION = 0.9
_MAX_LINK_DENSITY = 0.7
_HOST_PATTERN = r"^(?:[a-zA-Z][\w+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"
_PAGE_NODES_SCHEMA = """page_id bigint,
    nodes array<struct<node: bigint, presentation: bigint, blocks: array<struct<block: bigint, n_chars: bigint>>>>"""


@dataclass(frozen=True)
class _NodeStats:
    """Statistics on how much a node varies across a site's pages."""

    n_presentations: int
    presentation: float
    content: float


# A node that appears on only one page is page-specific, so it gets maximum importance.
_UNIQUE_NODE_STATS = _NodeStats(1, 1.0, 1.0)


def extract_main_texts(pages: DataFrame, *, min_importance: float = 0.5) -> DataFrame:
    """Extract the article from each page's full ``html``, returning ``page_id``, ``url`` and ``text``.

    A subtree is pruned if none of its nodes reaches ``min_importance`` times the importance of the page's
    highest-weighted text. Cross-page variation cannot detect ads, comments or any boilerplate on a single-page host, so
    subtrees are also pruned by markup and link density, as is everything outside the subtree containing the headline
    and the highest-weighted text.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space. Null or empty pages
    produce empty text, and a page without a host is treated as its own site. Null ids are dropped, duplicate ids count
    once and other columns are ignored.
    """
    pages = deduplicate_by_id(
        pages, "page_id", url=col("url").cast("string"), html=text_or_empty("html")
    )
    host = nullif(lower(regexp_extract(trim("url"), _HOST_PATTERN, 1)), lit(""))
    pages = pages.withColumn(
        "site", when(host.isNull(), xxhash64("page_id")).otherwise(xxhash64(host))
    )
    nodes = materialize(
        pages.mapInArrow(_extract_page_nodes, _PAGE_NODES_SCHEMA)
    ).selectExpr("page_id", "inline(nodes)")
    tree = materialize(_build_style_tree(nodes))

    # Send the whole tree to every task if its row count is small. Otherwise join each page to its own nodes.
    if is_broadcastable(tree):
        global_stats, pages = _index_stats_by_node(
            tree.toArrow().to_pylist()
        ), pages.withColumn("shared", lit(None).cast("int"))
    else:
        matched = lookup(
            nodes.select("page_id", "node"), tree, "node", spread_by="page_id"
        ).filter("content IS NOT NULL")
        stats_by_page = matched.groupBy("page_id").agg(
            collect_list(struct(*tree.columns)).alias("shared")
        )
        global_stats, pages = {}, pages.join(stats_by_page, "page_id", "left")

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, column="html"):
            texts = []
            for (outline, paths), page_stats in zip(
                _parse_outlines(chunk), chunk["shared"].to_pylist()
            ):
                stats = _index_stats_by_node(page_stats) if page_stats else global_stats
                texts.append(
                    _extract_main_text(
                        outline,
                        [stats.get(path, _UNIQUE_NODE_STATS) for path in paths],
                        min_importance,
                    )
                )
            yield chunk.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    return pages.mapInArrow(
        extract_partition, "page_id bigint, url string, text string"
    )


def _index_stats_by_node(rows: list[dict]) -> dict[int, _NodeStats]:
    return {row.pop("node"): _NodeStats(**row) for row in rows}


def _build_style_tree(nodes: DataFrame) -> DataFrame:
    """Compute entropies for nodes that appear on multiple pages, using each node's page count as the log base.

    A block distributed evenly over n of those pages has entropy log n. A node's content importance is one minus the
    character-weighted mean entropy of its blocks.
    """
    presentations = (
        nodes.groupBy("node", "presentation")
        .count()
        .groupBy("node")
        .agg(
            expr("sum(count) AS n_pages"),
            expr("count(*) AS n_presentations"),
            expr("sum(count * ln(count)) / sum(count) AS sameness"),
        )
    )
    blocks = (
        nodes.selectExpr("node", "inline(blocks)")
        .groupBy("node", "block", "n_chars")
        .count()
    )
    contents = blocks.groupBy("node").agg(
        expr("sum(count * n_chars * ln(count)) / sum(count * n_chars) AS spread")
    )
    shared_nodes = presentations.filter("n_pages > 1").join(contents, "node", "left")
    return shared_nodes.selectExpr(
        "node",
        "n_presentations",
        "round(1 - sameness / ln(n_pages), 6) AS presentation",
        "round(1 - coalesce(spread, 0) / ln(n_pages), 6) AS content",
    )


def _parse_outlines(chunk: pa.RecordBatch) -> Iterator[tuple[Outline, list[int]]]:
    """Yield each page's outline along with a hash of each node's path in the site style tree."""
    for html, site in zip(
        chunk["html"].cast(pa.binary()).to_pylist(), chunk["site"].to_pylist()
    ):
        outline = parse_outline(html.decode(errors="replace"))
        paths = [site]
        for node in outline.nodes[1:]:
            paths.append(_key(f"{node.style} {node.nth}", abs(paths[node.parent])))
        yield outline, paths


def _key(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def _extract_page_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block_type = pa.struct({"block": pa.int64(), "n_chars": pa.int64()})
    node_type = pa.struct(
        {"node": pa.int64(), "presentation": pa.int64(), "blocks": pa.list_(block_type)}
    )
    for chunk in iter_chunks(batches, column="html"):
        nodes = [_hash_tree_nodes(*page) for page in _parse_outlines(chunk)]
        yield pa.record_batch(
            {"page_id": chunk["page_id"], "nodes": pa.array(nodes, pa.list_(node_type))}
        )


def _hash_tree_nodes(outline: Outline, paths: list[int]) -> list[tuple]:
    """Return the path, presentation hash and distinct block hashes (with lengths) for each node of a page."""
    child_styles = [[] for _ in paths]
    blocks = [{} for _ in paths]
    for node in outline.nodes[1:]:
        child_styles[node.parent].append(node.style)
    for idx, text in outline.blocks:
        blocks[idx][_key(text)] = len(text)
    return [
        (path, _key(",".join(styles)), list(lengths.items()))
        for path, styles, lengths in zip(paths, child_styles, blocks)
    ]


def _extract_main_text(
    outline: Outline, node_stats: list[_NodeStats], min_importance: float
) -> str:
    nodes = outline.nodes
    # Give template text a small minimum weight so an article is still found when all of a host's pages are identical.
    weights = [
        max(0, node.n_chars - node.n_link_chars) * max(stats.content, 0.01)
        for node, stats in zip(nodes, node_stats)
    ]
    boilerplate = _propagate_to_descendants(
        nodes, _flag_boilerplate_nodes(nodes, weights)
    )
    weights = [
        0 if is_boilerplate else weight
        for weight, is_boilerplate in zip(weights, boilerplate)
    ]
    if not any(weights):
        return ""

    body, headline, root = _find_article(nodes, weights)
    importance = _compute_importance(nodes, node_stats)
    noisy = [
        value < min_importance * node_stats[body].content
        for value in _aggregate_subtrees(nodes, importance, max)
    ]
    n_chars = _aggregate_subtrees(nodes, [node.n_chars for node in nodes])
    n_link_chars = _aggregate_subtrees(nodes, [node.n_link_chars for node in nodes])
    for idx, node in enumerate(nodes):
        is_container = not node.holds_text or node.tag in ("ul", "ol")
        noisy[idx] |= (
            is_container
            and node.tag != "td"
            and n_link_chars[idx] > _MAX_LINK_DENSITY * n_chars[idx]
        )
    for idx in _get_ancestor_path(nodes, body) + _get_ancestor_path(nodes, headline):
        noisy[idx] = False
    noisy, in_article = _propagate_to_descendants(
        nodes, noisy
    ), _propagate_to_descendants(nodes, [idx == root for idx in range(len(nodes))])
    return " ".join(
        text
        for idx, text in outline.blocks
        if in_article[idx] and not (boilerplate[idx] or noisy[idx])
    )


def _aggregate_subtrees(
    nodes: list[Node], values: list, combine: Callable = operator.add
) -> list:
    """Combine each node's value with the values of all its descendants."""
    totals = list(values)
    for idx in range(len(nodes) - 1, 0, -1):
        totals[nodes[idx].parent] = combine(totals[nodes[idx].parent], totals[idx])
    return totals


def _propagate_to_descendants(nodes: list[Node], flags: list[bool]) -> list[bool]:
    flags = list(flags)
    for idx in range(1, len(nodes)):
        flags[idx] |= flags[nodes[idx].parent]
    return flags


def _get_ancestor_path(nodes: list[Node], idx: int) -> list[int]:
    path = []
    while idx >= 0:
        path.append(idx)
        idx = nodes[idx].parent
    return path


def _compute_importance(nodes: list[Node], node_stats: list[_NodeStats]) -> list[float]:
    """Compute composite importance: leaves use content importance, others blend presentation and subtree importance."""
    n_chars = [node.n_chars for node in nodes]
    weighted_sums = [
        node.n_chars * stats.content for node, stats in zip(nodes, node_stats)
    ]
    importance = [0.0] * len(nodes)
    for idx in reversed(range(len(nodes))):
        node, stats = nodes[idx], node_stats[idx]
        if n_chars[idx]:
            weight = (
                1
                if n_chars[idx] == node.n_chars
                else _ATTENUATION**stats.n_presentations
            )
            importance[idx] = (
                weight * weighted_sums[idx] / n_chars[idx]
                + (1 - weight) * stats.presentation
            )
        if idx:
            n_chars[node.parent] += n_chars[idx]
            weighted_sums[node.parent] += n_chars[idx] * importance[idx]
    return importance


def _flag_boilerplate_nodes(nodes: list[Node], weights: list[float]) -> list[bool]:
    """Flag nodes whose markup indicates boilerplate, except article wrappers such as ``<div class="with-sidebar">``."""
    has_main = _aggregate_subtrees(nodes, [node.tag == "main" for node in nodes])
    has_headline = _aggregate_subtrees(nodes, [node.tag == "h1" for node in nodes])
    weights = _aggregate_subtrees(nodes, weights)
    return [
        node.marked_noise
        and not (has_main[idx] or has_headline[idx] and weights[idx] > weights[0] / 2)
        for idx, node in enumerate(nodes)
    ]


def _find_article(nodes: list[Node], weights: list[float]) -> tuple[int, int, int]:
    """Return the node indices of the highest-weighted body text, the headline (-1 if none) and the article root."""
    candidates = [idx for idx, weight in enumerate(weights) if weight]
    subtree_weights = _aggregate_subtrees(nodes, weights)
    headline = max(
        (idx for idx in candidates if nodes[idx].tag == "h1"),
        key=weights.__getitem__,
        default=-1,
    )
    headline_path = _get_ancestor_path(nodes, headline)
    landmarks = [
        idx
        for idx, node in enumerate(nodes)
        if node.tag in ("article", "main") and subtree_weights[idx]
    ]
    headline_landmarks = set(headline_path).intersection(landmarks)
    root = max(
        headline_landmarks,
        default=max(landmarks, key=subtree_weights.__getitem__, default=0),
    )

    in_article = _propagate_to_descendants(
        nodes, [idx == root for idx in range(len(nodes))]
    )
    body = max(
        (idx for idx in candidates if in_article[idx]),
        key=lambda idx: (idx != headline, weights[idx]),
    )
    if headline >= 0 and not headline_landmarks:
        root = max(set(headline_path).intersection(_get_ancestor_path(nodes, body)))
        # A node with same-style siblings is only one section of the article, so move up to its parent.
        style_counts = Counter((node.parent, node.style) for node in nodes)
        while (
            nodes[root].style != "div"
            and style_counts[nodes[root].parent, nodes[root].style] > 1
        ):
            root = nodes[root].parent
    return body, headline, root
