"""Mix sources to target weights, meeting each source's word budget with whole documents."""

from collections.abc import Mapping, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    create_map,
    get,
    least,
    lit,
    regexp_count,
    row_number,
    shiftright,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from paddock.llm.frames import documents, stored_result
from paddock.sources.scratch import materialize

# Words reserved for the knapsack on the first try and on retry. The rest is allocated proportionally across lengths.
_KNAPSACK_WORDS = (1 << 13, 1 << 17)
_DRAW_BITS = 64
_DRAW_BUCKET_BITS = 12
_QUOTA_SCHEMA = "source string, size bigint, source_size bigint, target double, epochs bigint, quota bigint"


@stored_result
def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's number of copies so the mix has ``share`` of all words, split by source weight.

    ``weights`` is either a mapping by source, where unlisted sources get zero weight, or a sequence cycled over the
    sources in code point order, nulls last. Each source is capped at ``max_epochs`` times its size, and any excess is
    redistributed to the others.

    Each source is repeated for as many full epochs as fit its target. For the remainder, documents are counted by exact
    length, a bounded knapsack finds how many of each length come closest to it, and those with the lowest seeded hashes
    get one extra copy. The result is deterministic regardless of input partitioning.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target`` and ``copies``. Null is
    treated as its own source. Null and empty texts have size 0 and get one copy per full epoch of their source. Rows
    with null ids are dropped, documents are deduplicated by id and other columns are ignored.
    """
    docs = documents(docs, source=col("source").cast("string"))
    word_count = regexp_count("text", lit(r"\S+")).cast("bigint")
    sample_hash = xxhash64(lit(seed), "doc_id")
    # ``lot`` is a hash range bucket. It splits arbitrarily large (source, size) groups while preserving hash order.
    doc_sizes = docs.select(
        "doc_id", "source", word_count.alias("size"), sample_hash.alias("draw")
    )
    doc_sizes = materialize(
        doc_sizes.withColumn("lot", shiftright("draw", _DRAW_BITS - _DRAW_BUCKET_BITS))
    )

    lengths = doc_sizes.groupBy("source", "size").count()
    targets = _compute_source_targets(lengths, weights, share, max_epochs)
    quotas = (
        _null_safe_join(lengths, targets, "source")
        .groupBy("source")
        .applyInArrow(_compute_source_quotas, _QUOTA_SCHEMA)
    )
    buckets = _null_safe_join(
        doc_sizes.groupBy("source", "size", "lot").count(), quotas, "source", "size"
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("source", "size").orderBy("lot")
    ) - col("count")
    buckets = buckets.withColumn("quota", col("quota") - bucket_offset)

    rank_in_bucket = row_number().over(
        Window.partitionBy("source", "size", "lot").orderBy("draw", "doc_id")
    )
    ranked_docs = _null_safe_join(
        doc_sizes.withColumn("place", rank_in_bucket), buckets, "source", "size", "lot"
    )
    copies_expr = "epochs + int(place <= quota) AS copies"
    return ranked_docs.selectExpr(
        "doc_id", "source", "size", "source_size", "target", copies_expr
    )


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Return how many documents of each positive length to select, up to ``counts``, to come closest to ``budget``."""
    for reserve in _KNAPSACK_WORDS:
        quotas = _allocate_proportionally(
            lengths,
            counts,
            max(0, budget - max(reserve, 2 * int(lengths.max(initial=0)))),
        )
        quotas += _solve_knapsack(
            lengths, counts - quotas, budget - int(lengths @ quotas)
        )
        if lengths @ quotas == budget:
            break
    return quotas


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Allocate the same fraction of documents at every length, approaching ``budget`` words without exceeding it."""
    total_words = int(lengths @ counts)
    quotas = np.zeros(len(lengths), np.int64)
    carry = 0
    # Carry each length's rounding remainder to the next shorter length, in units of 1 / total_words of a word.
    for row in np.argsort(-lengths).tolist():
        length = int(lengths[row])
        available = int(counts[row])
        carry += length * available * budget
        quotas[row] = quota = min(available, carry // (length * total_words))
        carry -= quota * length * total_words
    return quotas


def _solve_knapsack(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Solve bounded subset sum by binary splitting: items of 1, 2, 4, ... documents per length can form any count."""
    items = []
    for row in np.random.default_rng(0).permutation(len(lengths)).tolist():
        remaining_docs = min(int(counts[row]), 2 * budget // int(lengths[row]))
        n_docs = 1
        while remaining_docs:
            items.append((row, min(n_docs, remaining_docs)))
            remaining_docs = remaining_docs - items[-1][1]
            n_docs = 2 * n_docs

    # Ignore sums above twice the budget, since selecting nothing would be closer.
    reachable = np.zeros(2 * budget + 1, bool)
    last_item = np.zeros(2 * budget + 1, np.int32)
    reachable[0] = True
    for item_idx, (row, n_docs) in enumerate(items):
        if reachable[budget]:
            break
        n_words = n_docs * lengths[row]
        new_sums = n_words + np.flatnonzero(reachable[:-n_words] & ~reachable[n_words:])
        reachable[new_sums], last_item[new_sums] = True, item_idx

    sums = np.flatnonzero(reachable)
    remaining_words = sums[np.argmin(np.abs(sums - budget))]
    quotas = np.zeros(len(lengths), np.int64)
    while remaining_words:
        row, n_docs = items[last_item[remaining_words]]
        quotas[row] += n_docs
        remaining_words -= n_docs * lengths[row]
    return quotas


def _null_safe_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Inner join on ``keys`` using null-safe equality."""
    right = right.withColumnsRenamed({key: f"right_{key}" for key in keys})
    return left.join(
        right, [col(key).eqNullSafe(col(f"right_{key}")) for key in keys]
    ).drop(*(f"right_{key}" for key in keys))


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("a mix needs weights, and none may be negative")
    if not isinstance(weights, Mapping):
        source_idx = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
        return get(lit(list(map(float, values))), source_idx % len(values))
    entries = [
        (lit(name), lit(float(weight)))
        for name, weight in weights.items()
        if name is not None
    ]
    lookup = try_element_at(
        create_map(*chain(*entries)).cast("map<string, double>"), col("source")
    )
    return when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
        coalesce(lookup, lit(0.0))
    )


def _compute_source_targets(
    lengths: DataFrame, weights: Mapping | Sequence, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size and target word count. The unpartitioned windows see only one row per source.

    Uses water-filling: sources saturate in order of capacity per unit weight. Each source gives a candidate level
    (words per unit weight) assuming only the preceding sources are saturated, and the maximum is the true level.
    """
    sources = lengths.groupBy("source").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    sources = sources.withColumn("weight", _source_weight(weights))
    capacity = when(
        col("weight") > 0, col("source_size") * float(max_epochs)
    ).otherwise(0.0)
    window = Window.orderBy(try_divide(capacity, "weight"), "source")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = F.sum("source_size").over(full_window) * float(share) - (
        F.sum(capacity).over(window) - capacity
    )
    remaining_weight = F.sum("weight").over(full_window) - (
        F.sum("weight").over(window) - col("weight")
    )
    levels = sources.withColumn("level", try_divide(remaining_words, remaining_weight))
    target = least(capacity, col("weight") * F.max("level").over(full_window))
    return levels.select("source", "source_size", target.alias("target"))


def _compute_source_quotas(lengths: pa.Table) -> pa.Table:
    """Compute one source's full ``epochs`` and, for each length, the ``quota`` of documents that get an extra copy."""
    # Several selections can meet a budget. Sort so the result does not depend on row order after a shuffle.
    lengths = lengths.sort_by("size")
    sizes = lengths["size"].to_numpy()
    counts = lengths["count"].to_numpy()
    epochs, budget = divmod(
        round(lengths["target"][0].as_py()), max(1, lengths["source_size"][0].as_py())
    )
    quotas = np.zeros(len(sizes), np.int64)
    quotas[sizes > 0] = fit_budget(sizes[sizes > 0], counts[sizes > 0], budget)
    with_epochs = lengths.drop_columns("count").append_column(
        "epochs", pa.array(np.full(len(sizes), epochs))
    )
    return with_epochs.append_column("quota", pa.array(quotas))
