"""Pack documents into training sequences with best-fit decreasing, splitting only those longer than a sequence."""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    desc,
    lit,
    pmod,
    struct,
    xxhash64,
)

from paddock.llm.arrays import to_binary_column, lengths_to_run_ids, concat_ranges
from paddock.llm.frames import limit_arrow_batch_size, corpus_size, text_or_empty
from paddock.llm.tokens import Encoder

POOL_PIECES = 16_384

_TOKEN_BYTES = 4
_SEQUENCE_BITS = 32


class OpenBins:
    """Fixed-capacity bins with best-fit lookup in logarithmic time.

    Backed by a segment tree with one leaf per remaining capacity. Each node stores the maximum remaining capacity of
    any bin in its subtree.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._n_leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._n_leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)
        self._n_bins = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the fullest bin that fits it, or open a new bin. Return the bin id and the item's offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens cannot go in sequences of {self._capacity}"
            )
        if self._greatest[1] >= length:
            free_space = self._least_room_for(length)
            bin_id = self._with_room[free_space].pop()
            self._refresh(free_space)
        else:
            free_space, bin_id = self._capacity, self._n_bins
            self._n_bins += 1
        if free_space > length:
            self._with_room[free_space - length].append(bin_id)
            self._refresh(free_space - length)
        return bin_id, self._capacity - free_space

    def _least_room_for(self, length: int) -> int:
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._greatest[2 * node] < length)
        return node - self._n_leaves

    def _refresh(self, free_space: int) -> None:
        tree = self._greatest
        node = self._n_leaves + free_space
        tree[node] = free_space if self._with_room[free_space] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def pack_documents(
    docs: DataFrame, tokenizer_path: str, *, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize and pack documents, returning the ``tokenize_and_split`` rows with ``sequence_id`` and ``offset``."""
    pieces = tokenize_and_split(docs, tokenizer_path, capacity=capacity, end_id=end_id)
    return pack_best_fit(
        pieces, capacity=capacity, n_pools=estimate_pool_count(docs, capacity)
    )


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, *, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of ``capacity`` tokens (the last may be shorter).

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (offset in the document), ``length`` and ``ids``
    (little-endian 32-bit integers). A null or empty text produces only ``end_id``. Rows are not deduplicated, so a
    document repeated in a data mix is packed once per occurrence. Null ids are dropped, other columns are ignored and
    empty input produces no pieces.
    """
    limit_arrow_batch_size(docs.sparkSession)
    encoder = Encoder(docs.sparkSession, tokenizer_path, end_id)

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, n_tokens in encoder.encode(batches):
            n_pieces = -(-n_tokens // capacity)
            doc_indices = lengths_to_run_ids(n_pieces)
            piece_indices = concat_ranges(0, n_pieces)
            lengths = np.minimum(
                n_tokens[doc_indices] - piece_indices * capacity, capacity
            )
            position_cols = {
                "doc_id": doc_ids[doc_indices],
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
            }
            yield pa.record_batch(
                {
                    **position_cols,
                    "length": lengths,
                    "ids": to_binary_column(token_ids, lengths),
                }
            )

    texts = docs.select(
        col("doc_id").cast("bigint"), text_or_empty("text").alias("text")
    ).dropna()
    return texts.mapInArrow(
        split_documents,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def estimate_pool_count(docs: DataFrame, capacity: int) -> int:
    """Estimate, without tokenizing, the number of pools needed for about ``POOL_PIECES`` pieces per pool."""
    n_docs, n_bytes = corpus_size(docs)
    return max(
        1, math.ceil(max(n_docs, n_bytes / _TOKEN_BYTES / capacity) / POOL_PIECES)
    )


def pack_best_fit(pieces: DataFrame, *, capacity: int, n_pools: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, overwriting those columns if present and keeping all others.

    Pieces are hash-partitioned into pools, so each pool has a representative length distribution. Pools are packed
    independently, longest piece first with ties broken by ``doc_id`` and ``piece``. The overhead is about one partially
    filled sequence per pool.
    """
    pieces = pieces.drop("sequence_id", "offset")
    pooled = pieces.withColumn(
        "sequence_id", pmod(xxhash64("doc_id", "piece"), lit(n_pools))
    )
    sort_keys = desc("length"), "doc_id", "piece"
    sorted_pieces = pooled.repartition("sequence_id").sortWithinPartitions(
        "sequence_id", *sort_keys
    )
    schema = sorted_pieces.withColumn("offset", col("length").cast("bigint")).schema
    return sorted_pieces.mapInArrow(
        partial(_assign_sequences, capacity=capacity), schema
    )


def _assign_sequences(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Pack each pool, replacing the pool id in ``sequence_id`` with the assigned sequence id and adding ``offset``."""
    current_pool_id, bins = None, None
    for batch in batches:
        sequence_ids, offsets = [], []
        for pool_id, length in zip(
            batch["sequence_id"].to_pylist(), batch["length"].to_pylist()
        ):
            if pool_id != current_pool_id:
                current_pool_id = pool_id
                bins = OpenBins(capacity)
            bin_id, offset = bins.place(length)
            sequence_ids.append((pool_id << _SEQUENCE_BITS) + bin_id)
            offsets.append(offset)
        assigned = batch.drop_columns("sequence_id").append_column(
            "sequence_id", pa.array(sequence_ids, pa.int64())
        )
        yield assigned.append_column("offset", pa.array(offsets, pa.int64()))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, and its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids_expr = "reduce(pieces.ids, CAST('' AS binary), (head, tail) -> concat(head, tail)) AS ids"
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.selectExpr(
        "sequence_id", "pieces.doc_id AS doc_ids", "pieces.offset AS offsets", ids_expr
    )
