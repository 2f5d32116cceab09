"""Substring deduplication by prefix doubling.

The first level finds short word windows that occur more than once and assigns equal windows the same *label*. A window
of twice the length can repeat only if both its halves do, and their pair of labels identifies it exactly. Later levels
therefore compare only label pairs and do not need the text.

Documents are processed in *blocks* of a few megabytes, and windows are compared in hash *buckets*. A block sends each
distinct window once, in one packed message per bucket. This limits skew: even a passage that makes up a third of the
corpus adds only one entry per block to its bucket.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import from_arrow_schema

from paddock.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_column,
    mix64,
    to_narrow_binary_column,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    sum_runs,
    widened,
)
from paddock.llm.frames import corpus_size, documents, hint_shuffle_hash, stored_result
from paddock.llm.words import Words, iter_chunks, is_space
from paddock.session import get_concurrency
from paddock.sources.scratch import materialize

BLOCK_BYTES = 4 << 20
BUCKET_WINDOWS = 600_000

_WORD_BYTES = 6
_RANK_BITS = 32
# A message describes ``n`` windows of one block and bucket. Each window has a mark: twice the delta from the previous
# position, plus a flag bit. A request holds the window keys, flags windows repeated within the block, and may include
# their doc ids as offsets from the block's first. A response holds their ranks in the bucket as the only key and flags
# first occurrences. ``note`` holds block metadata, which passes through a bucket unchanged.
_MESSAGE_SCHEMA = pa.schema(
    dict.fromkeys(["bucket", "block", "n"], pa.int64())
    | dict.fromkeys(["marks", "key", "second_key", "owners", "note"], pa.binary())
)
_BLOCK_SCHEMA = "n_repeated bigint, arrays binary"
_SPANS_SCHEMA = "removed array<struct<start: bigint, end: bigint>>"


def remove_repeats(
    docs: DataFrame, *, window: int = 50, seed_window: int = 8
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then position, and are matched against the original input. Doubling starts
    at no more than ``seed_window`` words and stops when no candidates remain or at ``window``, since a longer repeat is
    covered by its windows. Only the first level relies on 64-bit hashes.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` half-open ranges of word positions, and the ``text``
    without those words and their trailing whitespace. Nothing is removed from null, empty or short texts. Among
    identical texts, the one with the smallest id is retained. Null ids are dropped, duplicate ids count once and other
    columns are ignored.
    """
    if min(window, seed_window) < 1:
        raise ValueError("windows need at least one word")
    lengths = [window]
    while lengths[0] > seed_window:
        lengths.insert(0, math.ceil(lengths[0] / 2))
    docs = documents(docs)
    docs_with_spans = docs.join(
        hint_shuffle_hash(_find_spans_to_remove(docs, lengths)), "doc_id", "left"
    )
    return docs_with_spans.mapInArrow(
        _remove_spans_from_batches,
        f"doc_id bigint, n_words bigint, n_removed bigint, {_SPANS_SCHEMA}, text string",
    )


@stored_result
def longest_repeats(docs: DataFrame, *, seed_window: int = 8) -> DataFrame:
    """Measure repeat lengths by doubling until no candidates remain, to help choose a deduplication window.

    Returns ``doc_id`` and ``length`` for each document that has a repeat: the largest ``seed_window`` times a power
    of two at which one of its windows also occurs elsewhere. Edge cases are handled as in ``remove_repeats``.
    """
    repeats_by_level = [
        blocks.mapInArrow(_find_documents_with_repeats, "doc_id bigint").withColumn(
            "length", lit(length).cast("bigint")
        )
        for length, blocks in _iter_repeats_by_length(
            documents(docs), (seed_window << level for level in count())
        )
    ]
    return (
        reduce(DataFrame.union, repeats_by_level)
        .groupBy("doc_id")
        .agg(F.max("length").alias("length"))
    )


@stored_result
def _find_spans_to_remove(docs: DataFrame, lengths: list[int]) -> DataFrame:
    *_, (length, blocks) = _iter_repeats_by_length(docs, lengths, ranked_at=lengths[-1])
    return blocks.mapInArrow(
        partial(_merge_duplicate_spans, length=length),
        f"doc_id bigint, {_SPANS_SCHEMA}",
    )


def _iter_repeats_by_length(
    docs: DataFrame, lengths: Iterable[int], ranked_at: int = 0
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each length with the repeated windows per block, stopping after the first length that has none.

    A block's arrays are its ``doc_ids`` and their word ``counts``, followed by its repeated windows' delta-encoded
    positions, labels and first-occurrence flags. The flags are set only at length ``ranked_at``.
    """
    message_schema = from_arrow_schema(_MESSAGE_SCHEMA)
    blocks = None
    prev_length = 0
    n_windows = corpus_size(docs)[1] // _WORD_BYTES
    for length in lengths:
        n_buckets = max(
            get_concurrency(docs.sparkSession), math.ceil(n_windows / BUCKET_WINDOWS)
        )
        send = partial(
            _build_bucket_requests, n_buckets=n_buckets, ranked=length == ranked_at
        )
        if blocks is None:
            # Sort so that block boundaries are deterministic across task retries.
            emit_requests = partial(
                _emit_word_window_requests,
                send=send,
                length=length,
                block_bytes=BLOCK_BYTES,
            )
            requests = docs.sortWithinPartitions("doc_id").mapInArrow(
                emit_requests, message_schema
            )
        else:
            requests = blocks.mapInArrow(
                partial(
                    _emit_doubled_window_requests, send=send, shift=length - prev_length
                ),
                message_schema,
            )
        responses = requests.groupBy("bucket").applyInArrow(
            _label_repeated_windows, message_schema
        )
        blocks = materialize(
            responses.groupBy("block").applyInArrow(
                _merge_bucket_responses, _BLOCK_SCHEMA
            )
        )
        yield length, blocks
        prev_length = length
        n_windows = blocks.agg(F.sum("n_repeated")).first()[0]
        if not n_windows:
            return


def _packed(*arrays: np.ndarray) -> bytes:
    return zstandard.compress(pickle.dumps(arrays), 1)


def _unpack_arrays(
    payloads: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, ...]]:
    return (
        pickle.loads(zstandard.decompress(payload.as_py()))
        for payload in payloads.drop_null()
    )


def _delta_encode(values: np.ndarray) -> np.ndarray:
    return np.diff(values, prepend=0)


def _positions_to_doc_indices(counts: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Map each word position to the index of its document within the block."""
    return np.searchsorted(np.cumsum(counts), positions, side="right")


def _build_messages(**columns: np.ndarray | pa.Array | list) -> pa.Table:
    n_rows = len(columns["block"])
    return pa.table(
        [
            columns.get(field.name, pa.nulls(n_rows, field.type))
            for field in _MESSAGE_SCHEMA
        ],
        _MESSAGE_SCHEMA,
    )


def _encode_marks(
    positions: np.ndarray, flags: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    deltas = _delta_encode(positions)
    message_starts = lengths_to_offsets(sizes)[:-1]
    deltas[message_starts] = positions[message_starts]
    return to_narrow_binary_column(2 * deltas + flags, sizes)


def _decode_marks(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window positions, their flags and the number of windows per message."""
    sizes = messages["n"].to_numpy()
    marks = widened(messages["marks"], sizes)
    prefix_sums = lengths_to_offsets(marks >> 1)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[lengths_to_offsets(sizes)[:-1]], sizes),
        (marks & 1).astype(bool),
        sizes,
    )


def _emit_word_window_requests(
    batches: Iterator[pa.RecordBatch], send: Callable, length: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_chunks(batches, block_bytes):
        words = Words.of(block["text"])
        hashes, n_windows = words.windows(length)
        positions = concat_ranges(lengths_to_offsets(words.counts)[:-1], n_windows)
        yield from send(
            block["doc_id"].to_numpy(), words.counts, positions, hashes, {"key": hashes}
        )


def _emit_doubled_window_requests(
    batches: Iterator[pa.RecordBatch], send: Callable, shift: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_ids, counts, deltas, labels, _ in _unpack_arrays(batch["arrays"]):
            positions = np.cumsum(deltas)
            doc_indices = _positions_to_doc_indices(counts, positions)
            right_indices = np.searchsorted(positions, positions + shift).clip(
                max=len(positions) - 1
            )
            has_pair = (positions[right_indices] == positions + shift) & (
                doc_indices[right_indices] == doc_indices
            )
            left_labels = labels[has_pair].view(np.uint64)
            right_labels = labels[right_indices[has_pair]].view(np.uint64)
            hashes = mix64(mix64(left_labels) * GOLDEN_RATIO_64 + right_labels)
            yield from send(
                doc_ids,
                counts,
                positions[has_pair],
                hashes,
                {"key": left_labels, "second_key": right_labels},
            )


def _factorize_keys(keys: list[np.ndarray]) -> tuple[np.ndarray, int]:
    """Return a zero-based group id per row, shared by rows that match on all keys, and the number of groups."""
    order = np.lexsort(keys) if len(keys) > 1 else np.argsort(keys[0])
    is_group_start = run_start_mask(*(key[order] for key in keys))
    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = np.cumsum(is_group_start) - 1
    return group_ids, int(is_group_start.sum())


def _min_per_group(
    values: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    minimums = np.full(n_groups, np.iinfo(np.int64).max)
    np.minimum.at(minimums, group_ids, values)
    return minimums[group_ids]


def _build_bucket_requests(
    doc_ids: np.ndarray,
    counts: np.ndarray,
    positions: np.ndarray,
    hashes: np.ndarray,
    keys: dict[str, np.ndarray],
    n_buckets: int,
    ranked: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield metadata on a block's local duplicates, then per-bucket requests with each window's first occurrence."""
    if not len(positions):
        return
    row_indices = np.arange(len(positions))
    block_id = doc_ids[0]
    first_indices = _min_per_group(row_indices, *_factorize_keys(list(keys.values())))
    is_duplicate = first_indices != row_indices
    has_local_duplicate = np.zeros(len(row_indices), bool)
    has_local_duplicate[first_indices[is_duplicate]] = True
    metadata = _packed(
        doc_ids,
        counts,
        _delta_encode(positions[is_duplicate]),
        _delta_encode(positions[first_indices[is_duplicate]]),
    )
    yield from _build_messages(
        bucket=[block_id % n_buckets], block=[block_id], note=[metadata]
    ).to_batches()

    buckets = (hashes % np.uint64(n_buckets)).astype(np.min_scalar_type(n_buckets))
    request_indices = row_indices[~is_duplicate][
        np.argsort(buckets[~is_duplicate], kind="stable")
    ]
    bucket_starts = np.flatnonzero(run_start_mask(buckets[request_indices]))
    sizes = np.diff(bucket_starts, append=len(request_indices))
    payload_columns = keys | (
        {"owners": doc_ids[_positions_to_doc_indices(counts, positions)] - block_id}
        if ranked
        else {}
    )
    yield from _build_messages(
        bucket=buckets[request_indices[bucket_starts]],
        block=np.full(len(bucket_starts), block_id),
        n=sizes,
        marks=_encode_marks(
            positions[request_indices], has_local_duplicate[request_indices], sizes
        ),
        **{
            name: to_narrow_binary_column(column[request_indices], sizes)
            for name, column in payload_columns.items()
        },
    ).to_batches()


def _label_repeated_windows(bucket: pa.Table) -> pa.Table:
    """Build a response for each block listing its windows that occur more than once in the corpus."""
    metadata = bucket.filter(bucket["note"].is_valid())
    requests = bucket.filter(bucket["note"].is_null())
    if not len(requests):
        return metadata
    positions, has_local_duplicate, sizes = _decode_marks(requests)
    block_ids = requests["block"].to_numpy()
    is_first = np.zeros_like(has_local_duplicate)
    key_columns = [
        name for name in ("key", "second_key") if not requests[name].null_count
    ]
    group_ids, n_groups = _factorize_keys(
        [widened(requests[name], sizes) for name in key_columns]
    )
    if not requests["owners"].null_count:
        doc_ids = np.repeat(block_ids, sizes) + widened(requests["owners"], sizes)
        is_first = doc_ids == _min_per_group(doc_ids, group_ids, n_groups)

    is_repeated = has_local_duplicate | (np.bincount(group_ids) > 1)[group_ids]
    sizes = sum_runs(is_repeated, sizes)
    has_repeats, sizes = sizes > 0, sizes[sizes > 0]
    responses = _build_messages(
        bucket=requests["bucket"].filter(has_repeats),
        block=block_ids[has_repeats],
        n=sizes,
        marks=_encode_marks(positions[is_repeated], is_first[is_repeated], sizes),
        key=to_narrow_binary_column(group_ids[is_repeated], sizes),
    )
    return pa.concat_tables([metadata.cast(_MESSAGE_SCHEMA), responses])


def _merge_bucket_responses(block: pa.Table) -> pa.Table:
    """Collect a block's repeated windows from the bucket responses and propagate their labels to local duplicates."""
    doc_ids, counts, duplicate_deltas, first_deltas = next(
        _unpack_arrays(block["note"])
    )
    labels = np.full(counts.sum(), -1)
    is_first = np.zeros(counts.sum(), bool)
    if len(responses := block.filter(block["note"].is_null())):
        positions, flags, sizes = _decode_marks(responses)
        buckets = np.repeat(responses["bucket"].to_numpy(), sizes)
        labels[positions], is_first[positions] = (buckets << _RANK_BITS) + widened(
            responses["key"], sizes
        ), flags
    labels[np.cumsum(duplicate_deltas)] = labels[np.cumsum(first_deltas)]
    positions = np.flatnonzero(labels >= 0)
    arrays = _packed(
        doc_ids,
        counts,
        _delta_encode(positions),
        labels[positions],
        is_first[positions],
    )
    return pa.table({"n_repeated": [len(positions)], "arrays": [arrays]})


def _find_documents_with_repeats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_ids, counts, deltas, *_ in _unpack_arrays(batch["arrays"]):
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[
                        np.unique(_positions_to_doc_indices(counts, np.cumsum(deltas)))
                    ]
                }
            )


def _merge_duplicate_spans(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Merge each document's repeated windows, excluding first occurrences, into ranges of word positions."""
    for batch in batches:
        for doc_ids, counts, deltas, _, is_first in _unpack_arrays(batch["arrays"]):
            positions = np.cumsum(deltas)[is_first == 0]
            doc_indices = _positions_to_doc_indices(counts, positions)
            is_span_start = run_start_mask(doc_indices) | (
                _delta_encode(positions) > length
            )
            starts = positions - lengths_to_offsets(counts)[doc_indices]
            spans = pa.StructArray.from_arrays(
                [starts[is_span_start], starts[np.roll(is_span_start, -1)] + length],
                ["start", "end"],
            )
            affected_doc_indices, n_spans = np.unique(
                doc_indices[is_span_start], return_counts=True
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[affected_doc_indices],
                    "removed": to_list_column(spans, n_spans),
                }
            )


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        removed = chunk["removed"].fill_null([])
        results = map(
            _remove_spans_from_text,
            chunk["text"].cast(pa.binary()).to_pylist(),
            removed.to_pylist(),
        )
        n_words, n_removed, texts = zip(*results)
        columns = {"n_words": n_words, "n_removed": n_removed, "removed": removed}
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                **columns,
                "text": pa.array(texts).view(pa.string()),
            }
        )


def _remove_spans_from_text(text: bytes, spans: list[dict]) -> tuple[int, int, bytes]:
    space_mask = is_space(np.frombuffer(b" " + text, np.uint8))
    word_starts = np.append(
        np.flatnonzero(space_mask[:-1] & ~space_mask[1:]), len(text)
    )
    segments, offset = [], 0
    for span in spans:
        segments.append(text[offset : word_starts[span["start"]]])
        offset = word_starts[span["end"]]
    return (
        len(word_starts) - 1,
        sum(span["end"] - span["start"] for span in spans),
        b"".join([*segments, text[offset:]]),
    )
