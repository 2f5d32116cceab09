"""Score documents with a hidden Markov language model trained on the corpus.

The model covers every word in the training documents. Frequent words have their own per-state emission probabilities.
All other words map to a single *rare* symbol, whose probability is split among them by add-one smoothing of their
training counts. Those counts stay in a table and are joined, so the vocabulary size is unbounded; only its head (the
most frequent words) is ever broadcast.

The number of frequent words is also unbounded. Emissions for the most common ones are broadcast, and the rest are
*joined*: in each pass, a block of documents emits expected counts for the joined words it contains and receives their
totals across all blocks.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, expr, lit, zeroifnull

from paddock.llm.arrays import (
    to_binary_column,
    from_binary_column,
    to_list_column,
    lengths_to_run_ids,
    concat_ranges,
    sum_runs,
)
from paddock.llm.frames import documents, stored_result, sum_partition_vectors
from paddock.llm.markov import HiddenMarkov, state_prior_weights
from paddock.llm.words import Words, iter_chunks
from paddock.session import get_concurrency
from paddock.sources.files import Location
from paddock.sources.scratch import materialize, materialize_bucketed, scratch_path

# Maximum number of words whose counts are broadcast. Covers every word frequent enough to skew the tail join.
HEAD_WORDS = 1 << 19

_END, _RARE, _FIRST_WORD = range(3)
# Maximum number of symbols in the broadcast model, excluding the final symbol shared by all joined words.
_MAX_SYMBOLS = 1 << 15
_JOINED = -1
_MIN_WORD_COUNT = 3
_SYMBOL_DTYPE = "<u2"
# Training splits sequences into spans of this many tokens to keep each time step's batch large. Scoring never splits.
_TRAINING_SPAN = 512
_CHUNKS_PER_BATCH = 16
_BLOCK_BYTES = 32 << 20
_SHARD_WORDS = 1 << 20
_PACKED_COUNTS_SCHEMA = "block bigint, shard bigint, words binary, counts binary"
_DOC_STATS_SCHEMA = """doc_id bigint, trained boolean, n_tokens bigint, n_rare bigint,
    n_known bigint, log_counts double, rare_log_counts double"""


@dataclass(frozen=True)
class _Vocabulary:
    """Hashed head ``words`` and their training ``counts``, most frequent first, plus training corpus totals."""

    words: np.ndarray
    counts: np.ndarray
    n_texts: int
    n_words: int
    n_distinct: int
    n_rare: int
    n_distinct_rare: int

    @property
    def n_tokens(self) -> int:
        return self.n_words + self.n_texts

    @property
    def n_own(self) -> int:
        """Number of words that have their own symbol in the broadcast model."""
        return min(
            _MAX_SYMBOLS - _FIRST_WORD, np.count_nonzero(self.counts >= _MIN_WORD_COUNT)
        )

    @property
    def symbol_counts(self) -> np.ndarray:
        word_counts = self.counts[: self.n_own]
        return np.concatenate(
            [
                [self.n_texts, self.n_rare],
                word_counts,
                [self.n_words - self.n_rare - word_counts.sum()],
            ]
        )

    @property
    def symbol_types(self) -> np.ndarray:
        """Number of distinct tokens mapped to each symbol. All unknown words count as one token."""
        n_joined = self.n_distinct - self.n_distinct_rare - self.n_own
        return np.concatenate(
            [[1, self.n_distinct_rare + 1], np.ones(self.n_own), [n_joined]]
        )


@dataclass(frozen=True)
class _Model:
    """The broadcast HMM (``chain``). In each state, P(word | joined symbol) is (count + ``floor``) / ``total``."""

    chain: HiddenMarkov
    floor: np.ndarray
    total: np.ndarray

    @classmethod
    def start(cls, vocabulary: _Vocabulary, n_states: int, seed: int) -> "_Model":
        frequencies = vocabulary.symbol_counts + vocabulary.symbol_types
        return cls(
            HiddenMarkov.start(frequencies, n_states, seed),
            np.ones(n_states),
            frequencies[[_JOINED]],
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray, vocabulary: _Vocabulary) -> "_Model":
        n_types = vocabulary.symbol_types
        prior = state_prior_weights(counts)
        return cls(
            HiddenMarkov.from_counts(counts, n_types),
            prior,
            counts[_JOINED] + n_types[_JOINED] * prior,
        )

    def widened(
        self, texts: pa.RecordBatch, words: pd.Index, counts: np.ndarray
    ) -> tuple[HiddenMarkov, np.ndarray, np.ndarray, np.ndarray]:
        """Extend the HMM with one symbol for each occurrence of ``words`` in ``texts``.

        Returns the extended HMM, the remapped symbols, the sequence lengths and each occurrence's index in ``words``.
        """
        symbols, lengths = from_binary_column(texts["symbols"], _SYMBOL_DTYPE)
        indices = words.get_indexer(_get_non_broadcast_words(texts)[0])
        symbols = symbols.astype(np.int64)
        word_idx = indices[indices >= 0]
        symbols[np.flatnonzero(symbols == _RARE)[indices >= 0]] = len(
            self.chain.emissions
        ) + np.arange(len(word_idx))
        joined_emissions = (
            (counts[word_idx] + self.floor) / self.total * self.chain.emissions[_JOINED]
        )
        emissions = np.ascontiguousarray(
            np.vstack([self.chain.emissions, joined_emissions])
        )
        return replace(self.chain, emissions=emissions), symbols, lengths, word_idx


@stored_result
def score_documents(
    docs: DataFrame,
    *,
    train: Column | None = None,
    n_states: int = 8,
    n_passes: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Train on the documents where ``train`` is true (all by default), then score every document in full.

    Tokens are ASCII-lowercased words, identified by 64-bit hashes, followed by an end token. Each of the ``n_passes``
    Baum-Welch iterations sums expected counts across all partitions.

    Returns ``doc_id``, ``trained``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, and two log10
    probabilities: ``base_score`` under an add-one unigram model and ``score`` under the HMM. With one state, the two
    are equal. A null or empty text has only the end token, and without training documents every token is unknown.
    Rows with null ids are dropped, documents are deduplicated by id and other columns are ignored.
    """
    docs = documents(
        docs, trained=lit(True) if train is None else coalesce(train, lit(False))
    )
    partial_counts = docs.mapInArrow(
        _count_words, "word bigint, n_all bigint, n_trained bigint"
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(
            *(F.sum(c).alias(c) for c in ("n_all", "n_trained"))
        )
    )
    vocabulary = _build_vocabulary(counts, docs.where("trained").count())
    encoded = docs.mapInArrow(
        partial(_encode, vocabulary=vocabulary, block_bytes=_BLOCK_BYTES),
        f"{_DOC_STATS_SCHEMA}, tail array<bigint>, block bigint, symbols binary, others binary",
    )
    # Every pass groups by block. Bucketing on it avoids reshuffling the documents, so only counts are shuffled.
    encoded = materialize_bucketed(encoded, "block")
    model, totals = _train(encoded, vocabulary, n_states, n_passes, seed)

    scored = _by_block(
        encoded,
        totals,
        partial(_score, model=model),
        f"{_DOC_STATS_SCHEMA}, symbols_score double",
    )
    scored = scored.join(_aggregate_tail_counts(encoded, counts), "doc_id", "left")
    unigram_total = (
        vocabulary.n_tokens + vocabulary.n_distinct + (vocabulary.n_texts > 0) + 1
    )
    rare_total = (vocabulary.symbol_counts + vocabulary.symbol_types)[_RARE]
    tail_log_counts = zeroifnull("tail_log_counts")
    n_rare = col("n_rare") - zeroifnull("n_tail_joined")
    rare_score = (
        col("rare_log_counts")
        + zeroifnull("tail_rare_log_counts")
        - n_rare * float(np.log10(rare_total))
    )
    return scored.select(
        "doc_id",
        "trained",
        "n_tokens",
        (col("n_known") + zeroifnull("n_tail_known")).alias("n_known"),
        lit(vocabulary.n_tokens).cast("bigint").alias("train_tokens"),
        (
            col("log_counts")
            + tail_log_counts
            - col("n_tokens") * float(np.log10(unigram_total))
        ).alias("base_score"),
        (col("symbols_score") + rare_score).alias("score"),
    )


def _train(
    encoded: DataFrame, vocabulary: _Vocabulary, n_states: int, n_passes: int, seed: int
) -> tuple[_Model, DataFrame]:
    """Run Baum-Welch and return the model and the corpus-wide expected counts of each block's joined words."""
    texts = encoded.select("block", "trained", "symbols", "others", "tail")
    n_non_broadcast = texts.selectExpr("sum(length(others)) div 4").first()[0] or 0
    n_shards = max(
        get_concurrency(texts.sparkSession), n_non_broadcast // _SHARD_WORDS + 1
    )

    def count_block_words(block: pa.Table) -> pa.Table:
        tokens, lengths = _get_non_broadcast_words(block)
        codes, words = pd.factorize(tokens)
        counts = np.bincount(
            codes[np.repeat(block["trained"].to_numpy(), lengths)], minlength=len(words)
        )
        return _pack_counts(block, words, counts[:, None], n_shards)

    model = _Model.start(vocabulary, n_states, seed)
    shape = model.chain.counts_shape
    with _rolling_materializer(texts.sparkSession) as checkpoint:
        totals = _sum_counts_across_blocks(
            texts.drop("symbols")
            .groupBy("block")
            .applyInArrow(count_block_words, _PACKED_COUNTS_SCHEMA),
            _MIN_WORD_COUNT,
        )
        for _ in range(n_passes):
            e_step = partial(_compute_expected_counts, model=model, n_shards=n_shards)
            block_counts = checkpoint(
                _by_block(
                    texts,
                    checkpoint(totals),
                    e_step,
                    f"{_PACKED_COUNTS_SCHEMA}, chain binary",
                )
            )
            hmm_counts = sum_partition_vectors(
                block_counts.select("chain").dropna(),
                partial(_sum_packed_arrays, shape=shape),
                int(np.prod(shape)),
            )
            model = _Model.from_counts(hmm_counts.reshape(shape), vocabulary)
            totals = _sum_counts_across_blocks(block_counts.drop("chain").dropna())
        return model, materialize(totals)


@contextmanager
def _rolling_materializer(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` variant for loops that deletes the previous checkpoint once the next is written."""
    with ExitStack() as stack:

        def checkpoint(rows: DataFrame) -> DataFrame:
            with stack.pop_all():
                location = (
                    stack.enter_context(Location(spark, scratch_path(spark)).staging())
                    / "rows"
                )
                rows.write.parquet(location.path)
            return spark.read.schema(rows.schema).parquet(location.path)

        yield checkpoint


def _by_block(
    texts: DataFrame,
    totals: DataFrame,
    work: Callable[[pa.Table, pd.Index, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup by block and apply ``work`` to each block's documents, joined words and word counts."""

    def process_block(block: pa.Table, block_totals: pa.Table) -> pa.Table:
        words, counts = _unpack_counts(block_totals)
        return work(block, pd.Index(words), counts)

    return (
        texts.groupBy("block")
        .cogroup(totals.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def _pack_counts(
    block: pa.Table, words: np.ndarray, counts: np.ndarray, n_shards: int
) -> pa.Table:
    """Pack a block's words and their count vectors into one row per vocabulary shard."""
    order = np.argsort(words % n_shards, kind="stable")
    shards, sizes = np.unique(words % n_shards, return_counts=True)
    return pa.table(
        {
            "block": np.full(len(shards), block["block"][0].as_py()),
            "shard": shards,
            "words": to_binary_column(words[order], sizes),
            "counts": to_binary_column(
                counts.astype("<f4")[order].ravel(), sizes * counts.shape[1]
            ),
        }
    )


def _unpack_counts(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    words = np.frombuffer(b"".join(packed["words"].to_pylist()), "<i8")
    counts = np.frombuffer(b"".join(packed["counts"].to_pylist()), "<f4")
    return words, counts.reshape(len(words), -1 if len(words) else 1)


def _sum_counts_across_blocks(block_counts: DataFrame, min_count: int = 0) -> DataFrame:
    """Replace per-block word counts with totals across all blocks, dropping words that total below ``min_count``."""

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        words, counts = _unpack_counts(shard)
        codes, distinct_words = pd.factorize(words)
        sums = _sum_by_row_index(codes, counts, len(distinct_words))
        keep_mask = (sums.sum(axis=1) >= min_count)[codes]
        sizes = sum_runs(keep_mask, from_binary_column(shard["words"], "<i8")[1])
        packed = shard.select(["block", "shard"]).append_column(
            "words", to_binary_column(words[keep_mask], sizes)
        )
        return packed.append_column(
            "counts",
            to_binary_column(sums[codes[keep_mask]].ravel(), sizes * sums.shape[1]),
        )

    return block_counts.groupBy("shard").applyInArrow(
        aggregate_shard, _PACKED_COUNTS_SCHEMA
    )


def _sum_by_row_index(rows: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
    return np.stack(
        [np.bincount(rows, column, n_rows) for column in values.T], axis=1, dtype="<f4"
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_chunk_words(chunk: pa.RecordBatch) -> pa.Table:
        words = Words.of(chunk["text"], lower=True)
        is_train = np.repeat(
            chunk["trained"].to_numpy(zero_copy_only=False), words.counts
        )
        n_all = np.bincount(words.codes)
        n_trained = np.bincount(words.codes[is_train], minlength=len(words.distinct))
        return pa.table(
            {
                "word": words.hashes().view(np.int64),
                "n_all": n_all,
                "n_trained": n_trained,
            }
        )

    for chunk_counts in batched(
        map(count_chunk_words, iter_chunks(batches)), _CHUNKS_PER_BATCH
    ):
        by_word = pa.concat_tables(chunk_counts).group_by("word", use_threads=False)
        sums = by_word.aggregate([("n_all", "sum"), ("n_trained", "sum")])
        yield from sums.rename_columns(
            {"n_all_sum": "n_all", "n_trained_sum": "n_trained"}
        ).to_batches()


def _build_vocabulary(counts: DataFrame, n_texts: int) -> _Vocabulary:
    agg_templates = (
        "zeroifnull(sum(n_trained) FILTER (WHERE {}))",
        "count_if(n_trained > 0 AND {})",
    )
    totals = counts.selectExpr(
        *(
            agg.format(cond)
            for cond in ("true", f"n_trained < {_MIN_WORD_COUNT}")
            for agg in agg_templates
        )
    )
    head = (
        _select_head_words(counts)
        .toArrow()
        .sort_by([("n_trained", "descending"), ("word", "ascending")])
    )
    return _Vocabulary(
        head["word"].to_numpy(), head["n_trained"].to_numpy(), n_texts, *totals.first()
    )


def _select_head_words(counts: DataFrame) -> DataFrame:
    """Select up to ``HEAD_WORDS`` words: the most frequent in training (for the broadcast model) and overall."""
    n_overall = HEAD_WORDS // 16
    top_training = counts.orderBy(desc("n_trained"), "word").limit(
        HEAD_WORDS - n_overall
    )
    top_overall = counts.orderBy(desc("n_all"), "word").limit(n_overall)
    return top_training.union(top_overall).select("word", "n_trained").distinct()


def _encode(
    batches: Iterator[pa.RecordBatch], vocabulary: _Vocabulary, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Encode each document as symbols, sums of log10(count + 1) over its head tokens, and a list of tail words.

    Words without a broadcast symbol are encoded as rare, and ``others`` holds their head ranks, or -1 for tail words.
    Each block is identified by the ``doc_id`` of its first document.
    """
    head_index = pd.Index(vocabulary.words)
    counts = np.append(vocabulary.counts, 0)
    block_id, remaining_bytes = None, 0
    for chunk in iter_chunks(batches):
        if remaining_bytes <= 0:
            block_id = chunk["doc_id"][0].as_py()
            remaining_bytes = block_bytes
        remaining_bytes -= chunk.nbytes
        words = Words.of(chunk["text"], lower=True)
        hashes = words.hashes().view(np.int64)
        ranks = head_index.get_indexer(hashes)
        has_symbol = (ranks >= 0) & (ranks < vocabulary.n_own)
        symbols = np.where(has_symbol, ranks + _FIRST_WORD, _RARE).astype(
            _SYMBOL_DTYPE
        )[words.codes]
        log_counts = np.log10(counts[ranks] + 1)[words.codes]
        in_tail = (ranks < 0)[words.codes]
        is_non_broadcast = symbols == _RARE
        is_rare = (counts[ranks] < _MIN_WORD_COUNT)[words.codes]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "trained": chunk["trained"],
                "n_tokens": words.counts + 1,
                "n_rare": sum_runs(is_rare, words.counts),
                "n_known": sum_runs(log_counts > 0, words.counts)
                + (vocabulary.n_texts > 0),
                "log_counts": sum_runs(log_counts, words.counts)
                + np.log10(vocabulary.n_texts + 1),
                "rare_log_counts": sum_runs(log_counts * is_rare, words.counts),
                "tail": to_list_column(
                    hashes[words.codes[in_tail]], sum_runs(in_tail, words.counts)
                ),
                "block": np.full(len(chunk), block_id),
                "symbols": to_binary_column(
                    np.insert(symbols, np.cumsum(words.counts), _END), words.counts + 1
                ),
                "others": to_binary_column(
                    ranks.astype("<i4")[words.codes[is_non_broadcast]],
                    sum_runs(is_non_broadcast, words.counts),
                ),
            }
        )


def _get_non_broadcast_words(
    texts: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the words without a broadcast symbol, as head ranks or tail hashes, and their count per document."""
    ranks, lengths = from_binary_column(texts["others"], "<i4")
    words = ranks.astype(np.int64)
    words[ranks < 0] = pc.list_flatten(texts["tail"]).to_numpy()
    return words, lengths


def _aggregate_tail_counts(encoded: DataFrame, counts: DataFrame) -> DataFrame:
    tail_words = encoded.select("doc_id", explode("tail").alias("word"))
    known_by_doc = tail_words.join(counts.where("n_trained > 0"), "word").groupBy(
        "doc_id"
    )
    return known_by_doc.agg(
        expr("count(*) AS n_tail_known"),
        expr(f"count_if(n_trained >= {_MIN_WORD_COUNT}) AS n_tail_joined"),
        expr("sum(log10(n_trained + 1)) AS tail_log_counts"),
        expr(
            f"sum(log10(n_trained + 1)) FILTER (WHERE n_trained < {_MIN_WORD_COUNT}) AS tail_rare_log_counts"
        ),
    )


def _compute_expected_counts(
    block: pa.Table, words: pd.Index, counts: np.ndarray, model: _Model, n_shards: int
) -> pa.Table:
    """Run the E-step on a block, returning packed word counts plus one row of HMM counts in ``chain``.

    Joined words that appear only in the block's held-out documents get zero counts, so it still receives their totals.
    """
    hmm_counts = np.zeros(model.chain.counts_shape)
    word_indices = [np.empty(0, np.int64)]
    posteriors = [np.empty((0, hmm_counts.shape[1]), "<f4")]
    for chunk in iter_chunks(
        filter(len, block.filter(block["trained"]).to_batches()), 256 << 10, "symbols"
    ):
        hmm, symbols, lengths, word_idx = model.widened(chunk, words, counts)
        n_spans = -(-lengths // _TRAINING_SPAN)
        span_lengths = np.minimum(
            lengths[lengths_to_run_ids(n_spans)]
            - concat_ranges(0, n_spans) * _TRAINING_SPAN,
            _TRAINING_SPAN,
        )
        broadcast_counts, joined_counts = np.split(
            hmm.expected_counts(symbols, span_lengths), [len(hmm_counts)]
        )
        hmm_counts += broadcast_counts
        hmm_counts[_JOINED] += joined_counts.sum(axis=0)
        word_indices.append(word_idx)
        posteriors.append(joined_counts.astype("<f4"))
    word_counts = _sum_by_row_index(
        np.hstack(word_indices), np.vstack(posteriors), len(words)
    )
    packed = _pack_counts(block, words.to_numpy(), word_counts, n_shards)
    return pa.concat_tables(
        [packed, pa.table({"chain": [hmm_counts.tobytes()]})], promote_options="default"
    )


def _sum_packed_arrays(
    batches: Iterable[pa.RecordBatch], shape: tuple[int, int]
) -> np.ndarray:
    buffers = (value.as_buffer() for batch in batches for value in batch["chain"])
    return sum(
        (np.frombuffer(buffer).reshape(shape) for buffer in buffers), np.zeros(shape)
    )


def _score(
    block: pa.Table, words: pd.Index, counts: np.ndarray, model: _Model
) -> pa.Table:
    scores = []
    for chunk in iter_chunks(block.to_batches(), 2 << 20, "symbols"):
        hmm, symbols, lengths, _ = model.widened(chunk, words, counts)
        scores.append(hmm.log10_likelihoods(symbols, lengths))
    doc_stats = block.drop_columns(["tail", "block", "symbols", "others"])
    return doc_stats.append_column("symbols_score", [np.concatenate(scores)])
