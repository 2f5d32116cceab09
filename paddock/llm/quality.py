"""Document quality classifier: a factorisation machine over hashed words, text structure statistics and metadata."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    lit,
    pmod,
    xxhash64,
)

from paddock.llm.arrays import (
    to_binary_column,
    from_binary_column,
    lengths_to_run_ids,
    run_start_mask,
    sum_runs,
)
from paddock.llm.factorisation import FactorisationMachine, SparseRows
from paddock.llm.frames import documents, deduplicate_by_id, text_or_empty
from paddock.llm.words import Words, iter_chunks

_WORD_FEATURES = 1 << 15
_METADATA_FEATURES = 1 << 12
_STRUCTURE_FEATURES = 1 << 8
_N_FEATURES = _WORD_FEATURES + _METADATA_FEATURES + _STRUCTURE_FEATURES
# Each statistic in [0, 1] is interpolated between the two nearest evenly spaced knots, allowing a nonlinear effect.
_KNOTS = 7
# Word shapes whose relative frequencies are used as statistics: contains a symbol, contains a digit, no letters,
# all caps, capitalised, ends a sentence, ends a clause, short, and long.
_WORD_SHAPE_PATTERNS = (
    r"""[^\pL\pM\pN.,;:'"()-]""",
    r"[0-9]",
    r"^\PL+$",
    r"^\P{Ll}*\p{Lu}\P{Ll}*$",
    r"^\p{Lu}",
    r"[.?!]$",
    r"[,;:]$",
    r"^.{1,3}$",
    r"^.{15}",
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine of fixed size (about 3 MB) and the categorical ``metadata`` columns it uses."""

    machine: FactorisationMachine
    metadata: Sequence[Column | str] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        label: str = "quality",
        metadata: Sequence[Column | str] = (),
        max_examples: int = 20_000,
        rank: int = 8,
        epochs: int = 2,
        seed: int = 0,
    ) -> "QualityModel":
        """Fit the binary target column ``label`` on a seeded sample of at most ``max_examples`` labelled documents.

        Labels other than 0 or 1, and labels with no matching document, are ignored. With no training examples, every
        score is 0.5.
        """
        valid_labels = deduplicate_by_id(
            labels, "doc_id", label=col(label).cast("int")
        ).filter("label IN (0, 1)")
        valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        sample = valid_labels.orderBy(xxhash64(lit(seed), "doc_id")).limit(max_examples)
        examples = _prepare_inputs(docs, metadata).join(broadcast(sample), "doc_id")
        features_df = examples.mapInArrow(
            _build_examples, "doc_id bigint, label int, features binary, values binary"
        )
        model = FactorisationMachine.fit(
            *_collect_training_data(features_df),
            _N_FEATURES,
            rank=rank,
            epochs=epochs,
            seed=seed,
        )
        pa.default_memory_pool().release_unused()
        return cls(model, metadata)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1 given only the document's full text and metadata.

        Null text is treated as empty, null metadata is its own category, and identical inputs get identical scores.
        Null ids are dropped, repeated ids are deduplicated, other columns are ignored and empty input produces no rows.
        """
        return _prepare_inputs(docs, self.metadata).select(
            "doc_id", self._score("text", "metadata").alias("score")
        )

    def keep(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Filter ``docs`` to rows scoring at least ``min_score``, leaving their columns unchanged."""
        return docs.filter(
            self._score(text_or_empty("text"), _hash_metadata(self.metadata))
            >= min_score
        )

    def _score(self, text: Column | str, metadata: Column | str) -> Column:
        model = self.machine

        @arrow_udf("double")
        def predict_quality(texts: pa.Array, categories: pa.Array) -> pa.Array:
            chunks = iter_chunks(
                [pa.record_batch({"text": texts, "metadata": categories})]
            )
            return pa.array(
                np.concatenate(
                    [model.probabilities(_extract_features(chunk)) for chunk in chunks]
                )
            )

        return predict_quality(text, metadata)


def _hash_metadata(metadata: Sequence[Column | str]) -> Column:
    buckets = (
        pmod(xxhash64(lit(i), column), lit(_METADATA_FEATURES))
        for i, column in enumerate(metadata)
    )
    return array_distinct(array(*buckets).cast("array<bigint>"))


def _prepare_inputs(docs: DataFrame, metadata: Sequence[Column | str]) -> DataFrame:
    return documents(docs, metadata=_hash_metadata(metadata))


def _build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        rows = _extract_features(chunk)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "label": chunk["label"],
                "features": to_binary_column(rows.features.astype("u2"), rows.counts),
                "values": to_binary_column(rows.values, rows.counts),
            }
        )


def _collect_training_data(features_df: DataFrame) -> tuple[SparseRows, np.ndarray]:
    """Collect features and labels to the driver, sorted by id so that partitioning does not affect the model."""
    table = features_df.toArrow().sort_by("doc_id")
    (features, counts), (values, _) = from_binary_column(
        table["features"], "u2"
    ), from_binary_column(table["values"], "f4")
    return SparseRows(features, values, counts), table["label"].to_numpy()


def _extract_features(chunk: pa.RecordBatch) -> SparseRows:
    """Build sparse word, metadata and structure features for each text.

    Word features are square roots of relative term frequencies, so they have unit L2 norm within each text.
    """
    words = Words.of(chunk["text"])
    buckets = (words.hashes() % np.uint64(_WORD_FEATURES)).astype(np.uint32)
    keys = (
        np.repeat(np.arange(len(chunk), dtype=np.uint32) * _WORD_FEATURES, words.counts)
        + buckets[words.codes]
    )
    keys, term_counts = np.unique(keys, return_counts=True)
    rows, features = np.divmod(keys.astype(np.int64), _WORD_FEATURES)
    term_freqs = term_counts / words.counts[rows]
    feature_groups = [(rows, features, np.sqrt(term_freqs))]

    categories = chunk["metadata"].flatten().to_numpy()
    category_rows = lengths_to_run_ids(
        pc.list_value_length(chunk["metadata"]).to_numpy()
    )
    feature_groups.append(
        (category_rows, _WORD_FEATURES + categories, np.ones(len(categories)))
    )

    for i, statistic in enumerate(
        _compute_structure_features(chunk["text"], words, rows, term_freqs)
    ):
        position = np.clip(statistic, 0, 1) * (_KNOTS - 1)
        lower_knot = np.minimum(position.astype(np.int64), _KNOTS - 2)
        feature_index = _WORD_FEATURES + _METADATA_FEATURES + i * _KNOTS + lower_knot
        feature_groups += [
            (np.arange(len(chunk)), feature_index, 1 + lower_knot - position),
            (np.arange(len(chunk)), feature_index + 1, position - lower_knot),
        ]

    rows, features, values = map(np.concatenate, zip(*feature_groups))
    order = np.argsort(rows, kind="stable")
    return SparseRows(
        features[order], values[order].astype(np.float32), np.bincount(rows)
    )


def _compute_structure_features(
    texts: pa.Array, words: Words, rows: np.ndarray, term_freqs: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield structure statistics for each text, scaled to roughly [0, 1].

    ``rows`` and ``term_freqs`` give the text index and relative frequency of each distinct word in each text.
    """
    n_texts = len(texts)
    n_words = np.maximum(words.counts, 1)
    for pattern in _WORD_SHAPE_PATTERNS:
        matches_shape = pc.match_substring_regex(words.distinct, pattern).to_numpy(
            zero_copy_only=False
        )
        yield sum_runs(matches_shape.take(words.codes), words.counts) / n_words
    yield sum_runs(
        ~run_start_mask(words.codes, lengths_to_run_ids(words.counts)), words.counts
    ) / n_words
    yield np.log1p(words.counts) / 10
    yield sum_runs(
        pc.utf8_length(words.distinct).to_numpy().take(words.codes), words.counts
    ) / n_words / 15
    yield np.bincount(rows, minlength=n_texts) / n_words
    yield np.sqrt(np.bincount(rows, term_freqs**2, n_texts))
    yield np.bincount(rows, -term_freqs * np.log(term_freqs), n_texts) / np.log1p(
        n_words
    )

    lines = pc.split_pattern(texts, "\n")
    n_lines = pc.list_value_length(lines).to_numpy()
    line_codes = lines.flatten().dictionary_encode().indices.to_numpy()
    yield np.log1p(words.counts / n_lines) / 8
    yield np.bincount(
        np.unique(lengths_to_run_ids(n_lines) * len(line_codes) + line_codes)
        // len(line_codes)
    ) / n_lines
