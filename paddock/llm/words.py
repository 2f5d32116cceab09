"""Utilities for splitting text on ASCII whitespace and hashing the resulting words."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace

from paddock.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)

_ROW_BYTES = 64


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with one space. Single spaces, the common case, are not rewritten."""
    return regexp_replace(text, r"\s{2,}|[\x09-\x0D]", " ")


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = 2 << 20, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``chunk_bytes`` of ``column``, to bound task memory."""
    for batch in batches:
        row_offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).to_numpy() + _ROW_BYTES
        )[:-1]
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(row_offsets // chunk_bytes)), len(batch)]
        ):
            yield batch.slice(start, end - start)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts: ``codes`` indexes ``distinct`` for each word in order; ``counts`` is words per text."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, *, lower: bool = False) -> "Words":
        """Split texts into words. If ``lower`` is set, lowercase ASCII letters first."""
        texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts) if lower else texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(texts, ""), None, texts)
        )
        encoded = word_lists.flatten().dictionary_encode()
        counts = (
            pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
        )
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, deterministic across tasks."""
        words = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def windows(
        self, length: int, *, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of each sliding window of ``length`` words within a text, and the window count per text.

        With ``keep_short``, a text with at least one word but fewer than ``length`` counts as one window.
        """
        # Zero-pad each text so that no window crosses into the next one.
        starts = lengths_to_offsets(self.counts + length)
        padded = np.zeros(starts[-1] + length, np.uint64)
        padded[concat_ranges(starts[:-1], self.counts)] = self.hashes()[self.codes]
        window_hashes = padded[:-length].copy()
        for step in range(1, length):
            window_hashes *= GOLDEN_RATIO_64
            window_hashes += padded[step : step - length]
        n_windows = np.maximum(self.counts - length + 1, keep_short & (self.counts > 0))
        return mix64(window_hashes[concat_ranges(starts[:-1], n_windows)]), n_windows
