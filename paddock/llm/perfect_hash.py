"""A minimal perfect hash for one shard of digests, built as a cascade of bit arrays (Limasset et al., 2017)."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from paddock.llm.arrays import mix64, lengths_to_offsets

_WORD_BITS = 64
_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps n distinct keys (rows of 64-bit words) to slots 0 to n - 1, using about 3.3 bits per key.

    Each key is assigned to the first level where it has no hash collision. Its slot is the rank of its bit: the number
    of set bits that precede it.
    """

    level_bits: list[int]
    words: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        levels = []
        while len(keys):
            n_bits = -(-_BITS_PER_KEY * len(keys) // _WORD_BITS) * _WORD_BITS
            positions = _hash_to_positions(keys, len(levels), n_bits)
            levels.append(np.bincount(positions, minlength=n_bits) == 1)
            keys = keys[~levels[-1][positions]]
            if not levels[-1].any() and len(np.unique(keys, axis=0)) < len(keys):
                raise ValueError("the keys of a perfect hash must be distinct")
        bits = np.concatenate([np.empty(0, bool), *levels])
        return cls(
            [len(level) for level in levels],
            np.packbits(bits, bitorder="little").view("<u8"),
        )

    @cached_property
    def _set_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.words))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot for each key. A key outside the original key set maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, n_bits) in enumerate(
            zip(lengths_to_offsets(self.level_bits), self.level_bits)
        ):
            word_index, bit_index = np.divmod(
                start + _hash_to_positions(keys[pending], level, n_bits), _WORD_BITS
            )
            mask = np.uint64(1) << bit_index.astype(np.uint64)
            found = (self.words[word_index] & mask) != 0
            ranks = self._set_before[word_index] + np.bitwise_count(
                self.words[word_index] & (mask - np.uint64(1))
            )
            slots[pending[found]] = ranks[found]
            pending = pending[~found]
        return slots


def _hash_to_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    hashes = np.full(len(keys), level, np.uint64)
    for column in keys.T:
        hashes = mix64(hashes ^ column)
    return (hashes % np.uint64(n_bits)).astype(np.int64)
