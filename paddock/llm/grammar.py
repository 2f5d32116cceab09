"""Re-Pair compression of one shard of token ids (Larsson and Moffat, 1999), with random access."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from paddock.llm.arrays import mix64, lengths_to_offsets, run_start_mask

# A rule takes as much space as four symbols, so replacing a less frequent pair saves nothing.
_MIN_PAIR_COUNT = 5
# Each pass replaces the pairs whose count is at least this fraction of the highest pair count.
_PASS_FRACTION = 1 / 16
_MAX_UINT16_SYMBOLS = 1 << 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Grammar:
    """A compressed sequence of ``symbols`` and the rules that expand them.

    Symbol s is either a terminal for the id ``alphabet[s]`` or, if s >= len(alphabet), a nonterminal for the two
    symbols in its row of ``rules``. It expands to ``lengths[s]`` ids.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> "Grammar":
        """Replace frequent pairs with new symbols, many per pass, until no pair is frequent enough for a rule.

        An infrequent pair can never become frequent, nor can any pair that later takes its position. A symbol between
        two such pairs is therefore final, and later passes scan only the remaining ``symbols`` at ``positions``.
        ``mergeable`` marks those that may still be merged with the next symbol.
        """
        used = np.bincount(ids) > 0
        alphabet = np.flatnonzero(used)
        sequence = (np.cumsum(used) - 1).astype("<u4")[ids]
        keep_mask = np.ones(len(ids), bool)
        rules = np.empty((0, 2), "<u4")
        lengths = np.ones(len(alphabet), np.int64)
        positions = np.arange(len(ids))
        mergeable = np.arange(len(ids)) < len(ids) - 1
        min_count = len(ids)
        while True:
            symbols = sequence.take(positions).astype(
                symbol_dtype(len(lengths)), copy=False
            )
            bits = 8 * symbols.itemsize
            keys = (symbols.astype(f"u{2 * symbols.itemsize}") << bits) | np.roll(
                symbols, -1
            )
            frequent, counts = _find_frequent_pairs(keys.compress(mergeable))
            if not len(frequent):
                return cls(
                    alphabet,
                    rules.astype(symbols.dtype),
                    lengths,
                    sequence[keep_mask].astype(symbols.dtype),
                )
            min_count = max(
                _MIN_PAIR_COUNT, int(min(counts[-1], min_count) * _PASS_FRACTION)
            )
            ranks, may_be_frequent = _lookup_ranks(keys, frequent)
            pair_starts = _select_non_overlapping(
                ranks * (mergeable & (ranks > np.count_nonzero(counts < min_count)))
            )

            applied = np.bincount(ranks[pair_starts], minlength=len(frequent) + 1) > 0
            sequence[positions[pair_starts]] = (len(lengths) - 1 + np.cumsum(applied))[
                ranks[pair_starts]
            ]
            keep_mask[positions[pair_starts + 1]] = False
            pairs = np.stack([frequent >> bits, frequent], axis=1)[applied[1:]].astype(
                symbols.dtype
            )
            rules = np.concatenate([rules, pairs])
            lengths = np.concatenate([lengths, lengths[pairs].sum(axis=1)])

            mergeable &= may_be_frequent
            active_mask = mergeable | np.roll(mergeable, 1)
            mergeable[pair_starts], active_mask[pair_starts + 1] = (
                mergeable[pair_starts + 1],
                False,
            )
            positions = positions.compress(active_mask)
            mergeable = mergeable.compress(active_mask)

    @cached_property
    def _starts(self) -> np.ndarray:
        return lengths_to_offsets(self.lengths[self.symbols])

    def decode(self, start: int, end: int) -> np.ndarray:
        """Decode the ids in ``[start, end)``, expanding only the symbols that overlap that range."""
        first = np.searchsorted(self._starts, start, "right") - 1
        last = np.searchsorted(self._starts, end)
        base_offset = self._starts[first]
        symbols = self.symbols[first:last]
        offsets = self._starts[first:last] - base_offset
        expanded = np.empty(self._starts[last] - base_offset, symbols.dtype)
        while len(symbols):
            expanded[offsets] = symbols
            nonterminals = np.flatnonzero(symbols >= len(self.alphabet))
            left, right = self.rules.take(
                symbols[nonterminals] - len(self.alphabet), axis=0
            ).T
            offsets = offsets[nonterminals]
            symbols = np.concatenate([left, right])
            offsets = np.concatenate([offsets, offsets + self.lengths[left]])
        return self.alphabet.astype("<u4")[
            expanded[start - base_offset : end - base_offset]
        ]


def symbol_dtype(n_symbols: int) -> str:
    return "<u2" if n_symbols <= _MAX_UINT16_SYMBOLS else "<u4"


def _find_frequent_pairs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the pair keys that are frequent enough for a rule and their counts, in ascending order of count.

    Ties are broken by hash: in key order, a run of increasing ids would have only one pair replaced per pass.
    """
    sorted_keys = np.sort(keys)
    run_starts = np.flatnonzero(run_start_mask(sorted_keys))
    counts = np.diff(run_starts, append=len(sorted_keys))
    frequent = np.flatnonzero(counts >= _MIN_PAIR_COUNT)
    keys = sorted_keys[run_starts[frequent]]
    counts = counts[frequent]
    order = np.lexsort((mix64(keys.astype(np.uint64)), counts))
    return keys[order], counts[order]


def _lookup_ranks(
    keys: np.ndarray, frequent_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's 1-based rank in ``frequent_keys`` (0 if absent) and whether its hash slot is occupied.

    When two frequent keys collide, the less frequent one gets rank 0 and is deferred to a later pass.
    """
    bits = (16 * len(frequent_keys) + 1).bit_length()

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        return (
            (values ^ (values >> 19)).astype(np.uint32, copy=False) * _HASH_MULTIPLIER
        ) >> (32 - bits)

    table = np.zeros(1 << bits, np.min_scalar_type(len(frequent_keys)))
    np.maximum.at(
        table,
        hash_to_slots(frequent_keys),
        np.arange(1, len(frequent_keys) + 1, dtype=table.dtype),
    )
    ranks = table.take(hash_to_slots(keys))
    return ranks * (np.insert(frequent_keys, 0, 0).take(ranks) == keys), ranks > 0


def _select_non_overlapping(ranks: np.ndarray) -> np.ndarray:
    """Select positions to replace: the more frequent of overlapping pairs, and alternate pairs in a run of one symbol."""
    selected = ranks > 0
    selected[1:] &= ranks[1:] >= ranks[:-1]
    selected[:-1] &= ranks[:-1] >= ranks[1:]
    even, odd = selected[0::2], selected[1::2]
    odd &= ~even[: len(odd)]
    odd[: len(even) - 1] &= ~even[1:]
    return np.flatnonzero(selected)
