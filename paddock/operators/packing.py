"""Greedily batch each key's records, in order, into messages whose encoded arrays fit within a byte budget."""

from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from paddock.operators.folds import Fold, fold
from paddock.operators.slicing import Slicing


def _array_bytes(n_items: int, item_bytes: int) -> int:
    """Return the encoded size of a non-empty array: a zigzag varint count, the items and a terminator."""
    return (n_items.bit_length() + 7) // 7 + item_bytes + 1


class MessagePacker(Fold):
    """Assign records to messages. The state is the current message's number, record count and byte count.

    A slice's message boundaries depend only on the length of the prefix that fits in the current message.
    ``rehearse`` evaluates all prefix lengths at once, so ``carry`` is always exact.
    """

    inputs = ("_size", "_budget")
    outputs = "message_no bigint"

    def run(self, state: tuple, sizes: list, budgets: list) -> Iterator[tuple]:
        message_no, n_items, n_bytes = state
        for size, budget in zip(sizes, budgets):
            n_items, n_bytes = n_items + 1, n_bytes + size
            if _array_bytes(n_items, n_bytes) > budget:
                message_no = message_no + 1
                n_items = 1
                n_bytes = size
            yield (message_no,)

    def rehearse(self, estimated_state: tuple, sizes: list, budgets: list) -> tuple:
        budget, n_rows = budgets[0], len(sizes)
        byte_offsets = np.concatenate([[0], np.cumsum(sizes)])
        prefix_lengths = np.arange(
            _find_message_ends(byte_offsets, np.array([0]), budget)[0] + 1
        )
        positions = prefix_lengths
        last_start = prefix_lengths
        n_new_messages = np.zeros_like(prefix_lengths)
        while (has_remaining := positions < n_rows).any():
            last_start = np.where(has_remaining, positions, last_start)
            n_new_messages = n_new_messages + has_remaining
            positions = _find_message_ends(byte_offsets, positions, budget)
        final_states = np.column_stack(
            [
                n_new_messages,
                n_rows - last_start,
                byte_offsets[-1] - byte_offsets[last_start],
            ]
        )
        state_changed = np.concatenate(
            [[True], (final_states[1:] != final_states[:-1]).any(axis=1)]
        )
        prefixes = np.column_stack([prefix_lengths, byte_offsets[prefix_lengths]])
        return (
            budget,
            prefixes[state_changed].tolist(),
            final_states[state_changed].tolist(),
        )

    def carry(self, summary: tuple, state: tuple) -> tuple[tuple, bool]:
        budget, prefixes, final_states = summary
        message_no, n_items, n_bytes = state
        index = (
            bisect_right(
                prefixes,
                budget,
                key=lambda prefix: _array_bytes(
                    n_items + prefix[0], n_bytes + prefix[1]
                ),
            )
            - 1
        )
        n_new_messages, last_items, last_bytes = final_states[index]
        if n_new_messages:
            return (message_no + n_new_messages, last_items, last_bytes), True
        return (
            message_no,
            n_items + prefixes[index][0],
            n_bytes + prefixes[index][1],
        ), True


def _find_message_ends(
    byte_offsets: np.ndarray, starts: np.ndarray, budget: int
) -> np.ndarray:
    """Return the exclusive end index of the message beginning at each row index in ``starts``."""
    ends = np.minimum(starts + 1, len(byte_offsets) - 1)
    for varint_bytes in range(1, 6):
        ends_by_size = (
            np.searchsorted(
                byte_offsets, byte_offsets[starts] + budget - varint_bytes - 1, "right"
            )
            - 1
        )
        ends = np.maximum(
            ends, np.minimum(ends_by_size, starts + (1 << (7 * varint_bytes - 1)) - 1)
        )
    return ends


def pack_messages(
    rows: DataFrame, keys: Sequence[str], size: Column, budget: Column
) -> DataFrame:
    """Return each row's ``seq`` and ``message_no``, numbering messages from 1 within each key.

    ``size`` is a row's encoded size and ``budget`` is the maximum array size for its key, both in bytes.
    Every row must fit within the budget on its own.
    """
    projected = rows.select(*keys, "seq", size.alias("_size"), budget.alias("_budget"))
    slicing = Slicing.plan(projected, keys)
    initial_state = [lit(1), lit(0), lit(0)]
    return fold(
        slicing.arrange(projected),
        slicing,
        MessagePacker(),
        initial_state,
        drop=[*keys, *MessagePacker.inputs],
    )
