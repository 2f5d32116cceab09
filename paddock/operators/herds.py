"""In-memory first-fit allocation over one slice of a zoo's rows, either row by row or in bulk over runs of parcels.

A row holds either a parcel's ``calories``, or an ``animal_id`` with its new ``max_calories`` or initial ``fill``.
"""

import math
import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

INPUT_COLUMNS = ("animal_id", "max_calories", "fill", "calories")

_FAN_OUT = 8
# Runs with parcels above this magnitude are not allocated in bulk, because their sums could overflow int64.
_SAFE_SUM_LIMIT = 1 << 36


class Herd:
    """First-fit allocator that updates ``caps`` and ``fills`` in place.

    ``incoming_ids`` are the ids of the animals referenced by the rows to be processed.
    """

    def __init__(self, caps: dict, fills: dict, incoming_ids: Iterable[int | None]):
        self._caps, self._fills = caps, fills
        self._rooms = _CapacityTree(sorted({*caps, *incoming_ids} - {None}))
        for animal_id, cap in caps.items():
            self._rooms.set(animal_id, cap - fills[animal_id])

    def feed(self, *columns: list) -> Iterator[tuple]:
        """For each row, yield the recipient's id, its new fill, and whether any animal was present."""
        for animal_id, cap, initial_fill, amount in zip(*columns):
            if animal_id is not None:
                self._log(animal_id, cap, initial_fill)
                yield None, None, None
            elif (recipient := self._rooms.first_with(amount)) is None:
                yield None, None, bool(self._caps)
            else:
                yield recipient, self._give(recipient, amount), True

    def skim(self, events: dict[int, tuple], levels: list[np.ndarray]) -> int:
        """Advance the state through a ``summarised`` slice and return the number of runs and rows visited.

        The first animal with capacity for a run's smallest parcel is the first that can accept any of them. If there
        is none, or it has capacity for the whole run, the run is resolved in one step; otherwise its children are
        visited recursively.
        """

        def visit(level: int, start: int) -> int:
            runs = levels[level][start : start + _FAN_OUT].tolist()
            n_visited = len(runs)
            for index, run in enumerate(runs, start):
                min_amount, max_prefix_sum, total, must_expand = (
                    run if level else (run, run, run, index in events)
                )
                if (
                    not must_expand
                    and (recipient := self._rooms.first_with(min_amount)) is None
                ):
                    continue
                if (
                    not must_expand
                    and self._fills[recipient] + max_prefix_sum <= self._caps[recipient]
                ):
                    self._give(recipient, total)
                elif level:
                    n_visited += visit(level - 1, index * _FAN_OUT)
                else:
                    self._log(*events[index])
            return n_visited

        return visit(len(levels) - 1, 0)

    def _log(self, animal_id: int, cap: int | None, initial_fill: int | None) -> None:
        self._fills.setdefault(animal_id, initial_fill or 0)
        if cap is not None:
            self._caps[animal_id] = cap
            self._give(animal_id, 0)

    def _give(self, animal_id: int, amount: int) -> int:
        self._fills[animal_id] = fill = self._fills[animal_id] + amount
        self._rooms.set(animal_id, self._caps[animal_id] - fill)
        return fill


def summarised(rows: pa.Table) -> bytes:
    """Serialize a slice for ``Herd.skim`` as its animal events by row index and an aggregation tree of its calories.

    Each node covers a run of rows and stores its smallest parcel, maximum prefix sum, total, and whether it must be
    expanded because it contains an animal event or a parcel too large to sum safely.
    """
    is_event = rows["animal_id"].is_valid().to_numpy()
    events = zip(
        *(
            column.to_pylist()
            for column in rows.select(INPUT_COLUMNS[:3]).filter(is_event).columns
        )
    )
    amounts = rows["calories"].fill_null(0).to_numpy().astype(np.int64)
    levels = [amounts]
    runs = np.column_stack(
        [
            amounts,
            amounts,
            amounts,
            is_event | (amounts > _SAFE_SUM_LIMIT) | (amounts < -_SAFE_SUM_LIMIT),
        ]
    )
    while len(runs) > _FAN_OUT:
        padding = np.tile([_SAFE_SUM_LIMIT, 0, 0, 0], (-len(runs) % _FAN_OUT, 1))
        min_amount, max_prefix_sum, total, must_expand = (
            np.concatenate([runs, padding]).reshape(-1, _FAN_OUT, 4).T
        )
        max_prefix_sum = max_prefix_sum + total.cumsum(axis=0) - total
        runs = np.column_stack(
            [
                min_amount.min(axis=0),
                max_prefix_sum.max(axis=0),
                total.sum(axis=0),
                must_expand.max(axis=0),
            ]
        )
        levels.append(runs)
    return pickle.dumps((dict(zip(np.flatnonzero(is_event).tolist(), events)), levels))


def skim(caps: dict, fills: dict, summary: bytes) -> int:
    """Deserialize a slice summary and apply it with ``Herd.skim``."""
    events, levels = pickle.loads(summary)
    return Herd(caps, fills, (event[0] for event in events.values())).skim(
        events, levels
    )


class _CapacityTree:
    """A tournament tree that finds the lowest-id animal with enough remaining capacity in O(log n) time."""

    def __init__(self, animals: list[int]):
        self._animals = animals
        self._first_leaf = 1 << max(len(animals) - 1, 0).bit_length()
        self._leaf = {
            animal_id: self._first_leaf + index
            for index, animal_id in enumerate(animals)
        }
        self._most = [-math.inf] * (2 * self._first_leaf)

    def set(self, animal_id: int, capacity: int) -> None:
        max_capacity = self._most
        node = self._leaf[animal_id]
        while node and max_capacity[node] != capacity:
            max_capacity[node] = capacity
            if max_capacity[node ^ 1] > capacity:
                capacity = max_capacity[node ^ 1]
            node >>= 1

    def first_with(self, required_capacity: int) -> int | None:
        max_capacity, node = self._most, 1
        if max_capacity[node] < required_capacity:
            return None
        while node < self._first_leaf:
            node = 2 * node + (max_capacity[2 * node] < required_capacity)
        return self._animals[node - self._first_leaf]
