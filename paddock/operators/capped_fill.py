"""Capped accumulation for feeding: accept a whole parcel only if the total stays within the current cap."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from paddock.operators.folds import Fold, fold
from paddock.operators.slicing import Slicing

# A speculative pass evaluates every initial fill within this many steps of its estimate, plus this many further away.
_NEAR_CANDIDATES = 1024
_FAR_CANDIDATES = 128
# Limits the candidates for animals with few parcels, where a full search is not worth the cost.
_TRIES_PER_PARCEL = 32
# Number of parcels checked at a time for the all-accepted and all-rejected fast paths.
_CHUNK_SIZE = 256
# With at least this many distinct fills, one array operation per parcel is faster than one loop per fill.
_MIN_VECTORIZED_FILLS = 32
_MIN_FILL = -(2**63)


class CappedFill(Fold):
    """Accumulate parcels up to a cap. The state is the fill and the number of accepted parcels.

    A parcel is rejected if its cap is null or the fill would overflow 64 bits. Rejected parcels use no capacity,
    so this is not a running sum: with a cap of 5, parcels of 3, 3 and 2 give 3, a rejection and 5.
    """

    inputs = ("calories", "max_calories")
    outputs = "accepted boolean, fill bigint, n_accepted bigint"

    def run(self, state: tuple, calories: list, caps: list) -> Iterator[tuple]:
        fill, n_accepted = state
        for amount, cap in zip(calories, caps):
            accepted = cap is not None and _MIN_FILL <= fill + amount <= cap
            if accepted:
                fill += amount
                n_accepted += 1
            yield accepted, fill, n_accepted

    def rehearse(self, estimated_state: tuple, calories: list, caps: list) -> tuple:
        """Build a lookup table of final states by initial fill, dense around the estimate and sparse elsewhere.

        The sparse samples bring the next estimate close enough for its dense range to contain the actual fill.
        """
        offers = [
            (amount, cap - amount)
            for amount, cap in zip(calories, caps)
            if cap is not None
        ]
        if not offers:
            return ()
        amounts, limits = zip(*offers)
        min_safe_fill = _MIN_FILL - sum(amount for amount in amounts if amount < 0)
        if estimated_state[0] < min_safe_fill:
            *_, (_, final_fill, n_accepted) = self.run(
                (estimated_state[0], 0), calories, caps
            )
            return 1, np.array(
                [[estimated_state[0]], [final_fill], [n_accepted], [0]], object
            )
        # Fall back to Python integers where int64 could overflow.
        may_overflow = (
            abs(estimated_state[0]) + sum(map(abs, amounts)) + max(map(abs, limits))
            > 2**50
        )
        amounts, limits = (
            np.array(values, object if may_overflow else np.int64)
            for values in (amounts, limits)
        )
        step_size, initial_fills = _candidate_initial_fills(
            estimated_state[0], amounts, limits
        )
        initial_fills = initial_fills[initial_fills >= min_safe_fill]
        # Delta-encode the table so that it compresses well.
        return step_size, np.diff(
            [initial_fills, *_evaluate_initial_fills(initial_fills, amounts, limits)],
            prepend=0,
        )

    def carry(self, summary: tuple, state: tuple) -> tuple[tuple, bool]:
        if not summary:
            return state, True
        (step_size, deltas), (fill, n_accepted) = summary, state
        table = deltas.cumsum(axis=1)
        floor_index = max(int((table[0] <= fill).sum()) - 1, 0)
        (initial, final, n_slice_accepted, slack), *next_entries = table[
            :, floor_index : floor_index + 2
        ].T.tolist()
        offset = fill - initial
        is_exact = 0 <= offset <= slack
        if next_entries and offset > slack:
            # Interpolate, preserving the remainder modulo the step size, which whole parcels cannot change.
            next_initial, next_final, *_ = next_entries[0]
            offset = (next_final - final) * offset // (
                next_initial - initial
            ) // step_size * step_size + offset % step_size
        return (final + offset, n_accepted + n_slice_accepted), is_exact


def fill_to_cap(
    offers: DataFrame, slicing: Slicing, initial_fill: str = "0", **options
) -> DataFrame:
    """Run ``CappedFill`` over offers arranged by ``slicing``, starting from the SQL expression ``initial_fill``."""
    return fold(offers, slicing, CappedFill(), [expr(initial_fill), lit(0)], **options)


def _candidate_initial_fills(
    estimate: int, amounts: np.ndarray, limits: np.ndarray
) -> tuple[int, np.ndarray]:
    """Return the fill step size and the candidate initial fills in ascending order.

    A parcel is accepted if the fill is at most its limit.
    """
    is_plausible = limits >= min(estimate, 0)
    if not is_plausible.any():
        return 1, np.array([estimate], amounts.dtype)
    amounts = amounts[is_plausible]
    limits = limits[is_plausible]
    step_size = int(np.gcd.reduce(np.abs(amounts))) or 1
    # Search bounds, in steps from the estimate: all parcels are accepted below `low` and rejected above `high`.
    low = int(_max_fill_accepting_all(amounts, limits) - estimate) // step_size
    high = int(limits.max() - estimate) // step_size + 1
    n_near = min(_NEAR_CANDIDATES, _TRIES_PER_PARCEL * len(amounts))
    n_far = min(_FAR_CANDIDATES, _TRIES_PER_PARCEL * len(amounts))
    linear_steps = (low + (high - low) * index // n_far for index in range(n_far + 1))
    geometric_steps = (
        sign * int(n_near * 1.25**index)
        for index in range(n_far // 2)
        for sign in (-1, 1)
    )
    cap_steps = (
        ((limits + amounts)[:: len(limits) // _FAR_CANDIDATES + 1] - estimate)
        // step_size
    ).tolist()
    steps = {
        *range(-n_near, n_near),
        *linear_steps,
        *cap_steps,
        *(step for step in geometric_steps if low < step < high),
    }
    return step_size, estimate + step_size * np.array(sorted(steps), amounts.dtype)


def _max_fill_accepting_all(amounts: np.ndarray, limits: np.ndarray) -> int:
    return (limits - (amounts.cumsum() - amounts)).min()


def _evaluate_initial_fills(
    initial_fills: np.ndarray, amounts: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the final fill, accepted count and slack for each initial fill.

    The initial fill can increase by up to its slack without changing which parcels are accepted.
    """
    fills = initial_fills.copy()
    n_accepted = np.zeros_like(initial_fills)
    slack = np.full_like(initial_fills, 2**60)
    for start in range(0, len(amounts), _CHUNK_SIZE):
        chunk_amounts = amounts[start : start + _CHUNK_SIZE]
        chunk_limits = limits[start : start + _CHUNK_SIZE]
        may_fit = chunk_limits >= fills.min() + chunk_amounts[chunk_amounts < 0].sum()
        if not may_fit.any():
            continue
        chunk_amounts = chunk_amounts[may_fit]
        chunk_limits = chunk_limits[may_fit]
        headroom = _max_fill_accepting_all(chunk_amounts, chunk_limits) - fills
        accepts_all = headroom >= 0
        accepts_some = (headroom < 0) & (fills <= chunk_limits.max())
        fills[accepts_all] += chunk_amounts.sum()
        n_accepted[accepts_all] += len(chunk_amounts)
        slack[accepts_all] = np.minimum(slack, headroom)[accepts_all]
        if accepts_some.any():
            # Fills that reach the cap converge quickly, so deduplicate them before simulating.
            unique_fills, inverse = np.unique(fills[accepts_some], return_inverse=True)
            final_fills, n_chunk_accepted = _simulate_fills(
                unique_fills, list(zip(chunk_amounts.tolist(), chunk_limits.tolist()))
            )
            fills[accepts_some], slack[accepts_some] = final_fills[inverse], 0
            n_accepted[accepts_some] += n_chunk_accepted[inverse]
    return fills, n_accepted, slack


def _simulate_fills(
    fills: np.ndarray, offers: list[tuple[int, int]]
) -> tuple[np.ndarray, np.ndarray]:
    n_accepted = np.zeros_like(fills)
    if len(fills) >= _MIN_VECTORIZED_FILLS:
        for amount, limit in offers:
            accepted = (fills <= limit).astype(fills.dtype)
            fills += accepted * amount
            n_accepted += accepted
        return fills, n_accepted
    for index, fill in enumerate(fills.tolist()):
        count = 0
        for amount, limit in offers:
            if fill <= limit:
                fill, count = fill + amount, count + 1
        fills[index], n_accepted[index] = fill, count
    return fills, n_accepted
