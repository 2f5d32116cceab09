"""Pack each zoo's parcels into loads, as an example of a user-defined rule for ``apply_rule``."""

import math
from bisect import bisect_left, bisect_right
from itertools import accumulate
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession

from paddock.operators.rules import Rule, apply_rule
from paddock.plans import inputs

LOAD_CALORIES = 10_000


class LoadRule(Rule):
    """Add each parcel to the current load if the total stays within ``limit``; otherwise start a new load.

    With equal-sized parcels, every load boundary depends on where the first load started, so speculating on the
    incoming state would not converge for a large zoo. However, a slice's final state depends only on which of its
    parcels is the first to start a load, so the slice summary precomputes the result for each candidate.
    """

    def __init__(self, limit: int = LOAD_CALORIES):
        def step(state: tuple, calories: int) -> tuple:
            load_no, load_calories = state
            if load_calories is not None and load_calories + calories <= limit:
                return load_no, load_calories + calories
            return load_no + 1, calories

        super().__init__(
            step,
            inputs=["calories"],
            state="load_no bigint, load_calories bigint",
            initial=(0, None),
        )
        self._limit = limit

    def rehearse(self, guessed_state: tuple, calories: list) -> tuple:
        """Summarize a slice's results by the remaining capacity of the incoming load.

        Each case is ``(inclusive min capacity, exclusive max capacity, loads started, last load's calories)``.
        Capacity exceeds the limit only with negative calories, so ranges far above it are kept only near the guess.
        """
        prefix_sums = list(accumulate(calories, initial=0))
        end_states = self._closings(prefix_sums)
        cases = []
        max_sum = -math.inf
        guessed_capacity = self._room(guessed_state)
        for start, total in enumerate(prefix_sums[1:]):
            if total > max_sum:
                if (
                    max_sum <= 2 * self._limit
                    or max_sum - self._limit <= guessed_capacity < total + self._limit
                ):
                    cases.append((max_sum, total, *end_states[start]))
                max_sum = total
        return cases, max_sum, prefix_sums[-1]

    def carry(self, summary: tuple, state: tuple) -> tuple[tuple, bool]:
        (cases, max_sum, total), capacity = summary, self._room(state)
        if capacity >= max_sum:
            return (state[0], state[1] + total), True
        _, upper_bound, n_loads, last_load = cases[
            bisect_right(cases, capacity, key=itemgetter(0)) - 1
        ]
        return (state[0] + n_loads, last_load), capacity < upper_bound

    def _room(self, state: tuple) -> float:
        return -math.inf if state[1] is None else self._limit - state[1]

    def _closings(self, prefix_sums: list[int]) -> list[tuple[int, int]]:
        """Return ``(loads started, last load's calories)`` from each parcel onward, assuming it starts a load."""
        end_states = [None] * (len(prefix_sums) - 1)
        # Monotonic stack of later parcels that set a new maximum prefix sum, with the nearest (and lowest) on top.
        stack = []
        for start in reversed(range(len(end_states))):
            n_over = bisect_left(
                stack,
                -prefix_sums[start] - self._limit,
                key=lambda i: -prefix_sums[i + 1],
            )
            n_loads, last_load = (
                end_states[stack[n_over - 1]]
                if n_over
                else (0, prefix_sums[-1] - prefix_sums[start])
            )
            end_states[start] = n_loads + 1, last_load
            while stack and prefix_sums[stack[-1] + 1] <= prefix_sums[start + 1]:
                stack.pop()
            stack.append(start)
        return end_states


def keyed_rule_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parcel with its load number and the running calorie total of that load."""
    return apply_rule(
        inputs.load_parcels(spark, data_dir), ["zoo_id"], ["seq"], LoadRule()
    ).drop("calories")
