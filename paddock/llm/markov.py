"""Forward-backward algorithm for hidden Markov models, vectorized across sequences (Rabiner, 1989)."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from paddock.llm.arrays import lengths_to_offsets, concat_ranges, sum_runs

_SELF_TRANSITION_PROB = 0.99
_NOISE = 0.5


@dataclass(frozen=True)
class HiddenMarkov:
    """An HMM with parameters ``initial[state]``, ``transitions[state, next state]`` and ``emissions[symbol, state]``."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def start(cls, frequencies: np.ndarray, n_states: int, seed: int) -> "HiddenMarkov":
        """Initialize a model whose emissions are randomly perturbed symbol frequencies.

        The noise and a high self-transition probability let states specialize in topics and languages during training.
        """
        noise = np.random.default_rng(seed).lognormal(
            0, _NOISE, (len(frequencies), n_states)
        )
        emissions = frequencies[:, None] * noise
        transitions = (
            _SELF_TRANSITION_PROB * np.eye(n_states)
            + (1 - _SELF_TRANSITION_PROB) / n_states
        )
        return cls(
            np.full(n_states, 1 / n_states),
            transitions,
            emissions / emissions.sum(axis=0),
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, pseudo_counts: np.ndarray
    ) -> "HiddenMarkov":
        """Estimate a model from summed ``expected_counts``, splitting each symbol's pseudo-count by state occupancy."""
        n_states = counts.shape[1]
        initial = counts[0] + 1
        transitions = counts[1 : n_states + 1] + 1 / n_states
        emissions = counts[n_states + 1 :]
        emissions = emissions + np.outer(pseudo_counts, state_prior_weights(counts))
        transitions /= transitions.sum(axis=1, keepdims=True)
        return cls(
            initial / initial.sum(), transitions, emissions / emissions.sum(axis=0)
        )

    @property
    def counts_shape(self) -> tuple[int, int]:
        n_symbols, n_states = self.emissions.shape
        return 1 + n_states + n_symbols, n_states

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each sequence's exact log10 likelihood by summing the logs of the forward scaling factors."""
        positions, offsets = _time_major_layout(lengths)
        _, scales = self._forward(self._emitted(symbols, positions)[1], offsets)
        return sum_runs(np.log10(scales[positions, 0]), lengths)

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the Baum-Welch initial, transition and emission counts, stacked with one column per state."""
        positions, offsets = _time_major_layout(lengths)
        ordered_symbols, emission_probs = self._emitted(symbols, positions)
        forward, scales = self._forward(emission_probs.copy(), offsets)
        emission_probs /= scales
        transition_sums = np.zeros_like(self.transitions)
        for step in range(len(offsets) - 2, 0, -1):
            # These rows of ``emission_probs`` have already been multiplied by their backward probabilities.
            next_probs = emission_probs[offsets[step] : offsets[step + 1]]
            prev_rows = slice(offsets[step - 1], offsets[step - 1] + len(next_probs))
            transition_sums += forward[prev_rows].T @ next_probs
            backward = next_probs @ self.transitions.T
            emission_probs[prev_rows] *= backward
            forward[prev_rows] *= backward
        emissions = np.transpose(
            [
                np.bincount(ordered_symbols, posterior, len(self.emissions))
                for posterior in forward.T
            ]
        )
        return np.vstack(
            [
                forward[: offsets[1]].sum(axis=0),
                transition_sums * self.transitions,
                emissions,
            ]
        )

    def _emitted(
        self, symbols: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        ordered_symbols = np.empty(len(symbols), np.int64)
        ordered_symbols[positions] = symbols
        return ordered_symbols, self.emissions.take(ordered_symbols, axis=0)

    def _forward(
        self, probs: np.ndarray, offsets: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert emission probabilities to normalized forward probabilities in place; also return scaling factors."""
        scales = np.empty((len(probs), 1))
        ones = np.ones((len(self.initial), 1))
        predicted_probs = self.initial[None]
        for start, end in pairwise(offsets):
            step_probs = probs[start:end]
            step_probs *= predicted_probs[: end - start]
            step_probs /= np.dot(step_probs, ones, out=scales[start:end])
            predicted_probs = step_probs.dot(self.transitions)
        return probs, scales


def state_prior_weights(counts: np.ndarray) -> np.ndarray:
    """Return each state's fraction of a pseudo-count, based on its occupancy in the summed ``expected_counts``."""
    occupancy = counts[counts.shape[1] + 1 :].sum(axis=0) + 1
    return occupancy / occupancy.sum()


def _time_major_layout(lengths: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return each element's position in time-major order (longest sequence first) and each time step's offset."""
    ranks = np.empty(len(lengths), np.int64)
    ranks[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
    offsets = lengths_to_offsets(len(lengths) - np.cumsum(np.bincount(lengths))[:-1])
    return (
        offsets[concat_ranges(0, lengths)] + np.repeat(ranks, lengths),
        offsets.tolist(),
    )
