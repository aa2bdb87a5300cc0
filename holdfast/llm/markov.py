"""Hidden Markov model over integer-encoded symbols, using the scaled forward-backward algorithm (Rabiner, 1989).

Sequences are stored as flat values plus offsets, as in an Arrow list array. They are sorted by descending length
and processed as a batch, so each time step is a single matrix product over all active sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from holdfast.llm.batches import lengths_to_offsets

# Start with a high self-transition probability so that states first learn passage-level patterns.
_INITIAL_STAY = 0.9
_PSEUDO_COUNT = 0.5


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM probabilities or expected counts: ``start[state]``, ``moves[from, to]`` and ``emissions[symbol, state]``."""

    start: np.ndarray
    moves: np.ndarray
    emissions: np.ndarray

    @classmethod
    def initial(
        cls, symbol_weights: np.ndarray, num_states: int, seed: int
    ) -> HiddenMarkovModel:
        noise = np.random.default_rng(seed).lognormal(
            sigma=0.5, size=(len(symbol_weights), num_states)
        )
        emissions = symbol_weights[:, None] * noise
        transitions = (
            _INITIAL_STAY * np.eye(num_states) + (1 - _INITIAL_STAY) / num_states
        )
        return cls(
            np.full(num_states, 1 / num_states),
            transitions,
            emissions / emissions.sum(axis=0),
        )

    @classmethod
    def estimate(cls, counts: np.ndarray) -> HiddenMarkovModel:
        """Run the M-step on summed ``expected_counts``, adding pseudo-counts to avoid zero probabilities."""
        num_states = counts.shape[1]
        chain = counts[: num_states + 1] + _PSEUDO_COUNT / num_states
        emissions = counts[num_states + 1 :]
        chain /= chain.sum(axis=1, keepdims=True)
        occupancy = emissions.sum(axis=0) + _PSEUDO_COUNT
        emissions = emissions + _PSEUDO_COUNT * occupancy / occupancy.sum()
        return cls(chain[0], chain[1:], emissions / emissions.sum(axis=0))

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalised over all state paths."""
        order = np.argsort(-np.diff(offsets), kind="stable")
        totals = np.zeros(len(order))
        for _, _, scales in self._forward(
            symbols, offsets[order], np.diff(offsets)[order]
        ):
            totals[: len(scales)] += np.log10(scales)
        return totals[np.argsort(order)]

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run the E-step and return the start, transition and emission counts stacked into one matrix."""
        model = HiddenMarkovModel(
            *(
                param.astype(np.float32)
                for param in (self.start, self.moves, self.emissions)
            )
        )
        order = np.argsort(-np.diff(offsets), kind="stable")
        steps = list(model._forward(symbols, offsets[order], np.diff(offsets)[order]))
        step_offsets = lengths_to_offsets([len(observed) for observed, _, _ in steps])
        posteriors = np.empty((len(self.start), step_offsets[-1]), np.float32)
        backward = np.ones_like(steps[0][1])
        transitions = np.zeros_like(self.moves)
        for t in reversed(range(len(steps))):
            observed, forward, scales = steps[t]
            active_backward = backward[: len(observed)]
            posteriors[:, step_offsets[t] : step_offsets[t + 1]] = (
                forward * active_backward
            ).T
            if t:
                weighted_backward = (
                    model.emissions.take(observed, axis=0)
                    * active_backward
                    / scales[:, None]
                )
                transitions += steps[t - 1][1][: len(observed)].T @ weighted_backward
                active_backward[:] = weighted_backward @ model.moves.T
        observed = np.concatenate([observed for observed, _, _ in steps]).astype(
            np.int64
        )
        emissions = np.stack(
            [
                np.bincount(observed, weights, len(self.emissions))
                for weights in posteriors
            ],
            axis=1,
        )
        return np.vstack(
            [
                posteriors[:, : step_offsets[1]].sum(axis=1, dtype=float),
                transitions * self.moves,
                emissions,
            ]
        )

    def _forward(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the active sequences' symbols, filtered state distributions and scaling factors at each time step."""
        predicted = np.tile(self.start, (len(starts), 1))
        ones = np.ones_like(self.start)
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        for t, num_active in enumerate(active_counts.tolist()):
            observed = symbols[t:].take(starts[:num_active])
            forward = self.emissions.take(observed, axis=0)
            forward *= predicted[:num_active]
            scales = forward @ ones
            forward /= scales[:, None]
            yield observed, forward, scales
            predicted = forward @ self.moves
