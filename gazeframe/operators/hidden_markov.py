"""A hidden Markov model with Gaussian emissions, split into a distributed E-step and a small M-step.

Executors run the forward-backward algorithm over their sequences and sum the expected counts, from which
``improved`` estimates the next model (Baum-Welch). Each time step is vectorized across sequences.
"""

import sys
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Prevent a state from collapsing onto a single value (e.g. from a stuck tracker), and avoid zero probabilities.
_MIN_VARIANCE = 1e-3
_PSEUDO_COUNT = 1e-6


def _get_indices_by_step(is_start: np.ndarray) -> list[np.ndarray]:
    """Group indices by time step: the first value of every sequence, then the second, and so on."""
    indices = np.arange(len(is_start))
    steps = indices - np.maximum.accumulate(indices * is_start)
    return np.split(
        np.argsort(steps, kind="stable"), np.cumsum(np.bincount(steps))[:-1]
    )


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Initial state probabilities (``opening``), transition matrix (``moves``) and per-state emission parameters.

    Methods take the concatenated ``values`` of many sequences, and an ``is_start`` mask marking where each begins.
    """

    opening: np.ndarray
    moves: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def _log_densities(self, values: np.ndarray) -> np.ndarray:
        return (
            -(
                (values[:, None] - self.means) ** 2 / self.variances
                + np.log(2 * np.pi * self.variances)
            )
            / 2
        )

    def expected_counts(self, values: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return a flat vector of the log-likelihood, value count and sufficient statistics for ``improved``."""
        log_densities, (first_step, *later_steps) = self._log_densities(
            values
        ), _get_indices_by_step(is_start)
        log_max = log_densities.max(axis=1, keepdims=True)
        densities = np.exp(log_densities - log_max)
        forward = np.empty(log_densities.shape)
        scales = np.empty(log_max.shape)
        for idx in (first_step, *later_steps):
            unscaled = densities[idx] * (
                self.opening if idx is first_step else forward[idx - 1] @ self.moves
            )
            scales[idx], forward[idx] = unscaled.sum(
                axis=1, keepdims=True
            ), _normalize_counts(unscaled)
        backward = np.ones(forward.shape)
        transition_counts = np.zeros(self.moves.shape)
        for idx in reversed(later_steps):
            weighted_backward = densities[idx] * backward[idx] / scales[idx]
            backward[idx - 1] = weighted_backward @ self.moves.T
            transition_counts += self.moves * (forward[idx - 1].T @ weighted_backward)
        posteriors = forward * backward
        totals = [(log_max + np.log(scales)).sum(), len(values)]
        moments = (values**power @ posteriors for power in range(3))
        return np.concatenate(
            [
                totals,
                posteriors[first_step].sum(axis=0),
                *moments,
                transition_counts.ravel(),
            ]
        )

    def improved(self, counts: np.ndarray) -> Self:
        """Re-estimate the model from the summed ``expected_counts`` (M-step). An unobserved state keeps its mean."""
        initial_counts, n, total, sum_sq, *transition_counts = counts[2:].reshape(
            -1, len(self.means)
        )
        n, total, sum_sq = (
            sums + _PSEUDO_COUNT * self.means**k
            for k, sums in enumerate((n, total, sum_sq))
        )
        probabilities = (
            _normalize_counts(np.array(part) + _PSEUDO_COUNT)
            for part in (initial_counts, transition_counts)
        )
        return HiddenMarkovModel(
            *probabilities,
            total / n,
            np.maximum(sum_sq / n - (total / n) ** 2, _MIN_VARIANCE)
        )

    def likeliest_states(self, values: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return each value's state on the most likely path through its sequence (Viterbi)."""
        scores, (first_step, *later_steps) = self._log_densities(
            values
        ), _get_indices_by_step(is_start)
        scores[first_step] += np.log(self.opening)
        backpointers = np.zeros(scores.shape, np.intp)
        for idx in later_steps:
            path_scores = scores[idx - 1][:, :, None] + np.log(self.moves)
            backpointers[idx] = path_scores.argmax(axis=1)
            scores[idx] += path_scores.max(axis=1)
        states = scores.argmax(axis=1)
        for idx in reversed(later_steps):
            states[idx - 1] = backpointers[idx, states[idx]]
        return states
