"""The Laplace approximation to a logistic mixed model's likelihood, as a sum over participants.

A participant has ``hits`` out of ``totals`` in each of a few cells, at the log-odds Xb + Zu. The independent
random effects u have variances v. Their conditional mode is parameterised as v * a, so that a variance may be zero.
With W the binomial weights at the mode and G = Z'WZ, the participant's contribution to the deviance is

    -2 log P(hits | log-odds) + a' diag(v) a + log det(I + G diag(v)).

Executors aggregate that value and its derivatives with ``CellBatch.sums``, and ``LaplaceApproximation``
evaluates the totals on the driver.
"""

import sys
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

from gazeframe.operators.likelihood import (
    NoMaximumError,
    compute_bounded_step,
    require_full_rank,
    get_boundary_starts,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_MODE_STEPS = 200

# Newton's method converges quadratically, so the error is negligible once the log-odds change by less than this.
_MODE_TOLERANCE = 1e-7

# Step size, in log-odds or relative to a variance, for finite differences of the analytic gradient.
_FINITE_DIFFERENCE_STEP = 1e-6


def _times(matrices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return (matrices @ vectors[..., None])[..., 0]


@dataclass(frozen=True)
class CellBatch:
    """Cell counts for a batch of participants, with the fixed-effect design ``x`` and random-effect design ``z``.

    Participants with fewer cells are zero-padded.
    """

    hits: np.ndarray
    totals: np.ndarray
    x: np.ndarray
    z: np.ndarray

    def _respond(
        self, log_odds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the residuals and binomial weights per cell, and G = Z'WZ per participant."""
        minority_prob = np.exp(-np.abs(log_odds))
        minority_prob /= 1 + minority_prob
        minority_count = self.totals * minority_prob
        residuals = np.where(
            log_odds < 0,
            self.hits - minority_count,
            self.hits - self.totals + minority_count,
        )
        weights = self.totals * minority_prob * (1 - minority_prob)
        return residuals, weights, self.z.mT @ (self.z * weights[..., None])

    def modes(
        self, coefficients: np.ndarray, variances: np.ndarray, initial_modes: np.ndarray
    ) -> np.ndarray:
        """Solve for each participant's scaled conditional mode a with Newton's method.

        Steps are damped just enough to guarantee that a logistic likelihood never decreases.
        """
        fixed_log_odds = self.x @ coefficients
        modes = initial_modes
        for _ in range(_MAX_MODE_STEPS):
            residuals, _, g = self._respond(
                fixed_log_odds + _times(self.z, variances * modes)
            )
            score = _times(self.z.mT, residuals) - modes
            step = np.linalg.solve(
                np.eye(len(variances)) + g * variances, score[..., None]
            )[..., 0]
            max_change = np.abs(_times(self.z, variances * step)).max(
                axis=1, keepdims=True, initial=1e-300
            )
            modes = modes + step * np.log1p(max_change) / max_change
            if not (max_change > _MODE_TOLERANCE).any():
                break
        return modes

    def _evaluate(
        self, point: np.ndarray, initial_modes: np.ndarray
    ) -> tuple[np.ndarray, float, np.ndarray, np.ndarray]:
        """Return the modes and the summed deviance, gradient and expected Hessian.

        ``point`` holds the coefficients followed by the variances.
        """
        coefficients, variances = np.split(point, [self.x.shape[2]])
        modes = self.modes(coefficients, variances, initial_modes)
        log_odds = self.x @ coefficients + _times(self.z, variances * modes)
        residuals, weights, g = self._respond(log_odds)
        inverse = np.linalg.inv(np.eye(len(variances)) + g * variances)
        covariance = variances[:, None] * inverse
        precision = inverse @ g
        log_loss = self.hits * np.logaddexp(0, -log_odds) + (
            self.totals - self.hits
        ) * np.logaddexp(0, log_odds)
        deviance = (
            2 * log_loss.sum()
            + (variances * modes**2).sum()
            - np.linalg.slogdet(inverse)[1].sum()
        )

        # Chain rule: the determinant depends on the log-odds through the weights, and the log-odds depend on the modes.
        log_det_grad = (
            -np.tanh(log_odds / 2)
            * weights
            * ((self.z @ covariance) * self.z).sum(axis=2)
        )
        mode_correction = _times(inverse, _times(self.z.mT, log_det_grad))
        log_odds_grad = (
            log_det_grad
            - 2 * residuals
            - weights * _times(self.z, variances * mode_correction)
        )
        variance_grad = precision.diagonal(axis1=1, axis2=2) + modes * (
            mode_correction - modes
        )
        gradient = np.concatenate(
            [np.tensordot(log_odds_grad, self.x, 2), variance_grad.sum(axis=0)]
        )

        weighted_x = self.x * weights[..., None]
        p = len(coefficients)
        zwx = self.z.mT @ weighted_x
        expected_hessian = np.zeros((len(point), len(point)))
        expected_hessian[:p, :p] = 2 * (
            self.x.mT @ weighted_x - zwx.mT @ covariance @ zwx
        ).sum(axis=0)
        expected_hessian[p:, p:] = (precision**2).sum(axis=0)
        return modes, deviance, gradient, expected_hessian

    def sums(self, point: np.ndarray, step_sizes: np.ndarray | None) -> np.ndarray:
        """Return the batch's partial sums as a flat vector.

        The observed Hessian is computed by finite differences if ``step_sizes`` is given, and is zero otherwise.
        """
        modes, deviance, gradient, expected_hessian = self._evaluate(
            point, np.zeros(self.z.shape[::2])
        )
        observed_hessian = np.zeros_like(expected_hessian)
        if step_sizes is not None:
            perturbed_gradients = np.array(
                [
                    self._evaluate(point + delta, modes)[2]
                    for delta in np.diag(step_sizes)
                ]
            )
            observed_hessian = (perturbed_gradients - gradient) / step_sizes[:, None]
        gram = (self.x.mT @ (self.x * self.totals[..., None])).sum(axis=0)
        parts = (
            self.totals.sum(),
            deviance,
            gradient,
            expected_hessian,
            observed_hessian,
            gram,
        )
        return np.concatenate([np.ravel(part) for part in parts])


def _get_sum_shapes(n_fixed: int, n_random: int) -> list[tuple[int, ...]]:
    n = n_fixed + n_random
    return [(), (), (n,), (n, n), (n, n), (n_fixed, n_fixed)]


def get_sums_length(n_fixed: int, n_random: int) -> int:
    """Return the length of the vector produced by ``CellBatch.sums``."""
    return sum(int(np.prod(shape)) for shape in _get_sum_shapes(n_fixed, n_random))


def _is_positive_definite(hessian: np.ndarray) -> bool:
    if not (hessian.diagonal() > 0).all():
        return False
    scales = np.sqrt(hessian.diagonal())
    return bool(np.linalg.eigvalsh(hessian / np.outer(scales, scales))[0] > 1e-11)


class LaplaceApproximation:
    """The deviance, without binomial coefficients, and its derivatives at a ``point`` of coefficients and variances."""

    def __init__(self, sums: np.ndarray, point: np.ndarray, n_fixed: int) -> None:
        if not np.isfinite(sums).all():
            raise NoMaximumError("the data hold numbers too large to square")
        shapes = _get_sum_shapes(n_fixed, len(point) - n_fixed)
        parts = np.split(
            sums, np.cumsum([int(np.prod(shape)) for shape in shapes])[:-1]
        )
        (
            total_count,
            deviance,
            self._gradient,
            self._expected,
            observed_hessian,
            gram,
        ) = map(np.reshape, parts, shapes)
        require_full_rank(gram)
        self.point, self.deviance = point, float(deviance)
        self.coefficients, self.variances = np.split(point, [n_fixed])
        self._design = gram / total_count
        # Exclude a variance from the Newton step if it is zero and its gradient keeps it at that bound.
        is_free = np.append(
            np.ones(n_fixed, bool),
            (self.variances > 0) | (self._gradient[n_fixed:] < 0),
        )
        self._observed = (
            (observed_hessian + observed_hessian.T) / 2 * np.outer(is_free, is_free)
        )
        self.is_peaked = _is_positive_definite(self._observed[np.ix_(is_free, is_free)])

    @property
    def nudges(self) -> np.ndarray:
        """Finite-difference step sizes, scaled to each parameter's units."""
        return _FINITE_DIFFERENCE_STEP * np.append(
            1 / np.sqrt(self._design.diagonal()), self.variances + 1e-2
        )

    def propose(self) -> tuple[np.ndarray, float]:
        """Return a step that keeps the variances non-negative, and the predicted decrease in deviance.

        Uses Newton's method if the observed Hessian is available and positive definite, and Fisher scoring otherwise.
        """
        hessian = self._observed if self.is_peaked else self._expected
        p = len(self.coefficients)
        scaled_grad, coupling = (
            np.linalg.solve(hessian[:p, :p], rhs)
            for rhs in (self._gradient[:p], hessian[:p, p:])
        )
        reduced_grad = self._gradient[p:] - hessian[p:, :p] @ scaled_grad
        reduced_hessian = hessian[p:, p:] - hessian[p:, :p] @ coupling
        variance_step = compute_bounded_step(
            reduced_grad, reduced_hessian, self.variances
        )
        step = np.append(-scaled_grad - coupling @ variance_step, variance_step)
        return step, float(-self._gradient @ step / 2)

    def length(self, step: np.ndarray) -> float:
        """Return the step size: the larger of the RMS change in log-odds and the maximum relative variance change."""
        coef_step, variance_step = np.split(step, [len(self.coefficients)])
        return float(
            max(
                np.sqrt(abs(coef_step @ self._design @ coef_step)),
                *np.abs(variance_step) / (1 + self.variances)
            )
        )

    def rival_starts(self) -> list[np.ndarray]:
        """Return restart points with one, or all, of the variances that are not clearly positive set to zero."""
        p = len(self.coefficients)
        return [
            np.append(self.coefficients, start)
            for start in get_boundary_starts(self.variances, self._expected[p:, p:])
        ]

    @property
    def standard_errors(self) -> np.ndarray:
        """The coefficients' standard errors from the observed Hessian, with the variances held fixed."""
        p = len(self.coefficients)
        return np.sqrt(2 * np.linalg.inv(self._observed[:p, :p]).diagonal())
