"""The likelihood of a linear mixed model, split into a sum over participants and a small driver-side computation.

For one participant, y = Xb + Zu + e. The residuals e have variance s, and the independent random
effects u have variances s * ratios, so y has covariance sH with H = I + Z diag(ratios) Z'.
With C = [X y], the deviance and its first two derivatives depend on the data only through sums
over participants of a few matrices like C'H^-1 C (Bates et al. 2015, J. Stat. Softw. 67(1)).
Executors aggregate these with ``compute_participant_sums``, and ``ProfiledLikelihood`` evaluates the totals.
"""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Fractions of a sum of squares below these thresholds are treated as rounding error.
_COLLINEARITY_TOLERANCE = 1e-11
_RESIDUAL_TOLERANCE = 1e-12

# Switch from Fisher scoring to Newton's method once the relative change in the variances is below this.
_NEWTON_RANGE = 0.3

# A variance at least this many standard errors above zero does not need a restart from zero.
_CLEARLY_POSITIVE_Z = 4


class NoMaximumError(ArithmeticError):
    """Raised when the fixed terms are collinear or the model leaves no residual variance."""


def project(zz: np.ndarray, zc: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Compute Z'H^-1 C for a batch of participants from their Z'Z and Z'C."""
    return np.linalg.solve(np.eye(len(ratios)) + zz * ratios, zc)


def compute_participant_sums(
    zz: np.ndarray, zc: np.ndarray, cc: np.ndarray, ratios: np.ndarray
) -> np.ndarray:
    """Return the likelihood's partial sums for a batch of participants as a flat vector."""
    n, q, m = zc.shape
    zhz, zhc = np.split(
        project(zz, np.concatenate([zz, zc], axis=2), ratios), [q], axis=2
    )
    parts = (
        np.linalg.slogdet(np.eye(q) + zz * ratios)[1].sum(),
        np.einsum("nkk->k", zhz),
        (zhz * zhz).sum(axis=0),
        cc,
        cc - (zc * ratios[:, None]).reshape(n * q, m).T @ zhc.reshape(n * q, m),
        [zhc[:, k].T @ zhc[:, k] for k in range(q)],
        [
            [(zhc[:, k] * zhz[:, k, j, None]).T @ zhc[:, j] for j in range(q)]
            for k in range(q)
        ],
    )
    return np.concatenate([np.ravel(part) for part in parts])


def _get_sum_shapes(q: int, m: int) -> list[tuple[int, ...]]:
    return [(), (q,), (q, q), (m, m), (m, m), (q, m, m), (q, q, m, m)]


def get_sums_length(n_random: int, n_fixed: int) -> int:
    """Return the length of the vector produced by ``compute_participant_sums``."""
    return sum(int(np.prod(shape)) for shape in _get_sum_shapes(n_random, n_fixed + 1))


def compute_bounded_step(
    gradient: np.ndarray, hessian: np.ndarray, ratios: np.ndarray
) -> np.ndarray:
    """Minimise a quadratic model of the deviance by coordinate descent, keeping the ratios non-negative."""
    step = np.zeros_like(ratios)
    for _ in range(200):
        previous_step = step.copy()
        for k in np.flatnonzero(hessian.diagonal() > 0):
            step[k] = max(
                step[k] - (gradient[k] + hessian[k] @ step) / hessian[k, k], -ratios[k]
            )
        if np.abs(step - previous_step).max() <= 1e-10 * np.abs(step).max():
            break
    return step


def require_full_rank(gram: np.ndarray) -> None:
    """Raise ``NoMaximumError`` unless the Gram matrix of the fixed terms has full rank."""
    norms = np.sqrt(gram.diagonal())
    if not norms.all():
        raise NoMaximumError("a fixed term is zero on all rows")
    if np.linalg.eigvalsh(gram / np.outer(norms, norms))[0] < _COLLINEARITY_TOLERANCE:
        raise NoMaximumError("the fixed terms are collinear")


def get_boundary_starts(ratios: np.ndarray, hessian: np.ndarray) -> list[np.ndarray]:
    """Return restart points that zero one, or all, of the ratios that are not clearly positive given the Hessian."""
    is_near_zero = (ratios > 0) & (
        ratios**2 * hessian.diagonal() / 2 < _CLEARLY_POSITIVE_Z**2
    )
    masks = list(np.diag(is_near_zero)[is_near_zero]) + [is_near_zero] * bool(
        is_near_zero.sum() > 1
    )
    return [np.where(mask, 0.0, ratios) for mask in masks]


class ProfiledLikelihood:
    """The deviance at given variance ratios, minimised over coefficients and residual variance."""

    def __init__(
        self, sums: np.ndarray, ratios: np.ndarray, n_fixed: int, n_obs: int
    ) -> None:
        if not np.isfinite(sums).all():
            raise NoMaximumError("the data hold numbers too large to square")
        shapes = _get_sum_shapes(len(ratios), n_fixed + 1)
        parts = np.split(
            sums, np.cumsum([int(np.prod(shape)) for shape in shapes])[:-1]
        )
        log_det, traces, squares, gram, weighted_gram, first_order, second_order = map(
            np.reshape, parts, shapes
        )

        require_full_rank(gram[:-1, :-1])
        self._information = weighted_gram[:-1, :-1]
        self._inverse = np.linalg.inv(weighted_gram[:-1, :-1])
        self.coefficients = self._inverse @ weighted_gram[:-1, -1]
        residual_coefs = np.append(-self.coefficients, 1)
        rss = residual_coefs @ weighted_gram @ residual_coefs
        if rss <= _RESIDUAL_TOLERANCE * gram[-1, -1]:
            raise NoMaximumError("the model fits the rows exactly")

        self.ratios, self.n_obs = ratios, n_obs
        self.residual_variance = variance = rss / n_obs
        self.deviance = float(log_det + n_obs * (1 + np.log(2 * np.pi * variance)))

        cross_terms = first_order @ residual_coefs
        half_rss_hessian = (
            second_order @ residual_coefs @ residual_coefs
            - cross_terms[:, :-1] @ self._inverse @ cross_terms[:, :-1].T
        )
        self._first = first_order[:, :-1, :-1]
        self._traces = traces
        self._gains = cross_terms @ residual_coefs / variance
        self._gradient = traces - self._gains
        self._observed = (
            2 * half_rss_hessian / variance
            - squares
            - np.outer(self._gains, self._gains) / n_obs
        )
        self._expected = squares - np.outer(traces, traces) / n_obs

    def propose(self) -> tuple[np.ndarray, float]:
        """Return updated variance ratios and the predicted decrease in deviance."""
        gradient = self._gradient
        expected_hessian = self._expected
        # Fisher scoring updates the variances, so the step in the ratios scales up when the residual variance falls.
        step = compute_bounded_step(gradient, expected_hessian, self.ratios)
        step_scale = 1 / max(1 - self._traces @ step / self.n_obs, 1e-3)
        step = compute_bounded_step(
            gradient * step_scale, expected_hessian, self.ratios
        )

        is_free = (self.ratios > 0) | (gradient < 0)
        in_newton_range = np.all(
            np.abs(step) * expected_hessian.diagonal() <= _NEWTON_RANGE * self._traces
        )
        if in_newton_range and np.all(
            np.linalg.eigvalsh(self._observed[np.ix_(is_free, is_free)]) > 0
        ):
            step = compute_bounded_step(
                gradient, self._observed * np.outer(is_free, is_free), self.ratios
            )
        return self.ratios + step, float(-gradient @ step / 2)

    def rival_starts(self) -> list[np.ndarray]:
        """Return restart points with one, or all, of the ratios that are not clearly positive set to zero."""
        return get_boundary_starts(self.ratios, self._expected)

    @property
    def standard_errors(self) -> np.ndarray:
        """The coefficients' generalised least-squares standard errors."""
        return np.sqrt(self.residual_variance * self._inverse.diagonal())

    def influence(self, zz: np.ndarray, zc: np.ndarray, cc: np.ndarray) -> np.ndarray:
        """Return the leave-one-out coefficient, DFBETAS and Cook's distance per participant and term for a batch."""
        weighted_gram = cc - (zc * self.ratios[:, None]).mT @ project(
            zz, zc, self.ratios
        )
        loo_information = self._information - weighted_gram[:, :-1, :-1]
        norms = np.sqrt(self._information.diagonal())
        is_full_rank = (
            np.linalg.eigvalsh(loo_information / np.outer(norms, norms))[:, 0]
            >= _COLLINEARITY_TOLERANCE
        )
        scores = weighted_gram[:, :-1] @ np.append(-self.coefficients, 1)
        dfbeta = np.full(loo_information.shape[:2], np.nan)
        dfbeta[is_full_rank] = np.linalg.solve(
            loo_information[is_full_rank], scores[is_full_rank, :, None]
        )[..., 0]
        cooks_distances = (dfbeta @ self._information * dfbeta).mean(
            axis=1, keepdims=True
        ) / self.residual_variance
        return np.array(
            np.broadcast_arrays(
                self.coefficients - dfbeta,
                dfbeta / self.standard_errors,
                cooks_distances,
            )
        )

    @property
    def degrees_of_freedom(self) -> np.ndarray:
        """Satterthwaite degrees of freedom per coefficient, from the observed Hessian.

        A variance of zero is treated as known (Kuznetsova et al. 2017, J. Stat. Softw. 82(13)).
        """
        is_free = self.ratios > 0
        variance_grad = np.einsum(
            "ja,kab,bj->jk", self._inverse, self._first[is_free], self._inverse
        )
        log_variance_grad = (
            variance_grad / self._inverse.diagonal()[:, None]
            - self._gains[is_free] / self.n_obs
        )
        inverse_hessian = np.linalg.pinv(
            self._observed[np.ix_(is_free, is_free)], hermitian=True
        )
        uncertainty = np.einsum(
            "jk,kl,jl->j", log_variance_grad, inverse_hessian, log_variance_grad
        )
        return 1 / (np.maximum(uncertainty, 0) + 1 / self.n_obs)
