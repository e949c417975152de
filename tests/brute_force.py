"""Brute-force reference implementations of the statistics, sharing no code or algorithms with the library."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(400)


def _integrate(func: Callable, low: float, high: float) -> float:
    return (
        float(_WEIGHTS @ func(low + (high - low) * (_NODES + 1) / 2)) * (high - low) / 2
    )


def f_tail(f: float, df1: float, df2: float) -> float:
    """Return the upper-tail probability by integrating the F density over the angle atan(sqrt(f * df1 / df2))."""
    log_normalizer = (
        math.lgamma((df1 + df2) / 2) - math.lgamma(df1 / 2) - math.lgamma(df2 / 2)
    )

    def density(angle):
        return 2 * np.exp(
            log_normalizer
            + (df1 - 1) * np.log(np.sin(angle))
            + (df2 - 1) * np.log(np.cos(angle))
        )

    return _integrate(density, math.atan(math.sqrt(f * df1 / df2)), math.pi / 2)


def t_tail(t: float, df: float) -> float:
    return f_tail(t * t, 1, df)


def f_quantile(probability: float, df1: float, df2: float) -> float:
    low, high = 0.0, 1000.0
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if f_tail(mid, df1, df2) > 1 - probability else (low, mid)
        )
    return low


def chi_squared_tail(x: float, df: int) -> float:
    normalizer = 2 ** (df / 2 - 1) * math.gamma(df / 2)
    start = math.sqrt(x)
    return _integrate(
        lambda r: r ** (df - 1) * np.exp(-r * r / 2) / normalizer, start, start + 12
    )


def _build_t_test_result(
    estimate: float, se: float, df: float, mu: float = 0.0
) -> dict:
    t = (estimate - mu) / se
    margin_of_error = math.sqrt(f_quantile(0.95, 1, df)) * se
    result = {"estimate": estimate, "t": t, "df": df, "p": t_tail(t, df)}
    return result | {
        "ci_low": estimate - margin_of_error,
        "ci_high": estimate + margin_of_error,
    }


def one_sample_t_test(values, mu: float = 0.0) -> dict:
    n = len(values)
    return _build_t_test_result(
        np.mean(values), np.std(values, ddof=1) / math.sqrt(n), n - 1, mu
    )


def welch_t_test(sample_a, sample_b) -> dict:
    a, b = (np.var(values, ddof=1) / len(values) for values in (sample_a, sample_b))
    df = (a + b) ** 2 / (a * a / (len(sample_a) - 1) + b * b / (len(sample_b) - 1))
    return _build_t_test_result(
        np.mean(sample_a) - np.mean(sample_b), math.sqrt(a + b), df
    )


def least_squares(y, *predictors) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the OLS coefficients (intercept first), their covariance and the residual sum of squares."""
    x = np.column_stack([np.ones(len(y)), *predictors]).astype(float)
    coefficients = np.linalg.lstsq(x, y)[0]
    rss = float(np.square(y - x @ coefficients).sum())
    return coefficients, np.linalg.pinv(x.T @ x) * rss / (len(y) - x.shape[1]), rss


def _numerical_gradient(
    func: Callable, point: np.ndarray, step: float = 1e-3
) -> np.ndarray:
    shifts = np.eye(len(point)) * step
    return np.array([(func(point + h) - func(point - h)) / (2 * step) for h in shifts])


@dataclass
class DenseMixedModel:
    """A linear mixed model evaluated with each group's full covariance matrix.

    ``variances`` always lists the random-effect variances followed by the residual variance.
    """

    x: np.ndarray
    z: np.ndarray
    y: np.ndarray
    groups: np.ndarray

    @cached_property
    def _members(self) -> dict:
        return {
            group: np.flatnonzero(self.groups == group)
            for group in np.unique(self.groups)
        }

    def _covariances(self, variances):
        for group, rows in self._members.items():
            z = self.z[rows]
            yield group, rows, z * variances[:-1] @ z.T + variances[-1] * np.eye(len(z))

    def solve(self, variances) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the deviance, the fixed-effect coefficients and their variances."""
        log_det, cross_products = 0.0, 0.0
        for _, rows, covariance in self._covariances(variances):
            augmented = np.column_stack([self.x[rows], self.y[rows]])
            log_det += 2 * np.log(np.linalg.cholesky(covariance).diagonal()).sum()
            cross_products += augmented.T @ np.linalg.solve(covariance, augmented)
        beta_covariance = np.linalg.inv(cross_products[:-1, :-1])
        beta = beta_covariance @ cross_products[:-1, -1]
        weighted_rss = cross_products[-1, -1] - beta @ cross_products[:-1, -1]
        return (
            log_det + weighted_rss + len(self.y) * math.log(2 * math.pi),
            beta,
            beta_covariance.diagonal(),
        )

    def effects(self, variances) -> dict:
        """Return the conditional means of the random effects for each group."""
        residuals = self.y - self.x @ self.solve(variances)[1]
        return {
            group: variances[:-1]
            * (self.z[rows].T @ np.linalg.solve(covariance, residuals[rows]))
            for group, rows, covariance in self._covariances(variances)
        }

    def is_optimal(self, variances) -> bool:
        """Return True if no small perturbation of a single variance lowers the deviance."""
        baseline = self.solve(variances)[0]
        steps = np.diag(np.maximum(variances * 1e-3, 1e-7))
        perturbed = (
            point
            for h in steps
            for point in (variances + h, variances - h)
            if min(point) >= 0
        )
        return all(self.solve(point)[0] > baseline - 1e-9 for point in perturbed)

    def satterthwaite(self, variances) -> np.ndarray:
        """Return Satterthwaite degrees of freedom, using numerical derivatives with respect to the log variances."""
        log_vars = np.log(variances)
        hessian = _numerical_gradient(
            lambda p: _numerical_gradient(lambda q: self.solve(np.exp(q))[0], p),
            log_vars,
        )
        jacobian = _numerical_gradient(
            lambda p: np.log(self.solve(np.exp(p))[2]), log_vars
        )
        return 1 / np.einsum("aj,ab,bj->j", jacobian, np.linalg.inv(hessian), jacobian)


def crossed_deviance(scores: np.ndarray, variances) -> float:
    """Return the REML deviance for the participant, item and residual variances, up to a constant."""
    participant_idx, item_idx = np.nonzero(~np.isnan(scores))
    y = scores[participant_idx, item_idx]
    covariance = (
        variances[0] * np.equal.outer(participant_idx, participant_idx)
        + variances[1] * np.equal.outer(item_idx, item_idx)
        + variances[2] * np.eye(len(y))
    )
    precision = np.linalg.inv(covariance)
    residuals = y - (precision @ y).sum() / precision.sum()
    return (
        np.linalg.slogdet(covariance)[1]
        + math.log(precision.sum())
        + residuals @ precision @ residuals
    )


def is_crossed_optimum(scores: np.ndarray, variances) -> bool:
    variances = np.asarray(variances)
    baseline = crossed_deviance(scores, variances)
    steps = np.diag(np.maximum(variances * 1e-3, 1e-7))
    perturbed = (
        point
        for h in steps
        for point in (variances + h, variances - h)
        if min(point) >= 0
    )
    return all(crossed_deviance(scores, point) > baseline - 1e-9 for point in perturbed)


def design_matrix(pdf, terms) -> np.ndarray:
    """Build a design matrix with one column per model term from a pandas DataFrame."""
    columns = (
        pdf.assign(intercept=1.0)[term.split(":")].prod(axis=1, skipna=False)
        for term in terms
    )
    return np.column_stack([*columns]).astype(float)


def _sum_by_group(values: np.ndarray, group_codes: np.ndarray) -> np.ndarray:
    sums = [
        np.bincount(group_codes, column) for column in values.reshape(len(values), -1).T
    ]
    return np.transpose(sums).reshape(-1, *values.shape[1:])


def fit_mixed_model_em(
    x: np.ndarray, z: np.ndarray, y: np.ndarray, groups
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum-likelihood coefficients and their variances, fitted by expectation-maximisation (EM)."""
    augmented = np.column_stack([x, y])
    group_codes = groups.factorize()[0]
    zz, zc = (
        _sum_by_group(z[..., None] * matrix[:, None], group_codes)
        for matrix in (z, augmented)
    )
    cc = augmented.T @ augmented
    variances = np.full(z.shape[1], 0.01)
    residual_var = y.var()
    for _ in range(150):
        posterior = np.linalg.inv(zz + np.diag(residual_var / variances))
        weighted = cc - (zc.mT @ posterior @ zc).sum(axis=0)
        residual_coefs = np.append(
            -np.linalg.solve(weighted[:-1, :-1], weighted[:-1, -1]), 1
        )
        variances = (
            (posterior @ zc @ residual_coefs) ** 2
            + residual_var * posterior.diagonal(0, 1, 2)
        ).mean(axis=0)
        residual_var = residual_coefs @ weighted @ residual_coefs / len(y)
    return (
        -residual_coefs[:-1],
        residual_var * np.linalg.inv(weighted[:-1, :-1]).diagonal(),
    )


class DenseBinomialModel:
    """A logistic mixed model evaluated on the original rows, with random effects scaled to unit variance."""

    def __init__(self, x: np.ndarray, z: np.ndarray, successes, totals, groups) -> None:
        self.x = x
        self.z = z
        self.members = groups.factorize()[0]
        self.hits = successes.to_numpy()
        self.totals = totals.to_numpy()
        self.constant = sum(
            math.log(math.comb(n, k)) for n, k in zip(totals, successes)
        )
        self.modes = np.zeros((self.members.max() + 1, z.shape[1]))

    def deviance(self, beta: np.ndarray, variances: np.ndarray) -> float:
        z, modes = self.z * np.sqrt(variances), self.modes
        for _ in range(500):
            log_odds = self.x @ beta + (z * modes[self.members]).sum(axis=1)
            probability = 1 / (1 + np.exp(-log_odds))
            weighted = z * (self.totals * probability * (1 - probability))[:, None]
            hessian = np.eye(len(variances)) + _sum_by_group(
                weighted[..., None] * z[:, None], self.members
            )
            gradient = (
                _sum_by_group(
                    z * (self.hits - self.totals * probability)[:, None], self.members
                )
                - modes
            )
            step = np.linalg.solve(hessian, gradient[..., None])[..., 0]
            if np.abs(step).max() < 1e-13:
                break
            modes += step / np.maximum(np.abs(step) @ np.sqrt(variances), 1)[:, None]
        log_likelihood = self.constant + math.fsum(
            self.hits * log_odds - self.totals * np.logaddexp(0, log_odds)
        )
        return (
            -2 * log_likelihood
            + np.square(modes).sum()
            + np.linalg.slogdet(hessian)[1].sum()
        )

    def newton_step(
        self, beta: np.ndarray, variances: np.ndarray, scales: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the Newton step for the coefficients and their standard errors, in units of ``scales``."""
        step_size = 1e-3
        shifts = step_size * np.eye(len(beta))

        def deviance_delta(shift: np.ndarray) -> float:
            return self.deviance(beta + scales * shift, variances) - baseline

        baseline = self.deviance(beta, variances)
        hessian_upper = np.zeros(shifts.shape)
        forward, backward = (
            np.array([deviance_delta(sign * shift) for shift in shifts])
            for sign in (1, -1)
        )
        for i, j in zip(*np.triu_indices(len(beta), 1)):
            joint_delta = deviance_delta(shifts[i] + shifts[j]) + deviance_delta(
                -shifts[i] - shifts[j]
            )
            hessian_upper[i, j] = (joint_delta - (forward + backward)[[i, j]].sum()) / 2
        inverse_hessian = (
            np.linalg.inv(hessian_upper + hessian_upper.T + np.diag(forward + backward))
            * step_size**2
        )
        return inverse_hessian @ (backward - forward) / (2 * step_size), np.sqrt(
            2 * inverse_hessian.diagonal()
        )
