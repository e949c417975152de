"""Inter-item reliability as the intraclass correlation ICC(3,k), with support for missing scores.

Scores are modelled as a mean plus crossed, independent participant and item effects, fitted by
restricted maximum likelihood (REML). A participant's weight in that likelihood depends only on their
item count. A single pass that sums cross-products by item count therefore yields matrices whose
size depends only on the number of items. Confidence intervals follow Shrout and Fleiss (1979).
"""

import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from gazeframe.functions.distributions import f_quantile
from gazeframe.functions.quoting import identifier
from gazeframe.operators.reduction import as_matrix, sum_over_batches
from gazeframe.operators.tables import create_small_table
from gazeframe.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A residual sum of squares below this fraction of the scores' sum of squares is treated as rounding error.
_RESIDUAL_TOLERANCE = 1e-12

# Upper bound on a variance ratio's distance from the optimum after the grid search, relative to 1 + ratio.
_SEARCH_TOLERANCE = 1e-4


@dataclass(frozen=True)
class ReliabilityScope:
    """The item columns and SQL participant filter for one reliability estimate."""

    items: Sequence[str]
    participants: str = "true"


def _sum_by_item_count(scores: np.ndarray) -> np.ndarray:
    """Return C'C, then the sum of (C'1)(C'1)' per item count, flattened, where C = [item indicators, score]."""
    observed = np.isfinite(scores)
    values = np.nan_to_num(scores, posinf=0, neginf=0)
    cross_products = np.diag(np.append(observed.sum(axis=0), np.square(values).sum()))
    cross_products[-1, :-1] = cross_products[:-1, -1] = values.sum(axis=0)
    totals = np.column_stack([observed, values.sum(axis=1)])
    item_counts = observed.sum(axis=1)
    groups = (totals[item_counts == count] for count in range(1, scores.shape[1] + 1))
    return np.ravel([cross_products, *(group.T @ group for group in groups)])


def _minimise_by_grid_search(
    deviance: Callable[[np.ndarray], np.ndarray], n_searches: int
) -> np.ndarray:
    """Search for variance ratios on successively finer grids; ``deviance`` receives one row per search."""
    low = np.zeros(n_searches)
    high = np.full(n_searches, 28.0)
    for _ in range(11):
        grid, spacing = np.linspace(low, high, 29, axis=1, retstep=True)
        best = grid[np.arange(n_searches), deviance(np.expm1(grid)).argmin(axis=1)]
        low = np.maximum(best - spacing, 0)
        high = best + spacing
    return np.expm1(best)


def _refine_by_newton(
    deviance: Callable[[np.ndarray], complex], ratios: np.ndarray
) -> np.ndarray:
    """Refine near-optimal ratios by finding the root of the deviance's gradient with Newton's method.

    The deviance is so flat at its minimum that comparing values resolves only half the significant
    digits; the rest are rounding error. Complex-step differentiation gives the gradient to full precision.
    """
    unit_vectors = np.eye(len(ratios))

    def compute_gradient(point: np.ndarray) -> np.ndarray:
        return np.array(
            [deviance(point + 1e-30j * unit).imag * 1e30 for unit in unit_vectors]
        )

    for _ in range(4):
        gradient, max_step = compute_gradient(ratios), _SEARCH_TOLERANCE * (1 + ratios)
        hessian = np.array(
            [
                (compute_gradient(ratios + h * unit) - gradient) / h
                for h, unit in zip(max_step / 100, unit_vectors)
            ]
        )
        # Rounding error can leave a ratio slightly positive when its optimum is zero.
        is_free = (ratios > gradient / np.abs(hessian.diagonal()).clip(1e-12)) | (
            gradient < 0
        )
        new_ratios = is_free * np.maximum(
            ratios - np.linalg.pinv(hessian * np.outer(is_free, is_free)) @ gradient, 0
        )
        if (np.abs(new_ratios - ratios) > max_step).any():
            break
        ratios = new_ratios
    return ratios


def _estimate_crossed_variances(
    sums: np.ndarray, participants_by_count: np.ndarray
) -> tuple[float, float, float] | None:
    """Estimate the participant, item and residual variances, or return ``None`` if scores are exactly additive."""
    cross_products, sums_by_count = sums[0], sums[1:]
    item_counts = np.arange(1, len(sums))
    n_obs = participants_by_count @ item_counts

    within = cross_products - np.tensordot(1 / item_counts, sums_by_count, 1)
    item_effects = (
        np.linalg.pinv(within[:-1, :-1], 1e-12, hermitian=True) @ within[:-1, -1]
    )
    if (
        within[-1, -1] - within[-1, :-1] @ item_effects
        <= _RESIDUAL_TOLERANCE * cross_products[-1, -1]
    ):
        return None

    def optimise_item_ratio(ratios: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the minimum deviance and the corresponding item ratio for each participant ratio."""
        inflation = 1 + np.outer(ratios, item_counts)
        weighted = within + np.tensordot(
            1 / (item_counts * inflation), sums_by_count, 1
        )
        eigenvalues, eigenvectors = np.linalg.eigh(weighted[:, :-1, :-1])
        eigenvalues = np.maximum(eigenvalues, np.finfo(float).tiny)[:, None]
        rotated_ones = eigenvectors.sum(axis=1)[:, None]
        rotated_scores = np.einsum("nab,na->nb", eigenvectors, weighted[:, :-1, -1])[
            :, None
        ]

        def compute_deviance(item_ratios: np.ndarray) -> np.ndarray:
            shrinkage = 1 / (1 + item_ratios[..., None] * eigenvalues)
            xx = (rotated_ones**2 * eigenvalues * shrinkage).sum(-1)
            xy = (rotated_ones * rotated_scores * shrinkage).sum(-1)
            yy = weighted[:, -1:, -1] - item_ratios * (
                rotated_scores**2 * shrinkage
            ).sum(-1)
            residual_ss = yy - xy**2 / xx
            log_det = (
                (np.log(inflation) @ participants_by_count)[:, None]
                - np.log(shrinkage).sum(-1)
                + np.log(xx)
            )
            return log_det + (n_obs - 1) * np.log(
                np.where(residual_ss > 0, residual_ss, np.inf)
            )

        item_ratios = _minimise_by_grid_search(compute_deviance, len(ratios))[:, None]
        return compute_deviance(item_ratios), item_ratios

    def evaluate_fit(ratios: np.ndarray) -> tuple[complex, complex]:
        """Return the deviance and residual sum of squares for one pair of ratios, which may be complex."""
        inflation = 1 + ratios[0] * item_counts
        weighted = within + np.tensordot(
            1 / (item_counts * inflation), sums_by_count, 1
        )
        intercept_products = weighted[:-1].sum(axis=0)
        centred = (
            weighted
            - np.outer(intercept_products, intercept_products)
            / intercept_products[:-1].sum()
        )
        item_matrix = np.eye(len(centred) - 1) + ratios[1] * centred[:-1, :-1]
        residual_ss = centred[-1, -1] - ratios[1] * centred[-1, :-1] @ np.linalg.solve(
            item_matrix, centred[:-1, -1]
        )
        phase, log_abs_det = np.linalg.slogdet(item_matrix)
        log_det = (
            np.log(inflation) @ participants_by_count
            + np.log(intercept_products[:-1].sum() * phase)
            + log_abs_det
        )
        return log_det + (n_obs - 1) * np.log(residual_ss), residual_ss

    participant_ratio = _minimise_by_grid_search(
        lambda grid: optimise_item_ratio(grid[0])[0].T, 1
    )
    ratios = _refine_by_newton(
        lambda point: evaluate_fit(point)[0],
        np.append(participant_ratio, optimise_item_ratio(participant_ratio)[1]),
    )
    var_residual = float(evaluate_fit(ratios)[1] / (n_obs - 1))
    return *(ratios * var_residual).tolist(), var_residual


def _compute_reliability(sums: np.ndarray, confidence_level: float) -> dict[str, Any]:
    present = np.append(sums[0].diagonal()[:-1] > 0, True)
    sums = sums[:, present][:, :, present]
    participants_by_count = np.einsum("nkk->n", sums[1:, :-1, :-1]) / np.arange(
        1, len(sums)
    )
    n = round(participants_by_count.sum())
    k = int(present.sum()) - 1
    row: dict[str, Any] = {"n_participants": n, "n_items": k}
    if min(n, k) > 1 and (
        variances := _estimate_crossed_variances(sums, participants_by_count)
    ):
        var_participant, var_item, var_residual = variances
        f = 1 + k * var_participant / var_residual
        probability = (1 + confidence_level) / 2
        df_num = n - 1
        df_denom = (n - 1) * (k - 1)
        row.update(
            var_participant=var_participant,
            var_item=var_item,
            var_residual=var_residual,
            f=f,
        )
        row.update(
            icc=1 - 1 / f,
            ci_low=1 - f_quantile(probability, df_num, df_denom) / f,
            ci_high=1 - 1 / (f * f_quantile(probability, df_denom, df_num)),
        )
    return row


def compute_intraclass_correlations(
    scores: DataFrame,
    scopes: Mapping[str, ReliabilityScope],
    confidence_level: float = 0.90,
) -> DataFrame:
    """Compute the variance components, ICC(3,k) and its two-sided confidence interval for each scope.

    ``scores`` has one row per participant and one column per item. Participants and items with no
    scores are excluded. If there is no residual variance, only the counts are populated.
    """
    dims = {name: len(scope.items) + 1 for name, scope in scopes.items()}

    def score_array_sql(name: str, scope: ReliabilityScope) -> str:
        score_exprs = (
            f"IF({scope.participants}, double({identifier(item)}), NULL)"
            for item in scope.items
        )
        return f"array({', '.join(score_exprs)}) AS {identifier(name)}"

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        return np.concatenate(
            [_sum_by_item_count(as_matrix(batch[name])) for name in dims]
        )

    score_arrays = materialize(
        scores.selectExpr(*(score_array_sql(*scope) for scope in scopes.items()))
    )
    end_offsets = np.cumsum([dim**3 for dim in dims.values()])
    total = sum_over_batches(score_arrays, aggregate_batch)
    vectors = np.split(
        np.zeros(end_offsets[-1]) if total is None else total, end_offsets[:-1]
    )
    rows = (
        {
            "scope": name,
            **_compute_reliability(vector.reshape(dim, dim, dim), confidence_level),
        }
        for (name, dim), vector in zip(dims.items(), vectors, strict=True)
    )
    schema = """scope string, n_participants bigint, n_items bigint, var_participant double,
                var_item double, var_residual double, f double, icc double, ci_low double,
                ci_high double"""
    return create_small_table(scores.sparkSession, rows, schema)
