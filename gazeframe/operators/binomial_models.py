"""Logistic mixed models for binomial counts, with independent random effects per participant.

Rows with equal values in all model columns have the same log-odds, so their counts can be summed into one *cell*.
The observations are therefore scanned once and materialized as one row of cells per participant, whose size is
bounded by the design rather than the number of trials. Each optimiser iteration is a Spark job over that table,
which finds every participant's conditional modes for all models at once and returns only parameter-sized sums.
"""

import logging
import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from gazeframe.functions.numbers import log_choose_sql
from gazeframe.functions.quoting import sql_identifiers
from gazeframe.operators.groups import repartition_if_large
from gazeframe.operators.laplace import LaplaceApproximation, CellBatch, get_sums_length
from gazeframe.operators.likelihood import NoMaximumError
from gazeframe.operators.mixed_models import MixedModel, factors
from gazeframe.operators.reduction import sum_over_batches
from gazeframe.operators.tables import derive, summarize
from gazeframe.sources.scratch import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

MAX_ITERATIONS = 100

# Step sizes are measured by ``LaplaceApproximation.length`` and clipped to the maximum. Below the Newton threshold,
# the observed Hessian is worth its cost. A fit stops once both the step and the deviance gain are within tolerance.
_MAX_STEP_SIZE = 4.0
_NEWTON_STEP_THRESHOLD = 0.2
_STEP_TOLERANCE = 1e-5
_DEVIANCE_TOLERANCE = 1e-6

# If the curvature of the deviance along a step is below this, the estimates are diverging to infinity.
_FLAT_CURVATURE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class BinomialFit:
    """A fitted model. ``optimum`` is ``None`` unless the likelihood has a unique finite maximum."""

    model: MixedModel
    n_obs: int
    log_choices: float
    optimum: LaplaceApproximation | None = None

    @property
    def converged(self) -> bool:
        return self.optimum is not None

    @property
    def deviance(self) -> float | None:
        """Minus twice the log-likelihood, including every row's binomial coefficient."""
        return self.optimum.deviance - 2 * self.log_choices if self.optimum else None


class _Candidate(NamedTuple):
    """A parameter vector to evaluate, with optional finite-difference steps (``nudges``) for the observed Hessian."""

    model: MixedModel
    point: np.ndarray
    nudges: np.ndarray | None = None


class _ParticipantBatch:
    """Named arrays with one row per participant. Covariates have one column; cell fields have one per cell."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        n_cells = batch["cells"].value_lengths().to_numpy()
        cells = batch["cells"].flatten()
        self._is_cell = np.arange(n_cells.max()) < n_cells[:, None]
        scalars = batch.drop_columns(["cells"])
        self._values = {
            name: scalars[name].to_numpy(False)[:, None]
            for name in scalars.column_names
        }
        for field, values in zip(cells.type, cells.flatten(), strict=True):
            self._values[field.name] = np.zeros(self._is_cell.shape)
            self._values[field.name][self._is_cell] = values

    def sums(self, candidate: _Candidate) -> np.ndarray:
        """Sum the row counts, log binomial coefficients and likelihood terms over participants with complete data."""
        is_complete = np.isfinite(
            sum((self._values[name] for name in candidate.model.columns), self._is_cell)
        ).all(axis=1)
        values = {name: array[is_complete] for name, array in self._values.items()}
        is_cell = self._is_cell[is_complete] * 1.0
        x, z = (
            np.stack(
                [
                    math.prod((values[name] for name in factors(term)), start=is_cell)
                    for term in terms
                ],
                axis=2,
            )
            for terms in (candidate.model.fixed, candidate.model.random)
        )
        sums = CellBatch(values["_hits"], values["_total"], x, z).sums(
            candidate.point, candidate.nudges
        )
        return np.concatenate(
            [[values["_n_obs"].sum(), values["_log_choices"].sum()], sums]
        )


class BinomialModelFitter:
    """Fits a family of models to the SQL counts ``successes`` out of ``total``, using the Laplace approximation.

    ``participants`` has one row per ``keys`` and holds the covariates. All other model columns come from
    ``observations`` and must be low-cardinality design variables. An observation with a total of 0, or with
    NULL in a design variable of any of the ``models``, is excluded from all of them. ``n_rows`` is the number
    of observations; if given, it determines how many partitions are used to aggregate them.
    """

    def __init__(
        self,
        observations: DataFrame,
        participants: DataFrame,
        keys: Sequence[str],
        successes: str,
        total: str,
        models: Sequence[MixedModel],
        n_rows: int = 0,
    ) -> None:
        columns = frozenset().union(*(model.columns for model in models))
        covariates = sorted(columns & {*participants.columns})
        design_columns = sorted(columns - {*participants.columns})
        counts = observations.selectExpr(
            *keys, *design_columns, f"{successes} AS _hits", f"{total} AS _total"
        )
        valid_counts = counts.dropna(subset=[*design_columns, "_hits"]).filter(
            "_total > 0"
        )
        # Partition by a hash: Spark normalises floating-point grouping keys, so it wouldn't reuse a shuffle on them.
        hashed = derive(
            valid_counts, _cell=f"hash({sql_identifiers([*keys, *design_columns])})"
        )
        cells = summarize(
            repartition_if_large(hashed, ["_cell"], n_rows),
            ["_cell", *keys, *design_columns],
            _n_obs="count(*)",
            _log_choices=f"sum({log_choose_sql('_total', '_hits')})",
            _hits="sum(_hits)",
            _total="sum(_total)",
        )
        participant_cells = summarize(
            repartition_if_large(cells, keys, n_rows),
            keys,
            _n_obs="sum(_n_obs)",
            _log_choices="sum(_log_choices)",
            cells=f"collect_list(struct({sql_identifiers([*design_columns, '_hits', '_total'])}))",
        )
        cast_exprs = (
            f"double({name}) AS {name}"
            for name in ("_n_obs", "_log_choices", *covariates)
        )
        self._table = materialize(
            participant_cells.join(participants, list(keys)).selectExpr(
                "cells", *cast_exprs
            )
        )

    def _evaluate(self, candidates: Sequence[_Candidate]) -> Iterator[BinomialFit]:
        """Evaluate all candidates in a single pass over the participants."""

        def compute_batch_sums(batch: pa.RecordBatch) -> np.ndarray:
            return np.concatenate([*map(_ParticipantBatch(batch).sums, candidates)])

        ends = np.cumsum(
            [
                2 + get_sums_length(len(c.model.fixed), len(c.model.random))
                for c in candidates
            ]
        )
        total = sum_over_batches(self._table, compute_batch_sums)
        vectors = np.split(np.zeros(ends[-1]) if total is None else total, ends[:-1])
        for (model, point, _), vector in zip(candidates, vectors, strict=True):
            fit_args = (model, int(vector[0]), float(vector[1]))
            try:
                yield BinomialFit(
                    *fit_args, LaplaceApproximation(vector[2:], point, len(model.fixed))
                )
            except NoMaximumError as error:
                yield _make_failed_fit(BinomialFit(*fit_args), error)

    def _descend(self, starts: Sequence[_Candidate]) -> list[BinomialFit]:
        """Minimise the deviance from each starting point, halving any step that increases it."""
        best: dict[int, BinomialFit] = {}
        pending = dict(enumerate(starts))
        for _ in range(MAX_ITERATIONS):
            if not pending:
                break
            evaluated, pending = (
                zip(
                    pending.items(), self._evaluate(list(pending.values())), strict=True
                ),
                {},
            )
            for (run_id, candidate), fit in evaluated:
                previous = best.get(run_id)
                if previous and fit.optimum and _is_lower_deviance(previous, fit):
                    pending[run_id] = candidate._replace(
                        point=(candidate.point + previous.optimum.point) / 2
                    )
                    continue
                try:
                    best[run_id], next_candidate = (
                        fit,
                        fit.optimum and _propose_next_candidate(fit, candidate),
                    )
                except (NoMaximumError, np.linalg.LinAlgError) as error:
                    best[run_id], next_candidate = _make_failed_fit(fit, error), None
                if next_candidate:
                    pending[run_id] = next_candidate
        return [
            (
                _make_failed_fit(fit, "the search does not end")
                if run_id in pending
                else fit
            )
            for run_id, fit in best.items()
        ]

    def fit(self, models: Sequence[MixedModel]) -> dict[MixedModel, BinomialFit]:
        """Fit the models by maximum likelihood in shared passes. A failed fit doesn't stop the others.

        If the data cannot rule out a zero variance, the optimisation is restarted from that boundary.
        """
        starts = [
            _Candidate(m, np.append(np.zeros(len(m.fixed)), np.ones(len(m.random))))
            for m in dict.fromkeys(models)
        ]
        best = {fit.model: fit for fit in self._descend(starts)}
        converged = [fit for fit in best.values() if fit.optimum]
        for refit in self._descend(
            [
                _Candidate(f.model, point)
                for f in converged
                for point in f.optimum.rival_starts()
            ]
        ):
            if refit.optimum and _is_lower_deviance(refit, best[refit.model]):
                best[refit.model] = refit
        return best


def _is_lower_deviance(fit: BinomialFit, other: BinomialFit) -> bool:
    """Return whether ``fit`` has a lower deviance than ``other`` by more than the rounding error of their sums."""
    return fit.optimum.deviance < other.optimum.deviance * (1 - 1e-12)


def _make_failed_fit(fit: BinomialFit, reason: object) -> BinomialFit:
    log.warning("cannot fit %s: %s", " + ".join(fit.model.fixed), reason)
    return BinomialFit(fit.model, fit.n_obs, fit.log_choices)


def _propose_next_candidate(
    fit: BinomialFit, candidate: _Candidate
) -> _Candidate | None:
    """Return the next candidate after the one that produced ``fit``, or ``None`` if ``fit`` is at the maximum."""
    current = fit.optimum
    step, gain = current.propose()
    step_size = current.length(step)
    is_stationary = (
        step_size < _STEP_TOLERANCE
        and gain < _DEVIANCE_TOLERANCE
        and candidate.nudges is not None
    )
    if is_stationary and current.is_peaked:
        return None
    if is_stationary or gain < _FLAT_CURVATURE_TOLERANCE * step_size**2:
        raise NoMaximumError(
            "the likelihood is flat, as when a term separates hits from misses"
        )
    point = current.point + step * _MAX_STEP_SIZE / max(step_size, _MAX_STEP_SIZE)
    return _Candidate(
        fit.model, point, current.nudges if step_size < _NEWTON_STEP_THRESHOLD else None
    )
