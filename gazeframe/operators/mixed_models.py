"""Maximum-likelihood mixed models with independent random effects per participant.

The observations are scanned once and materialized as one row of cross-products per participant. Each
iteration is then a single Spark job over that table, which evaluates all models and collects only
parameter-sized sums. Analytic derivatives keep the number of iterations low. Per-participant random
effects are computed on the executors and returned as a DataFrame.
"""

import logging
import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazeframe.functions.quoting import identifier, sql_identifiers, literal
from gazeframe.operators.groups import lookup_join, repartition_and_join
from gazeframe.operators.likelihood import (
    ProfiledLikelihood,
    NoMaximumError,
    compute_participant_sums,
    project,
    get_sums_length,
)
from gazeframe.operators.reduction import as_matrix, sum_over_batches
from gazeframe.operators.tables import derive, summarize
from gazeframe.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

INTERCEPT = "intercept"
MAX_ITERATIONS = 60

_RANDOM_EFFECT_PREFIX = "re_"

# A fit has converged when another step would lower the deviance by less than this.
_TOLERANCE = 1e-11

# A random term whose SD is below 1e-4 of the residual SD is effectively zero, making the fit singular.
_SINGULAR_RATIO = 1e-8


def factors(term: str) -> list[str]:
    """Split a term into the columns it multiplies: 'a:b' gives a and b, 'intercept' gives none."""
    return [] if term == INTERCEPT else term.split(":")


def _product_sql(columns: Sequence[str]) -> str:
    return " * ".join(["1D", *map(identifier, columns)])


@dataclass(frozen=True)
class MixedModel:
    """The fixed and random terms of a model.

    Participants with NULL in any of the model's covariates are excluded. ``requires`` lists
    additional covariates that must not be NULL, which restricts a model to the rows of another.
    """

    fixed: tuple[str, ...]
    random: tuple[str, ...]
    requires: frozenset[str] = frozenset()

    @property
    def columns(self) -> frozenset[str]:
        return self.requires.union(*map(factors, self.fixed + self.random))


_EvaluationPoint = tuple[MixedModel, np.ndarray]


class DataFingerprint(NamedTuple):
    """Identifies the data used in a fit; ``checksum`` is the sum of the hashed participant keys."""

    n_obs: int
    n_participants: int
    checksum: int


@dataclass(frozen=True)
class MixedModelFit:
    """A fitted model. ``optimum`` is ``None`` if it cannot be fitted."""

    model: MixedModel
    rows: DataFingerprint
    optimum: ProfiledLikelihood | None = None
    converged: bool = False

    def is_better_than(self, other: Self) -> bool:
        """Return whether the deviance is lower than ``other``'s by more than the accumulated rounding error."""
        return self.deviance < other.deviance - 1e-10 * self.n_obs

    @property
    def n_obs(self) -> int:
        return self.rows.n_obs

    @property
    def n_params(self) -> int:
        return len(self.model.fixed) + len(self.model.random) + 1

    @property
    def deviance(self) -> float | None:
        return self.optimum.deviance if self.optimum else None

    @property
    def singular(self) -> bool:
        return bool(self.optimum and self.optimum.ratios.min() < _SINGULAR_RATIO)

    @property
    def coefficients(self) -> dict[str, float | None]:
        if self.optimum is None:
            return dict.fromkeys(self.model.fixed)
        return dict(
            zip(self.model.fixed, self.optimum.coefficients.tolist(), strict=True)
        )

    @property
    def variances(self) -> dict[str, float | None]:
        terms = (*self.model.random, "residual")
        if self.optimum is None:
            return dict.fromkeys(terms)
        values = np.append(self.optimum.ratios, 1) * self.optimum.residual_variance
        return dict(zip(terms, values.tolist(), strict=True))


@dataclass(frozen=True)
class _RowLayout:
    """The layout of a participant's materialized row.

    Every term is a product of covariates, which are constant within a participant, and a part
    that varies. Only the varying ``parts`` need cross-products, regardless of the number of models.
    The first part is the constant and the last is the outcome.
    """

    parts: tuple[tuple[str, ...], ...]
    covariates: tuple[str, ...]

    def _locate(
        self, terms: Sequence[str], covariate_values: np.ndarray
    ) -> tuple[list[int], np.ndarray]:
        """Return the index of each term's varying part, and the term's constant multiplier per participant."""
        part_indices, scales = [], []
        for columns in map(factors, terms):
            part_indices.append(
                self.parts.index(tuple(c for c in columns if c not in self.covariates))
            )
            covariate_indices = [
                self.covariates.index(c) for c in columns if c in self.covariates
            ]
            scales.append(covariate_values[:, covariate_indices].prod(axis=1))
        return part_indices, np.column_stack(scales)

    def unpack(
        self, batch: pa.RecordBatch, model: MixedModel, summed: bool = True
    ) -> tuple[np.ndarray, ...]:
        """Return a mask of the participants included in the model, and their Z'Z, Z'C and (optionally summed) C'C."""
        covariate_values = as_matrix(batch["covariates"])
        required_indices = [
            i for i, name in enumerate(self.covariates) if name in model.columns
        ]
        mask = np.isfinite(covariate_values[:, required_indices]).all(axis=1)
        products = as_matrix(batch["products"])[mask].reshape(
            -1, len(self.parts), len(self.parts)
        )
        z_idx, z_scale = self._locate(model.random, covariate_values[mask])
        c_idx, c_scale = self._locate(
            (*model.fixed, *self.parts[-1]), covariate_values[mask]
        )
        zz = np.einsum(
            "nab,na,nb->nab", products[:, z_idx][:, :, z_idx], z_scale, z_scale
        )
        zc = np.einsum(
            "nab,na,nb->nab", products[:, z_idx][:, :, c_idx], z_scale, c_scale
        )
        cc = np.einsum(
            f"nab,na,nb->{'ab' if summed else 'nab'}",
            products[:, c_idx][:, :, c_idx],
            c_scale,
            c_scale,
        )
        return mask, zz, zc, cc


class MixedModelFitter:
    """Fits any of a family of models to one table of observations.

    ``participants`` has one row per ``keys`` with the covariates; every other model column comes
    from ``observations``. An observation with NULL in the outcome, or in an observation-level column
    of any of the ``models``, is excluded from all of them. ``n_rows`` is the number of observations
    and determines the partition count for joining their aggregates to the covariates.
    """

    def __init__(
        self,
        observations: DataFrame,
        participants: DataFrame,
        keys: Sequence[str],
        outcome: str,
        models: Sequence[MixedModel],
        n_rows: int = 0,
    ) -> None:
        columns = frozenset().union(*(model.columns for model in models))
        covariates = tuple(sorted(columns.intersection(participants.columns)))
        terms = (term for model in models for term in model.fixed + model.random)
        varying_parts = {
            tuple(c for c in factors(term) if c not in covariates) for term in terms
        }
        parts = (*sorted(varying_parts | {()}), (outcome,))
        self._layout = _RowLayout(parts, covariates)
        self._keys = list(keys)

        sum_exprs = (
            f"sum({_product_sql(sorted(a + b))})" for a in parts for b in parts
        )
        complete_df = observations.dropna(
            subset=sorted({c for part in parts for c in part})
        )
        products_df = summarize(
            complete_df,
            keys,
            n_obs="count(*)",
            products=f"array({', '.join(sum_exprs)})",
        )
        self._table = materialize(
            repartition_and_join(
                products_df, participants, keys, "inner", n_rows
            ).selectExpr(
                *keys,
                "n_obs",
                "products",
                f"CAST(array({sql_identifiers(covariates)}) AS array<double>) AS covariates",
                f"pmod(xxhash64({sql_identifiers(keys)}), 65536) AS key_hash",
            )
        )

    def _evaluate(self, points: Sequence[_EvaluationPoint]) -> Iterator[MixedModelFit]:
        """Evaluate models at given variance ratios in a single pass over the participants."""
        layout = self._layout

        def compute_batch_sums(batch: pa.RecordBatch) -> np.ndarray:
            fingerprints = np.column_stack(
                [batch["n_obs"], np.ones(batch.num_rows), batch["key_hash"]]
            )
            vectors = []
            for model, ratios in points:
                mask, zz, zc, cc = layout.unpack(batch, model)
                vectors += [
                    fingerprints[mask].sum(axis=0),
                    compute_participant_sums(zz, zc, cc, ratios),
                ]
            return np.concatenate(vectors)

        end_offsets = np.cumsum(
            [3 + get_sums_length(len(m.random), len(m.fixed)) for m, _ in points]
        )
        total = sum_over_batches(self._table, compute_batch_sums)
        vectors = np.split(
            np.zeros(end_offsets[-1]) if total is None else total, end_offsets[:-1]
        )
        for (model, ratios), vector in zip(points, vectors, strict=True):
            fingerprint = DataFingerprint(*map(int, vector[:3]))
            try:
                yield MixedModelFit(
                    model,
                    fingerprint,
                    ProfiledLikelihood(
                        vector[3:], ratios, len(model.fixed), fingerprint.n_obs
                    ),
                )
            except (NoMaximumError, np.linalg.LinAlgError) as exc:
                log.warning("cannot fit %s: %s", " + ".join(model.fixed), exc)
                yield MixedModelFit(model, fingerprint)

    def _descend(self, starts: Sequence[_EvaluationPoint]) -> list[MixedModelFit]:
        """Minimise the deviance from each starting point, halving any step that increases it."""
        best_fits: dict[int, MixedModelFit] = {}
        pending = dict(enumerate(starts))
        for _ in range(MAX_ITERATIONS):
            if not pending:
                break
            candidates = dict(
                zip(pending, self._evaluate(list(pending.values())), strict=True)
            )
            pending = {}
            for search_id, fit in candidates.items():
                likelihood = fit.optimum
                previous_fit = best_fits.get(search_id)
                if likelihood is None:
                    best_fits[search_id] = fit
                elif previous_fit and previous_fit.is_better_than(fit):
                    pending[search_id] = (
                        fit.model,
                        (likelihood.ratios + previous_fit.optimum.ratios) / 2,
                    )
                else:
                    ratios, predicted_decrease = likelihood.propose()
                    best_fits[search_id] = replace(
                        fit, converged=predicted_decrease < _TOLERANCE
                    )
                    if not best_fits[search_id].converged:
                        pending[search_id] = (fit.model, ratios)
        return list(best_fits.values())

    def fit(self, models: Sequence[MixedModel]) -> dict[MixedModel, MixedModelFit]:
        """Fit all models together by maximum likelihood. A model that fails does not affect the others.

        With few participants and very unbalanced data, the likelihood can have a second local maximum near
        a variance of zero. The search is therefore restarted from zero for variances that are not clearly positive.
        """
        starts = [
            (model, np.ones(len(model.random))) for model in dict.fromkeys(models)
        ]
        best_fits = {fit.model: fit for fit in self._descend(starts)}
        successful_fits = [fit for fit in best_fits.values() if fit.optimum]
        restarts = [
            (fit.model, ratios)
            for fit in successful_fits
            for ratios in fit.optimum.rival_starts()
        ]
        for candidate in self._descend(restarts):
            if candidate.optimum and candidate.is_better_than(
                best_fits[candidate.model]
            ):
                best_fits[candidate.model] = candidate
        return best_fits

    def random_effects(self, fit: MixedModelFit) -> DataFrame:
        """Return one row per participant in the fit, with each random term's conditional mean as ``re_<term>``.

        The result also includes the participant's ``n_obs`` and the model's covariates.
        """
        layout = self._layout
        passthrough_cols = [*self._keys, "n_obs", "covariates"]
        effect_cols = [_RANDOM_EFFECT_PREFIX + term for term in fit.model.random]

        def estimate_effects(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                mask, zz, zc, _ = layout.unpack(batch, fit.model)
                effects = np.full(zz.shape[:2], np.nan)
                if fit.optimum:
                    ratios = fit.optimum.ratios
                    residual_coefs = np.append(-fit.optimum.coefficients, 1)
                    effects = project(zz, zc, ratios) @ residual_coefs * ratios + 0.0
                effect_arrays = [
                    pa.array(column, from_pandas=True) for column in effects.T
                ]
                columns = (
                    batch.select(passthrough_cols).filter(mask).columns + effect_arrays
                )
                yield pa.record_batch(columns, passthrough_cols + effect_cols)

        placeholder_exprs = (
            f"double(NULL) AS {identifier(name)}" for name in effect_cols
        )
        effects_df = self._table.mapInArrow(
            estimate_effects,
            self._table.selectExpr(*passthrough_cols, *placeholder_exprs).schema,
        )
        covariate_exprs = {
            name: f"covariates[{position}]"
            for position, name in enumerate(layout.covariates)
            if name in fit.model.columns
        }
        return derive(effects_df, **covariate_exprs).drop("covariates")

    def influence(self, fit: MixedModelFit) -> DataFrame:
        """Return leave-one-out influence diagnostics per participant and fixed ``term``.

        ``estimate_without`` is the estimate with the participant excluded, ``dfbetas`` is their effect on the estimate
        in standard errors, and ``cooks_distance`` summarises that effect over all terms. The variances are held
        fixed, so a single pass replaces one refit per participant. The values are NULL where the model cannot be
        fitted, with or without the participant.
        """
        layout = self._layout
        keys = self._keys
        terms = fit.model.fixed
        metric_cols = ["estimate_without", "dfbetas", "cooks_distance"]

        def compute_influence(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                mask, zz, zc, cc = layout.unpack(batch, fit.model, summed=False)
                metrics = (
                    fit.optimum.influence(zz, zc, cc)
                    if fit.optimum
                    else np.full((3, len(zz), len(terms)), np.nan)
                )
                key_arrays = (
                    batch.select(keys)
                    .take(np.repeat(np.flatnonzero(mask), len(terms)))
                    .columns
                )
                metric_arrays = [
                    pa.array(metric.ravel(), from_pandas=True) for metric in metrics
                ]
                yield pa.record_batch(
                    [
                        *key_arrays,
                        pa.array(terms * len(zz), pa.string()),
                        *metric_arrays,
                    ],
                    [*keys, "term", *metric_cols],
                )

        placeholder_exprs = (
            "string(NULL) AS term",
            *(f"double(NULL) AS {name}" for name in metric_cols),
        )
        return self._table.mapInArrow(
            compute_influence, self._table.selectExpr(*keys, *placeholder_exprs).schema
        )


@dataclass(frozen=True)
class MixedModelPredictor:
    """Predicts from a fit's coefficients and its ``random_effects`` table, either of which may be loaded from storage."""

    coefficients: Mapping[str, float | None]
    effects: DataFrame

    @property
    def expression(self) -> Column:
        """The prediction for a row joined to its random effects. Rows without any get the population-level curve."""
        effect_cols = [
            name
            for name in self.effects.columns
            if name.startswith(_RANDOM_EFFECT_PREFIX)
        ]
        weights = [(literal(value), term) for term, value in self.coefficients.items()]
        weights += [
            (
                f"coalesce({identifier(name)}, 0)",
                name.removeprefix(_RANDOM_EFFECT_PREFIX),
            )
            for name in effect_cols
        ]
        return F.expr(
            " + ".join(
                f"{weight} * {_product_sql(factors(term))}" for weight, term in weights
            )
        )

    def predict(
        self,
        df: DataFrame,
        keys: Sequence[str],
        output_col: str,
        salt_by: str | None = None,
        n_rows: int = 0,
    ) -> DataFrame:
        """Add a prediction column: the fixed effects plus the participant's random effects.

        ``salt_by`` and ``n_rows`` configure the join as in ``lookup_join``.
        """
        missing_cols = [name for name in self.effects.columns if name not in df.columns]
        joined_df = lookup_join(
            df, self.effects.select(*keys, *missing_cols), keys, "left", salt_by, n_rows
        )
        return derive(joined_df, **{output_col: self.expression}).drop(*missing_cols)
