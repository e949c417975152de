"""Multiple imputation of participant attributes by predictive mean matching.

A single pass sums cross-products per missingness pattern, with different Bayesian bootstrap weights for each
imputation. EM estimates each imputation's joint moments of all columns from those few matrices (Honaker and King
2010, Am. J. Polit. Sci. 54), which avoids iterating chained regressions over the data until convergence. The
columns are then imputed one at a time: rows are ranked by the value predicted from their other columns, and each
missing value is copied from a donor with a nearby rank. Only observed values are ever drawn.

All randomness comes from hashes of the keys, so draws are deterministic across reruns and row orderings.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazeframe.functions.quoting import sql_identifiers, literal
from gazeframe.operators.groups import (
    lookup_join,
    get_max_group_rows,
    measure,
    add_running_total,
)
from gazeframe.operators.tables import derive, create_small_table, summarize
from gazeframe.sources.scratch import materialize

# Capped because every missingness pattern needs its own weights.
MAX_INCOMPLETE_COLUMNS = 8

# A ridge prior, worth this many participants with uncorrelated columns, keeps tiny or collinear samples solvable.
_PRIOR_WEIGHT = 0.1
_EM_ITERATIONS = 200


@dataclass(frozen=True)
class ImputationConfig:
    """The number of imputations, and the number of candidate donors on each side of a participant's rank."""

    n_imputations: int = 20
    donors_per_side: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.n_imputations < 2 or self.donors_per_side < 1:
            raise ValueError(
                "pooling needs at least two imputations, and matching at least one donor a side"
            )


def estimate_joint_moments(sums_by_pattern: Mapping[int, np.ndarray]) -> np.ndarray:
    """Estimate each imputation's maximum-likelihood matrix of mean cross-products using EM.

    ``sums_by_pattern`` maps each missingness pattern to a stack of summed cross-products, one per imputation. A
    pattern is a bitmask with bit ``j`` set if column ``j`` is missing. The last column is the intercept.
    """
    n_imputations, size, _ = next(iter(sums_by_pattern.values())).shape
    moments = prior = np.tile(_PRIOR_WEIGHT * np.eye(size), (n_imputations, 1, 1))
    for _ in range(_EM_ITERATIONS):
        expected = prior.copy()
        for pattern, products in sorted(sums_by_pattern.items()):
            weights = compute_prediction_weights(moments, pattern)
            residual_cov = moments - moments @ weights
            expected += (
                weights.swapaxes(1, 2) @ products @ weights
                + products[:, -1:, -1:] * residual_cov
            )
        moments = expected / expected[:, -1:, -1:]
    return moments


def compute_prediction_weights(moments: np.ndarray, pattern: int) -> np.ndarray:
    """Return a matrix per imputation whose column ``j`` predicts column ``j`` from the pattern's observed columns."""
    observed = [j for j in range(moments.shape[1]) if not pattern >> j & 1]
    weights = np.zeros_like(moments)
    weights[:, observed] = np.linalg.solve(
        moments[:, observed][:, :, observed], moments[:, observed]
    )
    return weights


class _Imputer:
    """Implements ``impute``, materializing the input and collecting its statistics only once."""

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        columns: Sequence[str],
        predictors: Sequence[str],
        plan: ImputationConfig,
    ) -> None:
        self._keys = keys
        self._columns = columns
        self._plan = plan
        variables = [*columns, *predictors]
        aggregates = {
            f"{agg}_{j}": f"{agg}({name})"
            for j, name in enumerate(variables)
            for agg in ("count", "min", "max")
        }
        self._stored = measure(df.select(*keys, *variables), **aggregates)
        self._pattern = " + ".join(
            f"IF({name} IS NULL, {1 << j}, 0)" for j, name in enumerate(columns)
        )
        self._scaled = [
            *(self._within_unit_range(name, j) for j, name in enumerate(variables)),
            "1D",
        ]

    def _within_unit_range(self, name: str, j: int) -> str:
        low, high = (
            float(self._stored.facts[f"{agg}_{j}"] or 0) for agg in ("min", "max")
        )
        return f"coalesce(try_divide({name} - {literal((low + high) / 2)}, {literal((high - low) / 2)}), 0D)"

    def _hash(self, salt: str) -> str:
        return f"xxhash64({literal(salt)}, {self._plan.seed}, imputation, {sql_identifiers(self._keys)})"

    def _moments(self, replicated: DataFrame) -> np.ndarray:
        weight = f"-ln((shiftrightunsigned({self._hash('bootstrap')}, 12) + 0.5D) / {literal(2.0**52)})"
        products = (
            f"sum(_weight * {a} * {b})"
            for a, b in combinations_with_replacement(self._scaled, 2)
        )
        rows = derive(replicated, _weight=weight, _pattern=self._pattern)
        size, sums_by_pattern = len(self._scaled), {}
        upper = np.triu_indices(size)
        lower = np.triu_indices(size)[::-1]
        aggregated = summarize(
            rows, ["_pattern", "imputation"], sums=f"array({', '.join(products)})"
        )
        for pattern, imputation, sums in aggregated.collect():
            matrix = sums_by_pattern.setdefault(
                pattern, np.zeros((self._plan.n_imputations, size, size))
            )[imputation - 1]
            matrix[upper] = matrix[lower] = sums
        return estimate_joint_moments(sums_by_pattern)

    def _with_prediction(
        self, replicated: DataFrame, moments: np.ndarray, j: int
    ) -> DataFrame:
        """Add ``_predicted``, the value of column ``j`` predicted from the row's other columns."""
        # Round to remove floating-point noise that depends on summation order.
        rows = (
            {
                "imputation": imputation,
                "_pattern": pattern,
                "_weights": weights[:, j].round(8).tolist(),
            }
            for pattern in range(1 << len(self._columns))
            for imputation, weights in enumerate(
                compute_prediction_weights(moments, pattern | 1 << j), 1
            )
        )
        weights = create_small_table(
            replicated.sparkSession,
            rows,
            "imputation int, _pattern int, _weights array<double>",
        )
        with_weights = derive(replicated, _pattern=self._pattern).join(
            F.broadcast(weights), ["imputation", "_pattern"]
        )
        terms = (f"_weights[{k}] * {value}" for k, value in enumerate(self._scaled))
        return with_weights.selectExpr(
            *replicated.columns, f"{' + '.join(terms)} AS _predicted"
        )

    def _fill(self, replicated: DataFrame, moments: np.ndarray, j: int) -> DataFrame:
        """Fill each missing value in column ``j`` from one of the donors with the nearest predictions."""
        name = self._columns[j]
        n_donors = self._stored.facts[f"count_{j}"]
        per_side = self._plan.donors_per_side
        split = self._stored.n_rows > get_max_group_rows(replicated.sparkSession)
        rows = derive(
            self._with_prediction(replicated, moments, j),
            _tie=self._hash(f"order of {name}"),
        )
        order = ["_predicted", "_tie", *self._keys]
        is_donor = f"{name} IS NOT NULL"
        ranked = materialize(
            add_running_total(
                rows, ["imputation"], order, "_donor", f"int({is_donor})", split
            )
        )
        first_rank = (
            f"greatest(least(_donor - {per_side}, {n_donors - 2 * per_side}), 0) + 1"
        )
        donor_rank = f"{first_rank} + pmod({self._hash(f'donor of {name}')}, {min(2 * per_side, n_donors)})"
        donors = ranked.filter(is_donor)
        recipients = derive(ranked.filter(f"NOT {is_donor}"), _donor=donor_rank).drop(
            name
        )
        join_keys = ["imputation", "_donor"]
        filled = lookup_join(
            recipients,
            donors.select(*join_keys, name),
            join_keys,
            "inner",
            "_tie" if split else None,
        )
        return donors.unionByName(filled).select(*replicated.columns)

    def complete(self) -> DataFrame:
        missing_columns_sql = ", ".join(
            f"IF({name} IS NULL, {literal(name)}, NULL)" for name in self._columns
        )
        replicated = self._stored.df.selectExpr(
            "*",
            f"explode(sequence(1, {self._plan.n_imputations})) AS imputation",
            f"array_compact(array({missing_columns_sql})) AS imputed",
        )
        imputable = [
            j
            for j in range(len(self._columns))
            if 0 < self._stored.facts[f"count_{j}"] < self._stored.n_rows
        ]
        moments = self._moments(replicated) if imputable else None
        for j in imputable:
            replicated = self._fill(replicated, moments, j)
        return materialize(replicated)


def impute(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    predictors: Sequence[str] = (),
    plan: ImputationConfig = ImputationConfig(),
) -> DataFrame:
    """Materialize one copy of every row per ``imputation``, numbered from 1, with the NULLs in ``columns`` imputed.

    ``df`` must be unique on ``keys``. Each column is imputed from the other ``columns`` and the
    ``predictors``, which must have no NULLs. ``imputed`` lists the columns that were missing in the row. Observed
    values never change, and an all-NULL column stays NULL.
    """
    if not 0 < len(columns) <= MAX_INCOMPLETE_COLUMNS:
        raise ValueError(
            f"from 1 to {MAX_INCOMPLETE_COLUMNS} columns can be imputed together"
        )
    return _Imputer(df, keys, columns, predictors, plan).complete()


def list_imputed_values(
    imputed_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot ``impute`` output to one row per missing value and ``imputation``, with its ``column`` and ``value``."""
    map_entries = ", ".join(f"{literal(name)}, double({name})" for name in columns)
    exploded = imputed_df.selectExpr(
        *keys,
        "imputation",
        "explode(imputed) AS column",
        f"map({map_entries}) AS cells",
    )
    return derive(exploded, value="cells[column]").drop("cells")


def pool_estimates(
    estimates: np.ndarray, std_errors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pool estimates and standard errors, one row per imputation, using Rubin's rules."""
    between_variance = (1 + 1 / len(estimates)) * estimates.var(axis=0, ddof=1)
    return estimates.mean(axis=0), np.sqrt(
        (std_errors**2).mean(axis=0) + between_variance
    )
