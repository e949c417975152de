"""Ordinary least squares: coefficient tables, sequential ANOVA and simple linear regression.

Spark aggregates each group to its means and covariances. This leaves one row per model, whose
size depends only on the number of terms.
"""

import sys
from collections.abc import Callable, Mapping, Sequence
from typing import Any

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazeframe.functions.distributions import f_survival, t_critical, t_tail
from gazeframe.functions.numbers import has_variance_sql
from gazeframe.operators.t_tests import CONFIDENCE_LEVEL
from gazeframe.operators.tables import derive, summarize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A sum of squares below this fraction of its original value is treated as rounding error.
_TOLERANCE = 1e-12

_Rows = list[dict[str, Any]]


def _solve_per_group(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    solve: Callable[[int, np.ndarray, np.ndarray], _Rows],
    schema: str,
) -> DataFrame:
    """Call ``solve`` with the count, means and centred cross-products of each group's complete cases."""
    names = [f"_{i}" for i in range(len(columns))]
    cast_exprs = (
        f"double({sql}) AS {name}" for sql, name in zip(columns, names, strict=True)
    )
    has_variance = {name: has_variance_sql(name) for name in names}
    pairs = (sorted((a, b)) for a in names for b in names)
    covariance_exprs = (
        f"IF({has_variance[a]} AND {has_variance[b]}, covar_pop({a}, {b}), 0)"
        for a, b in pairs
    )
    moments = summarize(
        df.selectExpr(*by, *cast_exprs).dropna(subset=names),
        by,
        n="count(*)",
        means=f"array({', '.join(f'coalesce(avg({name}), 0)' for name in names)})",
        covariances=f"array({', '.join(covariance_exprs)})",
    )

    @F.pandas_udf(f"array<struct<{schema}>>")
    def solve_udf(
        counts: pd.Series, means: pd.Series, covariances: pd.Series
    ) -> pd.Series:
        groups = zip(counts.tolist(), means, covariances, strict=True)
        return pd.Series(
            [solve(n, m, n * c.reshape(len(m), len(m))) for n, m, c in groups]
        )

    return moments.select(*by, F.inline(solve_udf("n", "means", "covariances")))


def _compute_sequential_ss(
    cross_products: np.ndarray,
) -> tuple[list[float | None], float]:
    """Return each predictor's sequential (Type I) sum of squares and the residual sum of squares.

    The last column is the response. A predictor that is collinear with earlier ones yields ``None``.
    """
    reduced = cross_products
    explained_ss: list[float | None] = []
    for k in range(len(cross_products) - 1):
        if reduced[k, k] <= _TOLERANCE * cross_products[k, k]:
            explained_ss.append(None)
            continue
        explained_ss.append(reduced[k, -1] ** 2 / reduced[k, k])
        reduced = reduced - np.outer(reduced[k], reduced[k]) / reduced[k, k]
    return explained_ss, (
        reduced[-1, -1]
        if reduced[-1, -1] > _TOLERANCE * cross_products[-1, -1]
        else 0.0
    )


def fit_linear_model(
    df: DataFrame, y: str, terms: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Regress ``y`` on an intercept and ``terms``, which maps names to SQL; return one row per group and term.

    ``n_obs``, ``r_squared`` and ``f`` describe the whole model. If the terms are collinear or
    leave no residual variance, all statistics except ``n_obs`` are NULL.
    """
    names = ["intercept", *terms]

    def solve(n: int, means: np.ndarray, cross_products: np.ndarray) -> _Rows:
        explained_ss, residual_ss = _compute_sequential_ss(cross_products)
        df_residual = n - len(names)
        if None in explained_ss or residual_ss == 0 or df_residual < 1:
            return [{"term": name, "n_obs": n} for name in names]
        inverse = np.linalg.inv(cross_products[:-1, :-1])
        slopes = inverse @ cross_products[:-1, -1]
        variance = residual_ss / df_residual
        estimates = np.r_[means[-1] - means[:-1] @ slopes, slopes]
        unscaled_variances = np.r_[
            1 / n + means[:-1] @ inverse @ means[:-1], inverse.diagonal()
        ]
        std_errors = np.sqrt(variance * unscaled_variances)
        model_stats = {
            "n_obs": n,
            "r_squared": sum(explained_ss) / cross_products[-1, -1],
            "f": sum(explained_ss) / len(explained_ss) / variance,
        }
        return [
            {"term": name, "estimate": b, "std_error": se, "t": b / se}
            | {"p": t_tail(b / se, df_residual), **model_stats}
            for name, b, se in zip(
                names, estimates.tolist(), std_errors.tolist(), strict=True
            )
        ]

    schema = """term string, estimate double, std_error double, t double, p double,
                n_obs bigint, r_squared double, f double"""
    return _solve_per_group(df, [*terms.values(), y], by, solve, schema)


def factorial_anova(
    df: DataFrame, y: str, terms: Mapping[str, Sequence[str]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute sequential sums of squares and F tests, with one row per term and one for 'residuals'.

    A term is a list of SQL expressions, such as a factor's indicators. Its degrees of freedom (the
    ``df`` column) are the rank that it adds to the preceding terms.
    """
    column_counts = {name: len(columns) for name, columns in terms.items()}

    def solve(n: int, _means: np.ndarray, cross_products: np.ndarray) -> _Rows:
        explained_ss, residual_ss = _compute_sequential_ss(cross_products)
        df_residual = max(n - 1 - sum(ss is not None for ss in explained_ss), 0)
        rows = []
        for name, n_columns in column_counts.items():
            term_ss = [ss for ss in explained_ss[:n_columns] if ss is not None]
            explained_ss = explained_ss[n_columns:]
            rows.append(
                {"term": name, "df": len(term_ss), "sum_sq": float(sum(term_ss))}
            )
            if term_ss and df_residual and residual_ss:
                f = float(sum(term_ss) / len(term_ss) / (residual_ss / df_residual))
                rows[-1] |= {"f": f, "p": f_survival(f, len(term_ss), df_residual)}
        rows.append({"term": "residuals", "df": df_residual, "sum_sq": residual_ss})
        return [
            row | {"mean_sq": row["sum_sq"] / row["df"] if row["df"] else None}
            for row in rows
        ]

    schema = "term string, df bigint, sum_sq double, mean_sq double, f double, p double"
    columns = [column for term in terms.values() for column in term]
    return _solve_per_group(df, [*columns, y], by, solve, schema)


def fit_simple_regression(
    df: DataFrame, x: str, y: str, by: Sequence[str] = ()
) -> DataFrame:
    """Fit the least-squares line of ``y`` on ``x`` and compute Pearson's correlation per group.

    The coefficients are NULL if x is constant, and the correlation is NULL if x or y is. The result
    also includes the means, the range of x and the centred sums ``sxx``, ``sxy`` and ``syy``.
    """
    points = df.selectExpr(*by, f"double({x}) AS _x", f"double({y}) AS _y")
    sums = summarize(
        points.dropna(subset=["_x", "_y"]),
        by,
        n="count(*)",
        mean_x="avg(_x)",
        mean_y="avg(_y)",
        min_x="min(_x)",
        max_x="max(_x)",
        sxx=f"IF({has_variance_sql('_x')}, regr_sxx(_y, _x), 0)",
        sxy="regr_sxy(_y, _x)",
        syy=f"IF({has_variance_sql('_y')}, regr_syy(_y, _x), 0)",
    )
    return derive(
        sums,
        slope="try_divide(sxy, sxx)",
        intercept="mean_y - mean_x * try_divide(sxy, sxx)",
        correlation="try_divide(sxy, sqrt(sxx * syy))",
    )


def compute_linear_trend(
    df: DataFrame,
    x: str,
    y: str,
    by: Sequence[str] = (),
    n_points: int = 80,
    confidence_level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Evaluate each group's regression line and the confidence band of its mean at evenly spaced points.

    The points span the group's range of x. A group needs at least three rows and two distinct x values.
    """
    fitted_df = fit_simple_regression(df, x, y, by).where(
        "n >= 3 AND slope IS NOT NULL"
    )
    variance_sql = (
        "greatest(syy - slope * sxy, 0) / (n - 2) * (1 / n + pow(x - mean_x, 2) / sxx)"
    )
    return (
        derive(fitted_df, reach=t_critical("n - 2", confidence_level))
        .transform(derive, point=f"explode(sequence(0, {n_points - 1}))")
        .transform(derive, x=f"min_x + (max_x - min_x) * point / {n_points - 1}")
        .transform(
            derive, fit="intercept + slope * x", margin=f"reach * sqrt({variance_sql})"
        )
        .transform(derive, ci_low="fit - margin", ci_high="fit + margin")
        .select(
            *by, "point", "n", "intercept", "slope", "x", "fit", "ci_low", "ci_high"
        )
    )
