"""Model terms: orthogonal time polynomials and contrast-coded factors."""

from collections.abc import Mapping

import numpy as np
from numpy.polynomial.legendre import leg2poly
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazeframe.functions.quoting import Scalar, literal
from gazeframe.functions.text import recode
from gazeframe.operators.groups import get_max_group_rows, measure, add_running_total
from gazeframe.operators.tables import derive

# Orthogonalisation loses about log10(condition number of the Gram matrix) digits of precision. Above this
# threshold, e.g. with tightly clustered times, the result is reorthogonalised.
_MAX_CONDITION_NUMBER = 1e4
_MAX_ITERATIONS = 4


def _polynomial_sql(coefficients: np.ndarray) -> str:
    """Build SQL for a polynomial in the ``scaled`` column, given coefficients in ascending order of degree."""
    constant, *higher_order = coefficients.tolist()
    higher_order_sql = (
        f" + scaled * ({_polynomial_sql(coefficients[1:])})"
        if any(higher_order)
        else ""
    )
    return literal(constant) + higher_order_sql


def _fit_orthonormal_polynomials(times: DataFrame, degree: int) -> np.ndarray:
    """Return one row of coefficients per degree, from 0. Only the Gram matrix is collected to the driver."""
    size = degree + 1
    polynomials = np.array(
        [np.pad(leg2poly(np.eye(k + 1)[k]), (0, degree - k)) for k in range(size)]
    )
    for _ in range(_MAX_ITERATIONS):
        basis_df = times.selectExpr(
            *(f"{_polynomial_sql(row)} AS p{k}" for k, row in enumerate(polynomials))
        )
        gram_exprs = (
            f"sum(p{min(a, b)} * p{max(a, b)})"
            for a in range(size)
            for b in range(size)
        )
        gram = np.reshape(
            basis_df.selectExpr(f"array({', '.join(gram_exprs)})").first()[0],
            (size, size),
        )
        jitter = np.finfo(float).eps * np.trace(gram) * np.eye(size)
        polynomials = np.tril(
            np.linalg.solve(np.linalg.cholesky(gram + size * jitter), polynomials)
        )
        if np.linalg.cond(gram) < _MAX_CONDITION_NUMBER:
            break
    return polynomials


class TimeBasis:
    """Polynomial basis ``poly1`` to ``poly<degree>``, fitted to any number of distinct times in a DataFrame.

    Over those times the polynomials are orthonormal and sum to 0. Their leading coefficients are
    positive. A polynomial is NULL unless the number of distinct times exceeds its degree.
    """

    def __init__(self, df: DataFrame, time: str, degree: int) -> None:
        self._time = time
        self._scaled = "0"
        self._polynomials = ["double(NULL)"] * degree
        self._times = measure(
            df.select(time).dropna().distinct(), low=f"min({time})", high=f"max({time})"
        )
        if self._times.n_rows > 1:
            min_time = self._times.facts["low"]
            max_time = self._times.facts["high"]
            self._scaled = f"2 * (({time} - {literal(min_time)}) / {literal(float(max_time - min_time))}) - 1"
            scaled_df = derive(self._times.df, scaled=self._scaled)
            coefficients = _fit_orthonormal_polynomials(
                scaled_df, min(degree, self._times.n_rows - 1)
            )[1:]
            self._polynomials[: len(coefficients)] = map(_polynomial_sql, coefficients)

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add the polynomial columns to any DataFrame that has the time column, without a join."""
        polynomial_exprs = {
            f"poly{k}": sql for k, sql in enumerate(self._polynomials, start=1)
        }
        return derive(derive(df, scaled=self._scaled), **polynomial_exprs).drop(
            "scaled"
        )

    def ranks(self) -> DataFrame:
        """Return one row per distinct time, with its 1-based rank as ``time_index``."""
        times = self._times.df
        split = self._times.n_rows > get_max_group_rows(times.sparkSession)
        ranked_df = add_running_total(times, [], [self._time], "rank", split=split)
        return ranked_df.selectExpr(self._time, "int(rank) AS time_index")


def build_time_polynomials(df: DataFrame, time: str, degree: int) -> DataFrame:
    """Return one row per distinct time, with its ``time_index`` and ``TimeBasis`` polynomials."""
    basis = TimeBasis(df, time, degree)
    return basis.add_to(basis.ranks())


def add_contrast_coding(
    df: DataFrame, factor: str, output_col: str, codes: Mapping[str, float]
) -> DataFrame:
    """Add a numeric contrast column for a factor. The codes do not depend on which levels are present.

    The level order and the codes are stored in the column metadata, which Parquet preserves.
    """
    return df.withColumns(
        {
            factor: F.col(factor).alias(factor, metadata={"levels": list(codes)}),
            output_col: recode(factor, codes).alias(
                output_col, metadata={"factor": factor, "codes": dict(codes)}
            ),
        }
    )


def indicator_sql(factor: str, level: Scalar) -> str:
    """Build SQL for an indicator variable: 1 for the given level, 0 for other levels and NULL for NULL."""
    return f"int({factor} = {literal(level)})"
