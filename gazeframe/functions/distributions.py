"""Tail probabilities and quantiles of the t, F and chi-squared distributions.

Spark has no built-in equivalents. These run only on test results (one row per test), never on observations.
"""

import math
import sys
from collections.abc import Callable
from itertools import count

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _incomplete_beta(odds: float, a: float, b: float) -> float:
    """Evaluate the regularized incomplete beta function at odds / (1 + odds) using a continued fraction."""
    if odds > (a + 1) / (b + 1):
        return 1 - _incomplete_beta(1 / odds, b, a)
    if odds == 0:
        return 0.0
    x = odds / (1 + odds)
    fraction = 1.0
    numerator_ratio = 1.0
    denominator_ratio = math.inf
    for step in count(1):
        m = step // 2
        numerator = -(a + m) * (a + b + m) if step % 2 else m * (b - m)
        term = numerator * x / ((a + step - 1) * (a + step))
        numerator_ratio = (1 + term / numerator_ratio) or sys.float_info.min
        denominator_ratio = (1 + term / denominator_ratio) or sys.float_info.min
        fraction *= numerator_ratio / denominator_ratio
        if step % 2 and not abs(numerator_ratio / denominator_ratio - 1) > 1e-15:
            break
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(-a * math.log1p(1 / odds) - b * math.log1p(odds) - log_beta) / (
        a * fraction
    )


def f_survival(f: float, df1: float, df2: float) -> float:
    """Return the probability that an F-distributed variable exceeds ``f``."""
    return 1.0 if f <= 0 else _incomplete_beta(df2 / (df1 * f), df2 / 2, df1 / 2)


def t_tail(t: float, df: float) -> float:
    """Return the two-sided tail probability of Student's t distribution."""
    return f_survival(t * t, 1, df)


def chi_squared_survival(x: float, df: int) -> float:
    """Return the probability that a chi-squared variable with integer ``df`` exceeds ``x``."""
    if x <= 0:
        return 1.0
    half_x = x / 2
    exponents = (i / 2 for i in range(df % 2, df, 2))
    series = sum(
        math.exp(k * math.log(half_x) - half_x - math.lgamma(k + 1)) for k in exponents
    )
    return series + (math.erfc(math.sqrt(half_x)) if df % 2 else 0.0)


def f_quantile(probability: float, df1: float, df2: float) -> float:
    """Return the quantile of the F distribution at ``probability``, using bisection in log space."""
    low, high = -100.0, 100.0
    for _ in range(60):
        mid = (low + high) / 2
        if f_survival(math.exp(mid), df1, df2) > 1 - probability:
            low = mid
        else:
            high = mid
    return math.exp(high)


def _apply_scalar_udf(func: Callable[..., float], *exprs: str) -> Column:
    def evaluate(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in columns), strict=True)
        results = [
            None if None in row or any(map(math.isnan, row)) else func(*row)
            for row in rows
        ]
        return pa.array(results, pa.float64())

    return F.arrow_udf(evaluate, DoubleType())(
        *(F.expr(f"double({expr})") for expr in exprs)
    )


def t_p_value(t: str, df: str) -> Column:
    """Return the two-sided p-value of a t statistic, or NULL if either input is NULL."""
    return _apply_scalar_udf(t_tail, t, df)


def t_critical(df: str, confidence_level: float) -> Column:
    """Return the critical t value for a two-sided confidence interval, or NULL if ``df`` is NULL."""
    return _apply_scalar_udf(
        lambda dof: math.sqrt(f_quantile(confidence_level, 1, dof)), df
    )
