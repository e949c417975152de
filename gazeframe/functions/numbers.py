"""Numeric cleaning and binning. Invalid numbers are always represented as NULL, never NaN."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from gazeframe.functions.quoting import literal

# Stricter than a cast, which also accepts '12f', '0x1p3' and 'Infinity'.
_DECIMAL_PATTERN = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"

# Mathematically equal means and differences have a floating-point error of about 1e-16 relative to their inputs.
_RELATIVE_TOLERANCE = 1e-12


def has_variance_sql(value: str, scale: str | None = None) -> str:
    """Build a scale-invariant SQL aggregate that checks whether values differ by more than rounding error.

    For differences, ``scale`` should be the magnitude of the operands that were subtracted.
    """
    return f"(max({value}) - min({value}) > {literal(_RELATIVE_TOLERANCE)} * max(abs({scale or value})))"


def is_finite_sql(value: str) -> str:
    """Build a SQL predicate that is true for finite numbers and false otherwise, including for NULL."""
    # Spark sorts NaN above infinity, so one comparison rules out both.
    return f"coalesce(abs({value}) < double('inf'), false)"


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with NULL."""
    return F.expr(f"IF({is_finite_sql(value)}, {value}, NULL)")


def try_parse_number(text: str) -> Column:
    """Parse a string as a finite decimal number, ignoring surrounding whitespace; return NULL if invalid."""
    parsed = f"try_cast({text} AS double)"
    is_valid = f"{text} RLIKE {literal(_DECIMAL_PATTERN)} AND {is_finite_sql(parsed)}"
    return F.expr(f"IF({is_valid}, {parsed}, NULL)")


def is_half_pixel(coordinates: Sequence[str]) -> Column:
    """Return true if any coordinate has a fractional part of exactly 0.5."""
    return F.expr(" OR ".join(f"abs({name} % 1) <=> 0.5D" for name in coordinates))


def floor_to(value: str, step: int) -> Column:
    """Round an integer down to a multiple of ``step``: -33 becomes -100 for a step of 100."""
    return F.expr(f"{value} - pmod({value}, {step})")


def bucketize(value: str, breaks: Sequence[int], overflow: int | None = None) -> Column:
    """Return the 1-based index of the right-closed bucket containing the value, or ``overflow`` if none does."""
    cases = " ".join(
        f"WHEN {value} > {low} AND {value} <= {high} THEN {bucket}"
        for bucket, (low, high) in enumerate(pairwise(breaks), start=1)
    )
    return F.expr(f"CASE {cases} ELSE {literal(overflow)} END")


def threshold_bands(value: str, low: float, high: float) -> Column:
    """Label values 'low' below ``low``, 'high' above ``high`` and 'middle' otherwise; NULL stays NULL."""
    return F.expr(f"""CASE WHEN {value} < {literal(low)} THEN 'low'
                 WHEN {value} > {literal(high)} THEN 'high'
                 WHEN {value} IS NOT NULL THEN 'middle' END""")


def _log_factorial_sql(n: str) -> str:
    # Factorials overflow for n >= 21, where Stirling's series is accurate to twelve decimal places.
    series = f"1 / (12D * {n}) - 1 / (360 * pow({n}, 3)) + 1 / (1260 * pow({n}, 5))"
    return f"IF({n} <= 20, ln(factorial(int({n}))), {n} * ln({n}) - {n} + ln(2 * pi() * {n}) / 2 + {series})"


def log_choose_sql(n: str, k: str) -> str:
    """Build a SQL expression for the log binomial coefficient of two integer columns."""
    return f"{_log_factorial_sql(n)} - {_log_factorial_sql(k)} - {_log_factorial_sql(f'({n} - {k})')}"
