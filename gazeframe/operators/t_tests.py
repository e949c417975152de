"""Two-sided t-tests, computed for any number of groups in one aggregation.

Each returns ``estimate``, ``t``, ``df``, ``p`` and the interval ``ci_low`` to ``ci_high``. All but
the estimate are NULL for groups with too few values or zero variance. NULL values are skipped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gazeframe.functions.distributions import t_critical, t_p_value
from gazeframe.functions.numbers import has_variance_sql
from gazeframe.functions.quoting import literal
from gazeframe.operators.tables import derive, summarize

CONFIDENCE_LEVEL = 0.95
_RESULT_COLUMNS = ("estimate", "t", "df", "p", "ci_low", "ci_high")


def _add_test_statistics(
    estimates: DataFrame, null_value: float, level: float
) -> DataFrame:
    """Add the t-statistic, p-value and confidence interval from ``estimate``, ``se`` and ``df``."""
    t = f"try_divide(estimate - {literal(null_value)}, se)"
    return derive(
        derive(estimates, t=t, p=t_p_value(t, "df"), reach=t_critical("df", level)),
        ci_low="estimate - reach * se",
        ci_high="estimate + reach * se",
    )


def t_test_one_sample(
    df: DataFrame,
    value: str,
    mu: float = 0.0,
    by: Sequence[str] = (),
    level: float = CONFIDENCE_LEVEL,
    scale: str | None = None,
    **extra_aggs: str,
) -> DataFrame:
    """Test each group's mean of ``n`` values against ``mu``; the confidence interval is for the mean.

    If the values are differences, ``scale`` is SQL for the magnitude of the operands, which determines
    their rounding error. ``extra_aggs`` are additional SQL aggregates to include in the result.
    """
    has_variance = has_variance_sql(value, scale)
    moments = summarize(
        df,
        by,
        n=f"count({value})",
        estimate=f"avg({value})",
        se=f"IF({has_variance}, sqrt(var_samp({value}) / count({value})), NULL)",
        df=f"IF({has_variance}, count({value}) - 1, NULL)",
        **extra_aggs,
    )
    return _add_test_statistics(moments, mu, level).select(
        *by, "n", *extra_aggs, *_RESULT_COLUMNS
    )


def t_test_paired(
    df: DataFrame,
    value: str,
    condition: str,
    levels: Sequence[str],
    pair_key: Sequence[str],
    by: Sequence[str] = (),
    level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Test the first level minus the second within ``n_pairs`` pairs, excluding incomplete pairs.

    Rows are paired by ``pair_key``, never by row order. Include a time window in ``by`` to get
    one test per window.
    """
    mean_a, mean_b = (
        f"avg(IF({condition} = {literal(label)}, {value}, NULL))" for label in levels
    )
    pairs = summarize(
        df,
        [*by, *pair_key],
        difference=f"{mean_a} - {mean_b}",
        scale=f"greatest(abs({mean_a}), abs({mean_b}))",
    )
    results = t_test_one_sample(
        pairs.filter("difference IS NOT NULL"), "difference", 0.0, by, level, "scale"
    )
    return results.withColumnRenamed("n", "n_pairs")


def t_test_welch(
    df: DataFrame,
    value: str,
    group: str,
    levels: Sequence[str],
    by: Sequence[str] = (),
    level: float = CONFIDENCE_LEVEL,
    reverse_if: str = "false",
) -> DataFrame:
    """Test the first level minus the second without assuming equal variances.

    The result includes ``n_<level>`` and ``mean_<level>`` for each level. ``reverse_if`` is a SQL
    predicate on the ``by`` columns; matching groups test the second level minus the first.
    """
    moment_aggs = {}
    for label in levels:
        group_value = f"IF({group} = {literal(label)}, {value}, NULL)"
        moment_aggs[f"n_{label}"] = f"count({group_value})"
        moment_aggs[f"mean_{label}"] = f"avg({group_value})"
        variance = f"var_samp({group_value}) * int({has_variance_sql(group_value)})"
        moment_aggs[f"error_{label}"] = f"try_divide({variance}, count({group_value}))"
    a, b = levels
    squared_se = f"nullif(error_{a} + error_{b}, 0)"
    dof_denominator = " + ".join(
        f"try_divide(pow(error_{label}, 2), n_{label} - 1)" for label in levels
    )
    estimates = derive(
        summarize(df, by, **moment_aggs),
        estimate=f"IF({reverse_if}, mean_{b} - mean_{a}, mean_{a} - mean_{b})",
        se=f"sqrt({squared_se})",
        df=f"try_divide(pow({squared_se}, 2), {dof_denominator})",
    )
    summary_cols = (f"n_{a}", f"n_{b}", f"mean_{a}", f"mean_{b}")
    return _add_test_statistics(estimates, 0.0, level).select(
        *by, *summary_cols, *_RESULT_COLUMNS
    )
