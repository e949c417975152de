"""Descriptive statistics for reports and figures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gazeframe.functions.quoting import sql_identifiers, literal
from gazeframe.operators.groups import (
    attach_group_stats,
    lookup_join,
    needs_splitting,
    add_running_total,
)
from gazeframe.operators.tables import derive, join_null_safe, summarize
from gazeframe.sources.scratch import materialize

_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def melt(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    var_name: str,
    value_type: str = "double",
) -> DataFrame:
    """Unpivot columns into rows, with the column name in ``var_name`` and ``value`` cast to ``value_type``."""
    stack_args = ", ".join(
        f"{literal(column)}, CAST({column} AS {value_type})" for column in columns
    )
    return df.selectExpr(
        *keys, f"stack({len(columns)}, {stack_args}) AS ({var_name}, value)"
    )


def describe_by(df: DataFrame, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """Compute a column's count, NULL count, mean, sample SD and range per group."""
    return summarize(
        df,
        keys,
        n=f"count({value})",
        n_missing=f"count_if({value} IS NULL)",
        mean=f"avg({value})",
        sd=f"stddev_samp({value})",
        min_value=f"min({value})",
        max_value=f"max({value})",
    )


def compute_mean_se(
    df: DataFrame, value: str, keys: Sequence[str], /, **extra_aggs: str
) -> DataFrame:
    """Compute ``n``, ``mean``, its standard error ``se`` and any ``extra_aggs`` per group."""
    se = f"try_divide(stddev_samp({value}), sqrt(count({value})))"
    return summarize(
        df, keys, n=f"count({value})", mean=f"avg({value})", se=se, **extra_aggs
    )


def compute_partial_moments(
    df: DataFrame, value: str, keys: Sequence[str]
) -> DataFrame:
    """Compute per-group ``n_rows`` and the partial aggregates that ``pool_means`` rolls up to coarser groups."""
    return summarize(
        df,
        keys,
        n_rows="count(*)",
        n=f"count({value})",
        total=f"sum({value})",
        squares=f"sum({value} * {value})",
        min_value=f"min({value})",
        max_value=f"max({value})",
    )


def pool_means(
    moments: DataFrame, keys: Sequence[str], /, **extra_aggs: str
) -> DataFrame:
    """Roll up ``compute_partial_moments`` output to a mean and SE. Intended for values of order 1, like proportions."""
    centred_ss = "sum(squares) - try_divide(sum(total) * sum(total), sum(n))"
    clamped_ss = f"greatest({centred_ss}, 0) * int(min(min_value) < max(max_value))"
    se = f"sqrt(try_divide({clamped_ss}, sum(n) * (sum(n) - 1D)))"
    return summarize(
        moments,
        keys,
        n="sum(n)",
        mean="try_divide(sum(total), sum(n))",
        se=se,
        **extra_aggs,
    )


def add_equal_width_bins(df: DataFrame, value: str, n_bins: int) -> DataFrame:
    """Add ``bin``, ``bin_low`` and ``bin_high`` for equal-width bins over the full range of ``value``.

    Bins are right-closed, and the first also includes its lower bound. If all values are equal,
    they fall in the first bin. ``df`` is read twice.
    """
    bounds = df.selectExpr(
        f"struct(double(min({value})) AS low, double(max({value})) AS high)"
    )
    value_range = "(_ends.high - _ends.low)"
    # Multiply before dividing so that rounding error cannot move an integer off a bin edge.
    bin_number = f"greatest(1, ceil(try_divide(({value} - _ends.low) * {n_bins}, {value_range})))"
    return (
        derive(df, _ends=bounds.scalar())
        .transform(
            derive, bin=f"IF({value} IS NULL, NULL, int(least({bin_number}, {n_bins})))"
        )
        .transform(
            derive,
            bin_low=f"_ends.low + {value_range} * (bin - 1) / {n_bins}",
            bin_high=f"_ends.low + {value_range} * bin / {n_bins}",
        )
        .drop("_ends")
    )


def _compute_quartiles(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact quartiles from each group's value counts, using linear interpolation."""
    should_split = needs_splitting(value_counts, keys)
    cumulative_counts = add_running_total(
        value_counts, keys, ["value"], "through", "copies", should_split
    )
    group_sizes = materialize(summarize(value_counts, keys, n="sum(copies)"))

    def build_quantile_sql(probability: float) -> str:
        position = f"(n - 1) * {literal(probability)}"
        lower, upper = (
            f"min(IF(through > {round_fn}({position}), value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * ({position} % 1)"

    quartile_aggs = {
        name: build_quantile_sql(probability)
        for name, probability in _QUARTILES.items()
    }
    return summarize(
        join_null_safe(cumulative_counts, group_sizes, keys, "inner"),
        [*keys, "n"],
        **quartile_aggs,
    )


def attach_medians(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    salt_by: str | None = None,
) -> DataFrame:
    """Add each group's exact ``<column>_median`` to its rows.

    With ``salt_by``, no task holds a whole group: values are ranked by a distributed sort, and the medians
    are joined back with ``lookup_join``.
    """
    if salt_by is None:
        return attach_group_stats(
            df,
            keys,
            **{f"{column}_median": f"percentile({column}, 0.5)" for column in columns},
        )
    keyed_df = derive(materialize(df), _group=f"struct({sql_identifiers(keys)})")
    partition_keys = ["_group", "_column"]
    values = melt(keyed_df, ["_group"], columns, "_column").filter("value IS NOT NULL")
    value_counts = materialize(
        summarize(values, [*partition_keys, "value"], copies="count(*)")
    )
    median_aggs = {
        f"{column}_median": f"max(IF(_column = {literal(column)}, median, NULL))"
        for column in columns
    }
    group_medians = summarize(
        _compute_quartiles(value_counts, partition_keys), ["_group"], **median_aggs
    )
    return lookup_join(keyed_df, group_medians, ["_group"], "left", salt_by).drop(
        "_group"
    )


def compute_boxplot_stats(
    df: DataFrame, value: str, keys: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute exact quartiles, whiskers and the outlier count per group.

    The whiskers are the extreme values within ``iqr_multiplier`` interquartile ranges of the box. Values
    are ranked by a distributed sort, since ``percentile`` would hold a whole group in memory.
    """
    values = df.selectExpr(*keys, f"{value} AS value").filter("value IS NOT NULL")
    value_counts = materialize(summarize(values, [*keys, "value"], copies="count(*)"))
    quartiles = materialize(_compute_quartiles(value_counts, keys))
    fence_offset = f"{literal(iqr_multiplier)} * (q3 - q1)"
    within_fences = f"value >= q1 - {fence_offset} AND value <= q3 + {fence_offset}"
    return summarize(
        join_null_safe(value_counts, quartiles, keys, "inner"),
        quartiles.columns,
        whisker_low=f"min(IF({within_fences}, value, NULL))",
        whisker_high=f"max(IF({within_fences}, value, NULL))",
        n_outliers=f"sum(IF({within_fences}, 0, copies))",
    )
