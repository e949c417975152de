"""Latencies of above-chance looking, and their differences between conditions, with bootstrap confidence intervals.

A cluster test shows that two curves differ, but not when. This module resamples participants and estimates a latency
from each resample's mean curve (Stone, Lago and Schad 2021). It uses a Poisson bootstrap whose weights are seeded
by the participant key alone, so tasks need no coordination. Executors aggregate the weighted moments of all
resamples in a single pass, and only the resulting resample-by-bin table is collected.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from gazeframe.design import DEFAULT_GAZE_COLUMNS, GazeColumns
from gazeframe.functions.quoting import sql_identifiers, literal
from gazeframe.operators.groups import measure
from gazeframe.operators.reduction import as_matrix, sum_over_batches
from gazeframe.operators.tables import create_small_table, summarize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PARTICIPANT_BATCH_SIZE = 256
_VARIANCE_TOLERANCE = 1e-12
_RESULT_SCHEMA = """measure string, curve string, n_participants bigint, latency_ms double, ci_low double, ci_high double,
             share_defined double"""


@dataclass(frozen=True)
class BootstrapConfig:
    """The number of resamples, the confidence ``level`` and the divergence criterion.

    A divergence is ``min_bins`` consecutive bins in which the mean is more than ``min_t`` standard errors above zero.
    """

    n_resamples: int = 2000
    level: float = 0.95
    min_bins: int = 3
    min_t: float = 1.96

    def __post_init__(self) -> None:
        if self.n_resamples < 1 or self.min_bins < 1 or not 0 < self.level < 1:
            raise ValueError(
                "resampling needs a resample, a bin, and a level between 0 and 1"
            )


def _compute_bootstrap_moments(n_resamples: int, batch: pa.RecordBatch) -> np.ndarray:
    """Return each cell's count, sum and sum of squares for the original sample, followed by every resample."""
    cells = as_matrix(batch["cells"])
    seeds = batch["seed"].to_numpy().view(np.uint64).tolist()
    powers = np.nan_to_num(np.hstack([np.isfinite(cells), cells, cells**2]))
    resampled = np.zeros((n_resamples, powers.shape[1]))
    for start in range(0, len(seeds), _PARTICIPANT_BATCH_SIZE):
        chunk = slice(start, start + _PARTICIPANT_BATCH_SIZE)
        weights = [
            np.random.default_rng(seed).poisson(size=n_resamples)
            for seed in seeds[chunk]
        ]
        resampled += np.array(weights, float).T @ powers[chunk]
    return np.vstack([powers.sum(axis=0), resampled]).ravel()


def find_divergence_onset(
    moments: np.ndarray, bin_starts: np.ndarray, plan: BootstrapConfig
) -> np.ndarray:
    """Return the start of each curve's first run of ``plan.min_bins`` significant bins, or NaN if there is none.

    ``moments`` holds the counts, sums and sums of squares.
    """
    n, total, sum_sq = moments
    with np.errstate(all="ignore"):
        centred_ss = sum_sq - total**2 / n
        is_significant = (centred_ss > _VARIANCE_TOLERANCE * sum_sq) & (
            total / np.sqrt(centred_ss * n / (n - 1)) > plan.min_t
        )
    padded = np.concatenate(
        [
            is_significant,
            np.zeros((*is_significant.shape[:-1], plan.min_bins - 1), bool),
        ],
        axis=-1,
    )
    is_sustained = sliding_window_view(padded, plan.min_bins, axis=-1).all(axis=-1)
    return np.where(
        is_sustained.any(axis=-1), bin_starts[is_sustained.argmax(axis=-1)], np.nan
    )


def half_rise(moments: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Return the interpolated time at which each mean curve first reaches half its peak, or NaN if no rise is observed."""
    with np.errstate(all="ignore"):
        means = moments[1] / moments[0]
        half_peak = np.fmax.reduce(means, axis=-1, keepdims=True) / 2
        upper_idx = (means >= half_peak).argmax(axis=-1, keepdims=True)
        low, high = (
            np.take_along_axis(means, idx, axis=-1)
            for idx in (upper_idx - 1, upper_idx)
        )
        crossing_time = times[upper_idx] - (times[upper_idx] - times[upper_idx - 1]) * (
            high - half_peak
        ) / (high - low)
    return np.where((upper_idx > 0) & (half_peak > 0), crossing_time, np.nan)[..., 0]


def _compute_confidence_intervals(
    latencies: np.ndarray, conditions: Sequence[str], level: float
) -> Iterator[dict]:
    """Yield the latency and percentile interval for each condition, and for the first condition minus each other one.

    ``latencies`` has one column per condition. Its first row is the original sample and the rest are resamples.
    """
    curves, (first, *others) = (
        dict(zip(conditions, latencies.T, strict=True)),
        conditions,
    )
    curves |= {f"{first} - {other}": curves[first] - curves[other] for other in others}
    for curve, (observed, *resampled) in curves.items():
        valid_latencies = [latency for latency in resampled if np.isfinite(latency)]
        row = {"curve": curve, "share_defined": len(valid_latencies) / len(resampled)}
        if np.isfinite(observed):
            row["latency_ms"] = float(observed)
            if valid_latencies:
                row["ci_low"], row["ci_high"] = np.quantile(
                    valid_latencies, [(1 - level) / 2, (1 + level) / 2]
                ).tolist()
        yield row


def bootstrap_latencies(
    bins_df: DataFrame,
    value_expr: str,
    bin_starts: range,
    cols: GazeColumns = DEFAULT_GAZE_COLUMNS,
    plan: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Estimate when ``value_expr`` rises above zero in each condition, and the first condition's delay against the others.

    ``bin_starts`` lists the ``bin_start`` values to use. Rows are first averaged per participant, condition and bin,
    ignoring NULLs. The ``measure`` 'divergence' is the conventional one, but gives earlier latencies in larger
    samples; 'half_rise' does not depend on sample size. Intervals use only the resamples that have a latency, whose
    fraction is reported as ``share_defined``. The result is independent of row order and partitioning.
    """
    valid_df = bins_df.filter(
        f"({value_expr}) IS NOT NULL AND bin_start >= {bin_starts.start} AND bin_start < {bin_starts.stop}"
    )
    cell_exprs = (
        f"avg(IF({cols.condition} = {literal(condition)} AND bin_start = {start}, double({value_expr}), NULL))"
        for condition in cols.conditions
        for start in bin_starts
    )
    seed_expr = f"xxhash64({sql_identifiers(cols.participant)})"
    curves = measure(
        summarize(
            valid_df,
            cols.participant,
            cells=f"array({', '.join(cell_exprs)})",
            seed=seed_expr,
        )
    )
    sums = sum_over_batches(
        curves.df, partial(_compute_bootstrap_moments, plan.n_resamples)
    )
    rows = []
    if sums is not None:
        moments = sums.reshape(-1, 3, len(cols.conditions), len(bin_starts)).swapaxes(
            0, 1
        )
        times = np.array(bin_starts)
        bin_centres = times + bin_starts.step / 2
        estimates = {
            "divergence": find_divergence_onset(moments, times, plan),
            "half_rise": half_rise(moments, bin_centres),
        }
        for name, latencies in estimates.items():
            labels = {"measure": name, "n_participants": curves.n_rows}
            rows += [
                labels | row
                for row in _compute_confidence_intervals(
                    latencies, cols.conditions, plan.level
                )
            ]
    return create_small_table(bins_df.sparkSession, rows, _RESULT_SCHEMA)
