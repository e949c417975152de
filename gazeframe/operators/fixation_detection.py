"""Detect fixations in raw gaze points without the tracker's own classification or a fixed velocity threshold.

A two-state hidden Markov model (HMM) over log speeds classifies each step between consecutive points as fixation
or saccade (Salvucci and Goldberg 2000, ETRA). It is fitted to all steps of all trials, so it adapts to the tracker's
noise and the age group. Points are collected into one materialized row per trial and minute, which bounds row size
regardless of trial length. As a result, a fixation ends at a minute boundary, just as it does at a gap.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from gazeframe.operators.hidden_markov import HiddenMarkovModel
from gazeframe.operators.reduction import sum_over_batches
from gazeframe.operators.tables import derive, summarize
from gazeframe.sources.scratch import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_ITERATIONS = 50

_TRACK_CHUNK_MS = 60_000
_FIXATION_FIELDS = {
    "start_ms": "bigint",
    "end_ms": "bigint",
    "n_points": "bigint",
    "x": "double",
    "y": "double",
}

# In pixels per millisecond. Added to every speed to avoid log(0) when gaze is stationary.
_MIN_SPEED = 0.05

# Initial parameters: long fixations at about 0.5 pixels per millisecond, and short saccades at about 10.
_INITIAL_HMM = HiddenMarkovModel(
    np.array([0.9, 0.1]),
    np.array([[0.95, 0.05], [0.4, 0.6]]),
    np.log([0.5, 10.0]),
    np.full(2, 0.5),
)


@dataclass(frozen=True)
class FixationRules:
    """Thresholds for fixation detection.

    Points more than ``max_step_ms`` apart are separated by a gap, and a fixation lasts at least ``min_duration_ms``.
    Fitting stops once an iteration improves the log-likelihood per step by less than ``tolerance``.
    """

    max_step_ms: int = 75
    min_duration_ms: int = 100
    tolerance: float = 1e-4


class _GazeSteps:
    """The flattened gaze points of a batch, and the steps from each point indexed by ``origins`` to the next."""

    def __init__(self, batch: pa.RecordBatch, rules: FixationRules) -> None:
        self.rows = np.repeat(
            np.arange(batch.num_rows), batch["points"].value_lengths()
        )
        self.ms, self.x, self.y = (
            field.to_numpy() for field in batch["points"].flatten().flatten()
        )
        self.origins = origins = np.flatnonzero(
            (np.diff(self.rows) == 0) & (np.diff(self.ms) <= rules.max_step_ms)
        )
        self.log_speeds = np.log(
            np.hypot(np.diff(self.x), np.diff(self.y))[origins]
            / np.diff(self.ms)[origins]
            + _MIN_SPEED
        )
        self.opens = np.diff(origins, prepend=-2) > 1


def build_gaze_tracks(
    samples: DataFrame, keys: Sequence[str], time_col: str = "time_from_zero"
) -> DataFrame:
    """Materialize a sorted array of valid ``points`` per trial and minute, averaging samples in the same millisecond."""
    chunk_keys = [*keys, "minute"]
    valid_samples = derive(
        samples.filter("NOT trackloss"),
        ms=time_col,
        minute=f"floor({time_col} / {_TRACK_CHUNK_MS})",
    )
    points = summarize(
        valid_samples, [*chunk_keys, "ms"], x="avg(gaze_x)", y="avg(gaze_y)"
    )
    return materialize(
        summarize(
            points, chunk_keys, points="sort_array(collect_list(struct(ms, x, y)))"
        ).drop("minute")
    )


def _compute_expected_counts(
    chain: HiddenMarkovModel, rules: FixationRules, batch: pa.RecordBatch
) -> np.ndarray:
    steps = _GazeSteps(batch, rules)
    return chain.expected_counts(steps.log_speeds, steps.opens)


def fit_movement_hmm(
    tracks: DataFrame, rules: FixationRules = FixationRules()
) -> HiddenMarkovModel:
    """Fit the fixation/saccade HMM to the result of ``build_gaze_tracks``. Each iteration scans the data once."""
    chain, prev_log_likelihood = _INITIAL_HMM, -np.inf
    for _ in range(MAX_ITERATIONS):
        counts = sum_over_batches(
            tracks, partial(_compute_expected_counts, chain, rules)
        )
        if (
            counts is None
            or counts[0] - prev_log_likelihood <= rules.tolerance * counts[1]
        ):
            break
        chain = chain.improved(counts)
        prev_log_likelihood = counts[0]
    return chain


def detect_fixations(
    tracks: DataFrame, chain: HiddenMarkovModel, rules: FixationRules = FixationRules()
) -> DataFrame:
    """Return one row per contiguous run of fixation steps, with its start and end time, point count and centroid."""
    keys = tracks.drop("points").columns

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            steps = _GazeSteps(batch, rules)
            is_fixation = np.zeros(len(steps.ms), bool)
            is_fixation[steps.origins] = (
                chain.likeliest_states(steps.log_speeds, steps.opens)
                == chain.means.argmin()
            )
            runs = np.flatnonzero(np.diff(is_fixation, prepend=False)).reshape(-1, 2)
            runs = runs[np.diff(steps.ms[runs])[:, 0] >= rules.min_duration_ms]
            (first, last), boundaries = runs.T, (runs + [0, 1]).ravel()
            sums = np.add.reduceat(
                np.pad([steps.x, steps.y], [(0, 0), (0, 1)]), boundaries, axis=1
            )
            centroids = sums[:, ::2] / (last - first + 1)
            fixation_arrays = [
                steps.ms[first],
                steps.ms[last],
                last - first + 1,
                *centroids,
            ]
            yield pa.record_batch(
                batch.select(keys).take(steps.rows[first]).columns + fixation_arrays,
                [*keys, *_FIXATION_FIELDS],
            )

    typed_nulls = (
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in _FIXATION_FIELDS.items()
    )
    return tracks.mapInArrow(
        decode_batches, tracks.selectExpr(*keys, *typed_nulls).schema
    )
