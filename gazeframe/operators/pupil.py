"""Preprocess the pupil signal and average it over epochs and time windows.

Every step from the coverage check to baseline correction uses a window partitioned by trial, so
they share a single shuffle. Pass ``split=True`` if a trial is too long for one task.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazeframe.design import DEFAULT_PUPIL_COLUMNS, PupilColumns
from gazeframe.functions.numbers import bucketize
from gazeframe.functions.quoting import literal
from gazeframe.operators.groups import (
    attach_group_stats,
    get_max_group_rows,
    add_running_total,
)
from gazeframe.operators.tables import derive, over, summarize

BASELINE_MS = 200
LAST_TRIAL_MS = 5000
HANN_WIDTH = 11


@dataclass(frozen=True)
class Epoch:
    """A range of samples whose ``clock`` column is between ``start`` and ``stop``, inclusive.

    ``condition`` is an additional SQL filter. ``breaks`` divide the epoch into right-closed
    windows numbered from 1; samples outside them are assigned to window ``overflow``.
    """

    name: str
    clock: str
    start: int
    stop: int
    condition: str = "true"
    breaks: tuple[int, ...] = ()
    overflow: int | None = None

    @property
    def predicate(self) -> str:
        return f"({self.clock} >= {self.start} AND {self.clock} <= {self.stop} AND {self.condition})"


def _attach_trial_stats(
    df: DataFrame, cols: PupilColumns, split: bool, **aggregates: str
) -> DataFrame:
    return attach_group_stats(
        df, cols.trial_key, cols.position if split else None, **aggregates
    )


def _both_eyes_present_sql(cols: PupilColumns) -> str:
    return f"{cols.left} IS NOT NULL AND {cols.right} IS NOT NULL"


def align_to_onset(
    samples: DataFrame,
    onset_col: str,
    cols: PupilColumns = DEFAULT_PUPIL_COLUMNS,
    baseline_ms: int = BASELINE_MS,
    max_trial_ms: int = LAST_TRIAL_MS,
) -> DataFrame:
    """Add a time column relative to ``onset_col``, whose value differs between stimuli.

    Keeps the samples from ``baseline_ms`` before the onset to ``max_trial_ms`` into the trial.
    """
    aligned_df = derive(samples, **{cols.event_time: f"{cols.time} - {onset_col}"})
    return aligned_df.filter(
        f"{cols.event_time} >= {-baseline_ms} AND {cols.time} <= {max_trial_ms}"
    )


def _both_eyes_span_aggregates(cols: PupilColumns) -> dict[str, str]:
    tracked_time_sql = f"IF({_both_eyes_present_sql(cols)}, {cols.event_time}, NULL)"
    return {"_first": f"min({tracked_time_sql})", "_last": f"max({tracked_time_sql})"}


def _filter_spanning_onset(spans: DataFrame) -> DataFrame:
    return spans.filter("_first < 0 AND _last >= 0").drop("_first", "_last")


def filter_by_pupil_coverage(
    samples: DataFrame, cols: PupilColumns = DEFAULT_PUPIL_COLUMNS, split: bool = False
) -> DataFrame:
    """Keep the samples of trials with a binocular sample before the onset and another at or after it."""
    return _filter_spanning_onset(
        _attach_trial_stats(samples, cols, split, **_both_eyes_span_aggregates(cols))
    )


def find_covered_trials(
    samples: DataFrame, cols: PupilColumns = DEFAULT_PUPIL_COLUMNS
) -> DataFrame:
    """Return the trials that pass ``filter_by_pupil_coverage``, without shuffling individual samples."""
    return _filter_spanning_onset(
        summarize(
            samples,
            [*cols.trial_key, cols.condition],
            **_both_eyes_span_aggregates(cols),
        )
    )


def regress_eyes(
    samples: DataFrame, cols: PupilColumns = DEFAULT_PUPIL_COLUMNS, split: bool = False
) -> DataFrame:
    """Add ``left_fit`` and ``right_fit`` by regressing each eye on the other within each trial.

    Pupil sizes are correlated, so this reduces noise and imputes gaps in a single eye. Falls back
    to the observed value where the other eye is missing or constant.
    """
    left, right = (
        f"IF({_both_eyes_present_sql(cols)}, {eye}, NULL)"
        for eye in (cols.left, cols.right)
    )
    aggregates = {"_covariance": f"covar_pop({cols.left}, {cols.right})"}
    for side, eye in (("left", left), ("right", right)):
        aggregates |= {
            f"_{side}_{func}": f"{func}({eye})"
            for func in ("avg", "var_pop", "min", "max")
        }

    def fitted_value_sql(
        side: str, observed: str, other_side: str, predictor: str
    ) -> str:
        prediction_sql = f"_{side}_avg + try_divide(_covariance, _{other_side}_var_pop) * ({predictor} - _{other_side}_avg)"
        return f"coalesce(IF(_{other_side}_min < _{other_side}_max, {prediction_sql}, NULL), {observed})"

    return derive(
        _attach_trial_stats(samples, cols, split, **aggregates),
        left_fit=fitted_value_sql("left", cols.left, "right", cols.right),
        right_fit=fitted_value_sql("right", cols.right, "left", cols.left),
    ).drop(*aggregates)


def mean_pupil(
    samples: DataFrame, left: str = "left_fit", right: str = "right_fit"
) -> DataFrame:
    """Add ``mean_pupil``, the mean of both eyes, falling back to one eye if the other is missing."""
    return derive(
        samples, mean_pupil=f"coalesce(({left} + {right}) / 2, {left}, {right})"
    )


def _hann_average_sql(value_col: str, half_width: int, window: str) -> str:
    # The outermost weights are zero, so those two neighbours are never fetched.
    offsets = range(1 - half_width, half_width)
    weights = [literal(0.5 + 0.5 * math.cos(math.pi * k / half_width)) for k in offsets]
    neighbours = [
        f"lead({value_col}, {k}) {window}" if k else value_col for k in offsets
    ]
    terms = list(zip(weights, neighbours, strict=True))
    weighted_sum = " + ".join(
        f"coalesce({weight} * {neighbour}, 0)" for weight, neighbour in terms
    )
    total_weight = " + ".join(
        f"IF({neighbour} IS NULL, 0, {weight})" for weight, neighbour in terms
    )
    return f"IF({value_col} IS NULL, NULL, ({weighted_sum}) / ({total_weight}))"


def hann_smooth(
    samples: DataFrame,
    value_col: str = "mean_pupil",
    cols: PupilColumns = DEFAULT_PUPIL_COLUMNS,
    width: int = HANN_WIDTH,
    split: bool = False,
) -> DataFrame:
    """Add ``smoothed``, a Hann-weighted moving average over ``width`` rows within each trial.

    Weights are renormalised over non-NULL neighbours, and NULL values stay NULL.
    """
    if width < 3 or width % 2 == 0:
        raise ValueError("the Hann window needs an odd width of at least 3")
    half_width = width // 2
    order_by = [cols.time, cols.position]
    if not split:
        return derive(
            samples,
            smoothed=_hann_average_sql(
                value_col, half_width, over(cols.trial_key, order_by)
            ),
        )

    # Split trials into overlapping slices so that rows at slice boundaries keep their neighbours.
    slice_size = max(get_max_group_rows(samples.sparkSession), width)
    slice_ids_sql = f"sequence(greatest(_row - {half_width}, 0) div {slice_size}, (_row + {half_width}) div {slice_size})"
    slice_window = over([*cols.trial_key, "_slice"], ["_row"])
    return (
        add_running_total(samples, cols.trial_key, order_by, "_row", split=True)
        .transform(derive, _slice=f"explode({slice_ids_sql})")
        .transform(
            derive, smoothed=_hann_average_sql(value_col, half_width, slice_window)
        )
        .filter(f"_slice = _row div {slice_size}")
        .drop("_row", "_slice")
    )


def baseline_correct(
    samples: DataFrame,
    value_col: str = "smoothed",
    cols: PupilColumns = DEFAULT_PUPIL_COLUMNS,
    split: bool = False,
) -> DataFrame:
    """Add ``baseline``, the trial's pre-onset mean, and ``dilation``, the change from that baseline."""
    baseline_sql = f"avg(IF({cols.event_time} < 0, {value_col}, NULL))"
    baseline_df = _attach_trial_stats(samples, cols, split, baseline=baseline_sql)
    return derive(baseline_df, dilation=f"{value_col} - baseline")


def extract_epochs(samples: DataFrame, epochs: Sequence[Epoch]) -> DataFrame:
    """Return one row per sample and matching ``epoch``, with the epoch's ``clock`` value as ``epoch_time``."""
    stack_args = ", ".join(
        f"{literal(e.name)}, IF({e.predicate}, {e.clock}, NULL)" for e in epochs
    )
    stacked_df = samples.selectExpr(
        "*", f"stack({len(epochs)}, {stack_args}) AS (epoch, epoch_time)"
    )
    return stacked_df.filter("epoch_time IS NOT NULL")


def _compute_mean_dilation(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    return summarize(
        samples, keys, n_samples="count(dilation)", dilation="avg(dilation)"
    )


def compute_epoch_means(
    samples: DataFrame,
    epochs: Sequence[Epoch],
    cols: PupilColumns = DEFAULT_PUPIL_COLUMNS,
) -> DataFrame:
    """Compute mean dilation per epoch, participant and condition, pooling samples across trials."""
    return _compute_mean_dilation(
        extract_epochs(samples, epochs), ["epoch", *cols.participant, cols.condition]
    )


def compute_window_means(
    samples: DataFrame,
    epochs: Sequence[Epoch],
    cols: PupilColumns = DEFAULT_PUPIL_COLUMNS,
) -> DataFrame:
    """Compute mean dilation as in ``compute_epoch_means``, additionally grouped by ``window_number``."""
    window_number_exprs = (
        F.when(F.col("epoch") == e.name, bucketize("epoch_time", e.breaks, e.overflow))
        for e in epochs
    )
    windowed_df = derive(
        extract_epochs(samples, epochs), window_number=F.coalesce(*window_number_exprs)
    )
    return _compute_mean_dilation(
        windowed_df, ["epoch", *cols.participant, cols.condition, "window_number"]
    )
