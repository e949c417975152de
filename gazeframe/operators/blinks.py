"""Spike removal and blink interpolation for the pupil signal.

A closing eyelid makes the measured pupil size drop or jump within a few milliseconds, far faster than the iris
can move. These readings are detected by their dilation speed, using a robust threshold computed per trial and
eye (Kret and Sjak-Shie 2019, Behav. Res. Methods 51). Short gaps are then interpolated.

Every step is a window partitioned by trial, so both eyes share a single shuffle and sort. Pass
``split=True`` if a trial is too long for one task; medians and neighbour lookups remain exact.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gazeframe.design import DEFAULT_PUPIL_COLUMNS, PupilColumns
from gazeframe.functions.quoting import literal
from gazeframe.operators.groups import nearest_values
from gazeframe.operators.summaries import attach_medians
from gazeframe.operators.tables import derive, summarize

EYES = ("left", "right")
STATES = ("observed", "replaced", "filled", "rejected", "missing")

# A speed that exceeds the threshold by less than this is attributed to rounding error.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class BlinkRules:
    """Thresholds for valid readings, spike detection and gap interpolation.

    Valid readings range from ``min_size`` to ``max_size`` mm. A spike's speed exceeds the median by more than
    ``max_deviations`` median absolute deviations.
    """

    min_size: float = 1.5
    max_size: float = 9.0
    max_deviations: float = 16.0
    max_gap_ms: int = 250


def _per_eye_exprs(suffix: str, build_sql: Callable[[str], str]) -> dict[str, str]:
    return {f"{eye}_{suffix}": build_sql(eye) for eye in EYES}


def _add_speeds(readings: DataFrame, cols: PupilColumns, split: bool) -> DataFrame:
    """Add ``<eye>_speed``: the larger absolute change per millisecond between a reading and its two neighbours."""

    def speed_sql(eye: str) -> str:
        reading = f"{eye}_reading"
        rates = (
            f"abs(try_divide({reading}.size - {reading}_{side}.size, {reading}.ms - {reading}_{side}.ms))"
            for side in ("before", "after")
        )
        return f"greatest({', '.join(rates)})"

    order_by = [cols.time, cols.position]
    columns = [f"{eye}_reading" for eye in EYES]
    with_speeds = derive(
        nearest_values(readings, cols.trial_key, order_by, columns, split),
        **_per_eye_exprs("speed", speed_sql),
    )
    return with_speeds.select(*readings.columns, *(f"{eye}_speed" for eye in EYES))


def _mask_spikes(
    timed: DataFrame, rules: BlinkRules, cols: PupilColumns, split: bool
) -> DataFrame:
    """Set ``<eye>_reading`` to NULL where it is a spike. Readings with a NULL speed are kept."""

    def masked_reading_sql(eye: str) -> str:
        threshold = f"{eye}_speed_median + {literal(rules.max_deviations)} * {eye}_deviation_median"
        return f"IF({eye}_speed - ({threshold}) > {literal(_TOLERANCE)}, NULL, {eye}_reading)"

    salt_by = cols.position if split else None
    deviations = _per_eye_exprs(
        "deviation", lambda eye: f"abs({eye}_speed - {eye}_speed_median)"
    )
    with_medians = attach_medians(
        timed, cols.trial_key, [f"{eye}_speed" for eye in EYES], salt_by
    )
    with_mads = attach_medians(
        derive(with_medians, **deviations), cols.trial_key, list(deviations), salt_by
    )
    return derive(with_mads, **_per_eye_exprs("reading", masked_reading_sql)).select(
        *timed.columns
    )


def repair_blinks(
    samples: DataFrame,
    rules: BlinkRules = BlinkRules(),
    cols: PupilColumns = DEFAULT_PUPIL_COLUMNS,
    split: bool = False,
) -> DataFrame:
    """Add ``<eye>_repaired`` and ``<eye>_state`` for the left and the right eye.

    Valid readings that are not spikes are kept as 'observed'. Rows between two observed readings with different
    timestamps at most ``max_gap_ms`` apart are linearly interpolated, and marked 'replaced' if they had a size or
    'filled' if not. All other rows are NULL, and marked 'rejected' if they had a size or 'missing' if not.
    Spike detection runs only once.
    """
    size_cols = dict(zip(EYES, (cols.left, cols.right), strict=True))

    def reading_sql(eye: str) -> str:
        is_in_range = f"{size_cols[eye]} >= {literal(rules.min_size)} AND {size_cols[eye]} <= {literal(rules.max_size)}"
        return f"IF({is_in_range}, named_struct('ms', {cols.time}, 'size', {size_cols[eye]}), NULL)"

    def repaired_sql(eye: str) -> str:
        start = f"{eye}_reading_before"
        end = f"{eye}_reading_after"
        gap = f"({end}.ms - {start}.ms)"
        interpolated = f"{start}.size + try_divide(({end}.size - {start}.size) * ({cols.time} - {start}.ms), {gap})"
        return f"coalesce({eye}_reading.size, IF({gap} <= {rules.max_gap_ms}, {interpolated}, NULL))"

    def state_sql(eye: str) -> str:
        return f"""CASE WHEN {eye}_reading IS NOT NULL THEN 'observed'
                        WHEN {eye}_repaired IS NOT NULL THEN IF({size_cols[eye]} IS NULL, 'filled', 'replaced')
                        ELSE IF({size_cols[eye]} IS NULL, 'missing', 'rejected') END"""

    output_exprs = [
        _per_eye_exprs("repaired", repaired_sql),
        _per_eye_exprs("state", state_sql),
    ]
    return (
        derive(samples, **_per_eye_exprs("reading", reading_sql))
        .transform(_add_speeds, cols, split)
        .transform(_mask_spikes, rules, cols, split)
        .transform(
            nearest_values,
            cols.trial_key,
            [cols.time, cols.position],
            [f"{e}_reading" for e in EYES],
            split,
        )
        .transform(derive, **output_exprs[0])
        .transform(derive, **output_exprs[1])
        .select(*samples.columns, *output_exprs[0], *output_exprs[1])
    )


def count_repairs(
    repaired: DataFrame, cols: PupilColumns = DEFAULT_PUPIL_COLUMNS
) -> DataFrame:
    """Return ``n_samples`` per trial, ``eye`` and ``state``, with 0 for states that do not occur."""
    pairs = [(eye, state) for eye in EYES for state in STATES]
    count_exprs = {
        f"{eye}_{state}": f"count_if({eye}_state = {literal(state)})"
        for eye, state in pairs
    }
    stack_args = ", ".join(
        f"{literal(eye)}, {literal(state)}, {eye}_{state}" for eye, state in pairs
    )
    keys = [*cols.trial_key, cols.condition]
    trial_counts = summarize(repaired, keys, **count_exprs)
    return trial_counts.selectExpr(
        *keys, f"stack({len(pairs)}, {stack_args}) AS (eye, state, n_samples)"
    )
