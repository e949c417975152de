"""Estimate eye tracker calibration quality per participant: precision (scatter) and accuracy (constant offset).

Children rarely complete a validation procedure, so both are estimated from the trial data. Precision is measured
within fixations (Holmqvist, Nyström and Mulvey 2012). The offset is the mode of the fixations' displacements from
the nearest AOI centre, which is robust to looks elsewhere (Zhang and Hornof 2011). Displacements are first binned
on a bounded grid, so each participant's row has a bounded size regardless of their number of fixations.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gazeframe.functions.quoting import literal
from gazeframe.operators.aoi import ROLES, flag_aoi_hits
from gazeframe.operators.groups import MaterializedTable, lookup_join, nearest_values
from gazeframe.operators.tables import derive, summarize
from gazeframe.sources.scratch import materialize

# At 60 Hz, a longer interval between two samples means that a sample was lost.
MAX_STEP_MS = 25

_AXES = ("x", "y")


@dataclass(frozen=True)
class MeanShiftConfig:
    """Settings for Gaussian-kernel mean shift, run for ``n_steps`` iterations from a zero offset.

    All lengths are in pixels. Fixations further than ``reach`` from the nearest AOI centre are excluded.
    """

    bandwidth: float = 200.0
    reach: int = 800
    cell_size: int = 10
    n_steps: int = 30

    def __post_init__(self) -> None:
        if min(self.bandwidth, self.reach, self.cell_size, self.n_steps) <= 0:
            raise ValueError("all settings of a mode search must be positive")


def compute_fixation_precision(
    samples: DataFrame,
    fixation_keys: Sequence[str],
    by: Sequence[str],
    split: bool = False,
) -> DataFrame:
    """Compute tracker precision per ``by`` group, pooled over the valid samples of each fixation.

    ``rms_step_px`` is the RMS distance between consecutive samples, and ``sd_px`` is the RMS distance from the
    fixation centroid. ``ellipse_px2`` is the area of the ellipse containing 68% of the points. White noise has
    a ``step_ratio`` of sqrt(2); lower values indicate drift or filtering. Set ``split`` to distribute a very
    large fixation across tasks.
    """
    points = samples.selectExpr(
        *fixation_keys,
        "time_from_zero AS ms",
        "sample_seq",
        "gaze_x AS x",
        "gaze_y AS y",
    )
    with_neighbours = nearest_values(
        derive(points, point="struct(ms, x, y)"),
        fixation_keys,
        ["ms", "sample_seq"],
        ["point"],
        split,
    )
    squared_step = "pow(x - point_before.x, 2) + pow(y - point_before.y, 2)"
    per_fixation = summarize(
        derive(
            with_neighbours,
            step=f"IF(ms - point_before.ms BETWEEN 1 AND {MAX_STEP_MS}, {squared_step}, NULL)",
        ),
        fixation_keys,
        n="count(*)",
        n_steps="count(step)",
        steps="sum(step)",
        **{f"{u}{v}": f"count(*) * covar_pop({u}, {v})" for u, v in ("xx", "xy", "yy")},
    )
    pooled = summarize(
        per_fixation,
        by,
        n_fixations="count(*)",
        n_samples="sum(n)",
        rms_step_px="sqrt(try_divide(sum(steps), sum(n_steps)))",
        **{name: f"try_divide(sum({name}), sum(n - 1))" for name in ("xx", "xy", "yy")},
    )
    return derive(
        pooled,
        sd_px="sqrt(xx + yy)",
        step_ratio="try_divide(rms_step_px, sqrt(xx + yy))",
        ellipse_px2="-2 * ln(1 - 0.68D) * pi() * sqrt(IF(xx * yy < xy * xy, 0, xx * yy - xy * xy))",
    ).drop("xx", "xy", "yy")


def _bin_distances(
    fixations: DataFrame, keys: Sequence[str], config: MeanShiftConfig
) -> DataFrame:
    """Bin displacements from the nearest AOI centre into grid ``cells`` per key, each with its count and mean."""
    displacements = [
        (
            f"x - ({role}_x_left + {role}_x_right) / 2",
            f"y - ({role}_y_top + {role}_y_bottom) / 2",
        )
        for role in ROLES
    ]
    candidates = (
        f"nvl2({dx} + {dy}, struct(hypot({dx}, {dy}) AS far, {dx} AS x, {dy} AS y), NULL)"
        for dx, dy in displacements
    )
    nearest = fixations.selectExpr(
        *keys, f"inline(array(least({', '.join(candidates)})))"
    ).filter(f"far <= {config.reach}")
    binned = derive(
        nearest,
        **{f"cell_{axis}": f"floor({axis} / {config.cell_size})" for axis in _AXES},
    )
    cells = summarize(
        binned, [*keys, "cell_x", "cell_y"], n="count(*)", x="avg(x)", y="avg(y)"
    )
    return summarize(
        cells, keys, n_fixations="sum(n)", cells="collect_list(struct(n, x, y))"
    )


def estimate_modal_offsets(
    fixations: DataFrame,
    keys: Sequence[str],
    config: MeanShiftConfig = MeanShiftConfig(),
) -> DataFrame:
    """Estimate the modal offset ``mode_x``, ``mode_y`` per key, with sandwich standard errors ``se_x``, ``se_y``.

    ``fixations`` must have ``x``, ``y`` and the bounding boxes of both AOIs; rows without a box are skipped.
    A standard error is NULL if all fixations fall in one grid cell or the search ends between two peaks.
    """
    bandwidth = literal(float(config.bandwidth))

    def weighted_sum_sql(term: str, centre: str) -> str:
        kernel = f"exp(-(pow(c.x - {centre}.x, 2) + pow(c.y - {centre}.y, 2)) / (2 * {bandwidth} * {bandwidth}))"
        return (
            f"aggregate(cells, 0D, (total, c) -> total + c.n * {term.format(w=kernel)})"
        )

    update_sql = ", ".join(
        f"coalesce(try_divide({weighted_sum_sql(f'{{w}} * c.{axis}', 'm')}, {weighted_sum_sql('{w}', 'm')}), m.{axis}) AS {axis}"
        for axis in _AXES
    )
    mean_shift_sql = f"aggregate(sequence(1, {config.n_steps}), struct(0D AS x, 0D AS y), (m, step) -> struct({update_sql}))"

    def standard_error_sql(axis: str) -> str:
        residual = f"(c.{axis} - peak.{axis})"
        curvature = weighted_sum_sql(
            f"{{w}} * (1 - pow({residual} / {bandwidth}, 2))", "peak"
        )
        score_variance = weighted_sum_sql(f"pow({{w}} * {residual}, 2)", "peak")
        return f"IF(size(cells) > 1 AND {curvature} > 0, sqrt({score_variance}) / {curvature}, NULL) AS se_{axis}"

    # Exploding a single-element array stops the optimizer from inlining the search at every reference to the peak.
    peaks = derive(
        _bin_distances(fixations, keys, config),
        peak=f"explode(array({mean_shift_sql}))",
    )
    return peaks.selectExpr(
        *keys,
        "n_fixations",
        "peak.x AS mode_x",
        "peak.y AS mode_y",
        *map(standard_error_sql, _AXES),
    )


def shrink_offsets(modes: DataFrame) -> DataFrame:
    """Add ``offset_x`` and ``offset_y``, the part of each mode attributable to calibration error.

    The mean of all modes is subtracted because it reflects where the pictures attract gaze, not tracker error.
    Empirical Bayes shrinkage is applied to the remainder, which becomes 0 if the modes vary no more than their
    standard errors explain. A mode without a standard error gets an offset of 0.
    """
    modes = materialize(modes)
    global_aggs = []
    offset_exprs = {}
    for axis in _AXES:
        mode = f"nvl2(se_{axis}, mode_{axis}, NULL)"
        error_var = f"pow(se_{axis}, 2)"
        between_var = f"_all.between_{axis}"
        global_aggs += [
            f"avg({mode}) AS mean_{axis}",
            f"greatest(var_samp({mode}) - avg({error_var}), 0) AS between_{axis}",
        ]
        reliability = (
            f"coalesce(try_divide({between_var}, {between_var} + {error_var}), 0)"
        )
        offset_exprs[f"offset_{axis}"] = (
            f"{reliability} * coalesce(mode_{axis} - _all.mean_{axis}, 0)"
        )
    with_global_stats = derive(
        modes, _all=modes.selectExpr(f"struct({', '.join(global_aggs)})").scalar()
    )
    return derive(with_global_stats, **offset_exprs).drop("_all")


def correct_gaze(
    samples: DataFrame, offsets: MaterializedTable, keys: Sequence[str]
) -> DataFrame:
    """Subtract the offsets from the gaze coordinates and recompute AOI hits. ``samples`` must include the AOI boxes."""
    lookup = offsets.as_lookup().select(*keys, "offset_x", "offset_y")
    joined = lookup_join(
        samples, lookup, keys, "left", None if offsets.fits_broadcast else "sample_seq"
    )
    corrected = derive(
        joined,
        **{
            f"gaze_{axis}": f"gaze_{axis} - coalesce(offset_{axis}, 0)"
            for axis in _AXES
        },
    )
    return flag_aoi_hits(corrected).drop("offset_x", "offset_y")
