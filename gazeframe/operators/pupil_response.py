"""Deconvolve overlapping pupil responses to closely spaced events.

A pupil response lasts for seconds, so a window after the noun still contains the response to the article.
Dilation is therefore modelled as one pulse per event, each with the Erlang shape of Hoeks and Levelt (1993), and
amplitudes are estimated by least squares. Both steps are plain aggregations, so large trials cause no data skew:
the shape is selected from sums per time point of the design, and a trial's amplitudes are computed from seven sums.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from gazeframe.functions.quoting import literal, sql_literals
from gazeframe.operators.tables import derive, over, summarize

# Shape search grid. The published shape peaks at 930 ms with a sharpness of 10.1; lower sharpness widens the pulse.
PEAKS_MS = tuple(range(500, 2501, 100))
SHARPNESS_VALUES = (0.5, 0.75, 1.0, 1.5, 2.0, 3.0, 4.0, 6.0, 8.0, 10.1)

# Two pulses are treated as collinear unless more than this fraction of each is unexplained by the other.
_COLLINEARITY_TOLERANCE = 1e-3

# A pulse counts as observed only if its sum of squares exceeds this, the equivalent of one sample at half amplitude.
_MIN_PULSE_COVERAGE = 0.25


def _pulse_sql(time_sql: str) -> str:
    """Build SQL for a unit-amplitude pulse starting at time 0, parameterised by ``peak_ms`` and ``sharpness``."""
    phase = f"(({time_sql}) / peak_ms)"
    return f"IF({phase} > 0, exp(sharpness * (1 + ln({phase}) - {phase})), 0)"


def _fit_pulses(df: DataFrame, keys: Sequence[str], events: Sequence[str]) -> DataFrame:
    """Fit two pulses per group, given a time column per event and the aggregates ``n``, ``total`` and ``squares``.

    ``rss`` is the residual sum of squares. It and the amplitudes are NULL where the pulses are not identifiable.
    """
    event_a, event_b = events
    sums = summarize(
        derive(df, a=_pulse_sql(event_a), b=_pulse_sql(event_b)),
        keys,
        n_samples="sum(n)",
        squares="sum(squares)",
        **{f"{u}{v}": f"sum(n * {u} * {v})" for u, v in ("aa", "ab", "bb")},
        **{f"{u}y": f"sum({u} * total)" for u in "ab"},
    )
    identifiable = f"aa * bb - ab * ab > {literal(_COLLINEARITY_TOLERANCE)} * aa * bb AND least(aa, bb) > {_MIN_PULSE_COVERAGE}"
    determinant = f"IF({identifiable}, aa * bb - ab * ab, NULL)"
    amplitudes = {
        event_a: f"(bb * ay - ab * `by`) / {determinant}",
        event_b: f"(aa * `by` - ab * ay) / {determinant}",
    }
    fitted_df = derive(
        derive(sums, **amplitudes), rss=f"squares - {event_a} * ay - {event_b} * `by`"
    )
    return fitted_df.select(*keys, "n_samples", *events, "squares", "rss")


def _prepare_observations(
    samples: DataFrame,
    keys: Sequence[str],
    event_times: Mapping[str, str],
    value_col: str,
) -> DataFrame:
    time_exprs = (f"{time_sql} AS {event}" for event, time_sql in event_times.items())
    observations = samples.selectExpr(
        *keys,
        *time_exprs,
        "1L AS n",
        f"{value_col} AS total",
        f"{value_col} * {value_col} AS squares",
    )
    return observations.dropna(subset=["total", *event_times])


def compare_pulse_shapes(
    samples: DataFrame,
    event_times: Mapping[str, str],
    by: Sequence[str],
    value_col: str = "dilation",
    peaks_ms: Sequence[int] = PEAKS_MS,
    sharpness_values: Sequence[float] = SHARPNESS_VALUES,
) -> DataFrame:
    """Compute each shape's overall ``rmse`` and ``is_best`` flag, fitting amplitudes per level of ``by``.

    ``event_times`` maps each of the two events to SQL for the time since that event. A level whose pulses are not
    identifiable is predicted as zero. Ties are broken by earliest peak, then lowest sharpness.
    """
    observations = _prepare_observations(samples, by, event_times, value_col)
    time_point_sums = summarize(
        observations,
        [*by, *event_times],
        n="sum(n)",
        total="sum(total)",
        squares="sum(squares)",
    )
    # The aggregated rows fit in one task, but repartition because each is about to be expanded for every shape.
    candidates = derive(
        time_point_sums, peak_ms=f"explode(array({sql_literals(peaks_ms)}))"
    ).repartition(len(peaks_ms), "peak_ms")
    candidates = derive(
        candidates, sharpness=f"explode(array({sql_literals(sharpness_values)}))"
    )
    shapes = summarize(
        _fit_pulses(candidates, ["peak_ms", "sharpness", *by], list(event_times)),
        ["peak_ms", "sharpness"],
        n_samples="sum(n_samples)",
        rmse="sqrt(greatest(sum(coalesce(rss, squares)), 0) / sum(n_samples))",
    )
    return derive(
        shapes, is_best=f"row_number() {over([], ['rmse', 'peak_ms', 'sharpness'])} = 1"
    )


def estimate_pulse_amplitudes(
    samples: DataFrame,
    event_times: Mapping[str, str],
    keys: Sequence[str],
    shapes: DataFrame,
    value_col: str = "dilation",
) -> DataFrame:
    """Estimate event amplitudes and the fit's ``rmse`` per group, e.g. per trial, using the best of ``shapes``.

    The results are NULL where the two pulses are not identifiable. Samples with missing values are skipped.
    """
    best_shape = (
        shapes.filter("is_best").selectExpr("struct(peak_ms, sharpness)").scalar()
    )
    observations = derive(
        _prepare_observations(samples, keys, event_times, value_col), shape=best_shape
    ).selectExpr("*", "shape.*")
    rmse_sql = "IF(rss < 0, 0, sqrt(rss / n_samples)) AS rmse"
    return _fit_pulses(observations, keys, list(event_times)).selectExpr(
        *keys, "n_samples", *event_times, rmse_sql
    )
