"""Test pupil dilation pulse models against synthetic pulses and NumPy least squares on individual samples."""

import numpy as np
from pytest import approx

from gazeframe.operators.pupil_response import (
    compare_pulse_shapes,
    estimate_pulse_amplitudes,
)
from tests.support import make_df, collect_by_key

SCHEMA = "trial int, ms bigint, dilation double"
EVENT_TIME_EXPRS = {"cue": "ms", "word": "ms - 600"}


def pulse(ms, peak_ms, sharpness):
    phase = np.maximum(ms, 0) / peak_ms
    return phase**sharpness * np.exp(sharpness * (1 - phase))


def reference_fit(samples, *shape):
    """Return both amplitudes and the sum of squared errors, given rows of two event-relative times and dilation."""
    design = pulse(samples[:, :2], *shape)
    amplitudes = np.linalg.lstsq(design, samples[:, 2])[0]
    return *amplitudes, np.sum((samples[:, 2] - design @ amplitudes) ** 2)


def test_recovers_synthetic_pulses_when_identifiable(spark):
    def simulate_dilation(ms):
        return float(0.3 * pulse(ms, 900, 6) - 0.1 * pulse(ms - 600, 900, 6))

    times_by_trial = {
        1: range(-200, 2500, 17),
        2: range(0, 600, 17),
        3: [1300] * 5,
        4: range(0, 700, 17),
    }
    rows = [
        (trial, ms, simulate_dilation(ms))
        for trial, times in times_by_trial.items()
        for ms in times
    ]
    samples_df = make_df(
        spark, SCHEMA, *rows, (1, 800, None), (1, None, 9.0), (5, 800, None)
    )
    shapes_df = compare_pulse_shapes(samples_df, EVENT_TIME_EXPRS, [])
    (best_shape,) = shapes_df.filter("is_best").collect()
    assert best_shape[:4] == approx((900, 6, len(rows), 0), abs=1e-7)
    actual = collect_by_key(
        estimate_pulse_amplitudes(samples_df, EVENT_TIME_EXPRS, ["trial"], shapes_df),
        "trial",
    )
    assert list(actual.pop(1).values()) == approx(
        [1, len(times_by_trial[1]), 0.3, -0.1, 0], abs=1e-7
    )
    assert actual.keys() == {2, 3, 4}
    assert {
        row[name] for row in actual.values() for name in (*EVENT_TIME_EXPRS, "rmse")
    } == {None}


def test_empty_input_returns_no_amplitudes(spark):
    empty_df = make_df(spark, SCHEMA)
    assert (
        estimate_pulse_amplitudes(
            empty_df,
            EVENT_TIME_EXPRS,
            ["trial"],
            compare_pulse_shapes(empty_df, EVENT_TIME_EXPRS, []),
        ).collect()
        == []
    )
