"""Test latency estimates and confidence intervals against a standard resampling bootstrap."""

import numpy as np
import pytest
from pytest import approx

from gazeframe.design import GazeColumns
from gazeframe.operators.latencies import BootstrapConfig, bootstrap_latencies
from gazeframe.plans.looking_statistics import looking_onset_latencies
from tests.support import assert_same_table, make_df, collect_by_key

SCHEMA = "who int, kind string, bin_start bigint, rise double"
COLUMNS = GazeColumns(
    participant=("who",), condition="kind", conditions=("late", "early")
)
BIN_STARTS = range(0, 1200, 100)


def reference_latencies(curves):
    """Return the divergence and half-rise latencies for a matrix of participants by 100 ms bins."""
    means = np.nanmean(curves, axis=0)
    t = (
        means
        / np.nanstd(curves, axis=0, ddof=1)
        * np.sqrt(np.isfinite(curves).sum(axis=0))
    )
    divergence_ms = next(
        (100 * i for i in range(len(t) - 2) if all(t[i : i + 3] > 1.96)), np.nan
    )
    i = next(i for i, mean in enumerate(means) if mean >= max(means) / 2)
    return divergence_ms, np.interp(
        max(means) / 2, means[i - 1 : i + 1], [100 * i - 50, 100 * i + 50]
    )


def test_latencies_are_exact_and_intervals_match_reference_bootstrap(spark):
    rng = np.random.default_rng(40)
    bin_centres = np.array(BIN_STARTS) + 50
    true_curves = np.array(
        [0.3 / (1 + np.exp((midpoint - bin_centres) / 70)) for midpoint in (700, 500)]
    )
    values = true_curves + rng.normal(0, 0.15, (300, *true_curves.shape))
    values[rng.random(values.shape) < 0.05] = np.nan
    rows = [
        (
            participant,
            COLUMNS.conditions[condition],
            BIN_STARTS[i],
            value if np.isfinite(value) else None,
        )
        for (participant, condition, i), value in np.ndenumerate(values)
    ]

    def compute_latencies(sample):
        late, early = (
            np.array(reference_latencies(sample[:, condition])) for condition in (0, 1)
        )
        return np.array([late, early, late - early])

    df = make_df(spark, SCHEMA, *rows)
    result_df = bootstrap_latencies(df, "rise", BIN_STARTS, COLUMNS)
    actual = collect_by_key(result_df, "measure", "curve")
    ci_bounds = np.quantile(
        [compute_latencies(values[rng.integers(300, size=300)]) for _ in range(1000)],
        [0.025, 0.975],
        axis=0,
    )
    for (i, j), latency in np.ndenumerate(compute_latencies(values)):
        row = actual[
            ("divergence", "half_rise")[j], ("late", "early", "late - early")[i]
        ]
        assert (
            row["latency_ms"],
            row["n_participants"],
            row["share_defined"],
        ) == approx((latency, 300, 1))
        assert [row["ci_low"], row["ci_high"]] == approx(
            ci_bounds[:, i, j], abs=(100, 5)[j]
        )
    assert actual["half_rise", "late - early"]["latency_ms"] == approx(200, abs=30)
    assert_same_table(
        bootstrap_latencies(df.repartition(5), "rise", BIN_STARTS, COLUMNS), result_df
    )


def test_latency_is_null_for_curves_without_variance_or_rise(spark):
    curves = {"late": [0.0, 0.1, 0.3, 0.4], "early": [0.4, 0.3, 0.2, 0.1]}
    rows = [
        (1, condition, 100 * i, value)
        for condition, values in curves.items()
        for i, value in enumerate(values)
    ]
    result_df = bootstrap_latencies(
        make_df(spark, SCHEMA, *rows, *rows, (2, "late", 5000, 1.0)),
        "rise",
        BIN_STARTS,
        COLUMNS,
    )
    actual = collect_by_key(result_df, "measure", "curve")
    late_half_rise = actual.pop(("half_rise", "late"))
    assert (late_half_rise["latency_ms"], late_half_rise["n_participants"]) == approx(
        (200, 1)
    )
    assert late_half_rise["share_defined"] == approx(1 - np.exp(-1), abs=0.04)
    assert [
        (row["latency_ms"], row["ci_low"], row["share_defined"])
        for row in actual.values()
    ] == [(None, None, 0)] * 5


def test_empty_input_returns_no_rows_and_invalid_config_raises(spark):
    assert (
        bootstrap_latencies(make_df(spark, SCHEMA), "rise", BIN_STARTS, COLUMNS).count()
        == 0
    )
    with pytest.raises(ValueError, match="level"):
        BootstrapConfig(level=95)
