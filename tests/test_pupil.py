"""Test pupil signal preprocessing."""

import random

import numpy as np
import pytest
from pytest import approx

from gazeframe.operators import pupil
from gazeframe.operators.groups import MAX_GROUP_ROWS_SETTING
from gazeframe.plans.pupillometry import EPOCHS
from tests.support import make_df, settings, collect_tuples

SAMPLE_SCHEMA = """study_id string, trial_number int, sample_seq bigint, time_from_zero bigint,
             time_from_article bigint, pupil_left double, pupil_right double"""


def trials(spark, *trial_samples):
    """Build a DataFrame with one trial per list of (left, right) pupil sizes. Article onset is the third sample."""
    rows = (
        (
            "a",
            trial_number,
            1000 * trial_number + i,
            2400 + 10 * i,
            10 * (i - 2),
            *pupil_sizes,
        )
        for trial_number, samples in enumerate(trial_samples)
        for i, pupil_sizes in enumerate(samples)
    )
    return make_df(spark, SAMPLE_SCHEMA, *rows)


def collect_column(df, name):
    return [value for _, value in collect_tuples(df, "sample_seq", name)]


def test_alignment_window_bounds_are_inclusive(spark):
    df = make_df(spark, "time_from_zero bigint", (2199,), (2200,), (5000,), (5001,))
    aligned_df = pupil.align_to_onset(df.selectExpr("*", "2400 AS onset"), "onset")
    assert collect_tuples(aligned_df, "time_from_article") == [(-200,), (2600,)]


def test_coverage_filter_requires_both_eyes_before_and_after_onset(spark):
    binocular, left_only = (4.0, 4.0), (4.0, None)
    df = trials(
        spark,
        [left_only, binocular, binocular],
        [left_only, left_only, binocular],
        [binocular, binocular, left_only],
    )
    assert (
        collect_tuples(pupil.filter_by_pupil_coverage(df), "trial_number") == [(0,)] * 3
    )


def test_each_eye_is_predicted_from_the_other(spark):
    df = trials(spark, [(3.0, 5.0), (4.0, 7.0), (None, 9.0), (6.0, None), (None, None)])
    fitted_df = pupil.mean_pupil(pupil.regress_eyes(df))
    assert collect_column(fitted_df, "left_fit") == approx([3, 4, 5, 6, None])
    assert collect_column(fitted_df, "right_fit") == approx([5, 7, 9, 11, None])
    assert collect_column(fitted_df, "mean_pupil") == approx([4, 5.5, 7, 8.5, None])


def test_zero_variance_eye_is_not_used_as_predictor(spark):
    df = trials(spark, [(3.0, 0.1), (4.0, 0.1), (5.0, 0.1), (None, 0.7)])
    fitted_df = pupil.regress_eyes(df)
    assert collect_column(fitted_df, "left_fit") == [3, 4, 5, None]
    assert collect_column(fitted_df, "right_fit") == approx([0.1, 0.1, 0.1, 0.7])


@pytest.mark.parametrize("split", [False, True])
def test_hann_filter_matches_per_trial_convolution(spark, split):
    rng = random.Random(3)
    signals = [
        [rng.choice([None, *[rng.random()] * 4]) for _ in range(n)]
        for n in (100, 3, 1, 24)
    ]
    expected = []
    for signal in signals:
        values = np.array(signal, dtype=float)
        total, weight = (
            np.convolve(series, np.hanning(11))[5:-5]
            for series in (np.nan_to_num(values), values >= 0)
        )
        expected += [
            None if v is None else t / w
            for v, t, w in zip(signal, total, weight, strict=True)
        ]
    df = trials(spark, *([(value, None) for value in signal] for signal in signals))
    with settings(spark, {MAX_GROUP_ROWS_SETTING: "12"}):
        smoothed_df = pupil.hann_smooth(df, "pupil_left", split=split)
        assert collect_column(smoothed_df, "smoothed") == approx(expected)


def test_constant_signal_has_zero_dilation(spark):
    smoothed_df = pupil.hann_smooth(
        trials(spark, [(4.2, None)] * 8, [(3.0, None)] * 3), "pupil_left"
    )
    corrected_df = pupil.baseline_correct(smoothed_df)
    assert collect_column(corrected_df, "baseline") == approx([4.2] * 8 + [3.0] * 3)
    assert collect_column(corrected_df, "dilation") == approx([0] * 11)


def test_even_filter_width_raises(spark):
    with pytest.raises(ValueError):
        pupil.hann_smooth(trials(spark, []), "pupil_left", width=10)


def test_samples_outside_window_bounds_are_grouped_into_null_window(spark):
    times = [2299, 2300, 2301, 2500, 2501, 2900, 2999, 3000, 3001, 4800, 4998, 4999]
    df = make_df(
        spark, "time_from_zero bigint", *((time,) for time in times)
    ).selectExpr(
        "*",
        "time_from_zero - 2300 time_from_article",
        "'a' study_id",
        "'Mixed' trial_type",
        "1D dilation",
    )
    assert collect_tuples(
        pupil.compute_window_means(df, EPOCHS), "epoch", "window_number", "n_samples"
    ) == [
        ("article", None, 2),
        ("article", 1, 2),
        ("article", 2, 1),
        ("article", 3, 1),
        ("noun", 1, 1),
        ("noun", 9, 1),
        ("noun", 10, 2),
    ]
