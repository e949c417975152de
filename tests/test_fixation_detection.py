"""Tests for the eye-movement hidden Markov model and fixation detection."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from gazeframe.operators.fixation_detection import (
    detect_fixations,
    fit_movement_hmm,
    build_gaze_tracks,
)
from gazeframe.operators.hidden_markov import HiddenMarkovModel
from gazeframe.plans.load import detected_fixations
from tests.support import make_df, collect_tuples

POINT_SCHEMA = (
    "trial int, time_from_zero long, gaze_x double, gaze_y double, trackloss boolean"
)


def test_forward_backward_and_viterbi_match_brute_force():
    hmm = HiddenMarkovModel(
        np.array([0.7, 0.3]),
        np.array([[0.9, 0.1], [0.4, 0.6]]),
        np.array([0.0, 2.0]),
        np.array([1.0, 0.5]),
    )
    sequences = [np.random.default_rng(n).normal(1, 1.5, n) for n in (3, 1, 8, 5)]
    expected_counts = np.zeros(14)
    expected_states = []
    for values in sequences:
        paths = np.array([*product((0, 1), repeat=len(values))])
        variances = hmm.variances[paths]
        densities = np.exp(
            -((values - hmm.means[paths]) ** 2) / (2 * variances)
        ) / np.sqrt(2 * np.pi * variances)
        joint_probs = (
            hmm.opening[paths[:, 0]]
            * hmm.moves[paths[:, :-1], paths[:, 1:]].prod(1)
            * densities.prod(1)
        )
        expected_counts[:2] += np.log(joint_probs.sum()), len(values)
        for one_hot, posterior in zip(
            np.eye(2)[paths], joint_probs / joint_probs.sum()
        ):
            moments = [one_hot.sum(axis=0), values @ one_hot, values**2 @ one_hot]
            expected_counts[2:] += posterior * np.concatenate(
                [one_hot[0], *moments, *(one_hot[:-1].T @ one_hot[1:])]
            )
        expected_states += paths[joint_probs.argmax()].tolist()
    values = np.concatenate(sequences)
    is_start = np.concatenate([np.arange(len(s)) == 0 for s in sequences])
    assert hmm.expected_counts(values, is_start) == pytest.approx(expected_counts)
    assert hmm.likeliest_states(values, is_start).tolist() == expected_states


def test_detects_synthetic_fixations_and_splits_on_gaps(spark):
    rng, rows, expected = np.random.default_rng(1), [(99, 0, 1.0, 1.0, False)], []
    for trial in range(30):
        start_ms = 0
        for fixation_idx in range(8):
            times = start_ms + 20 * np.arange(rng.choice([3, 10, 25]))
            points = rng.normal(
                [400 + 900 * (fixation_idx // 2 % 2), 600], 3, (len(times), 2)
            )
            rows += [
                (trial, int(t), *point.tolist(), False)
                for t, point in zip(times, points)
            ]
            expected += [
                (trial, start_ms, times[-1], len(times), *points.mean(axis=0))
            ] * (len(times) > 3)
            # Each fixation ends with a saccade to the other picture or a blink with no change in position.
            rows += (
                []
                if fixation_idx % 2
                else [(trial, int(times[-1]) + 20, 0.0, 0.0, True)]
            )
            start_ms = times[-1] + (20 if fixation_idx % 2 else 200)
    tracks = build_gaze_tracks(
        make_df(spark, POINT_SCHEMA, *rows, rows[-1]).repartition(5), ["trial"]
    )
    hmm = fit_movement_hmm(tracks)
    assert np.exp(hmm.means) == pytest.approx([0.28, 45], rel=0.1)
    assert collect_tuples(detect_fixations(tracks, hmm)) == [
        pytest.approx(row) for row in expected
    ]
    single_sample_track = tracks.where("trial = 99")
    assert (
        detect_fixations(
            single_sample_track, fit_movement_hmm(single_sample_track)
        ).count()
        == 0
    )
