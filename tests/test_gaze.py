"""Tests for quality thresholds, proportions and time polynomials."""

import math

import numpy as np
import pytest
from pytest import approx

from gazeframe.design import QualityThresholds, GazeColumns
from gazeframe.operators import gaze
from gazeframe.operators.model_terms import build_time_polynomials
from gazeframe.plans.looking import LookingAnalysis
from tests.support import make_df, collect_by_key, collect_tuples

SAMPLE_SCHEMA = """site string, study_id string, trial_number int, trial_number_type int, trial_type string,
             target string, time_from_noun bigint, trackloss boolean, target_look boolean,
             distractor_look boolean"""
GAZE_FLAGS = {
    "T": (False, True, False),
    "D": (False, False, True),
    "-": (True, None, None),
}


def trial(study_id, trial_number, trial_type, looks, site="tracked"):
    """Build one sample per character, starting at 400 ms: T = target, D = distractor, - = trackloss."""
    metadata = (site, study_id, trial_number, trial_number, trial_type, "Otter")
    return [(*metadata, 400 + i, *GAZE_FLAGS[look]) for i, look in enumerate(looks)]


def analyse_trials(spark, *trials):
    samples = make_df(spark, SAMPLE_SCHEMA, *(row for rows in trials for row in rows))
    return LookingAnalysis.from_samples(
        samples, samples.select("site", "study_id").distinct()
    )


def test_non_aoi_look_counts_as_trackloss(spark):
    schema = "i int, trackloss boolean, target_look int, distractor_look int"
    df = make_df(spark, schema, (1, False, 1, 0), (2, False, 0, 0), (3, True, 1, 0))
    valid_row = (1, False, True, False)
    assert collect_tuples(gaze.prepare_gaze(df)) == [
        valid_row,
        (2, True, None, None),
        (3, True, None, None),
    ]
    assert collect_tuples(gaze.prepare_gaze(df, non_aoi_missing=False))[1] == (
        2,
        False,
        False,
        False,
    )


def test_response_window_end_is_exclusive(spark):
    times = make_df(spark, "time_from_noun bigint", (399,), (400,), (1999,), (2000,))
    assert collect_tuples(gaze.filter_response_window(times)) == [(400,), (1999,)]


def test_trackloss_threshold_allows_45_of_96_samples_but_not_46(spark):
    analysis = analyse_trials(
        spark,
        trial("a", 1, "Single", "-" * 45 + "T" * 51),
        trial("a", 2, "Single", "-" * 46 + "T" * 50),
    )
    assert collect_tuples(analysis.trials, "trial_number", "passes") == [
        (1, True),
        (2, False),
    ]


def test_trials_are_weighted_equally_and_both_types_are_required(spark):
    analysis = analyse_trials(
        spark,
        trial("a", 1, "Single", "T"),
        trial("a", 2, "Single", "--"),
        trial("a", 3, "Single", "D" * 9),
        trial("a", 4, "Mixed", "TD-"),
        trial("a", 9, "Mixed", "TT"),
        *(
            trial("a", trial_number, "Single", "T", site="coded")
            for trial_number in range(1, 5)
        ),
    )
    expected_means = [
        ("tracked", "a", "Mixed", 2, 0.75),
        ("tracked", "a", "Single", 2, 0.5),
    ]
    assert collect_tuples(analysis.condition_means) == expected_means
    assert collect_tuples(analysis.usable_trial_counts) == [
        ("coded", "a", 4, 0, False),
        ("tracked", "a", 2, 2, True),
    ]
    assert (
        collect_by_key(analysis.participant_trackloss, "site")["tracked"]["trackloss"]
        == 3 / 17
    )
    score_columns = ("single_1", "single_2", "single_3", "mixed_4", "n_extra")
    assert collect_tuples(analysis.score_matrix, *score_columns) == [
        (1.0, None, 0.0, 0.5, 1)
    ]
    reanalysis = LookingAnalysis.from_samples(analysis.clean_samples, analysis.roster)
    assert collect_tuples(reanalysis.clean_samples) == collect_tuples(
        analysis.clean_samples
    )


def test_supports_custom_column_mapping(spark):
    cols = GazeColumns(
        ("who",),
        "item",
        "cue",
        ("Left", "Right"),
        "ms",
        "gone",
        ("face", "toy", "hand"),
    )
    df = make_df(
        spark,
        "who int, item int, cue string, gone boolean, face_look int, toy_look int, hand_look int",
        (1, 1, "Left", False, 1, 0, 0),
        (1, 1, "Left", False, 0, 0, 1),
        (1, 2, "Right", False, 0, 1, 0),
    )
    counts = gaze.count_looks(gaze.prepare_gaze(df, cols), ["who", "item", "cue"], cols)
    participants = gaze.score_participants(gaze.score_trials(counts, cols=cols), cols)
    assert collect_tuples(gaze.unpivot_conditions(participants, cols)) == [
        (1, "Left", 1, 0.5),
        (1, "Right", 1, 0.0),
    ]
    proportions = gaze.compute_aoi_proportions(counts, ["item"], cols)
    assert collect_tuples(proportions.groupBy("item").sum("prop")) == [
        (1, 1.0),
        (2, 1.0),
    ]


def test_rejects_invalid_quality_thresholds():
    for invalid_kwargs in (
        {"window_start": 2000},
        {"max_loss": 1.0},
        {"min_trials": 0},
    ):
        with pytest.raises(ValueError):
            QualityThresholds(**invalid_kwargs)


def test_proportion_transforms_match_known_values(spark):
    counts = make_df(
        spark, "y bigint, n bigint", (96, 96), (48, 96), (1, 95), (0, 27), (0, 0)
    )
    rows = collect_by_key(gaze.add_proportion_transforms(counts, "y", "n"), "y", "n")
    assert rows[96, 96]["elog"] == approx(5.262690)
    assert rows[96, 96]["logit_adjusted"] == approx(math.log(189))
    assert rows[96, 96]["arcsine"] == approx(math.pi / 2)
    assert (rows[48, 96]["weight"], rows[0, 27]["weight"]) == approx((24.25, 0.4910714))
    assert list(rows[0, 0].values()) == [0, 0, *[None] * 5]


def test_adjusted_logit_is_null_when_all_proportions_are_0_or_1(spark):
    counts = make_df(spark, "y bigint, n bigint", (3, 3), (0, 3))
    assert collect_tuples(
        gaze.add_proportion_transforms(counts, "y", "n"), "logit_adjusted"
    ) == [(None,), (None,)]


def compute_basis_matrix(spark, times, degree):
    basis_df = build_time_polynomials(
        make_df(spark, "t bigint", *((t,) for t in times)), "t", degree
    )
    return np.array(collect_tuples(basis_df), dtype=float)[:, 2:]


def test_time_basis_ignores_duplicate_times(spark):
    basis = compute_basis_matrix(spark, [*range(400, 2000, 100), 400, 400], 7)
    assert basis.T @ basis == approx(np.eye(7))
    assert basis.sum(axis=0) == approx(np.zeros(7))
    assert basis[-1, :2] == approx([0.406745, 0.463099], abs=1e-6)


def test_irregular_spacing_yields_polynomials_in_time_not_rank(spark):
    times = [0, 100, 700, 800]
    basis = compute_basis_matrix(spark, times, 5)
    for degree in (1, 2, 3):
        coefficients = np.polyfit(times, basis[:, degree - 1], degree)
        assert coefficients[0] > 0
        assert np.polyval(coefficients, times) == approx(basis[:, degree - 1])
    assert np.isnan(basis[:, 3:]).all()
    assert np.isnan(compute_basis_matrix(spark, [400], 2)).all()


@pytest.mark.usefixtures("at_either_scale")
@pytest.mark.parametrize(
    "times", [[10**12 + k * k for k in range(30_000)], [0, 1, 2, 3, 4, 5, 60, 61, 62]]
)
def test_time_basis_is_orthonormal_for_any_size_and_spacing(spark, times):
    result = np.array(
        collect_tuples(
            build_time_polynomials(
                make_df(spark, "t bigint", *((t,) for t in times)), "t", 7
            )
        )
    )
    assert result[:, 1].tolist() == list(range(1, len(times) + 1))
    assert result[:, 2:].T @ result[:, 2:] == approx(np.eye(7), abs=1e-9)
    assert result[:, 2:].sum(axis=0) == approx(np.zeros(7), abs=1e-9)


@pytest.mark.parametrize(
    ("states", "expected"),
    [
        ("0T 33T 67- 100D", ("target", 67, 100, True)),
        ("0D 33- 67D 100T", ("distractor", 33, 100, False)),
        ("0T 33T 33D", ("target", 33, 33, True)),
        ("0T 33- 67T", ("target", None, None, None)),
        ("0T 0D 33D", ("away", None, None, None)),
        ("0T 0- 33D", ("away", None, None, None)),
        ("100T 133D", ("away", None, None, None)),
    ],
)
def test_finds_first_gaze_shift(spark, states, expected):
    rows = [
        (1, int(state[:-1]), state[-1] == "T", state[-1] == "D")
        for state in states.split()
    ]
    samples = make_df(
        spark,
        "trial int, time_from_noun bigint, target_look boolean, distractor_look boolean",
        *rows,
    )
    assert collect_tuples(gaze.find_first_shifts(samples, ["trial"])) == [
        (1, *expected)
    ]
