"""Test hand-coded line selection and frame unpivoting."""

import pytest

from gazeframe.operators import hand_coded
from gazeframe.operators.groups import measure
from gazeframe.sources.raw import FRAME_TIMES
from tests.support import make_df, make_raw_df, collect_tuples


def make_coded_line(line_no, sub_num="1", picture="otter", **overrides):
    base_fields = {
        "line_no": line_no,
        "sub_num": sub_num,
        "order_name": "Study_e1",
        "target_side": "l",
    }
    return base_fields | {"target_image": picture, **overrides}


@pytest.fixture(scope="module")
def inputs(spark):
    lines = [
        make_coded_line(1, "Sub Num", prescreen_notes="Equipment Malfunction"),
        make_coded_line(2, f_0="0"),
        make_coded_line(
            3, prescreen_notes="", f_m33="1", f_0="0", f_33=".", f_67="-", f_100="0.5"
        ),
        make_coded_line(4, prescreen_notes="Equipment Malfunction"),
        make_coded_line(5, None),
        make_coded_line(6, "2", picture="oter"),
        make_coded_line(7, picture="oter"),
        make_coded_line(8, condition_name="Switch"),
        make_coded_line(9, picture="heron"),
    ]
    order_rows = [("otter", "Single", 5), ("otter", "Mixed", 6), ("heron", "Single", 2)]
    orders_df = make_df(
        spark, "target string, trial_type string, trial_number int", *order_rows
    )
    return (
        make_raw_df(spark, "coded_trials", lines),
        make_df(spark, "study_id string", ("1",)),
        orders_df.selectExpr("*", "'e1' AS study_order", "'l' AS target_side"),
    )


def test_each_line_is_labelled_with_first_matching_outcome(inputs):
    outcomes_df = hand_coded.label_line_outcomes(
        *inputs, hand_coded.select_latest_codings(*inputs)
    )
    assert collect_tuples(outcomes_df, "line_no", "trial_number", "fate") == [
        (1, None, "header"),
        (2, 5, "superseded"),
        (3, 5, "used"),
        (4, None, "equipment"),
        (5, None, "not_kept"),
        (6, None, "not_kept"),
        (7, None, "no_trial"),
        (8, 6, "used"),
        (9, 2, "used"),
    ]
    assert collect_tuples(
        hand_coded.unplaced_lines(*inputs), "line_no", "target_image"
    ) == [(7, "oter")]


def test_trials_are_ranked_within_trial_type(inputs):
    latest_df = hand_coded.select_latest_codings(*inputs)
    assert collect_tuples(latest_df, "trial_number", "trial_number_type") == [
        (2, 1),
        (5, 2),
        (6, 1),
    ]


def test_frames_are_decoded_relative_to_noun_onset(inputs):
    latest_codings = measure(hand_coded.select_latest_codings(*inputs))
    samples_df = hand_coded.decode_looks(
        hand_coded.unpivot_frames(inputs[0], (-33, 167), latest_codings)
    )
    columns = ("time_from_noun", "trackloss", "target_look", "distractor_look")
    assert collect_tuples(samples_df.filter("trial_number = 5"), *columns) == [
        (-33, False, True, False),
        (0, False, False, True),
        (33, True, False, False),
        (67, True, False, False),
        (100, False, False, False),
        (133, True, False, False),
    ]
    assert hand_coded.unpivot_frames(
        inputs[0], trials=latest_codings
    ).count() == 3 * len(FRAME_TIMES)


def test_code_counts_sum_to_total_frames(inputs):
    counts_df = hand_coded.count_codes(inputs[0].filter("line_no = 3"))
    assert collect_tuples(
        counts_df, "n_missing", "n_target", "n_distractor", "n_other"
    ) == [(232, 1, 1, 3)]
