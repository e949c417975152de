"""End-to-end query tests on a small synthetic study with hand-computed expected results."""

from datetime import datetime

import pytest

from gazeframe.sources.raw import SCHEMAS, table_path
from tests.support import collect_by_key, make_raw_df, run_queries

VIDEOS = ["Otter_EngSingle_L.wmv", "Otter_EngMixed_L.wmv"]
GAZE_COORDINATES = {
    "T": (130.0, 140.0),
    "t": (150.0, 160.0),
    "D": (440.0, 550.0),
    "N": (440.0, 150.0),
    "-": (None, None),
}

# (gaze codes, fixation indices) per trial: one character per sample, every 100 ms from 400 ms after noun onset.
TRIALS = [
    ("Tt-DDN", "777559"),
    ("TTTD", "1112"),
    ("TTTT", "1111"),
    ("TDDD", "1222"),
    ("T---", "1111"),
]


def make_tracker_log():
    for trial_idx, (gaze_codes, fixations) in enumerate(TRIALS):
        base_row = {
            "recording_name": "Study_S1_E1",
            "media_name": VIDEOS[trial_idx % 2],
            "gaze_event_type": "Fixation",
        }
        yield base_row | {
            "sample_seq": 100 * trial_idx,
            "recording_timestamp": 10_000 * trial_idx,
        }
        for i, (gaze_code, fixation) in enumerate(
            zip(gaze_codes, fixations, strict=True)
        ):
            yield base_row | {
                "sample_seq": 100 * trial_idx + i + 1,
                "recording_timestamp": 10_000 * trial_idx + 3400 + 100 * i,
                "fixation_index": int(fixation),
                "gaze_event_duration": 50 * int(fixation),
                "gaze_point_x_adc_spx": GAZE_COORDINATES[gaze_code][0],
                "gaze_point_y_adc_spx": GAZE_COORDINATES[gaze_code][1],
            }


def make_aoi_row(name, left, top):
    corners = dict(
        x1=left,
        x2=left + 100,
        x3=left + 100,
        x4=left,
        y1=top,
        y2=top,
        y3=top + 100,
        y4=top + 100,
    )
    return {"aoi_name": f"Eng_target_{name}", **corners}


def make_coding_row(line_no, image, export_day, frame_codes):
    row = {
        "line_no": line_no,
        "sub_num": "1",
        "order_name": "Study_e1",
        "target_side": "l",
        "target_image": image,
    }
    frames = dict(zip(("f_0", "f_33", "f_67", "f_100", "f_133", "f_167"), frame_codes))
    return row | frames | {"exported_at": datetime(2020, 1, export_day)}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    base_row = {"study_order": "e1", "target_side": "l", "trial_type": "Single"}
    tables = {
        "tracker_samples": list(make_tracker_log()),
        "tracked_subjects": [
            {
                "study_id": "S1",
                "keeper": 1,
                "study_language": "English",
                "child_dom_lang": "French",
                "edu_years": 15,
            }
        ],
        "aoi_boxes": [
            make_aoi_row("Otter_Single_L", 100.0, 100.0),
            make_aoi_row("Heron_Single_R", 400.0, 500.0),
        ],
        "picture_pairs": [{"target": "Otter", "distractor": "Heron"}],
        "coded_subjects": [{"study_id": "1"}],
        "keeper_decisions": [
            {
                "decision_id": 1,
                "study_id": "1",
                "keeper": "Y",
                "decided_at": datetime(2020, 1, 1),
            }
        ],
        "trial_orders": [
            base_row | {"target": "otter", "trial_number": 1},
            base_row | {"target": "heron", "trial_number": 2},
        ],
        "coded_trials": [
            make_coding_row(1, "otter", 1, "11-00"),
            make_coding_row(2, "heron", 1, "1111"),
            make_coding_row(3, "heron", 1, "0000"),
            make_coding_row(4, "otter", 2, "000000"),
            make_coding_row(5, "otter", 3, "11.000"),
        ],
    }
    data_dir = str(tmp_path_factory.mktemp("worked"))
    for name in SCHEMAS:
        make_raw_df(spark, name, tables.get(name, [])).write.parquet(
            table_path(data_dir, name)
        )
    return run_queries(
        spark,
        data_dir,
        ["tracker_fixations", "trial_target_looking", "coder_agreement"],
    )


def test_fixations_are_ordered_by_time_with_centroids_and_distances(results):
    fixations = collect_by_key(
        results["tracker_fixations"], "trial_number", "fixation_number"
    )
    columns = (
        "fixation_index",
        "n_samples",
        "start_ms",
        "end_ms",
        "duration_ms",
        "x",
        "y",
        "aoi",
        "distance_px",
    )
    assert [
        tuple(fixations[1, number][name] for name in columns) for number in (1, 2, 3)
    ] == [
        (7, 2, 3400, 3500, 350, 140.0, 150.0, "target", None),
        (5, 2, 3700, 3800, 250, 440.0, 550.0, "distractor", 500.0),
        (9, 1, 3900, 3900, 450, 440.0, 150.0, "neither", 400.0),
    ]
    assert len(fixations) == 9


def test_target_looking_excludes_trackloss_samples_and_high_trackloss_trial(results):
    columns = (
        "trial_type",
        "samples_in_aoi",
        "samples_total",
        "prop",
        "study_lang_dom",
        "edu_years",
        "lang_mix",
    )
    trials = collect_by_key(results["trial_target_looking"], "trial_number")
    assert {
        number: tuple(row[name] for name in columns) for number, row in trials.items()
    } == {
        1: ("Single", 2, 4, 0.5, "non", 15, None),
        2: ("Mixed", 3, 4, 0.75, "non", 15, None),
        3: ("Single", 4, 4, 1.0, "non", 15, None),
        4: ("Mixed", 1, 4, 0.25, "non", 15, None),
    }


def test_coder_agreement_compares_first_and_last_export(results):
    # The two codings share five frames and differ only in the middle one, which counts as a gaze shift
    # along with its two neighbours.
    rows = {tuple(row.values()) for row in results["coder_agreement"].to_pylist()}
    assert rows == {
        (study_id, 2, 1, 5, 3, 4 / 5, 2 / 3, 1.0) for study_id in ("1", None)
    }
