"""Tests for segmenting the eye-tracker log into trials."""

import math
import random
from itertools import groupby

import pytest

from gazeframe.operators import audits, tracker
from gazeframe.operators.groups import BROADCAST_BYTES_SETTING, MAX_GROUP_ROWS_SETTING
from tests.support import make_df, make_raw_df, settings, collect_tuples

A = "Otter_EngSingle_L.wmv"
B = "Heron_FrMixed_R.wmv"


def make_log_row(sample_seq, video, timestamp_ms, event=None, recording="Study_S1_E1"):
    row = {"sample_seq": sample_seq, "recording_name": recording, "media_name": video}
    return row | {"recording_timestamp": timestamp_ms, "studio_event": event}


def media_fixes(spark):
    fix = {
        "media_name": "Oter_EngDraft_L",
        "study_order": "E1",
        "fixed_name": "Otter_EngSingle_L",
    }
    return make_raw_df(spark, "media_fixes", [fix])


def build_trial_index(spark, rows):
    roster = make_df(spark, "study_id string", ("S1",), ("S2",))
    log = make_raw_df(spark, "tracker_samples", rows)
    segments = tracker.build_run_segments(log, media_fixes(spark))
    return log, tracker.index_trials(segments, roster)


def test_event_markers_affect_trial_numbering_but_not_start_time(spark):
    _, index = build_trial_index(
        spark,
        [
            make_log_row(1, A, 90, "MovieStart"),
            make_log_row(2, A, 100),
            make_log_row(3, "Pinwheel.wmv", 110),
            make_log_row(4, None, 115),
            make_log_row(5, "Oter_EngDraft_L.wmv", 120),
            make_log_row(5, "Oter_EngDraft_L.wmv", 120),
            make_log_row(6, B, 130, "MovieStart"),
            make_log_row(7, "Drum_EngFiller_L.wmv", 135),
            make_log_row(8, A, 140),
            make_log_row(9, A, 5, recording="Study_S1_E1_2"),
            make_log_row(10, A, 150, recording="Study_S9_E1"),
            make_log_row(11, A, 160, recording="Calibration"),
        ],
    )
    columns = (
        "trial_number",
        "trial_number_type",
        "trial_start",
        "trial_end",
        "n_samples",
    )
    expected = [(1, 1, 100, 120, 2), (3, 2, 140, 140, 1), (4, 3, 5, 5, 1)]
    assert collect_tuples(tracker.list_trials(index), *columns) == expected


def make_random_log(seed):
    """Generate interleaved rows for two participants, with gaps, duplicates, event markers and very short trials."""
    rng = random.Random(seed)
    sample_seq = -3000
    videos = {"S1": A, "S2": A}
    rows = []
    for step in range(6000):
        sample_seq += rng.choice([1] * 200 + [2, 700, 10**9])
        study_id = "S2" if 2000 < step < 3500 and rng.random() < 0.5 else "S1"
        if rng.random() < (0.3 if 1000 < step < 1200 else 0.002):
            videos[study_id] = rng.choice([A, B, "Moose_EngSingle_R.wmv"])
        event = "OperatorNote" if rng.random() < 0.1 else None
        row = make_log_row(
            sample_seq,
            videos[study_id],
            rng.randrange(10**6),
            event,
            f"Study_{study_id}_E1",
        )
        rows += [row] * rng.choice([1] * 500 + [2, 5, 40])
    return rows


def compute_reference_samples(rows):
    deduplicated = sorted({row["sample_seq"]: row for row in rows}.items())
    for study_id in ("S1", "S2"):
        participant_rows = [
            row for _, row in deduplicated if f"_{study_id}_" in row["recording_name"]
        ]
        type_counts = {"Single": 0, "Mixed": 0}
        for number, (video, run) in enumerate(
            groupby(participant_rows, lambda row: row["media_name"]), start=1
        ):
            if samples := [row for row in run if row["studio_event"] is None]:
                trial_type = "Mixed" if "Mixed" in video else "Single"
                type_counts[trial_type] += 1
                start = min(row["recording_timestamp"] for row in samples)
                for row in samples:
                    yield row["sample_seq"], study_id, number, type_counts[
                        trial_type
                    ], row["recording_timestamp"] - start


@pytest.mark.parametrize(
    "conf",
    [
        {},
        {
            MAX_GROUP_ROWS_SETTING: "5",
            BROADCAST_BYTES_SETTING: "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ],
    ids=["small", "as_if_huge"],
)
def test_trial_samples_match_reference_implementation_on_random_log(spark, conf):
    rows = make_random_log(seed=len(conf))
    with settings(spark, conf):
        log, index = build_trial_index(spark, random.Random(0).sample(rows, len(rows)))
        samples = tracker.get_trial_samples(
            log, tracker.materialize_segments(index), media_fixes(spark)
        )
        columns = (
            "sample_seq",
            "study_id",
            "trial_number",
            "trial_number_type",
            "time_from_zero",
        )
        assert collect_tuples(samples, *columns) == sorted(
            compute_reference_samples(rows)
        )


def test_trackloss_requires_missing_gaze_point_or_both_eyes_invalid(spark):
    cases = [
        (1.0, 4, 0, False),
        (1.0, 2, 2, True),
        (1.0, None, 4, False),
        (1.0, 1, 1, False),
    ]
    cases += [(None, 0, 0, True), (math.nan, 0, 0, True)]
    schema = "gaze_point_x_adc_spx double, validity_left int, validity_right int, lost boolean"
    df = make_df(spark, schema, *cases).selectExpr("*", "1D AS gaze_point_y_adc_spx")
    assert all(
        actual is expected
        for actual, expected in collect_tuples(
            tracker.flag_trackloss(df), "trackloss", "lost"
        )
    )


def test_data_dictionary_counts_duplicate_rows_once(spark):
    rows = [
        {
            "sample_seq": 2**60 + i,
            "media_name": f"video {i}",
            "studio_event": event,
            "pupil_left": size,
        }
        for i, (event, size) in enumerate(
            [("é", 0.0), ("Z", -0.0), ("", math.nan), ("a", 3.5), *[(None, None)] * 7]
        )
    ]
    log = make_raw_df(spark, "tracker_samples", rows + rows[2:])
    column_stats = {
        row[0]: row[1:] for row in collect_tuples(audits.build_data_dictionary(log))
    }
    assert column_stats["sample_seq"] == ("numeric", 0, 11, 2.0**60, 2.0**60, None)
    assert column_stats["pupil_left"] == ("numeric", 8, 2, 0.0, 3.5, None)
    assert column_stats["pupil_right"] == ("numeric", 11, 0, None, None, None)
    assert column_stats["studio_event"] == ("character", 7, 4, None, None, ", Z, a, é")
    assert column_stats["media_name"] == ("character", 0, 11, None, None, None)
    assert "exported_at" not in column_stats
