"""Test participant rosters and areas of interest (AOIs). All participant data is synthetic."""

import math
from datetime import datetime

from gazeframe.operators import aoi, roster
from tests.support import make_df, collect_by_key, make_raw_df, collect_tuples


def make_decision(decision_id, study_id, keeper, day=1, reason=None):
    record = {
        "decision_id": decision_id,
        "study_id": study_id,
        "keeper": keeper,
        "reason": reason,
    }
    return record | {"decided_at": datetime(2024, 1, day)}


def test_selects_latest_decision_and_breaks_ties_by_decision_id(spark):
    decisions = [make_decision(1, "a", "Y", day=5), make_decision(2, "a", "N", day=2)]
    decisions += [make_decision(3, "b", "Y"), make_decision(4, "b", None)]
    latest_df = roster.get_latest_decisions(
        make_raw_df(spark, "keeper_decisions", decisions)
    )
    assert collect_tuples(latest_df, "study_id", "keeper", "n_decisions") == [
        ("a", "Y", 2),
        ("b", None, 2),
    ]


def test_language_dominance_uses_comprehension_then_vocabulary(spark):
    vocab_sizes = {
        "clear": ("10", "90"),
        "tie": (" 10", "90.0"),
        "even": ("5", "5"),
        "none": ("NC", "7"),
    }
    subjects = [
        {
            "study_id": study_id,
            "order_code": "E1",
            "vocab_eng": english,
            "vocab_sp": spanish,
        }
        for study_id, (english, spanish) in vocab_sizes.items()
    ]
    scores = [
        ("clear", 7.0, 8.0),
        ("clear", 9.0, math.nan),
        ("tie", 8.0, 8.0),
        ("even", 8.0, 8.0),
    ]
    roster_df = roster.build_coded_roster(
        make_raw_df(spark, "coded_subjects", subjects),
        make_df(spark, "subj_id string, comp_e double, comp_s double", *scores),
        make_raw_df(
            spark,
            "keeper_decisions",
            [make_decision(i, study_id, "Y") for i, study_id in enumerate(vocab_sizes)],
        ),
    )
    columns = (
        "child_dom_lang",
        "study_lang_dom",
        "vocab_dom",
        "vocab_non_dom",
        "vocab_total",
    )
    assert collect_tuples(roster_df, "study_id", *columns) == [
        ("clear", "English", "dom", 10, 90, 100),
        ("even", None, None, None, None, 10),
        ("none", None, None, None, None, None),
        ("tie", "Spanish", "non", 90, 10, 100),
    ]


def test_tracked_roster_treats_unknown_dominance_as_non_dominant(spark):
    subjects = [
        {
            "study_id": "a",
            "keeper": 1,
            "study_language": "French",
            "age_years": math.inf,
        },
        {"study_id": "b", "keeper": None},
    ]
    roster_df = roster.build_tracked_roster(
        make_raw_df(spark, "tracked_subjects", subjects)
    )
    assert collect_tuples(roster_df, "study_id", "study_lang_dom", "age_years") == [
        ("a", "non", None)
    ]


def test_null_reasons_are_merged_across_sites(spark):
    schema = "reason string, n bigint"
    counts_by_site = {
        "x": make_df(spark, schema, (None, 1), ("ill", 2)),
        "y": make_df(spark, schema, (None, 4)),
    }
    assert collect_tuples(roster.merge_site_counts(counts_by_site, "reason")) == [
        (None, 1, 4, 5),
        ("ill", 2, 0, 2),
    ]


def make_aoi_box(picture, side, left, width, top=0.0, **overrides):
    xs = {"x1": left, "x2": left + width, "x3": left + width, "x4": left}
    ys = {"y1": top, "y2": top, "y3": top + 100, "y4": top + 100}
    return {"aoi_name": f"Eng_target_{picture}_Single_{side}", **xs, **ys, **overrides}


def test_invalid_boxes_report_every_failed_check(spark):
    boxes = [
        make_aoi_box("Sound", "L", 0.0, 100),
        make_aoi_box("Skewed", "L", 0.0, 100, x4=1.0),
        make_aoi_box("Endless", "L", 0.0, math.inf),
        *[make_aoi_box("Both", "l", -10.5, 100)] * 2,
    ]
    invalid_df = aoi.find_invalid_boxes(make_raw_df(spark, "aoi_boxes", boxes))
    assert [
        row[1:]
        for row in collect_tuples(
            invalid_df, "aoi_name", "bad_name", "bad_corners", "half_pixel"
        )
    ] == [
        (True, False, True),
        (False, True, False),
        (False, True, False),
    ]


def test_box_conflicts_are_resolved_using_same_object_on_opposite_side(spark):
    boxes = [
        make_aoi_box("Otter", "L", 0.0, 100),
        *[make_aoi_box("Otter", "R", 500.0, 120)] * 3,
        make_aoi_box("Otter", "R", 500.0, 100),
        make_aoi_box("Otter", "R", 500.5, 100),
        make_aoi_box("Heron", "L", 0.0, 120),
        make_aoi_box("Heron", "R", 500.0, 120),
        make_aoi_box("Heron", "R", 510.0, 120),
        *(
            make_aoi_box("Moose", side, 0.0, width)
            for side in "LR"
            for width in (90, 95)
        ),
    ]
    boxes_df = make_raw_df(spark, "aoi_boxes", boxes)
    assert collect_tuples(
        aoi.resolve_boxes(boxes_df), "object", "side", "x_left", "width"
    ) == [
        ("Heron", "L", 0, 120),
        ("Otter", "L", 0, 100),
        ("Otter", "R", 500, 100),
    ]
    assert collect_tuples(aoi.find_unresolved_boxes(boxes_df)) == [
        ("Heron", "R", 2),
        ("Moose", "L", 2),
        ("Moose", "R", 2),
    ]


def test_only_points_strictly_inside_a_box_are_aoi_hits(spark):
    boxes_df = make_raw_df(
        spark,
        "aoi_boxes",
        [make_aoi_box("Otter", "L", 0.0, 100), make_aoi_box("Heron", "R", 500.0, 100)],
    )
    pairs_df = make_df(
        spark,
        "target string, distractor string",
        ("Otter", "Heron"),
        ("Moose", "Heron"),
    )
    points_df = make_df(
        spark,
        "name string, target string, target_side string, gaze_x double, gaze_y double",
        ("target", "Otter", "L", 50.0, 50.0),
        ("distractor", "Otter", "L", 550.0, 50.0),
        ("edge", "Otter", "L", 100.0, 50.0),
        ("half a point", "Otter", "L", 50.0, None),
        ("no side", "Otter", None, 550.0, 50.0),
        ("unpaired", "Heron", "R", 550.0, 50.0),
        ("target without box", "Moose", "L", 550.0, 50.0),
    )
    hits = collect_by_key(
        aoi.flag_aoi_hits(
            aoi.join_boxes(points_df, pairs_df, aoi.resolve_boxes(boxes_df))
        ),
        "name",
    )
    assert {name for name, row in hits.items() if row["target_look"]} == {
        "target",
        "unpaired",
    }
    distractor_hits = {name for name, row in hits.items() if row["distractor_look"]}
    assert distractor_hits == {"distractor", "target without box"}
    assert hits["no side"]["distractor"] == "Heron"
    assert hits["half a point"]["target_look"] is False
