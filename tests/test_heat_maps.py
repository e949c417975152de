"""Test gaze heat maps and hot region detection."""

import math

import numpy as np
import pytest

from gazeframe.operators import aoi
from gazeframe.operators.heat_maps import (
    ScreenGrid,
    build_heat_maps,
    summarize_hot_regions,
    label_regions,
)
from gazeframe.plans.load import gaze_derived_aois
from tests.support import make_df, collect_by_key, collect_tuples


def test_regions_are_four_connected_and_labelled_in_row_major_order():
    expected = np.array(
        [[0, 1, 0, 2, 0, 1], [0, 1, 0, 0, 0, 1], [0, 1, 1, 1, 1, 1], [3, 0, 0, 0, 0, 0]]
    )
    assert (label_regions(expected > 0) == expected).all()


def test_cells_include_left_and_top_edges_and_null_key_forms_a_group(spark):
    points = [
        (0.0, 0.0),
        (19.9, 19.9),
        (20.0, 0.0),
        (399.9, 39.9),
        (400.0, 0.0),
        (0.0, 40.0),
        (-0.1, 0.0),
        (None, 1.0),
    ]
    grid = ScreenGrid(400, 40, blur_cells=0.5)
    samples_df = make_df(
        spark,
        "target string, gaze_x double, gaze_y double",
        *((None, *point) for point in points),
    )
    heat_maps_df = build_heat_maps(samples_df, ["target"], grid)
    cells = collect_by_key(heat_maps_df, "cell_row", "cell_column")
    assert {key: c["n_samples"] for key, c in cells.items() if c["n_samples"]} == {
        (0, 0): 2,
        (0, 1): 1,
        (1, 19): 1,
    }
    assert len(cells) == 40 and cells[1, 1]["heat"] == pytest.approx(
        2 * math.exp(-4) + math.exp(-2)
    )
    regions = collect_tuples(
        summarize_hot_regions(heat_maps_df, ["target"], grid),
        "target",
        "region",
        *aoi.EDGE_COLUMNS,
        "n_samples",
    )
    assert regions == [(None, 1, 0, 60, 0, 40, 3), (None, 2, 360, 400, 0, 40, 1)]
    with pytest.raises(ValueError, match="whole number of cells"):
        ScreenGrid(1910)


def test_best_aoi_match_selects_box_with_highest_iou(spark):
    region = (0, 10, 0, 10)
    half = (5.0, 15.0, 0.0, 10.0)
    adjacent = (10.0, 20.0, 0.0, 10.0)
    missing = (None,) * 4
    upper = (0.0, 10.0, 0.0, 5.0)
    inverted = (9.0, 1.0, 9.0, 1.0)
    cases = [
        (half, half),
        (half, upper),
        (adjacent, missing),
        (missing, half),
        (inverted, missing),
    ]
    fields = [f"{edge} int" for edge in aoi.EDGE_COLUMNS]
    fields += [
        f"{role}_{edge} double" for role in aoi.ROLES for edge in aoi.EDGE_COLUMNS
    ]
    df = make_df(
        spark,
        ", ".join(["i int", *fields]),
        *((i, *region, *a, *b) for i, (a, b) in enumerate(cases)),
    )
    actual = [
        row[1:]
        for row in collect_tuples(aoi.add_best_aoi_match(df), "i", "aoi", "overlap")
    ]
    assert actual == [
        ("target", 1 / 3),
        ("distractor", 0.5),
        (None, 0),
        ("distractor", 1 / 3),
        (None, 0),
    ]


def reference_regions(points, boxes):
    """Yield hot region summaries using a naive Gaussian blur and connected components by min-label propagation."""
    y, x = np.indices((60, 96))
    heat, counts = np.zeros((2, 60, 96))
    for (row, column), n in (
        points.groupby([points.gaze_y // 20, points.gaze_x // 20]).size().items()
    ):
        heat += n * np.exp(-((y - row) ** 2 + (x - column) ** 2) / 8)
        counts[int(row), int(column)] = n
    is_hot = heat > heat.mean()
    labels = np.where(is_hot, 96 * y + x, np.inf)
    previous_labels = None
    while not np.array_equal(labels, previous_labels):
        previous_labels = labels
        padded = np.pad(labels, 1, constant_values=np.inf)
        neighbours = [
            labels,
            padded[2:, 1:-1],
            padded[:-2, 1:-1],
            padded[1:-1, 2:],
            padded[1:-1, :-2],
        ]
        labels = np.where(is_hot, np.minimum.reduce(neighbours), np.inf)
    for label in np.unique(labels[is_hot]):
        mask = labels == label
        edges = 20 * np.array(
            [x[mask].min(), x[mask].max() + 1, y[mask].min(), y[mask].max() + 1]
        )
        left, right, top, bottom = edges
        ious = {None: 0}
        for role, box in boxes.items():
            overlap_width = max(
                min(right, box["x_right"]) - max(left, box["x_left"]), 0
            )
            intersection = overlap_width * max(
                min(bottom, box["y_bottom"]) - max(top, box["y_top"]), 0
            )
            ious[role] = intersection / (
                (right - left) * (bottom - top)
                + box["width"] * box["height"]
                - intersection
            )
        best_role = max(ious, key=ious.get)
        yield *edges, counts[mask].sum(), heat[
            mask
        ].sum() / heat.sum(), best_role, ious[best_role]
