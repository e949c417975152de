"""Tests for spike removal and blink interpolation in the pupil signal."""

import random
import re
from statistics import median

import pytest

from gazeframe.operators.blinks import count_repairs, repair_blinks
from gazeframe.plans.pupillometry import pupil_blink_repair
from tests.support import (
    LARGE_DATA_CONF,
    make_df,
    collect_by_key,
    settings,
    collect_tuples,
)

SAMPLE_SCHEMA = """sample_seq long, study_id string, trial_number int, trial_type string, time_from_zero long,
             pupil_left double, pupil_right double"""


def test_repair_matches_hand_computed_trial(spark):
    # The median speed is 0.001 mm/ms with zero MAD. The 6 mm spike also marks both neighbours as outliers.
    cases = [
        (0, None, None, "missing"),
        (10, 1.4, None, "rejected"),
        (20, 4.00, 4.00, "observed"),
        (30, 4.01, 4.01, "observed"),
        (40, 4.02, 4.02, "replaced"),
        (50, 6.00, 4.03, "replaced"),
        (60, 4.04, 4.04, "replaced"),
        (70, 4.05, 4.05, "observed"),
        (170, None, 4.15, "filled"),
        (320, 4.30, 4.30, "observed"),
        (420, None, None, "missing"),
        (571, 4.30, 4.30, "observed"),
        (571, 9.10, None, "rejected"),
        (571, 4.50, 4.50, "observed"),
        (581, 4.51, 4.51, "observed"),
    ]
    rows = [
        (i, "S1", 1, "Mixed", ms, size, 9.0 if i == 3 else None)
        for i, (ms, size, _, _) in enumerate(cases)
    ]
    repaired = repair_blinks(make_df(spark, SAMPLE_SCHEMA, *rows))
    actual = [
        row[1:]
        for row in collect_tuples(repaired, "sample_seq", "left_repaired", "left_state")
    ]
    assert actual == [(pytest.approx(size), state) for _, _, size, state in cases]
    counts = {
        key: row["n_samples"]
        for key, row in collect_by_key(count_repairs(repaired), "eye", "state").items()
    }
    assert len(counts) == 10 and (
        counts["left", "replaced"],
        counts["right", "observed"],
    ) == (3, 1)
    assert (counts["right", "missing"], counts["right", "filled"]) == (14, 0)
    plan = repaired._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange|Sort \[|Python", plan) == ["Sort [", "Exchange"]


def reference_blink_repair(times, sizes):
    """Yield (repaired size, state) per sample for one eye in one trial. Samples must be sorted by time."""
    in_range_indices = [
        i for i, size in enumerate(sizes) if size is not None and 1.5 <= size <= 9
    ]
    speeds = {}
    for a, b in zip(in_range_indices, in_range_indices[1:]):
        for i in (a, b) if times[a] < times[b] else ():
            speeds[i] = max(
                speeds.get(i, 0), abs(sizes[b] - sizes[a]) / (times[b] - times[a])
            )
    median_speed = median(speeds.values() or [0])
    threshold = median_speed + 16 * median(
        [abs(speed - median_speed) for speed in speeds.values()] or [0]
    )
    valid_indices = [
        i for i in in_range_indices if speeds.get(i, 0) - threshold <= 1e-9
    ]
    for i, size in enumerate(sizes):
        a = max((j for j in valid_indices if j < i), default=None)
        b = min((j for j in valid_indices if j > i), default=None)
        if i in valid_indices:
            yield size, "observed"
        elif None not in (a, b) and 1 <= times[b] - times[a] <= 250:
            weight = (times[i] - times[a]) / (times[b] - times[a])
            yield pytest.approx(sizes[a] + weight * (sizes[b] - sizes[a])), (
                "filled" if size is None else "replaced"
            )
        else:
            yield None, "missing" if size is None else "rejected"


@pytest.mark.parametrize("split", [False, True])
def test_noisy_trials_match_reference_across_partitions(spark, split):
    rng, rows, expected = random.Random(1), [], []

    def generate_signal(n):
        return [
            rng.choices([round(rng.gauss(4, 0.03), 2), None, 0.5, 7.0], [20, 5, 1, 1])[
                0
            ]
            for _ in range(n)
        ]

    for trial, n in enumerate([1, 2, 3, 40, 900, 41]):
        times = sorted(rng.choices(range(0, 40 * n, 20), k=n))
        left, right = generate_signal(n), generate_signal(n)
        right[n // 9 : -n // 9] = [None] * len(right[n // 9 : -n // 9])
        rows += [
            (len(rows) + i, "S1", trial, "Mixed", *sample)
            for i, sample in enumerate(zip(times, left, right))
        ]
        expected += [
            a + b
            for a, b in zip(
                reference_blink_repair(times, left),
                reference_blink_repair(times, right),
            )
        ]
    with settings(
        spark,
        LARGE_DATA_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        repaired = repair_blinks(
            make_df(spark, SAMPLE_SCHEMA, *rng.sample(rows, len(rows))), split=split
        )
        actual = collect_tuples(
            repaired,
            "sample_seq",
            "left_repaired",
            "left_state",
            "right_repaired",
            "right_state",
        )
    assert [row[1:] for row in actual] == expected
    assert len({row[1] for row in expected}) == 5
