"""Tests for Kaplan-Meier curves and Cox hazard ratios."""

import math

import numpy as np
import pytest

from gazeframe.operators.survival import estimate_hazard_ratios, kaplan_meier
from gazeframe.plans.looking import gaze_shift_survival
from tests.support import make_df, collect_by_key, collect_tuples

SPELLS_SCHEMA = (
    "study string, site string, who int, arm int, time_ms long, ended boolean"
)


def ratios(spells_df):
    return collect_by_key(
        estimate_hazard_ratios(
            spells_df, "arm = 1", ["study"], ["site"], ["site", "who"]
        ),
        "study",
    )


def test_kaplan_meier_matches_hand_computed_curve(spark):
    rows = [(1, True), (2, True), (2, False), (3, False), (4, True)]
    curve_df = kaplan_meier(make_df(spark, "time_ms long, ended boolean", *rows), [])
    se = 0.6 * math.sqrt(1 / 20 + 1 / 12)
    expected = [
        (1, 5, 1, 0, 0.8, 0.8 / 20**0.5),
        (2, 4, 1, 1, 0.6, se),
        (3, 2, 0, 1, 0.6, se),
        (4, 1, 1, 0, 0.0, None),
    ]
    assert collect_tuples(curve_df) == [pytest.approx(row) for row in expected]


def test_hazard_ratio_requires_event_in_each_arm_while_other_is_at_risk(spark):
    studies = {
        "twice": [("a", 1, 1, True), ("a", 0, 1, True), ("a", 0, 1, False)],
        "one arm": [("a", 1, 1, True), ("a", 1, 2, True)],
        "no events": [("a", 1, 1, False), ("a", 0, 1, False)],
        "in turn": [("a", 1, 1, True), ("a", 0, 2, True)],
        "apart": [("a", 1, 1, True), ("b", 0, 1, True)],
    }
    rows = [
        (name, site, participant, *rest)
        for name, spells in studies.items()
        for participant, (site, *rest) in enumerate(spells)
    ]
    results = ratios(make_df(spark, SPELLS_SCHEMA, *rows))
    assert {name: row["log_hazard_ratio"] for name, row in results.items()} == {
        "twice": pytest.approx(math.log(2))
    }


def fit_reference_cox(trials_df):
    """Return the log hazard ratio, fitted by Newton's method, and its cluster-robust standard error.

    The standard error uses finite differences with respect to each participant's weight.
    """
    x, time, events = (
        trials_df[name].to_numpy(float) for name in ("mixed", "time_ms", "ended")
    )
    at_risk = np.equal.outer(trials_df.site.to_numpy(), trials_df.site.to_numpy()) & (
        time >= time[:, None]
    )

    def estimate_beta(weights, beta=0.0):
        for _ in range(6):
            mean_x = (
                at_risk
                @ (weights * x * np.exp(beta))
                / (at_risk @ (weights * np.exp(beta * x)))
            )
            beta += (
                (weights * events)
                @ (x - mean_x)
                / ((weights * events) @ (mean_x * (1 - mean_x)))
            )
        return beta

    participant_keys = (trials_df.site + "/" + trials_df.study_id).to_numpy()
    influences = [
        (
            estimate_beta(1 + 1e-4 * (participant_keys == key))
            - estimate_beta(1 - 1e-4 * (participant_keys == key))
        )
        / 2e-4
        for key in set(participant_keys)
    ]
    return estimate_beta(np.ones(len(x))), math.hypot(*influences)


@pytest.fixture(scope="module")
def expected(odd_plain):
    trials_df = odd_plain.query(
        """SELECT site, study_id, start_look, trial_type, trial_type = 'Mixed' AS mixed,
                  latency_ms IS NOT NULL AS ended,
                  coalesce(latency_ms, last_ms) AS time_ms
           FROM gaze_shift_latency
           JOIN (SELECT site, study_id, trial_number, max(time_from_noun) AS last_ms FROM combined_gaze_samples
                 WHERE time_from_noun < 2000 GROUP BY ALL) USING (site, study_id, trial_number)
           WHERE start_look <> 'away'"""
    ).to_pandas()
    fits = {
        look: fit_reference_cox(group_df)
        for look, group_df in trials_df.groupby("start_look")
    }
    rows = {}
    for key, group_df in trials_df.groupby(["site", "start_look", "trial_type"]):
        survival, greenwood_sum = 1.0, 0.0
        for ms, exits_df in group_df.groupby("time_ms"):
            n = int((group_df.time_ms >= ms).sum())
            d = int(exits_df.ended.sum())
            survival = survival * (1 - d / n)
            greenwood_sum = greenwood_sum + d / (n * max(n - d, 1))
            se = survival * math.sqrt(greenwood_sum) if survival else None
            rows[*key, ms] = pytest.approx(
                (n, d, len(exits_df) - d, survival, se, *fits[key[1]]), abs=1e-7
            )
    return rows
