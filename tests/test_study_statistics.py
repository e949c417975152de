"""Tests for the statistical queries against textbook formulas applied to the reference SQL tables."""

from itertools import product

import numpy as np
import pytest
from pytest import approx

from tests import brute_force
from tests.support import collect_by_key, run_queries

RESULT_TABLE_NAMES = [
    "looking_vs_chance",
    "looking_paired_test",
    "vocabulary_dominance_test",
    "site_comparisons",
    "dominance_anova",
    "covariate_trends",
    "icc_reliability",
    "gate_sensitivity",
    "pupil_paired_tests",
    "pupillometry_analysis",
    "pupil_window_regressions",
    "approx_pupil_quantiles",
    "approx_bin_coverage",
    "report_inline_statistics",
]
PARTICIPANT_KEYS = ["site", "study_id"]


@pytest.fixture(scope="module")
def results(spark, odd_study):
    return run_queries(spark, odd_study, RESULT_TABLE_NAMES)


@pytest.fixture(scope="module")
def table(odd_plain):
    return lambda name: odd_plain[name].to_pandas()


def assert_row_matches(row, expected):
    assert {name: row[name] for name in expected} == approx(
        expected, rel=1e-7, abs=1e-300
    )


def reference_paired_test(df, value_col, keys):
    wide_df = df.pivot(index=keys, columns="trial_type", values=value_col).dropna()
    return {
        "n_pairs": len(wide_df),
        **brute_force.one_sample_t_test(wide_df.Mixed - wide_df.Single),
    }


def test_approx_pupil_quantiles_are_within_rank_tolerance(results, odd_plain):
    quantiles = collect_by_key(
        results["approx_pupil_quantiles"], "media_name", "eye", "percent"
    )
    samples = odd_plain.query(
        "SELECT DISTINCT * FROM tracker_samples WHERE studio_event IS NULL"
    )
    for (media_name, media_df), eye in product(
        samples.to_pandas().groupby("media_name"), ["left", "right"]
    ):
        sizes = media_df[f"pupil_{eye}"][np.isfinite(media_df[f"pupil_{eye}"])]
        for percent in (1, 25, 50, 75, 99) if len(sizes) else ():
            row = quantiles.pop((media_name, eye, percent))
            min_rank = (sizes < row["pupil_size"]).sum() + 1
            max_rank = (sizes <= row["pupil_size"]).sum()
            tolerance = 0.002 * len(sizes) + 1
            assert row["n"] == len(sizes) and min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= len(sizes) * percent / 100
                <= max_rank + tolerance
            )
    assert not quantiles
