"""Check t-tests, regressions, smoothing and box plot statistics against reference results and edge cases."""

import numpy as np
import pytest
from pytest import approx

from gazeframe.operators import regression, summaries, t_tests
from gazeframe.operators.groups import MAX_GROUP_ROWS_SETTING
from gazeframe.operators.smoothing import smooth_curve
from tests import brute_force
from tests.support import make_df, collect_by_key, settings, collect_tuples

NULL_TEST_RESULT = dict.fromkeys(["t", "df", "p", "ci_low", "ci_high"])


def make_grouped_df(spark, **values):
    return make_df(
        spark, "g string, v double", *((g, v) for g, vs in values.items() for v in vs)
    )


def test_one_sample_t_test(spark):
    df = make_grouped_df(
        spark, usual=[0.4, 0.9, 0.7, None, 0.8], lone=[0.3], flat=[0.1] * 30
    )
    results = collect_by_key(t_tests.t_test_one_sample(df, "v", 0.5, by=["g"]), "g")
    expected = brute_force.one_sample_t_test([0.4, 0.9, 0.7, 0.8], mu=0.5)
    assert results["usual"] == approx({"g": "usual", "n": 4, **expected})
    assert results["lone"] == {"g": "lone", "n": 1, "estimate": 0.3, **NULL_TEST_RESULT}
    assert results["flat"] == approx(
        {"g": "flat", "n": 30, "estimate": 0.1, **NULL_TEST_RESULT}
    )
    empty_result = t_tests.t_test_one_sample(df.filter("false"), "v").first().asDict()
    assert empty_result == {"n": 0, "estimate": None, **NULL_TEST_RESULT}


def test_paired_t_test_pairs_by_key_and_drops_incomplete_pairs(spark):
    rows = [
        (2, "b", 1.0),
        (1, "a", 5.0),
        (3, "a", 9.0),
        (1, "b", 3.0),
        (4, "b", 2.0),
        (2, "a", 2.0),
    ]
    df = make_df(
        spark, "who int, c string, v double", *rows, (4, "a", 8.0), (3, "b", None)
    )
    result = t_tests.t_test_paired(df, "v", "c", ("a", "b"), ["who"]).first().asDict()
    assert result == approx({"n_pairs": 3, **brute_force.one_sample_t_test([2, 1, 6])})


@pytest.mark.parametrize(
    ("first", "second", "testable"),
    [
        ([1.0, 2.0, 4.0, 8.0], [3.0, 3.5, 9.0], True),
        ([0.1] * 7, [1.0, 2.0, 4.0], True),
        ([0.1] * 7, [0.7] * 9, False),
        ([1.0], [1.0, 2.0], False),
        ([], [1.0, 2.0], False),
    ],
)
def test_welch_t_test(spark, first, second, testable):
    df = make_grouped_df(spark, a=first, b=second)
    result = t_tests.t_test_welch(df, "v", "g", ("a", "b")).first().asDict()
    expected = brute_force.welch_t_test(first, second) if testable else NULL_TEST_RESULT
    assert {name: result[name] for name in expected} == approx(expected)
    assert (result["n_a"], result["n_b"]) == (len(first), len(second))


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(4)
    x = rng.normal(1e4, 1, 40)
    level = rng.integers(0, 3, 40)
    return x, level, 0.5 * x + level + rng.normal(size=40)


@pytest.fixture(scope="module")
def table(spark, points):
    rows = zip(*(values.tolist() for values in points), strict=True)
    return make_df(
        spark, "x double, level int, y double", *rows, (None, 1, 1.0), (1.0, 1, None)
    )


def test_linear_model_with_uncentred_term_matches_reference(points, table):
    x, level, y = points
    fit = collect_by_key(
        regression.fit_linear_model(table, "y", {"x": "x", "level": "level"}), "term"
    )
    centred_coefs, covariance, rss = brute_force.least_squares(y, x - 1e4, level)
    assert fit["intercept"]["estimate"] == approx(
        centred_coefs[0] - 1e4 * centred_coefs[1]
    )
    for i, term in enumerate(["x", "level"], start=1):
        assert (fit[term]["estimate"], fit[term]["std_error"] ** 2) == approx(
            (centred_coefs[i], covariance[i, i])
        )
        assert fit[term]["p"] == approx(brute_force.t_tail(fit[term]["t"], 37))
    tss = 40 * y.var()
    model_stats = (fit["x"]["n_obs"], fit["x"]["r_squared"], fit["x"]["f"])
    assert model_stats == approx((40, 1 - rss / tss, (tss - rss) / 2 / (rss / 37)))


@pytest.mark.parametrize(
    ("y", "terms"),
    [
        ("y", {"a": "x", "b": "3 * x + 1"}),
        ("y", {"a": "x", "b": "0.1D"}),
        ("2 * x + 0 * y", {"a": "x"}),
    ],
    ids=["collinear", "constant", "exact"],
)
def test_degenerate_linear_model_returns_only_observation_count(table, y, terms):
    for row in regression.fit_linear_model(table, y, terms).drop("term").collect():
        assert {
            name: value for name, value in row.asDict().items() if value is not None
        } == {"n_obs": 40}


def test_anova_uses_sequential_sums_of_squares(points, table):
    x, level, y = points
    terms = {
        "x": ["x"],
        "factor": [f"int(level = {k})" for k in range(3)],
        "again": ["level"],
    }
    results = collect_by_key(regression.factorial_anova(table, "y", terms), "term")
    reduced_rss = brute_force.least_squares(y, x)[2]
    full_rss = brute_force.least_squares(y, x, level == 0, level == 1)[2]
    f = (reduced_rss - full_rss) / 2 / (full_rss / 36)
    assert results["x"]["sum_sq"] == approx(40 * y.var() - reduced_rss)
    factor = results["factor"]
    assert (factor["df"], factor["f"], factor["p"]) == approx(
        (2, f, brute_force.f_tail(f, 2, 36))
    )
    assert list(results["again"].values()) == ["again", 0, 0.0, None, None, None]
    assert list(results["residuals"].values()) == approx(
        ["residuals", 36, full_rss, full_rss / 36, None, None]
    )


def test_linear_trend_requires_three_rows_and_two_distinct_x_values(spark):
    rows = [
        ("few", 1.0, 1.0),
        ("few", 2.0, 3.0),
        *[("flat", 0.1, float(y)) for y in range(5)],
    ]
    rows += [("fine", 0.0, 1.0), ("fine", 1.0, 2.0), ("fine", 4.0, 2.5)]
    trend_df = regression.compute_linear_trend(
        make_df(spark, "g string, x double, y double", *rows), "x", "y", ["g"], 3
    )
    assert collect_tuples(trend_df, "g", "point", "x") == [
        ("fine", 0, 0),
        ("fine", 1, 2),
        ("fine", 2, 4),
    ]


def test_local_linear_smoothing_matches_weighted_least_squares(spark):
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.integers(-300, 300, 60), [2000, 2000]])
    y = np.sin(x / 100) + rng.normal(0, 0.1, len(x))
    df = make_df(
        spark,
        "x bigint, y double",
        *zip(x.tolist(), y.tolist(), strict=True),
        (0, None),
    )
    expected = {}
    for grid in range(-1000, 3000, 50):
        in_window = np.abs(x - grid) < 250
        if len(set(x[in_window])) > 1:
            weights = (1 - np.abs((x[in_window] - grid) / 250) ** 3) ** 3
            expected[grid] = np.polyfit(
                x[in_window] - grid, y[in_window], 1, w=np.sqrt(weights)
            )[1]
    assert dict(collect_tuples(smooth_curve(df, "x", "y"), "grid", "fit")) == approx(
        expected
    )


@pytest.mark.parametrize("limit", ["1000", "3"], ids=["whole", "split"])
def test_boxplot_stats_are_exact(spark, limit):
    tied_values = np.random.default_rng(6).standard_t(2, 202).round(1).tolist()
    groups = {"tied": tied_values, "lone": [4.0], "on_fence": [1.0, 2.0, 3.0, 4.0, 7.0]}
    conf = {
        MAX_GROUP_ROWS_SETTING: limit,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf):
        stats = collect_by_key(
            summaries.compute_boxplot_stats(
                make_grouped_df(spark, **groups, empty=[None]), "v", ["g"]
            ),
            "g",
        )
    assert stats.keys() == groups.keys()
    for name, values in groups.items():
        q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
        inliers = [
            v for v in values if q1 - 1.5 * (q3 - q1) <= v <= q3 + 1.5 * (q3 - q1)
        ]
        expected = [
            name,
            len(values),
            q1,
            median,
            q3,
            min(inliers),
            max(inliers),
            len(values) - len(inliers),
        ]
        assert list(stats[name].values()) == approx(expected)


def test_value_on_bin_edge_falls_in_lower_bin(spark):
    binned_df = summaries.add_equal_width_bins(
        make_grouped_df(spark, a=[4.0, 12.5, 12.6, 21.0, None]), "v", 4
    )
    assert collect_tuples(binned_df, "v", "bin") == [
        (None, None),
        (4, 1),
        (12.5, 2),
        (12.6, 3),
        (21, 4),
    ]
    single_value_df = summaries.add_equal_width_bins(
        make_grouped_df(spark, a=[7.0]), "v", 4
    )
    assert collect_tuples(single_value_df, "bin", "bin_low", "bin_high") == [(1, 7, 7)]


def test_pooled_means_match_direct_aggregation(spark):
    df = make_grouped_df(
        spark, a=[0.2, 0.9, None, 0.4], flat=[1 / 3] * 6, lone=[0.5], empty=[None]
    )
    moments_df = summaries.compute_partial_moments(
        df.selectExpr("*", "v > 0.3 AS part"), "v", ["g", "part"]
    )
    pooled_df = summaries.pool_means(moments_df, ["g"])
    direct_df = summaries.compute_mean_se(df, "v", ["g"])
    for actual, expected in zip(
        collect_tuples(pooled_df), collect_tuples(direct_df), strict=True
    ):
        assert actual == approx(expected)
