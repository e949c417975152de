"""Test mixed models and reliability against likelihoods computed from dense covariance matrices."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pytest import approx

from gazeframe.operators import model_tables, reduction
from gazeframe.operators.mixed_models import (
    MixedModel,
    MixedModelFitter,
    MixedModelPredictor,
)
from gazeframe.operators.reliability import (
    ReliabilityScope,
    compute_intraclass_correlations,
)
from tests import brute_force
from tests.support import collect_by_key, collect_tuples

RANDOM_TERMS = ("intercept", "time")
BASE_MODEL = MixedModel(("intercept", "time"), RANDOM_TERMS)
FULL_MODEL = MixedModel(("intercept", "time", "words", "time:words"), RANDOM_TERMS)
BASE_MODEL_ON_COMPLETE_CASES = MixedModel(
    BASE_MODEL.fixed, RANDOM_TERMS, requires=frozenset({"words"})
)


def simulate(seed, group_sizes, sds=(0.7, 0.5, 1.0)):
    """Simulate observations with a covariate that is far from zero and missing for the second participant."""
    rng = np.random.default_rng(seed)
    ids = np.repeat(np.arange(len(group_sizes)), group_sizes)
    time = rng.normal(size=len(ids))
    words = rng.normal(100, 30, len(group_sizes))
    intercept, slope = rng.normal(0, sds[:2], (len(group_sizes), 2)).T
    y = (
        2
        + intercept[ids]
        + (0.3 + slope[ids]) * time
        + 0.01 * words[ids]
        + rng.normal(0, sds[2], len(ids))
    )
    words[1] = np.nan
    return pd.DataFrame({"who": ids, "time": time, "y": y, "words": words[ids]})


def to_spark(spark, rows):
    return spark.createDataFrame(pa.Table.from_pandas(rows, preserve_index=False))


def fit_all(spark, rows, *models):
    participants_df = to_spark(spark, rows[["who", "words"]].drop_duplicates())
    fitter = MixedModelFitter(
        to_spark(spark, rows.drop(columns="words")),
        participants_df,
        ["who"],
        "y",
        models,
    )
    return fitter, fitter.fit(models)


def build_dense_model(rows, model):
    complete_cases = rows.dropna(subset=["y", *model.columns]).assign(intercept=1.0)
    x, z = (
        np.column_stack(
            [complete_cases[term.split(":")].prod(axis=1) for term in terms]
        )
        for terms in (model.fixed, model.random)
    )
    return brute_force.DenseMixedModel(
        x, z, complete_cases.y.to_numpy(), complete_cases.who.to_numpy()
    )


def variances(fit):
    return np.array(list(fit.variances.values()))


@pytest.fixture(scope="module")
def rows():
    """Return heavily skewed groups: one has a third of the rows, and some have a single row."""
    rows = simulate(7, [90, 8, 1, 1, 2, *range(5, 20)])
    rows.loc[3, "y"] = np.nan
    return rows


@pytest.fixture(scope="module")
def fitted(spark, rows):
    return fit_all(spark, rows, BASE_MODEL, FULL_MODEL, BASE_MODEL_ON_COMPLETE_CASES)


@pytest.mark.parametrize(
    "model", [BASE_MODEL, FULL_MODEL, BASE_MODEL_ON_COMPLETE_CASES]
)
def test_fit_maximises_dense_likelihood(rows, fitted, model):
    fit = fitted[1][model]
    reference = build_dense_model(rows, model)
    deviance, beta, beta_var = reference.solve(variances(fit))
    assert (fit.converged, fit.singular, fit.n_obs) == (True, False, len(reference.y))
    assert reference.is_optimal(variances(fit))
    assert fit.deviance == approx(deviance, rel=1e-10)
    assert fit.optimum.coefficients == approx(beta, rel=1e-8)
    assert fit.optimum.standard_errors == approx(np.sqrt(beta_var), rel=1e-8)
    assert fit.optimum.degrees_of_freedom == approx(
        reference.satterthwaite(variances(fit)), rel=1e-4
    )


def test_predictions_include_participant_random_effects(spark, rows, fitted):
    fitter, fits = fitted
    expected = build_dense_model(rows, FULL_MODEL).effects(variances(fits[FULL_MODEL]))
    effects_df = fitter.random_effects(fits[FULL_MODEL])
    actual = {
        participant: effects
        for participant, *effects in collect_tuples(
            effects_df, "who", "re_intercept", "re_time"
        )
    }
    assert actual.keys() == expected.keys()
    assert np.array(list(actual.values())) == approx(np.array(list(expected.values())))

    new_df = to_spark(spark, pd.DataFrame({"who": [0, 1], "time": [2.0, 2.0]}))
    words = rows.words[0]
    expected_prediction = fits[FULL_MODEL].optimum.coefficients @ [
        1,
        2,
        words,
        2 * words,
    ] + expected[0] @ [1, 2]
    predictions_df = MixedModelPredictor(
        fits[FULL_MODEL].coefficients, effects_df
    ).predict(new_df, ["who"], "fit")
    assert collect_tuples(predictions_df) == [
        (0, 2.0, approx(expected_prediction)),
        (1, 2.0, None),
    ]


def test_model_comparison_requires_fits_on_same_rows(fitted):
    fits = fitted[1]
    comparison = model_tables.compare_models(
        fits[BASE_MODEL_ON_COMPLETE_CASES], fits[FULL_MODEL]
    )
    assert comparison["df"] == 2
    assert comparison["p"] == approx(np.exp(-comparison["chi_sq"] / 2))
    with pytest.raises(model_tables.DataMismatchError):
        model_tables.compare_models(fits[BASE_MODEL], fits[FULL_MODEL])


def test_identical_participants_give_a_singular_fit(spark):
    template = simulate(8, [12, 1]).query("who == 0")
    rows = pd.concat(template.assign(who=participant) for participant in range(6))
    fitter, fits = fit_all(spark, rows, BASE_MODEL)
    beta, _, rss = brute_force.least_squares(rows.y.to_numpy(), rows.time)
    assert (fits[BASE_MODEL].converged, fits[BASE_MODEL].singular) == (True, True)
    assert variances(fits[BASE_MODEL]) == approx([0, 0, rss / len(rows)])
    assert fits[BASE_MODEL].optimum.coefficients == approx(beta)
    assert set(
        collect_tuples(
            fitter.random_effects(fits[BASE_MODEL]), "re_intercept", "re_time"
        )
    ) == {(0, 0)}


def test_fit_finds_global_maximum_of_bimodal_likelihood(spark):
    rows = simulate(8, [300, 4, 4, 4, 4], sds=(0.4, 0.4, 1))
    fit = fit_all(spark, rows, BASE_MODEL)[1][BASE_MODEL]
    reference = build_dense_model(rows, BASE_MODEL)
    ratios = [0, 0.03, 0.1, 0.35, 1, 1.6, 3]
    grid = (
        np.array([a, b, 1]) * fit.variances["residual"] for a in ratios for b in ratios
    )
    assert fit.deviance <= min(reference.solve(point)[0] for point in grid)
    assert fit.variances["intercept"] == 0


def test_collinear_model_does_not_fail_other_fits(spark, rows):
    collinear_model = MixedModel(("intercept", "time", "twice"), RANDOM_TERMS)
    fitter, fits = fit_all(
        spark, rows.assign(twice=2 * rows.time + 1), BASE_MODEL, collinear_model
    )
    assert fits[BASE_MODEL].converged and not fits[collinear_model].converged
    fixed_effects_df = model_tables.tabulate_fixed_effects(
        spark, {"collinear": fits[collinear_model]}
    )
    assert set(collect_tuples(fixed_effects_df, "n_obs", "estimate", "p")) == {
        (len(rows) - 1, None, None)
    }
    assert set(
        collect_tuples(fitter.random_effects(fits[collinear_model]), "re_time")
    ) == {(None,)}


def test_perfect_fit_has_no_optimum(spark):
    _, fits = fit_all(spark, simulate(9, [6] * 8, sds=(1, 1, 0)), BASE_MODEL)
    assert fits[BASE_MODEL].optimum is None


def test_partial_sums_of_many_partitions_are_merged_on_executors(spark, monkeypatch):
    monkeypatch.setattr(reduction, "MAX_PARTIAL_SUMS", 2)
    df = spark.range(0, 100, numPartitions=7)

    def count_and_sum(batch):
        return np.array([len(batch), batch["id"].to_numpy().sum()], dtype=float)

    assert reduction.sum_over_batches(df, count_and_sum).tolist() == [100, 4950]


def compute_icc(spark, scores):
    pdf = pd.DataFrame(scores).add_prefix("item")
    return collect_by_key(
        compute_intraclass_correlations(
            to_spark(spark, pdf), {"all": ReliabilityScope(list(pdf))}
        ),
        "scope",
    )["all"]


@pytest.fixture
def scores():
    rng = np.random.default_rng(10)
    return (
        rng.normal(0.6, 0.15, (30, 1))
        + rng.normal(0, 0.1, 8)
        + rng.normal(0, 0.2, (30, 8))
    )


def test_icc_matches_mean_square_formula_for_complete_scores(spark, scores):
    residuals = (
        scores - scores.mean(axis=0) - scores.mean(axis=1)[:, None] + scores.mean()
    )
    f = 8 * scores.mean(axis=1).var(ddof=1) / (np.square(residuals).sum() / (29 * 7))
    actual = compute_icc(spark, scores)
    assert (actual["f"], actual["icc"]) == approx((f, 1 - 1 / f))
    assert actual["ci_low"] == approx(1 - brute_force.f_quantile(0.95, 29, 203) / f)
    assert actual["ci_high"] == approx(
        1 - 1 / (f * brute_force.f_quantile(0.95, 203, 29))
    )


def test_icc_includes_participants_with_partially_missing_scores(spark, scores):
    scores[np.random.default_rng(11).random(scores.shape) < 0.3] = np.nan
    scores[0], scores[:, 0] = np.nan, np.nan
    actual = compute_icc(spark, scores)
    assert (actual["n_participants"], actual["n_items"]) == (29, 7)
    variance_components = [
        actual["var_participant"],
        actual["var_item"],
        actual["var_residual"],
    ]
    assert brute_force.is_crossed_optimum(scores, variance_components)


def test_icc_returns_only_counts_for_exactly_additive_scores(spark):
    scores = np.add.outer([0.1, 0.5, 0.3], [0.0, 0.2, 0.7])
    scores[1, 1] = np.nan
    assert list(compute_icc(spark, scores).values()) == ["all", 3, 3, *[None] * 7]


@pytest.mark.parametrize("item_sd", [0.0, 0.1])
def test_reliability_is_invariant_to_row_order_and_partitioning(spark, item_sd):
    rng = np.random.default_rng(11)
    scores = (
        rng.normal(0.6, 0.1, (9, 1))
        + rng.normal(0, item_sd, 8)
        + rng.normal(0, 0.25, (9, 8))
    )
    pdf = pd.DataFrame(
        np.where(rng.random(scores.shape) < 0.2, np.nan, scores)
    ).add_prefix("item")
    results = []
    for n_partitions in (1, 2, 4, 8):
        shuffled_df = to_spark(
            spark, pdf.sample(frac=1, random_state=n_partitions)
        ).repartition(n_partitions)
        results += collect_tuples(
            compute_intraclass_correlations(
                shuffled_df, {"all": ReliabilityScope(list(pdf))}
            ).drop("scope")
        )
    assert results == [approx(results[0], abs=1e-11)] * 4
