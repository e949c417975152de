"""Test mixed model influence diagnostics against explicit leave-one-participant-out refits."""

import numpy as np
import pandas as pd
import pytest

from gazeframe.operators.mixed_models import MixedModel, MixedModelFitter
from tests.brute_force import DenseMixedModel, design_matrix
from tests.support import collect_by_key


def test_single_pass_influence_matches_leave_one_out_refits(spark):
    rng = np.random.default_rng(1)
    ids = np.repeat(np.arange(12), [6, 30, 9] * 4)
    pdf = pd.DataFrame(
        {"who": ids, "t": rng.normal(size=len(ids)), "age": rng.normal(30, 3, 12)[ids]}
    )
    pdf["only"] = 1.0 * (ids == 5)
    pdf["y"] = (
        rng.normal(size=12)[ids]
        + pdf.t * np.where(ids == 4, 6, 1)
        + rng.normal(size=len(ids))
    )
    age_model, indicator_model = (
        MixedModel(("intercept", "t", covariate), ("intercept",))
        for covariate in ("age", "only")
    )
    observations = pdf[["who", "t", "y"]]
    participants = pdf[["who", "age", "only"]].drop_duplicates()
    fitter = MixedModelFitter(
        *map(spark.createDataFrame, (observations, participants)),
        ["who"],
        "y",
        [age_model, indicator_model]
    )
    fits = fitter.fit([age_model, indicator_model])
    variances = np.array([*fits[age_model].variances.values()])

    def solve(subset):
        x = design_matrix(subset, age_model.fixed)
        return DenseMixedModel(
            x, x[:, :1], subset.y.to_numpy(), subset.who.to_numpy()
        ).solve(variances)[1:]

    actual, (beta, beta_var) = collect_by_key(
        fitter.influence(fits[age_model]), "who", "term"
    ), solve(pdf)
    covariance = variances[0] * np.equal.outer(ids, ids) + variances[1] * np.eye(
        len(ids)
    )
    for participant in range(12):
        loo_beta, _ = solve(pdf[ids != participant])
        fitted_delta = design_matrix(pdf, age_model.fixed) @ (beta - loo_beta)
        cooks_distance = fitted_delta @ np.linalg.solve(covariance, fitted_delta) / 3
        for term, estimate, dfbetas in zip(
            age_model.fixed, loo_beta, (beta - loo_beta) / np.sqrt(beta_var)
        ):
            assert tuple(actual[participant, term].values())[2:] == pytest.approx(
                (estimate, dfbetas, cooks_distance)
            )
    assert max(actual.values(), key=lambda row: row["cooks_distance"])["who"] == 4
    assert {
        row.who
        for row in fitter.influence(fits[indicator_model])
        .where("dfbetas IS NULL")
        .collect()
    } == {5}
