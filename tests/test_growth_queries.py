"""Test the growth curve queries against likelihoods computed from dense covariance matrices."""

import math
from functools import cache

import numpy as np
import pytest
from pytest import approx

from gazeframe.plans import growth_models as models
from gazeframe.plans.growth import build_growth_analysis
from gazeframe.sources.store import TableStore
from tests import brute_force
from tests.support import settings

CURVE_KEY = ["trial_type", "bin_start"]

# Each model's fixed terms (excluding the intercept and the two time polynomials) and its parent model.
SITE_TERMS = "type_c site_c type_c:site_c site_c:poly1 site_c:poly2"
MODEL_TERMS = {
    "base": ("", None),
    "m1": ("type_c", "base"),
    "m2": ("type_c type_c:poly1", "m1"),
    "m3": ("type_c dom_c type_c:dom_c", "m1"),
    "m4": ("type_c site_c type_c:site_c", "m1"),
    "m5": ("type_c edu_years type_c:edu_years", "m1"),
    "m6": ("type_c vocab_total type_c:vocab_total", "m1"),
    "site_0": ("type_c site_c type_c:site_c", "m1"),
    "site_1": ("type_c site_c type_c:site_c site_c:poly1", "site_0"),
    "site_2": (SITE_TERMS, "site_1"),
    "site_dom": (f"{SITE_TERMS} dom_c", "site_2"),
    "edu_0": ("type_c edu_years type_c:edu_years", "m1"),
    "edu_1": ("type_c edu_years type_c:edu_years edu_years:poly1", "edu_0"),
    "edu_2": (
        "type_c edu_years type_c:edu_years edu_years:poly1 edu_years:poly2",
        "edu_1",
    ),
    "mix_0": ("type_c lang_mix type_c:lang_mix", "m1"),
    "mix_1": ("type_c lang_mix type_c:lang_mix lang_mix:poly1", "mix_0"),
    "mix_2": ("type_c lang_mix type_c:lang_mix lang_mix:poly1 lang_mix:poly2", "mix_1"),
    "vocab_0": ("type_c vocab_total type_c:vocab_total", "m1"),
    "vocab_1": ("type_c vocab_total type_c:vocab_total vocab_total:poly1", "vocab_0"),
    "site": (SITE_TERMS, None),
    "site_type_dom": (f"{SITE_TERMS} mixed:dom_c single:dom_c", None),
    "site_dominant_only": (SITE_TERMS, None),
}

# Model input table, using the closed form of the time polynomials for 16 evenly spaced bins.
MODEL_TABLE_SQL = """
    SELECT site, study_id, trial_number, bin_start, trial_type, prop,
           (time_bin - 3)::INT AS time_index, (time_index - 8.5) / sqrt(340) AS poly1,
           ((time_index - 8.5) ** 2 - 21.25) / sqrt(5712) AS poly2,
           (trial_type = 'Single')::DOUBLE - 0.5 AS type_c, (site = 'coded')::DOUBLE - 0.5 AS site_c,
           (study_lang_dom = 'non')::DOUBLE - 0.5 AS dom_c,
           study_lang_dom, edu_years, vocab_total, lang_mix
    FROM binned_proportions JOIN analysed_roster USING (site, study_id) WHERE aoi = 'target'"""


@pytest.fixture(scope="module")
def rows(plain):
    pdf = plain.query(MODEL_TABLE_SQL).to_pandas()
    return pdf.assign(
        who=pdf.site + "/" + pdf.study_id,
        intercept=1.0,
        single=pdf.type_c + 0.5,
        mixed=0.5 - pdf.type_c,
        heard_dominant=pdf.dom_c.where(pdf.dom_c < 0),
    )


@pytest.fixture(scope="module")
def growth(spark, study):
    return build_growth_analysis(spark, study)


def build_design_matrix(rows, terms):
    return np.column_stack([rows[term.split(":")].prod(axis=1) for term in terms])


def build_dense_model(rows, model):
    complete_cases = rows.dropna(subset=["prop", *model.columns])
    x = build_design_matrix(complete_cases, model.fixed)
    z = build_design_matrix(complete_cases, model.random)
    return brute_force.DenseMixedModel(
        x, z, complete_cases.prop.to_numpy(), complete_cases.who.to_numpy(str)
    )


@pytest.fixture(scope="module")
def optimum(growth, rows):
    """Return a function mapping a model to its dense reference and fitted variances, asserted to be optimal."""
    all_models = (
        models.PUBLISHED_MODELS | models.EXPLORATORY_MODELS | models.FINAL_MODELS
    )
    fits = {fit.model: fit for fit in growth.fit(all_models).fits.values()}

    @cache
    def get_verified_optimum(model):
        reference = build_dense_model(rows, model)
        variances = np.array(list(fits[model].variances.values()))
        assert reference.is_optimal(variances)
        return reference, variances

    return get_verified_optimum


@pytest.fixture(scope="module")
def predicted(rows, optimum):
    def add_fitted_values(model):
        reference, variances = optimum(model)
        pdf = rows.dropna(subset=list(model.columns))
        effects = reference.effects(variances)
        random_part = (
            build_design_matrix(pdf, model.random)
            * np.array([effects[participant] for participant in pdf.who])
        ).sum(axis=1)
        return pdf.assign(
            fitted=build_design_matrix(pdf, model.fixed) @ reference.solve(variances)[1]
            + random_part
        )

    return add_fitted_values


def test_snapshot_preserves_level_order_and_contrasts(spark, growth, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write("table", growth.table)
    schema = spark.read.parquet(store.path("table")).schema
    assert schema["site"].metadata == {"levels": ["tracked", "coded"]}
    assert schema["study_lang_dom"].metadata == {"levels": ["dom", "non"]}
    assert schema["type_c"].metadata == {
        "factor": "trial_type",
        "codes": {"Mixed": -0.5, "Single": 0.5},
    }


def assert_parameters(parameters, rows, model):
    variances = np.array(
        [parameters["variance", term] for term in (*model.random, "residual")]
    )
    reference = build_dense_model(rows, model)
    deviance, beta, _ = reference.solve(variances)
    assert reference.is_optimal(variances)
    assert [parameters["fixed", term] for term in model.fixed] == approx(beta)
    assert parameters["fit", "deviance"] == approx(deviance, rel=1e-10)
    assert len(parameters) == len(beta) + len(variances) + 1


def assert_curves(actual, rows, by):
    expected = rows.groupby([*by, *CURVE_KEY]).agg(
        n=("prop", "count"),
        observed=("prop", "mean"),
        se=("prop", "sem"),
        fitted=("fitted", "mean"),
    )
    actual = actual.set_index([*by, *CURVE_KEY]).sort_index()
    common_columns = expected.columns.intersection(actual.columns)
    assert list(actual.index) == list(expected.index)
    np.testing.assert_allclose(
        actual[common_columns], expected[common_columns], atol=1e-7
    )


def assign_bands(values, low, high):
    return np.select([values < low, values > high], ["low", "high"], "middle")
