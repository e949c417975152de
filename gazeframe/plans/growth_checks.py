"""Sensitivity analyses for the growth curves: a binomial response and multiple imputation of missing covariates."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from gazeframe.design import PARTICIPANT_KEY
from gazeframe.operators import model_tables
from gazeframe.operators.binomial_models import BinomialModelFitter
from gazeframe.operators.groups import repartition_by_row_count
from gazeframe.operators.imputation import (
    ImputationConfig,
    impute,
    list_imputed_values,
    pool_estimates,
)
from gazeframe.operators.mixed_models import MixedModelFit, MixedModel, MixedModelFitter
from gazeframe.operators.tables import append, create_small_table, summarize
from gazeframe.plans import growth_models as models
from gazeframe.plans.growth import GrowthCurveAnalysis
from gazeframe.plans.looking import build_binned_analysis

# Covariates that parents often leave blank, and the models that would otherwise drop those participants.
IMPUTED_COLUMNS = ("edu_years", "vocab_total", "lang_mix")
IMPUTED_MODELS = {
    name: models.EXPLORATORY_MODELS[name] for name in ("edu_0", "vocab_0", "mix_0")
}

_LOOKING_COLUMNS = ("prop_single", "prop_mixed")
_POOLED_SCHEMA = """kind string, model string, term string, site string, study_id string, imputation int,
             estimate double, std_error double, n_obs bigint"""


def growth_binomial_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the seven published models as logistic mixed models of look counts, bounding proportions to [0, 1]."""
    growth = GrowthCurveAnalysis.from_looking(
        build_binned_analysis(spark, data_dir),
        counts=("n_target", "n_samples", "n_lost"),
    )
    models_to_fit = list(models.PUBLISHED_MODELS.values())
    fitter = BinomialModelFitter(
        growth.observations,
        growth.participants,
        PARTICIPANT_KEY,
        "n_target",
        "n_samples - n_lost",
        models_to_fit,
        growth.n_bins,
    )
    fits = fitter.fit(models_to_fit)
    return model_tables.tabulate_binomial_parameters(
        spark, {name: fits[model] for name, model in models.PUBLISHED_MODELS.items()}
    )


def _imputed_column_name(column: str, imputation: int) -> str:
    return f"{column}_{imputation}" if column in IMPUTED_COLUMNS else column


def _with_imputed_terms(model: MixedModel, imputation: int) -> MixedModel:
    terms = (
        ":".join(_imputed_column_name(column, imputation) for column in term.split(":"))
        for term in model.fixed
    )
    return replace(model, fixed=tuple(terms))


def fit_imputations(
    growth: GrowthCurveAnalysis,
    imputed_rosters: DataFrame,
    models_by_name: Mapping[str, MixedModel],
    n_imputations: int,
) -> dict[str, list[MixedModelFit]]:
    """Fit each model to every imputed roster.

    The imputations are pivoted into columns of a single roster, so the observations are aggregated only once
    and all fits share each pass over the participants.
    """
    imputation_ids = range(1, n_imputations + 1)
    pivot_exprs = {
        _imputed_column_name(name, i): f"max(IF(imputation = {i}, {name}, NULL))"
        for name in IMPUTED_COLUMNS
        for i in imputation_ids
    }
    variants_by_name = {
        name: [_with_imputed_terms(model, i) for i in imputation_ids]
        for name, model in models_by_name.items()
    }
    models_to_fit = [
        model for variants in variants_by_name.values() for model in variants
    ]
    # Rows are stored by imputation, so without repartitioning, map-side aggregation would hold every participant in every task.
    roster = summarize(
        repartition_by_row_count(
            imputed_rosters, PARTICIPANT_KEY, imputed_rosters.count()
        ),
        PARTICIPANT_KEY,
        **pivot_exprs,
    )
    fits = MixedModelFitter(
        growth.observations,
        roster,
        PARTICIPANT_KEY,
        "prop",
        models_to_fit,
        growth.n_bins,
    ).fit(models_to_fit)
    return {
        name: [fits[model] for model in variants]
        for name, variants in variants_by_name.items()
    }


def _build_pooled_rows(
    name: str, terms: Sequence[str], fits: Sequence[MixedModelFit]
) -> Iterator[dict]:
    pooled = [(None, None)] * len(terms)
    if all(fit.optimum for fit in fits):
        estimates = np.array([fit.optimum.coefficients for fit in fits])
        std_errors = np.array([fit.optimum.standard_errors for fit in fits])
        pooled = np.column_stack(pool_estimates(estimates, std_errors)).tolist()
    for term, (estimate, std_error) in zip(terms, pooled, strict=True):
        labels = {"kind": "pooled", "model": name, "term": term}
        yield labels | {
            "estimate": estimate,
            "std_error": std_error,
            "n_obs": fits[0].n_obs,
        }


def growth_imputed_covariates(
    spark: SparkSession, data_dir: str, plan: ImputationConfig = ImputationConfig()
) -> DataFrame:
    """Fit growth models with missing covariates imputed, and return the pooled fixed effects and all imputed values.

    Imputation conditions on site, the other covariates and the participant's looking proportions. Omitting
    the looking proportions would bias the estimated effects towards zero.
    """
    looking = build_binned_analysis(spark, data_dir)
    growth = GrowthCurveAnalysis.from_looking(looking)
    roster = looking.analysed_participants.select(
        *PARTICIPANT_KEY, *_LOOKING_COLUMNS
    ).join(growth.participants, list(PARTICIPANT_KEY))
    imputed_rosters = impute(
        roster, PARTICIPANT_KEY, IMPUTED_COLUMNS, ("site_c", *_LOOKING_COLUMNS), plan
    )
    fits = fit_imputations(growth, imputed_rosters, IMPUTED_MODELS, plan.n_imputations)
    pooled_rows = (
        row
        for name, model in IMPUTED_MODELS.items()
        for row in _build_pooled_rows(name, model.fixed, fits[name])
    )
    draws = list_imputed_values(imputed_rosters, PARTICIPANT_KEY, IMPUTED_COLUMNS)
    draws = draws.selectExpr(
        "'draw' AS kind",
        "column AS term",
        *PARTICIPANT_KEY,
        "imputation",
        "value AS estimate",
    )
    return append([create_small_table(spark, pooled_rows, _POOLED_SCHEMA), draws])
