"""Result tables for fitted mixed models. A model that cannot be fitted keeps its rows, with NULL estimates."""

import math
from collections.abc import Mapping
from itertools import zip_longest
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazeframe.functions.distributions import chi_squared_survival, t_tail
from gazeframe.functions.text import format_numbers, format_p_value
from gazeframe.operators.binomial_models import BinomialFit
from gazeframe.operators.mixed_models import MixedModelFit, factors
from gazeframe.operators.tables import derive, create_small_table

WALD_Z = 1.96
ALPHA = 0.05

_TEST_FIELDS = (
    "std_error double, t double, df double, p double, ci_low double, ci_high double"
)


class DataMismatchError(ValueError):
    """Raised when two models were fitted on different rows, so their likelihoods cannot be compared."""


def _compute_term_tests(fit: MixedModelFit) -> list[dict[str, Any]]:
    rows = [
        {"term": term, "estimate": value} for term, value in fit.coefficients.items()
    ]
    if fit.optimum:
        std_errors = fit.optimum.standard_errors
        dofs = fit.optimum.degrees_of_freedom
        for row, std_error, dof in zip(
            rows, std_errors.tolist(), dofs.tolist(), strict=True
        ):
            estimate = row["estimate"]
            row.update(
                std_error=std_error,
                t=estimate / std_error,
                df=dof,
                p=t_tail(estimate / std_error, dof),
            )
            row.update(
                ci_low=estimate - WALD_Z * std_error,
                ci_high=estimate + WALD_Z * std_error,
            )
    return rows


def tabulate_fixed_effects(
    spark: SparkSession, fits: Mapping[str, MixedModelFit]
) -> DataFrame:
    """Return the estimate, Satterthwaite t-test and Wald interval for each model and fixed term."""
    rows = (
        {"model": name, "n_obs": fit.n_obs, **test}
        for name, fit in fits.items()
        for test in _compute_term_tests(fit)
    )
    schema = f"model string, term string, n_obs bigint, estimate double, {_TEST_FIELDS}"
    return create_small_table(spark, rows, schema)


def _get_fit_status(fit: MixedModelFit) -> dict[str, bool]:
    return {"converged": fit.converged, "singular": fit.singular}


def tabulate_model_parameters(
    spark: SparkSession, fits: Mapping[str, MixedModelFit]
) -> DataFrame:
    """Return each model's coefficients, variances and deviance as rows of ``kind`` 'fixed', 'variance' and 'fit'."""
    rows = []
    for name, fit in fits.items():
        estimates_by_kind = {
            "fixed": fit.coefficients,
            "variance": fit.variances,
            "fit": {"deviance": fit.deviance},
        }
        rows += (
            {
                "model": name,
                "kind": kind,
                "term": term,
                "estimate": value,
                **_get_fit_status(fit),
            }
            for kind, estimates in estimates_by_kind.items()
            for term, value in estimates.items()
        )
    schema = """model string, kind string, term string, estimate double,
                converged boolean, singular boolean"""
    return create_small_table(spark, rows, schema)


def tabulate_binomial_parameters(
    spark: SparkSession, fits: Mapping[str, BinomialFit]
) -> DataFrame:
    """Like ``tabulate_model_parameters``, but for logistic models and with standard errors for the fixed terms."""
    rows = []
    for name, fit in fits.items():
        terms_by_kind = {
            "fixed": fit.model.fixed,
            "variance": fit.model.random,
            "fit": ["deviance"],
        }
        labels = (
            {"model": name, "kind": kind, "term": term}
            for kind, terms in terms_by_kind.items()
            for term in terms
        )
        estimates = [*fit.optimum.point.tolist(), fit.deviance] if fit.optimum else []
        std_errors = fit.optimum.standard_errors.tolist() if fit.optimum else []
        rows += (
            label
            | {
                "n_obs": fit.n_obs,
                "estimate": estimate,
                "std_error": std_error,
                "converged": fit.converged,
            }
            for label, estimate, std_error in zip_longest(labels, estimates, std_errors)
        )
    schema = """model string, kind string, term string, n_obs bigint, estimate double, std_error double,
                converged boolean"""
    return create_small_table(spark, rows, schema)


def tabulate_fit_diagnostics(
    spark: SparkSession, fits: Mapping[str, MixedModelFit]
) -> DataFrame:
    """Return one row per model with its sample sizes, a ``var_<term>`` column per variance, deviance and fit status."""
    terms = dict.fromkeys(term for fit in fits.values() for term in fit.variances)
    rows = (
        {"model": name, "n_obs": fit.n_obs, "n_participants": fit.rows.n_participants}
        | {f"var_{term}": value for term, value in fit.variances.items()}
        | {"deviance": fit.deviance, **_get_fit_status(fit)}
        for name, fit in fits.items()
    )
    variance_fields = ", ".join(f"var_{term} double" for term in terms)
    schema = f"""model string, n_obs bigint, n_participants bigint, {variance_fields}, deviance double,
                 converged boolean, singular boolean"""
    return create_small_table(spark, rows, schema)


def tabulate_variance_components(
    spark: SparkSession, fits: Mapping[str, MixedModelFit]
) -> DataFrame:
    """Return the variance and SD of each model's random terms and residual, along with the fit status."""
    rows = (
        {
            "model": name,
            "term": term,
            "variance": value,
            "sd": value and math.sqrt(value),
        }
        | {
            "n_obs": fit.n_obs,
            "n_participants": fit.rows.n_participants,
            **_get_fit_status(fit),
        }
        for name, fit in fits.items()
        for term, value in fit.variances.items()
    )
    schema = """model string, term string, variance double, sd double, n_obs bigint,
                n_participants bigint, converged boolean, singular boolean"""
    return create_small_table(spark, rows, schema)


def compare_models(
    parent: MixedModelFit, fit: MixedModelFit, alpha: float = ALPHA
) -> dict[str, Any]:
    """Run a likelihood-ratio test of ``fit`` against a ``parent`` model that is nested in it."""
    if parent.rows != fit.rows:
        raise DataMismatchError(
            f"the fits use different rows ({parent.n_obs} and {fit.n_obs} observations)"
        )
    dof = fit.n_params - parent.n_params
    if dof < 1:
        raise ValueError("a model must have more parameters than its parent")
    comparison = {"parent_deviance": parent.deviance, "df": dof}
    if parent.optimum and fit.optimum:
        chi_sq = max(parent.deviance - fit.deviance, 0.0)
        p = chi_squared_survival(chi_sq, dof)
        comparison.update(chi_sq=chi_sq, p=p, improves=p < alpha)
    return comparison


def tabulate_model_comparisons(
    spark: SparkSession,
    fits: Mapping[str, MixedModelFit],
    parents: Mapping[str, tuple[str, MixedModelFit]],
) -> DataFrame:
    """Return each model's information criteria and, if it has a parent, the likelihood-ratio test against it."""
    rows = []
    for name, fit in fits.items():
        row = {"model": name, "n_obs": fit.n_obs, "n_params": fit.n_params}
        if fit.optimum:
            row.update(
                deviance=fit.deviance,
                log_lik=-fit.deviance / 2,
                aic=fit.deviance + 2 * fit.n_params,
                bic=fit.deviance + fit.n_params * math.log(fit.n_obs),
            )
        if name in parents:
            row["parent"], parent = parents[name]
            row.update(compare_models(parent, fit))
        rows.append(row)
    schema = """model string, parent string, n_obs bigint, n_params int, deviance double,
                log_lik double, aic double, bic double, parent_deviance double, chi_sq double,
                df int, p double, improves boolean"""
    return create_small_table(spark, rows, schema)


def build_model_report(
    spark: SparkSession, fits: Mapping[str, MixedModelFit], labels: Mapping[str, str]
) -> DataFrame:
    """Build a formatted report of each model's fixed effects, then its random-effect variances, numbered by ``position``."""
    rows = []
    for name, fit in fits.items():
        entries = [test | {"section": "fixed"} for test in _compute_term_tests(fit)]
        for term in fit.model.random:
            entries.append(
                {"section": "random", "term": term, "estimate": fit.variances[term]}
            )
        for position, entry in enumerate(entries, start=1):
            parts = factors(entry["term"]) or [entry["term"]]
            label = " x ".join(labels.get(part, part) for part in parts)
            rows.append({"model": name, "position": position, "label": label, **entry})
    schema = f"model string, position int, section string, label string, estimate double, {_TEST_FIELDS}"
    text_cols = {
        "estimate_text": F.when(
            F.col("section") == "fixed", format_numbers("%s", "estimate", digits=4)
        ).otherwise(format_numbers("%s", "estimate", digits=3)),
        "ci_text": format_numbers("[%s,%s]", "ci_low", "ci_high", digits=4),
        "t_text": format_numbers("%s", "t", digits=2),
        "df_text": format_numbers("%s", "df", digits=2),
        "p_text": format_p_value("p"),
    }
    formatted_df = derive(create_small_table(spark, rows, schema), **text_cols)
    return formatted_df.select(
        "model", "position", "section", "label", "estimate", *text_cols
    )
