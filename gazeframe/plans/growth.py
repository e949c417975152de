"""Growth stage: mixed-effects models of target looking over time after noun onset."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from gazeframe.design import COVARIATES, MIXED, PARTICIPANT_KEY, SINGLE, TRIAL_KEY
from gazeframe.operators import model_tables
from gazeframe.operators.groups import lookup_join, needs_splitting
from gazeframe.operators.mixed_models import (
    MixedModelFit,
    MixedModel,
    MixedModelFitter,
    MixedModelPredictor,
)
from gazeframe.operators.model_terms import (
    TimeBasis,
    add_contrast_coding,
    indicator_sql,
    build_time_polynomials,
)
from gazeframe.operators.reduction import warm_up_python_workers
from gazeframe.operators.tables import derive, union_with_label
from gazeframe.plans import growth_models as models
from gazeframe.plans.looking import BinnedLookingAnalysis, build_binned_analysis
from gazeframe.session import run_concurrently
from gazeframe.sources.scratch import materialize
from gazeframe.sources.store import TableStore

log = logging.getLogger(__name__)

BASIS_DEGREE = 7

_OBSERVATION_COLUMNS = (*TRIAL_KEY, "bin_start", "trial_type", "prop")


def _with_contrast(df: DataFrame, contrast: str) -> DataFrame:
    factor, codes = models.CONTRASTS[contrast]
    return add_contrast_coding(df, factor, contrast, codes)


@dataclass(frozen=True)
class GrowthFits:
    """Model fits by name and, if requested, each model's parent refitted on the same rows."""

    fitter: MixedModelFitter
    fits: dict[str, MixedModelFit]
    parents: dict[str, tuple[str, MixedModelFit]]

    def predictor(self, name: str) -> MixedModelPredictor:
        """Build a predictor from a model's fixed effects and per-participant random effects."""
        return MixedModelPredictor(
            self.fits[name].coefficients, self.fitter.random_effects(self.fits[name])
        )


class GrowthCurveAnalysis:
    """Growth curve analysis of target looking (``prop``) per trial and time bin, with roster covariates.

    ``split`` enables salted joins and must be set if a participant has too many bins for one task.
    ``counts`` lists additional bin columns to include in ``observations``.
    """

    def __init__(
        self,
        target_bins: DataFrame,
        roster: DataFrame,
        split: bool,
        counts: Sequence[str] = (),
    ) -> None:
        self._bins = target_bins.selectExpr(*_OBSERVATION_COLUMNS, *counts)
        self._salt_by = "trial_number" if split else None
        self.participants = (
            roster.selectExpr(*PARTICIPANT_KEY, *COVARIATES)
            .transform(_with_contrast, "site_c")
            .transform(_with_contrast, "dom_c")
            .transform(derive, heard_dominant="IF(study_lang_dom = 'dom', 1, NULL)")
        )

    @classmethod
    def from_looking(
        cls, looking: BinnedLookingAnalysis, counts: Sequence[str] = ()
    ) -> Self:
        """Build from a looking analysis, materializing only the bins that pass its quality filters."""
        bins = materialize(looking.target_bins.select(*_OBSERVATION_COLUMNS, *counts))
        return cls(bins, looking.roster, looking.lopsided, counts)

    @classmethod
    def from_store(cls, store: TableStore) -> Self:
        """Build from the tables written by the looking stage."""
        target_bins = store.read("binned_proportions").filter("aoi = 'target'")
        split = needs_splitting(target_bins, PARTICIPANT_KEY)
        return cls(target_bins, store.read("analysed_roster"), split)

    @cached_property
    def n_bins(self) -> int:
        """The row count of ``observations``."""
        return self._bins.count()

    @cached_property
    def _basis(self) -> TimeBasis:
        return TimeBasis(self._bins, "bin_start", degree=2)

    @cached_property
    def observations(self) -> DataFrame:
        """One row per trial and time bin, with the within-participant predictors."""
        return derive(
            _with_contrast(self._basis.add_to(self._bins), "type_c"),
            mixed=indicator_sql("trial_type", MIXED),
            single=indicator_sql("trial_type", SINGLE),
        )

    @cached_property
    def table(self) -> DataFrame:
        """The model table: every bin with its time polynomials, contrasts and covariates."""
        ranked = self.observations.join(self._basis.ranks(), "bin_start")
        joined = lookup_join(
            ranked,
            self.participants,
            PARTICIPANT_KEY,
            "left",
            self._salt_by,
            self.n_bins,
        )
        # The join keeps the observations' copy of the site column, which has no level order yet.
        return _with_contrast(joined, "site_c").selectExpr(
            *_OBSERVATION_COLUMNS,
            "time_index",
            "poly1",
            "poly2",
            *models.CONTRASTS,
            *COVARIATES,
        )

    def fit(
        self, models_by_name: Mapping[str, MixedModel], with_parents: bool = False
    ) -> GrowthFits:
        """Fit the models in one batch and log each fit's convergence and singularity status."""
        step_names = [
            name
            for name in models_by_name
            if with_parents and name in models.MODEL_STEPS
        ]
        parents = {name: models.build_parent_model(name) for name in step_names}
        models_to_fit = [*models_by_name.values(), *parents.values()]
        fitter = MixedModelFitter(
            self.observations,
            self.participants,
            PARTICIPANT_KEY,
            "prop",
            models_to_fit,
            self.n_bins,
        )
        fits_by_model = fitter.fit(models_to_fit)
        fits = {name: fits_by_model[model] for name, model in models_by_name.items()}
        for name, fit in fits.items():
            level = (
                logging.INFO if fit.converged and not fit.singular else logging.WARNING
            )
            log.log(
                level,
                "model %s: converged=%s, singular=%s",
                name,
                fit.converged,
                fit.singular,
            )
        parent_fits = {
            name: (models.MODEL_STEPS[name].parent, fits_by_model[model])
            for name, model in parents.items()
        }
        return GrowthFits(fitter, fits, parent_fits)

    def predictor(
        self, name: str, models_by_name: Mapping[str, MixedModel]
    ) -> MixedModelPredictor:
        """Fit only the named model and return its predictor."""
        return self.fit({name: models_by_name[name]}).predictor(name)

    def predictions(self, models_by_name: Mapping[str, MixedModel]) -> DataFrame:
        """Return every bin with one prediction column per model, named after the model."""
        fitted = self.fit(models_by_name)
        df = self.observations
        for name in models_by_name:
            df = fitted.predictor(name).predict(
                df, PARTICIPANT_KEY, name, self._salt_by, self.n_bins
            )
        return df.select(*_OBSERVATION_COLUMNS, *models_by_name)


def build_growth_analysis(spark: SparkSession, data_dir: str) -> GrowthCurveAnalysis:
    """Build a growth curve analysis from a directory of raw tables, using the default quality filters."""
    looking = build_binned_analysis(spark, data_dir)
    return run_concurrently(
        spark,
        lambda: GrowthCurveAnalysis.from_looking(looking),
        lambda: warm_up_python_workers(spark),
    )[0]


def write_growth_tables(growth: GrowthCurveAnalysis, store: TableStore) -> DataFrame:
    """Write all growth stage tables and return the final models' stored fixed effects.

    The model table and the fits are derived independently from the stored bins, so they run concurrently.
    """
    table = growth.table

    def write_model_table() -> None:
        store.export_csv(growth_curve_table=store.write("growth_curve_table", table))

    def fit_and_write_models() -> DataFrame:
        fitted = growth.fit(models.FINAL_MODELS)
        return store.write_all(
            growth_curve_analysis=model_tables.tabulate_fixed_effects(
                store.spark, fitted.fits
            ),
            growth_variances=model_tables.tabulate_variance_components(
                store.spark, fitted.fits
            ),
            site_model_effects=fitted.predictor("site").effects,
        )["growth_curve_analysis"]

    return run_concurrently(store.spark, fit_and_write_models, write_model_table)[0]


def _write_model_comparisons(
    store: TableStore, name: str, fitted: GrowthFits, **extra_tables: DataFrame
) -> DataFrame:
    tables = {
        f"{name}_comparisons": model_tables.tabulate_model_comparisons(
            store.spark, fitted.fits, fitted.parents
        ),
        f"{name}_variances": model_tables.tabulate_variance_components(
            store.spark, fitted.fits
        ),
    }
    return store.write_all(**tables, **extra_tables)[f"{name}_comparisons"]


def orthogonal_time_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orthonormal polynomials up to degree seven over the observed time bins."""
    return build_time_polynomials(
        build_binned_analysis(spark, data_dir).target_bins, "bin_start", BASIS_DEGREE
    )


def growth_curve_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the model table with its level order and contrast coding, and read it back."""
    store = TableStore(spark, output_dir)
    store.write("growth_curve_table", build_growth_analysis(spark, data_dir).table)
    return store.read("growth_curve_table")


def growth_curve_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the fixed effects of the final site model and its language dominance variants.

    Runs the full growth stage, which also writes the model table (Parquet and CSV) and each
    model's variance components with its convergence and singularity status.
    """
    return write_growth_tables(
        build_growth_analysis(spark, data_dir), TableStore(spark, output_dir)
    )


def growth_trial_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients, variances and deviance of the main model (looking by time and trial type)."""
    fitted = build_growth_analysis(spark, data_dir).fit({"m1": models.TRIAL_TYPE_MODEL})
    return model_tables.tabulate_model_parameters(spark, fitted.fits).drop("model")


def growth_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fixed-effect estimates, tests and confidence intervals for the seven published models."""
    fitted = build_growth_analysis(spark, data_dir).fit(models.PUBLISHED_MODELS)
    return model_tables.tabulate_fixed_effects(spark, fitted.fits)


def growth_variance_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published models' variance components with their convergence and singularity status."""
    fitted = build_growth_analysis(spark, data_dir).fit(models.PUBLISHED_MODELS)
    return model_tables.tabulate_variance_components(spark, fitted.fits)


def growth_model_ladder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each published model with its parent using a likelihood-ratio test on the same rows.

    Convergence and singularity status is written to ``published_variances``.
    """
    fitted = build_growth_analysis(spark, data_dir).fit(
        models.PUBLISHED_MODELS, with_parents=True
    )
    return _write_model_comparisons(TableStore(spark, output_dir), "published", fitted)


def growth_exploratory_ladder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test whether site, education, language mixing or vocabulary affects the slope and curvature.

    Convergence and singularity status is written to ``exploratory_variances``.
    """
    fitted = build_growth_analysis(spark, data_dir).fit(
        models.EXPLORATORY_MODELS, with_parents=True
    )
    return _write_model_comparisons(
        TableStore(spark, output_dir), "exploratory", fitted
    )


def growth_fit_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return variances, deviance, convergence and singularity for all final, published and exploratory models."""
    analyses = {
        "growth_curve_analysis": models.FINAL_MODELS,
        "growth_model_ladder": models.PUBLISHED_MODELS,
        "growth_exploratory_ladder": models.EXPLORATORY_MODELS,
    }
    fits = (
        build_growth_analysis(spark, data_dir)
        .fit(models.FINAL_MODELS | models.PUBLISHED_MODELS | models.EXPLORATORY_MODELS)
        .fits
    )
    tables = {
        analysis: model_tables.tabulate_fit_diagnostics(
            spark, {name: fits[name] for name in models_by_name}
        )
        for analysis, models_by_name in analyses.items()
    }
    return union_with_label("analysis", tables)


def growth_model_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the published models' formatted report and parent comparisons, and return the report."""
    fitted = build_growth_analysis(spark, data_dir).fit(
        models.PUBLISHED_MODELS, with_parents=True
    )
    report = model_tables.build_model_report(spark, fitted.fits, models.LABELS)
    _write_model_comparisons(
        TableStore(spark, output_dir), "published", fitted, growth_model_report=report
    )
    return report


def growth_random_slope_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parameters and fit status for three models with a per-participant random slope for trial type."""
    fitted = build_growth_analysis(spark, data_dir).fit(models.RANDOM_SLOPE_MODELS)
    return model_tables.tabulate_model_parameters(spark, fitted.fits)


def growth_participant_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each participant's random effects (intercept, slope and curvature) from the main model."""
    return (
        build_growth_analysis(spark, data_dir)
        .predictor("m1", models.PUBLISHED_MODELS)
        .effects
    )


def growth_participant_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each participant's influence on each fixed effect of the main model."""
    fitted = build_growth_analysis(spark, data_dir).fit({"m1": models.TRIAL_TYPE_MODEL})
    return fitted.fitter.influence(fitted.fits["m1"])


def growth_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main and final models' predictions for every trial bin, including participant random effects."""
    models_by_name = {
        "pred_type": models.TRIAL_TYPE_MODEL,
        "pred_site": models.SITE_MODEL,
    }
    return build_growth_analysis(spark, data_dir).predictions(models_by_name)
