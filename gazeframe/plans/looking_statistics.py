"""Hypothesis tests and descriptive statistics for target looking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gazeframe.design import (
    BIN_MS,
    DEFAULT_THRESHOLDS,
    OVERALL,
    PARTICIPANT_KEY,
    SINGLE,
    SITES,
    TRIAL_KEY,
    TRIAL_TYPES,
)
from gazeframe.functions.quoting import literal, sql_literals
from gazeframe.operators import gaze, split_half
from gazeframe.operators.cluster_test import cluster_permutation_test
from gazeframe.operators.latencies import BootstrapConfig, bootstrap_latencies
from gazeframe.operators.model_terms import indicator_sql
from gazeframe.operators.regression import factorial_anova, compute_linear_trend
from gazeframe.operators.reliability import (
    ReliabilityScope,
    compute_intraclass_correlations,
)
from gazeframe.operators.t_tests import t_test_one_sample
from gazeframe.operators.tables import complete, derive, summarize, add_overall_level
from gazeframe.plans.exports import StudyDataset
from gazeframe.plans.looking import (
    REACTION_WINDOW_MS,
    TRIALS_PER_TYPE,
    build_binned_analysis,
    build_looking_analysis,
    compute_bin_proportions,
)

# With two pictures on the screen, a child who guesses looks at the target half of the time.
CHANCE_LEVEL = 0.5

# Covariate expression for each trend panel; NULL excludes a participant.
TREND_PANELS = {
    "edu": "edu_years",
    "edu_over_10": "IF(edu_years > 10, edu_years, NULL)",
    "mix_over_15": "IF(lang_mix > 15, lang_mix, NULL)",
}

_MIXED_MINUS_SINGLE = "prop_mixed - prop_single"


def compare_with_chance(condition_means: DataFrame) -> DataFrame:
    """Run a one-sample t-test of participants' target looking against chance for each trial type."""
    return t_test_one_sample(condition_means, "prop", CHANCE_LEVEL, by=["trial_type"])


def describe_looking(condition_means: DataFrame) -> DataFrame:
    """Summarize target looking and usable trial counts per trial type, by site and overall."""
    return summarize(
        add_overall_level(condition_means, "site"),
        ["site", "trial_type"],
        n="count(*)",
        prop_mean="avg(prop)",
        prop_sd="stddev_samp(prop)",
        prop_min="min(prop)",
        prop_max="max(prop)",
        trials_mean="avg(n_trials)",
        trials_min="min(n_trials)",
        trials_max="max(n_trials)",
    )


def estimate_reliability(score_matrix: DataFrame) -> DataFrame:
    """Compute ICC(3,k) overall, per trial type and per site."""
    items_by_type = {
        trial_type: gaze.get_score_columns(trial_type, TRIALS_PER_TYPE)
        for trial_type in TRIAL_TYPES
    }
    all_items = [item for columns in items_by_type.values() for item in columns]
    scopes = {
        OVERALL: ReliabilityScope(all_items),
        **{
            trial_type: ReliabilityScope(columns)
            for trial_type, columns in items_by_type.items()
        },
        **{
            site: ReliabilityScope(all_items, f"site = {literal(site)}")
            for site in SITES
        },
    }
    return compute_intraclass_correlations(score_matrix, scopes)


def looking_vs_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test target looking against chance, with one t-test per trial type."""
    return compare_with_chance(build_looking_analysis(spark, data_dir).condition_means)


def looking_paired_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the study's primary analysis: a paired t-test of target looking, Mixed minus Single."""
    participants = build_looking_analysis(spark, data_dir).analysed_participants
    return t_test_one_sample(
        participants, _MIXED_MINUS_SINGLE, scale="1"
    ).withColumnRenamed("n", "n_pairs")


def looking_descriptives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return descriptive statistics for target looking and usable trial counts, per trial type and site."""
    return describe_looking(build_looking_analysis(spark, data_dir).condition_means)


def dominance_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a sequential ANOVA of target looking by trial type, language dominance and their interaction."""
    is_single = indicator_sql("trial_type", SINGLE)
    is_non_dominant = indicator_sql("study_lang_dom", "non")
    terms = {
        "trial_type": [is_single],
        "study_lang_dom": [is_non_dominant],
        "interaction": [f"{is_single} * {is_non_dominant}"],
    }
    return factorial_anova(
        build_looking_analysis(spark, data_dir).summary, "prop", terms
    )


def icc_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reliability across trials as ICC(3,k) with a 90% confidence interval."""
    return estimate_reliability(build_looking_analysis(spark, data_dir).score_matrix)


def covariate_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear trends of target looking on parental education and language mixing, with 95% confidence bands."""
    stack_args = ", ".join(
        f"{literal(panel)}, {expr}" for panel, expr in TREND_PANELS.items()
    )
    points = build_looking_analysis(spark, data_dir).summary.selectExpr(
        "site",
        "trial_type",
        "prop",
        f"stack({len(TREND_PANELS)}, {stack_args}) AS (panel, x)",
    )
    return compute_linear_trend(
        add_overall_level(points, "site"), "x", "prop", ["panel", "site", "trial_type"]
    )


def gate_sensitivity(
    spark: SparkSession,
    data_dir: str,
    window_starts: Sequence[int] = (367, 400),
    max_losses: Sequence[float] = (0.25, 0.469, 0.75),
    min_trials: Sequence[int] = (1, 2, 4),
) -> DataFrame:
    """Run the primary paired t-test for every combination of quality thresholds, as a sensitivity analysis.

    Samples are counted once. Each threshold is exploded only at the step that depends on it,
    after the rows have been aggregated to trial or participant level.
    """
    param_grid = {
        "window_start": window_starts,
        "max_loss": max_losses,
        "min_trials": min_trials,
    }
    explode_exprs = {
        name: f"explode(array({sql_literals(values)}))"
        for name, values in param_grid.items()
    }
    samples = StudyDataset(spark, data_dir).gaze_samples(
        span=(min(window_starts), DEFAULT_THRESHOLDS.window_end)
    )
    latest_start_cases = " ".join(
        f"WHEN time_from_noun >= {start} THEN {start}"
        for start in sorted(window_starts)[::-1]
    )
    trial_columns = [*TRIAL_KEY, "trial_type"]
    participants = (
        derive(samples, stretch=f"CASE {latest_start_cases} END")
        .transform(gaze.count_looks, [*trial_columns, "stretch"])
        .transform(derive, window_start=explode_exprs["window_start"])
        .filter("stretch >= window_start")
        .transform(gaze.add_up_looks, [*trial_columns, "window_start"])
        .transform(derive, max_loss=explode_exprs["max_loss"])
        .transform(gaze.score_trials, "max_loss")
        .transform(gaze.score_participants, by=["window_start", "max_loss"])
        .transform(derive, min_trials=explode_exprs["min_trials"])
        .transform(gaze.flag_eligible, "min_trials")
    )
    summary_exprs = {
        "n_trials": "sum(n_passing)",
        "prop_single": "avg(prop_single)",
        "prop_mixed": "avg(prop_mixed)",
    }
    results = t_test_one_sample(
        participants.filter("eligible"),
        _MIXED_MINUS_SINGLE,
        by=list(param_grid),
        scale="1",
        **summary_exprs,
    ).selectExpr(*param_grid, "n AS n_participants", *summary_exprs, "t", "p")
    return complete(results, param_grid, zeros=["n_participants", "n_trials"])


def looking_divergence_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when looking differs between trial types, using a paired cluster-based permutation test over bins."""
    looking = build_binned_analysis(spark, data_dir)
    mixed_mean, single_mean = (
        f"avg(IF(trial_type = {literal(name)}, prop, NULL))" for name in TRIAL_TYPES
    )
    differences = summarize(
        looking.target_bins,
        [*PARTICIPANT_KEY, "bin_start"],
        difference=f"{mixed_mean} - {single_mean}",
    )
    return cluster_permutation_test(differences, PARTICIPANT_KEY, looking.bin_ms)


def looking_onset_latencies(
    spark: SparkSession, data_dir: str, plan: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Estimate the onset latency of above-chance looking and its delay in Mixed trials, with bootstrap intervals."""
    proportions = compute_bin_proportions(
        StudyDataset(spark, data_dir), REACTION_WINDOW_MS
    )
    return bootstrap_latencies(
        proportions,
        f"prop - {literal(CHANCE_LEVEL)}",
        range(*REACTION_WINDOW_MS, BIN_MS),
        plan=plan,
    )


def split_half_reliability(
    spark: SparkSession, data_dir: str, n_splits: int = split_half.N_SPLITS
) -> DataFrame:
    """Estimate split-half reliability for each trial type and their difference, by site and overall."""
    looking = build_looking_analysis(spark, data_dir)
    split_trials = split_half.assign_random_halves(
        looking.analysed_trials, "prop", n_splits, lopsided=looking.lopsided
    )
    return split_half.correlate_halves(
        add_overall_level(split_half.score_halves(split_trials, "prop"), "site"),
        ["site"],
    )
