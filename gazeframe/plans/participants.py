"""Descriptive statistics and group comparisons for the analysed participants."""

from pyspark.sql import DataFrame, SparkSession

from gazeframe.design import CODED, OVERALL, PARTICIPANT_KEY, SITES, TRACKED
from gazeframe.functions.quoting import sql_literals
from gazeframe.functions.text import format_numbers, level_position, recode
from gazeframe.operators.summaries import describe_by, add_equal_width_bins, melt
from gazeframe.operators.t_tests import t_test_one_sample, t_test_welch
from gazeframe.operators.tables import (
    complete,
    derive,
    over,
    union_with_label,
    summarize,
    add_overall_level,
)
from gazeframe.plans.exports import StudyDataset
from gazeframe.plans.looking import LookingAnalysis, build_looking_analysis
from gazeframe.sources.scratch import materialize

VOCABULARY_COLUMNS = ("vocab_dom", "vocab_non_dom", "vocab_total")
COMPARED_MEASURES = (*VOCABULARY_COLUMNS, "lang_mix", "edu_years")
DESCRIBED_MEASURES = ("age_years", *COMPARED_MEASURES)
EDUCATION_BINS = 4

# Months between a child's first exposure to each language; NULL if there is no gap.
EXPOSURE_GAP_EXPR = "nullif(abs(bigint(aoa_en) - aoa_o), 0)"

_YES_NO = {True: "yes", False: "no"}


def describe_participants(roster: DataFrame) -> DataFrame:
    """Compute the count, mean, SD and range of every numeric measure, by site and overall."""
    values = add_overall_level(
        melt(roster, ["site"], DESCRIBED_MEASURES, "measure"), "site"
    )
    group_levels = {"measure": DESCRIBED_MEASURES, "site": (*SITES, OVERALL)}
    return complete(
        describe_by(values, "value", list(group_levels)),
        group_levels,
        zeros=["n", "n_missing"],
    )


def count_backgrounds(roster: DataFrame) -> DataFrame:
    """Count participants per level of each attribute, by site and overall. NULL counts as its own level."""
    derived_columns = {
        "equal_proficiency": recode("prof_eng = prof_o", _YES_NO),
        # Unlike AND, multiplication returns NULL whenever either age is NULL.
        "from_birth": recode("boolean(int(aoa_en = 0) * int(aoa_o = 0))", _YES_NO),
    }
    attributes = [
        "gender",
        "ethnicity",
        "child_dom_lang",
        "study_lang_dom",
        *derived_columns,
    ]
    levels = melt(
        derive(roster, **derived_columns), ["site"], attributes, "attribute", "string"
    )
    levels = add_overall_level(levels.withColumnRenamed("value", "level"), "site")
    return summarize(levels, ["site", "attribute", "level"], n="count(*)")


def tabulate_demographics(roster: DataFrame) -> DataFrame:
    """Aggregate demographics to one row per site, with numeric and formatted text columns."""
    mean_sd_columns = {
        "vocab_dom": "vocab_dom",
        "vocab_non_dom": "vocab_non_dom",
        "edu": "edu_years",
    }
    site_stats = summarize(
        roster,
        ["site"],
        n="count(*)",
        n_english="count_if(child_dom_lang = 'English')",
        n_from_birth="count_if(aoa_en = 0 AND aoa_o = 0)",
        gap_min=f"min({EXPOSURE_GAP_EXPR})",
        gap_max=f"max({EXPOSURE_GAP_EXPR})",
        age_mean="avg(age_years)",
        age_min="min(age_years)",
        age_max="max(age_years)",
        **{
            f"{name}_{statistic}": f"{agg_func}({column})"
            for name, column in mean_sd_columns.items()
            for statistic, agg_func in (("mean", "avg"), ("sd", "stddev_samp"))
        },
    )
    format_specs = {
        "age_text": ("%s (%s -- %s)", "age_mean", "age_min", "age_max"),
        "gap_text": ("%s -- %s", "gap_min", "gap_max"),
        **{
            f"{name}_text": ("%s (%s)", f"{name}_mean", f"{name}_sd")
            for name in mean_sd_columns
        },
    }
    text_columns = {
        name: format_numbers(*spec, digits=2, trim=True)
        for name, spec in format_specs.items()
    }
    return derive(site_stats, **text_columns)


def compare_sites(roster: DataFrame, trackloss: DataFrame) -> DataFrame:
    """Run Welch's t-test per measure: coded minus tracked for vocabulary, otherwise tracked minus coded."""
    values = melt(roster, ["site"], COMPARED_MEASURES, "measure").unionByName(
        melt(trackloss, ["site"], ["trackloss"], "measure")
    )
    is_vocabulary = f"measure IN ({sql_literals(VOCABULARY_COLUMNS)})"
    results = t_test_welch(
        values, "value", "site", SITES, by=["measure"], reverse_if=is_vocabulary
    )
    measures = {"measure": (*COMPARED_MEASURES, "trackloss")}
    return complete(results, measures, zeros=[f"n_{site}" for site in SITES])


def compare_vocabularies(roster: DataFrame) -> DataFrame:
    """Run a paired t-test of vocabulary size, dominant minus non-dominant language."""
    result = t_test_one_sample(roster, "vocab_dom - vocab_non_dom")
    return result.withColumnRenamed("n", "n_pairs")


def participant_descriptives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the analysed participants' age, vocabulary, language mixing and parental education."""
    return describe_participants(
        build_looking_analysis(spark, data_dir).analysed_roster
    )


def participant_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the analysed participants by gender, ethnicity and language background."""
    return count_backgrounds(build_looking_analysis(spark, data_dir).analysed_roster)


def demographics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report's table of analysed participants per site, with numeric and formatted text columns."""
    return tabulate_demographics(
        build_looking_analysis(spark, data_dir).analysed_roster
    )


def site_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for site differences in vocabulary, language mixing, parental education and trackloss."""
    looking = build_looking_analysis(spark, data_dir)
    return compare_sites(looking.analysed_roster, looking.participant_trackloss)


def vocabulary_dominance_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the analysed participants' vocabulary size in their dominant and non-dominant languages."""
    return compare_vocabularies(build_looking_analysis(spark, data_dir).analysed_roster)


def education_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count analysed participants per site and year of parental education, in four equal-width bins."""
    roster = build_looking_analysis(spark, data_dir).analysed_roster.filter(
        "edu_years IS NOT NULL"
    )
    cohorts = materialize(
        summarize(roster, ["site", "edu_years"], n_participants="count(*)")
    )
    binned = add_equal_width_bins(cohorts, "edu_years", EDUCATION_BINS)
    return derive(binned, bin_participants=f"sum(n_participants) {over(['bin'])}")


def attrition_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the participants and trials remaining at each site after every filtering step."""
    dataset = StudyDataset(spark, data_dir)
    looking = LookingAnalysis.from_exports(dataset)
    in_window = looking.participants
    subject_tables = {TRACKED: "tracked_subjects", CODED: "coded_subjects"}
    listed_by_site = {
        site: dataset.table(name).select("study_id")
        for site, name in subject_tables.items()
    }
    recorded = summarize(dataset.recorded_trials, PARTICIPANT_KEY, n_trials="count(*)")
    # Map each step to its participants and their trial count column.
    steps = {
        "listed": (union_with_label("site", listed_by_site), "NULL"),
        "kept": (looking.roster, "NULL"),
        "recorded": (recorded, "n_trials"),
        "in_window": (in_window, "n_trials"),
        "low_trackloss": (in_window.filter("n_passing > 0"), "n_passing"),
        "enough_trials": (looking.analysed_participants, "n_passing"),
    }
    step_dfs = {
        step: df.selectExpr("site", f"bigint({count_expr}) AS n")
        for step, (df, count_expr) in steps.items()
    }
    counts = summarize(
        union_with_label("step", step_dfs),
        ["site", "step"],
        n_participants="count(*)",
        n="sum(n)",
    )
    steps_without_trials = sql_literals(
        step for step, (_, count_expr) in steps.items() if count_expr == "NULL"
    )
    return derive(
        complete(
            counts, {"site": SITES, "step": list(steps)}, zeros=["n_participants", "n"]
        ),
        step_number=level_position("step", list(steps)),
        n_trials=f"IF(step IN ({steps_without_trials}), NULL, n)",
    ).select("site", "step_number", "step", "n_participants", "n_trials")
