"""Inline statistics for the study report and its supplement."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gazeframe.design import NOUN_ONSET_MS, OVERALL, PARTICIPANT_KEY, TRIAL_TYPES
from gazeframe.functions.quoting import literal
from gazeframe.functions.text import compose_key, format_numbers, format_p_value
from gazeframe.operators import model_tables
from gazeframe.operators.pupil import compute_epoch_means, compute_window_means
from gazeframe.operators.summaries import describe_by
from gazeframe.operators.t_tests import t_test_paired
from gazeframe.operators.tables import (
    append,
    union_with_label,
    summarize,
    add_overall_level,
)
from gazeframe.plans import (
    growth_models,
    looking_statistics,
    participants,
    pupillometry,
)
from gazeframe.plans.exports import StudyDataset
from gazeframe.plans.growth import GrowthCurveAnalysis
from gazeframe.plans.looking import BinnedLookingAnalysis, read_analysed_trials
from gazeframe.session import run_concurrently
from gazeframe.sources.scratch import materialize
from gazeframe.sources.store import TableStore


@dataclass(frozen=True)
class StageTables:
    """Input tables for the report. Pupil samples are loaded lazily."""

    exports: StudyDataset
    analysed_roster: DataFrame
    exclusion_counts: DataFrame
    participant_trackloss: DataFrame
    condition_means: DataFrame
    score_matrix: DataFrame
    gaze_trials: DataFrame
    growth: GrowthCurveAnalysis
    corrected_samples: Callable[[], DataFrame]

    @classmethod
    def read(cls, dataset: StudyDataset, store: TableStore) -> Self:
        """Read the stage tables written by a full run."""
        return cls(
            dataset,
            analysed_roster=store.read("analysed_roster"),
            exclusion_counts=store.read("exclusion_counts"),
            participant_trackloss=store.read("participant_trackloss"),
            condition_means=store.read("looking_time_analysis"),
            score_matrix=store.read("score_matrix"),
            gaze_trials=read_analysed_trials(store),
            growth=GrowthCurveAnalysis.from_store(store),
            corrected_samples=lambda: store.read("pupil_corrected_samples"),
        )

    @classmethod
    def build(cls, dataset: StudyDataset) -> Self:
        """Compute the stage tables from the raw exports."""
        looking = BinnedLookingAnalysis.from_exports(dataset)
        pupil_pipeline = pupillometry.Pupillometry.from_exports(dataset, looking)
        return cls(
            dataset,
            analysed_roster=materialize(looking.analysed_roster),
            exclusion_counts=dataset.exclusion_counts,
            participant_trackloss=looking.participant_trackloss,
            condition_means=looking.condition_means,
            score_matrix=looking.score_matrix,
            gaze_trials=looking.analysed_trials,
            growth=GrowthCurveAnalysis.from_looking(looking),
            corrected_samples=lambda: materialize(
                pupil_pipeline.corrected.drop("smoothed", "baseline")
            ),
        )


def _unpivot_cells(
    df: DataFrame, subject_columns: Sequence[str], cells: Sequence[Column]
) -> DataFrame:
    key = (
        compose_key(subject_columns, separator="/", missing="(unknown)")
        if subject_columns
        else F.lit(OVERALL)
    )
    return df.select(key.alias("subject"), F.inline(F.array(*cells)))


def _cell(statistic: str, value: str, text: Column) -> Column:
    fields = (f"{literal(statistic)} AS statistic", f"double({value}) AS value")
    return F.struct(*map(F.expr, fields), text.alias("text"))


def _format_numeric_statements(
    df: DataFrame, subject_columns: Sequence[str], digits: int = 2
) -> DataFrame:
    """Unpivot every column except ``subject_columns`` into formatted statistic rows."""
    value_columns = [name for name in df.columns if name not in subject_columns]
    cells = [
        _cell(name, name, format_numbers("%s", name, digits=digits, trim=True))
        for name in value_columns
    ]
    return _unpivot_cells(df, subject_columns, cells)


def _build_test_cells(statistic: str) -> list[Column]:
    prefix = format_numbers(f"{statistic}(%s) = ", "df", digits=2, trim=True)
    return [
        _cell(
            statistic,
            statistic,
            F.concat(prefix, format_numbers("%s", statistic, digits=2)),
        ),
        _cell("p", "p", F.concat(F.lit("p "), format_p_value("p", equals="= "))),
    ]


def _format_test_statements(
    tests: DataFrame, subject_columns: Sequence[str], symbol: str, digits: int = 2
) -> DataFrame:
    """Format each t-test as three rows: the statistic, the p-value, and the estimate with its confidence interval."""
    template = f"{symbol} = %s, 95%% CI [%s, %s]"
    estimate_text = format_numbers(
        template, "estimate", "ci_low", "ci_high", digits=digits
    )
    return _unpivot_cells(
        tests,
        subject_columns,
        [*_build_test_cells("t"), _cell("estimate", "estimate", estimate_text)],
    )


def _build_participant_topics(tables: StageTables) -> dict[str, DataFrame]:
    roster = tables.analysed_roster
    exclusions = tables.exclusion_counts
    site_summary = summarize(
        add_overall_level(roster, "site"),
        ["site"],
        n="count(*)",
        n_exposed_later="count_if(aoa_en != 0 OR aoa_o != 0)",
        earliest_month=f"min({participants.EXPOSURE_GAP_EXPR})",
        latest_month=f"max({participants.EXPOSURE_GAP_EXPR})",
    )
    descriptive_stats = participants.describe_participants(roster).drop("n_missing")
    backgrounds = participants.count_backgrounds(roster)
    return {
        "participants": _format_numeric_statements(site_summary, ["site"]),
        "excluded": _format_numeric_statements(
            summarize(exclusions, [], n="coalesce(sum(n_total), 0)"), []
        ),
        "exclusion_reasons": _format_numeric_statements(exclusions, ["reason"]),
        "background": _format_numeric_statements(
            backgrounds, ["site", "attribute", "level"]
        ),
        "measures": _format_numeric_statements(descriptive_stats, ["site", "measure"]),
        "vocabulary_dominance": _format_test_statements(
            participants.compare_vocabularies(roster), [], "Md"
        ),
    }


def _build_method_topics(tables: StageTables) -> dict[str, DataFrame]:
    onsets = add_overall_level(tables.exports.table("article_onsets"), "site")
    lead_time_stats = describe_by(
        onsets, f"({NOUN_ONSET_MS} - article_onset)", ["site"]
    )
    trackloss_stats = describe_by(
        tables.participant_trackloss, "(100 * trackloss)", ["site"]
    )
    site_tests = participants.compare_sites(
        tables.analysed_roster, tables.participant_trackloss
    )
    return {
        "article_lead_ms": _format_numeric_statements(
            lead_time_stats.drop("n_missing"), ["site"], digits=0
        ),
        "trackloss_percent": _format_numeric_statements(
            trackloss_stats.drop("n_missing"), ["site"]
        ),
        "site_difference": _format_test_statements(
            site_tests, ["measure"], "difference"
        ),
    }


def _build_looking_topics(tables: StageTables) -> dict[str, DataFrame]:
    means = tables.condition_means
    chance_tests = looking_statistics.compare_with_chance(means)
    paired_test = t_test_paired(
        means, "prop", "trial_type", TRIAL_TYPES, PARTICIPANT_KEY
    )
    icc_text = format_numbers(
        "%s, 90%% CI [%s, %s]", "icc", "ci_low", "ci_high", digits=2
    )
    reliability = looking_statistics.estimate_reliability(tables.score_matrix)
    return {
        "looking": _format_numeric_statements(
            looking_statistics.describe_looking(means), ["site", "trial_type"]
        ),
        "looking_vs_chance": _format_test_statements(chance_tests, ["trial_type"], "M"),
        "mixed_minus_single": _format_test_statements(paired_test, [], "Md"),
        "reliability": _unpivot_cells(
            reliability, ["scope"], [_cell("icc", "icc", icc_text)]
        ),
    }


def _build_growth_topics(tables: StageTables) -> dict[str, DataFrame]:
    spark = tables.exports.spark
    fitted = tables.growth.fit(growth_models.PUBLISHED_MODELS, with_parents=True)
    effects = model_tables.tabulate_fixed_effects(spark, fitted.fits)
    comparisons = model_tables.tabulate_model_comparisons(
        spark, fitted.fits, fitted.parents
    ).filter("parent IS NOT NULL")
    return {
        "growth_curve": _format_test_statements(
            effects, ["model", "term"], "b", digits=4
        ),
        "model_comparison": _unpivot_cells(
            comparisons, ["model"], _build_test_cells("chi_sq")
        ),
    }


def _build_pupil_topics(tables: StageTables) -> dict[str, DataFrame]:
    corrected = tables.corrected_samples()
    epochs = pupillometry.EPOCHS
    retention = pupillometry.compute_trial_retention(
        tables.gaze_trials, pupillometry.count_pupil_trials(corrected)
    )
    epoch_tests = pupillometry.compare_dilation(
        compute_epoch_means(corrected, epochs), ["epoch"]
    )
    exclusions = tables.exports.table("pupil_exclusions")
    window_tests = pupillometry.compare_windows(
        compute_window_means(corrected, epochs), exclusions
    )
    return {
        "pupil_trials": _format_numeric_statements(retention, ["trial_type"], digits=0),
        "pupil_dilation": _format_test_statements(
            epoch_tests, ["epoch"], "Md", digits=3
        ),
        "pupil_windows": _format_test_statements(
            window_tests, ["epoch", "window_number"], "Md", digits=3
        ),
    }


def report_inline_statistics(
    spark: SparkSession,
    data_dir: str,
    run_dir: str | None = None,
    sheets_dir: str | None = None,
) -> DataFrame:
    """Return every count, range and test result cited in the report and its supplement as one table.

    Rows are keyed by ``topic``, ``subject`` and ``statistic``, for example 'measures',
    'tracked/edu_years' and 'mean'. ``value`` is the unrounded number, and ``text`` is the
    formatted string, such as 't(29) = 2.31' or 'M = 0.71, 95% CI [0.66, 0.76]'.

    Stage tables are read from ``run_dir``, the output of a full run, or recomputed if it is omitted.
    See ``run_study`` for ``sheets_dir``.
    """
    dataset = StudyDataset(spark, data_dir, sheets_dir)
    tables = (
        StageTables.read(dataset, TableStore(spark, run_dir))
        if run_dir
        else StageTables.build(dataset)
    )

    def materialize_section(
        builder: Callable[[StageTables], dict[str, DataFrame]],
    ) -> DataFrame:
        return materialize(union_with_label("topic", builder(tables)))

    section_builders = (
        _build_participant_topics,
        _build_method_topics,
        _build_looking_topics,
        _build_growth_topics,
        _build_pupil_topics,
    )
    return append(
        run_concurrently(
            spark,
            *(partial(materialize_section, builder) for builder in section_builders),
        )
    )
