"""Pupillometry stage: test whether mixed-language sentences increase effort, measured by pupil dilation.

Pupil data is only available for the tracked site, and only trials that pass the gaze quality filters are used.
"""

from collections.abc import Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from gazeframe.design import (
    DEFAULT_THRESHOLDS,
    NOUN_ONSET_MS,
    DEFAULT_PUPIL_COLUMNS,
    SINGLE,
    TRACKED,
    TRIAL_TYPES,
)
from gazeframe.functions.quoting import literal
from gazeframe.operators import blinks, pupil, pupil_response
from gazeframe.operators.groups import lookup_join, get_max_group_rows
from gazeframe.operators.model_terms import indicator_sql
from gazeframe.operators.pupil import Epoch
from gazeframe.operators.regression import fit_simple_regression, fit_linear_model
from gazeframe.operators.smoothing import GRID_STEP_MS, smooth_curve
from gazeframe.operators.summaries import compute_boxplot_stats, melt
from gazeframe.operators.t_tests import t_test_paired
from gazeframe.operators.tables import derive, union_with_label, summarize
from gazeframe.plans.exports import StudyDataset, combine_sites
from gazeframe.plans.looking import LookingAnalysis
from gazeframe.session import run_concurrently
from gazeframe.sources.scratch import materialize
from gazeframe.sources.store import TableStore

_ARTICLE_TIME_EXPR = "time_from_article"
_NOUN_TIME_EXPR = f"time_from_zero - {NOUN_ONSET_MS}"

# Analysis epochs and their 200 ms windows. The article epoch is truncated at noun onset.
ARTICLE_EPOCH = Epoch(
    "article",
    _ARTICLE_TIME_EXPR,
    0,
    2000,
    f"{_NOUN_TIME_EXPR} < 0",
    breaks=(0, 200, 400, 600),
)
NOUN_EPOCH = Epoch(
    "noun", _NOUN_TIME_EXPR, 0, 1998, breaks=tuple(range(0, 1801, 200)), overflow=10
)
EPOCHS = (ARTICLE_EPOCH, NOUN_EPOCH)

# Plot epochs are 500 ms longer so that both plots cover roughly the same part of the trial.
PLOT_EPOCHS = (
    Epoch("article", _ARTICLE_TIME_EXPR, 0, 2500),
    Epoch("noun", _NOUN_TIME_EXPR, -500, 1998),
)

_EVENT_TIME_EXPRS = {epoch.name: epoch.clock for epoch in EPOCHS}
_TRIAL_KEY = list(DEFAULT_PUPIL_COLUMNS.trial_key)
_SENTENCE_KEY = ["target", "study_language", "trial_type"]
_SAMPLE_COLUMNS = (
    "sample_seq",
    *_TRIAL_KEY,
    "trial_type",
    "time_from_zero",
    "time_from_article",
)
_UNUSED_COLUMNS = ("gaze_x", "gaze_y", "target_side", "distractor")
_TRACKED_SITE_FILTER = f"site = {literal(TRACKED)}"


def join_article_onsets(
    samples: DataFrame, gaze_trials: DataFrame, onsets: DataFrame, split: bool
) -> DataFrame:
    """Filter tracker samples to the gaze trials and join their article onsets.

    Set ``split`` to distribute oversized trials across tasks.
    """
    trial_keys = gaze_trials.filter(_TRACKED_SITE_FILTER).select(*_TRIAL_KEY)
    analysed = lookup_join(
        samples,
        trial_keys,
        _TRIAL_KEY,
        "left_semi",
        DEFAULT_PUPIL_COLUMNS.position if split else None,
    )
    return analysed.join(
        onsets.filter(_TRACKED_SITE_FILTER).drop("site"), _SENTENCE_KEY
    )


class Pupillometry:
    """Pupil preprocessing pipeline for samples with an ``article_onset`` column.

    ``gaze_trials`` has one row per trial in the gaze analysis. ``split`` must be set if a trial
    has too many samples for one task. The ``carry`` columns are passed through every step.
    """

    def __init__(
        self,
        samples: DataFrame,
        gaze_trials: DataFrame,
        split: bool,
        carry: Sequence[str] = (),
    ) -> None:
        self._kept = (*_SAMPLE_COLUMNS, *carry)
        self.gaze_trials = gaze_trials.filter(_TRACKED_SITE_FILTER)
        aligned_samples = pupil.align_to_onset(samples, "article_onset")
        self._timed = aligned_samples.selectExpr(
            *self._kept, "article_onset", "pupil_left", "pupil_right"
        )
        self._split = split

    @classmethod
    def from_exports(
        cls,
        dataset: StudyDataset,
        looking: LookingAnalysis | None = None,
        carry: Sequence[str] = (),
    ) -> Self:
        """Build the pipeline from the raw export.

        Pass ``looking`` if the gaze quality filters have already been applied. Otherwise the export
        is loaded once for both the gaze and pupil analyses, and the time range they need from each
        trial is materialized.
        """
        samples = dataset.tracker_samples()
        onsets = dataset.table("article_onsets")
        if looking is None:
            start, end = (NOUN_ONSET_MS + ms for ms in DEFAULT_THRESHOLDS.window)
            min_time = onsets.selectExpr(
                f"least(min(article_onset) - {pupil.BASELINE_MS}, {start})"
            ).scalar()
            in_time_range = samples[DEFAULT_PUPIL_COLUMNS.time].between(
                min_time, max(end, pupil.LAST_TRIAL_MS)
            )
            samples = materialize(samples.filter(in_time_range).drop(*_UNUSED_COLUMNS))
            looking = LookingAnalysis.from_samples(
                combine_sites({TRACKED: samples}), dataset.roster([TRACKED])
            )
        trials = materialize(looking.analysed_trials.drop("bins"))
        split = dataset.trial_index.facts["longest_trial"] > get_max_group_rows(
            dataset.spark
        )
        return cls(
            join_article_onsets(samples, trials, onsets, split), trials, split, carry
        )

    @cached_property
    def trials(self) -> DataFrame:
        """Trials with usable pupil data."""
        return pupil.find_covered_trials(self._timed)

    @cached_property
    def aligned(self) -> DataFrame:
        """Samples around the article and noun onsets, for trials with usable pupil data."""
        return pupil.filter_by_pupil_coverage(self._timed, split=self._split)

    @cached_property
    def regressed(self) -> DataFrame:
        """Aligned samples with each eye's pupil size predicted from the other, plus the mean of both."""
        # Trials are independent, so regressing before filtering is safe and lets both steps share one window pass.
        fitted = pupil.regress_eyes(self._timed, split=self._split)
        averaged = pupil.mean_pupil(
            pupil.filter_by_pupil_coverage(fitted, split=self._split)
        )
        return averaged.selectExpr(*self._kept, "left_fit", "right_fit", "mean_pupil")

    @cached_property
    def corrected(self) -> DataFrame:
        """Samples with the smoothed signal and the dilation relative to each trial's baseline."""
        smoothed = pupil.hann_smooth(self.regressed, split=self._split)
        corrected = pupil.baseline_correct(smoothed, split=self._split)
        return corrected.selectExpr(*self._kept, "smoothed", "baseline", "dilation")


def count_pupil_trials(df: DataFrame) -> DataFrame:
    """Count distinct trials per participant and trial type in trial-level or sample-level data."""
    trials = df.select(*_TRIAL_KEY, "trial_type").distinct()
    return summarize(trials, ["study_id", "trial_type"], n_trials="count(*)")


def compute_trial_retention(
    gaze_trials: DataFrame, pupil_trial_counts: DataFrame
) -> DataFrame:
    """Compute the percentage of tracked-site gaze trials retained for pupil analysis, per trial type."""
    gaze_counts = summarize(
        gaze_trials.filter(_TRACKED_SITE_FILTER), ["trial_type"], gaze_trials="count(*)"
    )
    pupil_counts = summarize(
        pupil_trial_counts,
        ["trial_type"],
        pupil_trials="sum(n_trials)",
        pupil_participants="count(*)",
    )
    joined = gaze_counts.join(pupil_counts, "trial_type", "left").fillna(0)
    return derive(joined, percent_kept="100 * pupil_trials / gaze_trials")


def compare_dilation(means: DataFrame, by: Sequence[str]) -> DataFrame:
    """Run paired t-tests (Mixed minus Single) on the participants' mean dilation."""
    return t_test_paired(means, "dilation", "trial_type", TRIAL_TYPES, ["study_id"], by)


def compare_windows(window_means: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Run a paired t-test per numbered window, omitting manually excluded participant windows."""
    numbered = window_means.filter("window_number IS NOT NULL")
    included = numbered.join(
        exclusions.distinct(), ["study_id", "epoch", "window_number"], "left_anti"
    )
    return compare_dilation(included, ["epoch", "window_number"])


def write_pupil_tables(
    pipeline: Pupillometry, exclusions: DataFrame, store: TableStore
) -> DataFrame:
    """Write all pupil stage tables and return the stored per-window test results."""
    corrected = store.write("pupil_corrected_samples", pipeline.corrected)

    def write_window_tests() -> DataFrame:
        means = store.write(
            "pupil_window_means", pupil.compute_window_means(corrected, EPOCHS)
        )
        tests = compare_windows(means, exclusions).drop("ci_low", "ci_high")
        return store.write("pupillometry_analysis", tests)

    def write_supporting_tables() -> None:
        store.write_all(
            pupil_trial_counts=count_pupil_trials(corrected),
            pupil_epoch_samples=pupil.extract_epochs(corrected, EPOCHS),
            pupil_plot_samples=pupil.extract_epochs(corrected, PLOT_EPOCHS),
            pupil_condition_means=pupil.compute_epoch_means(corrected, EPOCHS),
        )

    return run_concurrently(store.spark, write_window_tests, write_supporting_tables)[0]


def _build_pupillometry(spark: SparkSession, data_dir: str) -> Pupillometry:
    return Pupillometry.from_exports(StudyDataset(spark, data_dir))


def pupillometry_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run paired t-tests of dilation between trial types in each 200 ms window.

    Runs the full pupil stage, which also writes the corrected samples, epoch and plot samples,
    trial counts, and means per epoch and window.
    """
    dataset = StudyDataset(spark, data_dir)
    pipeline = Pupillometry.from_exports(dataset)
    store = TableStore(spark, output_dir)
    return write_pupil_tables(pipeline, dataset.table("pupil_exclusions"), store)


def pupil_blink_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove spikes, interpolate blinks, and write each tracker sample's pupil sizes and repair status.

    The stored table also includes the raw sizes. Per-trial counts are written to ``pupil_repair_counts``.
    """
    dataset = StudyDataset(spark, data_dir)
    store = TableStore(spark, output_dir)
    raw_pupil_columns = (DEFAULT_PUPIL_COLUMNS.left, DEFAULT_PUPIL_COLUMNS.right)
    samples = dataset.tracker_samples().select(
        DEFAULT_PUPIL_COLUMNS.position,
        *DEFAULT_PUPIL_COLUMNS.trial_key,
        DEFAULT_PUPIL_COLUMNS.condition,
        DEFAULT_PUPIL_COLUMNS.time,
        *raw_pupil_columns,
    )
    split = dataset.trial_index.facts["longest_trial"] > get_max_group_rows(spark)
    repaired = store.write(
        "pupil_blink_repair", blinks.repair_blinks(samples, split=split)
    )
    store.write("pupil_repair_counts", blinks.count_repairs(repaired))
    return repaired.drop(*raw_pupil_columns)


def pupil_aligned_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tracker samples aligned to article onset, for trials with usable pupil data."""
    return _build_pupillometry(spark, data_dir).aligned


def pupil_eye_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each eye's pupil size smoothed by regression on the other eye, plus the mean of both."""
    return _build_pupillometry(spark, data_dir).regressed


def pupil_corrected_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Hann-filtered pupil signal minus each trial's pre-article baseline."""
    return _build_pupillometry(spark, data_dir).corrected


def pupil_trial_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trials included in the pupil analysis per participant and trial type."""
    return count_pupil_trials(_build_pupillometry(spark, data_dir).trials)


def pupil_trial_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of gaze analysis trials retained for the pupil analysis."""
    pipeline = _build_pupillometry(spark, data_dir)
    return compute_trial_retention(
        pipeline.gaze_trials, count_pupil_trials(pipeline.trials)
    )


def pupil_condition_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean dilation per participant and trial type for the article and noun epochs."""
    return pupil.compute_epoch_means(pupil_corrected_samples(spark, data_dir), EPOCHS)


def pupil_window_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean dilation per participant and trial type in consecutive 200 ms windows."""
    return pupil.compute_window_means(pupil_corrected_samples(spark, data_dir), EPOCHS)


def pupil_paired_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare dilation between mixed- and single-language sentences with one paired t-test per epoch."""
    return compare_dilation(pupil_condition_means(spark, data_dir), ["epoch"])


def pupil_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of the participants' mean dilation per epoch and trial type."""
    return compute_boxplot_stats(
        pupil_condition_means(spark, data_dir), "dilation", ["epoch", "trial_type"]
    )


def pupil_window_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress dilation on time window, trial type and their interaction for each epoch.

    Window is a numeric predictor for the noun epoch (ten windows) and categorical for the article epoch (three).
    """
    means = materialize(pupil_window_means(spark, data_dir))
    single_indicator = indicator_sql("trial_type", SINGLE)
    time_terms = {
        NOUN_EPOCH.name: {"window": "window_number"},
        ARTICLE_EPOCH.name: {
            f"window{k}": indicator_sql("window_number", k) for k in (2, 3)
        },
    }
    fits = {}
    for epoch, window_terms in time_terms.items():
        interactions = {
            f"{name}:single": f"{sql} * {single_indicator}"
            for name, sql in window_terms.items()
        }
        terms = {**window_terms, "single": single_indicator, **interactions}
        fits[epoch] = fit_linear_model(
            means.filter(f"epoch = {literal(epoch)}"), "dilation", terms
        )
    return union_with_label("epoch", fits)


def _smooth_epochs(
    corrected: DataFrame, epochs: Sequence[Epoch], by: Sequence[str]
) -> DataFrame:
    """Smooth dilation per epoch, keeping only grid points within the epoch's bounds."""
    curves = smooth_curve(
        pupil.extract_epochs(corrected, epochs),
        "epoch_time",
        "dilation",
        ["epoch", *by],
    )
    epoch_filters = (
        f"epoch = {literal(e.name)} AND grid BETWEEN {e.start} AND {e.stop}"
        for e in epochs
    )
    column_renames = {"grid": "time_ms", "n": "n_samples", "fit": "dilation"}
    return curves.filter(" OR ".join(epoch_filters)).withColumnsRenamed(column_renames)


def pupil_smooth_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed dilation curves per trial type, time-locked to article and noun onset."""
    curves = _smooth_epochs(
        pupil_corrected_samples(spark, data_dir), PLOT_EPOCHS, ["trial_type"]
    )
    return curves.withColumnRenamed("epoch", "clock").drop("nearest")


def pupil_participant_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed noun-epoch curves per participant, dropping points over one grid step from any sample."""
    corrected = pupil_corrected_samples(spark, data_dir)
    curves = _smooth_epochs(corrected, [NOUN_EPOCH], ["study_id", "trial_type"])
    return curves.filter(f"nearest <= {GRID_STEP_MS}").drop("epoch", "nearest")


def pupil_dominance_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed noun-epoch curves by trial type and whether the participant heard their dominant language."""
    by = ["study_lang_dom"]
    corrected = Pupillometry.from_exports(
        StudyDataset(spark, data_dir), carry=by
    ).corrected
    return _smooth_epochs(corrected, [NOUN_EPOCH], [*by, "trial_type"]).drop(
        "epoch", "nearest"
    )


def gaze_pupil_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress trial-level mean dilation in the noun epoch on target-looking proportion, per trial type."""
    pipeline = _build_pupillometry(spark, data_dir)
    trial_means = summarize(
        pipeline.corrected.filter(NOUN_EPOCH.predicate),
        _TRIAL_KEY,
        dilation="avg(dilation)",
    )
    fits = fit_simple_regression(
        trial_means.join(pipeline.gaze_trials, _TRIAL_KEY),
        "prop",
        "dilation",
        ["trial_type"],
    )
    return fits.selectExpr(
        "trial_type",
        "n AS n_trials",
        "mean_x AS mean_prop",
        "mean_y AS mean_dilation",
        "IF(correlation IS NULL, NULL, slope) AS slope",
        "IF(correlation IS NULL, NULL, intercept) AS intercept",
        "correlation",
    )


def pupil_response_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how well candidate pulse shapes fit dilation, with one pulse each at article and noun onset."""
    return pupil_response.compare_pulse_shapes(
        pupil_corrected_samples(spark, data_dir), _EVENT_TIME_EXPRS, ["trial_type"]
    )


def pupil_response_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each trial's dilation into article and noun response amplitudes, in mm."""
    trial_columns = [*_TRIAL_KEY, "trial_type"]
    required_columns = (
        *trial_columns,
        DEFAULT_PUPIL_COLUMNS.time,
        DEFAULT_PUPIL_COLUMNS.event_time,
        "dilation",
    )
    samples = materialize(
        pupil_corrected_samples(spark, data_dir).select(*required_columns)
    )
    shapes = pupil_response.compare_pulse_shapes(
        samples, _EVENT_TIME_EXPRS, ["trial_type"]
    )
    return pupil_response.estimate_pulse_amplitudes(
        samples, _EVENT_TIME_EXPRS, trial_columns, materialize(shapes)
    )


def pupil_response_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare response amplitudes between trial types with one paired t-test per event (article and noun).

    A participant's amplitude is the mean over their trials, weighted by sample count.
    """
    trials = pupil_response_heights(spark, data_dir)
    amplitudes = melt(
        trials,
        ["study_id", "trial_type", "n_samples"],
        list(_EVENT_TIME_EXPRS),
        "event",
    ).dropna()
    means = summarize(
        amplitudes,
        ["event", "study_id", "trial_type"],
        dilation="sum(n_samples * value) / sum(n_samples)",
    )
    return compare_dilation(means, ["event"])
