"""The looking stage: quality filters, and looking proportions per trial, time bin and participant."""

from collections.abc import Callable, Sequence
from functools import cache, cached_property, partial
from itertools import zip_longest
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazeframe.design import (
    BIN_MS,
    COVARIATES,
    DEFAULT_THRESHOLDS,
    MIXED,
    PARTICIPANT_KEY,
    SITES,
    TRIAL_KEY,
    QualityThresholds,
)
from gazeframe.functions.numbers import floor_to
from gazeframe.functions.quoting import literal
from gazeframe.operators import gaze, scan_paths
from gazeframe.operators.groups import (
    MaterializedTable,
    repartition_by_row_count,
    repartition_if_large,
    lookup_join,
    get_max_group_rows,
    measure,
    materialize_parts,
    needs_splitting,
)
from gazeframe.operators.summaries import compute_mean_se
from gazeframe.operators.survival import estimate_hazard_ratios, kaplan_meier
from gazeframe.operators.tables import append, derive, over, summarize
from gazeframe.plans.exports import StudyDataset
from gazeframe.sources.scratch import materialize
from gazeframe.sources.store import TableStore

TRIALS_PER_TYPE = 8

# The time window after the noun in which a gaze shift counts as a reaction to it.
REACTION_WINDOW_MS = (0, 2000)

# Maximum number of bins aggregated into one row, regardless of trial length.
_BINS_PER_CHUNK = 256

_TRIAL_COLUMNS = (*TRIAL_KEY, "trial_type", "trial_number_type", "target")
_PROPORTION_COLUMNS = (
    "samples_in_aoi",
    "samples_total",
    "prop",
    "elog",
    "weight",
    "logit_adjusted",
    "arcsine",
)
_MIXING_COST_EXPR = "prop_single - prop_mixed AS difference"

SampleLoader = Callable[[], DataFrame]
SizeEstimator = Callable[[], int]


class LookingAnalysis:
    """Quality-filtered analysis of combined gaze samples.

    Each of the ``loaders`` returns one source of samples, such as a site. Sources are read once, in
    parallel, and materialized as per-trial counts. Everything except ``clean_samples`` derives from those counts.
    ``sizes`` give an upper bound on each source's row count. If omitted, rows are counted on demand.
    """

    # Aggregate expression for the number of rows after exploding the per-trial counts.
    _UNFOLDED_ROWS = "count(*)"

    def __init__(
        self,
        spark: SparkSession,
        loaders: Sequence[SampleLoader],
        roster: SampleLoader,
        gates: QualityThresholds,
        bin_ms: int,
        sizes: Sequence[SizeEstimator] = (),
    ) -> None:
        self._spark = spark
        self._loaders = [cache(loader) for loader in loaders]
        self._load_roster = roster
        self._sizes = sizes
        self.gates, self.bin_ms = gates, bin_ms

    @classmethod
    def from_samples(
        cls,
        samples: DataFrame,
        roster: DataFrame,
        gates: QualityThresholds = DEFAULT_THRESHOLDS,
        bin_ms: int = BIN_MS,
    ) -> Self:
        """Create an analysis from a DataFrame of gaze samples."""
        return cls(
            samples.sparkSession, [lambda: samples], lambda: roster, gates, bin_ms
        )

    @classmethod
    def from_exports(
        cls,
        dataset: StudyDataset,
        sites: Sequence[str] = SITES,
        gates: QualityThresholds = DEFAULT_THRESHOLDS,
        bin_ms: int = BIN_MS,
        keep_samples: bool = False,
    ) -> Self:
        """Create an analysis directly from the raw exports.

        Set ``keep_samples`` if ``clean_samples`` will be used. This materializes the samples in the
        response window to avoid loading the exports a second time.
        """

        def load_site_samples(site: str) -> DataFrame:
            samples = dataset.gaze_samples([site], gates.window)
            return materialize(samples) if keep_samples else samples

        loaders = [partial(load_site_samples, site) for site in sites]
        sizes = [partial(dataset.most_samples, gates.window, [site]) for site in sites]
        return cls(
            dataset.spark, loaders, partial(dataset.roster, sites), gates, bin_ms, sizes
        )

    def store_decisions(self) -> Self:
        """Materialize the participant and trial filter results for reuse by downstream tables."""
        self.participants = materialize(self.participants)
        self.analysed_trials = materialize(self.analysed_trials)
        return self

    @cached_property
    def roster(self) -> DataFrame:
        """The included participants, before quality filtering."""
        return self._load_roster()

    def _count(self, samples: DataFrame, size: SizeEstimator) -> DataFrame:
        return gaze.count_looks(samples, _TRIAL_COLUMNS)

    @cached_property
    def _counts(self) -> MaterializedTable:
        def count_source_looks(
            loader: SampleLoader, size: SizeEstimator | None
        ) -> DataFrame:
            samples = gaze.filter_response_window(loader(), self.gates.window)
            return self._count(samples, size or samples.count)

        parts = [
            partial(count_source_looks, *source)
            for source in zip_longest(self._loaders, self._sizes)
        ]
        return materialize_parts(self._spark, parts, n_unfolded=self._UNFOLDED_ROWS)

    @cached_property
    def trials(self) -> DataFrame:
        """All trials with samples in the response window, scored and flagged against the trackloss threshold."""
        return gaze.score_trials(self._counts.df, self.gates.max_loss)

    @cached_property
    def lopsided(self) -> bool:
        """Whether trial or bin counts are skewed enough that joins on the participant key must be salted."""
        is_large = self._counts.facts["n_unfolded"] > get_max_group_rows(self._spark)
        return is_large and needs_splitting(
            self._counts.df, PARTICIPANT_KEY, self._UNFOLDED_ROWS
        )

    @cached_property
    def participants(self) -> DataFrame:
        """All participants in ``trials``, scored and flagged for eligibility by passing trial count."""
        return gaze.flag_eligible(
            gaze.score_participants(self.trials), self.gates.min_trials
        )

    @cached_property
    def analysed_participants(self) -> DataFrame:
        """The participants who pass all quality filters."""
        return self.participants.filter("eligible")

    @cached_property
    def analysed_trials(self) -> DataFrame:
        """The trials that pass all quality filters."""
        n_rows = self._counts.facts["n_unfolded"]
        return gaze.filter_analysed_trials(
            self.trials, self.participants, split=self.lopsided, n_rows=n_rows
        )

    @cached_property
    def clean_samples(self) -> DataFrame:
        """The analysed trials' samples in the response window, including trackloss samples."""
        samples = gaze.filter_response_window(
            append(loader() for loader in self._loaders), self.gates.window
        )
        return gaze.filter_samples_by_trials(samples, self.analysed_trials)

    def only_analysed(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the analysed participants. Assumes only a few rows per participant."""
        return df.join(self.analysed_participants, list(PARTICIPANT_KEY), "left_semi")

    @cached_property
    def analysed_roster(self) -> DataFrame:
        """The roster rows of the analysed participants."""
        analysed_keys = self.analysed_participants.select(*PARTICIPANT_KEY)
        return analysed_keys.join(self.roster, list(PARTICIPANT_KEY))

    @cached_property
    def participant_trackloss(self) -> DataFrame:
        """Each participant's trackloss proportion, before any trial is dropped."""
        count_columns = ("n_trials", "n_passing", "n_samples", "n_lost")
        return self.participants.select(*PARTICIPANT_KEY, *count_columns, "trackloss")

    @cached_property
    def usable_trial_counts(self) -> DataFrame:
        """Each participant's passing trial count per trial type, with an eligibility flag."""
        return self.participants.select(
            *PARTICIPANT_KEY, "n_single", "n_mixed", "eligible"
        )

    @cached_property
    def condition_means(self) -> DataFrame:
        """The unweighted mean of trial-level ``prop`` per analysed participant and trial type."""
        return gaze.unpivot_conditions(self.analysed_participants)

    @cached_property
    def summary(self) -> DataFrame:
        """``condition_means`` joined with participant covariates."""
        return self.condition_means.join(
            self.roster.select(*PARTICIPANT_KEY, *COVARIATES), list(PARTICIPANT_KEY)
        )

    @cached_property
    def trial_proportions(self) -> DataFrame:
        """Looking proportions and their transforms per analysed trial and area of interest (AOI)."""
        proportions = gaze.compute_aoi_proportions(self.analysed_trials, _TRIAL_COLUMNS)
        return proportions.select(
            *TRIAL_KEY,
            "aoi",
            "trial_type",
            "trial_number_type",
            "target",
            *_PROPORTION_COLUMNS,
        )

    @cached_property
    def trial_target_looking(self) -> DataFrame:
        """The target AOI rows of ``trial_proportions``, joined with participant covariates."""
        trials = self.trial_proportions.filter("aoi = 'target'").drop("aoi")
        covariates = self.roster.select(*PARTICIPANT_KEY, *COVARIATES)
        return lookup_join(
            trials,
            covariates,
            PARTICIPANT_KEY,
            "left",
            "trial_number" if self.lopsided else None,
        )

    @cached_property
    def score_matrix(self) -> DataFrame:
        """The analysed trials' target looking, pivoted to one row per participant and one column per trial."""
        passing_trials = self.trials.filter("passes")
        return self.only_analysed(
            gaze.pivot_scores(passing_trials, "trial_number_type", TRIALS_PER_TYPE)
        )


class BinnedLookingAnalysis(LookingAnalysis):
    """A ``LookingAnalysis`` that also stores each trial's counts per time bin."""

    _UNFOLDED_ROWS = "sum(size(bins.bin_start))"

    def _count(self, samples: DataFrame, size: SizeEstimator) -> DataFrame:
        # Omit site: Spark drops constant grouping keys and would not reuse a shuffle partitioned on one.
        partitioned_samples = repartition_if_large(
            samples, ["study_id", "trial_number"], size()
        )
        return gaze.count_looks_with_bins(
            partitioned_samples, _TRIAL_COLUMNS, self.bin_ms
        )

    @cached_property
    def target_bins(self) -> DataFrame:
        """The analysed trials' counts per bin, with the target looking proportion ``prop``."""
        return gaze.add_looking_proportion(
            self.analysed_trials.selectExpr(*TRIAL_KEY, "trial_type", "inline(bins)")
        )

    @cached_property
    def binned_proportions(self) -> DataFrame:
        """Looking proportions and their transforms per analysed trial, time bin and AOI."""
        proportions = gaze.compute_aoi_proportions(
            self.target_bins, [*TRIAL_KEY, "bin_start", "trial_type"]
        )
        with_bin_index = derive(proportions, time_bin=f"bin_start div {self.bin_ms}")
        return with_bin_index.select(
            *TRIAL_KEY,
            "time_bin",
            "aoi",
            "bin_start",
            "trial_type",
            *_PROPORTION_COLUMNS,
        )

    @cached_property
    def similar_scan_paths(self) -> DataFrame:
        """Each analysed trial's scan path, encoded as one character per bin, and its similarity cluster."""
        encoded_paths = scan_paths.encode_scan_paths(
            self.analysed_trials, self.gates.window, self.bin_ms
        )
        return scan_paths.cluster_scan_paths(
            materialize(encoded_paths.select(*TRIAL_KEY, "trial_type", "scan_path"))
        )


class _AggregatedLookingAnalysis(LookingAnalysis):
    """A ``LookingAnalysis`` of pre-aggregated bin counts. The response window must align with bin boundaries."""

    def _count(self, samples: DataFrame, size: SizeEstimator) -> DataFrame:
        return gaze.add_up_looks(samples, _TRIAL_COLUMNS)


def build_looking_analysis(spark: SparkSession, data_dir: str) -> LookingAnalysis:
    """Build a looking analysis from a directory of raw tables, using the default quality thresholds."""
    return LookingAnalysis.from_exports(StudyDataset(spark, data_dir))


def build_binned_analysis(spark: SparkSession, data_dir: str) -> BinnedLookingAnalysis:
    """Build a time-binned analysis from a directory of raw tables, using the default quality thresholds."""
    return BinnedLookingAnalysis.from_exports(StudyDataset(spark, data_dir))


def write_looking_tables(
    looking: BinnedLookingAnalysis, exclusion_counts: DataFrame, store: TableStore
) -> dict[str, DataFrame]:
    """Write all looking stage tables and return the stored tables by name."""
    looking.store_decisions()
    return store.write_all(
        response_window_clean=looking.clean_samples,
        binned_proportions=looking.binned_proportions,
        exclusion_counts=exclusion_counts,
        participant_trackloss=looking.participant_trackloss,
        usable_trial_counts=looking.usable_trial_counts,
        analysed_roster=looking.analysed_roster,
        trial_proportions=looking.trial_proportions,
        looking_time_analysis=looking.summary,
        score_matrix=looking.score_matrix,
    )


def read_analysed_trials(store: TableStore) -> DataFrame:
    """Read one row per analysed trial, with the target's ``prop``, from the looking stage output."""
    return store.read("trial_proportions").filter("aoi = 'target'")


def looking_time_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the target looking proportion per analysed participant and trial type.

    Runs the full looking stage, which also writes the quality-filtered samples and every table
    derived from them.
    """
    dataset = StudyDataset(spark, data_dir)
    looking = BinnedLookingAnalysis.from_exports(dataset, keep_samples=True)
    store = TableStore(spark, output_dir)
    return write_looking_tables(looking, dataset.exclusion_counts, store)[
        "looking_time_analysis"
    ]


def trial_trackloss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trial's trackloss in the response window and whether it passes the trackloss filter."""
    trials = build_looking_analysis(spark, data_dir).trials
    return trials.select(
        *TRIAL_KEY, "trial_type", "n_samples", "n_lost", "loss", "passes"
    )


def participant_trackloss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each participant's trackloss in the response window, before any trial is dropped."""
    return build_looking_analysis(spark, data_dir).participant_trackloss


def response_window_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaze samples that pass all three quality filters and feed the looking analyses."""
    return LookingAnalysis.from_exports(
        StudyDataset(spark, data_dir), keep_samples=True
    ).clean_samples


def usable_trial_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each participant's usable trial count per trial type, with an eligibility flag.

    Also writes the eligible participants' counts in long format to ``eligible_trial_counts``.
    """
    looking = build_looking_analysis(spark, data_dir)
    TableStore(spark, output_dir).write(
        "eligible_trial_counts", looking.condition_means.drop("prop")
    )
    return looking.usable_trial_counts


def analysed_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both sites' roster rows for the participants who pass the quality filters."""
    return build_looking_analysis(spark, data_dir).analysed_roster


def trial_proportions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return looking proportions per analysed trial and AOI, with transforms for modelling."""
    return build_looking_analysis(spark, data_dir).trial_proportions


def write_target_looking(looking: LookingAnalysis, store: TableStore) -> DataFrame:
    """Write the trial table with covariates as Parquet and CSV, and return the stored table."""
    stored_trials = store.write("trial_target_looking", looking.trial_target_looking)
    store.export_csv(trial_target_looking=stored_trials)
    return stored_trials


def trial_target_looking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each analysed trial's target looking with participant covariates, for trial-level models."""
    return write_target_looking(
        build_looking_analysis(spark, data_dir), TableStore(spark, output_dir)
    )


def binned_proportions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return looking proportions and their transforms per analysed trial and 100 ms bin."""
    return build_binned_analysis(spark, data_dir).binned_proportions


def bin_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trials and participants contributing to each time bin of the growth curves."""
    valid_bins = build_binned_analysis(spark, data_dir).target_bins.filter(
        "prop IS NOT NULL"
    )
    curve_keys = ["site", "trial_type"]
    coverage = summarize(
        valid_bins,
        [*curve_keys, "bin_start"],
        n_trials="count(*)",
        n_participants="count(DISTINCT study_id)",
    )
    coverage = derive(coverage, trials_per_participant="n_trials / n_participants")
    return derive(
        coverage, mean_over_bins=f"avg(trials_per_participant) {over(curve_keys)}"
    )


def score_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return target looking as a participant-by-trial matrix for reliability analysis."""
    return build_looking_analysis(spark, data_dir).score_matrix


def condition_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each participant's language mixing cost (Single minus Mixed) with candidate covariates."""
    looking = build_looking_analysis(spark, data_dir)
    with_covariates = looking.analysed_participants.join(
        looking.roster, list(PARTICIPANT_KEY), "left"
    )
    output_columns = ("edu_years", "lang_mix", "prop_single", "prop_mixed")
    return with_covariates.selectExpr(
        *PARTICIPANT_KEY, *output_columns, _MIXING_COST_EXPR
    )


def target_difference_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each participant's language mixing cost for every target named in both trial types."""
    looking = build_looking_analysis(spark, data_dir)
    target_scores = gaze.flag_eligible(
        gaze.score_participants(looking.trials, by=["target"]), 1
    )
    output_columns = ("target", "n_single", "n_mixed", "prop_single", "prop_mixed")
    differences = target_scores.filter("eligible").selectExpr(
        *PARTICIPANT_KEY, *output_columns, _MIXING_COST_EXPR
    )
    return looking.only_analysed(differences)


def compute_bin_proportions(
    dataset: StudyDataset, span: tuple[int, int] | None = None
) -> DataFrame:
    """Compute target looking per analysed trial and bin. If given, ``span`` must contain the response window."""
    chunk_start = F.coalesce(
        floor_to("time_from_noun", _BINS_PER_CHUNK * BIN_MS), F.lit(0)
    )
    keys = [*TRIAL_KEY, "stretch"]
    samples = repartition_by_row_count(
        derive(dataset.gaze_samples(span=span), stretch=chunk_start),
        keys,
        dataset.most_samples(span),
    )
    chunk_counts = gaze.count_looks_with_bins(samples, [*_TRIAL_COLUMNS, "stretch"])
    materialized = measure(chunk_counts, n_bins="coalesce(sum(size(bins)), 0)")
    bins = derive(
        materialized.df.selectExpr(*_TRIAL_COLUMNS, "inline(bins)"),
        time_from_noun="bin_start",
    )
    analysed_trials = _AggregatedLookingAnalysis.from_samples(
        bins, dataset.roster()
    ).analysed_trials
    analysed_keys = lookup_join(
        materialized.df.select(*keys).distinct(),
        analysed_trials.select(*TRIAL_KEY),
        TRIAL_KEY,
        "left_semi",
    )
    # Repartition both sides and inner join: Spark would push a semi join below the shuffle that sizes
    # its tasks, or adopt the partitioning of a side that was not repartitioned.
    chunks, analysed_keys = (
        repartition_by_row_count(side, keys, materialized.facts["n_bins"])
        for side in (materialized.df, analysed_keys)
    )
    analysed_chunks = chunks.join(analysed_keys.hint("merge"), keys)
    return gaze.add_looking_proportion(
        analysed_chunks.selectExpr(*TRIAL_KEY, "trial_type", "inline(bins)")
    ).filter("prop IS NOT NULL")


def looking_time_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean target looking and its standard error per bin, over the full length of the analysed trials."""
    curve = compute_mean_se(
        compute_bin_proportions(StudyDataset(spark, data_dir)),
        "prop",
        ["site", "trial_type", "bin_start"],
    )
    return curve.withColumnRenamed("mean", "prop")


def similar_scan_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each analysed trial's scan path, its number of similar trials and its cluster's representative path."""
    return build_binned_analysis(spark, data_dir).similar_scan_paths


def scan_path_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the frequency of each scan path cluster in Mixed versus Single trials."""
    return scan_paths.compare_scan_path_clusters(similar_scan_paths(spark, data_dir))


def _get_first_gaze_shifts(dataset: StudyDataset) -> DataFrame:
    """Return each analysed trial's first gaze shift after the noun and its last sample time, ``last_ms``."""
    combined_span = (
        min(REACTION_WINDOW_MS[0], DEFAULT_THRESHOLDS.window_start),
        max(REACTION_WINDOW_MS[1], DEFAULT_THRESHOLDS.window_end),
    )
    samples = materialize(dataset.gaze_samples(span=combined_span))
    analysed_trials = LookingAnalysis.from_samples(
        samples, dataset.roster()
    ).analysed_trials
    reaction_samples = gaze.filter_response_window(samples, REACTION_WINDOW_MS)
    shifts = gaze.find_first_shifts(
        reaction_samples, [*TRIAL_KEY, "trial_type"], last_ms="max(time_from_noun)"
    )
    return shifts.join(analysed_trials, list(TRIAL_KEY), "left_semi")


def gaze_shift_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each analysed trial's latency from the noun to the first gaze shift between pictures."""
    return _get_first_gaze_shifts(StudyDataset(spark, data_dir)).drop("last_ms")


def gaze_shift_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier curves for time to first gaze shift, and the Mixed versus Single log hazard ratio.

    Mean reaction times exclude trials with no gaze shift. Here those trials are right-censored at
    their last sample in the reaction window.
    """
    trials = _get_first_gaze_shifts(StudyDataset(spark, data_dir)).filter(
        "start_look != 'away'"
    )
    duration_exprs = (
        "coalesce(latency_ms, last_ms) AS time_ms",
        "latency_ms IS NOT NULL AS ended",
    )
    durations = materialize(
        trials.selectExpr(*PARTICIPANT_KEY, "start_look", "trial_type", *duration_exprs)
    )
    curves = kaplan_meier(
        durations, ["site", "start_look", "trial_type"]
    ).withColumnRenamed("n_events", "n_shifts")
    hazard_ratios = estimate_hazard_ratios(
        durations,
        f"trial_type = {literal(MIXED)}",
        ["start_look"],
        ["site"],
        PARTICIPANT_KEY,
    )
    return curves.join(hazard_ratios, "start_look", "left").select(
        *curves.columns, "log_hazard_ratio", "log_hazard_se"
    )
