"""The full study as a resumable five-stage pipeline, from raw exports to figure tables."""

import logging
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gazeframe.design import (
    CODED,
    PARTICIPANT_KEY,
    DEFAULT_PUPIL_COLUMNS,
    DEFAULT_SETTINGS,
    SITES,
    TRACKED,
    TRIAL_TYPES,
    QualityThresholds,
    Settings,
)
from gazeframe.functions.quoting import literal
from gazeframe.operators.groups import needs_splitting
from gazeframe.operators.mixed_models import MixedModelPredictor
from gazeframe.operators.roster import merge_site_counts
from gazeframe.operators.tables import derive, union_with_label, summarize
from gazeframe.plans.exports import StudyDataset, combine_sites
from gazeframe.plans.figures import fitted_curves, store_figures
from gazeframe.plans.growth import GrowthCurveAnalysis, write_growth_tables
from gazeframe.plans.load import store_coded_site, store_tracked_site
from gazeframe.plans.looking import (
    BinnedLookingAnalysis,
    write_looking_tables,
    write_target_looking,
    read_analysed_trials,
)
from gazeframe.plans.pupillometry import (
    NOUN_EPOCH,
    Pupillometry,
    write_pupil_tables,
    join_article_onsets,
)
from gazeframe.session import run_concurrently
from gazeframe.sources import files
from gazeframe.sources.store import TableStore

log = logging.getLogger(__name__)

# Stricter thresholds and finer bins than the defaults, with an earlier and longer response window.
ALTERNATIVE_SETTINGS = Settings(
    QualityThresholds(window_start=367, window_end=2500, max_loss=0.4, min_trials=3),
    bin_ms=50,
)


@dataclass(frozen=True)
class RunContext:
    """The input dataset, output store and settings shared by all stages."""

    exports: StudyDataset
    store: TableStore
    settings: Settings

    def per_site(self, table: str) -> dict[str, DataFrame]:
        """Read the stored ``<site>_<table>`` table for each site."""
        return {site: self.store.read(f"{site}_{table}") for site in SITES}


def _run_load_stage(run: RunContext) -> None:
    jobs = (
        partial(job, run.exports, run.store)
        for job in (store_tracked_site, store_coded_site)
    )
    run_concurrently(run.store.spark, *jobs)


def _run_looking_stage(run: RunContext) -> None:
    samples = combine_sites(
        {
            TRACKED: run.store.read("ingest_tracker"),
            CODED: run.store.read("ingest_hand_coded"),
        }
    )
    roster = union_with_label("site", run.per_site("roster"))
    analysis = BinnedLookingAnalysis.from_samples(
        samples, roster, run.settings.gates, run.settings.bin_ms
    )
    write_looking_tables(
        analysis, merge_site_counts(run.per_site("exclusions"), "reason"), run.store
    )
    write_target_looking(analysis, run.store)


def _run_growth_stage(run: RunContext) -> None:
    write_growth_tables(GrowthCurveAnalysis.from_store(run.store), run.store)


def _run_pupil_stage(run: RunContext) -> None:
    samples = run.store.read("ingest_tracker")
    gaze_trials = read_analysed_trials(run.store)
    needs_split = needs_splitting(samples, DEFAULT_PUPIL_COLUMNS.trial_key)
    samples = join_article_onsets(
        samples, gaze_trials, run.exports.table("article_onsets"), needs_split
    )
    write_pupil_tables(
        Pupillometry(samples, gaze_trials, needs_split),
        run.exports.table("pupil_exclusions"),
        run.store,
    )


def _run_figures_stage(run: RunContext) -> None:
    store = run.store
    coefficients = (
        store.read("growth_curve_analysis")
        .filter("model = 'site'")
        .select("term", "estimate")
    )
    model = MixedModelPredictor(
        dict(coefficients.collect()), store.read("site_model_effects")
    )
    curves = fitted_curves(store.read("growth_curve_table"), model, by=["site"])
    store_figures(curves, store.read("looking_time_analysis"), store)


@dataclass(frozen=True)
class Stage:
    """A pipeline stage and its main output tables. The ``summaries`` are also exported as CSV."""

    name: str
    run: Callable[[RunContext], None]
    details: tuple[str, ...]
    summaries: tuple[str, ...]
    uses_settings: bool = False

    @property
    def tables(self) -> tuple[str, ...]:
        return self.details + self.summaries


STAGES = (
    Stage(
        "load",
        _run_load_stage,
        details=("ingest_tracker", "ingest_hand_coded"),
        summaries=("tracked_roster", "coded_roster"),
    ),
    Stage(
        "looking",
        _run_looking_stage,
        details=("response_window_clean", "binned_proportions"),
        summaries=(
            "exclusion_counts",
            "participant_trackloss",
            "usable_trial_counts",
            "analysed_roster",
            "trial_proportions",
            "looking_time_analysis",
            "score_matrix",
        ),
        uses_settings=True,
    ),
    Stage(
        "growth",
        _run_growth_stage,
        details=("growth_curve_table",),
        summaries=("growth_curve_analysis",),
    ),
    Stage(
        "pupil",
        _run_pupil_stage,
        details=("pupil_corrected_samples",),
        summaries=(
            "pupil_condition_means",
            "pupil_window_means",
            "pupillometry_analysis",
        ),
    ),
    Stage("figures", _run_figures_stage, details=(), summaries=("figure_tables",)),
)


def _run_stage(position: int, basis: str, run: RunContext) -> str:
    """Run a stage unless it already completed for the input fingerprint ``basis``; return its output ID.

    Before any table is written, this stage and all downstream tables are marked as outdated. The
    checkpoint is committed after the last table, so an interruption at any point leaves the stage incomplete.
    """
    stage = STAGES[position]
    store = run.store
    spark = run.store.spark
    if stage.uses_settings:
        basis += repr(run.settings)
    checkpoint_path = store.path(f"_progress/{stage.name}.json")
    checkpoint = files.read_metadata(spark, checkpoint_path)
    if checkpoint.get("basis") == basis and all(map(store.has, stage.tables)):
        log.info("stage %s is up to date", stage.name)
        return checkpoint["output_id"]
    log.info("running stage %s", stage.name)
    files.write_note(spark, checkpoint_path, {})
    store.mark_outdated(
        name for stale_stage in STAGES[position:] for name in stale_stage.tables
    )
    if stage.uses_settings:
        files.write_note(spark, store.path("settings.json"), asdict(run.settings))
    stage.run(run)
    store.export_csv(**{name: store.read(name) for name in stage.summaries})
    output_id = uuid.uuid4().hex
    files.write_note(spark, checkpoint_path, {"basis": basis, "output_id": output_id})
    return output_id


def run_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    sheets_dir: str | None = None,
) -> RunContext:
    """Validate the raw tables, then run all stages, writing their tables and ``settings.json`` to ``output_dir``.

    With ``sheets_dir``, only the tracker export comes from ``data_dir``, and every other table from
    the lab's ``<table>.csv`` in ``sheets_dir``. Each stage reads the output of upstream stages. A rerun
    skips completed stages and resumes from the first incomplete one. Changing the settings reruns
    everything after the load stage, and changing any input file reruns all stages.
    """
    run = RunContext(
        StudyDataset(spark, data_dir, sheets_dir),
        TableStore(spark, output_dir),
        settings,
    )
    run.exports.check()
    basis = run.exports.fingerprint()
    for position in range(len(STAGES)):
        basis = _run_stage(position, basis, run)
    return run


def list_tables(run: RunContext) -> DataFrame:
    """List a completed run's main tables with their stages and row counts."""
    counts = {
        name: run.store.read(name).selectExpr(
            f"{stage_number} AS stage_number",
            f"{literal(stage.name)} AS stage",
            "count(*) AS n_rows",
        )
        for stage_number, stage in enumerate(STAGES, start=1)
        for name in stage.tables
    }
    return union_with_label("table_name", counts)


def participant_outcomes(run: RunContext) -> DataFrame:
    """Return the inclusion status and main measures of every master-list participant in a completed run."""

    def pivot_by_trial_type(means: DataFrame, column: str) -> DataFrame:
        agg_exprs = {
            f"{column}_{t.lower()}": f"max(IF(trial_type = {literal(t)}, {column}, NULL))"
            for t in TRIAL_TYPES
        }
        return summarize(means, PARTICIPANT_KEY, **dict(reversed(agg_exprs.items())))

    ids_by_site = {
        site: run.exports.table(f"{site}_subjects").select("study_id") for site in SITES
    }
    roster = union_with_label("site", run.per_site("roster"))
    dilations = run.store.read("pupil_condition_means").filter(
        f"epoch = {literal(NOUN_EPOCH.name)}"
    )
    outcomes = union_with_label("site", ids_by_site)
    for attributes in (
        roster.selectExpr(*PARTICIPANT_KEY, "true AS kept"),
        run.store.read("analysed_roster").selectExpr(
            *PARTICIPANT_KEY, "true AS analysed"
        ),
        roster.select(*PARTICIPANT_KEY, "ethnicity", "vocab_total", "study_lang_dom"),
        run.store.read("participant_trackloss").select(*PARTICIPANT_KEY, "trackloss"),
        pivot_by_trial_type(run.store.read("looking_time_analysis"), "prop"),
        pivot_by_trial_type(derive(dilations, site=literal(TRACKED)), "dilation"),
    ):
        outcomes = outcomes.join(attributes, list(PARTICIPANT_KEY), "left")
    return outcomes.fillna(False, ["kept", "analysed"])


def full_study_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages with the default settings, resuming any earlier run, and list the main tables."""
    return list_tables(run_study(spark, data_dir, output_dir))


def configured_study_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = ALTERNATIVE_SETTINGS,
) -> DataFrame:
    """Run all stages with the given settings, and return the figure's curves with summary statistics for each."""
    store = run_study(spark, data_dir, output_dir, settings).store
    curve_keys = ["site", "trial_type"]
    looking_stats = summarize(
        store.read("looking_time_analysis"),
        curve_keys,
        n_participants="count(*)",
        window_prop="avg(prop)",
    )
    pupil_counts = derive(store.read("pupil_trial_counts"), site=literal(TRACKED))
    pupil_totals = summarize(pupil_counts, curve_keys, pupil_trials="sum(n_trials)")
    return (
        store.read("figure_tables")
        .join(looking_stats, curve_keys)
        .join(pupil_totals, curve_keys, "left")
        .fillna(0, ["pupil_trials"])
    )
