"""The load stage: rosters and gaze samples of both sites, built from the raw tables."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from gazeframe.design import CODED, COVARIATES, NOUN_ONSET_MS, SITES, TRACKED
from gazeframe.operators import aoi, gaze, hand_coded, roster, tracker
from gazeframe.operators.groups import MaterializedTable, measure
from gazeframe.operators.tables import derive, union_with_label
from gazeframe.session import run_concurrently
from gazeframe.sources import files, lab_files, raw
from gazeframe.sources.scratch import materialize

GAZE_COLUMNS = (
    "study_id",
    "trial_number",
    "trial_number_type",
    "trial_type",
    "target",
    "time_from_noun",
    "trackloss",
    "target_look",
    "distractor_look",
)

# Trial index columns that are not needed at the sample level.
_LISTING_ONLY_COLUMNS = (
    "recording_name",
    "media_name",
    "first_ms",
    "last_ms",
    "distractor_side",
)

# Trial index columns that are constant per participant or per display, grouped by join key.
_DIMENSION_COLUMNS_BY_KEY = {
    ("study_id",): ("study_language", *COVARIATES),
    ("target", "target_side"): (
        "distractor",
        *(f"{role}_{edge}" for role in aoi.ROLES for edge in aoi.EDGE_COLUMNS),
    ),
}


def combine_sites(samples_by_site: Mapping[str, DataFrame]) -> DataFrame:
    """Align the sites' samples to noun onset and union them, treating looks at neither picture as trackloss."""
    aligned = dict(samples_by_site)
    if TRACKED in aligned:
        aligned[TRACKED] = derive(
            aligned[TRACKED], time_from_noun=f"time_from_zero - {NOUN_ONSET_MS}"
        )
    projected = {site: df.selectExpr(*GAZE_COLUMNS) for site, df in aligned.items()}
    return gaze.prepare_gaze(union_with_label("site", projected))


def _select_with_covariates(samples: DataFrame, columns: Sequence[str]) -> DataFrame:
    return samples.selectExpr(*dict.fromkeys([*columns, *COVARIATES]))


class StudyDataset:
    """A study's raw tables and the tables derived from them.

    Raw tables are Parquet in ``data_dir``. If ``sheets_dir`` is set, all but the tracker export are read from CSV there.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, sheets_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.sheets_dir = sheets_dir
        self._sheets = lab_files.SHEETS if sheets_dir else ()
        self._tables: dict[str, DataFrame] = {}
        self._reading = {name: Lock() for name in raw.SCHEMAS}

    def _read(self, name: str) -> DataFrame:
        if name in self._sheets:
            return materialize(lab_files.read_sheet(self.spark, self.sheets_dir, name))
        return raw.read_table(self.spark, self.data_dir, name)

    def table(self, name: str) -> DataFrame:
        """Return a raw table with its declared schema. CSV sheets are parsed once and materialized."""
        with self._reading[name]:
            if name not in self._tables:
                self._tables[name] = self._read(name)
        return self._tables[name]

    def check(self) -> None:
        """Raise one ``SchemaError`` that lists every missing table and every missing or mistyped column."""

        def find_errors(name: str) -> list[str]:
            if name in self._sheets:
                return lab_files.find_sheet_schema_errors(
                    self.spark, self.sheets_dir, name
                )
            return raw.find_schema_errors(self.spark, self.data_dir, name)

        errors_per_table = run_concurrently(
            self.spark, *(partial(find_errors, name) for name in raw.SCHEMAS)
        )
        if any(errors_per_table):
            raise raw.SchemaError(
                "; ".join(error for errors in errors_per_table for error in errors)
            )

    def fingerprint(self) -> str:
        """Return a digest that changes whenever any raw table file changes."""
        sheet_paths = [
            lab_files.sheet_path(self.sheets_dir, name) for name in self._sheets
        ]
        table_paths = [
            raw.table_path(self.data_dir, name)
            for name in raw.SCHEMAS
            if name not in self._sheets
        ]
        return files.fingerprint(self.spark, sheet_paths + table_paths)

    @cached_property
    def tracked_roster(self) -> DataFrame:
        """Included participants at the eye-tracking site."""
        return roster.build_tracked_roster(self.table("tracked_subjects"))

    @cached_property
    def _coded_roster(self) -> MaterializedTable:
        table_names = ("coded_subjects", "comprehension_scores", "keeper_decisions")
        return measure(roster.build_coded_roster(*map(self.table, table_names)))

    @property
    def coded_roster(self) -> DataFrame:
        """Included participants at the hand-coded site, materialized because they take several steps to compute."""
        return self._coded_roster.df

    def unplaced_lines(self, codings: DataFrame) -> DataFrame:
        """Return the included participants' hand-coded rows that have no match in ``trial_orders``."""
        included_ids = self._coded_roster.as_lookup().select("study_id")
        needs_split = not self._coded_roster.fits_broadcast
        return hand_coded.unplaced_lines(
            codings, included_ids, self.table("trial_orders"), needs_split
        )

    def roster(self, sites: Sequence[str] = SITES) -> DataFrame:
        """Return the included participants at the given sites."""
        return union_with_label(
            "site",
            {
                site: self.tracked_roster if site == TRACKED else self.coded_roster
                for site in sites
            },
        )

    @cached_property
    def tracked_exclusions(self) -> DataFrame:
        """Exclusion counts by reason for the eye-tracking site."""
        return roster.tracked_exclusions(self.table("tracked_subjects"))

    @cached_property
    def coded_exclusions(self) -> DataFrame:
        """Exclusion counts by reason for the hand-coded site."""
        return roster.coded_exclusions(
            self.table("coded_subjects"), self.table("keeper_decisions")
        )

    @cached_property
    def exclusion_counts(self) -> DataFrame:
        """Exclusion counts by reason, per site and in total."""
        counts = {TRACKED: self.tracked_exclusions, CODED: self.coded_exclusions}
        return roster.merge_site_counts(counts, "reason")

    @cached_property
    def boxes(self) -> DataFrame:
        """The AOI box for each picture and side."""
        return materialize(aoi.resolve_boxes(self.table("aoi_boxes")))

    def index_log(
        self, log: DataFrame, only: DataFrame | None = None
    ) -> MaterializedTable:
        """Materialize an index of the included participants' trials in a tracker log, with their AOI boxes.

        If given, ``only`` restricts the index to the ``study_id`` values it contains.
        """
        segments, boxes, participants = run_concurrently(
            self.spark,
            lambda: tracker.build_run_segments(log, self.table("media_fixes")),
            lambda: self.boxes,
            lambda: self.tracked_roster.selectExpr(
                "study_id", "study_language", *COVARIATES
            ),
        )
        if only is not None:
            participants = participants.join(only, "study_id", "left_semi")
        index = aoi.join_boxes(
            tracker.index_trials(segments, participants),
            self.table("picture_pairs"),
            boxes,
        )
        materialized = measure(
            index.drop(*_LISTING_ONLY_COLUMNS),
            longest_trial="coalesce(max(trial_size), 0)",
        )
        return replace(materialized, facts={**segments.facts, **materialized.facts})

    def classify_log(self, log: DataFrame, index: MaterializedTable) -> DataFrame:
        """Return the indexed trials' samples with trackloss and look flags, plus the log and trial columns.

        An index too large to broadcast even when normalized has far fewer participants than rows. If their
        IDs can be broadcast, a semi-join drops all other participants' rows before the shuffle.
        """
        if not index.fits_broadcast:
            if (
                samples := tracker.get_trial_samples_by_broadcast(
                    log, index, _DIMENSION_COLUMNS_BY_KEY
                )
            ) is not None:
                return tracker.classify_samples(samples)
            indexed_ids = measure(index.df.select("study_id").distinct())
            if indexed_ids.fits_broadcast:
                # Cheaper than full parsing. A malformed name may pass this filter, but will not match any segment.
                log_with_id = derive(
                    log,
                    study_id="substring_index(substring_index(recording_name, '_', 2), '_', -1)",
                )
                log = log_with_id.join(indexed_ids.as_lookup(), "study_id", "left_semi")
        return tracker.classify_samples(
            tracker.get_trial_samples(log, index, self.table("media_fixes"))
        )

    @cached_property
    def trial_index(self) -> MaterializedTable:
        """The trial index for the full tracker export."""
        return self.index_log(self.table("tracker_samples"))

    def tracker_samples(self) -> DataFrame:
        """Return the eye-tracking site's classified samples with covariates."""
        samples = self.classify_log(self.table("tracker_samples"), self.trial_index)
        return _select_with_covariates(samples, tracker.SAMPLE_COLUMNS)

    @cached_property
    def chosen_lines(self) -> MaterializedTable:
        """The latest hand-coded row for each trial."""
        participants = self.coded_roster.selectExpr(
            "study_id", "study_language", *COVARIATES
        )
        codings = self.table("coded_trials")
        trial_orders = self.table("trial_orders")
        return measure(
            hand_coded.select_latest_codings(codings, participants, trial_orders)
        )

    def coded_samples(self, span: tuple[int, int] | None = None) -> DataFrame:
        """Return the hand-coded site's samples with covariates, filtered to the time range ``span`` if given."""
        frames = hand_coded.unpivot_frames(
            self.table("coded_trials"), span, self.chosen_lines
        )
        return _select_with_covariates(
            hand_coded.decode_looks(frames), hand_coded.SAMPLE_COLUMNS
        )

    @cached_property
    def recorded_trials(self) -> DataFrame:
        """The keys of all trials with at least one sample, across both sites."""
        sources = {TRACKED: self.trial_index.df, CODED: self.chosen_lines.df}
        keys = {
            site: df.select("study_id", "trial_number") for site, df in sources.items()
        }
        return union_with_label("site", keys).distinct()

    def gaze_samples(
        self, sites: Sequence[str] = SITES, span: tuple[int, int] | None = None
    ) -> DataFrame:
        """Union the given sites' samples. ``span`` filters them to a time range relative to noun onset."""
        loaders = {
            TRACKED: self.tracker_samples,
            CODED: partial(self.coded_samples, span),
        }
        site_samples = run_concurrently(self.spark, *(loaders[site] for site in sites))
        samples = combine_sites(dict(zip(sites, site_samples, strict=True)))
        return samples if span is None else gaze.filter_response_window(samples, span)

    def most_samples(
        self, span: tuple[int, int] | None = None, sites: Sequence[str] = SITES
    ) -> int:
        """Return an upper bound on the row count of the given sites' ``gaze_samples`` without loading them."""
        estimators = {
            TRACKED: lambda: self.trial_index.facts["n_log_rows"],
            CODED: lambda: hand_coded.count_frames(
                self.table("coded_trials"), span, self.chosen_lines
            ),
        }
        return sum(estimators[site]() for site in sites)
