"""Queries and jobs that load the raw exports: rosters, areas of interest (AOIs), trials and samples."""

import logging

from pyspark.sql import DataFrame, SparkSession

from gazeframe.operators import (
    aoi,
    fixation_detection,
    fixations,
    hand_coded,
    heat_maps,
    tracker,
)
from gazeframe.plans.exports import StudyDataset
from gazeframe.session import run_concurrently
from gazeframe.sources.store import TableStore

log = logging.getLogger(__name__)


def _write_quality_issues(
    store: TableStore, name: str, issues: DataFrame, description: str
) -> None:
    if count := store.write(name, issues).count():
        log.warning("%d %s; see %s", count, description, store.path(name))


def _report_unresolved_aois(store: TableStore, boxes: DataFrame) -> None:
    description = (
        "objects and sides have conflicting drawings, so looks at them count as lost"
    )
    _write_quality_issues(
        store, "unsettled_aois", aoi.find_unresolved_boxes(boxes), description
    )


def store_tracked_site(exports: StudyDataset, store: TableStore) -> DataFrame:
    """Write the eye-tracker site's samples, roster, exclusions and AOI issues; return the samples."""
    boxes = exports.table("aoi_boxes")
    samples, *_ = run_concurrently(
        exports.spark,
        lambda: store.write("ingest_tracker", exports.tracker_samples()),
        lambda: store.write("tracked_roster", exports.tracked_roster),
        lambda: store.write("tracked_exclusions", exports.tracked_exclusions),
        lambda: _write_quality_issues(
            store,
            "invalid_aoi_boxes",
            aoi.find_invalid_boxes(boxes),
            "faulty drawings are not used",
        ),
        lambda: _report_unresolved_aois(store, boxes),
    )
    return samples


def store_coded_site(exports: StudyDataset, store: TableStore) -> DataFrame:
    """Write the hand-coded site's samples, roster, exclusions and rows without a trial; return the samples."""
    coded_trials = exports.table("coded_trials")
    roster = exports.coded_roster
    samples, *_ = run_concurrently(
        exports.spark,
        lambda: store.write("ingest_hand_coded", exports.coded_samples()),
        lambda: store.write("coded_roster", roster),
        lambda: store.write("coded_exclusions", exports.coded_exclusions),
        lambda: store.write(
            "lines_without_trial", exports.unplaced_lines(coded_trials)
        ),
    )
    return samples


def tracked_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eye-tracker site's included participants, with test language and vocabulary by dominance."""
    return StudyDataset(spark, data_dir).tracked_roster


def coded_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hand-coded site's included participants, with the dominant language derived from their scores."""
    return StudyDataset(spark, data_dir).coded_roster


def exclusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count excluded participants by reason, per site and in total."""
    return StudyDataset(spark, data_dir).exclusion_counts


def invalid_aoi_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid hand-drawn AOI boxes, each with all its validation errors."""
    return aoi.find_invalid_boxes(StudyDataset(spark, data_dir).table("aoi_boxes"))


def canonical_aois(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one bounding box per picture and side. Unresolved conflicts are written to ``unsettled_aois``."""
    boxes = StudyDataset(spark, data_dir).table("aoi_boxes")
    _report_unresolved_aois(TableStore(spark, output_dir), boxes)
    return aoi.resolve_boxes(boxes)


def tracker_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each included participant's tracker log into numbered trials, excluding fillers."""
    exports = StudyDataset(spark, data_dir)
    segments = tracker.build_run_segments(
        exports.table("tracker_samples"), exports.table("media_fixes")
    )
    return tracker.list_trials(
        tracker.index_trials(segments, exports.tracked_roster.select("study_id"))
    )


def ingest_tracker(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the tracker export into a stored table of classified gaze samples."""
    samples = store_tracked_site(
        StudyDataset(spark, data_dir), TableStore(spark, output_dir)
    )
    return samples.select(*tracker.SAMPLE_COLUMNS)


def tracker_fixations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked trial's fixation sequence, with timing, position, AOI and distance from the previous fixation."""
    exports = StudyDataset(spark, data_dir)
    samples = exports.classify_log(
        exports.table("tracker_samples"), exports.trial_index
    )
    keys = (
        "study_id",
        "trial_number",
        "fixation_index",
        "fixation_number",
        "trial_type",
    )
    measures = (
        "n_samples",
        "start_ms",
        "end_ms",
        "duration_ms",
        "x",
        "y",
        "aoi",
        "distance_px",
    )
    return fixations.add_fixation_sequence(
        fixations.aggregate_fixations(samples)
    ).select(*keys, *measures)


def detected_fixations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each tracked trial's fixations from raw gaze points with a hidden Markov model, and label their AOI.

    Unlike ``tracker_fixations``, the results do not depend on the tracker software's settings.
    """
    exports = StudyDataset(spark, data_dir)
    trial_columns = ("study_id", "trial_number", "trial_type", "target", "target_side")
    tracks = fixation_detection.build_gaze_tracks(
        exports.tracker_samples(), trial_columns
    )
    detected = fixation_detection.detect_fixations(
        tracks, fixation_detection.fit_movement_hmm(tracks)
    )
    with_aoi_hits = aoi.flag_aoi_hits(
        aoi.join_boxes(detected, exports.table("picture_pairs"), exports.boxes),
        "x",
        "y",
    )
    aoi_expr = "CASE WHEN target_look THEN 'target' WHEN distractor_look THEN 'distractor' ELSE 'neither' END AS aoi"
    return with_aoi_hits.selectExpr(*detected.columns, aoi_expr)


def gaze_derived_aois(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive each display's AOIs from observed gaze and measure their overlap with the hand-drawn boxes.

    Each display's heat map is written to ``gaze_heat_maps``.
    """
    exports = StudyDataset(spark, data_dir)
    display_key = ["target", "target_side"]
    gaze_heat_maps = heat_maps.build_heat_maps(
        exports.tracker_samples().filter("NOT trackloss"), display_key
    )
    regions = heat_maps.summarize_hot_regions(
        TableStore(spark, output_dir).write("gaze_heat_maps", gaze_heat_maps),
        display_key,
    )
    regions_with_boxes = aoi.join_boxes(
        regions, exports.table("picture_pairs"), exports.boxes
    )
    return aoi.add_best_aoi_match(regions_with_boxes).select(
        *regions.columns, "aoi", "overlap"
    )


def ingest_hand_coded(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the wide-format hand-coded export into a stored table of gaze samples, one row per frame."""
    samples = store_coded_site(
        StudyDataset(spark, data_dir), TableStore(spark, output_dir)
    )
    return samples.select(*hand_coded.SAMPLE_COLUMNS)


def combined_gaze_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both sites' samples with a common time base and schema, before quality filtering."""
    return StudyDataset(spark, data_dir).gaze_samples()
