"""Eye-tracker quality metrics and the sensitivity of looking results to calibration correction."""

from pyspark.sql import DataFrame, SparkSession

from gazeframe.design import TRACKED
from gazeframe.operators import aoi, calibration, fixations
from gazeframe.operators.groups import get_max_group_rows, measure
from gazeframe.operators.heat_maps import ScreenGrid
from gazeframe.operators.tables import union_with_label
from gazeframe.plans.exports import StudyDataset, combine_sites
from gazeframe.plans.looking import LookingAnalysis
from gazeframe.session import run_concurrently
from gazeframe.sources.scratch import materialize

_PARTICIPANT_KEY = ["study_id"]
_DISPLAY_KEY = ("target", "target_side")
_RECALIBRATION_COLUMNS = (
    "sample_seq",
    "study_id",
    "trial_number",
    "trial_number_type",
    "trial_type",
    *_DISPLAY_KEY,
    "time_from_zero",
    "gaze_x",
    "gaze_y",
    "trackloss",
    "target_look",
    "distractor_look",
    "fixation_index",
    "gaze_event_type",
    "gaze_event_duration",
)


def _load_classified_samples(dataset: StudyDataset) -> DataFrame:
    return dataset.classify_log(dataset.table("tracker_samples"), dataset.trial_index)


def _join_aoi_boxes(dataset: StudyDataset, df: DataFrame) -> DataFrame:
    return aoi.join_boxes(df, dataset.table("picture_pairs"), dataset.boxes)


def _estimate_offsets(dataset: StudyDataset, samples: DataFrame) -> DataFrame:
    fixations_with_aois = _join_aoi_boxes(
        dataset, fixations.aggregate_fixations(samples, carry=_DISPLAY_KEY)
    )
    return calibration.shrink_offsets(
        calibration.estimate_modal_offsets(fixations_with_aois, _PARTICIPANT_KEY)
    )


def tracker_precision(
    spark: SparkSession, data_dir: str, screen: ScreenGrid = ScreenGrid()
) -> DataFrame:
    """Compute gaze dispersion during fixations for each tracked participant.

    Off-screen points are artifacts and are treated as trackloss, since even a few would dominate the noise estimate.
    """
    dataset = StudyDataset(spark, data_dir)
    fixation_key = ["study_id", "trial_number", "fixation_index"]
    on_screen = f"gaze_x >= 0 AND gaze_x < {screen.width} AND gaze_y >= 0 AND gaze_y < {screen.height}"
    fixation_samples = _load_classified_samples(dataset).filter(
        f"{fixations.IS_FIXATED} AND {on_screen}"
    )
    split = dataset.trial_index.facts["longest_trial"] > get_max_group_rows(spark)
    return calibration.compute_fixation_precision(
        fixation_samples, fixation_key, _PARTICIPANT_KEY, split
    )


def calibration_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tracked participant's constant gaze offset, in pixels, from their fixation positions."""
    dataset = StudyDataset(spark, data_dir)
    return _estimate_offsets(dataset, _load_classified_samples(dataset))


def recalibrated_looking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tracked participant's target looking before and after calibration offset correction.

    Quality filters are applied to each version, since a point shifted into an AOI no longer counts as trackloss.
    """
    dataset = StudyDataset(spark, data_dir)
    measured = materialize(
        _load_classified_samples(dataset).select(*_RECALIBRATION_COLUMNS)
    )
    offsets = measure(_estimate_offsets(dataset, measured))
    corrected = calibration.correct_gaze(
        _join_aoi_boxes(dataset, measured), offsets, _PARTICIPANT_KEY
    )

    def compute_condition_means(samples: DataFrame) -> DataFrame:
        return LookingAnalysis.from_samples(
            combine_sites({TRACKED: samples}), dataset.roster([TRACKED])
        ).condition_means

    before, after = run_concurrently(
        spark,
        lambda: compute_condition_means(measured),
        lambda: compute_condition_means(corrected),
    )
    return union_with_label("gaze", {"measured": before, "corrected": after}).drop(
        "site"
    )
