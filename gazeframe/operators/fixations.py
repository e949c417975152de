"""Aggregate classified gaze samples into a sequence of fixations per trial."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gazeframe.operators.groups import measure, add_running_total
from gazeframe.operators.tables import derive, over, summarize

IS_FIXATED = (
    "gaze_event_type = 'Fixation' AND fixation_index IS NOT NULL AND NOT trackloss"
)

_TRIAL_KEY = ("study_id", "trial_number")


def aggregate_fixations(samples: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return one row per trial and tracker ``fixation_index``, even if blinks interrupt the fixation.

    ``aoi`` is the AOI containing more than half of the fixation's samples, or 'neither'. ``carry`` lists
    additional trial-level columns to keep.
    """
    return summarize(
        samples.filter(IS_FIXATED),
        [*_TRIAL_KEY, "fixation_index", "trial_type", *carry],
        n_samples="count(*)",
        start_ms="min(time_from_zero)",
        end_ms="max(time_from_zero)",
        duration_ms="max(gaze_event_duration)",
        x="avg(gaze_x)",
        y="avg(gaze_y)",
        aoi="""CASE WHEN 2 * count_if(target_look) > count(*) THEN 'target'
                    WHEN 2 * count_if(distractor_look) > count(*) THEN 'distractor' ELSE 'neither' END""",
    )


def add_fixation_sequence(fixations: DataFrame) -> DataFrame:
    """Add each fixation's ``fixation_number`` within its trial and ``distance_px`` from the previous fixation."""
    materialized = measure(fixations)
    split = materialized.needs_splitting(_TRIAL_KEY)
    numbered = add_running_total(
        materialized.df,
        _TRIAL_KEY,
        ["start_ms", "fixation_index"],
        "number",
        split=split,
    )
    if split:
        previous = numbered.selectExpr(
            *_TRIAL_KEY, "number + 1 AS number", "struct(x, y) AS before"
        )
        numbered = numbered.join(previous, [*_TRIAL_KEY, "number"], "left")
    else:
        numbered = derive(
            numbered, before=f"lag(struct(x, y)) {over(_TRIAL_KEY, ['number'])}"
        )
    with_distance = derive(
        numbered,
        fixation_number="int(number)",
        distance_px="hypot(x - before.x, y - before.y)",
    )
    return with_distance.drop("number", "before")
