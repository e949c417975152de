"""Aggregations of raw tracker samples for monitoring a study in progress.

Each consists of a function that labels the samples, the grouping keys and count conditions, and a
function that merges partial counts. Merging an existing result with new counts is equivalent to
aggregating all rows, which lets the streaming jobs update their tables incrementally.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from gazeframe.design import DEFAULT_THRESHOLDS
from gazeframe.functions.numbers import floor_to, is_finite_sql
from gazeframe.functions.quoting import literal
from gazeframe.operators.tables import derive, over, summarize
from gazeframe.operators.tracker import flag_trackloss

WINDOW_SECONDS = 10
WINDOW_KEY = ("recording_name", "window_start")
WINDOW_COUNTS = {"n_samples": "true", "n_lost": "trackloss"}

VIDEO_KEY = ("recording_name", "media_name", "trial_type")
VIDEO_COUNTS = {
    "n_samples": "true",
    "n_usable": "NOT trackloss",
    "n_target": "target_look",
    "n_distractor": "distractor_look",
}

MAX_GAP_MS = 500
SESSION_VIDEO_KEY = ("recording_name", "recording_start", "media_name")
SLOT_KEY = (*SESSION_VIDEO_KEY, "slot")
SLOT_SPAN_AGGREGATES = {
    "first_ms": "min(recording_timestamp)",
    "last_ms": "max(recording_timestamp)",
}
SLOT_COUNTS = {
    "n_samples": "true",
    "n_both_eyes": f"{is_finite_sql('pupil_left')} AND {is_finite_sql('pupil_right')}",
}

_HOUR_MS = 3_600_000


def _sum_aggregates(counts: Iterable[str]) -> dict[str, str]:
    return {name: f"sum({name})" for name in counts}


def assign_time_windows(samples: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Flag trackloss and add ``window_start``, the start of each sample's tumbling window in wall-clock time."""
    event_time_sql = "recording_start + recording_timestamp * INTERVAL '0.001' SECOND"
    timestamped_df = derive(flag_trackloss(samples), moment=event_time_sql)
    return derive(
        timestamped_df, window_start=f"window(moment, '{seconds} seconds').start"
    )


def merge_stretches(
    counts: DataFrame, max_loss: float = DEFAULT_THRESHOLDS.max_loss
) -> DataFrame:
    """Sum counts per recording and time window, and set ``alert`` where the trackloss rate exceeds ``max_loss``."""
    totals = derive(
        summarize(counts, WINDOW_KEY, **_sum_aggregates(WINDOW_COUNTS)),
        loss="n_lost / n_samples",
    )
    return derive(totals, alert=f"loss > {literal(max_loss)}")


def merge_video_looks(counts: DataFrame) -> DataFrame:
    """Sum counts per recording and video, and add ``prop``, the proportion of usable samples on the target."""
    totals = summarize(counts, VIDEO_KEY, **_sum_aggregates(VIDEO_COUNTS))
    return derive(totals, prop="try_divide(n_target, n_usable)")


def assign_time_slots(samples: DataFrame, max_gap: int = MAX_GAP_MS) -> DataFrame:
    """Assign each video sample a ``slot``, a time bucket too short to contain a gap between showings."""
    video_samples = samples.filter("media_name IS NOT NULL")
    return derive(video_samples, slot=floor_to("recording_timestamp", max_gap))


def _merge_spans(spans: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    preceding_window = over(
        keys, ["first_ms"], "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    flagged_df = derive(
        spans, opens=f"IF(first_ms - max(last_ms) {preceding_window} > {max_gap}, 1, 0)"
    )
    return summarize(
        derive(flagged_df, showing=f"sum(opens) {over(keys, ['first_ms'])}"),
        [*keys, "showing"],
        first_ms="min(first_ms)",
        last_ms="max(last_ms)",
        **_sum_aggregates(SLOT_COUNTS),
    ).drop("showing")


def sessionize_slots(slots: DataFrame, max_gap: int = MAX_GAP_MS) -> DataFrame:
    """Merge slots into showings, partitioning by hour so that no task sorts an unbounded session."""
    hourly_slots = derive(slots, hour=floor_to("first_ms", _HOUR_MS))
    return _merge_spans(hourly_slots, [*SESSION_VIDEO_KEY, "hour"], max_gap).drop(
        "hour"
    )


def merge_showings(spans: DataFrame, max_gap: int = MAX_GAP_MS) -> DataFrame:
    """Merge spans of the same session and video that overlap or are at most ``max_gap`` ms apart."""
    return _merge_spans(spans, SESSION_VIDEO_KEY, max_gap)
