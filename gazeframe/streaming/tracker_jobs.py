"""Streaming jobs over eye tracker export files. Every job deduplicates its input rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gazeframe.operators import aoi, gaze, monitoring, tracker
from gazeframe.operators.tables import summarize
from gazeframe.plans.exports import StudyDataset
from gazeframe.sources.raw import SCHEMAS
from gazeframe.streaming.deliveries import FileStreamJob
from gazeframe.streaming.state import (
    MergeOnReadTable,
    SampleDeduplicator,
    read_batches,
    write_batch,
)

LATE_AFTER_HOURS = 24

_ID_COLUMNS = ("sample_seq", "recording_name", "studio_event")
_TIME_COLUMNS = ("recording_start", "recording_timestamp")
_GAZE_COLUMNS = (
    "gaze_point_x_adc_spx",
    "gaze_point_y_adc_spx",
    "validity_left",
    "validity_right",
)


class _TrackerJob(FileStreamJob):
    raw_table = "tracker_samples"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._ledger = SampleDeduplicator(spark, f"{folder}/seen")


class TrackerIngestionJob(_TrackerJob):
    """Writes each tracker row to ``<folder>/table`` exactly once, even if it is redelivered or arrives late."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        write_batch(
            self._ledger.unseen_rows(batch_df, batch_id),
            f"{self.folder}/table",
            batch_id,
        )

    def result(self) -> DataFrame:
        return read_batches(
            self.spark, f"{self.folder}/table", SCHEMAS[self.raw_table]
        ).drop("batch")

    def recordings(self) -> DataFrame:
        """Return the row, marker and late-row counts and the sequence range ingested so far for each recording."""
        return summarize(
            self.result(),
            ["recording_name"],
            n_rows="count(*)",
            n_markers="count(studio_event)",
            n_late=f"count_if(exported_at - recording_start > INTERVAL {LATE_AFTER_HOURS} HOURS)",
            first_seq="min(sample_seq)",
            last_seq="max(sample_seq)",
        )


class _SampleAggregationJob(_TrackerJob):
    """Base class for jobs that incrementally aggregate new samples into a merge-on-read table."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(spark, folder)
        self._table = MergeOnReadTable(spark, f"{folder}/table", schema, merge_fn)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(tracker.IS_SAMPLE)

    def result(self) -> DataFrame:
        return self._table.read()


class TracklossMonitor(_SampleAggregationJob):
    """Aggregates trackloss per recording in ten-second windows and flags windows with excessive loss."""

    columns = (*_ID_COLUMNS, *_TIME_COLUMNS, *_GAZE_COLUMNS)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = """recording_name string, window_start timestamp_ntz, n_samples bigint,
                    n_lost bigint, loss double, alert boolean"""
        super().__init__(spark, folder, schema, monitoring.merge_stretches)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        group_keys = monitoring.WINDOW_KEY
        conditions = monitoring.WINDOW_COUNTS
        samples = monitoring.assign_time_windows(batch_df)
        counts = self._ledger.count_unseen(samples, batch_id, group_keys, conditions)
        self._table.add(batch_id, counts)


class MediaPlaybackJob(_SampleAggregationJob):
    """Maintains each video's continuous playback sessions, which reveal replays, early stops and gaps.

    A late row can extend a session or merge two; superseded sessions are then dropped from the table.
    """

    columns = (*_ID_COLUMNS, *_TIME_COLUMNS, "media_name", "pupil_left", "pupil_right")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = """recording_name string, recording_start timestamp_ntz, media_name string,
                    first_ms bigint, last_ms bigint, n_samples bigint, n_both_eyes bigint"""
        super().__init__(spark, folder, schema, monitoring.merge_showings)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        group_keys = monitoring.SLOT_KEY
        conditions = monitoring.SLOT_COUNTS
        samples = monitoring.assign_time_slots(batch_df)
        slots = self._ledger.count_unseen(
            samples, batch_id, group_keys, conditions, **monitoring.SLOT_SPAN_AGGREGATES
        )
        self._table.add(batch_id, monitoring.sessionize_slots(slots))


class VideoLookCountJob(_SampleAggregationJob):
    """Maintains running totals of target and distractor looks per recording and video.

    The media name fixes, picture pairs and AOI boxes in ``data_dir`` are assumed to be static.
    """

    columns = (*_ID_COLUMNS, "media_name", "recording_timestamp", *_GAZE_COLUMNS)

    def __init__(self, spark: SparkSession, folder: str, data_dir: str) -> None:
        schema = """recording_name string, media_name string, trial_type string, n_samples bigint,
                    n_usable bigint, n_target bigint, n_distractor bigint, prop double"""
        super().__init__(spark, folder, schema, monitoring.merge_video_looks)
        self._exports = StudyDataset(spark, data_dir)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        fixes = self._exports.table("media_fixes")
        pairs = self._exports.table("picture_pairs")
        segments = aoi.join_boxes(
            tracker.build_video_segments(batch_df, fixes), pairs, self._exports.boxes
        )
        joined = tracker.join_segments(
            batch_df,
            tracker.materialize_segments(segments, f"{self.folder}/pieces"),
            fixes,
        )
        samples = gaze.prepare_gaze(tracker.classify_samples(joined))
        group_keys = monitoring.VIDEO_KEY
        conditions = monitoring.VIDEO_COUNTS
        counts = self._ledger.count_unseen(samples, batch_id, group_keys, conditions)
        self._table.add(batch_id, counts)
