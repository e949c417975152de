"""Monitor gaze at each video onset using a watermarked stream-stream join of markers and samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gazeframe.operators import onsets
from gazeframe.operators.tables import append, derive
from gazeframe.session import state_on_disk
from gazeframe.sources.scratch import materialize
from gazeframe.streaming.deliveries import FileStreamJob
from gazeframe.streaming.state import MergeOnReadTable

MAX_DELAY_DAYS = 30

# Tolerance for both clock skew (tracker ahead of the exporter) and out-of-order deliveries.
_DELAY_MARGIN_DAYS = 1
_EXPORT_DELAY_DAYS_EXPR = (
    "(bigint(exported_at - recording_start) - recording_timestamp / 1000) / 86400"
)

_TIME_COLUMNS = ("recording_timestamp", "exported_at")
_GAZE_COLUMNS = (
    "gaze_point_x_adc_spx",
    "gaze_point_y_adc_spx",
    "validity_left",
    "validity_right",
)

_SESSION_SCHEMA = "recording_name string, recording_start timestamp_ntz"
_SAMPLE_SCHEMA = f"{_SESSION_SCHEMA}, sample_seq bigint, recording_timestamp bigint, trackloss boolean"
_BITMAP_SCHEMA = f"""marker_seq bigint, {_SESSION_SCHEMA}, media_name string, onset_ms bigint, timely boolean, word bigint,
               bits bigint, gaze_bits bigint, first_sample_ms bigint, first_gaze_ms bigint"""


class OnsetGazeJob(FileStreamJob):
    """Tracks the latency from each video onset to the first sample and to the first valid gaze.

    Markers and samples are buffered in Spark's state store for ``max_delay_days``. Files must arrive in export
    order. A row exported after that delay, or before it was recorded, is not ``timely``. It bypasses the streaming
    join, so an incorrect clock cannot advance the watermark past all other rows, and is joined at read time
    instead. A timely marker is therefore matched to all its samples. Other markers also appear in the result,
    but only count the samples that bypassed the streaming join as well.
    """

    raw_table = "tracker_samples"
    columns = (
        "sample_seq",
        *onsets.SESSION_KEY,
        "media_name",
        "studio_event",
        *_TIME_COLUMNS,
        *_GAZE_COLUMNS,
    )

    def __init__(
        self, spark: SparkSession, folder: str, max_delay_days: int = MAX_DELAY_DAYS
    ) -> None:
        super().__init__(spark, folder)
        self._max_delay_days = max_delay_days
        self._table = MergeOnReadTable(
            spark,
            f"{folder}/table",
            _BITMAP_SCHEMA,
            lambda df: onsets.merge_bitmaps(df, "timely"),
        )
        self._overdue = MergeOnReadTable(
            spark, f"{folder}/overdue", _SAMPLE_SCHEMA, lambda df: df.distinct()
        )

    def start(
        self,
        input_dir: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        with state_on_disk(self.spark):
            return super().start(input_dir, files_per_batch, interval)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        log_df = derive(
            stream_df,
            timely=f"{_EXPORT_DELAY_DAYS_EXPR} BETWEEN -{_DELAY_MARGIN_DAYS} AND {self._max_delay_days}",
        )
        markers_df = onsets.select_start_markers(log_df, "timely")
        samples_df = onsets.project_samples(log_df.filter("timely"))
        watermark = f"{self._max_delay_days + 2 * _DELAY_MARGIN_DAYS} days"
        joined_df = onsets.join_markers_to_samples(
            markers_df.filter("timely"), samples_df, watermark=watermark
        )
        # Union the markers in directly: an outer join would emit unmatched ones only after the watermark, weeks later.
        return append(
            [joined_df, markers_df, onsets.project_samples(log_df.filter("NOT timely"))]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # The stateful join must run exactly once per attempt, even if the tables have already committed this batch.
        materialized_df = materialize(batch_df, f"{self.folder}/last_batch")
        self._overdue.add(batch_id, materialized_df.filter("marker_seq IS NULL"))
        self._table.add(
            batch_id,
            onsets.pairs_to_bitmaps(materialized_df.filter("marker_seq IS NOT NULL")),
        )

    def result(self) -> DataFrame:
        bitmaps_df = self._table.read()
        markers_df = bitmaps_df.filter("word IS NULL").select(
            *onsets.ONSET_COLUMNS, "timely"
        )
        late_bitmaps_df = onsets.pairs_to_bitmaps(
            onsets.join_markers_to_samples(markers_df, self._overdue.read())
        )
        return onsets.summarize_onsets(append([bitmaps_df, late_bitmaps_df]), "timely")
