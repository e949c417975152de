"""Join each video's start marker to the samples that follow it.

Trial times are relative to the trial's first sample. If that sample lags behind the marker, the whole trial is
shifted; if gaze is detected only much later, the child was not watching when the video began.

The functions accept both batch and streaming DataFrames. The interval join is keyed by session and by a time slot
as wide as the interval, so a sample is compared only with nearby markers, regardless of session length. Streaming
state has a per-row cost, so the samples of a slot are packed into one row before the join.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazeframe.functions.numbers import floor_to
from gazeframe.operators.copies import BIT_MASK_SQL, WORD_INDEX_SQL
from gazeframe.operators.tables import derive, summarize
from gazeframe.operators.tracker import IS_SAMPLE, flag_trackloss

ONSET_SPAN_MS = 1000

SESSION_KEY = ("recording_name", "recording_start")
ONSET_COLUMNS = ("marker_seq", *SESSION_KEY, "media_name", "onset_ms")

# Watermarks require an absolute timestamp. An offset from the Unix epoch is independent of the session time zone.
_EVENT_TIME_TEMPLATE = (
    "timestamp_millis(1000 * bigint(recording_start - TIMESTAMP_NTZ '1970-01-01') + {})"
)

# A packed sample stores only these low bits of its sequence number, which fit in a smallint.
_LOW_BITS_MASK = 2**15 - 1


def select_start_markers(log: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the log's video start markers, with ``ONSET_COLUMNS`` and any ``extra_columns``."""
    markers = derive(
        log.filter("studio_event = 'MovieStart'"),
        marker_seq="sample_seq",
        onset_ms="recording_timestamp",
    )
    return markers.select(*ONSET_COLUMNS, *extra_columns)


def project_samples(log: DataFrame) -> DataFrame:
    """Select samples with only the columns ``join_markers_to_samples`` needs, to keep streaming state small."""
    return flag_trackloss(log.filter(IS_SAMPLE)).select(
        *SESSION_KEY, "sample_seq", "recording_timestamp", "trackloss"
    )


def _collect_within_batches(df: DataFrame, values: Sequence[str]) -> DataFrame:
    """Collect ``values`` into parallel arrays, grouping by the remaining columns within each Arrow batch.

    A streaming ``groupBy`` would delay each group until the watermark has passed it.
    """
    keys = [name for name in df.columns if name not in values]
    schema = df.select(
        *keys, *(F.array(name).alias(name) for name in values)
    ).schema.toNullable()

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = (
                pa.table(batch)
                .group_by(keys, use_threads=False)
                .aggregate([(name, "list") for name in values])
            )
            list_columns = (groups[f"{name}_list"] for name in values)
            yield from pa.table(
                [*groups.select(keys).columns, *list_columns], schema.names
            ).to_batches()

    return df.mapInArrow(aggregate_batches, schema)


def _pack_samples(samples: DataFrame, span_ms: int) -> DataFrame:
    """Pack ``project_samples`` output into a few rows per session and ``slot``, as offsets from per-row bases."""
    offsets = derive(samples, slot=floor_to("recording_timestamp", span_ms)).selectExpr(
        *SESSION_KEY,
        "slot",
        f"sample_seq & ~{_LOW_BITS_MASK}L AS base_seq",
        f"smallint(sample_seq & {_LOW_BITS_MASK}) AS seq_offset",
        "int(recording_timestamp - slot) AS ms_offset",
        "trackloss",
    )
    return _collect_within_batches(offsets, ["seq_offset", "ms_offset", "trackloss"])


def join_markers_to_samples(
    markers: DataFrame,
    samples: DataFrame,
    span_ms: int = ONSET_SPAN_MS,
    watermark: str | None = None,
) -> DataFrame:
    """Join each marker to its session's samples in the half-open interval ``[onset_ms, onset_ms + span_ms)``.

    On streams, a pair is emitted as soon as both rows have arrived, in either order. A row is evicted from state
    once it is behind the latest event time by more than ``watermark``, e.g. '30 days'.
    """
    slot = floor_to("onset_ms", span_ms)
    slotted_markers = derive(
        markers,
        slot=F.explode(F.array(slot, slot + span_ms)),
        moment=_EVENT_TIME_TEMPLATE.format("onset_ms"),
    )
    packed_samples = derive(
        _pack_samples(samples, span_ms),
        moment=_EVENT_TIME_TEMPLATE.format("slot + array_max(ms_offset)"),
    )
    if watermark:
        slotted_markers, packed_samples = (
            df.withWatermark("moment", watermark)
            for df in (slotted_markers, packed_samples)
        )
    key_condition = " AND ".join(f"m.{key} = s.{key}" for key in (*SESSION_KEY, "slot"))
    range_condition = f"s.moment >= m.moment AND s.moment < m.moment + INTERVAL {2 * span_ms} MILLISECONDS"
    joined_df = slotted_markers.alias("m").join(
        packed_samples.alias("s"), F.expr(f"{key_condition} AND {range_condition}")
    )
    unpack_sql = "inline(arrays_zip(seq_offset, ms_offset, trackloss))"
    pairs = derive(
        joined_df.selectExpr(
            *(f"m.{name}" for name in markers.columns), "s.slot", "base_seq", unpack_sql
        ),
        sample_seq="base_seq + seq_offset",
        recording_timestamp="slot + ms_offset",
    )
    span_condition = f"recording_timestamp >= onset_ms AND recording_timestamp < onset_ms + {span_ms}"
    return pairs.filter(span_condition).select(
        *markers.columns, *samples.drop(*SESSION_KEY).columns
    )


def pairs_to_bitmaps(pairs: DataFrame) -> DataFrame:
    """Convert marker-sample pairs to bitmap rows for ``merge_bitmaps``. Markers without a sample are retained."""
    lag_sql = "recording_timestamp - onset_ms"
    gaze_exprs = {
        "gaze_bits": f"IF(trackloss, 0L, {BIT_MASK_SQL})",
        "first_gaze_ms": f"IF(trackloss, NULL, {lag_sql})",
    }
    return derive(
        pairs,
        word=WORD_INDEX_SQL,
        bits=BIT_MASK_SQL,
        first_sample_ms=lag_sql,
        **gaze_exprs,
    )


def merge_bitmaps(bitmaps: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge bitmaps into one row per marker and block of 64 log positions. The merge is idempotent."""
    or_aggregates = {name: f"bit_or({name})" for name in ("bits", "gaze_bits")}
    min_aggregates = {
        name: f"min({name})" for name in ("first_sample_ms", "first_gaze_ms")
    }
    return summarize(
        bitmaps,
        [*ONSET_COLUMNS, *extra_keys, "word"],
        **or_aggregates,
        **min_aggregates,
    )


def summarize_onsets(bitmaps: DataFrame, *extra_keys: str) -> DataFrame:
    """Return ``n_samples`` and ``n_with_gaze`` per marker, with the latency in ms to the first of each, if any."""
    return summarize(
        merge_bitmaps(bitmaps, *extra_keys),
        [*ONSET_COLUMNS, *extra_keys],
        n_samples="coalesce(sum(bit_count(bits)), 0)",
        n_with_gaze="coalesce(sum(bit_count(gaze_bits)), 0)",
        first_sample_ms="min(first_sample_ms)",
        first_gaze_ms="min(first_gaze_ms)",
    )
