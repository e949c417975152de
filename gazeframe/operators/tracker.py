"""Convert an eye tracker log into numbered trials and classified gaze samples.

A trial is a run of consecutive log rows for the same video. To identify trials without sorting
every participant's rows, the log is scanned twice:

1. ``build_run_segments`` aggregates it map-side into *segments*: the part of a trial within one chunk
   of 256 log positions, with a bitmap of its samples.
2. ``index_trials`` numbers the trials. Like name corrections and lookups, this runs on the segments,
   of which there are about two hundred times fewer than rows.
3. ``get_trial_samples`` joins the rows to their segments by chunk, which avoids skew even if one participant
   or video dominates the log. An index too large to broadcast is first normalized into narrow lookup tables.
   If those are also too large, the rows are shuffled once, after filtering out markers and other videos.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazeframe.design import TRIAL_TYPES
from gazeframe.functions.numbers import finite_or_null
from gazeframe.functions.quoting import literal, sql_literals
from gazeframe.functions.text import extract_name_field, strip_patterns
from gazeframe.operators.aoi import flag_aoi_hits
from gazeframe.operators.copies import (
    BIT_MASK_SQL,
    POSITION_COLUMN,
    WORD_INDEX_SQL,
    deduplicate_for_join,
    has_duplicate_skew,
)
from gazeframe.operators.groups import (
    MaterializedTable,
    attach_group_stats,
    get_broadcast_threshold,
    repartition_if_large,
    lookup_join,
    measure,
    run_id,
)
from gazeframe.operators.tables import (
    append,
    derive,
    join_null_safe,
    over,
    patch_values,
    summarize,
)
from gazeframe.session import run_concurrently

# All other log rows are event markers, which have no measurements.
IS_SAMPLE = "studio_event IS NULL"

# The tracker rates each eye from 0 (certain) to 4 (not found).
MAX_VALIDITY = 1

# Videos are named '<target>_<language><trial type>_<side>.wmv'.
_VIDEO_EXTENSION_PATTERN = r"\.wmv\z"
_LANGUAGE_TAGS = ("Fr", "Eng")

_WORDS_PER_CHUNK = 4
_CHUNK_INDEX_SQL = f"shiftright({WORD_INDEX_SQL}, 2)"
_WORD_IN_CHUNK_SQL = f"int({WORD_INDEX_SQL} & {_WORDS_PER_CHUNK - 1})"
_SHOWING_KEY = ("recording_name", "media_name")
_SEGMENT_STATS = {
    "most_repeats": "max(n_delivered - n_samples)",
    "n_log_rows": "coalesce(sum(n_delivered), 0)",
}

# A segment is a wide row that one task sorts three times, so it counts as this many samples when sizing tasks.
_SEGMENT_WEIGHT = 16

# The segment-level and trial-level columns that each sample needs.
_BITMAP_COLUMNS = [f"bits_{word}" for word in range(_WORDS_PER_CHUNK)]
_HAS_DUPLICATES = "n_delivered > n_samples"
_SEGMENT_LEVEL_COLUMNS = (
    "chunk",
    "trial_id",
    f"{_HAS_DUPLICATES} AS has_copies",
    *(f"sample_bits[{word}] AS {name}" for word, name in enumerate(_BITMAP_COLUMNS)),
)
_TRIAL_LEVEL_COLUMNS = (
    "study_id",
    "trial_number",
    "trial_number_type",
    "trial_type",
    "target",
    "target_side",
    "trial_start",
)

TRIAL_COLUMNS = (
    "study_id",
    "trial_number",
    "trial_number_type",
    "recording_name",
    "media_name",
    "trial_type",
    "target",
    "target_side",
    "trial_start",
)
SAMPLE_COLUMNS = (
    "sample_seq",
    "study_id",
    "trial_number",
    "trial_number_type",
    "trial_type",
    "target",
    "target_side",
    "distractor",
    "time_from_zero",
    "gaze_x",
    "gaze_y",
    "pupil_left",
    "pupil_right",
    "trackloss",
    "target_look",
    "distractor_look",
    "study_language",
    "study_lang_dom",
)


def parse_recording_name(df: DataFrame) -> DataFrame:
    """Add the fields parsed from ``recording_name``, formatted as '<study>_<study_id>_<study_order>'."""
    return derive(
        df,
        study_id=extract_name_field("recording_name", 1),
        study_order=extract_name_field("recording_name", 2),
    )


def filter_experimental_videos(df: DataFrame, media_fixes: DataFrame) -> DataFrame:
    """Correct and parse ``media_name``, and drop fillers, attention getters and blank screens."""
    normalized = derive(
        parse_recording_name(df),
        media_name=strip_patterns("media_name", [_VIDEO_EXTENSION_PATTERN]),
    )
    parsed = derive(
        patch_values(normalized, media_fixes, "media_name", fixed="fixed_name"),
        target=extract_name_field("media_name", 0),
        trial_type=extract_name_field("media_name", 1),
        target_side=extract_name_field("media_name", 2),
    )
    cleaned = derive(parsed, trial_type=strip_patterns("trial_type", _LANGUAGE_TAGS))
    return cleaned.filter(f"trial_type IN ({sql_literals(TRIAL_TYPES)})")


def prefilter_samples(log: DataFrame, media_fixes: DataFrame) -> DataFrame:
    """Drop event markers and videos that cannot be experimental even after name correction and parsing.

    Parsing only deletes characters, so a name must contain a trial type as a subsequence or be in ``media_fixes``.
    """
    # Most rows contain their trial type verbatim, and a substring check is much cheaper than a regex match.
    contains_type = F.expr(
        " OR ".join(f"contains(media_name, {literal(name)})" for name in TRIAL_TYPES)
    )
    has_type_subsequence = F.col("media_name").rlike(
        "|".join(".*?".join(name) for name in TRIAL_TYPES)
    )
    names_to_fix = media_fixes.agg(F.collect_set("media_name")).scalar()
    has_fix = F.array_contains(
        names_to_fix, strip_patterns("media_name", [_VIDEO_EXTENSION_PATTERN])
    )
    return log.filter(IS_SAMPLE).filter(contains_type | has_type_subsequence | has_fix)


def _aggregate_segments(
    df: DataFrame, keys: Sequence[str], copies: str = "1"
) -> DataFrame:
    """Aggregate to one segment per chunk and ``keys``. Each input row represents ``copies`` raw log rows."""
    bitmap_exprs = (
        f"bit_or(IF({IS_SAMPLE} AND {_WORD_IN_CHUNK_SQL} = {word}, {BIT_MASK_SQL}, 0L))"
        for word in range(_WORDS_PER_CHUNK)
    )
    segments = summarize(
        df,
        ["chunk", *keys],
        first_seq=f"min({POSITION_COLUMN})",
        last_seq=f"max({POSITION_COLUMN})",
        first_ms=f"min(IF({IS_SAMPLE}, recording_timestamp, NULL))",
        last_ms=f"max(IF({IS_SAMPLE}, recording_timestamp, NULL))",
        sample_bits=f"array({', '.join(bitmap_exprs)})",
        n_delivered=f"sum(IF({IS_SAMPLE}, {copies}, 0))",
    )
    bit_count_exprs = (
        f"bit_count(sample_bits[{word}])" for word in range(_WORDS_PER_CHUNK)
    )
    return derive(segments, n_samples=" + ".join(bit_count_exprs))


def build_video_segments(log: DataFrame, media_fixes: DataFrame) -> DataFrame:
    """Build one segment per chunk, recording and experimental video, with the parsed video name."""
    return filter_experimental_videos(
        _aggregate_segments(derive(log, chunk=_CHUNK_INDEX_SQL), _SHOWING_KEY),
        media_fixes,
    )


def materialize_segments(
    segments: DataFrame, path: str | None = None
) -> MaterializedTable:
    """Materialize segments and record total ``n_log_rows`` and the maximum duplicates per segment (``most_repeats``)."""
    return measure(segments, path, **_SEGMENT_STATS)


def build_run_segments(log: DataFrame, media_fixes: DataFrame) -> MaterializedTable:
    """Build one segment per run of consecutive rows within each participant and chunk.

    Rows in a chunk with the same recording and video almost always form one run. The exception is an
    A, B, A sequence within a few seconds, detected by overlapping position ranges. Only those chunks
    are re-read and segmented row by row.
    """
    partition_keys = ["study_id", "chunk"]
    overlaps_previous = (
        f"first_seq < lag(last_seq) {over(partition_keys, ['first_seq'])}"
    )
    video_segments = derive(
        build_video_segments(log, media_fixes), tangled=overlaps_previous
    )
    segments = measure(video_segments, n_tangled="count_if(tangled)", **_SEGMENT_STATS)
    if not segments.facts["n_tangled"]:
        return segments
    interleaved_chunks = measure(
        segments.df.filter("tangled").select("chunk").distinct()
    ).as_lookup()
    interleaved_rows = derive(log, chunk=_CHUNK_INDEX_SQL).join(
        interleaved_chunks, "chunk", "left_semi"
    )
    dedup_keys = [
        "chunk",
        POSITION_COLUMN,
        *_SHOWING_KEY,
        "recording_timestamp",
        "studio_event",
    ]
    deduplicated = summarize(interleaved_rows, dedup_keys, n="count(*)")
    runs = run_id(
        filter_experimental_videos(deduplicated, media_fixes),
        partition_keys,
        [POSITION_COLUMN],
        _SHOWING_KEY,
        "run",
    )
    rebuilt = _aggregate_segments(
        runs,
        ["study_id", "run", *_SHOWING_KEY, "trial_type", "target", "target_side"],
        copies="n",
    )
    return materialize_segments(
        append(
            [
                segments.df.join(interleaved_chunks, "chunk", "left_anti"),
                rebuilt.drop("run"),
            ]
        )
    )


def index_trials(segments: MaterializedTable, roster: DataFrame) -> DataFrame:
    """Return the trial segments of the roster's participants, with trial-level and roster columns.

    ``trial_number`` counts a participant's runs, markers included, so a skipped video leaves a
    gap. ``trial_number_type`` counts, per trial type, only the trials that have samples.
    ``trial_start`` is the time of the trial's earliest sample, and ``trial_size`` is its sample count.
    ``trial_id`` is a log position that uniquely identifies the trial.
    """
    needs_split = segments.needs_splitting(["study_id"])
    salt_by = "chunk" if needs_split else None
    trial_type_keys = ["study_id", "trial_type"]
    n_rows = segments.n_rows * _SEGMENT_WEIGHT
    numbered = (
        lookup_join(segments.df, roster, ["study_id"], "inner", salt_by, n_rows)
        .transform(
            run_id,
            ["study_id"],
            ["first_seq"],
            _SHOWING_KEY,
            "number",
            needs_split,
            n_rows,
        )
        .filter("n_samples > 0")
        .transform(
            run_id,
            trial_type_keys,
            ["number", "first_seq"],
            ["number"],
            "ordinal",
            needs_split,
            n_rows,
        )
        .transform(
            attach_group_stats,
            [*trial_type_keys, "number"],
            salt_by,
            n_rows,
            trial_start="min(first_ms)",
            trial_size="sum(n_samples)",
            trial_id="min(first_seq)",
        )
        .transform(derive, trial_number="int(number)", trial_number_type="int(ordinal)")
        .drop("number", "ordinal", "tangled", "study_order")
    )
    # Repartition so downstream lookups run in balanced tasks, not in the task that sorts the largest participant.
    return repartition_if_large(numbered, ["chunk"], n_rows)


def list_trials(index: DataFrame) -> DataFrame:
    """Return one row per indexed trial, with its time range and sample count."""
    return summarize(
        index, TRIAL_COLUMNS, trial_end="max(last_ms)", n_samples="sum(n_samples)"
    )


def join_segments(
    log: DataFrame, segments: MaterializedTable, media_fixes: DataFrame
) -> DataFrame:
    """Inner-join the log's samples to their segments, adding the segment columns.

    Duplicate rows are preserved if the segments can be broadcast. Otherwise they are deduplicated,
    since the join's shuffle co-locates them anyway.
    """
    chunked_log = derive(log, chunk=_CHUNK_INDEX_SQL)
    if not segments.fits_broadcast:
        is_skewed = has_duplicate_skew(log, segments.facts.get("most_repeats"))
        chunked_log = deduplicate_for_join(
            prefilter_samples(chunked_log, media_fixes),
            "chunk",
            is_skewed,
            segments.facts.get("n_log_rows", 0),
        )
    return (
        chunked_log.drop(*set(segments.df.columns) - {"chunk"})
        .join(segments.as_lookup(), "chunk")
        .filter(f"{POSITION_COLUMN} >= first_seq AND {POSITION_COLUMN} <= last_seq")
        .filter(f"sample_bits[{_WORD_IN_CHUNK_SQL}] & {BIT_MASK_SQL} != 0")
    )


def _add_trial_time(samples: DataFrame, may_have_duplicates: bool) -> DataFrame:
    """Add ``time_from_zero``. If ``may_have_duplicates``, deduplicate, shuffling only the affected segments' rows."""
    with_time = derive(
        samples,
        time_from_zero="recording_timestamp - trial_start",
        pupil_left=finite_or_null("pupil_left"),
        pupil_right=finite_or_null("pupil_right"),
    )
    if not may_have_duplicates:
        return with_time
    # Duplicates share the same time; including it in the key lets time filters be pushed below the shuffle.
    return with_time.filter("NOT has_copies").union(
        with_time.filter("has_copies").dropDuplicates(
            [POSITION_COLUMN, "time_from_zero"]
        )
    )


def get_trial_samples(
    log: DataFrame, index: MaterializedTable, media_fixes: DataFrame
) -> DataFrame:
    """Return the deduplicated samples of the indexed trials, with segment columns and ``time_from_zero``."""
    samples = derive(join_segments(log, index, media_fixes), has_copies=_HAS_DUPLICATES)
    return _add_trial_time(
        samples, index.fits_broadcast and index.facts.get("most_repeats") != 0
    )


def get_trial_samples_by_broadcast(
    log: DataFrame,
    index: MaterializedTable,
    columns_by_key: Mapping[tuple[str, ...], Sequence[str]],
) -> DataFrame | None:
    """Like ``get_trial_samples``, but use only broadcast joins; return ``None`` if the lookups are too large.

    Handles an index about five times the broadcast threshold by normalizing it into separate tables: segment
    bitmaps, trial columns, and one dimension per ``columns_by_key`` entry, which maps keys to their dependent columns.
    """
    if 8 * (len(_SEGMENT_LEVEL_COLUMNS) + 1) * index.n_rows > get_broadcast_threshold(
        log.sparkSession
    ):
        return None
    columns_by_key = {("trial_id",): _TRIAL_LEVEL_COLUMNS, **columns_by_key}
    tables = [
        index.df.selectExpr(*_SEGMENT_LEVEL_COLUMNS),
        *(
            index.df.select(*keys, *columns_by_key[keys]).distinct()
            for keys in columns_by_key
        ),
    ]
    segments, *dimensions = run_concurrently(
        log.sparkSession, *(partial(measure, table) for table in tables)
    )
    if not all(lookup.fits_broadcast for lookup in (segments, *dimensions)):
        return None
    when_clauses = " ".join(
        f"WHEN {word} THEN {name}" for word, name in enumerate(_BITMAP_COLUMNS)
    )
    samples = derive(log, chunk=_CHUNK_INDEX_SQL).join(segments.as_lookup(), "chunk")
    samples = samples.filter(
        f"(CASE {_WORD_IN_CHUNK_SQL} {when_clauses} END) & {BIT_MASK_SQL} != 0"
    )
    for (keys, columns), dimension in zip(
        columns_by_key.items(), dimensions, strict=True
    ):
        samples = join_null_safe(
            samples.drop(*columns), dimension.as_lookup(), keys, "left"
        )
    return _add_trial_time(samples, index.facts.get("most_repeats") != 0)


def flag_trackloss(df: DataFrame, max_validity: int = MAX_VALIDITY) -> DataFrame:
    """Add finite gaze coordinates, and flag ``trackloss`` if either is missing or both eyes are rated invalid."""
    return derive(
        derive(
            df,
            gaze_x=finite_or_null("gaze_point_x_adc_spx"),
            gaze_y=finite_or_null("gaze_point_y_adc_spx"),
        ),
        trackloss=f"""gaze_x IS NULL OR gaze_y IS NULL OR coalesce(
            validity_left > {max_validity} AND validity_right > {max_validity}, false)""",
    )


def classify_samples(samples: DataFrame) -> DataFrame:
    """Flag trackloss and AOI hits on samples already joined to their AOI boxes."""
    return flag_aoi_hits(flag_trackloss(samples))
