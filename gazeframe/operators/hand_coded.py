"""Convert hand-coded video data from one wide line per trial to one gaze sample per frame.

Lines are selected using only their few metadata columns. The hundreds of frame columns are
read afterwards, and are pruned to the caller's time span.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from gazeframe.design import MIXED, SINGLE
from gazeframe.functions.quoting import sql_identifiers, sql_literals
from gazeframe.functions.text import extract_name_field, recode
from gazeframe.operators.groups import (
    MaterializedTable,
    repartition_by_row_count,
    lookup_join,
)
from gazeframe.operators.tables import derive, over, summarize
from gazeframe.sources.raw import parse_frame_times

# Frame codes entered by the coder: '.' marks a gaze shift and '-' a look away.
TARGET_CODE = "1"
DISTRACTOR_CODE = "0"
LOST_CODES = (".", "-")

_IS_HEADER = "sub_num <=> 'Sub Num'"
_IS_MALFUNCTION = "prescreen_notes <=> 'Equipment Malfunction'"

_METADATA_COLUMNS = (
    "line_no",
    "sub_num",
    "prescreen_notes",
    "order_name",
    "condition_name",
    "target_side",
    "target_image",
)
SAMPLE_COLUMNS = (
    "study_id",
    "trial_number",
    "time_from_noun",
    "line_no",
    "trial_number_type",
    "trial_type",
    "target",
    "trackloss",
    "target_look",
    "distractor_look",
    "study_language",
    "study_lang_dom",
)


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop the header lines that are repeated in the body of the export."""
    return lines.filter(f"NOT {_IS_HEADER}")


def drop_export_artifacts(lines: DataFrame) -> DataFrame:
    """Drop header lines and trials with an equipment malfunction. Lines with a blank note are kept."""
    return drop_headers(lines).filter(f"NOT {_IS_MALFUNCTION}")


def label_trial_type(lines: DataFrame) -> DataFrame:
    """Add ``trial_type``. The coding tool labels mixed sentences 'Switch'; any other condition maps to single."""
    return derive(
        lines, trial_type=recode("condition_name", {"Switch": MIXED}, default=SINGLE)
    )


def _join_trial_orders(lines: DataFrame, trial_orders: DataFrame) -> DataFrame:
    """Add each line's participant and target, and its ``trial_number`` if it matches a trial order."""
    with_join_keys = derive(
        label_trial_type(lines),
        study_id="sub_num",
        target="target_image",
        study_order=extract_name_field("order_name", 1),
    )
    return with_join_keys.join(
        trial_orders, ["study_order", "target", "target_side", "trial_type"], "left"
    )


def select_latest_codings(
    lines: DataFrame,
    roster: DataFrame,
    trial_orders: DataFrame,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one row per coded trial for participants in the roster, with the roster's columns.

    Trials coded more than once are deduplicated to the last line, identified by ``line_no``. The ``carry``
    columns are copied from that line.
    """
    valid_lines = drop_export_artifacts(lines.selectExpr(*_METADATA_COLUMNS, *carry))
    trials = summarize(
        _join_trial_orders(valid_lines, trial_orders).filter(
            "trial_number IS NOT NULL"
        ),
        ["study_id", "trial_number"],
        last=f"max(struct({sql_identifiers(['line_no', 'trial_type', 'target', *carry])}))",
    ).select("study_id", "trial_number", "last.*")
    # After deduplication, a participant has at most one row per trial number in the design.
    row_number_sql = (
        f"row_number() {over(['study_id', 'trial_type'], ['trial_number'])}"
    )
    return derive(trials.join(roster, "study_id"), trial_number_type=row_number_sql)


def label_line_outcomes(
    lines: DataFrame,
    roster: DataFrame,
    trial_orders: DataFrame,
    selected_codings: DataFrame,
) -> DataFrame:
    """Label each line as used if it is in ``selected_codings``, or with its first exclusion reason."""
    roster_ids = roster.selectExpr("study_id", "true AS listed")
    labeled = (
        _join_trial_orders(lines.selectExpr(*_METADATA_COLUMNS), trial_orders)
        .transform(lookup_join, roster_ids, ["study_id"], salt_by="line_no")
        .join(
            selected_codings.selectExpr("line_no", "true AS chosen"), "line_no", "left"
        )
        .transform(
            derive,
            fate=f"""CASE WHEN {_IS_HEADER} THEN 'header'
                          WHEN {_IS_MALFUNCTION} THEN 'equipment'
                          WHEN listed IS NULL THEN 'not_kept'
                          WHEN trial_number IS NULL THEN 'no_trial'
                          WHEN chosen IS NULL THEN 'superseded'
                          ELSE 'used' END""",
        )
    )
    trial_number_sql = (
        "IF(fate IN ('used', 'superseded'), trial_number, NULL) AS trial_number"
    )
    return labeled.selectExpr("line_no", "sub_num", trial_number_sql, "fate")


def unplaced_lines(
    lines: DataFrame, roster: DataFrame, trial_orders: DataFrame, split: bool = False
) -> DataFrame:
    """Return the roster participants' lines that match no trial order, with all their columns.

    Set ``split`` unless the roster can be broadcast: it salts the join to handle skewed participant IDs.
    """
    unmatched = _join_trial_orders(drop_export_artifacts(lines), trial_orders).filter(
        "trial_number IS NULL"
    )
    in_roster = lookup_join(
        unmatched, roster, ["study_id"], "left_semi", "line_no" if split else None
    )
    return in_roster.selectExpr(*lines.columns)


def pair_codings(
    lines: DataFrame, roster: DataFrame, trial_orders: DataFrame
) -> DataFrame:
    """Return one row per coded trial for participants in the roster, with its ``used_line`` and ``other_line``.

    ``other_line`` is the first line from another export, or NULL. Lines exported together count as one coding.
    """
    valid_lines = drop_export_artifacts(
        lines.selectExpr(*_METADATA_COLUMNS, "exported_at")
    )
    matched = _join_trial_orders(valid_lines, trial_orders).filter(
        "trial_number IS NOT NULL"
    )
    trial_keys = ["study_id", "trial_number"]
    codings = summarize(
        matched,
        [*trial_keys, "exported_at"],
        first_line="min(line_no)",
        last_line="max(line_no)",
    )
    used_lines = summarize(codings, trial_keys, used_line="max(last_line)").join(
        roster, "study_id", "left_semi"
    )
    return summarize(
        lookup_join(codings, used_lines, trial_keys, "inner", salt_by="first_line"),
        [*trial_keys, "used_line"],
        other_line="min(IF(last_line < used_line, first_line, NULL))",
    )


def compare_codings(lines: DataFrame, pairs: MaterializedTable) -> DataFrame:
    """For each recoded trial from ``pair_codings``, count the frames coded in both lines and those that agree.

    Both counts are also reported for movement frames, where an adjacent frame has a different code in either line.
    """
    frame_times = parse_frame_times(lines.columns)
    line_codes = lines.selectExpr(
        "line_no",
        f"{_codes_array_sql(sorted(frame_times, key=frame_times.get))} AS codes",
    )
    recoded = pairs.as_lookup().filter("other_line IS NOT NULL")
    paired_lines = recoded.selectExpr(
        "study_id", "used_line", "explode(array(used_line, other_line)) AS line_no"
    )
    paired_codes = summarize(
        line_codes.join(paired_lines, "line_no"),
        ["study_id", "used_line"],
        two="collect_list(codes)",
    )
    is_movement = " OR ".join(
        f"get(two[{k}], i {offset}) != two[{k}][i]"
        for k in (0, 1)
        for offset in ("- 1", "+ 1")
    )
    comparison_sql = f"transform(two[0], (code, i) -> struct(code = two[1][i] AS agrees, {is_movement} AS moves))"
    return summarize(
        paired_codes.selectExpr(
            "study_id", "used_line", f"inline({comparison_sql})"
        ).filter("agrees IS NOT NULL"),
        ["study_id", "used_line"],
        n_frames="count(*)",
        n_agreeing="count_if(agrees)",
        n_movement="count_if(moves)",
        n_movement_agreeing="count_if(moves AND agrees)",
    )


def _get_frames_in_span(
    lines: DataFrame, span: tuple[int, int] | None
) -> dict[str, int]:
    start, end = span or (-math.inf, math.inf)
    return {
        name: time
        for name, time in parse_frame_times(lines.columns).items()
        if start <= time < end
    }


def _codes_array_sql(frame_columns: Iterable[str]) -> str:
    return f"CAST(array({sql_identifiers(frame_columns)}) AS array<string>)"


def count_frames(
    lines: DataFrame, span: tuple[int, int] | None, trials: MaterializedTable
) -> int:
    """Return the number of rows that ``unpivot_frames`` produces for ``trials``."""
    return trials.n_rows * len(_get_frames_in_span(lines, span))


def unpivot_frames(
    lines: DataFrame,
    span: tuple[int, int] | None = None,
    trials: MaterializedTable | None = None,
) -> DataFrame:
    """Unpivot to one row per line and frame, with the frame's ``time_from_noun`` and ``code``.

    ``span`` filters frames to the half-open interval [start, end). If ``trials`` is given,
    only the lines that match it on ``line_no`` are unpivoted, and its columns replace their metadata.
    """
    frame_times = _get_frames_in_span(lines, span)
    non_frame_columns = (
        f"* EXCEPT ({sql_identifiers(parse_frame_times(lines.columns))})"
    )
    packed = lines.selectExpr(
        non_frame_columns, f"{_codes_array_sql(frame_times)} AS codes"
    )
    if trials is not None:
        packed = packed.select("line_no", "codes")
        if trials.fits_broadcast:
            # An input this small is read by one or two tasks, so repartition to use all cores for the explode.
            packed = packed.join(trials.as_lookup(), "line_no")
            packed = packed.repartition(
                lines.sparkSession.sparkContext.defaultParallelism, "line_no"
            )
        else:
            packed = repartition_by_row_count(
                packed, ["line_no"], count_frames(lines, span, trials)
            ).join(trials.as_lookup(), "line_no")
    frames = packed.selectExpr("* EXCEPT (codes)", "posexplode(codes) AS (frame, code)")
    times_sql = f"CAST(array({sql_literals(frame_times.values())}) AS array<bigint>)"
    return derive(frames, time_from_noun=f"{times_sql}[frame]").drop("frame")


def count_codes(lines: DataFrame, span: tuple[int, int] | None = None) -> DataFrame:
    """Add per-line counts of the missing, target, distractor and other frame codes in ``span``."""
    frames = _get_frames_in_span(lines, span)
    filtered_arrays = {
        "n_missing": "array_compact(_codes)",
        "n_target": f"array_remove(_codes, '{TARGET_CODE}')",
        "n_distractor": f"array_remove(_codes, '{DISTRACTOR_CODE}')",
    }
    counts = {
        name: f"size(_codes) - size({remaining})"
        for name, remaining in filtered_arrays.items()
    }
    with_counts = derive(
        lines.selectExpr("*", f"{_codes_array_sql(frames)} AS _codes"), **counts
    ).drop("_codes")
    return derive(with_counts, n_other=" - ".join([str(len(frames)), *counts]))


def decode_looks(frames: DataFrame) -> DataFrame:
    """Convert each frame's ``code`` to boolean flags. An unknown code is neither a look nor trackloss."""
    return derive(
        frames,
        trackloss=f"code IS NULL OR code IN ({sql_literals(LOST_CODES)})",
        target_look=f"code <=> '{TARGET_CODE}'",
        distractor_look=f"code <=> '{DISTRACTOR_CODE}'",
    ).drop("code")
