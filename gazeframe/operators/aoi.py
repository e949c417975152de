"""Areas of interest (AOIs): validate hand-drawn boxes, resolve conflicts and hit-test gaze points.

Coordinates are in pixels, and y increases downward.
"""

from pyspark.sql import DataFrame

from gazeframe.functions.numbers import is_finite_sql, is_half_pixel
from gazeframe.functions.text import extract_name_field, recode
from gazeframe.operators.tables import derive, over, summarize

# Corners are numbered clockwise from the top left.
CORNER_COLUMNS = ("x1", "x2", "x3", "x4", "y1", "y2", "y3", "y4")
EDGE_COLUMNS = ("x_left", "x_right", "y_top", "y_bottom")
ROLES = ("target", "distractor")
_ERROR_FLAGS = ("bad_name", "bad_corners", "half_pixel")
_HAS_ERROR_SQL = " OR ".join(_ERROR_FLAGS)


def _parse_and_validate_boxes(boxes: DataFrame) -> DataFrame:
    """Parse '<language>_<role>_<object>_<condition>_<side>' and add a flag for each validation error."""
    corner_checks = [
        *map(is_finite_sql, CORNER_COLUMNS),
        "x1 = x4",
        "x2 = x3",
        "y1 = y2",
        "y3 = y4",
    ]
    return derive(
        derive(
            boxes,
            object=extract_name_field("aoi_name", 2),
            side=extract_name_field("aoi_name", 4),
        ),
        bad_name="side IS NULL OR side NOT IN ('L', 'R')",
        bad_corners=f"NOT ({' AND '.join(corner_checks)})",
        half_pixel=is_half_pixel(CORNER_COLUMNS),
    )


def find_invalid_boxes(boxes: DataFrame) -> DataFrame:
    """Return distinct boxes that lack a valid side, aren't axis-aligned rectangles or have half-pixel coordinates."""
    return (
        _parse_and_validate_boxes(boxes)
        .filter(_HAS_ERROR_SQL)
        .select("aoi_name", *CORNER_COLUMNS, *_ERROR_FLAGS)
        .distinct()
    )


def _flag_accepted_rectangles(boxes: DataFrame) -> DataFrame:
    """Return the distinct valid rectangles per object and side, with ``stands`` marking the accepted ones."""
    rectangles = (
        _parse_and_validate_boxes(boxes)
        .filter(f"NOT ({_HAS_ERROR_SQL})")
        .selectExpr("object", "side", "x1", "x2", "y1", "y3", "x2 - x1", "y3 - y1")
        .toDF("object", "side", *EDGE_COLUMNS, "width", "height")
        .repartition("object")
        .distinct()
    )
    with_counts = derive(
        rectangles,
        n_on_side=f"count(*) {over(['object', 'side'])}",
        n_that_wide=f"count(*) {over(['object', 'side', 'width'])}",
    )
    reference_width = f"max(IF(n_on_side = 1, width, NULL)) {over(['object'])}"
    return derive(
        with_counts,
        stands=f"n_on_side = 1 OR (n_that_wide = 1 AND width <=> {reference_width})",
    )


def resolve_boxes(boxes: DataFrame) -> DataFrame:
    """Resolve conflicting boxes to at most one rectangle per object and side.

    A picture has the same width on both sides. When boxes conflict, keep the one whose width matches
    the object's only rectangle on the other side, provided that exactly one matches.
    """
    accepted = _flag_accepted_rectangles(boxes).filter("stands")
    return accepted.select("object", "side", *EDGE_COLUMNS, "width", "height")


def find_unresolved_boxes(boxes: DataFrame) -> DataFrame:
    """Return the objects and sides with conflicting rectangles that ``resolve_boxes`` cannot resolve."""
    side_summary = summarize(
        _flag_accepted_rectangles(boxes),
        ["object", "side"],
        n_rectangles="count(*)",
        ok="bool_or(stands)",
    )
    return side_summary.filter("NOT ok").drop("ok")


def join_boxes(df: DataFrame, pairs: DataFrame, rectangles: DataFrame) -> DataFrame:
    """Add the distractor and the ``<role>_<edge>`` columns of both pictures' rectangles.

    ``df`` must have ``target`` and ``target_side``; the distractor is on the opposite side.
    """
    df = df.join(pairs, "target", "left")
    df = derive(df, distractor_side=recode("target_side", {"L": "R", "R": "L"}))
    edges = rectangles.select("object", "side", *EDGE_COLUMNS)
    for role in ROLES:
        role_edges = edges.toDF(
            role, f"{role}_side", *(f"{role}_{edge}" for edge in EDGE_COLUMNS)
        )
        df = df.join(role_edges, [role, f"{role}_side"], "left")
    return df


def flag_aoi_hits(df: DataFrame, x: str = "gaze_x", y: str = "gaze_y") -> DataFrame:
    """Add ``<role>_look``, which is true if the point lies strictly inside the box. NULL inputs give false."""
    hit_exprs = {
        f"{role}_look": f"""coalesce({x} > {role}_x_left AND {x} < {role}_x_right
                                 AND {y} > {role}_y_top AND {y} < {role}_y_bottom, false)"""
        for role in ROLES
    }
    return derive(df, **hit_exprs)


def add_best_aoi_match(df: DataFrame) -> DataFrame:
    """Add the best-matching ``aoi`` and its ``overlap`` to rectangles (``EDGE_COLUMNS``) joined with both AOI boxes.

    ``overlap`` is the intersection over union (IoU), and ties go to the target. If neither box intersects the
    rectangle, ``aoi`` is NULL and ``overlap`` is 0.
    """

    def iou_sql(role: str) -> str:
        width = f"greatest(least(x_right, {role}_x_right) - greatest(x_left, {role}_x_left), 0)"
        height = f"greatest(least(y_bottom, {role}_y_bottom) - greatest(y_top, {role}_y_top), 0)"
        areas = (
            f"({prefix}x_right - {prefix}x_left) * ({prefix}y_bottom - {prefix}y_top)"
            for prefix in ("", f"{role}_")
        )
        return f"coalesce(try_divide(nullif({width} * {height}, 0), {' + '.join(areas)} - {width} * {height}), 0D)"

    return derive(
        derive(df, **{f"_on_{role}": iou_sql(role) for role in ROLES}),
        aoi="CASE WHEN _on_distractor > _on_target THEN 'distractor' WHEN _on_target > 0 THEN 'target' END",
        overlap="greatest(_on_target, _on_distractor)",
    ).drop(*(f"_on_{role}" for role in ROLES))
