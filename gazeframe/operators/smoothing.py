"""Smooth time courses by local linear regression."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gazeframe.operators.tables import derive, summarize

GRID_STEP_MS = 50
BANDWIDTH_MS = 250


def smooth_curve(
    df: DataFrame,
    x: str,
    y: str,
    by: Sequence[str] = (),
    step: int = GRID_STEP_MS,
    bandwidth: int = BANDWIDTH_MS,
) -> DataFrame:
    """Fit a tricube-weighted local regression at every multiple of ``step``; ``x`` must be an integer column.

    Returns one row per group and ``grid`` point whose neighbours (rows closer than ``bandwidth``) have
    at least two distinct x values. ``fit`` is the fitted value, ``n`` counts the neighbours and
    ``nearest`` is the distance to the closest one.

    Rows are pre-aggregated by x, then exploded to the few grid points within the bandwidth,
    so groups of any size are smoothed using only aggregations.
    """
    points = df.selectExpr(*by, f"{x} AS _x", f"{y} AS _y").dropna(subset=["_x", "_y"])
    sums_by_x = summarize(points, [*by, "_x"], copies="count(*)", total="sum(_y)")
    grid_indices = f"sequence(floor((_x - {bandwidth}) / {step}) + 1, floor((_x + {bandwidth}) / {step}))"
    neighbours = (
        derive(sums_by_x, steps=f"explode({grid_indices})")
        .transform(derive, grid=f"steps * {step}", u=f"_x - steps * {step}")
        .filter(f"abs(u) < {bandwidth}")
        .transform(derive, closeness=f"1 - abs(u * u * u) / {bandwidth**3}")
        .transform(derive, w="closeness * closeness * closeness")
    )
    moments = summarize(
        neighbours,
        [*by, "grid"],
        n="sum(copies)",
        nearest="min(abs(u))",
        varies="min(u) < max(u)",
        s0="sum(w * copies)",
        s1="sum(w * copies * u)",
        s2="sum(w * copies * u * u)",
        t0="sum(w * total)",
        t1="sum(w * total * u)",
    )
    fit_sql = "try_divide(s2 * t0 - s1 * t1, s0 * s2 - s1 * s1) AS fit"
    return moments.filter("varies").selectExpr(*by, "grid", "n", "nearest", fit_sql)
