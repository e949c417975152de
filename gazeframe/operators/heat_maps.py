"""Gaze heat maps and hot region detection.

Samples are counted per cell map-side, so only counts are shuffled. Each display then has at most
one row per grid cell, regardless of its sample count, and a single task blurs and labels that grid.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from gazeframe.operators.tables import derive, over, summarize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class ScreenGrid:
    """A screen, measured in pixels, divided into square cells that include their left and top edges.

    Sample counts are smoothed with a Gaussian kernel whose standard deviation is ``blur_cells``.
    """

    width: int = 1920
    height: int = 1200
    cell_size: int = 20
    blur_cells: float = 2.0

    def __post_init__(self) -> None:
        if (
            self.cell_size < 1
            or self.width % self.cell_size
            or self.height % self.cell_size
        ):
            raise ValueError("the screen must be a whole number of cells wide and high")

    @property
    def shape(self) -> tuple[int, int]:
        return self.height // self.cell_size, self.width // self.cell_size

    def blur(self, counts: np.ndarray) -> np.ndarray:
        """Smooth a grid of counts with a separable, untruncated Gaussian kernel."""
        axis_coords = (np.arange(length) / self.blur_cells for length in self.shape)
        y_kernel, x_kernel = (
            np.exp(-np.subtract.outer(coords, coords) ** 2 / 2)
            for coords in axis_coords
        )
        return y_kernel @ counts @ x_kernel


def label_regions(is_hot: np.ndarray) -> np.ndarray:
    """Label 4-connected components of hot cells from 1, in row-major order of their first cells; 0 elsewhere."""
    labels = np.zeros(is_hot.shape, np.int32)
    n_regions = 0
    hot_cells = [tuple(cell) for cell in np.argwhere(is_hot).tolist()]
    unvisited = set(hot_cells)
    for start in hot_cells:
        frontier = {start} & unvisited
        n_regions += len(frontier)
        while frontier:
            unvisited -= frontier
            labels[tuple(zip(*frontier, strict=True))] = n_regions
            frontier = unvisited & {
                cell
                for y, x in frontier
                for cell in ((y - 1, x), (y + 1, x), (y, x - 1), (y, x + 1))
            }
    return labels


def build_heat_maps(
    samples: DataFrame,
    keys: Sequence[str],
    grid: ScreenGrid = ScreenGrid(),
    x: str = "gaze_x",
    y: str = "gaze_y",
) -> DataFrame:
    """Return one row per display and cell (``cell_row``, ``cell_column``), with ``n_samples``, ``heat`` and ``region``.

    A display is a distinct value of ``keys``, including NULL, with at least one on-screen sample. A cell is hot
    if its heat exceeds the display's mean; other cells have a NULL region.
    """
    on_screen = samples.filter(
        f"{x} >= 0 AND {x} < {grid.width} AND {y} >= 0 AND {y} < {grid.height}"
    )
    binned = on_screen.selectExpr(
        *keys,
        f"int({y} / {grid.cell_size}) AS cell_row",
        f"int({x} / {grid.cell_size}) AS cell_column",
    )
    cells = summarize(binned, binned.columns, n_samples="count(*)")
    schema = cells.selectExpr(
        "*", "double(NULL) AS heat", "int(NULL) AS region"
    ).schema.toNullable()

    def compute_heat_map(display: pa.Table) -> pa.Table:
        counts = np.zeros(grid.shape, np.int64)
        counts[display["cell_row"].to_numpy(), display["cell_column"].to_numpy()] = (
            display["n_samples"].to_numpy()
        )
        heat = grid.blur(counts)
        regions = label_regions(heat > heat.mean()).ravel()
        key_columns = (
            display.select(list(keys)).take(np.zeros(counts.size, int)).columns
        )
        cell_indices = np.indices(grid.shape, np.int32).reshape(2, -1)
        value_columns = [
            counts.ravel(),
            heat.ravel(),
            pa.array(regions, mask=regions == 0),
        ]
        return pa.table([*key_columns, *cell_indices, *value_columns], schema.names)

    return cells.groupBy(*keys).applyInArrow(compute_heat_map, schema)


def summarize_hot_regions(
    heat_maps: DataFrame, keys: Sequence[str], grid: ScreenGrid = ScreenGrid()
) -> DataFrame:
    """Return the pixel bounding box, sample count and heat share per display and ``region`` of ``build_heat_maps``."""
    cell_size = grid.cell_size
    regions = summarize(
        heat_maps,
        [*keys, "region"],
        x_left=f"min(cell_column) * {cell_size}",
        x_right=f"(max(cell_column) + 1) * {cell_size}",
        y_top=f"min(cell_row) * {cell_size}",
        y_bottom=f"(max(cell_row) + 1) * {cell_size}",
        n_samples="sum(n_samples)",
        heat="sum(heat)",
    )
    shares = derive(regions, heat_share=f"heat / sum(heat) {over(keys)}")
    return shares.filter("region IS NOT NULL").drop("heat")
