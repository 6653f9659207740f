"""Trim a polygon to the vertices needed within each grid cell."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.types import ArrayType

from wellfield.functions.predicates import intersects_box
from wellfield.functions.segments import (
    nest,
    pack_polygons,
    expand_ranges,
    unpack_polygons,
    apply_arrow_kernel,
)
from wellfield.model import BIGINT, BYTES, struct

# Spans over this many cells wide and high are pruned if the polygon does not intersect them. The
# cost of a sliver to an outlier vertex then scales with its length, not its bounding box area.
LARGE_SPAN_THRESHOLD = 8

_TILE_SCHEMA = struct(cx=BIGINT, cy=BIGINT, geometrie=BYTES)


def trim_to_cells(polygon: str, cell_size: str, *span: str) -> Column:
    """Return the polygon trimmed to each cell in ``span`` (first x, first y, last x, last y).

    A run of vertices outside one side of a cell is reduced to its two endpoints. The chord that
    replaces it also lies outside that side, so the geometry within the cell is preserved and no
    coordinate is modified. Cells that the polygon does not intersect may be omitted.
    """
    return apply_arrow_kernel(
        _trim_to_cells, ArrayType(_TILE_SCHEMA), polygon, cell_size, *span
    )


def _trim_to_cells(polygons: pa.Array, sizes: pa.Array, *span: pa.Array) -> pa.Array:
    """Bisect each span along its longer axis and trim to each half until single cells remain."""
    points, lengths = unpack_polygons(polygons)
    first, last = np.array(span, np.int64).reshape(2, 2, -1)
    row_idx = np.arange(len(polygons))
    tile_rows = []
    tiles = []
    while len(row_idx) or not tiles:
        is_single_cell = (first == last).all(axis=0)
        parts = pack_polygons(
            points[np.repeat(is_single_cell, lengths)], lengths[is_single_cell]
        )
        tiles.append(
            pa.StructArray.from_arrays(
                [*first[:, is_single_cell], parts], _TILE_SCHEMA.names
            )
        )
        tile_rows.append(row_idx[is_single_cell])

        to_split = ~is_single_cell
        is_large = (last - first).min(axis=0) >= LARGE_SPAN_THRESHOLD
        if is_large.any():
            box = (
                np.concatenate([first, last + 1])[:, is_large]
                * sizes.to_numpy()[row_idx[is_large]]
            )
            to_split[is_large] = intersects_box(
                pack_polygons(points[np.repeat(is_large, lengths)], lengths[is_large]),
                *box,
            )

        parent = np.repeat(np.flatnonzero(to_split), 2)
        row_idx = row_idx[parent]
        first = first[:, parent]
        last = last[:, parent]
        child = np.arange(len(parent))
        axis = (last - first).argmax(axis=0)
        is_upper = child % 2 == 1
        midpoint = (first[axis, child] + last[axis, child] + 1) // 2
        first[axis[is_upper], child[is_upper]] = midpoint[is_upper]
        last[axis[~is_upper], child[~is_upper]] = midpoint[~is_upper] - 1

        ends = np.cumsum(lengths)[parent]
        child_of_point, point_idx = expand_ranges(ends - lengths[parent], ends)
        split_coord = midpoint * sizes.to_numpy()[row_idx]
        offset = (
            points.view(float)[2 * point_idx + axis[child_of_point]]
            - split_coord[child_of_point]
        )
        is_outside = np.where(is_upper[child_of_point], offset < 0, offset > 0)
        keep = ~(is_outside & np.roll(is_outside, 1) & np.roll(is_outside, -1))
        points = points[point_idx[keep]]
        lengths = np.bincount(child_of_point[keep], minlength=len(child))

    row_idx = np.concatenate(tile_rows)
    sorted_tiles = pa.concat_arrays(tiles).take(np.argsort(row_idx, kind="stable"))
    return nest(sorted_tiles, np.bincount(row_idx, minlength=len(polygons)))
