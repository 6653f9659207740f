"""Area computation using the even-odd rule; supports overlapping members and invalid rings."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from wellfield.functions.segments import Segments, apply_arrow_kernel
from wellfield.model import DOUBLE


def common_area(*multipolygons: str) -> Column:
    """Return the intersection area of all arguments, or the area covered by a single argument."""
    return apply_arrow_kernel(_common_area, DOUBLE, *multipolygons)


def _common_area(*operands: pa.Array) -> pa.Array:
    """Compute each row's intersection area by trapezoidal decomposition.

    Each row is split into vertical strips in which no edge ends or crosses another. Within a strip
    the edges bound trapezoids, so the midline determines both which trapezoids are covered by all
    operands and their areas.
    """
    num_rows = len(operands[0])
    segment_sets = [Segments.of_multipolygons(operand) for operand in operands]
    xmin, xmax = _intersect_ranges(segment_sets, np.real, num_rows)
    ymin, ymax = _intersect_ranges(segment_sets, np.imag, num_rows)
    edges = Segments.joined(segment_sets)
    operand_ids = np.repeat(
        np.arange(len(segment_sets)), [len(segments.group) for segments in segment_sets]
    )
    in_x_range = (edges.start.real < xmax[edges.group]) & (
        edges.end.real > xmin[edges.group]
    )
    edges = edges.take(in_x_range)
    operand_ids = operand_ids[in_x_range]

    # Edges above or below the shared bounding box affect parity but need no strip boundaries.
    end_ys = edges.start.imag, edges.end.imag
    in_y_range = (np.maximum(*end_ys) >= ymin[edges.group]) & (
        np.minimum(*end_ys) <= ymax[edges.group]
    )
    boundaries = _find_strip_boundaries(edges.take(in_y_range), xmin, xmax)
    same_row = boundaries.real[1:] == boundaries.real[:-1]
    strips = boundaries[:-1][same_row]
    widths = np.diff(boundaries.imag)[same_row]
    # Measure heights from a vertex of the row: raw coordinates in the millions lose precision.
    y_origin = np.zeros(num_rows)
    area = np.zeros(num_rows)
    y_origin[edges.group] = edges.start.imag
    for edge, strip in edges.spanning(strips):
        start = edges.start[edge]
        delta = edges.end[edge] - edges.start[edge]
        x_offset = strips.imag[strip] - start.real + widths[strip] / 2
        height = (
            start.imag
            - y_origin[edges.group[edge]]
            + (x_offset / delta.real).clip(0, 1) * delta.imag
        )
        order = np.argsort(strip + 1j * height, kind="stable")
        edge = edge[order]
        strip = strip[order]
        height = height[order]
        lower_idx = np.flatnonzero(
            _is_covered_by_all(operand_ids[edge], edges.owner[edge], len(segment_sets))
        )
        trapezoid_areas = (height[lower_idx + 1] - height[lower_idx]) * widths[
            strip[lower_idx]
        ]
        area += np.bincount(edges.group[edge[lower_idx]], trapezoid_areas, num_rows)
    return pa.array(area)


def _is_covered_by_all(
    operand_ids: np.ndarray, polygon_ids: np.ndarray, operands: int
) -> np.ndarray:
    """Return whether all operands cover the region directly above each edge.

    Sorted bottom to top within a strip, a polygon's edges alternately enter and exit it.
    """
    covered = np.ones(len(operand_ids), bool)
    for operand_id in range(operands):
        edge_idx = np.flatnonzero(operand_ids == operand_id)
        edge_idx = edge_idx[np.argsort(polygon_ids[edge_idx], kind="stable")]
        depth_deltas = np.zeros(len(operand_ids), np.int32)
        depth_deltas[edge_idx[0::2]], depth_deltas[edge_idx[1::2]] = 1, -1
        covered &= np.cumsum(depth_deltas) > 0
    return covered


def _intersect_ranges(
    segment_sets: list[Segments], axis: Callable, num_rows: int
) -> tuple[np.ndarray, ...]:
    """Return the intersection of the operands' ranges along ``axis`` for each row."""
    mins = np.full((len(segment_sets), num_rows), np.inf)
    maxs = np.full((len(segment_sets), num_rows), -np.inf)
    for index, edges in enumerate(segment_sets):
        np.minimum.at(
            mins[index], edges.group, np.minimum(axis(edges.start), axis(edges.end))
        )
        np.maximum.at(
            maxs[index], edges.group, np.maximum(axis(edges.start), axis(edges.end))
        )
    return mins.max(axis=0), maxs.min(axis=0)


def _find_strip_boundaries(
    edges: Segments, xmin: np.ndarray, xmax: np.ndarray
) -> np.ndarray:
    """Return the sorted, distinct strip boundaries, encoded as ``row + x * 1j``.

    These are ``xmin``, ``xmax`` and the x of every edge endpoint and crossing between them.
    """
    i, j = edges.close_pairs()
    delta = edges.end - edges.start
    denominator = (delta[i].conj() * delta[j]).imag
    numerator = ((edges.start[j] - edges.start[i]).conj() * delta[j]).imag
    # Intersect the lines rather than the segments; extra boundaries do not affect the result.
    t = np.divide(
        numerator, denominator, out=np.zeros_like(denominator), where=denominator != 0
    ).clip(0, 1)
    crossings = edges.start.real[i] + t * delta.real[i]
    nonempty_rows = np.flatnonzero(xmin < xmax)
    row = np.concatenate(
        [nonempty_rows, nonempty_rows, edges.group, edges.group, edges.group[i]]
    )
    x = np.concatenate(
        [
            xmin[nonempty_rows],
            xmax[nonempty_rows],
            edges.start.real,
            edges.end.real,
            crossings,
        ]
    )
    boundaries = np.sort(row + 1j * x.clip(xmin[row], xmax[row]), kind="stable")
    return boundaries[np.diff(boundaries, prepend=-1) != 0]
