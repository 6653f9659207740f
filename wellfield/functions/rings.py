"""Ring validation, orientation and simplification."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, when
from pyspark.sql.types import ArrayType

from wellfield.functions.geometry import is_present
from wellfield.functions.segments import (
    Segments,
    scale_to_integers,
    distance_to_edge,
    nest,
    expand_ranges,
    to_complex,
    unnest,
    apply_arrow_kernel,
)
from wellfield.model import BOOLEAN, INT, POLYGON

MIN_RING_POINTS = 4


def find_structural_error(rings: str) -> str:
    """Return SQL for the first validation error detectable without comparing edges, or null."""
    return f"""
        CASE WHEN NOT {is_present(rings)} THEN 'missing'
             WHEN exists({rings}, ring -> size(ring) < {MIN_RING_POINTS}) THEN 'too_few_points'
             WHEN exists({rings}, ring -> ring[0] != ring[size(ring) - 1]) THEN 'not_closed' END"""


def fault(rings: str) -> Column:
    """Return the first validation error, or null if the rings are valid.

    Errors are checked in order: missing, too_few_points, not_closed, self_crossing. A ring is
    self-crossing if it has fewer than three edges, or two edges share more than their connecting
    vertex, which includes spikes and self-touches. Rings are not compared with each other.
    """
    self_intersects = apply_arrow_kernel(
        _cross_themselves, BOOLEAN, f"if({is_present(rings)}, {rings}, NULL)"
    )
    return coalesce(
        expr(find_structural_error(rings)), when(self_intersects, "self_crossing")
    )


def _cross_themselves(polygons: pa.Array) -> pa.Array:
    rings, row_of_ring = unnest(polygons)
    edges = Segments.of_polygons(polygons)
    edges = edges._replace(group=edges.owner).take(edges.start != edges.end)
    edge_count = np.bincount(edges.group, minlength=len(rings))

    i, j = edges.close_pairs()
    a, b, c, d = edges.sides(i, j)
    ring, index_gap = edges.group[i], abs(i - j)
    is_adjacent = (index_gap == 1) | (index_gap == edge_count[ring] - 1)
    is_forward = edges.start < edges.end
    is_spike = (a == 0) & (b == 0) & (is_forward[i] != is_forward[j])
    intersects = np.where(is_adjacent, is_spike, (a * b <= 0) & (c * d <= 0))

    is_invalid = np.zeros(len(polygons), bool)
    is_invalid[row_of_ring[edge_count < 3]] = True
    is_invalid[row_of_ring[ring[intersects]]] = True
    return pa.array(is_invalid)


def turns(polygon: str) -> Column:
    """Return the exact sign of each ring's shoelace area: 1 if the ring is counter-clockwise."""
    return apply_arrow_kernel(
        _turns, ArrayType(INT), f"if({is_present(polygon)}, {polygon}, NULL)"
    )


def _turns(polygons: pa.Array) -> pa.Array:
    """Return each ring's area sign, using integers for sums within the rounding error bound."""
    rings, row_of_ring = unnest(polygons)
    _, ring, start, end = Segments.of_polygons(polygons)
    terms = (start.real - end.real) * (start.imag + end.imag)
    area, abs_sum, count = (
        np.bincount(ring, weights, len(rings)) for weights in (terms, abs(terms), None)
    )
    needs_exact = ~(abs(area) > (count + 4) * np.finfo(float).eps * abs_sum)
    ((px, py), (qx, qy)), _ = scale_to_integers(
        start[needs_exact[ring]], end[needs_exact[ring]]
    )
    exact_area = np.zeros(len(rings), object)
    np.add.at(exact_area, ring[needs_exact[ring]], (px - qx) * (py + qy))
    signs = np.where(needs_exact, np.sign(exact_area), np.sign(area)).astype(np.int32)
    return nest(pa.array(signs), np.bincount(row_of_ring, minlength=len(polygons)))


def simplify_polygon(polygon: str, tolerance: float) -> Column:
    """Simplify each ring with Douglas-Peucker, keeping its endpoints and at least four points."""

    def simplify(polygons: pa.Array) -> pa.Array:
        rings, row_of_ring = unnest(polygons)
        points, ring_of_point = unnest(rings)
        keep = _douglas_peucker(to_complex(points), ring_of_point, tolerance)
        simplified = nest(
            points.filter(keep), np.bincount(ring_of_point[keep], minlength=len(rings))
        )
        return nest(simplified, np.bincount(row_of_ring, minlength=len(polygons)))

    return apply_arrow_kernel(simplify, POLYGON, polygon)


def _douglas_peucker(
    points: np.ndarray, ring: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the points to keep.

    Splits the chords of all rings at their farthest points, one recursion level at a time.
    """
    first = np.flatnonzero(np.diff(ring, prepend=-1))
    last = np.flatnonzero(np.diff(ring, append=-1))
    keep = np.zeros(len(points), bool)
    keep[first] = keep[last] = True
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        chord, interior_idx = expand_ranges(first + 1, last)
        distance = distance_to_edge(
            points[interior_idx], points[first[chord]], points[last[chord]]
        )
        chord_starts = np.flatnonzero(np.diff(chord, prepend=-1))
        max_distance = np.maximum.reduceat(distance, chord_starts)
        idx_at_max = np.where(distance < max_distance[chord], len(points), interior_idx)
        farthest = np.minimum.reduceat(idx_at_max, chord_starts)

        should_split = max_distance > tolerance
        keep[farthest[should_split]] = True
        too_few_points = np.bincount(ring[keep])[ring[first]] < MIN_RING_POINTS
        candidates = np.flatnonzero(too_few_points & ~should_split)
        candidates = candidates[np.argsort(-max_distance[candidates], kind="stable")]
        should_split[
            candidates[np.unique(ring[first[candidates]], return_index=True)[1]]
        ] = True
        keep[farthest[should_split]] = True

        first = np.concatenate([first[should_split], farthest[should_split]])
        last = np.concatenate([farthest[should_split], last[should_split]])
    return keep
