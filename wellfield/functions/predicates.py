"""Spatial predicates and distances between polygons.

A polygon covers its boundary and its interior under the even-odd rule, so holes are excluded and
invalid rings need no special handling. Two polygons intersect if they cover a common point, which
includes touching.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from wellfield.functions.segments import (
    Segments,
    distance_to_edge,
    split_into_batches,
    pack_polygons,
    expand_ranges,
    orientation,
    apply_arrow_kernel,
)
from wellfield.model import BOOLEAN, DOUBLE


def intersects_in_window(a: str, b: str, window: Sequence[str]) -> Column:
    """Return whether an intersection of polygons ``a`` and ``b`` is detected in ``window``.

    Polygons intersect if and only if two edges intersect or a ring of one starts inside the other.
    Only edges and ring start points that reach the window (xmin, ymin, xmax, ymax) are tested, so
    both polygons may be trimmed to it.
    """
    return apply_arrow_kernel(_meet_within, BOOLEAN, a, b, *window)


def distance(a: str, b: str) -> Column:
    """Return the minimum distance between two polygons, or 0 if they intersect."""
    return apply_arrow_kernel(_distance, DOUBLE, a, b)


def intersects_box(polygons: pa.Array, *box: np.ndarray) -> np.ndarray:
    """Return whether each polygon in a batch intersects its box (xmin, ymin, xmax, ymax)."""
    xmin, ymin, xmax, ymax = box
    corners = [xmin + 1j * ymin, xmax + 1j * ymin, xmax + 1j * ymax, xmin + 1j * ymax]
    ring = np.column_stack([*corners, np.full(len(xmin), np.nan)])
    return np.asarray(
        _meet_within(polygons, pack_polygons(ring.ravel(), np.full(len(xmin), 5)), *box)
    )


def _meet_within(a: pa.Array, b: pa.Array, *window: pa.Array) -> pa.Array:
    edge_sets = [Segments.of_polygons(a), Segments.of_polygons(b)]
    intersects = np.zeros(len(a), bool)
    for source_edges, target_edges in (edge_sets, edge_sets[::-1]):
        ring_starts = source_edges.take(
            np.flatnonzero(np.diff(source_edges.owner, prepend=-1))
        )
        ring_starts = _filter_edges_by_window(
            ring_starts._replace(end=ring_starts.start), window, ~intersects
        )
        intersects[ring_starts.group[_is_inside(ring_starts, target_edges)]] = True

    edges_a = _filter_edges_by_window(edge_sets[0], window, ~intersects)
    edges_b = _filter_edges_by_window(
        edge_sets[1], window, np.isin(np.arange(len(a)), edges_a.group)
    )
    edges = Segments.joined([edges_a, edges_b])
    i, j = edges.close_pairs()
    is_cross_polygon = (i < len(edges_a.group)) != (j < len(edges_a.group))
    i, j = i[is_cross_polygon], j[is_cross_polygon]
    p, q, r, s = edges.sides(i, j)
    intersects[edges.group[i[(p * q <= 0) & (r * s <= 0)]]] = True
    return pa.array(intersects)


def _filter_edges_by_window(
    edges: Segments, window: Sequence[pa.Array], group_mask: np.ndarray
) -> Segments:
    """Return the edges of the selected groups whose bounding boxes intersect the group's window."""
    xmin, ymin, xmax, ymax = map(np.asarray, window)
    edges = edges.take(np.flatnonzero(group_mask[edges.group]))
    for axis, low, high in ((np.real, xmin, xmax), (np.imag, ymin, ymax)):
        coords = axis(edges.start), axis(edges.end)
        overlaps = (np.maximum(*coords) >= low[edges.group]) & (
            np.minimum(*coords) <= high[edges.group]
        )
        edges = edges.take(np.flatnonzero(overlaps))
    return edges


def _is_inside(probes: Segments, edges: Segments) -> np.ndarray:
    """Run a point-in-polygon test on the start point of each probe.

    A point is inside if a downward ray crosses an odd number of its group's edges.
    """
    crossings = np.zeros(len(probes.group), int)
    for probe, edge in _iter_vertex_edge_pairs(probes, edges):
        x = probes.start.real[probe]
        starts_left = edges.start.real[edge] <= x
        spanning_idx = np.flatnonzero(starts_left != (edges.end.real[edge] <= x))
        probe = probe[spanning_idx]
        edge = edge[spanning_idx]
        on_left = (
            orientation(edges.start[edge], edges.end[edge], probes.start[probe]) > 0
        )
        crossings += np.bincount(
            probe[on_left == starts_left[spanning_idx]], minlength=len(crossings)
        )
    return crossings % 2 == 1


def _distance(a: pa.Array, b: pa.Array) -> pa.Array:
    """Return the minimum vertex-to-edge distance for disjoint polygons, and 0 otherwise."""
    min_dist = np.full(len(a), np.inf)
    intersects = _meet_within(a, b, -min_dist, -min_dist, min_dist, min_dist).to_numpy(
        zero_copy_only=False
    )
    edge_sets = [
        edges.take(~intersects[edges.group])
        for edges in map(Segments.of_polygons, (a, b))
    ]
    for vertices, edges in (edge_sets, edge_sets[::-1]):
        for vertex, edge in _iter_vertex_edge_pairs(vertices, edges):
            distances = distance_to_edge(
                vertices.start[vertex], edges.start[edge], edges.end[edge]
            )
            np.minimum.at(min_dist, vertices.group[vertex], distances)
    return pa.array(np.where(intersects, 0.0, min_dist))


def _iter_vertex_edge_pairs(
    vertices: Segments, edges: Segments
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all (vertex, edge) index pairs within each group, in batches of bounded size."""
    first, stop = (
        np.searchsorted(edges.group, vertices.group, side) for side in ("left", "right")
    )
    for batch in split_into_batches(stop - first):
        vertex, edge = expand_ranges(first[batch], stop[batch])
        yield batch[vertex], edge
