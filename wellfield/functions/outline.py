"""Polygon overlay kernels that turn the polygons of one grid cell into valid pieces.

`wellfield.operators.overlay` partitions the polygons by cell and merges the resulting pieces.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.types import ArrayType

from wellfield.functions.segments import (
    Segments,
    split_into_batches,
    nest,
    pack_polygons,
    expand_ranges,
    run_bounds,
    orientation,
    to_complex,
    to_points,
    unnest,
    unpack_polygons,
    apply_arrow_kernel,
)
from wellfield.model import BIGINT, BYTES, MULTIPOLYGON, POLYGON, struct

# Coordinates are rounded to this many bits, which is a few nanometres in map units.
PRECISION = 50

_UNCOVERED = np.iinfo(np.int64).max


def unary_union(multipolygon: str) -> Column:
    """Return the union of all members as polygons with simple rings and no shared edges.

    Members may overlap or self-intersect. Exterior rings of the result are counter-clockwise.
    Zero-area parts are dropped.
    """
    ranked_polygons = (
        f"transform({multipolygon}, member -> struct(0L AS rank, member AS geometrie))"
    )
    return overlay_by_rank(ranked_polygons)["geometrie"]


def overlay_by_rank(
    ranked_polygons: str, window: str | None = None, packed: bool = False
) -> Column:
    """Overlay an array of ``(rank, geometrie)``, assigning overlaps to the lowest rank.

    The result has the same structure, with the area of each rank dissolved as in `unary_union`.
    It is clipped to the polygon ``window`` if one is given.
    """

    def visible_pieces(rows: pa.Array, *windows: pa.Array) -> pa.Array:
        ranks, polygons, row_idx = _compute_overlay(rows, *windows)
        polygons = pack_polygons(*unpack_polygons(polygons)) if packed else polygons
        pieces = pa.StructArray.from_arrays(
            [pa.array(ranks), polygons], ["rank", "geometrie"]
        )
        return nest(pieces, np.bincount(row_idx, minlength=len(rows)))

    piece_schema = struct(rank=BIGINT, geometrie=BYTES if packed else POLYGON)
    return apply_arrow_kernel(
        visible_pieces,
        ArrayType(piece_schema),
        ranked_polygons,
        *filter(None, [window]),
    )


def polygonise(edges: str) -> Column:
    """Build the polygons to the left of an array of directed edges ``(p, q)``.

    The edges must intersect only at their endpoints.
    """

    def polygonise_edges(rows: pa.Array) -> pa.Array:
        flat_edges, row_idx = unnest(rows)
        polygons, row_idx = _build_polygons(
            Segments(row_idx, row_idx, *map(to_complex, flat_edges.flatten()))
        )
        return nest(polygons, np.bincount(row_idx, minlength=len(rows)))

    return apply_arrow_kernel(polygonise_edges, MULTIPOLYGON, edges)


def _compute_overlay(rows: pa.Array, windows: pa.Array | None = None) -> tuple:
    """Return the rank, polygon and row index of each overlay piece."""
    ranks, polygons = rows.flatten().flatten()
    ranks = ranks.to_numpy()
    counts = rows.value_lengths().fill_null(0).to_numpy()
    edges = Segments.of_multipolygons(nest(polygons, counts))
    if windows is not None:
        window_edges = Segments.of_polygons(windows)
        edges = Segments.joined(
            [edges, window_edges._replace(owner=window_edges.group + len(ranks))]
        )
    edges = _snap_round(edges, len(rows))

    edges = edges.take(np.lexsort([edges.end, edges.start, edges.group]))
    is_first = _differs_from_previous(edges.group, edges.start, edges.end)
    distinct_edges = edges.take(is_first)
    on_right = _find_covering_owners(distinct_edges, edges)
    # Crossing an edge enters or exits every polygon that shares it.
    on_left = _find_odd_count_pairs(
        *np.concatenate([on_right, [np.cumsum(is_first) - 1, edges.owner]], axis=1)
    )
    left_rank, right_rank = np.full((2, len(distinct_edges.group)), _UNCOVERED)
    for min_rank, (edge, owner) in ((left_rank, on_left), (right_rank, on_right)):
        is_window = owner >= len(ranks)
        np.minimum.at(min_rank, edge[~is_window], ranks[owner[~is_window]])
        if windows is not None:
            min_rank[np.bincount(edge[is_window], minlength=len(min_rank)) == 0] = (
                _UNCOVERED
            )

    row_idx, _, start, end = distinct_edges
    half_edges = Segments.joined(
        [
            Segments(row_idx, left_rank, start, end),
            Segments(row_idx, right_rank, end, start),
        ]
    )
    boundary = half_edges.take(
        np.tile(left_rank != right_rank, 2) & (half_edges.owner != _UNCOVERED)
    )
    boundary = boundary.take(np.lexsort([boundary.owner, boundary.group]))
    is_first = _differs_from_previous(boundary.group, boundary.owner)
    polygons, region = _build_polygons(boundary._replace(group=np.cumsum(is_first) - 1))
    return boundary.owner[is_first][region], polygons, boundary.group[is_first][region]


def _snap_round(edges: Segments, num_groups: int) -> Segments:
    """Snap-round edges so that any two are equal or share at most an endpoint (Hobby, 1999).

    Endpoints and intersections are rounded to a fine grid, and each edge is routed through every
    hot pixel it passes. This creates no new intersections, so one pass is enough. The returned
    edges are oriented left to right.
    """
    max_magnitude = np.ones(num_groups)
    np.maximum.at(
        max_magnitude, edges.group, np.maximum(abs(edges.start), abs(edges.end))
    )
    pixel_size = np.ldexp(1.0, np.frexp(max_magnitude)[1] - PRECISION)
    start, end = (
        np.round(endpoint / pixel_size[edges.group])
        for endpoint in (edges.start, edges.end)
    )
    edges = edges._replace(start=start, end=end).take(start != end).rightward()

    i, j = edges.close_pairs()
    a, b, c, d = edges.sides(i, j)
    i, j = (edge[(a * b < 0) & (c * d < 0)] for edge in (i, j))
    group = np.concatenate([edges.group, edges.group, edges.group[i]])
    hot_pixels = np.concatenate([edges.start, edges.end, edges.rounded_crossings(i, j)])
    order = np.lexsort([hot_pixels, group])
    order = order[_differs_from_previous(group[order], hot_pixels[order])]
    edge, point = _find_intersected_pixels(edges, group[order], hot_pixels[order])

    y_direction = np.sign((edges.end - edges.start).imag)[edge]
    path_order = np.lexsort([point.imag * y_direction, point.real, edge])
    edge, point = edge[path_order], (point * pixel_size[edges.group[edge]])[path_order]
    split_edges = Segments(
        edges.group[edge[1:]], edges.owner[edge[1:]], point[:-1], point[1:]
    )
    return split_edges.take(edge[1:] == edge[:-1]).rightward()


def _find_intersected_pixels(
    edges: Segments, group: np.ndarray, centres: np.ndarray
) -> tuple:
    """Return (edge index, pixel centre) pairs for the pixels that each edge intersects.

    Pixels are half-open: they include their lower bounds only.
    """
    pixel_keys = group + 1j * centres.real
    first = np.searchsorted(pixel_keys, edges.group + 1j * edges.start.real)
    stop = np.searchsorted(pixel_keys, edges.group + 1j * edges.end.real, "right")
    ymin, ymax = np.sort([edges.start.imag, edges.end.imag], axis=0)
    pairs = []
    for batch in split_into_batches(stop - first):
        edge, centre = expand_ranges(first[batch], stop[batch])
        edge, centre = batch[edge], centres[centre]
        in_y_range = (centre.imag >= ymin[edge]) & (centre.imag <= ymax[edge])
        edge = edge[in_y_range]
        centre = centre[in_y_range]
        start, end = edges.start[edge], edges.end[edge]
        is_descending = end.imag < start.imag
        corner = np.where(is_descending, 0.5 + 0.5j, -0.5 + 0.5j)
        upper_side = orientation(start, end, centre + corner)
        lower_side = orientation(start, end, centre - corner)
        intersects = (upper_side > 0) & (
            (lower_side < 0) | (lower_side == 0) & is_descending
        )
        pairs.append((edge[intersects], centre[intersects]))
    return tuple(map(np.concatenate, zip(*pairs, strict=True)))


def _find_covering_owners(probes: Segments, edges: Segments) -> np.ndarray:
    """Return (probe index, owner) pairs where the owner covers the right side of the probe.

    Uses ray casting: a downward ray from that side crosses an odd number of the owner's edges.
    ``probes`` must be sorted.
    """
    pairs = []
    for edge, probe in edges.spanning(probes.group + 1j * probes.start.real):
        start, end = edges.start[edge], edges.end[edge]
        test_point = np.where(
            probes.start[probe] == start, probes.end[probe], probes.start[probe]
        )
        is_crossed = orientation(start, end, test_point) > 0
        pairs.append(
            _find_odd_count_pairs(probe[is_crossed], edges.owner[edge[is_crossed]])
        )
    return np.concatenate(pairs, axis=1)


def _find_odd_count_pairs(probe: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Return the (probe, owner) pairs that occur an odd number of times."""
    pairs, counts = np.unique(probe << 32 | owner, return_counts=True)
    return np.array(np.divmod(pairs[counts % 2 == 1], 1 << 32))


def _differs_from_previous(*columns: np.ndarray) -> np.ndarray:
    """Return whether each row differs from the previous row; true for the first row."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return changed


def _build_polygons(boundary: Segments) -> tuple[pa.Array, np.ndarray]:
    """Return the polygons to the left of the boundary edges, and the group of each polygon."""
    # Left turns trace a face; right turns then separate its rings where they touch.
    face, _ = _find_cycles(_find_next_edges(boundary, left=True))
    ring, remaining_steps = _find_cycles(
        _find_next_edges(boundary._replace(group=face), left=False)
    )
    edge_order = np.lexsort([-remaining_steps, ring, boundary.group])
    is_first = _differs_from_previous(ring[edge_order])
    boundary = boundary.take(edge_order)._replace(owner=np.cumsum(is_first) - 1)
    ring_starts = np.flatnonzero(is_first)
    lengths = np.diff(ring_starts, append=len(edge_order))
    shell = _assign_rings_to_shells(boundary, ring_starts)

    # Sort the rings by polygon, shell first, and close each with its first point.
    is_hole = shell != np.arange(len(shell))
    order = np.lexsort([is_hole, shell])
    ring_idx, vertex_idx = expand_ranges(np.zeros_like(order), lengths[order] + 1)
    points = boundary.start[
        ring_starts[order][ring_idx] + vertex_idx % lengths[order][ring_idx]
    ]
    rings = nest(to_points(points), lengths[order] + 1)
    return (
        nest(rings, np.bincount(shell)[shell[~is_hole]]),
        boundary.group[ring_starts[~is_hole]],
    )


def _find_next_edges(boundary: Segments, left: bool) -> np.ndarray:
    """Return the index of each edge's successor, taking the sharpest left or right turn.

    Relies on outgoing and incoming edges alternating around each vertex.
    """
    out_angle = np.angle(boundary.end - boundary.start + 0j)
    in_angle = np.angle(boundary.start - boundary.end + 0j)
    outgoing = np.lexsort([out_angle, boundary.start, boundary.group])
    incoming = np.lexsort([in_angle, boundary.end, boundary.group])
    first, stop = run_bounds(
        np.cumsum(
            _differs_from_previous(boundary.group[outgoing], boundary.start[outgoing])
        )
        - 1
    )
    turn_offset = (
        np.arange(len(first))
        - first
        - (out_angle[outgoing[first]] > in_angle[incoming[first]])
    )
    successors = np.empty_like(outgoing)
    successors[incoming] = outgoing[first + (turn_offset + (not left)) % (stop - first)]
    return successors


def _find_cycles(successors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of a permutation, return its cycle's minimum index and the steps to it."""
    min_idx = np.arange(len(successors))
    steps = np.zeros_like(successors)
    stride = 1
    while (is_lower := min_idx[successors] < min_idx).any():
        steps = np.where(is_lower, steps[successors] + stride, steps)
        min_idx = np.minimum(min_idx, min_idx[successors])
        successors = successors[successors]
        stride = 2 * stride
    return min_idx, steps


def _assign_rings_to_shells(boundary: Segments, ring_starts: np.ndarray) -> np.ndarray:
    """Map each hole to its smallest enclosing exterior ring, and each exterior ring to itself."""
    ring = boundary.owner
    group = boundary.group[ring_starts]
    outgoing = np.lexsort([boundary.start, ring])[ring_starts]
    incoming = np.lexsort([boundary.end, ring])[ring_starts]
    # At its lexicographically smallest vertex, an exterior ring turns left and a hole turns right.
    is_exterior = (
        orientation(
            boundary.start[incoming], boundary.start[outgoing], boundary.end[outgoing]
        )
        > 0
    )
    shell = np.arange(len(ring_starts))
    exteriors = np.flatnonzero(is_exterior)
    has_single_shell = np.bincount(group, is_exterior)[group] == 1
    shell[has_single_shell] = exteriors[
        np.searchsorted(group[exteriors], group[has_single_shell])
    ]

    origin = boundary.start[ring_starts][ring]
    twice_area = np.bincount(
        ring, ((boundary.start - origin).conj() * (boundary.end - origin)).imag
    )
    holes = boundary.take(outgoing[~is_exterior & ~has_single_shell])
    holes = holes.take(np.lexsort([holes.start, holes.group]))
    hole, enclosing_shell = _find_covering_owners(
        holes, boundary.take(is_exterior[ring]).rightward()
    )
    area_order = np.lexsort([twice_area[enclosing_shell], hole])
    smallest = area_order[_differs_from_previous(hole[area_order])]
    shell[holes.owner[hole[smallest]]] = enclosing_shell[smallest]
    return shell
