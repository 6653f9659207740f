"""Brute-force planar geometry, using rational arithmetic where floating-point error matters."""

from __future__ import annotations

import io
import math
import struct
from fractions import Fraction
from functools import cache
from itertools import combinations, groupby, pairwise


def is_missing(polygon) -> bool:
    if polygon is None or None in polygon:
        return True
    points = [point for ring in polygon for point in ring]
    if not points or None in points:
        return True
    return any(
        value is None or not math.isfinite(value) for point in points for value in point
    )


def members(multipolygon) -> list:
    """Return the non-empty member polygons, or an empty list if the multipolygon is missing."""
    if (
        multipolygon is None
        or None in multipolygon
        or is_missing(sum(multipolygon, ()))
    ):
        return []
    return [polygon for polygon in multipolygon if any(polygon)]


def edges(polygon) -> list:
    return [edge for ring in polygon for edge in pairwise([*ring, *ring[:1]])]


@cache
def box(polygon) -> tuple:
    xs, ys = zip(*(point for ring in polygon for point in ring), strict=True)
    return min(xs), min(ys), max(xs), max(ys)


def box_distance(a, b) -> float:
    a, b = box(a), box(b)
    return math.hypot(
        max(a[0] - b[2], b[0] - a[2], 0), max(a[1] - b[3], b[1] - a[3], 0)
    )


def _cross_product(a, b, c) -> Fraction:
    (ax, ay), (bx, by), (cx, cy) = (map(Fraction, point) for point in (a, b, c))
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _boxes_disjoint(a, b) -> bool:
    return any(
        max(first[0][axis], first[1][axis]) < min(second[0][axis], second[1][axis])
        for axis in (0, 1)
        for first, second in ((a, b), (b, a))
    )


def _is_on_edge(point, edge) -> bool:
    return (
        not _boxes_disjoint((point, point), edge) and _cross_product(*edge, point) == 0
    )


def _intersect_properly(edge_a, edge_b) -> bool:
    return (
        _cross_product(*edge_a, edge_b[0]) * _cross_product(*edge_a, edge_b[1]) < 0
        and _cross_product(*edge_b, edge_a[0]) * _cross_product(*edge_b, edge_a[1]) < 0
    )


def edges_touch(edge_a, edge_b) -> bool:
    if _boxes_disjoint(edge_a, edge_b):
        return False
    return (
        any(_is_on_edge(p, edge_b) for p in edge_a)
        or any(_is_on_edge(p, edge_a) for p in edge_b)
        or _intersect_properly(edge_a, edge_b)
    )


def _contains_point(polygon, point) -> bool:
    spanning_edges = (
        sorted(e)
        for e in edges(polygon)
        if (e[0][0] <= point[0]) != (e[1][0] <= point[0])
    )
    return sum(_cross_product(*edge, point) > 0 for edge in spanning_edges) % 2 == 1


def meet(a, b) -> bool:
    """Return whether two polygons intersect. Neither polygon may be missing."""
    if box_distance(a, b) > 0:
        return False
    if any(
        _contains_point(y, ring[0]) for x, y in ((a, b), (b, a)) for ring in x if ring
    ):
        return True
    candidate_edges = [
        edge for edge in edges(a) if not _boxes_disjoint(edge, (box(b)[:2], box(b)[2:]))
    ]
    return any(
        edges_touch(edge_a, edge_b) for edge_b in edges(b) for edge_a in candidate_edges
    )


def point_to_edge_distance(point, edge) -> float:
    (ax, ay), (bx, by) = ((x - point[0], y - point[1]) for x, y in edge)
    if ax * (bx - ax) + ay * (by - ay) < 0 < bx * (bx - ax) + by * (by - ay):
        return abs(ax * by - ay * bx) / math.hypot(bx - ax, by - ay)
    return min(math.hypot(ax, ay), math.hypot(bx, by))


def distance(a, b) -> float:
    if meet(a, b):
        return 0.0
    directions = ((edges(a), edges(b)), (edges(b), edges(a)))
    return min(
        point_to_edge_distance(source[0], target)
        for sources, targets in directions
        for source in sources
        for target in targets
    )


def signed_area(ring) -> float:
    return float(sum(_cross_product((0, 0), p, q) for p, q in edges([ring])) / 2)


def ring_area(polygon) -> float:
    return (
        sum(
            (-1 if index else 1) * abs(signed_area(ring))
            for index, ring in enumerate(polygon)
        )
        + 0.0
    )


def intersection_area(*multipolygons) -> float:
    """Compute the intersection area of all multipolygons using horizontal scanlines."""
    if not all(multipolygons):
        return 0.0
    min_y = max(min(box(polygon)[1] for polygon in multi) for multi in multipolygons)
    max_y = min(max(box(polygon)[3] for polygon in multi) for multi in multipolygons)
    overlap_band = ((-math.inf, min_y), (math.inf, max_y))
    shapes = [
        [
            [edge for edge in edges(polygon) if not _boxes_disjoint(edge, overlap_band)]
            for polygon in multi
        ]
        for multi in multipolygons
    ]
    all_edges = sorted(
        {
            tuple(sorted(edge))
            for multi in shapes
            for polygon_edges in multi
            for edge in polygon_edges
        }
    )
    event_ys = {Fraction(point[1]) for edge in all_edges for point in edge}
    for index, edge_a in enumerate(all_edges):
        for edge_b in all_edges[index + 1 :]:
            if edge_b[0][0] > edge_a[1][0]:
                break
            if not _boxes_disjoint(edge_a, edge_b) and _intersect_properly(
                edge_a, edge_b
            ):
                start_cross = _cross_product(*edge_b, edge_a[0])
                end_cross = _cross_product(*edge_b, edge_a[1])
                start_y = Fraction(edge_a[0][1])
                end_y = Fraction(edge_a[1][1])
                event_ys.add(
                    (end_y * start_cross - start_y * end_cross)
                    / (start_cross - end_cross)
                )
    bands = pairwise(sorted(y for y in event_ys if min_y <= y <= max_y))
    return math.fsum(
        (top - bottom) * _covered_length(shapes, (bottom + top) / 2)
        for bottom, top in bands
    )


def _covered_length(shapes, scanline_y: Fraction) -> Fraction:
    approx_y, events = float(scanline_y), []
    for index, multi in enumerate(shapes):
        for polygon_edges in multi:
            crossings = []
            for p, q in polygon_edges:
                if min(p[1], q[1]) <= approx_y <= max(p[1], q[1]) and (
                    p[1] < scanline_y
                ) != (q[1] < scanline_y):
                    px, py, qx, qy = map(Fraction, (*p, *q))
                    crossings.append(px + (qx - px) * (scanline_y - py) / (qy - py))
            events += [
                (x, index, -1 if i % 2 else 1) for i, x in enumerate(sorted(crossings))
            ]
    depth, length = [0] * len(shapes), Fraction(0)
    for (x, index, delta), next_event in pairwise(sorted(events)):
        depth[index] += delta
        if min(depth) > 0:
            length += next_event[0] - x
    return length


def remove_repeated_points(ring) -> list:
    return [point for point, _ in groupby(ring)]


def crosses_itself(ring) -> bool:
    """Return whether a ring self-intersects or is degenerate. The ring must be closed."""
    ring_edges = list(pairwise(remove_repeated_points(ring)))
    for (i, edge_a), (j, edge_b) in combinations(enumerate(ring_edges), 2):
        if j - i in (1, len(ring_edges) - 1):
            first, second = (edge_a, edge_b) if j - i == 1 else (edge_b, edge_a)
            if _is_on_edge(first[0], second) or _is_on_edge(second[1], first):
                return True
        elif edges_touch(edge_a, edge_b):
            return True
    return len(ring_edges) < 3


@cache
def fault(rings) -> str | None:
    if is_missing(rings):
        return "missing"
    if any(len(ring) < 4 for ring in rings):
        return "too_few_points"
    if any(ring[0] != ring[-1] for ring in rings):
        return "not_closed"
    return "self_crossing" if any(map(crosses_itself, rings)) else None


def to_wkb(
    geometry,
    multi: bool,
    srid: int | None = None,
    byte_order: str = "<",
    member_encoding=None,
) -> bytes:
    """Encode as (E)WKB. ``member_encoding`` overrides the members' SRID and byte order."""
    type_code = (6 if multi else 3) | (0 if srid is None else 0x20000000)
    data = struct.pack(byte_order + "BI", byte_order == "<", type_code)
    data += b"" if srid is None else struct.pack(byte_order + "i", srid)
    data += struct.pack(byte_order + "I", len(geometry))
    for part in geometry:
        if multi:
            data += to_wkb(part, False, *(member_encoding or (None, byte_order)))
        else:
            data += struct.pack(
                f"{byte_order}I{2 * len(part)}d", len(part), *sum(part, ())
            )
    return data


@cache
def from_wkb(data: bytes | None) -> tuple[str, int | None, bool | None, tuple]:
    """Parse (E)WKB into ``(state, srid, is_multipolygon, polygons)``."""
    if data is None:
        return "null", None, None, ()
    stream = io.BytesIO(data)

    def read(fmt):
        return struct.unpack(fmt, stream.read(struct.calcsize(fmt)))

    def read_geometry(allowed_types):
        byte_order = {0: ">", 1: "<"}[read("B")[0]]
        (type_code,) = read(byte_order + "I")
        srid = read(byte_order + "i")[0] if type_code & 0x20000000 else None
        multi = allowed_types[type_code & ~0x20000000]
        parts = range(read(byte_order + "I")[0])
        if multi:
            return srid, True, tuple(read_geometry({3: False})[2][0] for _ in parts)
        rings = (
            tuple(read(byte_order + "dd") for _ in range(read(byte_order + "I")[0]))
            for _ in parts
        )
        return srid, False, (tuple(rings),)

    try:
        srid, multi, polygons = read_geometry({3: False, 6: True})
    except (KeyError, struct.error):
        return "unreadable", None, None, ()
    rings = sum(polygons, ())
    if stream.read() or (any(rings) and is_missing(rings)):
        return "unreadable", None, None, ()
    return (
        ("present", srid, multi, polygons) if any(rings) else ("empty", srid, multi, ())
    )


def components(nodes, pairs) -> dict:
    """Map each node to its connected component, treating ``pairs`` as undirected edges."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in pairs:
        if component_by_node[a] is not component_by_node[b]:
            smaller, larger = sorted(
                (component_by_node[a], component_by_node[b]), key=len
            )
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return component_by_node
