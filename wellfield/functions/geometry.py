"""Spark SQL expressions for polygon measurements and ring transformations.

A polygon is an array of rings, the outer ring first; a ring is an array of ``(x, y)`` points and
is treated as closed even if it does not end on its first point. To get the extent or point count
of a multipolygon, pass ``flatten(column)``.
"""

from __future__ import annotations

BOX_COLUMNS = ("xmin", "ymin", "xmax", "ymax")


def is_present(polygon: str) -> str:
    """Return a predicate that is false if the geometry is null, empty or has null/non-finite values."""
    points = f"flatten({polygon})"
    non_finite = "array(double('NaN'), double('inf'), double('-inf'))"
    # arrays_overlap returns null, not false, if there is no match and an array contains a null.
    all_finite = f"NOT arrays_overlap(concat({points}.x, {points}.y), {non_finite})"
    return f"coalesce(array_size({points}) > 0 AND {all_finite}, false)"


def point_count(polygon: str) -> str:
    """Return the number of stored points, including closing points."""
    return f"aggregate({polygon}, 0L, (total, ring) -> total + coalesce(array_size(ring), 0))"


def box_columns(polygon: str) -> list[str]:
    """Return the bounding box as the four columns named in `BOX_COLUMNS`."""
    return [
        f"array_{name[1:]}(flatten({polygon}).{name[0]}) AS {name}"
        for name in BOX_COLUMNS
    ]


def box_centre(polygon: str) -> str:
    """Return the centre point of the bounding box."""
    x, y = (f"flatten({polygon}).{axis}" for axis in "xy")
    return f"""
        struct((array_min({x}) + array_max({x})) / 2 AS x,
               (array_min({y}) + array_max({y})) / 2 AS y)"""


def rectangle(xmin: str, ymin: str, xmax: str, ymax: str) -> str:
    """Build a polygon from bounding box coordinates."""
    corners = ((xmin, ymin), (xmax, ymin), (xmax, ymax), (xmin, ymax))
    points = ", ".join(f"named_struct('x', {x}, 'y', {y})" for x, y in corners)
    return f"array(array({points}))"


def transform_edges(ring: str, edge_expr: str) -> str:
    """Return an array of ``edge_expr`` for each edge ``(p, q)``, including the closing edge."""
    next_points = f"concat(slice({ring}, 2, size({ring})), slice({ring}, 1, 1))"
    return f"zip_with({ring}, {next_points}, (p, q) -> {edge_expr})"


def _array_sum(values: str) -> str:
    return f"aggregate({values}, 0D, (total, term) -> total + term)"


def signed_area(ring: str) -> str:
    """Return the signed area using the shoelace formula; positive if counter-clockwise."""
    # Measure heights from the first point: raw coordinates in the millions lose precision.
    trapezoids = transform_edges(ring, "(p.x - q.x) * ((p.y - level) + (q.y - level))")
    return f"aggregate(slice({ring}, 1, 1).y, 0D, (nothing, level) -> {_array_sum(trapezoids)} / 2)"


def ring_area(polygon: str) -> str:
    """Return the area of the outer ring minus the areas of the holes."""
    area_term = f"if(place = 0, 1, -1) * abs({signed_area('ring')})"
    return _array_sum(f"transform({polygon}, (ring, place) -> {area_term})")


def perimeter(polygon: str) -> str:
    """Return the total length of all rings."""
    lengths = transform_edges(
        "ring", "sqrt((q.x - p.x) * (q.x - p.x) + (q.y - p.y) * (q.y - p.y))"
    )
    return _array_sum(f"flatten(transform({polygon}, ring -> {lengths}))")


def total_ring_area(multipolygon: str) -> str:
    """Return the sum of `ring_area` over all member polygons."""
    return _array_sum(f"transform({multipolygon}, member -> {ring_area('member')})")


def remove_repeated_points(ring: str) -> str:
    """Remove consecutive duplicate points from the ring."""
    return f"filter({ring}, (point, i) -> i = 0 OR point != {ring}[i - 1])"


def close_ring(ring: str) -> str:
    """Append the ring's first point unless it already ends on that point."""
    first_point = f"slice({ring}, 1, 1)"
    return f"if({first_point} = slice({ring}, -1, 1), {ring}, concat({ring}, {first_point}))"


def normalised(polygon: str, orientations: str) -> str:
    """Remove consecutive duplicate points, then close and orient each ring.

    The outer ring becomes counter-clockwise and the holes clockwise. ``orientations`` holds the
    sign of each ring's area. Zero-area rings are dropped. The result is null if the outer ring is
    dropped or the polygon is missing.
    """
    deduplicated = f"transform({polygon}, ring -> {remove_repeated_points('ring')})"
    oriented = f"""
        transform({deduplicated}, (ring, place) ->
            element_at(
                array(reverse({close_ring("ring")}), NULL, {close_ring("ring")}),
                2 + {orientations}[place] * if(place = 0, 1, -1)))"""
    compacted = f"transform(array({oriented}), rings -> if(rings[0] IS NULL, NULL, {_array_compact('rings')}))"
    return f"if({is_present(polygon)}, {compacted}[0], NULL)"


def _array_compact(values: str) -> str:
    return f"filter({values}, item -> item IS NOT NULL)"


def canonicalise_polygon(polygon: str) -> str:
    """Return a canonical form that is independent of start point, ring orientation and hole order.

    Each ring becomes its lexicographically smallest rotation, in either direction, starting at its
    minimum point.
    """
    cycle = "filter(ring, (point, i) -> point != ring[(i + 1) % size(ring)])"
    cycles = f"""
        transform({polygon}, ring ->
            if(array_min(ring) = array_max(ring), slice(ring, 1, 1), {cycle}))"""
    start_indices = _array_compact(
        "transform(way, (point, i) -> if(point = least_point, i, NULL))"
    )
    rotations = f"""
        flatten(zip_with(array(ring, reverse(ring)), array_repeat(array_min(ring), 2),
            (way, least_point) -> transform({start_indices}, start ->
                concat(slice(way, start + 1, size(way)), slice(way, 1, start)))))"""
    rings = f"transform({cycles}, ring -> coalesce(array_min({rotations}), ring))"
    holes_sorted = (
        "concat(slice(rings, 1, 1), sort_array(slice(rings, 2, size(rings))))"
    )
    return f"transform(array({rings}), rings -> {holes_sorted})[0]"


def geometry_hash(polygon: str) -> str:
    """Return a 128-bit hash of rings and points, to group equal polygons without shuffling them."""
    ring_sizes = f"transform({polygon}, ring -> array_size(ring))"
    return f"struct(xxhash64({ring_sizes}, {polygon}) AS high, xxhash64({polygon}, {ring_sizes}) AS low)"
