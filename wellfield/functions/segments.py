"""Flat NumPy representation of polygon batches, shared by the Arrow UDFs.

Points are stored as complex numbers, which NumPy subtracts as vectors and sorts by x, then y.

Between the steps of an operator, a polygon may be *packed*: its points are serialised into one
binary value, with a NaN after each ring. Spark then transfers it as a block instead of point by
point. The functions in this module accept both nested and packed polygons.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import DataType

# Batch size limits that bound memory usage.
BYTES_PER_STEP = 1_000_000
PAIRS_PER_STEP = 250_000


def apply_arrow_kernel(
    kernel: Callable[..., pa.Array], return_type: DataType, *expressions: str
) -> Column:
    """Apply ``kernel`` to Arrow batches of the given SQL ``expressions``."""

    def apply(*columns: pa.Array) -> pa.Array:
        num_rows = max(len(columns[0]), 1)
        batch_size = max(
            num_rows
            // (1 + sum(column.nbytes for column in columns) // BYTES_PER_STEP),
            1,
        )
        batches = (
            [column.slice(start, batch_size) for column in columns]
            for start in range(0, num_rows, batch_size)
        )
        return pa.concat_arrays([kernel(*batch) for batch in batches])

    apply.__name__ = kernel.__name__.lstrip("_")
    # The kernels are pure. Marking the UDF as nondeterministic stops the optimizer from
    # duplicating the call into a filter.
    udf = arrow_udf(apply, return_type).asNondeterministic()
    return udf(*map(expr, expressions))


def unnest(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list array, returning its items and the parent list index of each item."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten(), np.repeat(np.arange(len(lists)), lengths)


def nest(items: pa.Array, lengths: np.ndarray | list[int]) -> pa.Array:
    """Group consecutive ``items`` into lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, items)


def to_complex(points: pa.Array) -> np.ndarray:
    x, y = (axis.to_numpy(zero_copy_only=False) for axis in points.flatten())
    return np.column_stack([x, y]).view(np.complex128).ravel()


def to_points(points: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(
        [pa.array(points.real), pa.array(points.imag)], ["x", "y"]
    )


def pack_polygons(points: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack consecutive runs of points into binary polygons. Each ring must end with a NaN."""
    offsets = np.concatenate([[0], np.cumsum(lengths) * points.itemsize]).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(points)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def unpack_polygons(polygons: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert nested or packed polygons to the points and lengths that `pack_polygons` takes."""
    if pa.types.is_nested(polygons.type):
        rings, polygon_of_ring = unnest(polygons)
        sizes = rings.value_lengths().fill_null(0).to_numpy()
        points = np.insert(
            to_complex(rings.flatten()), np.cumsum(sizes), complex(np.nan, np.nan)
        )
        return points, np.bincount(polygon_of_ring, sizes + 1, len(polygons)).astype(
            int
        )
    data, sizes = flatten_binary(polygons)
    return data.view(complex), sizes // np.dtype(complex).itemsize


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary array and the length of each value (0 for null)."""
    values = values.fill_null(b"").cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset :][
        : len(values) + 1
    ]
    return np.frombuffer(values.buffers()[2], np.uint8)[
        offsets[0] : offsets[-1]
    ], np.diff(offsets)


def split_into_batches(pair_counts: np.ndarray) -> list[np.ndarray]:
    """Split the indices of ``pair_counts`` into batches of about `PAIRS_PER_STEP` pairs each."""
    batch_ids = np.cumsum(pair_counts) // PAIRS_PER_STEP
    return np.split(np.arange(len(pair_counts)), np.flatnonzero(np.diff(batch_ids)) + 1)


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``[starts[k], ends[k])`` into parallel arrays of indices k and values."""
    lengths = ends - starts
    range_idx = np.repeat(np.arange(len(starts)), lengths)
    return range_idx, np.arange(len(range_idx)) + (ends - np.cumsum(lengths))[range_idx]


def run_bounds(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each item's run of equal labels.

    ``labels`` must be small integers in sorted order.
    """
    lengths = np.bincount(labels)
    ends = np.cumsum(lengths)
    return (ends - lengths)[labels], ends[labels]


class Segments(NamedTuple):
    """Edges stored as parallel arrays. Edges are only compared within the same ``group``."""

    group: np.ndarray
    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def of_polygons(cls, polygons: pa.Array) -> Segments:
        """Build edges between consecutive points, with the polygon as group and the ring as owner.

        The last point of a ring connects back to the first, so edges may have zero length.
        """
        points, lengths = unpack_polygons(polygons)
        is_separator = np.isnan(points.real)
        ring_ends = np.flatnonzero(is_separator)
        ring_starts = np.append(0, ring_ends + 1)[:-1]
        closed = points.copy()
        closed[ring_ends] = points[ring_starts]
        polygon_of_ring = np.searchsorted(np.cumsum(lengths), ring_ends, "right")
        ring = np.repeat(np.arange(len(ring_ends)), ring_ends - ring_starts)
        return cls(
            polygon_of_ring[ring],
            ring,
            points[~is_separator],
            closed[1:][~is_separator[:-1]],
        )

    @classmethod
    def of_multipolygons(cls, multipolygons: pa.Array) -> Segments:
        """Build left-to-right edges, with the multipolygon as group and the polygon as owner.

        Zero-length edges are dropped.
        """
        polygons, row_of_polygon = unnest(multipolygons)
        polygon, _, start, end = cls.of_polygons(polygons)
        return (
            cls(row_of_polygon[polygon], polygon, start, end)
            .take(start != end)
            .rightward()
        )

    @classmethod
    def joined(cls, parts: Iterable[Segments]) -> Segments:
        return cls(*map(np.concatenate, zip(*parts, strict=True)))

    def take(self, selection: np.ndarray) -> Segments:
        return type(self)(*(column[selection] for column in self))

    def rightward(self) -> Segments:
        """Return the edges oriented to start at their lexicographically smaller endpoint."""
        start = np.minimum(self.start, self.end)
        end = np.maximum(self.start, self.end)
        return self._replace(start=start, end=end)

    def close_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Find the unique edge pairs whose bounding boxes intersect, using a sweep along x."""
        _, _, left, right = self.rightward()
        ymin = np.minimum(left.imag, right.imag)
        ymax = np.maximum(left.imag, right.imag)
        sort_keys = self.group + 1j * left.real
        order = np.argsort(sort_keys, kind="stable")
        stops = np.searchsorted(
            sort_keys[order], (self.group + 1j * right.real)[order], "right"
        )
        pairs = []
        for batch in split_into_batches(stops - np.arange(len(stops))):
            i, j = expand_ranges(batch + 1, stops[batch])
            i, j = order[batch[i]], order[j]
            overlaps = (ymin[i] <= ymax[j]) & (ymin[j] <= ymax[i])
            pairs.append([i[overlaps], j[overlaps]])
        return tuple(np.concatenate(pairs, axis=1))

    def sides(self, i: np.ndarray, j: np.ndarray) -> list[np.ndarray]:
        """Return the `orientation` of the endpoints of edges ``j`` to ``i``, then vice versa."""
        return [
            orientation(self.start[line], self.end[line], endpoint[edge])
            for line, edge in ((i, j), (j, i))
            for endpoint in (self.start, self.end)
        ]

    def rounded_crossings(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Compute the exact intersection of each edge pair and round it half up to integers."""
        endpoints = self.start[i], self.end[i], self.start[j], self.end[j]
        ((ax, ay), (bx, by), (cx, cy), (dx, dy)), scale = scale_to_integers(*endpoints)
        denominator = (bx - ax) * (dy - cy) - (by - ay) * (dx - cx)
        numerator = (cx - ax) * (dy - cy) - (cy - ay) * (dx - cx)
        x, y = (
            (2 * (a * denominator + (b - a) * numerator) + denominator * scale)
            // (2 * denominator * scale)
            for a, b in ((ax, bx), (ay, by))
        )
        return x.astype(float) + 1j * y.astype(float)

    def spanning(self, lines: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (edge, vertical line) index pairs where ``start.x <= x < end.x``.

        Edges must be oriented left to right, and ``lines`` must hold sorted ``group + x * 1j``
        values. Pairs are yielded in batches, and a line is never split across batches.
        """
        first = np.searchsorted(lines, self.group + 1j * self.start.real)
        stop = np.searchsorted(lines, self.group + 1j * self.end.real)
        start_counts, stop_counts = (
            np.bincount(idx, minlength=len(lines) + 1) for idx in (first, stop)
        )
        for batch in split_into_batches(np.cumsum(start_counts - stop_counts)):
            yield expand_ranges(
                first.clip(batch[0], batch[-1] + 1), stop.clip(batch[0], batch[-1] + 1)
            )


def orientation(start: np.ndarray, end: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Return 1 if ``point`` is left of the line from ``start`` to ``end``, -1 if right, 0 if on it.

    The result is exact: values within the floating-point error bound (Shewchuk, 1997) are
    recomputed with integer arithmetic.
    """
    direction, offset = end - start, point - start
    det_left = direction.real * offset.imag
    det_right = direction.imag * offset.real
    result = np.sign(det_left - det_right)
    needs_exact = (
        abs(det_left - det_right) < 4e-16 * (abs(det_left) + abs(det_right))
    ) & (point != end)
    if needs_exact.any():
        ((ax, ay), (bx, by), (cx, cy)), _ = scale_to_integers(
            start[needs_exact], end[needs_exact], point[needs_exact]
        )
        result[needs_exact] = np.sign((bx - ax) * (cy - ay) - (by - ay) * (cx - ax))
    return result


def distance_to_edge(
    point: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    direction, offset = end - start, point - start
    projection = np.divide(
        offset, direction, out=np.zeros_like(offset), where=direction != 0
    ).real
    return abs(offset - projection.clip(0, 1) * direction)


def scale_to_integers(*points: np.ndarray) -> tuple[np.ndarray, int]:
    """Return coordinates scaled to arbitrary-precision integers, and the power-of-two scale."""
    mantissa, exponent = np.frexp([[point.real, point.imag] for point in points])
    min_exponent = int(exponent.min(initial=0))
    int_mantissa = np.ldexp(mantissa, 53).astype(np.int64).astype(object)
    return int_mantissa << (exponent - min_exponent).astype(object), 1 << (
        53 - min_exponent
    )
