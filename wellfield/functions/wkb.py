"""Well-known binary (WKB) decoding and encoding for legacy input and database output.

A value is readable if it holds exactly one two-dimensional Polygon or MultiPolygon with finite
coordinates, in either byte order, with or without an SRID. Parsing is vectorised across the batch,
one header or ring at a time, so no Python code runs per row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from wellfield import model
from wellfield.functions.geometry import is_present
from wellfield.functions.segments import (
    nest,
    expand_ranges,
    flatten_binary,
    to_complex,
    to_points,
    apply_arrow_kernel,
)

POLYGON_CODE = 3
MULTIPOLYGON_CODE = 6
SRID_FLAG = 0x20000000
POINT_BYTES = 16

_HEADER_FIELDS = {
    "state": model.TEXT,
    "srid": model.INT,
    "is_multi": model.BOOLEAN,
    "members": model.INT,
}


def describe(wkb: str) -> Column:
    """Return WKB metadata as a struct of ``state``, ``srid``, ``is_multi`` and ``members``.

    The state is ``present``, ``empty`` (no points), ``unreadable`` or ``null``. ``members`` is the
    polygon count if the state is ``present``, and null otherwise.
    """
    return apply_arrow_kernel(_describe_wkb, model.struct(**_HEADER_FIELDS), wkb)


def decode(wkb: str) -> Column:
    """Decode WKB into the fields of `describe` plus the unmodified ``polygons``.

    ``polygons`` is null unless the state is ``present``.
    """
    return apply_arrow_kernel(
        _decode_wkb, model.struct(**_HEADER_FIELDS, polygons=model.MULTIPOLYGON), wkb
    )


def as_multipolygon(wkb: str) -> Column:
    """Convert to little-endian MultiPolygon WKB with the SRID in the outer header.

    The result is null unless the state is ``present``.
    """
    return normalise(wkb).multipolygon


def normalise(wkb: str) -> Column:
    """Return the ``state`` of `describe` and the WKB of `as_multipolygon` from a single parse."""
    return apply_arrow_kernel(
        _normalise_wkb, model.struct(state=model.TEXT, multipolygon=model.BYTES), wkb
    )


def member_count(wkb: str) -> str:
    """Return SQL for the number of polygons in WKB produced by `as_multipolygon`."""
    count_position = f"if(substr({wkb}, 5, 1) = X'20', 10, 6)"
    big_endian = ", ".join(
        f"substr({wkb}, {count_position} + {offset}, 1)" for offset in (3, 2, 1, 0)
    )
    return f"int(conv(hex(concat({big_endian})), 16, 10))"


def encode(polygon: str, srid: int = model.SRID) -> Column:
    """Encode a polygon losslessly as little-endian extended WKB, or null if it is missing."""

    def encode_wkb(polygons: pa.Array) -> pa.Array:
        encoded = _encode_polygons(polygons, pa.repeat(srid, len(polygons)))
        return pc.if_else(polygons.is_valid(), encoded, None)

    return apply_arrow_kernel(
        encode_wkb, model.BYTES, f"if({is_present(polygon)}, {polygon}, NULL)"
    )


class _BatchReader:
    """Batch reader with one cursor per value. Reading past a value's end marks it as invalid."""

    def __init__(self, values: pa.Array):
        data, sizes = flatten_binary(values)
        self._data = np.append(data, np.zeros(POINT_BYTES, np.uint8))
        self.end = np.cumsum(sizes)
        self.start, self.at = self.end - sizes, self.end - sizes
        self.sound = sizes > 0
        self.big_endian = np.zeros(len(sizes), bool)

    def values_at(
        self, positions: np.ndarray, dtype: str, big_endian: np.ndarray
    ) -> np.ndarray:
        max_position = len(self._data) - POINT_BYTES
        values = np.ndarray(max_position + 1, dtype, self._data, strides=1)[
            np.minimum(positions, max_position)
        ]
        values[big_endian] = values[big_endian].byteswap()
        return values

    def skip(self, rows: np.ndarray, num_bytes: np.ndarray | int) -> None:
        self.at[rows] += num_bytes
        self.sound[rows] &= self.at[rows] <= self.end[rows]

    def read(self, rows: np.ndarray, dtype: str) -> np.ndarray:
        values = self.values_at(self.at[rows], dtype, self.big_endian[rows])
        self.skip(rows, values.itemsize)
        return values.astype(np.int64)

    def read_header(self, rows: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Read the geometry type code, SRID and part count."""
        byte_order = self.read(rows, "u1")
        self.big_endian[rows] = byte_order == 0
        self.sound[rows] &= byte_order <= 1
        type_code = self.read(rows, "<u4")
        has_srid = type_code & SRID_FLAG > 0
        srid = np.zeros(len(rows), np.int32)
        srid[has_srid] = self.read(rows[has_srid], "<i4")
        return (
            type_code & ~SRID_FLAG,
            pa.array(srid, mask=~has_srid),
            self.read(rows, "<u4"),
        )


def _find_parts(reader: _BatchReader, member_counts: np.ndarray) -> list[np.ndarray]:
    """Return (position, row, ring count) for each polygon and (position, row, point count,
    big-endian flag) for each ring, in storage order."""
    polygons = [np.empty((3, 0), int)]
    rings = [np.empty((4, 0), int)]
    members_left = member_counts.copy()
    rings_left = np.zeros_like(member_counts)
    while len(rows := np.flatnonzero(reader.sound & (members_left > 0))):
        type_code, _, rings_left[rows] = reader.read_header(rows)
        reader.sound[rows] &= type_code == POLYGON_CODE
        polygons.append([reader.at[rows], rows, rings_left[rows]])
        members_left[rows] -= 1
        while len(rows := np.flatnonzero(reader.sound & (rings_left > 0))):
            point_counts = reader.read(rows, "<u4")
            rings.append([reader.at[rows], rows, point_counts, reader.big_endian[rows]])
            reader.skip(rows, point_counts * POINT_BYTES)
            rings_left[rows] -= 1
    reader.sound &= reader.at == reader.end
    all_parts = (np.concatenate(parts, axis=1) for parts in (polygons, rings))
    readable_parts = (parts[:, reader.sound[parts[1]]] for parts in all_parts)
    return [parts[:, np.argsort(parts[0])] for parts in readable_parts]


def _decode_wkb(values: pa.Array) -> pa.Array:
    reader = _BatchReader(values)
    type_code, srid, part_counts = reader.read_header(np.arange(len(values)))
    is_multi = type_code == MULTIPOLYGON_CODE
    # Treat a Polygon as a single member by rewinding so that its header is read again.
    reader.at = np.where(is_multi, reader.at, reader.start)
    polygons, rings = _find_parts(reader, np.where(is_multi, part_counts, 1))
    _, row_of_polygon, ring_counts = polygons
    position, row_of_ring, point_counts, big_endian = rings

    ring, point_idx = expand_ranges(np.zeros_like(point_counts), point_counts)
    points = reader.values_at(
        position[ring] + point_idx * POINT_BYTES, "<c16", big_endian[ring] > 0
    )
    readable = reader.sound
    readable[row_of_ring[ring[~np.isfinite(points)]]] = False
    present = readable & (np.bincount(row_of_ring, point_counts, len(values)) > 0)
    member_counts = np.bincount(row_of_polygon, minlength=len(values))
    multipolygons = nest(
        nest(nest(to_points(points), point_counts), ring_counts), member_counts
    )

    conditions = pc.make_struct(present, readable, values.is_valid())
    columns = {
        "state": pc.case_when(conditions, "present", "empty", "unreadable", "null"),
        "srid": pc.if_else(readable, srid, None),
        "is_multi": pa.array(is_multi, mask=~readable),
        "members": pa.array(member_counts, pa.int32(), mask=~present),
        "polygons": multipolygons.take(pa.array(np.arange(len(values)), mask=~present)),
    }
    return pa.StructArray.from_arrays(columns.values(), list(columns))


def _describe_wkb(values: pa.Array) -> pa.Array:
    decoded = _decode_wkb(values)
    return pa.StructArray.from_arrays(
        [decoded.field(name) for name in _HEADER_FIELDS], list(_HEADER_FIELDS)
    )


def _normalise_wkb(values: pa.Array) -> pa.Array:
    decoded = _decode_wkb(values)
    multipolygons = decoded.field("polygons")
    polygons = multipolygons.flatten()
    members = _prefix_with_count(
        _encode_polygons(polygons, pa.nulls(len(polygons), pa.int32())), multipolygons
    )
    encoded = _concat(_encode_header(MULTIPOLYGON_CODE, decoded.field("srid")), members)
    columns = [
        decoded.field("state"),
        pc.if_else(multipolygons.is_valid(), encoded, None),
    ]
    return pa.StructArray.from_arrays(columns, ["state", "multipolygon"])


def _encode_polygons(polygons: pa.Array, srids: pa.Array) -> pa.Array:
    rings = polygons.flatten()
    points = _encode_numbers(to_complex(rings.flatten()), "<c16")
    return _concat(
        _encode_header(POLYGON_CODE, srids),
        _prefix_with_count(_prefix_with_count(points, rings), polygons),
    )


def _encode_header(type_code: int, srids: pa.Array) -> pa.Array:
    plain, flagged = (
        b"\x01" + value.to_bytes(4, "little")
        for value in (type_code, type_code | SRID_FLAG)
    )
    extended = _concat(flagged, _encode_numbers(srids.fill_null(0).to_numpy(), "<i4"))
    return pc.if_else(srids.is_valid(), extended, plain)


def _prefix_with_count(items: pa.Array, lists: pa.Array) -> pa.Array:
    """Encode each of ``lists`` as its length followed by the bytes of its ``items``."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return _concat(
        _encode_numbers(lengths, "<u4"), pc.binary_join(nest(items, lengths), b"")
    )


def _encode_numbers(numbers: np.ndarray, dtype: str) -> pa.Array:
    data = numbers.astype(dtype)
    binary_type = pa.binary(data.itemsize)
    return pa.Array.from_buffers(
        binary_type, len(data), [None, pa.py_buffer(data)]
    ).cast(pa.binary())


def _concat(*parts: pa.Array | bytes) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")
