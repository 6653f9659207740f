"""Lossless XML serialization of tables, built on Spark's XML data source.

Each row is a ``<row>`` with one child per non-null column. Binary values and strings that XML would
alter or cannot represent (empty strings, leading or trailing whitespace, carriage returns, control
characters) are written with ``encoding="base64"``. A polygon is a list of ``<ring>`` elements with
``x,y`` pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from wellfield.functions.text import literal
from wellfield.model import BYTES, POLYGON, TEXT

LAYOUT = {
    "file_format": "xml",
    "options": {"rootTag": "table", "rowTag": "row", "mode": "FAILFAST"},
}

_UNSAFE_TEXT_PATTERN = (
    r"(?U)\A\z|\A\s|\s\z|[\x00-\x08\x0B-\x1F\x7F-\x9F\x{FFFE}\x{FFFF}]"
)
_NULL_RING = -1


def to_elements(df: DataFrame) -> DataFrame:
    """Encode the columns of ``df`` for writing as XML."""
    return df.selectExpr(
        *(
            f"if({f.name} IS NULL, NULL, {_encode_field_sql(f)}) AS {f.name}"
            for f in df.schema
        )
    )


def from_elements(elements_df: DataFrame, schema: StructType) -> DataFrame:
    """Decode XML elements into the columns of ``schema``, reversing `to_elements`."""
    return elements_df.selectExpr(
        *(
            f"if({field.name} IS NULL, NULL, {_decode_field_sql(field)}) AS {field.name}"
            for field in schema
        )
    )


def _encode_field_sql(field: StructField) -> str:
    name = field.name
    base64_sql = f"struct(base64(binary({name})) AS _VALUE, 'base64' AS _encoding)"
    if field.dataType == BYTES:
        return base64_sql
    if field.dataType == TEXT:
        needs_base64 = (
            f"{name} RLIKE {literal(_UNSAFE_TEXT_PATTERN)} OR NOT is_valid_utf8({name})"
        )
        return f"if({needs_base64}, {base64_sql}, struct({name} AS _VALUE, string(NULL) AS _encoding))"
    if field.dataType == POLYGON:
        pair = "concat(coalesce(string(point.x), 'null'), ',', coalesce(string(point.y), 'null'))"
        points = f"array_join(transform(ring, point -> if(point IS NULL, 'null', {pair})), ' ')"
        ring = f"struct({points} AS _VALUE, coalesce(array_size(ring), {_NULL_RING}) AS _points)"
        return (
            f"struct(size({name}) AS _rings, transform({name}, ring -> {ring}) AS ring)"
        )
    return f"string({name})"


def _decode_field_sql(field: StructField) -> str:
    name = field.name
    unbase64_sql = f"unbase64(coalesce({name}._VALUE, ''))"
    if field.dataType == BYTES:
        return unbase64_sql
    if field.dataType == TEXT:
        return f"if({name}._encoding = 'base64', string({unbase64_sql}), {name}._VALUE)"
    if field.dataType == POLYGON:
        x, y = (
            f"double(nullif(substring_index(pair, ',', {index}), 'null'))"
            for index in (1, -1)
        )
        pairs = "slice(split(coalesce(ring._VALUE, ''), ' '), 1, ring._points)"
        points = f"transform({pairs}, pair -> if(pair = 'null', NULL, struct({x} AS x, {y} AS y)))"
        rings = f"transform({name}.ring, ring -> if(ring._points = {_NULL_RING}, NULL, {points}))"
        return f"coalesce({rings}, array())"
    return f"CAST({name} AS {field.dataType.simpleString()})"
