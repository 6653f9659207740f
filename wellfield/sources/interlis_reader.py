"""Read an INTERLIS 2.3 transfer of the federal model in parallel, even if it is one huge file.

Each task extracts and parses the complete objects in its file splits. The remaining text is the
*envelope* (the ``frame`` column): the header, the baskets and the few objects that cross a split
boundary. It is parsed in order as a separate document, so the transfer is well-formed if and only
if every parser succeeds.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import Column, col, lit, to_binary
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import MapType

from wellfield.model import BIGINT, BYTES, FOREIGN_KEYS, POLYGON, SCHEMAS, TEXT, struct
from wellfield.operators.numbering import (
    assign_row_numbers,
    number_rows,
    with_partition_position,
)
from wellfield.sources.interlis import MODEL, ROLE_COLUMNS, TOPICS

# Pickle this module by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_OBJECT_SCHEMA = struct(
    table_name=TEXT, tid=TEXT, attributes=MapType(TEXT, TEXT), geometrie=POLYGON
)
_SCAN_SCHEMA = struct(
    **{f.name: f.dataType for f in _OBJECT_SCHEMA},
    file=TEXT,
    offset=BIGINT,
    frame=BYTES,
)

_TABLE_BY_TAG = {
    f"{MODEL}.{topic}.{name}": table
    for topic, classes in TOPICS.items()
    for table, (name, _) in classes.items()
}

# Splitting on the model name prefix limits each record to the size of one object.
_SEPARATOR = f"{MODEL}.".encode()

_CLASS_PATTERN = "|".join(map(re.escape, _TABLE_BY_TAG)).encode()
_OPENING_PATTERN = re.compile(
    rb"<!--|<!\[CDATA\[|<\?|<((?:[^\s<>/:]+:)?(?:%b))(?:\s[^<>]*)?(?<!/)>"
    % _CLASS_PATTERN
)
_CLOSING_PATTERNS = {b"<!--": rb"-->", b"<![CDATA[": rb"\]\]>", b"<?": rb"\?>"}
_NAMESPACE_PREFIX_PATTERN = re.compile(rb"[<\s]((?!xml)[A-Za-z_][\w.-]*):")
_ROWS_PER_BATCH = 1000


def read_objects(spark: SparkSession, locations: list[str]) -> DataFrame:
    """Return one row per object in the transfer.

    The columns are ``table_name``, ``tid``, ``attributes`` (as strings), ``geometrie`` and
    ``number``, a consecutive row number starting at 0.

    Each location is a UTF-8 file, or a folder whose files are concatenated in path order. A
    ``*.gz`` file is decompressed on read by a single task.
    """
    records_df = spark.read.text(
        locations, lineSep=_SEPARATOR.decode(), recursiveFileLookup=True
    )
    split_columns = "_metadata.file_path", "_metadata.file_block_start"
    splits_df = records_df.selectExpr(*split_columns, "binary(value)")
    scanned_df = splits_df.toDF("file", "offset", "record").mapInArrow(
        _scan_partition, _SCAN_SCHEMA
    )
    indexed_df = with_partition_position(scanned_df, "number")
    envelope_df = (
        indexed_df.where("frame IS NOT NULL")
        .repartition(1)
        .sortWithinPartitions("file", "offset")
    )
    cross_split = number_rows(
        envelope_df.select("frame").mapInArrow(_parse_envelope, _OBJECT_SCHEMA),
        "number",
    )
    if not cross_split.total:
        raise ValueError("the transfer is empty")
    within_split = assign_row_numbers(
        indexed_df.where("table_name IS NOT NULL"), "number"
    )
    remaining_df = cross_split.rows.withColumn(
        "number", col("number") + within_split.total
    )
    return within_split.rows.select(remaining_df.columns).union(
        remaining_df.where("table_name IS NOT NULL")
    )


def typed_columns(table: str) -> list[Column]:
    """Return expressions that cast `read_objects` output to the non-key columns of ``table``.

    Foreign keys are left as transfer IDs.
    """

    def cast_column(name: str, data_type) -> Column:
        raw_value = col("attributes")[name]
        if data_type == POLYGON:
            return col(name)
        if data_type == BYTES:
            return to_binary(raw_value, lit("base64"))
        return (
            raw_value
            if name in FOREIGN_KEYS.get(table, {})
            else raw_value.cast(data_type)
        )

    return [
        cast_column(field.name, field.dataType).alias(field.name)
        for field in SCHEMAS[table][1:]
    ]


def _scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the objects in a partition's file splits, followed by their envelope fragments.

    The fragments come last so that they leave no gaps in the object numbering.
    """

    def generate_rows() -> Iterator[dict]:
        records = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        envelope_rows = []
        for (file, offset), split_records in groupby(records, itemgetter(0, 1)):
            envelope, buffer = [], b""
            for index, (_, _, record) in enumerate(split_records):
                buffer += (_SEPARATOR if offset or index else b"") + record
                buffer = yield from _extract_complete_objects(buffer, envelope)
            envelope_rows.append(
                {"file": file, "offset": offset, "frame": b"".join([*envelope, buffer])}
            )
        yield from envelope_rows

    return _to_record_batches(generate_rows(), _SCAN_SCHEMA)


def _extract_complete_objects(buffer: bytes, envelope: list[bytes]) -> Iterator[dict]:
    """Yield the complete objects in ``buffer`` and return the unconsumed bytes.

    Text between objects is appended to ``envelope``.
    """
    while start := _OPENING_PATTERN.search(buffer):
        closing_pattern = _CLOSING_PATTERNS.get(start[0]) or rb"</%b\s*>" % re.escape(
            start[1]
        )
        if not (end := re.compile(closing_pattern).search(buffer, start.end())):
            break
        fragment = buffer[: start.start() if start[1] else end.end()]
        if fragment.strip():
            envelope.append(fragment)
        if start[1]:
            markup = buffer[start.start() : end.end()]
            namespaces = b"".join(
                b' xmlns:%b="%b"' % (p, p)
                for p in set(_NAMESPACE_PREFIX_PATTERN.findall(markup))
            )
            yield _parse_object(
                ElementTree.fromstring(b"<_%b>%b</_>" % (namespaces, markup))[0]
            )
        buffer = buffer[end.end() :]
    return buffer


def _parse_envelope(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the objects in the envelope, then an empty sentinel row that marks it as valid."""

    def generate_rows() -> Iterator[dict]:
        parser = ElementTree.XMLPullParser(["start", "end"])
        path = []
        models = set()
        for fragment in (
            fragment for batch in batches for fragment in batch["frame"].to_pylist()
        ):
            parser.feed(fragment)
            parser.flush()
            for event, element in parser.read_events():
                if event == "start":
                    path.append(_local_name(element.tag))
                    continue
                match path:
                    case ["TRANSFER", "HEADERSECTION", "MODELS", "MODEL"]:
                        models.add(_get_xml_attribute(element, "NAME"))
                    case ["TRANSFER", "DATASECTION", _, name] if name in _TABLE_BY_TAG:
                        yield _parse_object(element)
                        element.clear()
                    case ["TRANSFER", "DATASECTION", _, name]:
                        raise ValueError(f"the transfer holds the unknown class {name}")
                path.pop()
        parser.close()
        if MODEL not in models:
            raise ValueError(f"not a transfer of the model {MODEL}")
        yield {}

    return _to_record_batches(generate_rows(), _OBJECT_SCHEMA)


def _parse_object(element: Element) -> dict:
    table = _TABLE_BY_TAG[_local_name(element.tag)]
    attributes = {}
    polygon = None
    for child in element:
        column = ROLE_COLUMNS.get(name := _local_name(child.tag), name.lower())
        if column == "geometrie":
            polygon = [
                _parse_ring(boundary) for boundary in child.iterfind(".//{*}BOUNDARY")
            ]
        elif column in FOREIGN_KEYS.get(table, {}):
            attributes[column] = _get_xml_attribute(child, "REF")
        elif column == "dokument":
            attributes[column] = child.findtext("{*}BINBLBOX")
        elif len(child):
            attributes[column] = child.findtext(".//{*}Text")
            attributes[f"{column}_lang"] = child.findtext(".//{*}Language")
        else:
            attributes[column] = child.text or ""
    row = (
        table,
        _get_xml_attribute(element, "TID"),
        attributes,
        polygon if any(polygon or ()) else None,
    )
    return dict(zip(_OBJECT_SCHEMA.names, row, strict=True))


def _parse_ring(boundary: Element) -> list[dict]:
    if boundary.find(".//{*}ARC") is not None:
        raise ValueError("the transfer holds arcs; the model takes straight edges only")
    points = (
        {_local_name(c.tag): c.text for c in coord}
        for coord in boundary.iterfind(".//{*}COORD")
    )
    return [{"x": float(point["C1"]), "y": float(point["C2"])} for point in points]


def _local_name(tag: str) -> str:
    return tag.rpartition("}")[2]


def _get_xml_attribute(element: Element, name: str) -> str | None:
    return next(
        (value for key, value in element.items() if _local_name(key) == name), None
    )


def _to_record_batches(rows: Iterable[dict], schema) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, to_arrow_schema(schema))
