"""Export the model as an INTERLIS 2.3 transfer (XTF), the Swiss federal submission format."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from wellfield.functions.geometry import is_present
from wellfield.functions.text import literal
from wellfield.model import BYTES, FOREIGN_KEYS, POLYGON, SCHEMAS, TEXT, struct
from wellfield.operators.frames import create_literal_df, stacked
from wellfield.sources.store import Transaction

# Identifiers of the federal minimal geodata model for planning-related water protection.
MODEL = "PlanerischerGewaesserschutz_LV95_V1_1"
MODEL_VERSION = "1.1"
MODEL_URI = "https://models.geo.admin.ch/BAFU/"

# topic -> table -> (INTERLIS class, attributes in transfer order)
TOPICS = {
    "GSBereiche": {
        "protection_sector": (
            "GSBereich",
            "Identifikator Geometrie Typ KantonaleTypBezeichnung Bemerkungen",
        ),
    },
    "GWSZonen": {
        "legal_status": (
            "Status",
            "Rechtsstatus Rechtskraftdatum Bemerkungen KantonalerStatus",
        ),
        "legal_document": (
            "Dokument",
            "Art Titel OffiziellerTitel Abkuerzung OffizielleNr Kanton Gemeinde publiziertAb "
            "Rechtsstatus TextImWeb Dokument",
        ),
        "protection_site": (
            "GWSAreal",
            "Identifikator Geometrie Bemerkungen Typ istAltrechtlich Status",
        ),
        "protection_zone": (
            "GWSZone",
            "Identifikator Geometrie Bemerkungen Typ KantonaleTypBezeichnung istAltrechtlich "
            "Status",
        ),
        "site_document": ("RechtsvorschriftGWSAreal", "Rechtsvorschrift GWSAreal"),
        "zone_document": ("RechtsvorschriftGWSZone", "Rechtsvorschrift GWSZone"),
    },
}

# An attribute's column is its name in lower case, except for these roles.
ROLE_COLUMNS = {"Status": "astatus", "GWSAreal": "site_id", "GWSZone": "zone_id"}

# Characters that are invalid in XML 1.0, even when escaped.
FORBIDDEN_CHARACTERS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"

_XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\n": "&#10;", "\r": "&#13;"}

# The model specifies coordinates with millimetre precision.
_COORDINATE_TYPE = "decimal(38, 3)"

_XML_HEADER = (
    '<?xml version="1.0" encoding="UTF-8"?>\n'
    '<TRANSFER xmlns="http://www.interlis.ch/INTERLIS2.3">\n'
    '<HEADERSECTION VERSION="2.3" SENDER="wellfield"><MODELS>'
    f'<MODEL NAME="{MODEL}" VERSION="{MODEL_VERSION}" URI="{MODEL_URI}"/>'
    "</MODELS></HEADERSECTION>\n"
    "<DATASECTION>"
)
_XML_FOOTER = "</DATASECTION>\n</TRANSFER>"

# Gzip is not splittable, so a compressed transfer is written as multiple small files.
OBJECTS_PER_FILE = 5000

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def write_transfer(
    txn: Transaction,
    name: str,
    tables: Mapping[str, DataFrame],
    compressed: bool = False,
) -> None:
    """Overwrite ``name`` with the `build_transfer_lines` output as plain or gzipped text files."""
    spark = txn.store.spark
    gzip_options = {"compression": "gzip", "maxRecordsPerFile": str(OBJECTS_PER_FILE)}
    lines = build_transfer_lines(spark, tables)
    previous_max_writers = spark.conf.get(_MAX_WRITERS_CONF)
    # Without a concurrent writer per section, each task sorts all its output and spills to disk.
    spark.conf.set(_MAX_WRITERS_CONF, "32")
    try:
        txn.replace(
            name, lines, ["section"], "text", gzip_options if compressed else None
        )
    finally:
        spark.conf.set(_MAX_WRITERS_CONF, previous_max_writers)


def build_transfer_lines(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Serialise ``tables`` as one ``line`` of XML per object, each in a numbered ``section``.

    Order matters only between sections, so the output can be written partitioned by section without
    a shuffle. Concatenating the files in path order yields a single XTF document.
    """
    sections = [_XML_HEADER]
    for topic, classes in TOPICS.items():
        sections.append(f'<{MODEL}.{topic} BID="{topic}">')
        sections += [
            tables[name].selectExpr(f"{_object_sql(topic, name)} AS line")
            for name in classes
        ]
        sections.append(f"</{MODEL}.{topic}>")
    sections.append(_XML_FOOTER)

    sections_by_key = {f"{i:02d}": section for i, section in enumerate(sections)}
    tags = [
        (key, section)
        for key, section in sections_by_key.items()
        if isinstance(section, str)
    ]
    object_lines = stacked(
        sections_by_key, sorted(sections_by_key.keys() - dict(tags)), "section", "line"
    )
    return object_lines.unionByName(
        create_literal_df(spark, tags, struct(section=TEXT, line=TEXT))
    )


def round_to_millimetres_sql(polygon: str) -> str:
    """Build SQL that rounds a polygon to the transfer's precision; null if it is missing."""
    x, y = (
        f"coalesce(double(try_cast(p.{a} AS {_COORDINATE_TYPE})), p.{a}) AS {a}"
        for a in "xy"
    )
    rounded = f"transform({polygon}, ring -> transform(ring, p -> struct({x}, {y})))"
    return f"if({is_present(polygon)}, {rounded}, NULL)"


def _object_sql(topic: str, table: str) -> str:
    class_name, attributes = TOPICS[topic][table]
    tag = f"{MODEL}.{topic}.{class_name}"
    tid_attribute = f"""' TID="', {_identifier_sql(table, "t_id")}, '"'"""
    children = ", ".join(
        _attribute_sql(table, attribute) for attribute in attributes.split()
    )
    return f"concat_ws('', '<{tag}', {tid_attribute}, '>', {children}, '</{tag}>')"


def _identifier_sql(table: str, key: str) -> str:
    """Build SQL for an ID that is unique across the transfer, even if two tables share a key."""
    head, _, tail = table.partition("_")
    id_prefix = tail if head in ("legal", "protection") else f"{head}link"
    return f"concat('{id_prefix}', {key})"


def _attribute_sql(table: str, attribute: str) -> str:
    """Build SQL for an attribute's XML element; null, and so omitted, if its value is null."""
    column = ROLE_COLUMNS.get(attribute, attribute.lower())
    schema = SCHEMAS[table]
    if parent := FOREIGN_KEYS.get(table, {}).get(column):
        return f"""concat('<{attribute} REF="', {_identifier_sql(parent, column)}, '"/>')"""
    if schema[column].dataType == POLYGON:
        return _element_sql(attribute, _surface_sql(column))
    if schema[column].dataType == BYTES:
        return _element_sql(
            attribute, _element_sql("BINBLBOX", f"replace(base64({column}), '\\r\\n')")
        )
    if f"{column}_lang" in schema.names:
        text_type = "LocalisedMText" if column == "bemerkungen" else "LocalisedText"
        children = _element_sql(
            "Language", _escape_text_sql(f"{column}_lang")
        ), _element_sql("Text", _escape_text_sql(column))
        localised = f"nullif(concat_ws('', {', '.join(children)}), '')"
        return _element_sql(
            attribute, _element_sql(f"LocalisationCH_V1.{text_type}", localised)
        )
    return _element_sql(attribute, _escape_text_sql(column))


def _element_sql(tag: str, content: str) -> str:
    return f"concat('<{tag}>', {content}, '</{tag}>')"


def _escape_text_sql(column: str) -> str:
    """Build SQL that XML-escapes ``column`` and replaces invalid characters with U+FFFD."""
    sql = f"regexp_replace(string({column}), {literal(FORBIDDEN_CHARACTERS)}, '\ufffd')"
    for character, escape in _XML_ESCAPES.items():
        sql = f"replace({sql}, {literal(character)}, '{escape}')"
    return sql


def _surface_sql(polygon: str) -> str:
    x, y = (
        f"nvl(string(try_cast(point.{a} AS {_COORDINATE_TYPE})), string(point.{a}))"
        for a in "xy"
    )
    coordinate = _element_sql(
        "COORD", f"{_element_sql('C1', x)}, {_element_sql('C2', y)}"
    )
    polyline = _element_sql(
        "POLYLINE", f"array_join(transform(ring, point -> {coordinate}), '')"
    )
    return _element_sql(
        "SURFACE",
        f"array_join(transform({polygon}, ring -> {_element_sql('BOUNDARY', polyline)}), '')",
    )
