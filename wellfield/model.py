"""The data model: table schemas, foreign keys and code lists.

Column names and coded values are German because the federal geodata model prescribes them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

# Swiss LV95: planar coordinates in metres.
SRID = 2056

BIGINT = LongType()
INT = IntegerType()
SMALLINT = ShortType()
TEXT = StringType()
BYTES = BinaryType()
DATE = DateType()
DOUBLE, BOOLEAN = DoubleType(), BooleanType()


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


POINT = struct(x=DOUBLE, y=DOUBLE)
POLYGON = ArrayType(ArrayType(POINT))
MULTIPOLYGON = ArrayType(POLYGON)

SCHEMAS = {
    "legacy_zone": struct(
        ogc_fid=BIGINT,
        wkb_geometry=BYTES,
        zone=TEXT,
        new_date=DATE,
        archive_date=DATE,
        archive=SMALLINT,
        rrbnr=INT,
        rrb_date=DATE,
    ),
    "legacy_inflow": struct(
        ogc_fid=BIGINT,
        wkb_geometry=BYTES,
        name=TEXT,
        im_kanton=DOUBLE,
        typ=TEXT,
        archive=SMALLINT,
        archive_date=DATE,
        new_date=DATE,
    ),
    "legacy_sector": struct(
        ogc_fid=BIGINT,
        wkb_geometry=BYTES,
        erf_datum=INT,
        zone=TEXT,
        erfasser=TEXT,
        symbol=INT,
        new_date=DATE,
        archive_date=DATE,
        archive=SMALLINT,
    ),
    "parish": struct(
        t_id=BIGINT,
        gemeindename=TEXT,
        bfs_gemeindenummer=INT,
        geometrie=MULTIPOLYGON,
    ),
    "legal_status": struct(
        t_id=BIGINT,
        rechtsstatus=TEXT,
        rechtskraftdatum=DATE,
        bemerkungen=TEXT,
        bemerkungen_lang=TEXT,
        kantonalerstatus=TEXT,
        kantonalerstatus_lang=TEXT,
    ),
    "protection_site": struct(
        t_id=BIGINT,
        identifikator=TEXT,
        geometrie=POLYGON,
        bemerkungen=TEXT,
        bemerkungen_lang=TEXT,
        typ=TEXT,
        istaltrechtlich=BOOLEAN,
        astatus=BIGINT,
    ),
    "protection_zone": struct(
        t_id=BIGINT,
        identifikator=TEXT,
        geometrie=POLYGON,
        bemerkungen=TEXT,
        bemerkungen_lang=TEXT,
        typ=TEXT,
        kantonaletypbezeichnung=TEXT,
        kantonaletypbezeichnung_lang=TEXT,
        istaltrechtlich=BOOLEAN,
        astatus=BIGINT,
    ),
    "legal_document": struct(
        t_id=BIGINT,
        art=TEXT,
        titel=TEXT,
        offiziellertitel=TEXT,
        abkuerzung=TEXT,
        offiziellenr=TEXT,
        kanton=TEXT,
        gemeinde=INT,
        publiziertab=DATE,
        rechtsstatus=TEXT,
        textimweb=TEXT,
        dokument=BYTES,
    ),
    "protection_sector": struct(
        t_id=BIGINT,
        identifikator=TEXT,
        geometrie=POLYGON,
        typ=TEXT,
        kantonaletypbezeichnung=TEXT,
        kantonaletypbezeichnung_lang=TEXT,
        bemerkungen=TEXT,
        bemerkungen_lang=TEXT,
    ),
    "site_document": struct(t_id=BIGINT, rechtsvorschrift=BIGINT, site_id=BIGINT),
    "zone_document": struct(t_id=BIGINT, rechtsvorschrift=BIGINT, zone_id=BIGINT),
    "document_hint": struct(t_id=BIGINT, ursprung=BIGINT, hinweis=BIGINT),
}

# The column that holds each legacy table's type code.
LEGACY_CODE_COLUMNS = {
    "legacy_zone": "zone",
    "legacy_inflow": "typ",
    "legacy_sector": "zone",
}
LEGACY_TABLES = tuple(LEGACY_CODE_COLUMNS)

# In load order: parent tables come before the tables that reference them.
MODEL_TABLES = (
    "legal_status",
    "protection_site",
    "protection_zone",
    "legal_document",
    "protection_sector",
    "site_document",
    "zone_document",
)

LAYERS = ("protection_zone", "protection_site", "protection_sector")


class LinkTable(NamedTuple):
    """A junction table between a layer's objects and documents, and its object foreign key."""

    name: str
    object_column: str


# Zones and sites are enacted by legal documents; sectors are not.
LINK_TABLES = {
    "protection_zone": LinkTable("zone_document", "zone_id"),
    "protection_site": LinkTable("site_document", "site_id"),
}
ENACTED_LAYERS = tuple(LINK_TABLES)

# table -> foreign key column -> referenced table (by t_id)
FOREIGN_KEYS = {
    "protection_zone": {"astatus": "legal_status"},
    "protection_site": {"astatus": "legal_status"},
    "zone_document": {
        "rechtsvorschrift": "legal_document",
        "zone_id": "protection_zone",
    },
    "site_document": {
        "rechtsvorschrift": "legal_document",
        "site_id": "protection_site",
    },
    "document_hint": {"ursprung": "legal_document", "hinweis": "legal_document"},
}

# Coded values of the model.
IN_FORCE = "inKraft"
BINDING = "Rechtsvorschrift"
LEGAL_BASIS = "GesetzlicheGrundlage"
HINT = "Hinweis"
DECISION = "Regierungsratsbeschluss"
REGULATION = "Schutzzonenreglement"
PLAN = "Schutzzonenplan"
DOCUMENT_KINDS = (DECISION, REGULATION, PLAN)
UNRESOLVED_KIND = "_ANDERE"
SITE_TYPE = "Areal"
CANTON = "SO"
LANGUAGE = "de"
LEGAL_STATES = (IN_FORCE, "provisorisch", "aufgehoben")

# The official abbreviations of the 26 cantons, then Liechtenstein and the Confederation.
CANTON_CODES = tuple(
    "ZH BE LU UR SZ OW NW GL ZG FR SO BS BL SH AR AI SG GR AG TG TI VD VS NE GE JU FL CH".split()
)

CODE_LISTS = {
    ("protection_zone", "typ"): ("S1", "S2", "S3", "S3_kantonal"),
    ("protection_site", "typ"): (SITE_TYPE,),
    ("protection_sector", "typ"): ("Ao", "Au", "Zo", "Zu", "UB"),
    ("legal_document", "art"): (BINDING, LEGAL_BASIS, HINT),
    ("legal_document", "rechtsstatus"): LEGAL_STATES,
    ("legal_status", "rechtsstatus"): LEGAL_STATES,
}

# Zones enacted before this date fall under the old law.
NEW_LAW_SINCE = "2001-01-01"


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast ``df`` to the schema of ``table``, filling missing columns with null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({field.name if field.name in existing_columns else 'NULL'} "
            f"AS {field.dataType.simpleString()}) AS {field.name}"
            for field in SCHEMAS[table]
        )
    )
