"""Source filters and mappings that transform legacy rows into model objects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wellfield import model
from wellfield.functions import wkb
from wellfield.functions.text import literal, recode
from wellfield.operators.frames import union_all
from wellfield.sources.tables import Tables

# The legacy code of a protection site. Unlike the codes below, it is compared untrimmed.
SITE_CODE = "SARE"

# legacy table -> legacy code -> model type
TYPE_MAPPING = {
    "legacy_zone": {"GZ1": "S1", "GZ2": "S2", "GZ2B": "S2", "GZ3": "S3"},
    "legacy_inflow": {"Zo": "Zo", "Zu": "Zu"},
    "legacy_sector": {"B": "UB", "O": "Ao", "U": "Au"},
}

# Fallback type for unmapped codes. The spelling matches the values stored in existing models.
UNMAPPED_MARKER = "Umbauproblem"
UNMAPPED_TYPE_TEMPLATE = (
    UNMAPPED_MARKER + ": Nicht behandelte Codierung von Attibut [{column}]"
)

# An object's remark starts with its lineage key: this prefix followed by "<ogc_fid>-<member>".
LINEAGE_PREFIXES = {
    "legacy_zone": "Altdaten-FID: ",
    "legacy_inflow": "Altdaten-FID (gszustr): ",
    "legacy_sector": "Altdaten-FID (gsab): ",
}

IS_CURRENT = "archive = 0"
IS_IN_CANTON = "im_kanton = 1"
IS_SITE = f"zone = '{SITE_CODE}'"

# layer -> legacy table -> filter predicate. A null zone code matches neither zones nor sites.
SOURCE_FILTERS = {
    "protection_sector": {
        "legacy_inflow": f"{IS_CURRENT} AND {IS_IN_CANTON}",
        "legacy_sector": IS_CURRENT,
    },
    "protection_zone": {"legacy_zone": f"{IS_CURRENT} AND NOT {IS_SITE}"},
    "protection_site": {"legacy_zone": f"{IS_CURRENT} AND {IS_SITE}"},
}

# A decision is keyed by year and number, both nullable. The separator is always included, so a
# year-only key never collides with a number-only key.
DECISION = "concat_ws('', year(rrb_date), '$', rrbnr)"


def model_type_sql(table: str) -> str:
    """Return a SQL expression that maps the code column of legacy ``table`` to a model type."""
    column = model.LEGACY_CODE_COLUMNS[table]
    return recode(
        column, TYPE_MAPPING[table], UNMAPPED_TYPE_TEMPLATE.format(column=column)
    )


def features(legacy_tables: Tables, layer: str) -> DataFrame:
    """Select the legacy rows for ``layer`` and map their attributes. Supports streaming."""

    def build_select_exprs(table: str) -> list[str]:
        common_exprs = [
            f"{literal(LINEAGE_PREFIXES[table])} AS trace_prefix",
            "ogc_fid",
            "wkb_geometry",
        ]
        if layer == "protection_sector":
            return [*common_exprs, f"{model_type_sql(table)} AS typ"]
        type_sql = literal(model.SITE_TYPE)
        old_law_sql = "false"
        if layer == "protection_zone":
            type_sql = model_type_sql(table)
            old_law_sql = f"coalesce(rrb_date < DATE '{model.NEW_LAW_SINCE}', false)"
        decision_exprs = [f"{DECISION} AS decision", "rrbnr", "rrb_date"]
        return [
            *common_exprs,
            f"{type_sql} AS typ",
            f"{old_law_sql} AS istaltrechtlich",
            *decision_exprs,
        ]

    return union_all(
        legacy_tables[table].filter(predicate).selectExpr(*build_select_exprs(table))
        for table, predicate in SOURCE_FILTERS[layer].items()
    )


def polygons(df: DataFrame, plain_member: int = 0) -> DataFrame:
    """Explode ``wkb_geometry`` into one row per polygon: ``member``, ``srid`` and ``geometrie``.

    Multipolygon members are numbered from 1, and a plain polygon gets ``plain_member``. Rows
    without geometry are dropped.
    """
    passthrough_columns = df.drop("wkb_geometry").columns
    return (
        df.select(*passthrough_columns, wkb.decode("wkb_geometry").alias("decoded"))
        .selectExpr(
            *passthrough_columns, "decoded.is_multi", "decoded.srid", "decoded.polygons"
        )
        .selectExpr("*", "posexplode(polygons) AS (place, geometrie)")
        .withColumn("member", expr(f"if(is_multi, place + 1, {plain_member})"))
        .select(*passthrough_columns, "member", "srid", "geometrie")
    )


def polygons_with_lineage(features_df: DataFrame, plain_member: int = 0) -> DataFrame:
    """Explode the output of `features` into polygons, each with its lineage key as the remark."""
    return polygons(features_df, plain_member).selectExpr(
        "* EXCEPT (trace_prefix, ogc_fid, member, srid)",
        "concat(trace_prefix, ogc_fid, '-', member) AS bemerkungen",
        f"'{model.LANGUAGE}' AS bemerkungen_lang",
    )


def decisions(features_df: DataFrame) -> DataFrame:
    """Return one row per ``decision`` in zone or site `features`, with its number and latest date."""
    return features_df.groupBy("decision", "rrbnr").agg(
        F.max("rrb_date").alias("rrb_date")
    )


def origin_columns() -> list[str]:
    """Return SQL that parses ``source_table``, ``ogc_fid`` and ``member`` from an object's remark."""
    when_clauses = " ".join(
        f"WHEN startswith(bemerkungen, {literal(prefix)}) THEN '{table}'"
        for table, prefix in LINEAGE_PREFIXES.items()
    )
    regexp_args = "bemerkungen, ': (-?[0-9]+)-([0-9]+)$'"
    return [
        f"CASE {when_clauses} END AS source_table",
        f"bigint(regexp_extract({regexp_args}, 1)) AS ogc_fid",
        f"int(regexp_extract({regexp_args}, 2)) AS member",
    ]
