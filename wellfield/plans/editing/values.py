"""Bulk edits of attribute values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from wellfield.functions.text import literal
from wellfield.model import CANTON, IN_FORCE, LANGUAGE, MODEL_TABLES, SCHEMAS
from wellfield.operators.frames import union_all
from wellfield.sources.store import replace_tables
from wellfield.sources.tables import Source, open_tables

# Default values that the editing forms apply to new rows.
DEFAULTS = {
    "legal_document": {"kanton": CANTON, "rechtsstatus": IN_FORCE},
    "legal_status": {"rechtsstatus": IN_FORCE},
    "protection_zone": {
        "bemerkungen_lang": LANGUAGE,
        "kantonaletypbezeichnung_lang": LANGUAGE,
    },
    "protection_site": {"bemerkungen_lang": LANGUAGE},
    "protection_sector": {"bemerkungen_lang": LANGUAGE},
}


def apply_edit_defaults(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Fill nulls with the defaults of the editing forms, and return a log of the filled values."""
    tables = open_tables(spark, source)
    filled_tables = {
        name: tables[name].fillna(defaults) for name, defaults in DEFAULTS.items()
    }
    audit_log = union_all(
        _unpivot_columns(
            tables[name],
            name,
            (
                (c, f"if({c} IS NULL, {literal(v)}, NULL) AS new_value")
                for c, v in defaults.items()
            ),
        )
        for name, defaults in DEFAULTS.items()
    ).filter("new_value IS NOT NULL")
    return replace_tables(spark, target, {**filled_tables, "filled_value": audit_log})[
        "filled_value"
    ]


def localised_texts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Unpivot every text column and its ``_lang`` column into one table of localised texts."""
    tables = open_tables(spark, source)
    unpivoted = []
    for name in MODEL_TABLES:
        columns = SCHEMAS[name].names
        if text_columns := [
            column for column in columns if f"{column}_lang" in columns
        ]:
            fields = (
                (
                    text_column,
                    f"{text_column}_lang AS alanguage, {text_column} AS atext",
                )
                for text_column in text_columns
            )
            unpivoted.append(
                _unpivot_columns(tables[name], name, fields).filter("atext IS NOT NULL")
            )
    return replace_tables(spark, target, {"localised_text": union_all(unpivoted)})[
        "localised_text"
    ]


def _unpivot_columns(
    df: DataFrame, table: str, fields: Iterable[tuple[str, str]]
) -> DataFrame:
    """Unpivot to one row per input row and listed column, with that column's SQL expressions."""
    structs = ", ".join(
        f"struct('{column}' AS column_name, {value_exprs})"
        for column, value_exprs in fields
    )
    return df.selectExpr(
        f"'{table}' AS table_name", "t_id", f"inline(array({structs}))"
    )
