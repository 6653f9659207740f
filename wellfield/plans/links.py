"""Unified views of zones and sites and of their document links.

Objects have the composite key (``layer``, ``object_id``), since IDs may collide across tables.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from wellfield.model import ENACTED_LAYERS, HINT, LINK_TABLES
from wellfield.operators.frames import stacked, union_all
from wellfield.sources.tables import Tables

OBJECT_KEY_COLUMNS = ["object_id", "layer"]

# A document is legally binding unless its type is informational (HINT) or unknown (null).
IS_BINDING = f"art != '{HINT}'"


def objects(
    tables: Tables, *columns: str, layers: Iterable[str] = ENACTED_LAYERS
) -> DataFrame:
    """Union the objects of ``layers``, selecting the given column expressions."""
    return stacked(tables, layers, "layer", "t_id AS object_id", *columns)


def links(tables: Tables, *columns: str) -> DataFrame:
    """Union the link tables as ``layer``, ``object_id`` and ``document_id``. Supports streaming."""
    return union_all(
        tables[link.name].selectExpr(
            f"'{layer}' AS layer",
            f"{link.object_column} AS object_id",
            "rechtsvorschrift AS document_id",
            *columns,
        )
        for layer, link in LINK_TABLES.items()
    )


def documents(tables: Tables, *columns: str, where: str = "true") -> DataFrame:
    """Return the documents keyed by ``document_id``, with the given column expressions."""
    return (
        tables["legal_document"]
        .filter(where)
        .selectExpr("t_id AS document_id", *columns)
    )


def statuses(tables: Tables, *columns: str) -> DataFrame:
    """Return the legal statuses keyed by ``astatus``, with the given column expressions."""
    return tables["legal_status"].selectExpr("t_id AS astatus", *columns)
