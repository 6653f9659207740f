"""Group documents and zones by the decisions and provisions that enact them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, expr

from wellfield.model import BINDING, DECISION
from wellfield.operators.components import build_star_edges, with_component
from wellfield.operators.lookup import lookup
from wellfield.plans.links import documents
from wellfield.sources.scratch import checkpoint
from wellfield.sources.store import replace_tables
from wellfield.sources.tables import Source, Tables, open_tables

EXPORT_COLUMNS = (
    "titel",
    "textimweb",
    "offiziellertitel",
    "publiziertab",
    "offiziellenr",
    "art",
    "rechtsstatus",
)


def _zone_links(tables: Tables) -> DataFrame:
    return (
        tables["zone_document"]
        .selectExpr("zone_id", "rechtsvorschrift AS document_id")
        .dropna()
    )


def export_documents_by_decision(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """For each cabinet decision (``year/number``), export all documents of the zones it enacts.

    The export is sorted by decision and document kind.
    """
    tables = open_tables(spark, source)
    links = _zone_links(tables)
    decision_number = "concat_ws('/', year(publiziertab), offiziellenr) AS rrb_nr"
    zone_decisions = lookup(
        links,
        documents(tables, decision_number, where=f"titel = '{DECISION}'"),
        "document_id",
    )
    # Deduplicate both sides first: a zone's duplicate links would fan out in the join.
    decision_documents = (
        zone_decisions.select("zone_id", "rrb_nr")
        .distinct()
        .join(links.distinct(), "zone_id")
        .select("rrb_nr", "document_id")
        .distinct()
    )
    export = (
        lookup(
            decision_documents,
            documents(tables, *EXPORT_COLUMNS),
            "document_id",
            keys_like=links,
        )
        .select("rrb_nr", "document_id", *EXPORT_COLUMNS)
        .orderBy("rrb_nr", asc_nulls_last("titel"), "document_id")
    )
    return replace_tables(spark, target, {"decision_document": export})[
        "decision_document"
    ]


def group_zones_into_dossiers(spark: SparkSession, source: Source) -> DataFrame:
    """Group zones into dossiers: connected components of zones that share legal provisions."""
    tables = open_tables(spark, source)
    provisions = documents(tables, where=f"art = '{BINDING}'")
    zones = tables["protection_zone"].selectExpr("t_id AS zone_id")
    links = lookup(_zone_links(tables), provisions, "document_id")
    links = checkpoint(links.join(zones, "zone_id"))
    # Count each document once, under its lowest zone ID; all its zones are in the same dossier.
    first_zone_per_document = links.groupBy("document_id").agg(
        F.min("zone_id").alias("zone_id")
    )
    zones = zones.join(
        first_zone_per_document.groupBy("zone_id").count(), "zone_id", "left"
    )
    members = with_component(
        zones, "zone_id", build_star_edges(links, "zone_id", "document_id")
    )
    dossiers = members.groupBy("component").agg(
        expr("min(zone_id) AS dossier_id"),
        expr("count(*) AS zones"),
        expr("coalesce(sum(count), 0) AS documents"),
    )
    return lookup(members, dossiers, "component").drop("component", "count")
