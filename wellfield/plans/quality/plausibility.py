"""Plausibility checks for values that pass validation but are inconsistent with other data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wellfield.functions.text import fingerprint, normalise_text
from wellfield.model import DECISION, NEW_LAW_SINCE
from wellfield.operators.lookup import lookup
from wellfield.plans.links import (
    OBJECT_KEY_COLUMNS,
    documents,
    links,
    objects,
    statuses,
)
from wellfield.plans.spatial.parishes import join_parishes
from wellfield.sources.scratch import checkpoint
from wellfield.sources.tables import Source, open_tables


def legal_date_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find zones whose old-law flag or decision dates conflict with their effective date."""
    tables = open_tables(spark, source)
    zones_df = lookup(
        tables["protection_zone"].selectExpr(
            "t_id AS zone_id", "istaltrechtlich", "astatus"
        ),
        statuses(tables, "rechtskraftdatum").dropna(),
        "astatus",
    )
    decision_dates_df = lookup(
        tables["zone_document"].selectExpr(
            "zone_id", "rechtsvorschrift AS document_id"
        ),
        documents(tables, "publiziertab", where=f"titel = '{DECISION}'").dropna(),
        "document_id",
    )
    flag_mismatch_sql = (
        f"istaltrechtlich != (rechtskraftdatum < DATE '{NEW_LAW_SINCE}')"
    )
    return (
        zones_df.join(
            decision_dates_df.select("zone_id", "publiziertab").distinct(),
            "zone_id",
            "left",
        )
        .groupBy("zone_id", "rechtskraftdatum")
        .agg(
            expr("min(publiziertab) AS first_decision"),
            expr(f"bool_or({flag_mismatch_sql}) IS TRUE AS flag_differs"),
            expr("bool_and(publiziertab != rechtskraftdatum) IS TRUE AS date_differs"),
        )
        .filter("flag_differs OR date_differs")
    )


def find_document_parish_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find documents whose municipality number is null or does not match their objects' locations.

    Suggests the municipality that intersects the most linked objects; ties go to the lowest number.
    """
    tables = open_tables(spark, source)
    parish_objects_df = join_parishes(
        tables, objects(tables, "geometrie"), "bfs_gemeindenummer AS place"
    )
    return (
        links(tables)
        .distinct()
        .join(parish_objects_df.dropna(), OBJECT_KEY_COLUMNS)
        .groupBy("document_id", "place")
        .count()
        .join(documents(tables, "gemeinde"), "document_id")
        .groupBy("document_id", "gemeinde")
        .agg(
            expr("count(*) AS places"),
            expr("min(struct(-count, place)).place AS suggested"),
            expr("bool_or(place <=> gemeinde) AS fits"),
        )
        .filter("NOT fits")
        .drop("fits")
    )


def find_title_spelling_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Find official titles that differ only in case, whitespace or Unicode normalisation form."""
    documents_df = open_tables(spark, source)["legal_document"].filter(
        "offiziellertitel IS NOT NULL"
    )
    titles_df = checkpoint(
        documents_df.select(
            "t_id",
            normalise_text("offiziellertitel").alias("normal_title"),
            expr(f"{fingerprint('offiziellertitel')} AS spelling"),
        ).filter("normal_title != ''")
    )
    variant_groups_df = (
        titles_df.groupBy("normal_title")
        .agg(
            expr("min(t_id) AS first_id"), expr("count(DISTINCT spelling) AS spellings")
        )
        .filter("spellings > 1")
    )
    variants_df = lookup(titles_df.drop("spelling"), variant_groups_df, "normal_title")
    return variants_df.select("t_id", "normal_title", "first_id", "spellings")
