"""Reports on the cabinet decisions referenced by the legacy zones and sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, year

from wellfield.plans.migration.features import DECISION, IS_CURRENT, IS_SITE
from wellfield.plans.migration.rows import explode_decision_documents
from wellfield.sources.tables import Source, open_tables

# Business key of a decision. A year-only key is indistinguishable from a number-only key.
DECISION_KEY = "concat_ws('$', year(rrb_date), rrbnr)"


def _read_zone_decisions(spark: SparkSession, source: Source) -> DataFrame:
    zones_df = open_tables(spark, source)["legacy_zone"]
    return zones_df.filter(f"{IS_CURRENT} AND zone IS NOT NULL").selectExpr(
        f"if({IS_SITE}, 'site', 'zone') AS object_class", "rrbnr", "rrb_date"
    )


def derive_decision_documents(spark: SparkSession, source: Source) -> DataFrame:
    """List the three documents that the migration will create for each decision."""
    decisions_df = (
        _read_zone_decisions(spark, source)
        .groupBy("object_class", year("rrb_date").alias("decision_year"), "rrbnr")
        .agg(F.max("rrb_date").alias("rrb_date"))
    )
    return explode_decision_documents(decisions_df).selectExpr(
        "object_class",
        "decision_year",
        "rrbnr",
        "titel",
        f"{DECISION_KEY} AS decision_key",
        "art",
        "offiziellenr",
        "publiziertab",
        "kanton",
        "rechtsstatus",
    )


def decision_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find decision keys that lack a year or number, match two decisions, or have several dates."""
    return (
        _read_zone_decisions(spark, source)
        .groupBy("object_class", "rrbnr", "rrb_date")
        .count()
        .groupBy("object_class", expr(f"{DECISION_KEY} AS decision_key"))
        .agg(
            expr("sum(count) AS features"),
            expr(f"count(DISTINCT {DECISION}) AS decisions"),
            expr("count(rrb_date) AS dates"),
            expr("min(rrb_date) AS first_date"),
            expr("max(rrb_date) AS last_date"),
            expr("bool_or(rrb_date IS NULL OR rrbnr IS NULL) AS incomplete"),
        )
        .filter("incomplete OR dates > 1")
    )
