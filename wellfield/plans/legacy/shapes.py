"""Decode and validate the WKB geometry of the legacy tables, including archived rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellfield.functions import wkb
from wellfield.model import LEGACY_TABLES, SRID
from wellfield.operators.frames import stacked
from wellfield.plans.migration.features import polygons
from wellfield.sources.tables import Source, open_tables


def _read_legacy_features(spark: SparkSession, source: Source) -> DataFrame:
    tables = open_tables(spark, source)
    return stacked(tables, LEGACY_TABLES, "source_table", "ogc_fid", "wkb_geometry")


def decode_legacy_polygons(spark: SparkSession, source: Source) -> DataFrame:
    """Explode all legacy geometry into one row per polygon, exactly as stored."""
    return polygons(_read_legacy_features(spark, source))


def check_legacy_geometry(spark: SparkSession, source: Source) -> DataFrame:
    """List features whose geometry does not match the declared type, a multipolygon in LV95."""
    problem_sql = f"""
        CASE WHEN header.state != 'present' THEN header.state
             WHEN header.srid != {SRID} THEN 'wrong_srid'
             WHEN header.srid IS NULL THEN 'no_srid'
             WHEN NOT header.is_multi THEN 'plain_polygon' END"""
    return (
        _read_legacy_features(spark, source)
        .filter("wkb_geometry IS NOT NULL")
        .withColumn("header", wkb.describe("wkb_geometry"))
        .selectExpr(
            "source_table", "ogc_fid", f"{problem_sql} AS problem", "header.srid"
        )
        .filter("problem IS NOT NULL")
    )
