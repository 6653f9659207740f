"""Spatial joins between objects and municipalities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wellfield.functions.area import common_area
from wellfield.functions.geometry import is_present
from wellfield.model import LAYERS
from wellfield.operators import grid
from wellfield.operators.coverage import compute_covered_areas
from wellfield.operators.spatial_join import (
    to_disjoint_polygons,
    find_intersecting_pairs,
    compute_intersection_areas,
)
from wellfield.plans.links import objects
from wellfield.sources.tables import Source, Tables, open_tables

# In square metres. Smaller intersections are digitising slivers, not overlaps.
MIN_OVERLAP = 0.1

# Tolerance for floating-point error in the area of a degenerate polygon.
AREA_EPSILON = 1e-6


def join_parishes(
    tables: Tables, df: DataFrame, parish_expr: str = "t_id AS parish_id"
) -> DataFrame:
    """Return distinct pairs of a municipality's ``parish_expr`` and intersecting ``df`` rows."""
    return find_intersecting_pairs(
        grid.members(tables["parish"].selectExpr(parish_expr, "geometrie")), df
    )


def fill_missing_parish_counts(tables: Tables, counts: DataFrame) -> DataFrame:
    """Return ``counts`` by ``parish_id`` for all municipalities, filling missing counts with 0."""
    parishes = tables["parish"].selectExpr("t_id AS parish_id")
    return parishes.join(counts, "parish_id", "left").fillna(0)


def parish_object_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Assign every zone, site and sector to each municipality that it intersects."""
    tables = open_tables(spark, source)
    return join_parishes(tables, objects(tables, "typ", "geometrie", layers=LAYERS))


def parish_zone_areas(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each zone's area per municipality, in square metres and as a share of the zone."""
    tables = open_tables(spark, source)
    parishes = to_disjoint_polygons(
        tables["parish"].selectExpr("t_id AS parish_id", "geometrie")
    )
    zones = tables["protection_zone"].withColumnRenamed("t_id", "zone_id")
    zone_areas = zones.filter(is_present("geometrie")).select(
        "zone_id", "typ", common_area("array(geometrie)").alias("whole")
    )
    return (
        compute_intersection_areas(parishes, zones.select("zone_id", "geometrie"))
        .filter(f"area > {MIN_OVERLAP}D")
        .join(zone_areas, "zone_id")
        .selectExpr(
            "parish_id",
            "zone_id",
            "typ",
            "area",
            "least(area / whole, 1D) AS zone_share",
        )
    )


def approx_protected_share(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of each municipality's area covered by zones or sites, and by sectors.

    Overlaps count once. The shares are sums over grid cells, exact up to floating-point error.
    They are null for a municipality without area.
    """
    tables = open_tables(spark, source)
    regions = tables["parish"].selectExpr("t_id AS region", "geometrie")
    geometries = objects(tables, "geometrie", layers=LAYERS).selectExpr(
        "if(layer = 'protection_sector', 'sector', 'zone') AS kind", "geometrie"
    )
    kinds = ("zone", "sector")
    covered_areas = (
        compute_covered_areas(regions, geometries)
        .groupBy("region")
        .agg(
            *(
                expr(f"sum(area) FILTER (WHERE kind = '{kind}') AS {kind}")
                for kind in kinds
            )
        )
    )
    region_area = common_area(
        f"if({is_present('flatten(geometrie)')}, geometrie, NULL)"
    )
    share_exprs = (
        f"if(land > {AREA_EPSILON}D, least(coalesce({kind}, 0) / land, 1D), NULL) AS {kind}_share"
        for kind in kinds
    )
    return (
        regions.select("region", region_area.alias("land"))
        .join(covered_areas, "region", "left")
        .selectExpr("region AS parish_id", *share_exprs)
    )
