"""Spatial relationships between zones, sites and sectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64

from wellfield.functions.geometry import (
    BOX_COLUMNS,
    canonicalise_polygon,
    is_present,
    geometry_hash,
)
from wellfield.model import LAYERS
from wellfield.operators import grid
from wellfield.operators.components import with_component
from wellfield.operators.frames import stacked
from wellfield.operators.lookup import lookup
from wellfield.operators.nearest import nearest_neighbour_join
from wellfield.operators.shapes import deduplicate_shapes
from wellfield.operators.spatial_join import (
    build_connectivity_edges,
    spatial_semi_join,
    find_intersecting_pairs,
    compute_intersection_areas,
)
from wellfield.plans.links import OBJECT_KEY_COLUMNS, objects
from wellfield.plans.spatial.parishes import MIN_OVERLAP
from wellfield.sources.scratch import checkpoint
from wellfield.sources.tables import Source, open_tables

CATCHMENT_ZONE = "S1"

# outer zone type -> the type that it surrounds
INNER_TYPE_BY_OUTER = {"S2": "S1", "S3": "S2", "S3_kantonal": "S2"}


def find_zone_overlaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of overlapping zones and their intersection area."""
    zones = open_tables(spark, source)["protection_zone"]
    join_sides = (
        zones.selectExpr(
            f"t_id AS zone_{side}",
            f"typ AS typ_{side}",
            f"astatus AS status_{side}",
            "geometrie",
        )
        for side in "ab"
    )
    return (
        compute_intersection_areas(*join_sides, where="zone_a < zone_b")
        .filter(f"area > {MIN_OVERLAP}D")
        .selectExpr(
            "zone_a",
            "zone_b",
            "area",
            "(typ_a = typ_b) IS TRUE AS same_typ",
            "(status_a = status_b) IS TRUE AS same_status",
        )
    )


def zone_sector_overlay(spark: SparkSession, source: Source) -> DataFrame:
    """Count the sectors that each zone and site intersects, and list their types."""
    tables = open_tables(spark, source)
    sectors = deduplicate_shapes(
        tables["protection_sector"],
        ["typ"],
        "min(t_id) AS sector_id",
        "count(*) AS copies",
    )
    geometries = objects(tables, "geometrie")
    sector_stats = (
        find_intersecting_pairs(sectors.drop("shape"), deduplicate_shapes(geometries))
        .groupBy("shape")
        .agg(
            expr("sum(copies) AS sectors"),
            expr("sort_array(collect_set(typ)) AS types"),
        )
    )
    hash_sql = (
        f"if({is_present('geometrie')}, {geometry_hash('geometrie')}, NULL) AS shape"
    )
    return lookup(
        geometries.selectExpr(*OBJECT_KEY_COLUMNS, hash_sql),
        checkpoint(sector_stats),
        "shape",
        "left",
    ).selectExpr(
        "layer",
        "object_id AS t_id",
        "coalesce(sectors, 0) AS sectors",
        "coalesce(types, array()) AS sector_types",
    )


def find_isolated_inner_zones(spark: SparkSession, source: Source) -> DataFrame:
    """Find S1 and S2 zones that intersect no zone of the next outer type with the same status."""
    zones = open_tables(spark, source)["protection_zone"].filter("astatus IS NOT NULL")
    inner = zones.filter(col("typ").isin(*set(INNER_TYPE_BY_OUTER.values())))
    inner = inner.select("t_id", "typ", "astatus", "geometrie")
    outer = zones.filter(col("typ").isin(*INNER_TYPE_BY_OUTER)).replace(
        INNER_TYPE_BY_OUTER, subset="typ"
    )
    outer = outer.select("typ", "astatus", "geometrie")
    matched = spatial_semi_join(inner, outer, "t_id", on=["astatus", "typ"])
    candidates = inner.filter(is_present("geometrie")).drop("geometrie")
    return candidates.join(matched, "t_id", "left_anti")


def find_nearest_zone_to_site(
    spark: SparkSession, source: Source, max_distance: float = 5000.0
) -> DataFrame:
    """Find the nearest catchment zone (S1) within ``max_distance`` metres of each site."""
    tables = open_tables(spark, source)
    sites = tables["protection_site"].selectExpr("t_id AS seeker", "geometrie")
    zones = tables["protection_zone"].filter(f"typ = '{CATCHMENT_ZONE}'")
    nearest = nearest_neighbour_join(
        sites, zones.selectExpr("t_id AS candidate", "geometrie"), max_distance
    )
    return sites.join(nearest, "seeker", "left").selectExpr(
        "seeker AS site_id", "candidate AS zone_id", "distance"
    )


def group_contiguous_zones(spark: SparkSession, source: Source) -> DataFrame:
    """Group zones into protected areas, the connected components of intersecting zones."""
    zones = open_tables(spark, source)["protection_zone"]
    vertices = zones.selectExpr("t_id AS zone_id", "astatus")
    zone_components = with_component(
        vertices, "zone_id", build_connectivity_edges(zones, "t_id")
    )
    component_stats = zone_components.groupBy("component").agg(
        expr("min(zone_id) AS area_id"),
        expr("count(*) AS zones"),
        expr("count(DISTINCT astatus) AS statuses"),
    )
    return lookup(zone_components, component_stats, "component").drop(
        "component", "astatus"
    )


def find_duplicate_polygons(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate polygons within each layer, ignoring start vertex and winding order."""
    polygons = grid.with_bbox(
        stacked(open_tables(spark, source), LAYERS, "layer", "t_id", "geometrie")
    )
    polygons = polygons.withColumn("box", xxhash64("layer", *BOX_COLUMNS)).drop(
        *BOX_COLUMNS
    )
    # Canonicalisation is expensive, and only polygons with the same bounding box can be equal.
    duplicate_bboxes = checkpoint(polygons.groupBy("box").count().filter("count > 1"))
    canonical_hashes = checkpoint(
        lookup(polygons, duplicate_bboxes, "box", "left_semi")
        .withColumn("form", expr(canonicalise_polygon("geometrie")))
        .selectExpr("layer", "t_id", f"{geometry_hash('form')} AS shape")
    )
    duplicate_groups = (
        canonical_hashes.groupBy("shape", "layer")
        .agg(expr("min(t_id) AS first_id"), expr("count(*) AS copies"))
        .filter("copies > 1")
    )
    return lookup(canonical_hashes, duplicate_groups, ["shape", "layer"]).drop("shape")
