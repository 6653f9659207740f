"""Extents and areas aggregated by layer and group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    flatten,
    lit,
    nullifzero,
    percentile_approx,
)

from wellfield.functions import wkb
from wellfield.functions.area import common_area
from wellfield.functions.geometry import (
    BOX_COLUMNS,
    box_columns,
    is_present,
    point_count,
    ring_area,
)
from wellfield.model import CODE_LISTS, IN_FORCE, LAYERS, LEGACY_TABLES
from wellfield.operators import grid
from wellfield.operators.frames import stacked, union_all
from wellfield.operators.lookup import lookup
from wellfield.operators.numbering import number_rows
from wellfield.operators.overlay import dissolve, overlay
from wellfield.plans.links import objects, statuses
from wellfield.plans.spatial.parishes import MIN_OVERLAP
from wellfield.sources.scratch import checkpoint
from wellfield.sources.store import replace_tables
from wellfield.sources.tables import Source, open_tables

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# The rank error of an approximate quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 10_000


def _extent_aggregates(condition: str = "true") -> list[Column]:
    return [
        expr(f"{name[1:]}({name}) FILTER (WHERE {condition}) AS {name}")
        for name in BOX_COLUMNS
    ]


def layer_extents(spark: SparkSession, source: Source) -> DataFrame:
    """Return the bounding box, feature count and point count of each geometry table."""
    tables = open_tables(spark, source)
    rings = {layer: col("geometrie") for layer in LAYERS}
    rings["parish"] = flatten("geometrie")
    rings.update(
        {name: flatten(wkb.decode("wkb_geometry").polygons) for name in LEGACY_TABLES}
    )
    metrics = [f"{is_present('rings')} AS present", f"{point_count('rings')} AS points"]
    return union_all(
        tables[name]
        .select(column.alias("rings"))
        .selectExpr(*metrics, *box_columns("rings"))
        .agg(
            lit(name).alias("layer"),
            expr("count_if(present) AS features"),
            expr("count_if(NOT present) AS missing"),
            expr("coalesce(sum(points) FILTER (WHERE present), 0) AS points"),
            *_extent_aggregates("present"),
        )
        for name, column in rings.items()
    )


def area_by_type_and_status(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the count and area of zones and sites by type, legal status and old-law flag."""
    tables = open_tables(spark, source)
    area_sql = f"if({is_present('geometrie')}, {ring_area('geometrie')}, NULL) AS area"
    object_areas = objects(tables, "typ", "istaltrechtlich", "astatus", area_sql)
    return (
        lookup(object_areas, statuses(tables, "rechtsstatus"), "astatus", "left")
        .groupBy("layer", "typ", "rechtsstatus", "istaltrechtlich")
        .agg(
            expr("count(*) AS objects"),
            expr("count_if(area IS NULL) AS without_geometry"),
            expr("coalesce(sum(area), 0) AS area"),
        )
    )


def approx_area_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate quantiles of polygon area for each layer and type."""
    geometries = stacked(
        open_tables(spark, source), LAYERS, "layer", "typ", "geometrie"
    )
    quantiles = percentile_approx("area", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        geometries.filter(is_present("geometrie"))
        .withColumn("area", expr(ring_area("geometrie")))
        .groupBy("layer", "typ")
        .agg(expr("count(*) AS objects"), quantiles.alias("quantiles"))
        .selectExpr(
            "layer",
            "typ",
            "objects",
            *(f"quantiles[{i}] AS {n}" for i, n in enumerate(QUANTILES)),
        )
    )


def dissolve_zones_by_status(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Dissolve zones by legal status, write the result, and return area and extent per status."""
    zones = open_tables(spark, source)["protection_zone"].select(
        "t_id", "astatus", "geometrie"
    )
    zones = grid.with_bbox(zones.filter("astatus IS NOT NULL"))
    dissolved = dissolve(zones, ["astatus"])
    written = replace_tables(spark, target, {"status_outline": dissolved})[
        "status_outline"
    ]
    areas = written.groupBy("astatus").agg(
        expr(f"sum({ring_area('geometrie')}) AS area")
    )
    return (
        zones.groupBy("astatus")
        .agg(expr("count(*) AS zones"), *_extent_aggregates())
        .join(areas, "astatus", "left")
        .selectExpr("astatus", "zones", "coalesce(area, 0) AS area", *BOX_COLUMNS)
    )


def write_effective_protection_zones(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write a non-overlapping layer that assigns each location to the strictest zone in force.

    Precedence is S1, S2, S3, S3_kantonal, then all other types; ties go to the lowest key. Returns
    each zone's ``area`` and its remaining ``effective_area``. Slivers count as zero area.
    """
    tables = open_tables(spark, source)
    in_force = statuses(tables, "rechtsstatus").filter(f"rechtsstatus = '{IN_FORCE}'")
    zones = lookup(tables["protection_zone"], in_force, "astatus", "left_semi")
    precedence = array_position(
        lit([*CODE_LISTS["protection_zone", "typ"]]), col("typ")
    )
    ranked = number_rows(
        zones.filter(is_present("geometrie"))
        .select("t_id", "typ", "astatus", "geometrie")
        .orderBy(nullifzero(precedence).asc_nulls_last(), "t_id"),
        "rank",
    ).rows
    regions = checkpoint(
        overlay(ranked).withColumn("area", expr(ring_area("geometrie")))
    )
    effective_areas = regions.groupBy("rank").agg(F.sum("area").alias("effective_area"))
    effective_areas = effective_areas.filter(col("effective_area") > MIN_OVERLAP)
    effective_zones = regions.join(effective_areas, "rank").join(
        ranked.drop("geometrie"), "rank"
    )
    columns = ("t_id", "typ", "astatus", "geometrie")
    replace_tables(spark, target, {"effective_zone": effective_zones.select(*columns)})
    return (
        ranked.select(
            "rank", "t_id", "typ", common_area("array(geometrie)").alias("area")
        )
        .join(effective_areas, "rank", "left")
        .selectExpr(
            "t_id",
            "typ",
            f"if(area > {MIN_OVERLAP}D, area, 0) AS area",
            "coalesce(effective_area, 0) AS effective_area",
        )
    )
