"""Divide the remaining work among editing teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wellfield.functions.geometry import box_centre, is_present
from wellfield.operators import grid
from wellfield.operators.components import build_star_edges, with_component
from wellfield.operators.frames import count_by_key
from wellfield.operators.learning import k_means
from wellfield.operators.lookup import lookup
from wellfield.plans.progress.completeness import open_objects
from wellfield.plans.spatial.parishes import join_parishes
from wellfield.sources.scratch import checkpoint
from wellfield.sources.tables import Source, open_tables


def parish_work_packages(spark: SparkSession, source: Source) -> DataFrame:
    """Group unfinished municipalities into work packages so no two teams edit the same object.

    Each package is a connected component of municipalities that share open objects.
    """
    tables = open_tables(spark, source)
    open_objects_df = checkpoint(grid.with_bbox(open_objects(tables, "geometrie")))
    parish_objects_df = checkpoint(
        join_parishes(tables, open_objects_df).selectExpr(
            "parish_id", "struct(object_id, layer) AS object"
        )
    )
    # Count each object once, under its lowest parish_id; all its municipalities share a package.
    owners_df = parish_objects_df.groupBy("object").agg(
        F.min("parish_id").alias("parish_id")
    )
    counts_df = count_by_key(
        "parish_id", {"met": parish_objects_df, "owned": owners_df}
    ).drop("met")
    members_df = with_component(
        counts_df,
        "parish_id",
        build_star_edges(parish_objects_df, "parish_id", "object"),
    )
    packages_df = members_df.groupBy("component").agg(
        expr("min(parish_id) AS package_id"),
        expr("count(*) AS parishes"),
        expr("sum(owned) AS open_objects"),
    )
    return lookup(members_df, packages_df, "component").drop("component", "owned")


def cluster_open_objects(
    spark: SparkSession, source: Source, teams: int = 8, seed: int = 1
) -> DataFrame:
    """Cluster open zones and sites into one region per team by k-means on bounding box centres."""
    tables = open_tables(spark, source)
    centre_sql = (
        f"if({is_present('geometrie')}, {box_centre('geometrie')}, NULL) AS centre"
    )
    points_df = open_objects(tables, centre_sql).selectExpr(
        "layer", "object_id AS t_id", "centre.*"
    )
    clusters_df = k_means(checkpoint(points_df).dropna(), teams, seed)
    return clusters_df.withColumnRenamed("cluster", "region_id")
