"""Reconstruct version history from the validity dates of the legacy rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from wellfield.functions import wkb
from wellfield.functions.geometry import total_ring_area
from wellfield.model import LEGACY_CODE_COLUMNS
from wellfield.operators import grid
from wellfield.operators.frames import run_concurrently, union_all
from wellfield.operators.lookup import lookup
from wellfield.operators.reachability import find_chain_ends
from wellfield.operators.spatial_join import find_min_intersecting_match
from wellfield.plans.migration.features import polygons
from wellfield.sources.scratch import checkpoint
from wellfield.sources.tables import Source, open_tables


def legacy_stock_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and total area of the features valid at each year end, by table and code.

    A version is valid from ``new_date`` (inclusive) to ``archive_date`` (exclusive); a null date
    means unbounded. Versions are aggregated by year range before the ranges are exploded.
    """
    tables = open_tables(spark, source)
    versions_df = union_all(
        tables[name].selectExpr(
            f"'{name}' AS source_table",
            f"trim({code_column}) AS code",
            "year(new_date) AS since",
            "year(archive_date) - 1 AS until",
            "wkb_geometry",
        )
        for name, code_column in LEGACY_CODE_COLUMNS.items()
    )
    year_ranges_df = (
        versions_df.withColumn("decoded", wkb.decode("wkb_geometry"))
        .withColumn("area", expr(total_ring_area("decoded.polygons")))
        .groupBy("source_table", "code", "since", "until")
        .agg(expr("count(*) AS features"), expr("coalesce(sum(area), 0) AS area"))
    )
    table_bounds_df = versions_df.groupBy("source_table").agg(
        expr("min(since) AS first_year"), expr("max(since) AS last_year")
    )
    start_year = "greatest(since, first_year)"
    end_year = "least(until, last_year)"
    return (
        year_ranges_df.join(broadcast(table_bounds_df), "source_table")
        .filter(f"first_year IS NOT NULL AND {start_year} <= {end_year}")
        .withColumn("stock_year", expr(f"explode(sequence({start_year}, {end_year}))"))
        .groupBy("source_table", "stock_year", "code")
        .agg(expr("sum(features) AS features"), expr("sum(area) AS area"))
    )


def legacy_version_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each legacy zone to its latest version by following its chain of successors.

    The legacy system does not record which row replaced which. The successor of an archived row is
    the earliest inserted row that has the same code, starts on its archive date and intersects it.
    """
    zones_df = open_tables(spark, source)["legacy_zone"]
    common_exprs = ("trim(zone) AS code", "wkb_geometry")
    join_keys = ["code", "day"]
    archived_df = zones_df.filter("archive = 1 AND archive_date > new_date")
    archived_df = archived_df.selectExpr(
        "ogc_fid AS origin", "archive_date AS day", *common_exprs
    )
    candidates_df = zones_df.selectExpr(
        "ogc_fid AS target", "new_date AS day", *common_exprs
    )
    # Semi-join first to decode geometry only for rows that start on another row's archive date.
    candidates_df = lookup(
        candidates_df,
        checkpoint(archived_df.select(join_keys).distinct()),
        join_keys,
        "left_semi",
    )
    join_inputs = run_concurrently(
        {
            "left": partial(_decode_polygons, archived_df),
            "right": partial(_decode_polygons, candidates_df),
        }
    )
    successors_df = checkpoint(
        find_min_intersecting_match(
            **join_inputs, key="origin", partner="target", on=join_keys
        )
    )
    return (
        zones_df.selectExpr("ogc_fid AS origin")
        .join(
            successors_df.withColumnRenamed("target", "successor_fid"), "origin", "left"
        )
        .join(find_chain_ends(successors_df), "origin", "left")
        .selectExpr(
            "origin AS ogc_fid",
            "successor_fid",
            "coalesce(target, origin) AS latest_fid",
            "coalesce(hops, 0) AS hops",
        )
    )


def _decode_polygons(versions: DataFrame) -> DataFrame:
    return checkpoint(grid.with_bbox(polygons(versions).drop("member", "srid")))
