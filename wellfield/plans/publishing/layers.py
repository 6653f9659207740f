"""Layers for the public map."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, to_json

from wellfield.functions import rings
from wellfield.functions.geometry import BOX_COLUMNS, is_present, point_count, rectangle
from wellfield.functions.predicates import intersects_in_window
from wellfield.model import LAYERS
from wellfield.operators import grid
from wellfield.operators.frames import stacked
from wellfield.operators.lookup import lookup
from wellfield.plans.links import (
    OBJECT_KEY_COLUMNS,
    documents,
    links,
    objects,
    statuses,
)
from wellfield.sources.store import replace_tables
from wellfield.sources.tables import Source, Tables, open_tables

PUBLISHED_TABLE = "published_object"
PUBLISHED_VIEW = "published_object_text"
DOCUMENT_FIELDS = (
    "art",
    "titel",
    "offiziellertitel",
    "offiziellenr",
    "publiziertab",
    "textimweb",
)

TILE_METRES = 1000
# Side length of a square block, in tiles. Each block is stored as one partition.
BLOCK_TILES = 64


def publish_zones_and_sites(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish zones and sites as one denormalised layer with their effective date and documents.

    The table stores documents as an array of structs. The returned DataFrame, also registered as
    the temporary view ``published_object_text``, serialises them to JSON for clients that cannot
    read nested columns.
    """
    tables = open_tables(spark, source)
    links_df = links(tables).dropna()
    linked_docs_df = lookup(
        links_df.distinct(),
        documents(tables, *DOCUMENT_FIELDS),
        "document_id",
        keys_like=links_df,
    )
    struct_sql = f"struct(document_id AS t_id, {', '.join(DOCUMENT_FIELDS)})"
    doc_lists_df = linked_docs_df.groupBy(OBJECT_KEY_COLUMNS).agg(
        expr(f"sort_array(collect_list({struct_sql})) AS list")
    )
    objects_df = objects(tables, "typ", "istaltrechtlich", "astatus", "geometrie")
    published_df = (
        lookup(objects_df, statuses(tables, "rechtskraftdatum"), "astatus", "left")
        .join(doc_lists_df, OBJECT_KEY_COLUMNS, "left")
        .selectExpr(
            "layer",
            "object_id AS t_id",
            "typ",
            "NOT istaltrechtlich AS gesetzeskonform",
            "rechtskraftdatum",
            "coalesce(list.t_id, array()) AS document_ids",
            "coalesce(list, array()) AS dokumente",
            "geometrie AS apolygon",
        )
    )
    return register_published_view(
        replace_tables(spark, target, {PUBLISHED_TABLE: published_df})
    )


def register_published_view(published_tables: Tables) -> DataFrame:
    """Register and return a temporary view of the published layer with documents as JSON."""
    documents_json = to_json("dokumente", {"ignoreNullFields": "false"})
    view_df = published_tables[PUBLISHED_TABLE].withColumn("dokumente", documents_json)
    view_df.createOrReplaceTempView(PUBLISHED_VIEW)
    return view_df


def publish_tiles(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish all objects by square-kilometre tile for `read_window` and return the tile index.

    An object is stored once per block, with an array of the tiles it intersects in that block.
    This avoids duplicating a large sector for every tile it spans.
    """
    objects_df = objects(open_tables(spark, source), "typ", "geometrie", layers=LAYERS)
    bbox_df = grid.with_bbox(objects_df).withColumn(
        "size", lit(float(TILE_METRES * BLOCK_TILES))
    )
    intersects_tile = intersects_in_window(
        "geometrie", rectangle(*BOX_COLUMNS), BOX_COLUMNS
    )
    block_columns = ["block_x", "block_y"]
    # Split into blocks first so no single row or task holds all tiles of a very large object.
    tile_index_df = (
        grid.cut(bbox_df.drop("typ"), closed=True)
        .withColumnsRenamed({"cx": "block_x", "cy": "block_y"})
        .repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            *OBJECT_KEY_COLUMNS,
            *block_columns,
        )
        .withColumn("size", lit(float(TILE_METRES)))
        .transform(grid.cut, closed=True)
        .filter(
            " AND ".join(
                f"floor(c{axis} / {BLOCK_TILES}) = block_{axis}" for axis in "xy"
            )
        )
        .withColumn("meets_tile", intersects_tile)
        .filter("meets_tile AND xmin <= xmax AND ymin <= ymax")
        .groupBy(*OBJECT_KEY_COLUMNS, *block_columns)
        .agg(
            expr(
                "sort_array(collect_list(struct(cx AS tile_x, cy AS tile_y))) AS tiles"
            )
        )
    )
    tiled_df = tile_index_df.join(objects_df.hint("merge"), OBJECT_KEY_COLUMNS).hint(
        "rebalance", *block_columns
    )
    output_tables = replace_tables(
        spark, target, {"tiled_object": tiled_df}, partition_by=block_columns
    )
    return output_tables["tiled_object"].selectExpr(
        "layer", "object_id AS t_id", "inline(tiles)", "typ"
    )


def read_window(
    published_tables: Tables, xmin: float, ymin: float, xmax: float, ymax: float
) -> DataFrame:
    """Read the objects in the tiles that intersect a map window, pruning partitions by block."""
    left, bottom, right, top = (
        math.floor(coord / TILE_METRES) for coord in (xmin, ymin, xmax, ymax)
    )
    tile_filter = f"tile.tile_x BETWEEN {left} AND {right} AND tile.tile_y BETWEEN {bottom} AND {top}"
    return (
        published_tables["tiled_object"]
        .filter(f"block_x BETWEEN {left // BLOCK_TILES} AND {right // BLOCK_TILES}")
        .filter(f"block_y BETWEEN {bottom // BLOCK_TILES} AND {top // BLOCK_TILES}")
        .filter(f"exists(tiles, tile -> {tile_filter})")
        .dropDuplicates(OBJECT_KEY_COLUMNS)
        .selectExpr("layer", "object_id AS t_id", "typ", "geometrie")
    )


def simplify_for_publication(
    spark: SparkSession, source: Source, tolerance: float = 5.0
) -> DataFrame:
    """Simplify all polygons for overview maps, with a maximum deviation of ``tolerance`` metres."""
    geometries_df = stacked(
        open_tables(spark, source), LAYERS, "layer", "t_id", "geometrie"
    )
    return (
        geometries_df.filter(is_present("geometrie"))
        .withColumn("thinned", rings.simplify_polygon("geometrie", tolerance))
        .selectExpr(
            "layer",
            "t_id",
            f"{point_count('geometrie')} AS points_before",
            f"{point_count('thinned')} AS points_after",
            "thinned AS geometrie",
        )
    )
