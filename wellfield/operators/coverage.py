"""Compute the area of each region covered by a set of overlapping polygons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, lit

from wellfield.functions.area import common_area
from wellfield.functions.geometry import BOX_COLUMNS, rectangle
from wellfield.operators import grid, overlay
from wellfield.operators.frames import union_all
from wellfield.operators.tiling import Tiling
from wellfield.sources.scratch import checkpoint


def compute_covered_areas(regions: DataFrame, polygons: DataFrame) -> DataFrame:
    """Return the covered ``area`` per ``region`` and polygon ``kind``, counting overlaps once.

    The ``geometrie`` column holds multipolygons in ``regions`` and single polygons in ``polygons``.
    Area is additive over grid cells, so the overlay runs per cell, which spreads a dense region
    across tasks.
    """
    region_tiles = grid.with_bbox(grid.members(regions.select("region", "geometrie")))
    size = (
        region_tiles.selectExpr(f"max({grid.cell_size_sql(grid.CELL_SIZE)})").first()[0]
        or grid.CELL_SIZE
    )
    region_tiles = grid.cut(region_tiles.withColumn("size", lit(size)))
    tiles = checkpoint(
        _tile_over_regions(
            region_tiles, grid.with_bbox(polygons.select("kind", "geometrie")), size
        )
    )
    region_tiles, tiles = _split_dense_cells(region_tiles, tiles)
    region_cells = region_tiles.groupBy("region", *grid.CELL_COLUMNS).agg(
        collect_list("geometrie").alias("plot"),
        *(expr(f"{name[1:]}({name}) AS {name}") for name in BOX_COLUMNS),
    )
    grouped_tiles = overlay.gather(
        tiles.withColumn("rank", expr("0L")), [*grid.CELL_COLUMNS, "kind"]
    )
    area = common_area("plot", "parts.geometrie", f"array({rectangle(*BOX_COLUMNS)})")
    return (
        region_cells.join(grouped_tiles.hint("merge"), list(grid.CELL_COLUMNS))
        .select("region", "kind", area.alias("area"))
        .groupBy("region", "kind")
        .agg(F.sum("area").alias("area"))
    )


def _split_dense_cells(
    region_tiles: DataFrame, tiles: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Subdivide cells with many tiles, applying the same splits to both inputs."""
    tile_batches = []
    for batch, factors in overlay.refine_dense_cells(tiles, grid.CELL_COLUMNS):
        tile_batches.append(batch)
        region_tiles = (
            region_tiles
            if factors is None
            else grid.refine_tiles(region_tiles, factors, grid.CELL_COLUMNS)
        )
    return region_tiles, union_all(tile_batches)


def _tile_over_regions(
    region_tiles: DataFrame, shapes: DataFrame, size: float
) -> DataFrame:
    """Tile ``shapes`` on the region grid, limiting oversized shapes to the regions' cells."""
    fits_grid = f"{grid.cell_size_sql(size)} = {size}D"
    tiles = grid.cut(shapes.filter(fits_grid).withColumn("size", lit(size)))
    oversized_shapes = shapes.filter(f"NOT {fits_grid}").select("kind", "geometrie")
    if oversized_shapes.isEmpty():
        return tiles
    cell_polygon = rectangle(
        "cx * size", "cy * size", "(cx + 1) * size", "(cy + 1) * size"
    )
    cells = (
        region_tiles.select(*grid.CELL_COLUMNS)
        .distinct()
        .selectExpr(f"{cell_polygon} AS geometrie")
    )
    pairs = Tiling.of(cells, oversized_shapes, cell_size=size).pairs()
    trimmed_shapes = pairs.selectExpr(
        "kind", "right_part AS geometrie", *BOX_COLUMNS, f"{size}D AS size"
    )
    return tiles.unionByName(
        grid.cut(trimmed_shapes).filter("xmin < xmax AND ymin < ymax")
    )
