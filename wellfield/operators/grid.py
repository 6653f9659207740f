"""Tile polygons on a square grid so that spatial operations can run per cell.

A tile represents one polygon in one cell. It holds the polygon's other columns, the cell (``cx``,
``cy``, ``size``), the bounding box clipped to the cell, and ``geometrie`` packed and trimmed to the
vertices relevant to that cell. Each neighbour of a polygon with thousands of vertices therefore
only has to be compared with a few of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from wellfield.functions.geometry import BOX_COLUMNS, is_present
from wellfield.functions.trimming import trim_to_cells

CELL_COLUMNS = ("cx", "cy", "size")

# In metres. Sizes are powers of two, which makes cell borders and cell indices exact.
CELL_SIZE = 1024.0

# A polygon that would span more cells than this along an axis uses a coarser grid.
MAX_CELLS_ACROSS = 256
COARSENING_FACTOR = 16

# Limits for subdividing a dense cell: parts per axis in one pass, and number of passes.
MAX_SPLIT_FACTOR = 64
MAX_REFINEMENTS = 4


def members(df: DataFrame) -> DataFrame:
    """Explode the multipolygon ``geometrie`` into polygons, dropping missing geometries."""
    present_df = df.filter(is_present("flatten(geometrie)"))
    return present_df.withColumn("geometrie", explode("geometrie"))


def with_bbox(df: DataFrame) -> DataFrame:
    """Add bounding box columns for the polygon ``geometrie``, dropping missing geometries.

    A DataFrame that already has these columns is returned unchanged.
    """
    if set(BOX_COLUMNS) <= set(df.columns):
        return df
    # array_contains returns null for null elements; infinite coordinates fail the bbox filter.
    has_no_nan = " AND ".join(
        f"NOT array_contains(_{axis}, double('NaN'))" for axis in "xy"
    )
    bbox = ", ".join(f"array_{name[1:]}(_{name[0]}) AS {name}" for name in BOX_COLUMNS)
    # Use a generator because filter pushdown would duplicate the coordinate expressions.
    return (
        df.selectExpr("*", *(f"flatten(geometrie).{axis} AS _{axis}" for axis in "xy"))
        .selectExpr(
            *df.columns, f"inline(if({has_no_nan}, array(struct({bbox})), NULL))"
        )
        .filter("(xmax - xmin) + (ymax - ymin) < double('inf')")
    )


def cell_size_sql(min_size: float) -> str:
    """Return SQL for the smallest cell size satisfying `MAX_CELLS_ACROSS` with exact indices."""
    required_size = f"""
        greatest((xmax - xmin) / {MAX_CELLS_ACROSS}, (ymax - ymin) / {MAX_CELLS_ACROSS},
                 abs(xmin) / 1e9, abs(ymin) / 1e9, {min_size}D)"""
    # A nullable join key would make the optimizer recompute the bounding box in a null check.
    level = (
        f"coalesce(ceil(log({COARSENING_FACTOR}, {required_size} / {min_size}D)), 0)"
    )
    return f"{min_size}D * pow({COARSENING_FACTOR}, {level})"


def explode_cells(shapes: DataFrame) -> DataFrame:
    """Explode bounding boxes into cells of ``size``, giving tiles without geometry for counting."""
    for axis in "xy":
        cell_range = f"sequence(floor({axis}min / size), floor({axis}max / size))"
        shapes = shapes.withColumn(f"c{axis}", expr(f"explode({cell_range})"))
    return _clip_bbox_to_cell(shapes)


def cut(shapes: DataFrame, closed: bool = False) -> DataFrame:
    """Split polygons with bounding box columns into tiles of their ``size``.

    By default a cell includes only its lower borders. With ``closed`` it includes all four, so a
    bounding box that ends on a border produces a tile on both sides.
    """
    first_cell = "ceil({}min / size) - 1" if closed else "floor({}min / size)"
    cell_range = [
        bound.format(axis)
        for bound in (first_cell, "floor({}max / size)")
        for axis in "xy"
    ]
    parts = shapes.withColumn("parts", trim_to_cells("geometrie", "size", *cell_range))
    passthrough_columns = shapes.drop("cx", "cy", "geometrie").columns
    return _clip_bbox_to_cell(parts.selectExpr(*passthrough_columns, "inline(parts)"))


def _clip_bbox_to_cell(tiles: DataFrame) -> DataFrame:
    lower = {f"{axis}min": f"greatest({axis}min, c{axis} * size)" for axis in "xy"}
    upper = {f"{axis}max": f"least({axis}max, (c{axis} + 1) * size)" for axis in "xy"}
    return tiles.withColumns(
        {name: expr(bound) for name, bound in (lower | upper).items()}
    )


def split_factor_sql() -> str:
    """Return a SQL aggregate over a cell's tiles that gives its split factor per axis.

    Cells smaller than the tiles would only duplicate them, so overlapping tiles that span most of
    the cell give a factor of 1.
    """
    typical_extent = "sqrt(avg(pow(greatest(xmax - xmin, ymax - ymin) / size, 2)))"
    return f"pow(2, floor(-log2(greatest({typical_extent}, 1 / {MAX_SPLIT_FACTOR}))))"


def refine_tiles(
    tiles: DataFrame, factors: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Retile the cells listed in ``factors`` on a grid that is ``factor`` times finer."""
    refined = tiles.join(
        factors.select(*keys, "factor"), list(keys), "left"
    ).withColumns(
        {
            "x_end": expr("(cx + 1) * size"),
            "y_end": expr("(cy + 1) * size"),
            "size": expr("size / coalesce(factor, 1)"),
        }
    )
    refined = cut(refined) if "geometrie" in tiles.columns else explode_cells(refined)
    return refined.filter("cx * size < x_end AND cy * size < y_end").select(
        tiles.columns
    )
