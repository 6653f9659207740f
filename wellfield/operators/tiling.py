"""Partition two sets of polygons on a shared grid, so that joining by cell yields balanced tasks.

Three techniques limit skew, and none of them changes which polygons are paired:

* Polygons much larger than a cell are joined on a coarser grid.
* Dense cells are subdivided, as long as that separates their polygons.
* Hotspots (cells that stay dense after refinement) are salted into blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from wellfield.functions.geometry import BOX_COLUMNS
from wellfield.operators import grid
from wellfield.sources.scratch import checkpoint, checkpoint_with_aggregate

# Target tiles per salt block. A cell is dense if it yields more than BLOCK_TILES**2 tile pairs.
BLOCK_TILES = 512

_SIDES = ("left", "right")
PAIR_COLUMNS = (*grid.CELL_COLUMNS, *BOX_COLUMNS, "left_part", "right_part")


@dataclass(frozen=True)
class Tiling:
    """The tiles of both join sides, their join keys, and the hotspot cells (``piles``)."""

    left: DataFrame
    right: DataFrame
    keys: list[str]
    piles: DataFrame | None = None

    @classmethod
    def of(
        cls,
        left: DataFrame,
        right: DataFrame,
        on: Sequence[str] = (),
        cell_size: float = grid.CELL_SIZE,
    ) -> Tiling:
        """Choose grid cells from bounding box statistics, and split both sides into tiles.

        Both sides need a polygon column ``geometrie``. Other columns are passed through and must
        have distinct names, except for the additional equi-join keys in ``on``. The statistics
        take an extra pass over the data, so the inputs should be scans or checkpoints.
        """
        keys = [*grid.CELL_COLUMNS, "grid", *on]
        grid_columns = {"size": expr(grid.cell_size_sql(cell_size)), "grid": lit(0)}
        sides = [
            grid.with_bbox(side).withColumns(grid_columns) for side in (left, right)
        ]
        bboxes = grid.explode_cells(_union_bboxes(*sides, ["size", "grid", *on]))
        summary_exprs = f"collect_set(nullif(size, {cell_size}D))", "bool_or(crowded)"
        coarse_sizes, may_have_dense_cells = (
            _compute_cell_stats(bboxes, keys).selectExpr(*summary_exprs).first()
        )
        if coarse_sizes:
            sides = _replicate_across_grids(*sides, cell_size, sorted(coarse_sizes))
            bboxes = grid.explode_cells(_union_bboxes(*sides, ["size", "grid", *on]))
            may_have_dense_cells = True
        tiles = [grid.cut(side) for side in sides]
        if not may_have_dense_cells:
            return cls(*tiles, keys)

        for refinements in count():
            dense_cells, split_factor = _find_dense_cells(bboxes, keys)
            if (
                dense_cells is None
                or split_factor == 1
                or refinements == grid.MAX_REFINEMENTS
            ):
                break
            bboxes = grid.refine_tiles(
                checkpoint(bboxes.join(dense_cells, keys, "left_semi")),
                dense_cells,
                keys,
            )
            tiles = [grid.refine_tiles(side, dense_cells, keys) for side in tiles]
        return cls(*tiles, keys, dense_cells)

    def apart(self) -> tuple[Tiling, Tiling | None]:
        """Split into regular cells and checkpointed hotspot cells (None if there are none)."""
        if self.piles is None:
            return self, None
        sides = self.left, self.right
        regular_tiles = (
            tiles.join(self.piles, self.keys, "left_anti") for tiles in sides
        )
        hotspot_tiles = (
            checkpoint(tiles.join(self.piles, self.keys, "left_semi"))
            for tiles in sides
        )
        return Tiling(*regular_tiles, self.keys), Tiling(
            *hotspot_tiles, self.keys, self.piles
        )

    def with_tiles(self, left: DataFrame, right: DataFrame) -> Tiling:
        """Return a copy with a reduced set of tiles on the same cells, recomputing the hotspots."""
        dense_cells, _ = _find_dense_cells(
            _union_bboxes(left, right, self.keys), self.keys
        )
        return replace(self, left=left, right=right, piles=dense_cells)

    def pairs(self) -> DataFrame:
        """Return one row per polygon pair and cell in which their bounding boxes intersect.

        Each row has the pass-through columns and `PAIR_COLUMNS`: the cell, the window (the
        intersection of both bounding boxes and the cell) and both polygons trimmed to the cell.
        """
        keys, tiles = self.keys, [self.left, self.right]
        if self.piles is not None:
            keys = [*keys, "left_block", "right_block"]
            tiles = [
                self._salted(self.left, *_SIDES),
                self._salted(self.right, *_SIDES[::-1]),
            ]
        left, right = (
            df.withColumnsRenamed(
                {"geometrie": f"{side}_part"} | {c: f"{side}_{c}" for c in BOX_COLUMNS}
            )
            for side, df in zip(_SIDES, tiles, strict=True)
        )
        window_bounds = [
            f"{'greatest' if name.endswith('min') else 'least'}(left_{name}, right_{name}) {name}"
            for name in BOX_COLUMNS
        ]
        # Size estimates ignore the rows added by tiling, so force a sort-merge join over a broadcast.
        return (
            left.join(right.hint("merge"), keys)
            .selectExpr("*", *window_bounds)
            .filter("xmin <= xmax AND ymin <= ymax")
            .drop(
                "grid",
                *(
                    f"{side}_{name}"
                    for side in _SIDES
                    for name in (*BOX_COLUMNS, "block")
                ),
            )
        )

    def _salted(self, tiles: DataFrame, this_side: str, other_side: str) -> DataFrame:
        """Hash each tile into a salt block, and replicate it for every block of the other side."""
        num_blocks, num_other_blocks = (
            f"coalesce(ceil({side}_tiles / {BLOCK_TILES}), 1)"
            for side in (this_side, other_side)
        )
        return tiles.join(self.piles, self.keys, "left").selectExpr(
            *tiles.columns,
            f"pmod(xxhash64({', '.join(tiles.columns)}), {num_blocks}) AS {this_side}_block",
            f"explode(sequence(0, {num_other_blocks} - 1)) AS {other_side}_block",
        )


def _union_bboxes(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    left_bboxes = left.selectExpr(*keys, *BOX_COLUMNS, "true AS is_left")
    return left_bboxes.unionByName(
        right.selectExpr(*keys, *BOX_COLUMNS, "false AS is_left")
    )


def _compute_cell_stats(bboxes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each cell's tile count per side, its split factor, and whether it is dense."""
    counts = bboxes.groupBy(*keys).agg(
        expr("count_if(is_left) AS left_tiles"),
        expr("count_if(NOT is_left) AS right_tiles"),
        expr(f"{grid.split_factor_sql()} AS factor"),
    )
    return counts.selectExpr(
        "*", f"double(left_tiles) * right_tiles > {BLOCK_TILES**2} AS crowded"
    )


def _find_dense_cells(
    bboxes: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame | None, float | None]:
    """Return the dense cells' statistics and maximum split factor, or ``(None, None)`` if none."""
    dense_cells, max_split_factor = checkpoint_with_aggregate(
        _compute_cell_stats(bboxes, keys).filter("crowded"), "max(factor)"
    )
    return (None if max_split_factor is None else dense_cells), max_split_factor


def _replicate_across_grids(
    left: DataFrame,
    right: DataFrame,
    base_cell_size: float,
    coarse_sizes: Sequence[float],
) -> list[DataFrame]:
    """Replicate polygons so that each pair shares exactly one ``grid``: that of its larger polygon.

    Each coarse cell size has two grids, one per side. Each holds the large polygons of that side
    (``host``) and the smaller polygons of the other, so two small polygons are never paired in a
    coarse cell.
    """
    grids = [
        (base_cell_size, "left"),
        *((size, host) for size in coarse_sizes for host in _SIDES),
    ]
    grid_structs = ", ".join(
        f"struct({index} AS grid, {size}D AS size, '{host}' AS host)"
        for index, (size, host) in enumerate(grids)
    )
    # Tie-break: polygons with the same cell size are joined on the left side's grid.
    replication_filters = {"left": "own_size < size", "right": "own_size <= size"}
    return [
        polygons.selectExpr(
            "* EXCEPT (size, grid)",
            "size AS own_size",
            f"inline(array({grid_structs}))",
        )
        .filter(f"if(host = '{side}', own_size = size, {replication_filters[side]})")
        .drop("own_size", "host")
        for side, polygons in zip(_SIDES, (left, right), strict=True)
    ]
