"""Polygon overlays by group, for groups of any size and shape.

Polygons are clipped to grid cells, and each cell is overlaid independently. Edges that lie on a
cell border are then exploded into rows: opposing edges cancel out and connect their pieces.
Only the boundary of a merged polygon is ever collected into a single row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, explode, expr, lit, xxhash64

from wellfield.functions.geometry import BOX_COLUMNS, transform_edges, rectangle
from wellfield.functions.outline import polygonise, overlay_by_rank
from wellfield.operators import grid
from wellfield.operators.components import connected_components
from wellfield.operators.frames import union_all
from wellfield.operators.lookup import lookup
from wellfield.operators.numbering import number_rows
from wellfield.sources.scratch import checkpoint, checkpoint_with_aggregate

# Cells with up to this many tiles are overlaid in a single pass.
SMALL_GROUP = 64

# Larger groups are overlaid in batches of this size, as edge intersections grow quadratically.
FAN_IN = 8

_CELL_BBOX = dict(
    zip(BOX_COLUMNS, ("cx * size", "cy * size", "(cx + 1) * size", "(cy + 1) * size"))
)


def dissolve(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Union the polygons in each ``by`` group, giving one valid polygon ``geometrie`` per row."""
    return overlay(df.withColumn("rank", expr("0L")), by).drop("rank")


def overlay(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Overlay the polygons in each ``by`` group, assigning overlaps to the lowest ``rank``.

    ``df`` has a ``rank`` and a polygon ``geometrie`` that may be invalid or missing. The result has
    the same two columns, with valid, non-overlapping polygons; those of equal rank share no edge.
    """
    by = list(by)
    tiles = _tiles(grid.with_bbox(df.select(*by, "rank", "geometrie")), by)
    clipped = overlay_by_rank("parts", rectangle(*_CELL_BBOX.values())).alias("pieces")
    touches_border = " OR ".join(
        f"array_contains(geometrie[0].{name[0]}, {name})" for name in BOX_COLUMNS
    )
    pieces = checkpoint(
        gather(tiles, [*by, *grid.CELL_COLUMNS])
        .select(
            *by,
            *(expr(f"{bound} AS {name}") for name, bound in _CELL_BBOX.items()),
            clipped,
        )
        .selectExpr(*by, *BOX_COLUMNS, "inline(pieces)")
        .selectExpr(
            "*", f"{touches_border} AS is_cut", "monotonically_increasing_id() AS piece"
        )
    )
    interior_pieces = pieces.filter("NOT is_cut").select(*by, "rank", "geometrie")
    return interior_pieces.unionByName(
        _merge_adjacent_pieces(pieces.filter("is_cut"), [*by, "rank"])
    )


def gather(tiles: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate each group of ranked tiles into a ``parts`` array with an equivalent overlay.

    Small groups are collected as is. Large groups use a tree reduction that overlays nearby tiles
    first, which removes hidden edges early and limits a task to about `FAN_IN` overlays per group.
    """
    by = list(by)
    counts = tiles.groupBy(*by).count().filter(f"count > {SMALL_GROUP}")
    large_groups, max_group_size = checkpoint_with_aggregate(counts, "max(count)")
    # Use a fixed partition count, since these rows are small but expensive to process.
    num_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = tiles.withColumn("parts", expr("array(struct(rank, geometrie))"))
    collect_parts = expr("flatten(collect_set(parts)) AS parts")
    if max_group_size:
        large_group_tiles = lookup(tiles, large_groups, by, "left_semi").orderBy(
            *by, expr(_z_order_sql())
        )
        merged = number_rows(large_group_tiles.select(*by, "parts"), "slot").rows
        while max_group_size > FAN_IN:
            merged = (
                merged.withColumn("slot", expr(f"slot DIV {FAN_IN}"))
                .repartition(num_partitions, "slot")
                .groupBy(*by, "slot")
                .agg(collect_parts)
                .withColumn("parts", overlay_by_rank("parts", packed=True))
            )
            max_group_size = max_group_size // FAN_IN + 1
        small_group_tiles = lookup(tiles, large_groups, by, "left_anti")
        tiles = small_group_tiles.select(*by, "parts").unionByName(merged.drop("slot"))
    return tiles.repartition(num_partitions, *by).groupBy(*by).agg(collect_parts)


def refine_dense_cells(
    tiles: DataFrame, keys: Sequence[str]
) -> Iterator[tuple[DataFrame, DataFrame | None]]:
    """Subdivide dense cells until each has few tiles or its tiles overlap too much to separate.

    Each pass yields the tiles it leaves unchanged and the split factors for the remaining cells.
    """
    keys = list(keys)
    target_factor = f"pow(2, ceil(log(4, 4 * tiles / {SMALL_GROUP})))"
    for _ in range(grid.MAX_REFINEMENTS):
        factors, dense_cell_count = checkpoint_with_aggregate(
            tiles.groupBy(keys)
            .agg(
                count("*").alias("tiles"), expr(f"{grid.split_factor_sql()} AS factor")
            )
            .filter(f"tiles > {SMALL_GROUP} AND factor > 1")
            .withColumn("factor", expr(f"least(factor, {target_factor})")),
            "count(*)",
        )
        if not dense_cell_count:
            break
        yield tiles.join(factors, keys, "left_anti"), factors
        tiles = checkpoint(
            grid.refine_tiles(tiles.join(factors, keys, "left_semi"), factors, keys)
        )
    yield tiles, None


def _tiles(shapes: DataFrame, by: list[str]) -> DataFrame:
    """Tile each group on one grid sized for its largest polygon, then refine dense cells."""
    shapes = shapes.withColumn("grid", xxhash64(lit(0), *by))
    required_size = expr(f"max({grid.cell_size_sql(grid.CELL_SIZE)}) AS size")
    coarse_grids = checkpoint(
        shapes.groupBy("grid").agg(required_size).filter(f"size > {grid.CELL_SIZE}D")
    )
    sized_shapes = lookup(shapes, coarse_grids, "grid", "left").fillna(
        {"size": grid.CELL_SIZE}
    )
    tiles = checkpoint(grid.cut(sized_shapes.drop("grid")))
    return union_all(
        batch for batch, _ in refine_dense_cells(tiles, [*by, *grid.CELL_COLUMNS])
    )


def _merge_adjacent_pieces(pieces: DataFrame, group_keys: list[str]) -> DataFrame:
    """Merge the pieces in each group that share a segment of a cell border."""
    segments = checkpoint(_split_cell_borders(pieces, group_keys))
    neighbours = segments.selectExpr("forward AS a", "backward AS b").dropna()
    unshared_edges = segments.filter("forward IS NULL OR backward IS NULL").selectExpr(
        *group_keys,
        "coalesce(forward, backward) AS piece",
        "array(if(backward IS NULL, struct(p, q), struct(q AS p, p AS q))) AS edges",
    )
    on_border = " OR ".join(
        f"e.p.{name[0]} = {name} AND e.q.{name[0]} = {name}" for name in BOX_COLUMNS
    )
    interior_edges = pieces.selectExpr(
        *group_keys, "piece", f"filter({_edges_sql()}, e -> NOT ({on_border})) edges"
    )
    return (
        interior_edges.unionByName(unshared_edges)
        .join(
            connected_components(neighbours).withColumnRenamed("node", "piece"),
            "piece",
            "left",
        )
        .groupBy(*group_keys, coalesce("component", "piece"))
        .agg(expr("flatten(collect_list(edges)) AS edges"))
        .select(*group_keys, polygonise("edges").alias("polygons"))
        .select(*group_keys, explode("polygons").alias("geometrie"))
    )


def _split_cell_borders(pieces: DataFrame, group_keys: list[str]) -> DataFrame:
    """Split cell borders at every vertex on them into segments from ``p`` to ``q``.

    ``forward`` and ``backward`` identify the piece with an edge along a segment in each direction.
    """
    sides = ", ".join(
        f"struct('{axis}' AS axis, {name} AS line, p.{axis} AS here, q.{axis} AS next, "
        f"p.{sweep_axis} AS begin, q.{sweep_axis} AS finish)"
        for name, (axis, sweep_axis) in zip(BOX_COLUMNS, ["xy", "yx"] * 2, strict=True)
    )
    # Grid lines are swept in sections, sized to the largest cell so that none ends inside an edge.
    section_length = pieces.selectExpr("max(xmax - xmin)").first()[0] or grid.CELL_SIZE
    partition_keys = [*group_keys, "axis", "line", "section"]
    sweep_window = f"OVER (PARTITION BY {', '.join(partition_keys)} ORDER BY place)"
    edge_end = "struct(greatest(begin, finish) AS reach, piece)"
    starting_edges = {
        "forward": f"max(if(place = begin AND begin < finish, {edge_end}, NULL))",
        "backward": f"max(if(place = finish AND finish < begin, {edge_end}, NULL))",
    }
    point_template = (
        "if(axis = 'x', struct(line AS x, {0} AS y), struct({0} AS x, line AS y))"
    )
    return (
        pieces.selectExpr(*group_keys, "piece", *BOX_COLUMNS, f"inline({_edges_sql()})")
        .selectExpr(*group_keys, "piece", f"inline(array({sides}))")
        .filter("here = line")
        .withColumn("finish", expr("if(next = line, finish, begin)"))
        .withColumn("section", expr(f"floor(least(begin, finish) / {section_length}D)"))
        .withColumn("place", expr("explode(array(begin, finish))"))
        .groupBy(*partition_keys, "place")
        .agg(*(expr(f"{edge} AS {name}") for name, edge in starting_edges.items()))
        .withColumn("stop", expr(f"lead(place) {sweep_window}"))
        .withColumns(
            {name: expr(f"max({name}) {sweep_window}") for name in starting_edges}
        )
        .selectExpr(
            *group_keys,
            f"{point_template.format('place')} AS p",
            f"{point_template.format('stop')} AS q",
            *(
                f"if({name}.reach > place, {name}.piece, NULL) AS {name}"
                for name in starting_edges
            ),
        )
        .filter("forward IS NOT NULL OR backward IS NOT NULL")
    )


def _edges_sql() -> str:
    edges = f"flatten(transform(geometrie, ring -> {transform_edges('ring', 'struct(p AS p, q AS q)')}))"
    return f"filter({edges}, edge -> edge.p != edge.q)"


def _z_order_sql() -> str:
    """Return SQL for a Z-order key, interleaving x and y bits so nearby boxes sort together."""
    # Parsing binary digits as base 4 spreads them over every second bit.
    x, y = (
        f"bigint(conv(bin(pmod(floor({axis}min), {1 << 30})), 4, 10))" for axis in "xy"
    )
    return f"{x} + 2 * {y}"
