"""Nearest-neighbour join of polygons within a maximum distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wellfield.functions.geometry import BOX_COLUMNS, rectangle, geometry_hash
from wellfield.functions.predicates import distance
from wellfield.operators import grid
from wellfield.operators.lookup import lookup
from wellfield.operators.shapes import deduplicate_shapes
from wellfield.operators.tiling import Tiling
from wellfield.sources.scratch import checkpoint

# Cell sizes in metres. Finer grids keep the search radius small where candidates are dense.
LANDMARK_CELLS = (1024, 128, 16)


def nearest_neighbour_join(
    queries: DataFrame,
    candidates: DataFrame,
    max_distance: float,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Find each query's nearest ``candidate`` within ``max_distance``, and its ``distance``.

    ``queries`` is keyed by ``seeker`` and ``candidates`` by ``candidate``; both have a polygon
    ``geometrie``. Intersecting polygons have distance 0. Candidates within ``tolerance`` of the
    minimum distance are tied, and ties are broken by lowest key. Queries with no candidate in
    range are dropped. Both inputs are deduplicated by geometry before distances are computed.
    """
    candidates = deduplicate_shapes(candidates, (), "min(candidate) AS candidate").drop(
        "shape"
    )
    queries = grid.with_bbox(queries)
    query_hashes = queries.selectExpr(
        "seeker AS copy", f"{geometry_hash('geometrie')} AS shape"
    )
    unique_queries = deduplicate_shapes(queries, (), "min(seeker) AS seeker")
    bounded_queries = _with_search_radius(
        unique_queries, candidates, max_distance, tolerance
    )
    pairs = checkpoint(_join_nearby_bboxes(bounded_queries, candidates))
    geometry_pairs = lookup(
        pairs, candidates.selectExpr("candidate", "geometrie AS other"), "candidate"
    )
    geometry_pairs = lookup(geometry_pairs, unique_queries, "seeker", keys_like=pairs)
    pair_distance = distance("geometrie", "other")
    distances = checkpoint(
        geometry_pairs.select("shape", "candidate", pair_distance.alias("distance"))
    )
    min_distances = distances.groupBy("shape").agg(F.min("distance").alias("least"))
    nearest = (
        lookup(distances, min_distances.filter(f"least <= {max_distance}D"), "shape")
        .filter(f"distance <= least + {tolerance}D")
        .groupBy("shape")
        .agg(F.min("candidate").alias("candidate"), F.min("least").alias("distance"))
    )
    return lookup(query_hashes, nearest, "shape").selectExpr(
        "copy AS seeker", "candidate", "distance"
    )


def _join_nearby_bboxes(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the pairs whose bounding boxes are within the query's search radius."""
    search_area = rectangle(
        "xmin - reach", "ymin - reach", "xmax + reach", "ymax + reach"
    )
    bbox = f"struct({', '.join(BOX_COLUMNS)})"
    search_areas = queries.selectExpr(
        "seeker", "reach", f"{bbox} AS own", f"{search_area} AS geometrie"
    )
    dx, dy = (
        f"greatest(own.{axis}min - other.{axis}max, other.{axis}min - own.{axis}max, 0)"
        for axis in "xy"
    )
    return (
        Tiling.of(checkpoint(search_areas), candidates.withColumn("other", expr(bbox)))
        .pairs()
        .filter(f"hypot({dx}, {dy}) <= reach")
        .select("seeker", "candidate")
        .distinct()
    )


def _with_search_radius(
    queries: DataFrame, candidates: DataFrame, max_distance: float, tolerance: float
) -> DataFrame:
    """Add the search radius ``reach``, bounded by the distance to a candidate in a nearby cell."""
    landmarks = (
        _landmark_points(candidates)
        .groupBy(*grid.CELL_COLUMNS)
        .agg(F.min("corner").alias("landmark"))
    )
    upper_bounds = (
        _landmark_points(queries, "seeker")
        .withColumn("cx", expr("explode(sequence(cx - 1, cx + 1))"))
        .withColumn("cy", expr("explode(sequence(cy - 1, cy + 1))"))
        .join(landmarks.hint("merge"), list(grid.CELL_COLUMNS))
        .groupBy("seeker")
        .agg(expr("min(hypot(corner.x - landmark.x, corner.y - landmark.y)) AS bound"))
    )
    radius = expr(f"least(bound, {max_distance}D) + {2 * tolerance}D")
    return (
        queries.join(upper_bounds, "seeker", "left")
        .withColumn("reach", radius)
        .drop("bound")
    )


def _landmark_points(shapes: DataFrame, *columns: str) -> DataFrame:
    """Return each polygon's first vertex and its cell at each size in `LANDMARK_CELLS`."""
    sizes = f"explode(array{LANDMARK_CELLS}) AS size"
    vertices = shapes.selectExpr(
        *columns, "flatten(geometrie)[0] AS corner"
    ).selectExpr("*", sizes)
    return vertices.selectExpr(
        "*", "floor(corner.x / size) AS cx", "floor(corner.y / size) AS cy"
    )
