"""Spatial joins on polygons: an equi-join on grid cells, then an exact test within each cell.

See `Tiling.of` for the input requirements.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from wellfield.functions.area import common_area
from wellfield.functions.geometry import BOX_COLUMNS, is_present, rectangle
from wellfield.functions.outline import unary_union
from wellfield.functions.predicates import intersects_in_window
from wellfield.functions.text import fingerprint
from wellfield.operators import grid
from wellfield.operators.components import connected_components
from wellfield.operators.frames import union_all
from wellfield.operators.tiling import PAIR_COLUMNS, Tiling
from wellfield.sources.scratch import checkpoint

# Approximate number of pivot tiles per hotspot, tested against all tiles before the rest are joined.
NUM_PIVOTS = 8


def find_intersecting_pairs(
    left: DataFrame, right: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct combinations of pass-through columns whose polygons intersect."""
    return _join_intersecting_tiles(Tiling.of(left, right, on)).distinct()


def find_min_intersecting_match(
    left: DataFrame, right: DataFrame, key: str, partner: str, on: Sequence[str] = ()
) -> DataFrame:
    """Return the minimum intersecting right ``partner`` for each left ``key`` that has a match.

    Identical right tiles in a hotspot are deduplicated before the join, since only the one with
    the lowest ``partner`` can be the result.
    """
    regular, hotspots = Tiling.of(left, right, on).apart()
    pairs = _join_intersecting_tiles(regular, [key, partner])
    if hotspots:
        min_partner = F.min(partner).alias(partner)
        distinct_right = hotspots.right.groupBy(
            *hotspots.keys, *BOX_COLUMNS, "geometrie"
        ).agg(min_partner)
        pairs = pairs.unionByName(
            _join_intersecting_tiles(
                hotspots.with_tiles(hotspots.left, distinct_right), [key, partner]
            )
        )
    return pairs.groupBy(key).agg(F.min(partner).alias(partner))


def spatial_semi_join(
    left: DataFrame, right: DataFrame, key: str, on: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct values of ``key`` whose left polygon intersects any right polygon.

    One match is enough, so a few pivot tiles resolve most keys in a hotspot. Only the keys that
    remain unmatched are joined with all distinct polygons of the hotspot.
    """
    regular, hotspots = Tiling.of(left, right, on).apart()
    matches = [_join_intersecting_tiles(regular, [key])]
    if hotspots:
        pivot_matches = checkpoint(
            _join_intersecting_tiles(_select_pivot_tiles(hotspots), [key]).distinct()
        )
        unmatched_left = hotspots.left.join(pivot_matches, key, "left_anti")
        distinct_right = hotspots.right.select(
            *hotspots.keys, *BOX_COLUMNS, "geometrie"
        ).distinct()
        matches += [
            pivot_matches,
            _join_intersecting_tiles(
                hotspots.with_tiles(unmatched_left, distinct_right), [key]
            ),
        ]
    return union_all(matches).distinct()


def build_connectivity_edges(
    polygons: DataFrame, key: str, on: Sequence[str] = ()
) -> DataFrame:
    """Build edges ``(a, b)`` between keys that preserve the intersection graph's components.

    A hotspot of n polygons needs only n edges, not every pair. Pivot tiles first group it into
    connected components. The largest component in each cell can then skip its self-join; all other
    pairs are still tested.
    """
    endpoints = ["a", "b"]
    sides = (
        polygons.selectExpr(f"{key} AS {endpoint}", *on, "geometrie")
        for endpoint in endpoints
    )
    regular, hotspots = Tiling.of(*sides, on).apart()
    edges = [_join_intersecting_tiles(regular, endpoints, "a < b")]
    if hotspots:
        components = checkpoint(
            connected_components(
                _join_intersecting_tiles(_select_pivot_tiles(hotspots), endpoints)
            )
        )
        left, right = (
            tiles.join(components.toDF(endpoint, "family"), endpoint, "left")
            .withColumn(endpoint, coalesce("family", endpoint))
            .drop("family")
            .distinct()
            for tiles, endpoint in ((hotspots.left, "a"), (hotspots.right, "b"))
        )
        # Only grid 0 yields every pair in both orders, so only there can one order be skipped.
        component_sizes = left.filter("grid = 0").groupBy(*hotspots.keys, "a").count()
        largest_components = component_sizes.groupBy(hotspots.keys).agg(
            expr("max(struct(count, a)).a AS a")
        )
        remaining_left = checkpoint(
            left.join(
                checkpoint(largest_components), [*hotspots.keys, "a"], "left_anti"
            )
        )
        cross_component_edges = _join_intersecting_tiles(
            hotspots.with_tiles(remaining_left, right), endpoints, "a != b"
        )
        edges += [components.toDF("b", "a"), cross_component_edges]
    return union_all(edges)


def compute_intersection_areas(
    left: DataFrame, right: DataFrame, where: str = "true"
) -> DataFrame:
    """Compute the intersection ``area`` of each candidate pair that satisfies ``where``.

    Areas are summed over pairs with the same pass-through column values.
    """
    regular, hotspots = Tiling.of(left, right).apart()
    areas = _compute_tile_overlap_areas(regular.pairs().filter(where))
    if hotspots:
        areas = areas.unionByName(_compute_hotspot_areas(hotspots, where))
    return areas.groupBy(areas.drop("area").columns).agg(F.sum("area").alias("area"))


def to_disjoint_polygons(df: DataFrame) -> DataFrame:
    """Split multipolygons into disjoint polygons, so `compute_intersection_areas` is additive."""
    with_geometry = df.filter(is_present("flatten(geometrie)"))
    dissolved = with_geometry.withColumn(
        "united", unary_union("if(size(geometrie) > 1, geometrie, NULL)")
    )
    polygon = expr("explode(if(size(geometrie) > 1, united, geometrie))")
    return checkpoint(
        grid.with_bbox(dissolved.withColumn("geometrie", polygon).drop("united"))
    )


def _join_intersecting_tiles(
    tiling: Tiling, columns: Sequence[str] = (), where: str = "true"
) -> DataFrame:
    """Return ``columns`` (default: all pass-through columns) per intersecting pair and cell."""
    pairs = tiling.pairs().filter(where)
    intersects = intersects_in_window("left_part", "right_part", BOX_COLUMNS).alias(
        "meet"
    )
    flagged_pairs = pairs.select(
        *(columns or pairs.drop(*PAIR_COLUMNS).columns), intersects
    )
    return flagged_pairs.filter("meet").drop("meet")


def _compute_tile_overlap_areas(pairs: DataFrame) -> DataFrame:
    """Return each tile pair's pass-through columns and its intersection ``area`` in the cell."""
    area = common_area(
        "array(left_part)", "array(right_part)", f"array({rectangle(*BOX_COLUMNS)})"
    )
    overlapping = pairs.filter("xmin < xmax AND ymin < ymax")
    return overlapping.select(*pairs.drop(*PAIR_COLUMNS).columns, area.alias("area"))


def _compute_hotspot_areas(hotspots: Tiling, where: str) -> DataFrame:
    """Compute hotspot intersection areas, once per distinct pair if most tiles are duplicates."""
    tile_columns = [*hotspots.keys, *BOX_COLUMNS, "geometrie"]
    hash_columns = ["left_form", "right_form"]
    tile_hash = expr(fingerprint(f"to_json(struct({', '.join(tile_columns)}))"))
    left = hotspots.left.withColumn(hash_columns[0], tile_hash)
    right = hotspots.right.withColumn(hash_columns[1], tile_hash)
    if not right.selectExpr("count(*) > 2 * approx_count_distinct(right_form)").first()[
        0
    ]:
        return _compute_tile_overlap_areas(hotspots.pairs().filter(where))
    distinct_tiles = (
        left.select(*tile_columns, hash_columns[0]).distinct(),
        right.select(*tile_columns, hash_columns[1]).distinct(),
    )
    areas = checkpoint(
        _compute_tile_overlap_areas(hotspots.with_tiles(*distinct_tiles).pairs())
    )
    pairs = replace(hotspots, left=left, right=right).pairs().filter(where)
    return pairs.join(areas, hash_columns).drop(*PAIR_COLUMNS, *hash_columns)


def _select_pivot_tiles(hotspots: Tiling) -> Tiling:
    """Keep all left tiles of each hotspot and sample about `NUM_PIVOTS` of its right tiles."""
    is_pivot = f"pmod(xxhash64({', '.join(hotspots.right.columns)}), right_tiles) < {NUM_PIVOTS}"
    pivots = (
        hotspots.right.join(hotspots.piles, hotspots.keys)
        .filter(is_pivot)
        .select(hotspots.right.columns)
    )
    return hotspots.with_tiles(hotspots.left, pivots)
