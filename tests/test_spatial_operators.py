"""Skew handling in the spatial operators: dense cells, stacked polygons and very large polygons."""

import random
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from tests.support import exact
from tests.support.dataset import assert_rows_equal, group_by_key, plain
from tests.support.made_up import X0, Y0, circle, generate_lattice_polygon, rectangle
from wellfield.model import BIGINT, POLYGON, struct
from wellfield.operators import grid, overlay, tiling
from wellfield.operators.components import with_component
from wellfield.operators.coverage import compute_covered_areas
from wellfield.operators.frames import create_literal_df
from wellfield.operators.nearest import nearest_neighbour_join
from wellfield.operators.spatial_join import (
    build_connectivity_edges,
    find_min_intersecting_match,
    spatial_semi_join,
    find_intersecting_pairs,
    compute_intersection_areas,
)


@pytest.fixture(autouse=True)
def small_limits(monkeypatch):
    """Lower the thresholds so that a few dozen polygons trigger skew handling."""
    monkeypatch.setattr(tiling, "BLOCK_TILES", 12)
    monkeypatch.setattr(overlay, "SMALL_GROUP", 6)


def generate_skewed_polygons(seed: int) -> tuple:
    """Generate scattered, densely packed and stacked polygons, plus two with an outlier vertex."""
    rng = random.Random(seed)
    positions = [(rng.randrange(50, 900), rng.randrange(50, 900)) for _ in range(40)]
    polygons = [generate_lattice_polygon(rng, 20) for _ in range(20)]
    polygons += [[rectangle(x + 8192, y, x + 8192 + 60, y + 60)] for x, y in positions]
    polygons += [[circle(x / 9 - 9000, y / 9, 60, 5)] for x, y in positions]
    for outlier in ((0.0, 0.0), (X0 - 400_000 * seed, Y0)):
        polygons.append([[(X0, Y0 - 3000 + seed), (X0 + 99, Y0 - 4000), outlier]])
    return plain(polygons)


def frame(spark, key: str, polygons):
    return create_literal_df(
        spark, enumerate(polygons), struct(**{key: BIGINT}, geometrie=POLYGON)
    )


LEFT = generate_skewed_polygons(1)
RIGHT = generate_skewed_polygons(2)
INTERSECTING_PAIRS = [
    (i, j)
    for (i, a), (j, b) in product(enumerate(LEFT), enumerate(RIGHT))
    if exact.meet(a, b)
]


def test_spatial_join_matches_nested_loop_join(spark):
    assert_rows_equal(
        find_intersecting_pairs(frame(spark, "a", LEFT), frame(spark, "b", RIGHT)),
        INTERSECTING_PAIRS,
    )


def test_semi_join_matches_nested_loop_join(spark):
    result_df = spatial_semi_join(
        frame(spark, "a", LEFT), frame(spark, "b", RIGHT), "a"
    )
    assert_rows_equal(result_df, {pair[:1] for pair in INTERSECTING_PAIRS})


def test_no_area_is_lost_or_counted_twice(spark):
    areas_df = compute_intersection_areas(
        frame(spark, "a", LEFT), frame(spark, "b", RIGHT)
    )
    expected_rows = [
        (i, j, exact.intersection_area([LEFT[i]], [RIGHT[j]]))
        for i, j in INTERSECTING_PAIRS
    ]
    assert_rows_equal(
        areas_df.filter("area > 0.001"),
        [row for row in expected_rows if row[2] > 0.001],
        1e-4,
    )


def test_intersection_area_is_returned_for_every_duplicate(spark):
    widths = [800] * 30 + [700, 600]
    polygons = [[rectangle(100, 100, 100 + width, 900)] for width in widths]
    areas_df = compute_intersection_areas(
        frame(spark, "a", polygons), frame(spark, "b", polygons), where="a < b"
    )
    assert_rows_equal(
        areas_df, [(a, b, 800.0 * widths[b]) for a, b in combinations(range(32), 2)]
    )


def test_dense_cell_is_split(spark):
    squares = [
        [rectangle(x, y, x + 5, y + 5)]
        for x in range(0, 1000, 50)
        for y in range(0, 1000, 50)
    ]
    tiled = tiling.Tiling.of(frame(spark, "a", squares), frame(spark, "b", squares))
    assert tiled.piles is None
    assert tiled.left.groupBy(tiled.keys).count().agg(F.max("count")).first()[0] <= 12


def test_connectivity_edges_preserve_connected_components(spark):
    keys = range(len(LEFT))
    pairs = [(i, j) for i, j in combinations(keys, 2) if exact.meet(LEFT[i], LEFT[j])]
    expected_components = exact.components(keys, pairs)
    polygons_df = frame(spark, "key", LEFT)
    result = with_component(
        polygons_df.select("key"), "key", build_connectivity_edges(polygons_df, "key")
    ).collect()
    rows_by_component = group_by_key(result, lambda row: row.component)
    components = {
        frozenset(row.key for row in rows) for rows in rows_by_component.values()
    }
    assert components == set(map(frozenset, expected_components.values()))


def test_edge_count_is_bounded_for_stacked_polygons(spark):
    polygons = [[circle(offset / 8, 0, 300, 7)] for offset in range(3000, 3400)]
    assert build_connectivity_edges(
        frame(spark, "key", polygons), "key"
    ).count() < 20 * len(polygons)


def test_finds_min_intersecting_key_among_duplicates(spark):
    square = [rectangle(100, 100, 900, 900)]
    disjoint = [rectangle(901, 100, 1000, 900)]
    left_df = frame(spark, "a", [square] * 20)
    right_df = frame(spark, "b", [disjoint] * 7 + [square] * 20)
    assert_rows_equal(
        find_min_intersecting_match(left_df, right_df, "a", "b"),
        [(key, 7) for key in range(20)],
    )


def test_sliver_is_tiled_only_in_cells_it_crosses(spark):
    sliver_df = grid.with_bbox(frame(spark, "key", LEFT[-2:-1])).withColumn(
        "size", lit(1024.0)
    )
    assert 2500 < grid.cut(sliver_df).count() < 2500 * 1122 / 50


def test_large_group_is_dissolved_by_tree_aggregation(spark):
    cells = [
        (x, y) for x in range(0, 90, 10) for y in range(0, 90, 10) if (x, y) != (40, 40)
    ]
    polygons = [[rectangle(x, y, x + 10, y + 10)] for x, y in [*cells, (500, 500)]]
    stacked_polygons = LEFT[60:100]
    input_df = frame(spark, "key", [*polygons, *stacked_polygons]).withColumn(
        "status", lit(1)
    )
    result = overlay.dissolve(input_df, ["status"]).collect()
    dissolved = [plain(row.geometrie) for row in result]
    assert not any(map(exact.fault, dissolved))
    areas = sorted(map(exact.ring_area, dissolved))
    assert areas == pytest.approx(
        [100, 8000, exact.intersection_area(stacked_polygons)]
    )


def test_long_chains_are_dissolved_with_bounded_fan_in(
    spark, monkeypatch, like_a_cluster
):
    original_gather = overlay.gather
    max_sizes = []
    offsets = range(0, 600_000, 300)

    def gather_spy(tiles, by):
        max_sizes.append(
            original_gather(tiles, by).selectExpr("max(size(parts))").first()[0]
        )
        return original_gather(tiles, by)

    monkeypatch.setattr(overlay, "gather", gather_spy)
    north_chain = [[rectangle(0, y, 100, y + 400)] for y in offsets]
    east_chain = [
        [rectangle(x, 0, x + 400, 100), rectangle(x + 150, 9, x + 160, 19)]
        for x in offsets
    ]
    (row,) = overlay.dissolve(
        frame(spark, "key", north_chain + east_chain), []
    ).collect()
    assert len(row.geometrie) == 1 + len(offsets) and max_sizes[0] <= 2 * overlay.FAN_IN
    assert exact.ring_area(plain(row.geometrie)) == 100 * (
        2 * 600_100 - 100 - len(offsets)
    )


def test_overlay_assigns_overlaps_to_lowest_rank_on_skewed_input(spark):
    polygons = LEFT[:32] + LEFT[60:72] + LEFT[-1:]
    regions = group_by_key(
        overlay.overlay(frame(spark, "rank", polygons)).collect(), lambda r: r.rank
    )
    for rank, polygon in enumerate(polygons):
        parts = [plain(row.geometrie) for row in regions[rank]]
        higher_priority = [
            other
            for other in polygons[:rank]
            if exact.box_distance(polygon, other) == 0
        ]
        expected_area = exact.intersection_area([polygon]) - exact.intersection_area(
            [polygon], higher_priority
        )
        assert not any(map(exact.fault, parts))
        assert sum(map(exact.ring_area, parts)) == pytest.approx(
            expected_area, abs=1e-3
        )


def test_computes_covered_areas_on_skewed_input(spark):
    regions = plain(
        [[rectangle(x, -5000, x + 8500, 5000)] for x in (-17_500, -9000, 0, 8500)]
    )
    regions_df = frame(spark, "region", regions).withColumn(
        "geometrie", array("geometrie")
    )
    covered_df = compute_covered_areas(
        regions_df, frame(spark, "key", LEFT).withColumn("kind", lit("all"))
    )
    expected_rows = [
        (key, "all", exact.intersection_area([region], LEFT))
        for key, region in enumerate(regions)
    ]
    assert_rows_equal(covered_df, expected_rows, tolerance=1e-3)


def test_nearest_join_includes_max_distance_and_breaks_ties_by_key(spark):
    queries = [[rectangle(0, y, 10, y + 10)] for y in (0, 20_000, 40_000, 60_000)]
    candidates = [
        [rectangle(5010, 0, 5020, 10)],
        [rectangle(5010.001, 20_000, 5020, 20_010)],
        [rectangle(110.0000005, 40_000, 120, 40_010)],
        [rectangle(-110, 40_000, -100, 40_010)],
        [rectangle(-99, 59_900, 99, 60_100), rectangle(-7, 59_950, 50, 60_050)],
    ]
    result_df = nearest_neighbour_join(
        frame(spark, "seeker", queries), frame(spark, "candidate", candidates), 5000
    )
    assert_rows_equal(
        result_df, [(0, 0, 5000.0), (2, 2, 100.0), (3, 4, 7.0)], tolerance=1e-9
    )


def test_nearest_join_computes_distance_once_for_duplicates(
    spark, monkeypatch, like_a_cluster
):
    original_pairs = tiling.Tiling.pairs
    pair_counts = []

    def pairs_spy(tiled):
        pair_counts.append(original_pairs(tiled).count())
        return original_pairs(tiled)

    monkeypatch.setattr(tiling.Tiling, "pairs", pairs_spy)
    queries, candidates = ([[rectangle(x, 200, x + 10, 210)]] * 300 for x in (200, 220))
    result_df = nearest_neighbour_join(
        frame(spark, "seeker", queries), frame(spark, "candidate", candidates), 5000
    )
    assert_rows_equal(result_df, [(key, 0, 10.0) for key in range(300)])
    assert pair_counts == [1]
