"""Tests comparing the spatial jobs with brute-force results over all pairs."""

import math
from itertools import combinations

import pytest

from tests.support import exact, expected
from tests.support.dataset import Dataset, assert_rows_equal, group_by_key, plain
from tests.support.made_up import rectangle
from wellfield.model import ENACTED_LAYERS, LAYERS, LEGACY_TABLES
from wellfield.operators.tiling import Tiling
from wellfield.plans.spatial import areas, neighbours, parishes
from wellfield.sources.tables import open_tables


def drawn(data, layer) -> list:
    return [row for _, row in expected.get_rows_with_geometry(data, [layer])]


def filter_by_box_intersection(polygons, others) -> list:
    return [
        p
        for p in polygons
        if any(exact.box_distance(p, other) == 0 for other in others)
    ]


def compute_extent(polygons) -> tuple:
    return (
        exact.box(tuple(ring for p in polygons for ring in p))
        if polygons
        else (None,) * 4
    )


def test_objects_are_assigned_to_intersecting_parishes(spark, data):
    rows = [
        (parish.t_id, layer, row.t_id, row.typ)
        for layer, row in data.stacked(LAYERS)
        for parish in expected.parishes_of(data)[layer, row.t_id]
    ]
    assert_rows_equal(parishes.parish_object_pairs(spark, data.folder), rows)


def test_zone_areas_per_parish(spark, data):
    rows = [
        (
            parish.t_id,
            zone.t_id,
            zone.typ,
            area,
            area / exact.intersection_area([zone.geometrie]),
        )
        for zone in data["protection_zone"]
        for parish in expected.parishes_of(data)["protection_zone", zone.t_id]
        if (
            area := exact.intersection_area(
                exact.members(parish.geometrie), [zone.geometrie]
            )
        )
        > 0.1
    ]
    assert_rows_equal(
        parishes.parish_zone_areas(spark, data.folder), rows, tolerance=1e-5
    )


def test_protected_shares_count_overlaps_once(spark, data):
    coverages = [
        [row.geometrie for _, row in expected.get_rows_with_geometry(data, layers)]
        for layers in (ENACTED_LAYERS, ["protection_sector"])
    ]
    rows = []
    for parish in data["parish"]:
        polygons = exact.members(parish.geometrie)
        area = exact.intersection_area(polygons)
        shares = (
            (
                exact.intersection_area(
                    polygons, filter_by_box_intersection(c, polygons)
                )
                / area
                if area
                else None
            )
            for c in coverages
        )
        rows.append((parish.t_id, *shares))
    assert_rows_equal(
        parishes.approx_protected_share(spark, data.folder), rows, tolerance=1e-9
    )


def test_finds_overlapping_zones(spark, data):
    zones = sorted(drawn(data, "protection_zone"), key=lambda zone: zone.t_id)
    rows = [
        (
            a.t_id,
            b.t_id,
            area,
            a.typ == b.typ is not None,
            a.astatus == b.astatus is not None,
        )
        for a, b in combinations(zones, 2)
        if exact.box_distance(a.geometrie, b.geometrie) == 0
        and (area := exact.intersection_area([a.geometrie], [b.geometrie])) > 0.1
    ]
    assert_rows_equal(
        neighbours.find_zone_overlaps(spark, data.folder), rows, tolerance=1e-5
    )


def test_overlay_finds_intersecting_sectors_per_object(spark, data):
    sectors = drawn(data, "protection_sector")
    rows = []
    for layer, row in data.stacked(ENACTED_LAYERS):
        candidates = [] if exact.is_missing(row.geometrie) else sectors
        types = [
            sector.typ
            for sector in candidates
            if exact.meet(sector.geometrie, row.geometrie)
        ]
        rows.append((layer, row.t_id, len(types), sorted(set(types) - {None})))
    assert_rows_equal(neighbours.zone_sector_overlay(spark, data.folder), rows)


def test_overlay_deduplicates_geometries_before_joining(spark, tmp_path, monkeypatch):
    original_pairs, pair_counts = Tiling.pairs, []
    monkeypatch.setattr(
        Tiling,
        "pairs",
        lambda t: pair_counts.append(original_pairs(t).count()) or original_pairs(t),
    )
    square = [rectangle(200, 200, 300, 300)]
    duplicates = [{"t_id": key, "typ": "Au", "geometrie": square} for key in range(99)]
    source = Dataset.write(
        tmp_path, {"protection_zone": duplicates, "protection_sector": duplicates}
    ).folder
    rows = [("protection_zone", key, 99, ["Au"]) for key in range(99)]
    assert_rows_equal(neighbours.zone_sector_overlay(spark, source), rows)
    assert pair_counts == [1]


def test_finds_inner_zones_without_an_outer_zone(spark, data):
    outer_types = {"S1": ("S2",), "S2": ("S3", "S3_kantonal")}
    rows = [
        (zone.t_id, zone.typ, status)
        for status, zones in group_by_key(
            drawn(data, "protection_zone"), lambda z: z.astatus
        ).items()
        for zone in zones
        if status is not None and zone.typ in outer_types
        if not any(
            other.typ in outer_types[zone.typ]
            and exact.meet(zone.geometrie, other.geometrie)
            for other in zones
        )
    ]
    assert_rows_equal(neighbours.find_isolated_inner_zones(spark, data.folder), rows)


def test_finds_nearest_catchment_zone(spark, data):
    catchments = [zone for zone in drawn(data, "protection_zone") if zone.typ == "S1"]
    rows = {site.t_id: (site.t_id, None, None) for site in data["protection_site"]}
    for site in drawn(data, "protection_site"):
        distances, min_distance = {}, math.inf
        for zone in sorted(
            catchments, key=lambda z: exact.box_distance(site.geometrie, z.geometrie)
        ):
            if (
                exact.box_distance(site.geometrie, zone.geometrie)
                <= min(min_distance, 5000) + 1
            ):
                distances[zone.t_id] = exact.distance(site.geometrie, zone.geometrie)
                min_distance = min(distances.values())
        if min_distance <= 5000:
            tied_ids = [
                key
                for key, distance in distances.items()
                if distance <= min_distance + 1e-6
            ]
            rows[site.t_id] = (site.t_id, min(tied_ids), min_distance)
    assert_rows_equal(
        neighbours.find_nearest_zone_to_site(spark, data.folder),
        rows.values(),
        tolerance=1e-7,
    )


def test_groups_contiguous_zones(spark, data):
    zones = data.by_key("protection_zone")
    pairs = combinations(drawn(data, "protection_zone"), 2)
    edges = [(a.t_id, b.t_id) for a, b in pairs if exact.meet(a.geometrie, b.geometrie)]
    rows = [
        (
            key,
            min(component),
            len(component),
            len({zones[member].astatus for member in component} - {None}),
        )
        for key, component in exact.components(zones, edges).items()
    ]
    assert_rows_equal(neighbours.group_contiguous_zones(spark, data.folder), rows)


def least_reading(ring) -> tuple:
    cycle = exact.remove_repeated_points([*ring, *ring[:1]])[:-1] or list(ring[:1])
    rotations = (
        points[k:] + points[:k]
        for points in (cycle, cycle[::-1])
        for k in range(len(cycle))
    )
    return tuple(min(rotations, default=()))


def test_finds_duplicate_polygons(spark, data):
    def get_canonical_key(item):
        exterior, *holes = map(least_reading, item[1].geometrie)
        return item[0], exterior, *sorted(holes)

    rows = [
        (layer, row.t_id, min(other.t_id for _, other in duplicates), len(duplicates))
        for duplicates in group_by_key(
            expected.get_rows_with_geometry(data), get_canonical_key
        ).values()
        for layer, row in duplicates
        if len(duplicates) > 1
    ]
    assert_rows_equal(neighbours.find_duplicate_polygons(spark, data.folder), rows)


def test_layer_extents(spark, data):
    geometries = {
        name: [expected.parse_polygons(row) for row in data[name]]
        for name in LEGACY_TABLES
    }
    geometries |= {name: [(row.geometrie,) for row in data[name]] for name in LAYERS}
    geometries["parish"] = [row.geometrie for row in data["parish"]]
    rows = []
    for name, multipolygons in geometries.items():
        non_empty = list(filter(None, map(exact.members, multipolygons)))
        polygons = [polygon for members in non_empty for polygon in members]
        counts = len(non_empty), len(multipolygons) - len(non_empty)
        rows.append(
            (
                name,
                *counts,
                sum(map(expected.points_of, polygons)),
                *compute_extent(polygons),
            )
        )
    assert_rows_equal(areas.layer_extents(spark, data.folder), rows)


def test_area_totals(spark, data):
    status_by_id = {status.t_id: status.rechtsstatus for status in data["legal_status"]}
    groups = group_by_key(
        data.stacked(ENACTED_LAYERS),
        lambda item: (
            item[0],
            item[1].typ,
            status_by_id.get(item[1].astatus),
            item[1].istaltrechtlich,
        ),
    )
    rows = []
    for key, items in groups.items():
        polygons = [row.geometrie for _, row in items]
        polygon_areas = [
            exact.ring_area(polygon)
            for polygon in polygons
            if not exact.is_missing(polygon)
        ]
        rows.append(
            (
                *key,
                len(items),
                len(items) - len(polygon_areas),
                math.fsum(polygon_areas),
            )
        )
    assert_rows_equal(
        areas.area_by_type_and_status(spark, data.folder), rows, tolerance=1e-4
    )


def test_area_quantile_rank_error_is_within_half_a_percent(spark, data):
    groups = group_by_key(
        expected.get_rows_with_geometry(data), lambda item: (item[0], item[1].typ)
    )
    result = areas.approx_area_quantiles(spark, data.folder).collect()
    assert_rows_equal(
        [row[:3] for row in result],
        [(*key, len(items)) for key, items in groups.items()],
    )
    for row in result:
        sorted_areas = sorted(
            exact.ring_area(member.geometrie) for _, member in groups[row[:2]]
        )
        for quantile, estimate in zip((0.05, 0.5, 0.95, 0.99), row[3:], strict=True):
            min_rank = max(math.floor((quantile - 0.005) * len(sorted_areas)), 1)
            max_rank = math.ceil((quantile + 0.005) * len(sorted_areas))
            assert (
                sorted_areas[min_rank - 1] - 1e-4
                <= estimate
                <= sorted_areas[max_rank - 1] + 1e-4
            )


def test_dissolved_outlines_cover_exactly_the_zones(spark, data, target):
    result_df = areas.dissolve_zones_by_status(spark, data.folder, target)
    written = group_by_key(
        open_tables(spark, target)["status_outline"].collect(), lambda row: row[0]
    )
    zones = [
        zone for zone in drawn(data, "protection_zone") if zone.astatus is not None
    ]
    rows = []
    for status, members in group_by_key(zones, lambda zone: zone.astatus).items():
        polygons = [zone.geometrie for zone in members]
        area = exact.intersection_area(polygons)
        rows.append((status, len(members), area, *compute_extent(polygons)))

        outlines = [plain(row.geometrie) for row in written[status]]
        assert not any(map(exact.fault, outlines))
        assert sum(map(exact.ring_area, outlines)) == pytest.approx(area, abs=1e-4)
        assert exact.intersection_area(outlines, polygons) == pytest.approx(
            area, abs=1e-4
        )
        edges = [
            frozenset(e)
            for outline in outlines
            for e in exact.edges(outline)
            if e[0] != e[1]
        ]
        assert len(edges) == len(set(edges))
    assert_rows_equal(result_df, rows, tolerance=1e-4)


def test_strictest_zone_in_force_takes_precedence(spark, data, target):
    in_force_ids = {
        status.t_id
        for status in data["legal_status"]
        if status.rechtsstatus == "inKraft"
    }
    precedence = {"S1": 1, "S2": 2, "S3": 3, "S3_kantonal": 4}
    zones = [
        zone for zone in drawn(data, "protection_zone") if zone.astatus in in_force_ids
    ]
    zones.sort(key=lambda zone: (precedence.get(zone.typ, 5), zone.t_id))
    rows = []
    for index, zone in enumerate(zones):
        polygons = [zone.geometrie]
        area = exact.intersection_area(polygons)
        effective_area = area - exact.intersection_area(
            polygons,
            filter_by_box_intersection([z.geometrie for z in zones[:index]], polygons),
        )
        rows.append(
            (
                zone.t_id,
                zone.typ,
                *(value if value > 0.1 else 0.0 for value in (area, effective_area)),
            )
        )
    assert_rows_equal(
        areas.write_effective_protection_zones(spark, data.folder, target),
        rows,
        tolerance=1e-4,
    )

    written = group_by_key(
        open_tables(spark, target)["effective_zone"].collect(), lambda row: row[:2]
    )
    written_areas = [
        (*key, sum(exact.ring_area(plain(part.geometrie)) for part in parts))
        for key, parts in written.items()
    ]
    assert_rows_equal(
        written_areas, [(*row[:2], row[3]) for row in rows if row[3]], tolerance=1e-4
    )
