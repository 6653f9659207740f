"""Tests for geometry functions on degenerate inputs, checked against exact rational arithmetic."""

import math
import random

import pytest
from pyspark.sql.functions import expr

from tests.support import exact
from tests.support.dataset import plain
from tests.support.made_up import X0, Y0, generate_lattice_polygon, rectangle
from wellfield.functions import rings, wkb
from wellfield.functions.area import common_area
from wellfield.functions.geometry import normalised
from wellfield.functions.outline import unary_union
from wellfield.functions.predicates import distance, intersects_in_window
from wellfield.model import BYTES, MULTIPOLYGON, POLYGON, struct
from wellfield.operators.frames import create_literal_df

FULL_EXTENT = ("-1e9", "-1e9", "1e9", "1e9")


def evaluate_column(spark, values, column, data_type=MULTIPOLYGON) -> tuple:
    """Evaluate ``column`` for each value, exposing the input as a column named ``g``."""
    df = create_literal_df(spark, [(value,) for value in values], struct(g=data_type))
    return plain([row[0] for row in df.select(column).collect()])


def rotate_polygon(polygon, angle: float) -> list:
    """Rotate around (X0, Y0). Rounding moves touching lattice points slightly inside or outside."""
    cos, sin = math.cos(angle), math.sin(angle)
    offsets = ([(x - X0, y - Y0) for x, y in ring] for ring in polygon)
    return [
        [(X0 + cos * x - sin * y, Y0 + sin * x + cos * y) for x, y in ring]
        for ring in offsets
    ]


@pytest.fixture(
    scope="module", params=[0.0, 0.7], ids=["on a lattice", "off by a hair"]
)
def pairs(request) -> tuple:
    rng = random.Random(5)
    return plain(
        [
            [
                rotate_polygon(generate_lattice_polygon(rng, 1), request.param)
                for _ in "ab"
            ]
            for _ in range(150)
        ]
    )


def test_intersects_matches_reference(spark, pairs):
    actual = evaluate_column(
        spark, pairs, intersects_in_window("g[0]", "g[1]", FULL_EXTENT)
    )
    assert actual == tuple(exact.meet(*pair) for pair in pairs)


def test_polygons_one_ulp_apart_do_not_intersect(spark):
    triangle = [[(X0, Y0), (X0 + 3000, Y0 + 1000), (X0 + 3000, Y0)]]
    apex_ys = (
        math.nextafter(Y0 + 500, direction) for direction in (0, Y0 + 500, math.inf)
    )
    pairs = [
        [triangle, [[(X0 + 1500, y), (X0, Y0 + 900), (X0 + 9, Y0 + 900)]]]
        for y in apex_ys
    ]
    assert evaluate_column(
        spark, pairs, intersects_in_window("g[0]", "g[1]", FULL_EXTENT)
    ) == (True, True, False)


def test_distance_matches_reference(spark, pairs):
    expected = [exact.distance(*pair) for pair in pairs]
    assert evaluate_column(spark, pairs, distance("g[0]", "g[1]")) == pytest.approx(
        expected, abs=1e-9
    )


def test_intersection_area_matches_reference(spark, pairs):
    actual = evaluate_column(spark, pairs, common_area("array(g[0])", "array(g[1])"))
    assert actual == pytest.approx(
        [exact.intersection_area([a], [b]) for a, b in pairs], abs=1e-5
    )


def test_ring_validation_matches_reference(spark, pairs):
    assert evaluate_column(spark, pairs, rings.fault("g[0]")) == tuple(
        exact.fault(a) for a, _ in pairs
    )


def test_unary_union_returns_valid_polygons_covering_same_area(spark, pairs):
    for pair, parts in zip(
        pairs, evaluate_column(spark, pairs, unary_union("g")), strict=True
    ):
        expected_area = pytest.approx(exact.intersection_area(pair), abs=1e-5)
        assert not any(map(exact.fault, parts))
        assert (
            sum(exact.signed_area(ring) for part in parts for ring in part)
            == expected_area
        )
        assert exact.intersection_area(parts, pair) == expected_area


def test_unary_union_handles_nearly_coincident_edges(spark):
    rng = random.Random(3)
    angles = (1e-11, math.pi / 4, math.pi / 2, 0.36, 1.94) * 40
    polygon_groups = [
        [rotate_polygon(generate_lattice_polygon(rng, 1), angle) for _ in range(14)]
        for angle in angles
    ]
    unions = evaluate_column(spark, polygon_groups, unary_union("g"))
    areas = [sum(map(exact.ring_area, parts)) for parts in unions]
    assert areas == pytest.approx(
        evaluate_column(spark, polygon_groups, common_area("g")), abs=1e-4
    )


def test_hole_is_assigned_to_innermost_enclosing_shell(spark):
    nested_rings = [rectangle(-size, -size, size, size) for size in (40, 30, 20, 10)]
    (parts,) = evaluate_column(spark, [[nested_rings]], unary_union("g"))
    areas = sorted([exact.signed_area(ring) for ring in part] for part in parts)
    assert areas == [[1600, -400], [6400, -3600]]


def test_normalisation_drops_zero_area_rings_and_preserves_slivers(spark):
    rng = random.Random(4)
    polylines = [
        [
            (2600196.903, 1200413.643),
            (2600260.803, 1200019.341),
            (2600753.82, 1200500.809),
        ]
    ]
    for _ in range(200):
        polylines.append(
            [tuple(c + rng.randrange(10**6) / 1e3 for c in (X0, Y0)) for _ in range(4)]
        )
    sliver = (
        (X0, Y0),
        (X0 + 900, Y0 + 300),
        (X0 + 300, math.nextafter(Y0 + 100, X0)),
        (X0, Y0),
    )
    polygons = [[[*line, *line[-2::-1]]] for line in polylines] + [
        [sliver],
        [sliver[::-1]],
    ]
    df = create_literal_df(spark, zip(polygons), struct(g=POLYGON))
    df = df.withColumn("turns", rings.turns("g"))
    actual = plain(
        [row[0] for row in df.selectExpr(normalised("g", "turns")).collect()]
    )
    assert actual == (None,) * len(polylines) + ((sliver,),) * 2


def test_corrupt_wkb_does_not_affect_other_rows(spark):
    # Simulate corruption: truncate one value at every length and overwrite single bytes at random.
    rng = random.Random(3)
    valid_wkb = exact.to_wkb(
        [generate_lattice_polygon(rng), [rectangle(0, 0, 1, 1)] * 2], True, 2056, ">"
    )
    values = [valid_wkb[:length] for length in range(len(valid_wkb) + 1)]
    for offset in [*range(40)] * 8 + [*range(len(valid_wkb))]:
        random_byte = bytes([rng.choice((0, 1, 3, 6, 32, 127, 255))])
        values.append(valid_wkb[:offset] + random_byte + valid_wkb[offset + 1 :])
    decoded = evaluate_column(spark, values, wkb.decode("g"), BYTES)
    assert [(*row[:3], row[4] or ()) for row in decoded] == list(
        map(exact.from_wkb, values)
    )


def test_member_count_reads_all_four_bytes(spark):
    values = [exact.to_wkb([[]] * 70_000, True), exact.to_wkb([[]] * 300, True, 2056)]
    assert evaluate_column(spark, values, expr(wkb.member_count("g")), BYTES) == (
        70_000,
        300,
    )
