"""Tests for publishing map layers, extracts and exchange files."""

import json
from collections import defaultdict
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse
from xml.etree import ElementTree

import pytest

from tests.support import exact, expected
from tests.support.dataset import Dataset, assert_rows_equal, plain
from tests.support.made_up import X0, Y0, rectangle
from wellfield.model import ENACTED_LAYERS, LAYERS, MODEL_TABLES
from wellfield.operators import grid
from wellfield.plans.publishing import exchange, extracts, layers
from wellfield.sources.store import Store
from wellfield.sources.tables import open_tables


def list_part_files(spark, store_path: str, table: str) -> list[Path]:
    folders = Store(spark, store_path).snapshot().locations(table)
    return sorted(
        file for uri in folders for file in Path(urlparse(uri).path).rglob("part-*")
    )


def test_published_layer_deduplicates_documents(spark, data):
    effective_dates = {
        status.t_id: status.rechtskraftdatum for status in data["legal_status"]
    }
    fields = ("titel", "offiziellenr", "textimweb", "offiziellertitel")
    rows = []
    for layer, row in data.stacked(ENACTED_LAYERS):
        linked = {
            d.t_id: vars(d) for d in expected.linked_documents(data)[layer, row.t_id]
        }
        documents = [[linked[key][field] for field in fields] for key in sorted(linked)]
        is_compliant = None if row.istaltrechtlich is None else not row.istaltrechtlich
        attributes = (
            layer,
            row.t_id,
            row.typ,
            is_compliant,
            effective_dates.get(row.astatus),
        )
        rows.append((*attributes, sorted(linked), documents, row.geometrie))

    published = [
        (
            *row[:6],
            [[d[field] for field in fields] for d in json.loads(row.dokumente)],
            row[7],
        )
        for row in layers.publish_zones_and_sites(spark, data.folder).collect()
    ]
    assert_rows_equal(published, rows)
    assert spark.table(layers.PUBLISHED_VIEW).count() == len(rows)


def get_intersecting_tiles(polygon) -> list[tuple]:
    left, bottom, right, top = (int(value // 1000) for value in exact.box(polygon))
    corners = ((0, 0), (1, 0), (1, 1), (0, 1))
    return [
        (x, y)
        for x in range(left - 1, right + 1)
        for y in range(bottom - 1, top + 1)
        if exact.meet(
            polygon, (tuple((1e3 * (x + i), 1e3 * (y + j)) for i, j in corners),)
        )
    ]


def test_tiles_contain_intersecting_objects(spark, data, target):
    rows = [
        (layer, row.t_id, *tile, row.typ)
        for layer, row in expected.get_rows_with_geometry(data)
        for tile in get_intersecting_tiles(row.geometrie)
    ]
    assert_rows_equal(layers.publish_tiles(spark, data.folder, target), rows)

    window_df = layers.read_window(
        open_tables(spark, target), X0 - 1, Y0 + 1, X0 + 1, Y0 + 2
    )
    window_tiles = {(X0 / 1000 - 1, Y0 / 1000), (X0 / 1000, Y0 / 1000)}
    assert_rows_equal(
        window_df.select("layer", "t_id"),
        {row[:2] for row in rows if row[2:4] in window_tiles},
    )


def test_large_object_is_tiled_in_blocks(spark, tmp_path, monkeypatch):
    sector = {"t_id": 1, "geometrie": [rectangle(0, 0, 150_000, 1500)]}
    original_cut, widths = grid.cut, []

    def spy_on_cut(shapes, closed):
        widths.append(shapes.selectExpr("max((xmax - xmin) / size)").first()[0])
        return original_cut(shapes, closed)

    monkeypatch.setattr(grid, "cut", spy_on_cut)
    source = Dataset.write(tmp_path, {"protection_sector": [sector]}).folder
    tiles_df = layers.publish_tiles(spark, source).select("tile_x", "tile_y")
    assert_rows_equal(tiles_df, get_intersecting_tiles(plain(sector["geometrie"])))
    assert max(widths) <= layers.BLOCK_TILES


def douglas_peucker_count(ring) -> int:
    if len(ring) < 3:
        return len(ring)
    distances = [
        exact.point_to_edge_distance(point, (ring[0], ring[-1])) for point in ring
    ]
    if max(distances) <= 5:
        return 2
    farthest = distances.index(max(distances))
    return (
        douglas_peucker_count(ring[: farthest + 1])
        + douglas_peucker_count(ring[farthest:])
        - 1
    )


def is_within_tolerance(simplified, ring) -> bool:
    """Return whether some alignment of the rings has each dropped point within 5 m of its chord."""
    if len(ring) <= 4:
        return simplified == ring
    reachable = {0} if len(simplified) >= 4 and simplified[0] == ring[0] else set()
    for chord in pairwise(simplified):
        starts, reachable = reachable, set()
        for start in starts:
            for index in range(start + 1, len(ring)):
                if exact.point_to_edge_distance(ring[index], chord) > 5 + 1e-9:
                    break
                if ring[index] == chord[1]:
                    reachable.add(index)
    return len(ring) - 1 in reachable


def test_simplified_rings_stay_within_five_metres(spark, data):
    result = {
        row[:2]: row
        for row in layers.simplify_for_publication(spark, data.folder).collect()
    }
    polygons = {
        (layer, row.t_id): row.geometrie
        for layer, row in expected.get_rows_with_geometry(data)
    }
    assert result.keys() == polygons.keys()
    for key, polygon in polygons.items():
        simplified = plain(result[key].geometrie)
        assert result[key][2:4] == (
            expected.points_of(polygon),
            expected.points_of(simplified),
        )
        assert all(
            is_within_tolerance(*rings)
            for rings in zip(simplified, polygon, strict=True)
        )
    reference_count = sum(
        max(douglas_peucker_count(ring), 4) for p in polygons.values() for ring in p
    )
    assert sum(row.points_after for row in result.values()) <= 1.02 * reference_count


def test_extracts_are_self_contained(spark, data, target):
    contents = defaultdict(set)
    statuses = data.by_key("legal_status")
    for layer, row in data.stacked(ENACTED_LAYERS):
        document_ids = {
            d.t_id for d in expected.linked_documents(data)[layer, row.t_id]
        }
        for parish in expected.parishes_of(data)[layer, row.t_id]:
            contents[parish.t_id, layer].add(row.t_id)
            contents[parish.t_id, "legal_status"] |= statuses.keys() & {row.astatus}
            contents[parish.t_id, "legal_document"] |= document_ids
            contents[parish.t_id, "links"] |= {
                (layer, row.t_id, key) for key in document_ids
            }
    tables = (*ENACTED_LAYERS, "legal_status", "links", "legal_document")
    rows = [
        (p.t_id, *(len(contents[p.t_id, table]) for table in tables))
        for p in data["parish"]
    ]
    assert_rows_equal(extracts.write_parish_extracts(spark, data.folder, target), rows)

    parish_with_most_zones = max(rows, key=lambda row: row[1], default=[0])[0]
    extract = extracts.read_extract(
        Store(spark, target).snapshot(), parish_with_most_zones
    )
    for name in set(tables) - {"links"}:
        keys = contents[parish_with_most_zones, name]
        assert_rows_equal(
            extract[name], [row for row in data.tuples(name) if row[0] in keys]
        )


def test_wkb_export_matches_reference_encoding(spark, data):
    encoded = {
        (layer, row.t_id): exact.to_wkb(row.geometrie, False, 2056)
        for layer, row in expected.get_rows_with_geometry(data)
    }
    rows = [
        (layer, r.t_id, encoded.get((layer, r.t_id)))
        for layer, r in data.stacked(LAYERS)
    ]
    assert_rows_equal(exchange.export_model_wkb(spark, data.folder), rows)


def test_xml_round_trip_preserves_all_values(spark, data, target):
    rows = []
    for name in MODEL_TABLES:
        values = [value for row in data.tuples(name) for value in row]
        char_count = sum(len(value) for value in values if isinstance(value, str))
        point_count = sum(
            expected.points_of(getattr(row, "geometrie", None)) for row in data[name]
        )
        rows.append(
            (name, len(data[name]), values.count(None), char_count, point_count, 0)
        )
    assert_rows_equal(
        exchange.transfer_xml_round_trip(spark, data.folder, target), rows
    )
    for name in MODEL_TABLES:
        assert_rows_equal(
            open_tables(spark, f"{target}/imported")[name], data.tuples(name)
        )
        files = list_part_files(spark, f"{target}/transfer", name)
        assert sum(len(ElementTree.parse(file).getroot()) for file in files) == len(
            data[name]
        )


def test_malformed_xml_import_fails_without_committing(spark, sample, tmp_path, target):
    exchange.export_xml(spark, sample.folder, f"{tmp_path}/transfer")
    file = list_part_files(spark, f"{tmp_path}/transfer", "legal_status")[0]
    file.with_name(f".{file.name}.crc").unlink()
    text = file.read_text()
    # Simulate corruption with a truncated file and an unclosed tag.
    for malformed in (text[: len(text) // 2], text.replace("</t_id>", "", 1)):
        file.write_text(malformed)
        with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE|announces"):
            exchange.import_xml(spark, f"{tmp_path}/transfer", target)
    assert Store(spark, target).version() == 0
