"""Tests for the tables written by bulk edits. Return values are compared with SQL elsewhere."""

import pytest

from tests.support import exact
from tests.support.dataset import assert_rows_equal, group_by_key, plain
from wellfield.model import FOREIGN_KEYS, LAYERS, MODEL_TABLES, SCHEMAS
from wellfield.plans.editing import cleanup
from wellfield.plans.editing.keys import assign_shared_keys
from wellfield.plans.editing.polygons import normalise_rings, repair_self_intersections
from wellfield.plans.editing.values import DEFAULTS, apply_edit_defaults
from wellfield.sources.tables import open_tables


def test_defaults_change_only_logged_values(spark, data, target):
    change_log = group_by_key(
        apply_edit_defaults(spark, data.folder, target).collect(), lambda row: row[:2]
    )
    for name in DEFAULTS:
        expected_rows = [
            vars(row) | dict(change[2:] for change in change_log[name, row.t_id])
            for row in data[name]
        ]
        assert_rows_equal(open_tables(spark, target)[name], expected_rows)
    assert apply_edit_defaults(spark, target).isEmpty()


def test_key_reassignment_updates_all_foreign_keys(spark, data, target):
    mapping_rows = assign_shared_keys(spark, data.folder, target).collect()
    new_keys = {row[:2]: row.new_id for row in mapping_rows}
    for name in MODEL_TABLES:
        referenced_tables = {"t_id": name, **FOREIGN_KEYS.get(name, {})}
        expected_rows = [
            vars(row)
            | {
                c: new_keys.get((table, getattr(row, c)))
                for c, table in referenced_tables.items()
            }
            for row in data.by_key(name).values()
        ]
        assert_rows_equal(open_tables(spark, target)[name], expected_rows)


def test_clean_links_splits_valid_and_rejected_rows(spark, data, target):
    outcomes = cleanup.clean_links(spark, data.folder, target).collect()
    valid_keys = {row[:2] for row in outcomes if row.outcome == "kept"}
    output_tables = open_tables(spark, target)
    for name in cleanup.ASSOCIATION_TABLES:
        assert_rows_equal(
            output_tables[name],
            {row for row in data.tuples(name) if (name, row[0]) in valid_keys},
        )
    rejected_df = output_tables["rejected_link"].select(
        "table_name", "t_id", "outcome", "copies"
    )
    assert_rows_equal(rejected_df, [row for row in outcomes if row.outcome != "kept"])


def test_document_merge_remaps_and_deduplicates_links(spark, data, target):
    result = cleanup.merge_duplicate_documents(spark, data.folder, target).collect()
    canonical_ids = {row.t_id for row in result}
    output_tables = open_tables(spark, target)
    id_mapping = dict(output_tables["merged_document"].collect())
    assert set(id_mapping) == set(data.by_key("legal_document")) - canonical_ids
    expected_documents = [
        row for row in data.tuples("legal_document") if row[0] in canonical_ids
    ]
    assert_rows_equal(output_tables["legal_document"], expected_documents)
    for name in cleanup.ASSOCIATION_TABLES:
        expected_links = {
            (
                id_mapping.get(a, a),
                id_mapping.get(b, b) if name == "document_hint" else b,
            )
            for _, a, b in data.tuples(name)
        }
        assert_rows_equal(output_tables[name].drop("t_id"), expected_links)


def test_purge_writes_only_retained_rows(spark, data, target):
    purged_keys = {
        row[:2]
        for row in cleanup.purge_unused_rows(spark, data.folder, target).collect()
    }
    for name in cleanup.PURGE_DATE_COLUMNS:
        retained_rows = [
            row for row in data.tuples(name) if (name, row[0]) not in purged_keys
        ]
        assert_rows_equal(open_tables(spark, target)[name], retained_rows)


def normalise_polygon(polygon):
    if exact.is_missing(polygon) or not exact.signed_area(polygon[0]):
        return None
    rings = []
    for index, raw_ring in enumerate(polygon):
        ring = exact.remove_repeated_points([*raw_ring, *raw_ring[:1]])
        area = exact.signed_area(raw_ring)
        if area:
            rings.append(tuple(ring if (area > 0) == (index == 0) else reversed(ring)))
    return tuple(rings)


def test_ring_normalisation_is_idempotent(spark, data, target):
    expected_rows = [
        (
            layer,
            row.t_id,
            (cleaned := normalise_polygon(row.geometrie)),
            cleaned != row.geometrie,
        )
        for layer, row in data.stacked(LAYERS)
    ]
    assert_rows_equal(normalise_rings(spark, data.folder, target), expected_rows)
    assert all(
        open_tables(spark, target)[layer].schema == SCHEMAS[layer] for layer in LAYERS
    )
    assert normalise_rings(spark, target).filter("changed").isEmpty()


def test_repair_returns_valid_polygons_covering_same_area(spark, data):
    result = repair_self_intersections(spark, data.folder).collect()
    repaired = {row[:2]: plain(row[2:]) for row in result}
    self_intersecting = {
        (layer, row.t_id): row.geometrie
        for layer, row in data.stacked(LAYERS)
        if exact.fault(row.geometrie) == "self_crossing"
    }
    assert repaired.keys() == self_intersecting.keys()
    for key, polygon in self_intersecting.items():
        area, parts = repaired[key]
        assert not any(map(exact.fault, parts))
        expected_area = pytest.approx(exact.intersection_area([polygon]), abs=1e-4)
        assert area == expected_area
        assert sum(map(exact.ring_area, parts)) == expected_area
        assert exact.intersection_area(parts, [polygon]) == expected_area
