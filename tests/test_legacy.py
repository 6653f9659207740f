"""Tests for reports on the legacy tables."""

from collections import Counter, defaultdict
from datetime import date

from tests.support import exact, expected
from tests.support.dataset import assert_rows_equal, group_by_key
from wellfield.model import LEGACY_TABLES, SCHEMAS
from wellfield.plans.legacy.attributes import (
    migration_accounting,
    profile_legacy_columns,
)
from wellfield.plans.legacy.history import legacy_stock_by_year, legacy_version_chains
from wellfield.plans.legacy.shapes import check_legacy_geometry, decode_legacy_polygons
from wellfield.sources.tables import open_tables


def test_decoding_returns_stored_polygons(spark, data):
    expected_rows = []
    for table, row in data.stacked(LEGACY_TABLES):
        _, srid, is_multi, polygons = exact.from_wkb(row.wkb_geometry)
        members = enumerate(polygons, 1 if is_multi else 0)
        expected_rows += [
            (table, row.ogc_fid, index, srid, polygon) for index, polygon in members
        ]
    assert_rows_equal(decode_legacy_polygons(spark, data.folder), expected_rows)


def test_geometry_check_reports_first_error(spark, data):
    expected_rows = []
    for table, row in data.stacked(LEGACY_TABLES):
        status, srid, is_multi, _ = exact.from_wkb(row.wkb_geometry)
        if status == "present":
            lv95_status = None if is_multi else "plain_polygon"
            status = {None: "no_srid", 2056: lv95_status}.get(srid, "wrong_srid")
        if status not in (None, "null"):
            expected_rows.append((table, row.ogc_fid, status, srid))
    assert_rows_equal(check_legacy_geometry(spark, data.folder), expected_rows)


def fate(table, row) -> str:
    if row.archive != 0:
        return "no_flag" if row.archive is None else "archived"
    layer = expected.get_target_layer(table, row)
    if not layer:
        return "outside" if table == "legacy_inflow" else "unassigned"
    return (
        layer.removeprefix("protection_")
        if expected.parse_polygons(row)
        else "no_geometry"
    )


def test_migration_accounting_covers_every_row(spark, data, target):
    rows_by_outcome = group_by_key(
        data.stacked(LEGACY_TABLES), lambda item: (item[0], fate(*item))
    )
    expected_totals, expected_dropped = [], []
    for (table, outcome), items in rows_by_outcome.items():
        object_count = 0
        if outcome in ("zone", "site", "sector"):
            object_count = sum(len(expected.parse_polygons(row)) for _, row in items)
        else:
            expected_dropped += [(table, row.ogc_fid, outcome) for _, row in items]
        expected_totals.append((table, outcome, len(items), object_count))
    assert_rows_equal(migration_accounting(spark, data.folder, target), expected_totals)
    assert_rows_equal(open_tables(spark, target)["dropped_feature"], expected_dropped)


def test_column_profile_counts_values(spark, data):
    expected_rows = []
    for table in LEGACY_TABLES:
        for column in set(SCHEMAS[table].names) - {"wkb_geometry"}:
            values = [getattr(row, column) for row in data[table]]
            counts = Counter(
                v if v == v else "not a number" for v in values if v is not None
            )
            padded_count = sum(
                isinstance(v, str) and " " in (v[:1], v[-1:]) for v in values
            )
            mode_count = max(counts.values(), default=0)
            expected_rows.append(
                (
                    table,
                    column,
                    len(values),
                    values.count(None),
                    len(counts),
                    mode_count,
                    padded_count,
                )
            )
    assert_rows_equal(profile_legacy_columns(spark, data.folder), expected_rows)


def test_stock_by_year_counts_versions_valid_at_year_end(spark, data):
    areas_by_group = defaultdict(list)
    for table in LEGACY_TABLES:
        years = [row.new_date.year for row in data[table] if row.new_date]
        year_range = range(min(years, default=1), max(years, default=0) + 1)
        for row in data[table]:
            code = expected.get_legacy_code(table, row)
            area = sum(map(exact.ring_area, expected.parse_polygons(row)), 0.0)
            valid_from = row.new_date or date.min
            valid_to = row.archive_date or date.max
            for year in year_range:
                if valid_from <= date(year, 12, 31) < valid_to:
                    areas_by_group[table, year, code and code.strip(" ")].append(area)
    expected_rows = [
        (*key, len(areas), sum(areas)) for key, areas in areas_by_group.items()
    ]
    assert_rows_equal(
        legacy_stock_by_year(spark, data.folder), expected_rows, tolerance=1e-3
    )


def test_version_chains_end_at_latest_version(spark, data):
    versions = [
        row for row in data["legacy_zone"] if row.zone is not None and row.new_date
    ]
    versions_by_start_and_code = group_by_key(
        versions, lambda row: (row.new_date, row.zone.strip(" "))
    )
    successors = {
        row.ogc_fid: min(
            (
                candidate.ogc_fid
                for candidate in versions_by_start_and_code[
                    row.archive_date, row.zone.strip(" ")
                ]
                for a in exact.members(expected.parse_polygons(row))
                for b in exact.members(expected.parse_polygons(candidate))
                if candidate.new_date > row.new_date and exact.meet(a, b)
            ),
            default=None,
        )
        for row in versions
        if row.archive == 1
    }
    expected_rows = []
    for row in data["legacy_zone"]:
        latest_fid, hops = row.ogc_fid, 0
        while successors.get(latest_fid) is not None:
            latest_fid = successors[latest_fid]
            hops = hops + 1
        expected_rows.append(
            (row.ogc_fid, successors.get(row.ogc_fid), latest_fid, hops)
        )
    assert_rows_equal(legacy_version_chains(spark, data.folder), expected_rows)
