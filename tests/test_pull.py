"""Tests for ingesting the legacy source: full pulls, incremental pulls and CSV deliveries."""

from datetime import date
from pathlib import Path

import pytest

from tests.support import exact, expected
from tests.support.dataset import assert_rows_equal
from wellfield.model import LEGACY_TABLES, SCHEMAS
from wellfield.plans.migration.pull import (
    YEAR_ENDS,
    incremental_pull,
    load_deliveries,
    pull_legacy,
)
from wellfield.sources.delimited import write_csv_delivery
from wellfield.sources.store import Store
from wellfield.sources.tables import open_tables


def test_pull_normalises_geometry_and_keeps_unreadable_bytes(spark, data, target):
    pulled, unreadable = [], []
    for table, row in data.stacked(LEGACY_TABLES):
        state, srid, _, polygons = exact.from_wkb(row.wkb_geometry)
        if row.archive == 0:
            geometry_fields = len(polygons) or None, (
                exact.to_wkb(polygons, True, srid) if polygons else None
            )
            pulled.append(
                (
                    table,
                    row.ogc_fid,
                    expected.get_legacy_code(table, row),
                    row.new_date,
                    *geometry_fields,
                )
            )
            if state == "unreadable":
                unreadable.append((table, row.ogc_fid, row.wkb_geometry))

    assert_rows_equal(pull_legacy(spark, data.folder, target), pulled)
    assert_rows_equal(open_tables(spark, target)["unreadable_geometry"], unreadable)
    assert_rows_equal(pull_legacy(spark, target), pulled)


def test_pull_fails_on_missing_column(spark, data, tmp_path, target):
    for name in LEGACY_TABLES:
        df = open_tables(spark, data.folder)[name].drop("rrbnr")
        df.write.parquet(f"{tmp_path}/source/{name}.parquet")
    with pytest.raises(ValueError, match="legacy_zone lacks the columns rrbnr"):
        pull_legacy(spark, f"{tmp_path}/source", target)
    assert Store(spark, target).version() == 0


def get_valid_year_ends(row) -> list[date]:
    valid_from = row.new_date or date.min
    valid_to = row.archive_date or date.max
    return [day for day in YEAR_ENDS if valid_from <= day < valid_to]


def test_incremental_pull_is_resumable_and_idempotent(spark, data, target):
    history = [
        (
            row.ogc_fid,
            row.zone,
            days[0],
            next((day for day in YEAR_ENDS if day > days[-1]), None),
        )
        for row in data["legacy_zone"]
        if (days := get_valid_year_ends(row))
    ]
    incremental_pull(spark, data.folder, target, YEAR_ENDS[:3])
    active_rows = [
        vars(row)
        for row in data["legacy_zone"]
        if YEAR_ENDS[2] in get_valid_year_ends(row)
    ]
    assert_rows_equal(open_tables(spark, target)["legacy_zone"], active_rows)

    for _ in range(2):
        assert_rows_equal(incremental_pull(spark, data.folder, target), history)
        assert Store(spark, target).version() == len(YEAR_ENDS)


@pytest.mark.parametrize("table", ["legacy_inflow", "legacy_sector"])
def test_delivery_round_trip_preserves_schema_and_rows(spark, data, tmp_path, table):
    write_csv_delivery(open_tables(spark, data.folder)[table], f"{tmp_path}/delivery")
    loaded_df = load_deliveries(spark, [f"{tmp_path}/delivery"], table)
    assert loaded_df.schema == SCHEMAS[table]
    assert_rows_equal(loaded_df, data.tuples(table))


def delivery(folder: Path, text: str) -> str:
    folder.mkdir()
    (folder / "rows.csv").write_text(text)
    return str(folder)


def test_defaults_apply_only_to_missing_columns(spark, tmp_path):
    deliveries = [
        delivery(tmp_path / "short", 'name,ogc_fid\n"",1\n,2\n'),
        delivery(tmp_path / "long", "ogc_fid,archive,archive_date,new_date\n3,,,\n"),
    ]
    load_date = date(2030, 2, 1)
    sentinel_date = date(9999, 1, 1)
    loaded_df = load_deliveries(spark, deliveries, "legacy_inflow", load_date=load_date)
    assert_rows_equal(
        loaded_df.select("ogc_fid", "name", "archive", "archive_date", "new_date"),
        [
            (1, "", 0, sentinel_date, load_date),
            (2, None, 0, sentinel_date, load_date),
            (3, None, None, None, None),
        ],
    )


def test_delivery_supports_crlf_line_endings(spark, tmp_path):
    delivery_path = delivery(
        tmp_path / "rows", 'ogc_fid,name\r\n1,"a\r\nb\nc"\r\n2,d\r\n'
    )
    loaded_df = load_deliveries(spark, [delivery_path], "legacy_inflow")
    assert_rows_equal(loaded_df.select("ogc_fid", "name"), [(1, "a\r\nb\nc"), (2, "d")])


# Synthetic deliveries, each intentionally invalid.
@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("ogc_fid,name\n1,a\n1,b\n", "repeated ogc_fid"),
        ("ogc_fid,name\n,a\n", "null or repeated"),
        ("ogc_fid,colour\n1,red\n", "unknown columns"),
        ("ogc_fid,im_kanton\n1,yes\n", "MALFORMED|CAST_INVALID"),
        ("ogc_fid,wkb_geometry\n1,xyz\n", "CONVERSION_INVALID"),
    ],
)
def test_invalid_delivery_fails_without_committing(
    spark, tmp_path, target, text, complaint
):
    with pytest.raises(Exception, match=complaint):
        load_deliveries(
            spark, [delivery(tmp_path / "rows", text)], "legacy_inflow", target
        )
    assert Store(spark, target).version() == 0
