"""Tests for PostGIS reads and writes. JDBC calls are mocked, so no database is required."""

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from tests.support import exact
from tests.support.dataset import Dataset, assert_rows_equal
from tests.support.made_up import rectangle
from wellfield.cli import main
from wellfield.model import MODEL_TABLES
from wellfield.sources.postgis import Database
from wellfield.sources.tables import open_tables

# Placeholder URL; the tests never connect to it.
JDBC_URL = "jdbc:postgresql://database.invalid/plans"


def test_jdbc_read_partitions_by_key_range_and_uses_mapped_names(spark, monkeypatch):
    parish_geometry = [[rectangle(0, 0, 5, 5)]]
    jdbc_calls = []
    responses = [
        spark.createDataFrame([(7, 90)], "low int, high int"),
        spark.createDataFrame(
            [(7, "Au", 12, exact.to_wkb(parish_geometry, True, 2056))],
            "t_id int, gemeindename string, bfs_gemeindenummer int, geometrie binary",
        ),
    ]

    def fake_jdbc_read(reader, url, table, **options):
        jdbc_calls.append((table, options))
        return responses.pop(0)

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc_read)
    database = Database(
        spark, JDBC_URL, names={"parish": "land.borders", "parish.geometrie": "geom"}
    )
    assert_rows_equal(
        database.tables(["parish"])["parish"], [(7, "Au", 12, parish_geometry)]
    )
    query, options = jdbc_calls[-1]
    assert 'ST_AsEWKB("geom") "geometrie" FROM land.borders' in query
    assert (options["column"], options["lowerBound"], options["upperBound"]) == (
        "t_id",
        7,
        90,
    )


def test_multiple_polygons_in_polygon_column_raise_error(spark, monkeypatch):
    polygons = [[rectangle(0, 0, 1, 1)], [rectangle(2, 2, 3, 3)]]
    responses = [
        spark.createDataFrame([(7, 7)], "low int, high int"),
        spark.createDataFrame(
            [(7, exact.to_wkb(polygons, True))], "t_id int, geometrie binary"
        ),
    ]
    monkeypatch.setattr(
        DataFrameReader, "jdbc", lambda *args, **kwargs: responses.pop(0)
    )
    with pytest.raises(
        Exception, match="row 7 of protection_zone holds several polygons"
    ):
        open_tables(spark, JDBC_URL)["protection_zone"].collect()


@pytest.fixture
def transactions(monkeypatch) -> list[list[str]]:
    recorded = []
    monkeypatch.setattr(
        Database, "execute", lambda _, statements: recorded.append(statements)
    )
    return recorded


def test_model_is_replaced_in_single_transaction(
    spark, data, monkeypatch, transactions
):
    monkeypatch.setattr(DataFrameWriter, "jdbc", lambda *args, **kwargs: None)
    Database(spark, JDBC_URL).replace_model(open_tables(spark, data.folder), "keys")
    replace_statements, cleanup_statements = transactions
    assert [statement.split()[:3] for statement in replace_statements[:-1]] == [
        *(["DELETE", "FROM", name] for name in reversed(MODEL_TABLES)),
        *(["INSERT", "INTO", name] for name in MODEL_TABLES),
    ]
    assert replace_statements[-1].startswith("SELECT setval('keys'")
    assert all(
        statement.startswith("DROP TABLE IF EXISTS staging_")
        for statement in cleanup_statements
    )


def test_failed_staging_leaves_model_tables_unchanged(
    spark, data, monkeypatch, transactions
):
    def failing_jdbc_write(*args, **kwargs):
        raise ConnectionError

    monkeypatch.setattr(DataFrameWriter, "jdbc", failing_jdbc_write)
    with pytest.raises(ConnectionError):
        Database(spark, JDBC_URL).replace_model(open_tables(spark, data.folder), "keys")
    (cleanup_statements,) = transactions
    assert all(
        statement.startswith("DROP TABLE IF EXISTS staging_")
        for statement in cleanup_statements
    )


def test_cli_pushes_only_valid_model_to_database(
    spark, tmp_path, monkeypatch, transactions
):
    monkeypatch.setattr(DataFrameWriter, "jdbc", lambda *args, **kwargs: None)
    (profile_path := tmp_path / "edit.toml").write_text(
        f'url = "{JDBC_URL}"\nsequence = "keys"'
    )
    for legal_status, exit_code in ((None, 1), ("inKraft", 0)):
        assert not transactions
        model = {"legal_status": [{"t_id": 1, "rechtsstatus": legal_status}]}
        source = Dataset.write(tmp_path / str(legal_status), model).folder
        assert (
            main(["push_if_valid", source, "--target", str(profile_path)]) == exit_code
        )
    assert transactions[0][-1].startswith("SELECT setval('keys'")
