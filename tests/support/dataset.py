"""Parquet test datasets that can be read without Spark, and result comparison helpers."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import cached_property
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from wellfield.model import SCHEMAS


def plain(value):
    """Convert rows, structs and arrays to nested tuples, so a point becomes ``(x, y)``."""
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(plain, value))
    return bytes(value) if isinstance(value, bytearray) else value


class Dataset:
    def __init__(self, folder: Path):
        self.folder = str(folder)

    @classmethod
    def write(cls, folder: Path, tables: dict[str, list[dict]]) -> Dataset:
        """Write all tables as Parquet. Omitted tables are empty and omitted columns are null."""
        folder.mkdir(exist_ok=True)
        for name, schema in SCHEMAS.items():
            table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
            pq.write_table(table, folder / f"{name}.parquet")
        return cls(folder)

    @cached_property
    def _tables(self) -> dict[str, list[SimpleNamespace]]:
        return {
            name: [
                SimpleNamespace(
                    **{column: plain(value) for column, value in row.items()}
                )
                for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
            ]
            for name in SCHEMAS
        }

    def __getitem__(self, name: str) -> list[SimpleNamespace]:
        return self._tables[name]

    def tuples(self, name: str) -> list[tuple]:
        return [tuple(vars(row).values()) for row in self[name]]

    def by_key(self, name: str) -> dict[int, SimpleNamespace]:
        return {row.t_id: row for row in self[name]}

    def stacked(self, names: Iterable[str]) -> list[tuple[str, SimpleNamespace]]:
        return [(name, row) for name in names for row in self[name]]

    def sql(self, query: str) -> tuple[list[str], list[tuple]]:
        """Run a DuckDB query against the tables and return its column names and rows."""
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.read_parquet(f"{self.folder}/{name}.parquet").create_view(
                    name
                )
            result = connection.sql(query)
            return result.columns, result.fetchall()


def group_by_key(items: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable, tolerance=0.0
):
    """Assert that the rows match, ignoring order. Floats may differ by up to ``tolerance``."""
    actual, expected = (
        sorted(
            map(plain, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _values_equal(
            actual_row, expected_row, tolerance
        ), f"got {actual_row!r:.600}, expected {expected_row!r:.600}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _row_sort_key(row: tuple) -> tuple[str, str]:
    return repr([value for value in row if not isinstance(value, float)]), repr(row)


def _values_equal(a, b, tolerance: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(
            _values_equal(x, y, tolerance) for x, y in zip(a, b, strict=True)
        )
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= tolerance or (math.isnan(a) and math.isnan(b))
    return type(a) is type(b) and a == b
