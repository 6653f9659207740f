"""Open a location as a mapping from table names to DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wellfield.model import SCHEMAS, conform_to_schema
from wellfield.operators.frames import run_concurrently
from wellfield.sources.folder import HadoopFolder
from wellfield.sources.postgis import Database
from wellfield.sources.store import Store

Tables = Mapping[str, DataFrame]

# A job's input: a location, or tables that the caller has already opened.
Source = str | Tables


class ParquetTables(Tables):
    """A folder with one Parquet file or dataset per table, named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: HadoopFolder):
        self._spark, self._folder = spark, folder

    def __iter__(self) -> Iterator[str]:
        return (name for name in SCHEMAS if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def __contains__(self, name: object) -> bool:
        return name in SCHEMAS and self._folder.exists(f"{name}.parquet")

    def __getitem__(self, name: str) -> DataFrame:
        return self._spark.read.schema(SCHEMAS[name]).parquet(
            self._folder / f"{name}.parquet"
        )

    def stored_columns(self, name: str) -> list[str]:
        """Return the columns present in the Parquet files.

        Reading with the declared schema would hide missing columns by filling them with nulls.
        """
        return self._spark.read.parquet(self._folder / f"{name}.parquet").columns


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open the tables in a store written by another job, a Parquet folder or a database."""
    if isinstance(source, Mapping):
        return source
    if database := Database.at(spark, source):
        return database
    store = Store(spark, source)
    return store.snapshot() or ParquetTables(spark, store.folder)


def read_declared_tables(
    spark: SparkSession, source: Source, names: Iterable[str]
) -> Tables:
    """Read tables with their declared schemas, and fail if the source is missing a column."""
    tables = open_tables(spark, source)

    def read_table(name: str) -> DataFrame:
        df = tables[name]
        source_columns = (
            tables.stored_columns(name)
            if isinstance(tables, ParquetTables)
            else df.columns
        )
        missing_columns = [
            column for column in SCHEMAS[name].names if column not in source_columns
        ]
        if missing_columns:
            raise ValueError(
                f"table {name} lacks the columns {', '.join(missing_columns)}"
            )
        return conform_to_schema(df, name)

    return run_concurrently({name: partial(read_table, name) for name in names})
