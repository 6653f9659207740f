"""JDBC access to a PostGIS database used as a source or as the edit store.

The PostgreSQL JDBC driver must be on Spark's classpath.
"""

from __future__ import annotations

import tomllib
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wellfield.functions import wkb
from wellfield.model import MODEL_TABLES, MULTIPOLYGON, SCHEMAS, conform_to_schema
from wellfield.sources.folder import read_file

_GEOMETRY_COLUMNS = ("wkb_geometry", "geometrie")


@dataclass(frozen=True, eq=False)
class Database(Mapping[str, DataFrame]):
    """A mapping of database tables, each read in parallel and partitioned by key range.

    ``names`` maps ``table`` and ``table.column`` to the database's names where they differ.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    names: Mapping[str, str] = field(default_factory=dict)
    connections: int = 16
    sequence: str = "key_sequence"

    @classmethod
    def at(cls, spark: SparkSession, location: str | None) -> Database | None:
        """Create an instance from a JDBC URL or a TOML file of field values, else return None."""
        if str(location).startswith("jdbc:"):
            return cls(spark, location)
        if str(location).endswith(".toml"):
            return cls(spark, **tomllib.loads(read_file(spark, location)))
        return None

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name)

    def tables(self, names: Iterable[str]) -> Mapping[str, DataFrame]:
        """Return only the named tables."""
        return {name: self[name] for name in names}

    def replace_model(
        self, tables: Mapping[str, DataFrame], sequence: str | None = None
    ) -> None:
        """Atomically overwrite the seven model tables and reset the key ``sequence``.

        Executors load staging tables in parallel. A single transaction then copies the staged rows
        into the target tables.
        """
        run_id = uuid.uuid4().hex[:8]
        staging_tables = {name: f"staging_{name}_{run_id}" for name in MODEL_TABLES}
        options = {**self.properties, "numPartitions": str(self.connections)}
        try:
            for name, staging_table in staging_tables.items():
                df = conform_to_schema(tables[name], name)
                if "geometrie" in df.columns:
                    df = df.withColumn("geometrie", wkb.encode("geometrie"))
                df.write.jdbc(self.url, staging_table, properties=options)
            self.execute(self._swap(staging_tables, sequence or self.sequence))
        finally:
            self.execute(
                [f"DROP TABLE IF EXISTS {table}" for table in staging_tables.values()]
            )

    def execute(self, statements: Sequence[str]) -> None:
        """Run ``statements`` in one transaction."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()
        finally:
            connection.close()

    def _table(self, table: str) -> str:
        return self.names.get(table, table)

    def _column(self, table: str, column: str) -> str:
        return '"{}"'.format(self.names.get(f"{table}.{column}", column))

    def _read(self, name: str) -> DataFrame:
        schema = SCHEMAS[name]
        table = self._table(name)
        options = dict(self.properties)
        db_columns = {column: self._column(name, column) for column in schema.names}
        select_list = ", ".join(
            (f"ST_AsEWKB({db_column})" if column in _GEOMETRY_COLUMNS else db_column)
            + f' "{column}"'
            for column, db_column in db_columns.items()
        )
        key = schema.names[0]
        bounds_query = f"(SELECT min({db_columns[key]}) AS low, max({db_columns[key]}) AS high FROM {table}) keys"
        min_key, max_key = self.spark.read.jdbc(
            self.url, bounds_query, properties=options
        ).first()
        df = self.spark.read.jdbc(
            self.url,
            f"(SELECT {select_list} FROM {table}) listed",
            column=key,
            lowerBound=min_key or 0,
            upperBound=max_key or 0,
            numPartitions=self.connections,
            properties={"fetchsize": "10000", **options},
        )
        if "geometrie" in db_columns:
            df = df.withColumn("geometrie", wkb.decode("geometrie").polygons)
        if "geometrie" in db_columns and schema["geometrie"].dataType != MULTIPOLYGON:
            error_sql = f"raise_error(concat('row ', {key}, ' of {name} holds several polygons'))"
            single_polygon_sql = (
                f"if(array_size(geometrie) > 1, {error_sql}, geometrie[0])"
            )
            df = df.withColumn("geometrie", expr(single_polygon_sql))
        return conform_to_schema(df, name)

    def _swap(self, staging_tables: Mapping[str, str], sequence: str) -> list[str]:
        statements = [
            f"DELETE FROM {self._table(name)}" for name in reversed(MODEL_TABLES)
        ]
        for name in MODEL_TABLES:
            columns = SCHEMAS[name].names
            db_columns = ", ".join(self._column(name, column) for column in columns)
            values = ", ".join(
                f"ST_GeomFromEWKB({c})" if c == "geometrie" else c for c in columns
            )
            # Deduplicate by key: a task retried after its commit stages its rows twice.
            select_sql = (
                f"SELECT DISTINCT ON (t_id) {values} FROM {staging_tables[name]}"
            )
            statements.append(
                f"INSERT INTO {self._table(name)} ({db_columns}) {select_sql}"
            )
        max_keys_sql = ", ".join(
            f"(SELECT max(t_id) FROM {table})" for table in staging_tables.values()
        )
        return [
            *statements,
            f"SELECT setval('{sequence}', greatest(0, {max_keys_sql}) + 1, false)",
        ]
