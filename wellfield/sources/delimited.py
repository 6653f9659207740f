"""Read and write legacy table deliveries as CSV files (RFC 4180, UTF-8, with a header row).

An empty field is null and a quoted empty field is an empty string, as in PostgreSQL's ``COPY``.
Binary columns are hex-encoded.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import Column, col, lit, to_binary
from pyspark.sql.types import StructType

from wellfield.model import BYTES, TEXT, struct

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop from quoted strings.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv_delivery(df: DataFrame, path: str, line_sep: str = "\n") -> None:
    """Write ``df`` to a new folder of CSV files."""
    hex_columns = {
        field.name: F.hex(field.name) for field in df.schema if field.dataType == BYTES
    }
    df.withColumns(hex_columns).write.options(**_CSV_OPTIONS, lineSep=line_sep).csv(
        path
    )


def read_csv_delivery(
    spark: SparkSession,
    path: str,
    schema: StructType,
    defaults: Mapping[str, object],
) -> DataFrame:
    """Read one delivery, whose files all have the same columns, and conform it to ``schema``.

    Missing columns are filled with their default, or null; nulls in existing columns are preserved.
    Unknown columns and values that cannot be parsed as their type fail the read. The line separator
    (LF or CRLF) is detected from the header.
    """
    header = spark.read.text(path, lineSep="\n").first()
    line_sep = "\r\n" if header and header.value.endswith("\r") else "\n"
    # Spark also reads quoted empty fields as null unless nullValue is a sentinel not in the data.
    options = {
        **_CSV_OPTIONS,
        "lineSep": line_sep,
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
    }
    csv_columns = spark.read.options(**options).csv(path).columns
    unknown_columns = [name for name in csv_columns if name not in schema.names]
    if unknown_columns:
        raise ValueError(f"delivery {path} has unknown columns {unknown_columns}")

    dtypes = {field.name: field.dataType for field in schema}
    csv_schema = struct(
        **{
            name: TEXT if dtypes[name] == BYTES else dtypes[name]
            for name in csv_columns
        }
    )
    reader = spark.read.options(**options, mode="FAILFAST", enforceSchema=False)

    def conform_column(name: str) -> Column:
        if name not in csv_columns:
            return lit(defaults.get(name)).cast(dtypes[name])
        return to_binary(name, lit("hex")) if dtypes[name] == BYTES else col(name)

    return reader.csv(path, csv_schema).select(
        *(conform_column(name).alias(name) for name in dtypes)
    )
