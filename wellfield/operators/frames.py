"""Helpers for working with several DataFrames at once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")


def union_all(dfs: Iterable[DataFrame], pad: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``pad``, fill missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=pad), dfs)


def stacked(
    tables: Mapping[str, DataFrame],
    names: Iterable[str],
    source_column: str,
    *columns: str,
) -> DataFrame:
    """Union ``columns`` from the named tables, with each table's name in ``source_column``."""
    return union_all(
        tables[name].selectExpr(f"'{name}' AS {source_column}", *columns)
        for name in names
    )


def count_by_key(key: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per ``key`` in a single shuffle, returning one count column per DataFrame."""
    labelled_df = stacked(dfs, dfs, "_frame", key)
    counts = (expr(f"count_if(_frame = '{name}') AS {name}") for name in dfs)
    return labelled_df.groupBy(key).agg(*counts)


def checksum(df: DataFrame) -> str:
    """Return a checksum of the data that is independent of row order."""
    hash_sum = "sum(CAST(xxhash64(*) AS decimal(38)))"
    return df.selectExpr(f"concat_ws(':', count(*), {hash_sum})").first()[0]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, such as an audit table, that evaluates without a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def started(
    actions: Mapping[str, Callable[[], Result]],
) -> Iterator[dict[str, Future[Result]]]:
    """Submit independent Spark actions concurrently, so straggler tasks do not leave cores idle.

    Yields the futures by name and waits for all of them to finish on exit.
    """
    spark = SparkSession.active()
    # Wrap each action separately so its thread gets its own copy of the job group and properties.
    wrapped = {
        name: inheritable_thread_target(spark)(action)
        for name, action in actions.items()
    }
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        yield {
            name: pool.submit(copy_context().run, action)
            for name, action in wrapped.items()
        }


def run_concurrently(actions: Mapping[str, Callable[[], Result]]) -> dict[str, Result]:
    """Run Spark actions concurrently and return their results by name."""
    with started(actions) as futures:
        return {name: future.result() for name, future in futures.items()}
