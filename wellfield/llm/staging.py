"""Helpers shared by several operators: staging tables, running totals and text UDFs."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from wellfield.llm.kernels.words import iter_batch_slices
from wellfield.sources.scratch import checkpoint, checkpoint_with_aggregate

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete the shuffle files of each write in this context as soon as it finishes.

    Otherwise they remain until a later garbage collection and accumulate across passes.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stage_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that it survives executor loss."""
    with short_lived_shuffles(df.sparkSession):
        return checkpoint(df)


def stage_with_aggregate(
    df: DataFrame, aggregate: str = "count(*)"
) -> tuple[DataFrame, Any]:
    """Stage ``df`` and evaluate an SQL aggregate over its rows in the same pass."""
    with short_lived_shuffles(df.sparkSession):
        return checkpoint_with_aggregate(df, aggregate)


def with_running_total(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> tuple[DataFrame, int]:
    """Add ``output_col``, the sum of ``value_col`` over all preceding rows; also return the total.

    ``order_by`` must be a unique key. Each range partition is summed by its own task, and only one
    sum per partition is collected to the driver.
    """
    partitioned_df = stage_dataframe(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    sums = dict(partitioned_df.groupBy("_range").agg(F.sum(value_col)).collect())
    ordered_sums = (sums.get(index, 0) for index in range(max(sums, default=0) + 1))
    *offsets, total = accumulate(ordered_sums, initial=0)
    partition_offset = f"from_json('{json.dumps(offsets)}', 'array<bigint>')[_range]"
    window = (
        f"PARTITION BY _range ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
    )
    prefix_sum = expr(
        f"{partition_offset} + sum({value_col}) OVER ({window}) - {value_col}"
    )
    return partitioned_df.withColumn(output_col, prefix_sum).drop("_range"), total


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that limits each batch by the size of its first (text) column."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_batches(*columns):
        results = (
            func(*(column[batch_slice] for column in columns))
            for batch_slice in iter_batch_slices(columns[0])
        )
        chunked = pa.chunked_array(
            [result.cast(arrow_type) for result in results], arrow_type
        )
        return chunked.combine_chunks()

    return arrow_udf(apply_in_batches, spark_type)
