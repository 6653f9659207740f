"""Assign consecutive row numbers without shuffling all rows to a single partition."""

from __future__ import annotations

import json
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from wellfield.sources.scratch import checkpoint

# monotonically_increasing_id = partition index * stride + row position within the partition.
_PARTITION_STRIDE = 1 << 33


class NumberedRows(NamedTuple):
    """Rows whose ``column`` holds the numbers from 0 to ``total - 1``."""

    rows: DataFrame
    column: str
    total: int


def number_rows(rows: DataFrame, column: str) -> NumberedRows:
    """Number ``rows`` from 0 in their current order.

    Sort by a unique key first to get the same numbers in every run. Each row's position in its
    partition is checkpointed, so the numbers are stable across later reads and task retries.
    Only one count per partition is collected to the driver.
    """
    return assign_row_numbers(with_partition_position(rows, column), column)


def with_partition_position(rows: DataFrame, column: str) -> DataFrame:
    """Checkpoint ``rows`` with each row's partition index and position encoded in ``column``."""
    return checkpoint(rows.withColumn(column, monotonically_increasing_id()))


def assign_row_numbers(positioned_df: DataFrame, column: str) -> NumberedRows:
    """Assign consecutive row numbers to the output of `with_partition_position`.

    Trailing rows of any partition may be filtered out beforehand.
    """
    partition_id = f"int({column} DIV {_PARTITION_STRIDE})"
    sizes = dict(positioned_df.groupBy(expr(partition_id)).count().collect())
    ordered_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1))
    *offsets, total = accumulate(ordered_sizes, initial=0)
    offset = f"from_json('{json.dumps(offsets)}', 'array<bigint>')[{partition_id}]"
    row_number = expr(f"{offset} + {column} % {_PARTITION_STRIDE}")
    return NumberedRows(positioned_df.withColumn(column, row_number), column, total)
