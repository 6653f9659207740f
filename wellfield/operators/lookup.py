"""Many-to-one joins that handle data skew by salting hot keys."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, from_json, inline, lit
from pyspark.sql.types import ArrayType

# Target number of rows per salt bucket of a hot key.
ROWS_PER_PART = 50_000
MAX_SALT_BUCKETS = 16_384

# Hot keys are broadcast at 12 bytes each. Any key beyond this limit holds less than
# 1/100,000 of the rows, which is no more than a task processes anyway.
MAX_HOT_KEYS = 100_000
SAMPLE_FRACTION = 0.01


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join ``df`` to ``table``, which has few rows per key. ``how`` is inner or any left join.

    If Spark will broadcast ``table``, there is no shuffle and no salting is needed. Otherwise hot
    keys are detected by sampling the join keys. Their rows are spread across salt buckets, and
    only the matching rows of ``table`` are replicated per bucket. Sampling affects partitioning,
    never the result. It costs an extra pass, so if ``df`` is expensive to compute, pass a scan
    with the same keys as ``keys_like``. Disable ``may_broadcast`` if the table's file size is a
    poor estimate of its size in memory.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if may_broadcast and _fits_broadcast(table):
        return df.join(table, keys, how)
    hot_keys = find_hot_keys(keys_like or df, keys)

    def with_salt(side_df: DataFrame, salt_sql: str) -> DataFrame:
        joined_df = side_df.join(
            broadcast(hot_keys), expr(f"{_key_hash(keys)} = _key_hash"), "left"
        )
        return joined_df.withColumn("_part", expr(salt_sql)).drop(*hot_keys.columns)

    if hot_keys is not None:
        # The salt depends only on the row's content, so task retries are deterministic.
        df = with_salt(df, "coalesce(int(pmod(xxhash64(*), _parts)), 0)")
        table = with_salt(table, "explode(sequence(0, coalesce(_parts, 1) - 1))")
        keys = [*keys, "_part"]
    return df.join(table if may_broadcast else table.hint("merge"), keys, how).drop(
        "_part"
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return each hot key's ``_key_hash`` and salt bucket count ``_parts``, or None if no skew."""
    samples_per_bucket = ROWS_PER_PART * SAMPLE_FRACTION
    bucket_count = (
        f"int(least(ceil(count / {samples_per_bucket}), {MAX_SALT_BUCKETS})) AS _parts"
    )
    hot_keys_df = (
        df.selectExpr(f"{_key_hash(keys)} AS _key_hash")
        .sample(SAMPLE_FRACTION, seed=1)
        .groupBy("_key_hash")
        .count()
        .filter(f"count > {samples_per_bucket}")
        .selectExpr("_key_hash", bucket_count)
        .orderBy(desc("_parts"))
    )
    if not (hot_keys := [row.asDict() for row in hot_keys_df.take(MAX_HOT_KEYS)]):
        return None
    hot_keys_array = from_json(lit(json.dumps(hot_keys)), ArrayType(hot_keys_df.schema))
    return df.sparkSession.range(1, numPartitions=1).select(inline(hot_keys_array))


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _fits_broadcast(table: DataFrame) -> bool:
    """Whether the planner's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    plan = table._jdf.queryExecution().optimizedPlan()
    return (
        int(str(plan.stats().sizeInBytes())) <= plan.conf().autoBroadcastJoinThreshold()
    )
