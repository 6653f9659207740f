"""Stratified sampling with exact sample sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftright

# Number of leading bits of a row's hash that determine its bin.
BIN_BITS = 14


def stratified_sample(
    df: DataFrame, stratum: str, key: str, sample_size: str, seed: int
) -> DataFrame:
    """Sample exactly ``sample_size`` rows per stratum.

    ``sample_size`` is a SQL expression that may reference the added ``stratum_size`` column. Each
    row's unique ``key`` is hashed with the seed, and the rows with the lowest hashes are selected.
    Counts per hash bin identify the bins containing those rows, so a whole stratum is never sorted
    or held in memory. Null is treated as a separate stratum.
    """
    row_hash = f"xxhash64({key}, {seed})"
    hashed_df = df.selectExpr(
        "*", f"struct({stratum}) AS _stratum", f"{row_hash} AS _lot"
    )
    hashed_df = hashed_df.withColumn("_bin", shiftright("_lot", 64 - BIN_BITS))
    selected_bins = (
        hashed_df.groupBy("_stratum", "_bin")
        .count()
        .selectExpr(
            "_stratum",
            "_bin",
            "sum(count) OVER (PARTITION BY _stratum) AS stratum_size",
            "sum(count) OVER (PARTITION BY _stratum ORDER BY _bin) - count AS _before",
        )
        .filter(f"_before < {sample_size}")
    )
    rank_in_stratum = f"_before + row_number() OVER (PARTITION BY _stratum, _bin ORDER BY _lot, {key})"
    return (
        hashed_df.join(selected_bins, ["_stratum", "_bin"])
        .withColumn("_place", expr(rank_in_stratum))
        .filter(f"_place <= {sample_size}")
        .select(*df.columns, "stratum_size")
    )
