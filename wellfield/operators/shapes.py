"""Deduplicate identical polygons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wellfield.functions.geometry import box_columns, is_present, geometry_hash
from wellfield.sources.scratch import checkpoint


def deduplicate_shapes(
    df: DataFrame, by: Sequence[str] = (), *aggregates: str
) -> DataFrame:
    """Return one row per geometry hash ``shape`` and ``by`` group, with bounding box columns.

    Missing geometries are dropped and the result is checkpointed. Spatial joins use it instead of
    the original rows so that duplicate polygons are processed only once.
    """
    return checkpoint(
        df.filter(is_present("geometrie"))
        .groupBy(expr(f"{geometry_hash('geometrie')} AS shape"), *by)
        .agg(expr("any_value(geometrie) AS geometrie"), *map(expr, aggregates))
        .selectExpr("*", *box_columns("geometrie"))
    )
