"""Bulk edits of polygons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from wellfield.functions import rings
from wellfield.functions.geometry import normalised, total_ring_area
from wellfield.model import LAYERS
from wellfield.operators.frames import stacked
from wellfield.operators.overlay import dissolve
from wellfield.sources.scratch import checkpoint
from wellfield.sources.store import Store
from wellfield.sources.tables import Source, open_tables


def normalise_rings(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rewrite the three layers with closed, oriented rings and no repeated vertices.

    Zero-area rings are dropped; self-intersections are not repaired. Returns each polygon with a
    ``changed`` flag.
    """
    tables = open_tables(spark, source)
    normalised_layers = {
        layer: tables[layer]
        .withColumn("turns", rings.turns("geometrie"))
        .withColumn("cleaned", expr(normalised("geometrie", "turns")))
        .withColumn("changed", expr("NOT cleaned <=> geometrie"))
        .withColumn("geometrie", col("cleaned"))
        .drop("cleaned", "turns")
        for layer in LAYERS
    }
    with Store(spark, target).transaction() as txn:
        txn.replace_all(normalised_layers)
        report = stacked(txn, LAYERS, "layer", "t_id", "geometrie", "changed")
        for layer in LAYERS:
            txn.drop_column(layer, "changed")
    return report


def repair_self_intersections(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild each polygon with a self-intersecting ring as valid parts covering the same area."""
    polygons = stacked(open_tables(spark, source), LAYERS, "layer", "t_id", "geometrie")
    flagged_polygons = polygons.withColumn("fault", rings.fault("geometrie"))
    key_columns = ["layer", "t_id"]
    self_intersecting = checkpoint(flagged_polygons.filter("fault = 'self_crossing'"))
    parts = dissolve(self_intersecting, key_columns).unionByName(
        self_intersecting.select(key_columns), allowMissingColumns=True
    )
    return (
        parts.groupBy(key_columns)
        .agg(expr("sort_array(collect_list(geometrie)) AS pieces"))
        .selectExpr(*key_columns, f"{total_ring_area('pieces')} AS area", "pieces")
    )
