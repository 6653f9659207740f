"""Data quality checks on keys, links and polygons that go beyond single-column rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from wellfield.functions import rings
from wellfield.model import FOREIGN_KEYS, LAYERS, MODEL_TABLES
from wellfield.operators.frames import stacked, union_all
from wellfield.operators.lookup import lookup
from wellfield.plans.links import (
    IS_BINDING,
    OBJECT_KEY_COLUMNS,
    documents,
    links,
    objects,
)
from wellfield.sources.tables import Source, Tables, open_tables


def check_shared_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find key collisions across model tables, e.g. if the sequence is not updated after a push."""
    tables = open_tables(spark, source)
    table_names = sorted(MODEL_TABLES)
    key_bitmasks = union_all(
        tables[name].selectExpr("t_id", f"{1 << i} AS bit")
        for i, name in enumerate(table_names)
    )
    names_sql = ", ".join(f"'{name}'" for name in table_names)
    return (
        key_bitmasks.groupBy("t_id")
        .agg(expr("bit_or(bit) AS users"))
        .filter("bit_count(users) > 1")
        .selectExpr(
            "t_id",
            f"filter(array({names_sql}), (name, i) -> getbit(users, i) = 1) AS table_names",
        )
    )


def check_undocumented_objects(spark: SparkSession, source: Source) -> DataFrame:
    """List zones and sites without a binding document; the progress report counts them as done."""
    tables = open_tables(spark, source)
    binding_flags = documents(tables, f"({IS_BINDING}) IS TRUE AS binding")
    link_stats = (
        lookup(links(tables), binding_flags, "document_id", "left")
        .groupBy(OBJECT_KEY_COLUMNS)
        .agg(expr("count(*) AS links"), expr("bool_or(binding) AS binding"))
    )
    reason = """
        CASE WHEN links IS NULL THEN 'no_link'
             WHEN binding IS NULL THEN 'no_document'
             ELSE 'only_hints' END"""
    return (
        objects(tables)
        .join(link_stats, OBJECT_KEY_COLUMNS, "left")
        .filter("binding IS NOT TRUE")
        .selectExpr(
            "layer",
            "object_id AS t_id",
            f"{reason} AS reason",
            "nvl(links, 0) AS links",
        )
    )


def check_polygon_validity(spark: SparkSession, source: Source) -> DataFrame:
    """List the zones, sites and sectors whose polygon is missing or invalid, with the reason."""
    geometries = stacked(
        open_tables(spark, source), LAYERS, "layer", "t_id", "geometrie"
    )
    validated = geometries.select(
        "layer", "t_id", rings.fault("geometrie").alias("fault")
    )
    return validated.filter("fault IS NOT NULL")


def check_model_integrity(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows, distinct keys and rows with a dangling foreign key in each table."""
    tables = open_tables(spark, source)
    return union_all(
        with_dangling_flag(tables, name).selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            "count(DISTINCT t_id) AS distinct_keys",
            "count_if(dangling) AS dangling",
        )
        for name in MODEL_TABLES
    )


def with_dangling_flag(tables: Tables, table_name: str) -> DataFrame:
    """Return each row's keys, with ``dangling`` set if a non-null foreign key has no parent row."""
    foreign_keys = FOREIGN_KEYS.get(table_name, {})
    keys_df = tables[table_name].select("t_id", *foreign_keys)
    flagged_df = keys_df.withColumn("dangling", lit(False))
    for column, parent in foreign_keys.items():
        parent_keys = tables[parent].selectExpr(f"t_id AS {column}", "true AS known")
        flagged_df = lookup(
            flagged_df, parent_keys, column, "left", keys_like=keys_df
        ).selectExpr(
            *keys_df.columns,
            f"dangling OR ({column} IS NOT NULL AND known IS NULL) AS dangling",
        )
    return flagged_df
