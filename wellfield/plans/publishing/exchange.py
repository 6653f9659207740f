"""Export and import the model as exchange files for other systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from wellfield.functions import wkb
from wellfield.functions.geometry import point_count
from wellfield.model import LAYERS, MODEL_TABLES, SCHEMAS, TEXT
from wellfield.operators.frames import union_all
from wellfield.sources import xml_transfer
from wellfield.sources.scratch import new_scratch_folder
from wellfield.sources.store import Snapshot, Store, replace_tables
from wellfield.sources.tables import Source, open_tables


def export_model_wkb(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the three layers with polygons as extended WKB, for loading into spatial databases."""
    tables = open_tables(spark, source)
    wkb_tables = {
        f"{layer}_wkb": tables[layer].withColumn("geometrie", wkb.encode("geometrie"))
        for layer in LAYERS
    }
    output_tables = replace_tables(spark, target, wkb_tables)
    return union_all(
        output_tables[f"{layer}_wkb"].selectExpr(
            f"'{layer}' AS layer", "t_id", "geometrie AS wkb"
        )
        for layer in LAYERS
    )


def export_xml(spark: SparkSession, source: Source, target: str) -> Snapshot:
    """Overwrite the XML transfer at ``target`` with the seven model tables and their row counts."""
    tables = open_tables(spark, source)
    xml_tables = {name: xml_transfer.to_elements(tables[name]) for name in MODEL_TABLES}
    with Store(spark, target).transaction() as txn:
        txn.notes["row_counts"] = txn.replace_all(xml_tables, **xml_transfer.LAYOUT)
        for name, row_count in txn.notes["row_counts"].items():
            if not row_count:
                # Spark writes a zero-byte file for an empty table, which is not well-formed XML.
                txn.clear(name, xml_tables[name].schema)
    return txn


def import_xml(spark: SparkSession, transfer: str, target: str) -> Snapshot:
    """Load an XML transfer into the store at ``target``. Fails on a malformed or missing file."""
    snapshot = Store(spark, transfer).snapshot()
    tables = {
        name: xml_transfer.from_elements(snapshot[name], SCHEMAS[name])
        for name in MODEL_TABLES
    }
    with Store(spark, target).transaction() as txn:
        actual_counts = txn.replace_all(tables)
        expected_counts = snapshot.notes["row_counts"]
        if actual_counts != expected_counts:
            raise ValueError(
                f"the transfer announces the rows {expected_counts} but holds {actual_counts}"
            )
    return txn


def transfer_xml_round_trip(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export the model to XML, reimport it, and reconcile each table against the original.

    The XML files are written to ``transfer`` and the tables to ``imported``, both under the target.
    """
    tables = open_tables(spark, source)
    root = target or new_scratch_folder(spark)
    export_xml(spark, tables, f"{root}/transfer")
    imported_tables = import_xml(spark, f"{root}/transfer", f"{root}/imported")
    return union_all(
        _compare_tables(name, tables[name], imported_tables[name])
        for name in MODEL_TABLES
    )


def _compare_tables(
    table_name: str, original_df: DataFrame, imported_df: DataFrame
) -> DataFrame:
    """Compute reconciliation metrics in one aggregation over each distinct row's count per side."""
    columns = imported_df.columns
    text_columns = [
        field.name for field in imported_df.schema if field.dataType == TEXT
    ]
    row_metrics = {
        "row_count": "1",
        "null_cells": " + ".join(f"int({column} IS NULL)" for column in columns),
        "text_chars": " + ".join(
            ["0", *(f"coalesce(length({column}), 0)" for column in text_columns)]
        ),
        "points": point_count("geometrie") if "geometrie" in columns else "0",
    }
    return (
        original_df.withColumn("arrived", lit(False))
        .unionByName(imported_df.withColumn("arrived", lit(True)))
        .groupBy(columns)
        .agg(
            expr("count_if(NOT arrived) AS sent"), expr("count_if(arrived) AS received")
        )
        .selectExpr(
            f"'{table_name}' AS table_name",
            *(
                f"coalesce(sum(received * ({sql})), 0) AS {metric}"
                for metric, sql in row_metrics.items()
            ),
            "coalesce(sum(abs(sent - received)), 0) AS differing",
        )
    )
