"""Editing progress reports per municipality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from wellfield.operators import grid
from wellfield.plans.links import OBJECT_KEY_COLUMNS, objects
from wellfield.plans.progress.completeness import (
    binding_links,
    find_blocking_documents,
    count_documents_per_object,
    open_objects,
)
from wellfield.plans.spatial.parishes import join_parishes, fill_missing_parish_counts
from wellfield.sources.scratch import checkpoint
from wellfield.sources.store import replace_tables
from wellfield.sources.tables import Source, open_tables


def parish_progress(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Report which municipalities are done, meaning no open zone or site intersects them.

    The report is written as the map layer ``parish_progress``, with the run timestamp.
    """
    tables = open_tables(spark, source)
    geometries_df = checkpoint(
        grid.with_bbox(open_objects(tables, "geometrie").select("geometrie"))
    )
    unfinished_df = join_parishes(tables, geometries_df, "t_id").withColumn(
        "unfinished", lit(True)
    )
    report_columns = ("t_id", "gemeindename", "bfs_gemeindenummer")
    progress_df = (
        tables["parish"]
        .join(unfinished_df, "t_id", "left")
        .selectExpr(
            *report_columns,
            "unfinished IS NULL AS done",
            "current_timestamp() AS aktualisiert_um",
            "geometrie",
        )
    )
    output_tables = replace_tables(spark, target, {"parish_progress": progress_df})
    return output_tables["parish_progress"].select(*report_columns, "done")


def parish_completion(spark: SparkSession, source: Source) -> DataFrame:
    """Count the complete, open and undocumented objects that intersect each municipality."""
    tables = open_tables(spark, source)
    counts_df = (
        join_parishes(tables, objects(tables, "geometrie"))
        .join(
            count_documents_per_object(binding_links(tables)),
            OBJECT_KEY_COLUMNS,
            "left",
        )
        .groupBy("parish_id")
        .agg(
            expr("count_if(NOT is_open) AS complete_objects"),
            expr("count_if(is_open) AS open_objects"),
            expr("count_if(is_open IS NULL) AS undocumented_objects"),
        )
    )
    total_sql = "complete_objects + open_objects + undocumented_objects"
    return fill_missing_parish_counts(tables, counts_df).selectExpr(
        "*", f"try_divide(complete_objects, {total_sql}) AS complete_share"
    )


def parish_worklist(spark: SparkSession, source: Source) -> DataFrame:
    """List the blocking documents per municipality, flagging missing titles and URLs."""
    tables = open_tables(spark, source)
    return (
        join_parishes(tables, objects(tables, "geometrie"))
        .join(find_blocking_documents(tables), OBJECT_KEY_COLUMNS)
        .groupBy("parish_id", "document_id", "lacks_title", "lacks_url")
        .count()
        .selectExpr(
            "parish_id", "document_id", "count AS objects", "lacks_title", "lacks_url"
        )
    )
