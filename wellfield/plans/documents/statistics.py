"""Sketch-based statistics for the link tables, the largest tables in the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from wellfield.operators.lookup import lookup
from wellfield.plans.links import documents, links
from wellfield.sources.tables import Source, open_tables

# 2^14 HyperLogLog registers give a standard error below one percent.
SKETCH_BITS = 14


def approx_link_cardinalities(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct zones and URLs per publication year and document type."""
    tables = open_tables(spark, source)
    document_attributes = documents(
        tables,
        "year(publiziertab) AS publication_year",
        "art",
        "if(textimweb IS NULL, NULL, xxhash64(textimweb)) AS url",
    )
    zone_links = tables["zone_document"].selectExpr(
        "zone_id", "rechtsvorschrift AS document_id"
    )
    estimates = (
        expr(f"hll_sketch_estimate(hll_sketch_agg({column}, {SKETCH_BITS})) AS {name}")
        for name, column in (("zones", "zone_id"), ("urls", "url"))
    )
    return (
        lookup(zone_links, document_attributes, "document_id")
        .groupBy("publication_year", "art")
        .agg(expr("count(*) AS links"), *estimates)
    )


def frequent_documents(
    spark: SparkSession, source: Source, share: float = 0.01
) -> DataFrame:
    """Find the documents that account for at least ``share`` of all links, with exact link counts.

    A frequent-items sketch yields at most ``2 / share`` candidates. Only those are then counted
    exactly, so neither pass shuffles more than that many rows per task.
    """
    linked_ids = links(open_tables(spark, source)).select("document_id").dropna()
    (candidates,) = linked_ids.freqItems(["document_id"], share / 2).first()
    candidate_id = when(col("document_id").isin(candidates), col("document_id"))
    return (
        linked_ids.groupBy(candidate_id.alias("document_id"))
        .agg(expr("count(*) AS links"))
        .selectExpr(
            "sum(links) AS total", "collect_list(struct(document_id, links)) AS counts"
        )
        .selectExpr("total", "inline(counts)")
        .filter(f"document_id IS NOT NULL AND links >= {share} * total")
        .drop("total")
    )
