"""Incrementally update the progress report and the publication from streaming links.

Only the link tables are streamed; all other tables are static.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, col, collect_set, expr
from pyspark.sql.streaming import StreamingQuery

from wellfield.model import LINK_TABLES
from wellfield.operators.lookup import lookup
from wellfield.plans.links import (
    OBJECT_KEY_COLUMNS,
    documents,
    links,
    objects,
    statuses,
)
from wellfield.plans.progress.completeness import binding_documents
from wellfield.plans.spatial.parishes import join_parishes
from wellfield.sources.store import Store, Transaction
from wellfield.sources.tables import Source, Tables, open_tables
from wellfield.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger, backfill, start


def start_parish_progress(
    static: Tables,
    streams: Tables,
    store: Store,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain each municipality's open object count and completion flag in ``parish_progress``.

    The spatial join runs once, on first start. A new link can open an object but never close it,
    so each micro-batch only adds newly opened objects. The state holds each object's links.
    """
    if "parish_progress" not in store.snapshot():
        with store.transaction() as txn:
            txn.replace_all(
                {
                    "parish_object": join_parishes(
                        static, objects(static, "geometrie")
                    ),
                    "binding_document": binding_documents(static),
                    "parish_progress": static["parish"].selectExpr(
                        "t_id AS parish_id", "0L AS open_objects", "true AS done"
                    ),
                }
            )

    # In a streaming query, now() is the micro-batch timestamp, which is stable across retries.
    prior_links_sql = "filter(links, link -> link.arrived != now())"
    newly_opened_df = (
        links(streams)
        .dropna()
        .join(store.snapshot()["binding_document"], "document_id")
        .groupBy(OBJECT_KEY_COLUMNS)
        .agg(expr("collect_list(struct(now() AS arrived, title, url)) AS links"))
        .filter(
            f"{_has_duplicates_sql('links')} AND NOT {_has_duplicates_sql(prior_links_sql)}"
        )
        .select(OBJECT_KEY_COLUMNS)
    )

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        counts_df = (
            batch_df.join(txn["parish_object"], OBJECT_KEY_COLUMNS)
            .groupBy("parish_id")
            .count()
        )
        total_sql = "open_objects + coalesce(count, 0)"
        progress_df = txn["parish_progress"].join(counts_df, "parish_id", "left")
        columns = (
            "parish_id",
            f"{total_sql} AS open_objects",
            f"{total_sql} = 0 AS done",
        )
        txn.replace("parish_progress", progress_df.selectExpr(*columns))

    return start(newly_opened_df, store, process_batch, trigger, "update")


def _has_duplicates_sql(links_sql: str) -> str:
    distinct_counts = (
        f"size(array_distinct(array_compact({links_sql}.{c})))"
        for c in ("title", "url")
    )
    return f"(least({', '.join(distinct_counts)}) < size({links_sql}))"


def stream_parish_progress(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build the progress report from streams of links."""
    tables = open_tables(spark, source)
    table_names = [link.name for link in LINK_TABLES.values()]
    snapshot = backfill(
        spark, tables, target, table_names, partial(start_parish_progress, tables)
    )
    return snapshot["parish_progress"]


def start_publication(
    static: Tables,
    streams: Tables,
    store: Store,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain the document lists in ``published_zone``, upserting only each batch's zones."""
    if "published_zone" not in store.snapshot():
        zones_df = static["protection_zone"].select("t_id", "typ", "astatus")
        dated_zones_df = lookup(
            zones_df, statuses(static, "rechtskraftdatum"), "astatus", "left"
        )
        initial_zones_df = dated_zones_df.selectExpr(
            "* EXCEPT (astatus)",
            "CAST(array() AS array<bigint>) AS document_ids",
            "CAST(array() AS array<string>) AS urls",
        )
        with store.transaction() as txn:
            txn.replace_all(
                {"published_zone": initial_zones_df, "dated_zone": dated_zones_df}
            )

    links_df = (
        streams["zone_document"]
        .selectExpr("zone_id AS t_id", "rechtsvorschrift")
        .dropna()
    )
    zone_links_df = links_df.groupBy("t_id").agg(
        collect_set("rechtsvorschrift").alias("linked")
    )

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        exploded_df = batch_df.selectExpr("t_id", "explode(linked) AS document_id")
        document_lists_df = (
            lookup(exploded_df, documents(static, "textimweb"), "document_id")
            .groupBy("t_id")
            .agg(
                expr("sort_array(collect_list(struct(document_id, textimweb))) AS list")
            )
            .withColumn("document_ids", col("list.document_id"))
            .withColumn("urls", array_compact("list.textimweb"))
        )
        txn.merge(
            "published_zone",
            txn["dated_zone"].join(document_lists_df, "t_id"),
            ["t_id"],
        )

    return start(zone_links_df, store, process_batch, trigger, "update")


def stream_publication(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build the published zones' document lists from a stream of links."""
    tables = open_tables(spark, source)
    snapshot = backfill(
        spark, tables, target, ["zone_document"], partial(start_publication, tables)
    )
    return snapshot["published_zone"]
