"""Deduplicate and resolve links, which may arrive before or after the rows they reference."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from wellfield.model import LINK_TABLES
from wellfield.operators.frames import run_concurrently, union_all
from wellfield.operators.lookup import lookup
from wellfield.sources.store import Store, Transaction
from wellfield.sources.tables import Source, Tables
from wellfield.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger, backfill, start

PAIR_KEY_COLUMNS = ["table_name", "document_id", "object_id"]
LINK_COLUMNS = ["link_id", "document_id", "zone_id"]


def start_link_dedupe(
    streams: Tables, store: Store, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Upsert one ``link`` row per document and object, with its lowest key and delivery count.

    Rows with a null foreign key go to ``rejected_link``, deduplicated by key.
    """
    incoming_df = union_all(
        streams[link.name].selectExpr(
            f"'{link.name}' AS table_name",
            "rechtsvorschrift AS document_id",
            f"{link.object_column} AS object_id",
            "t_id",
        )
        for link in LINK_TABLES.values()
    )
    rejected_key = expr(
        "if(document_id IS NULL OR object_id IS NULL, t_id, NULL) AS rejected"
    )
    deduplicated_df = incoming_df.groupBy(*PAIR_KEY_COLUMNS, rejected_key).agg(
        expr("min(t_id) AS t_id"), expr("count(*) AS deliveries")
    )

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        valid_df = batch_df.filter("rejected IS NULL").drop("rejected")
        rejected_df = batch_df.filter("rejected IS NOT NULL").drop("rejected")
        run_concurrently(
            {
                "whole": partial(txn.merge, "link", valid_df, PAIR_KEY_COLUMNS),
                "broken": partial(
                    txn.merge, "rejected_link", rejected_df, ["table_name", "t_id"]
                ),
            }
        )

    return start(deduplicated_df, store, process_batch, trigger, "update")


def stream_link_dedupe(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Deduplicate zone and site links by document and object in a streaming backfill."""
    table_names = [link.name for link in LINK_TABLES.values()]
    return backfill(spark, source, target, table_names, start_link_dedupe)["link"]


def start_link_resolution(
    streams: Tables,
    store: Store,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    salts: int = 8,
) -> StreamingQuery:
    """Append each zone link to ``resolved_link`` once its document and its zone have arrived.

    Unmatched links are buffered in the state of two stream-stream joins. To reduce skew, each
    document's links are salted across ``salts`` join keys. All input rows are also logged for
    `get_pending_links`.
    """
    link_exprs = "t_id AS link_id", "rechtsvorschrift AS document_id", "zone_id"
    links_df = streams["zone_document"].selectExpr(*link_exprs)
    documents_df = streams["legal_document"].selectExpr("t_id AS document_id", "titel")
    zones_df = streams["protection_zone"].selectExpr("t_id AS zone_id", "typ")
    resolved_df = (
        links_df.dropna()
        .dropDuplicates(["link_id"])
        .join(zones_df, "zone_id")
        .withColumn("salt", expr(f"int(pmod(xxhash64(link_id), {salts}))"))
        .join(
            documents_df.withColumn("salt", expr(f"explode(sequence(0, {salts - 1}))")),
            ["document_id", "salt"],
        )
        .selectExpr(*LINK_COLUMNS, "'resolved' AS outcome", "titel", "typ")
    )
    logs = {
        "resolved_link": resolved_df,
        "seen_link": links_df,
        "seen_document": documents_df,
    }
    logs["seen_zone"] = zones_df
    tagged_dfs = (df.withColumn("log", lit(name)) for name, df in logs.items())

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        txn.append_all(
            {n: batch_df.filter(f"log = '{n}'").select(logs[n].columns) for n in logs}
        )

    return start(union_all(tagged_dfs, pad=True), store, process_batch, trigger)


def get_pending_links(tables: Tables) -> DataFrame:
    """Return the links that `start_link_resolution` has seen but not resolved.

    The ``outcome`` column shows whether the document, the zone or both are missing.
    """
    seen_df = tables["seen_link"]
    pending_df = seen_df.join(
        tables["resolved_link"], "link_id", "left_anti"
    ).dropDuplicates(["link_id"])
    for entity in ("document", "zone"):
        entity_df = tables[f"seen_{entity}"].withColumn(f"has_{entity}", lit(True))
        pending_df = lookup(
            pending_df, entity_df, f"{entity}_id", "left", keys_like=seen_df
        )
    outcome_sql = "if(has_zone, 'no_document', if(has_document, 'no_zone', 'neither'))"
    return pending_df.selectExpr(
        *LINK_COLUMNS, f"{outcome_sql} AS outcome", "titel", "typ"
    )


def stream_link_resolution(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Join streams of links, documents and zones, and return the resolved and pending links."""
    table_names = ("zone_document", "legal_document", "protection_zone")
    output_tables = backfill(spark, source, target, table_names, start_link_resolution)
    return output_tables["resolved_link"].unionByName(get_pending_links(output_tables))
