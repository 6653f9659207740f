"""Validate a stream of documents against the mandatory editing rules."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, min_by
from pyspark.sql.streaming import StreamingQuery

from wellfield.operators.frames import run_concurrently
from wellfield.operators.lookup import lookup
from wellfield.plans.quality.rulebook import (
    KNOWN_KIND_RULE,
    MUNICIPALITY_NUMBER_RULE,
    REQUIRED_COLUMNS,
)
from wellfield.sources.scratch import checkpoint
from wellfield.sources.store import Store, Transaction
from wellfield.sources.tables import Source, Tables
from wellfield.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger, backfill, start

ACCEPTED = "accepted_document"
QUARANTINED = "quarantined_document"

# Row-level checks: each fault code maps to the predicate that a valid document satisfies.
ROW_CHECKS = {
    "required": " AND ".join(
        f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS["legal_document"]
    ),
    "kind": KNOWN_KIND_RULE.holds,
    "range": MUNICIPALITY_NUMBER_RULE.holds,
}
DUPLICATE_URL = "duplicate_url"


def start_document_checks(
    streams: Tables, store: Store, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Route each document, with its ``faults``, to the accepted or the quarantine table.

    URLs must be unique. When a duplicate arrives, the first document with that URL is also flagged
    and, if previously accepted, quarantined in the same commit. The streaming state stores the
    first document for each URL.
    """
    faults_sql = ", ".join(
        f"if(NOT ({predicate}), '{fault}', NULL)"
        for fault, predicate in ROW_CHECKS.items()
    )
    checked_df = streams["legal_document"].selectExpr(
        "*", f"array_compact(array({faults_sql})) AS faults"
    )
    # In a streaming query, now() is the micro-batch timestamp, which is stable across retries.
    incoming_df = checked_df.selectExpr(
        "textimweb", "now() AS arrived", "struct(*) AS document"
    )
    url_counts_df = (
        incoming_df.filter("textimweb IS NOT NULL")
        .groupBy("textimweb")
        .agg(
            count("*").alias("holders"), min_by("document", "arrived").alias("document")
        )
    )
    changes_df = incoming_df.unionByName(
        url_counts_df.filter("holders > 1"), allowMissingColumns=True
    )

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        duplicate_urls_df = batch_df.filter("holders > 1").selectExpr(
            "textimweb", "document.t_id AS first_id"
        )
        updated_faults_sql = (
            f"if(first_id IS NULL, faults, array_append(faults, '{DUPLICATE_URL}'))"
        )
        results_df = checkpoint(
            lookup(
                batch_df.select("document.*", "holders"),
                duplicate_urls_df,
                "textimweb",
                "left",
            )
            .filter("holders IS NOT NULL OR NOT t_id <=> first_id")
            .withColumn("faults", expr(updated_faults_sql))
        )
        is_invalid = "size(faults) > 0"
        accepted_changes_df = results_df.filter(
            f"holders IS NOT NULL OR NOT {is_invalid}"
        )
        txn.create(ACCEPTED, checked_df.schema)
        txn.create(QUARANTINED, checked_df.schema)
        run_concurrently(
            {
                ACCEPTED: partial(
                    txn.merge,
                    ACCEPTED,
                    accepted_changes_df,
                    ["t_id"],
                    delete=is_invalid,
                ),
                QUARANTINED: partial(
                    txn.merge, QUARANTINED, results_df.filter(is_invalid), ["t_id"]
                ),
            }
        )

    return start(changes_df, store, process_batch, trigger, "update")


def stream_document_checks(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Validate documents in a streaming backfill and return their faults and accepted flags."""
    output_tables = backfill(
        spark, source, target, ["legal_document"], start_document_checks
    )
    accepted_df = output_tables[ACCEPTED].selectExpr(
        "t_id", "faults", "true AS accepted"
    )
    quarantined_df = output_tables[QUARANTINED].selectExpr(
        "t_id", "faults", "false AS accepted"
    )
    return accepted_df.unionByName(quarantined_df)
