"""Streaming migration of legacy features, using the same rules as the batch migration."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from wellfield.functions.geometry import point_count
from wellfield.model import BIGINT, struct
from wellfield.operators.frames import run_concurrently, count_by_key, create_literal_df
from wellfield.plans.migration import rows
from wellfield.plans.migration.features import SOURCE_FILTERS, decisions, features
from wellfield.sources.store import Store, Transaction
from wellfield.sources.tables import Source, Tables
from wellfield.streaming.runner import (
    LAST_BATCH,
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    backfill,
    start,
)

BATCH_LOG_SCHEMA = struct(batch=BIGINT, row_count=BIGINT)

# Each decision's key block is derived from its year and number, in a range that the zone key
# sequence never reaches. This avoids looking up keys assigned by earlier micro-batches.
_YEAR_CODE = "coalesce(2 * abs(year(rrb_date)) + int(year(rrb_date) >= 0), 0) + 65536L"
_NUMBER_CODE = f"coalesce(rrbnr + {2**31 + 1}L, 0)"
STATUS_KEY = (
    f"(({_YEAR_CODE}) * {2**33} + {_NUMBER_CODE}) * {rows.KEYS_PER_DECISION} + 1"
)


def start_migrate_sectors(
    streams: Tables, store: Store, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Append incoming inflow areas and sectors to the sector table and log batch row counts."""
    layer = "protection_sector"

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        draft = rows.LayerDraft.of_layer(layer, batch_df)
        row_counts = txn.append_all(
            rows.build_layer_rows(layer, draft, rows.KeySequence(txn))
        )
        log_entry = (txn.notes[LAST_BATCH], row_counts[layer])
        txn.append(
            "batch_log", create_literal_df(store.spark, [log_entry], BATCH_LOG_SCHEMA)
        )

    return start(features(streams, layer), store, process_batch, trigger)


def stream_migrate_sectors(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Migrate inflow areas and sectors from two streams, writing each polygon exactly once."""
    table_names = SOURCE_FILTERS["protection_sector"]
    snapshot = backfill(spark, source, target, table_names, start_migrate_sectors)
    points_expr = f"{point_count('geometrie')} AS points"
    return snapshot["protection_sector"].selectExpr(
        "bemerkungen", "t_id", "typ", points_expr
    )


def start_migrate_zones(
    streams: Tables, store: Store, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Append incoming zones and their links, and upsert the referenced statuses and documents.

    The streaming state holds each decision's latest date. Subsequent rows for an existing decision
    reuse its keys and can only advance that date.
    """
    layer = "protection_zone"
    features_df = features(streams, layer)
    changes_df = features_df.unionByName(
        decisions(features_df), allowMissingColumns=True
    )

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        decisions_df = batch_df.filter("typ IS NULL").select(
            "decision", "rrbnr", "rrb_date"
        )
        decisions_df = decisions_df.withColumn("astatus", expr(STATUS_KEY))
        draft = rows.LayerDraft.of(
            rows.decode_in_source_order(batch_df.filter("typ IS NOT NULL"))
        )
        zones_df = rows.KeySequence(txn).assign(draft.objects, rows.KEYS_PER_DECISION)
        write_tasks = {
            "decision": partial(txn.merge, "decision", decisions_df, ["decision"])
        }
        for name, upserts_df in rows.build_decision_rows(decisions_df).items():
            write_tasks[name] = partial(txn.merge, name, upserts_df, ["t_id"])
        for name, inserts_df in rows.build_object_rows(
            layer, zones_df, decisions_df
        ).items():
            write_tasks[name] = partial(txn.append, name, inserts_df)
        run_concurrently(write_tasks)

    return start(changes_df, store, process_batch, trigger, "update")


def stream_migrate_zones(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Migrate zones as a stream and count the rows written for each decision."""
    snapshot = backfill(spark, source, target, ["legacy_zone"], start_migrate_zones)
    # Keys are allocated in blocks starting at 1; a document's block starts with its status key.
    status_key_specs = {
        "zones": ("protection_zone", "astatus"),
        "statuses": ("legal_status", "t_id"),
        "documents": (
            "legal_document",
            f"t_id - (t_id - 1) % {rows.KEYS_PER_DECISION}",
        ),
        "links": (
            "zone_document",
            f"rechtsvorschrift - (rechtsvorschrift - 1) % {rows.KEYS_PER_DECISION}",
        ),
    }
    status_key_dfs = {
        count_col: snapshot[table].selectExpr(f"{key_expr} AS astatus")
        for count_col, (table, key_expr) in status_key_specs.items()
    }
    return (
        snapshot["decision"]
        .join(snapshot["legal_status"].withColumnRenamed("t_id", "astatus"), "astatus")
        .join(count_by_key("astatus", status_key_dfs), "astatus")
        .selectExpr(
            "year(rrb_date) AS decision_year",
            "rrbnr",
            "rechtskraftdatum",
            *status_key_specs,
        )
    )
