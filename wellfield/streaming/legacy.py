"""Stream changes from the legacy source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from wellfield.functions import wkb
from wellfield.model import LEGACY_TABLES, SCHEMAS
from wellfield.operators.frames import stacked
from wellfield.sources.store import Store, Transaction
from wellfield.sources.tables import Source, Tables
from wellfield.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger, backfill, start


def start_legacy_changes(
    events_df: DataFrame, store: Store, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Apply change events to ``legacy_zone``, tolerating duplicates and out-of-order delivery.

    Each event has the table's columns plus ``event``, which is ``capture`` or ``archive``. Archived
    keys stay in state as tombstones, so a late capture cannot restore a deleted row.
    """
    value_columns = ", ".join(SCHEMAS["legacy_zone"].names[1:])
    zone_states_df = events_df.groupBy("ogc_fid").agg(
        expr("bool_or(event = 'archive') AS gone"),
        expr(
            f"any_value(if(event = 'capture', struct({value_columns}), NULL), true) AS captured"
        ),
    )

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        changes_df = batch_df.select("ogc_fid", "gone", "captured.*").withColumn(
            "wkb_geometry", wkb.as_multipolygon("if(gone, NULL, wkb_geometry)")
        )
        txn.create("legacy_zone", SCHEMAS["legacy_zone"])
        txn.merge("legacy_zone", changes_df, ["ogc_fid"], delete="gone")

    return start(zone_states_df, store, process_batch, trigger, "update")


def current_zones(tables: Tables) -> DataFrame:
    """Return the zones maintained by `start_legacy_changes`, with their polygon counts."""
    member_count_sql = f"{wkb.member_count('wkb_geometry')} AS members"
    attribute_columns = ("ogc_fid", "zone", "new_date", "rrbnr", "rrb_date")
    return tables["legacy_zone"].selectExpr(*attribute_columns, member_count_sql)


def start_monthly_captures(
    streams: Tables, store: Store, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Maintain ``monthly_capture``, the counts of captured features per legacy table and month.

    Rows can arrive years late. The state is only one row per table and month, so it never expires.
    """
    counts_df = (
        stacked(
            streams,
            LEGACY_TABLES,
            "source_table",
            "new_date",
            "archive",
            "wkb_geometry",
        )
        .withColumn("header", wkb.describe("wkb_geometry"))
        .groupBy(
            expr(
                "struct(source_table, trunc(new_date, 'month') AS month_start) AS period"
            )
        )
        .agg(
            expr("count(*) AS captured"),
            expr("count_if(archive = 0) AS still_current"),
            expr("count_if(header.state != 'present') AS without_geometry"),
        )
    )

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        txn.merge("monthly_capture", batch_df, ["period"])

    return start(counts_df, store, process_batch, trigger, "update")


def stream_monthly_captures(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Count legacy features captured per month, including late rows, in a streaming backfill."""
    output_tables = backfill(
        spark, source, target, LEGACY_TABLES, start_monthly_captures
    )
    return output_tables["monthly_capture"].selectExpr("period.*", "* EXCEPT (period)")
