"""Ingest the legacy source into working tables by full load, incremental load or CSV import."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from wellfield.functions import wkb
from wellfield.model import LEGACY_CODE_COLUMNS, LEGACY_TABLES, SCHEMAS
from wellfield.operators.frames import stacked, union_all
from wellfield.plans.migration.features import IS_CURRENT
from wellfield.sources.delimited import read_csv_delivery
from wellfield.sources.store import Store
from wellfield.sources.tables import Source, open_tables, read_declared_tables

# Sentinel archive date for versions that are still current.
OPEN_END_DATE = date(9999, 1, 1)

YEAR_ENDS = tuple(date(year, 12, 31) for year in range(2019, 2025))


def pull_legacy(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite the working tables with the current legacy rows, normalized to multipolygons.

    Empty and unreadable geometry becomes null. Unreadable WKB is quarantined with its key in
    ``unreadable_geometry`` to avoid data loss. Returns one row per written row.
    """
    legacy_tables = read_declared_tables(spark, source, LEGACY_TABLES)
    current_tables = {name: df.filter(IS_CURRENT) for name, df in legacy_tables.items()}
    working_tables = {
        name: df.withColumn("read", wkb.normalise("wkb_geometry"))
        .withColumn(
            "unreadable", expr("if(read.state = 'unreadable', wkb_geometry, NULL)")
        )
        .withColumn("wkb_geometry", col("read.multipolygon"))
        .drop("read")
        for name, df in current_tables.items()
    }
    with Store(spark, target).transaction() as txn:
        txn.replace_all(working_tables)
        unreadable_df = stacked(
            txn, working_tables, "source_table", "ogc_fid", "unreadable AS wkb_geometry"
        )
        txn.replace(
            "unreadable_geometry", unreadable_df.filter("wkb_geometry IS NOT NULL")
        )
        for name in working_tables:
            txn.drop_column(name, "unreadable")
    return union_all(
        txn[name].selectExpr(
            f"'{name}' AS source_table",
            "ogc_fid",
            f"{code_column} AS code",
            "new_date",
            f"{wkb.member_count('wkb_geometry')} AS members",
            "wkb_geometry",
        )
        for name, code_column in LEGACY_CODE_COLUMNS.items()
    )


def incremental_pull(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    days: Iterable[date] = YEAR_ENDS,
) -> DataFrame:
    """Sync a working copy of the legacy zones as of each of ``days``, writing only the changes.

    Days on or before the high-water mark are skipped, so the load is resumable and idempotent.
    Returns every row ever loaded into the copy, with its insert and delete dates.
    """
    zones_df = open_tables(spark, source)["legacy_zone"]
    store = Store(spark, target)
    for snapshot_date in sorted(days):
        merge_daily_snapshot(zones_df, store, snapshot_date)
    return (
        store.snapshot()["change_log"]
        .groupBy("ogc_fid")
        .agg(
            expr("max(zone) AS zone"),
            expr("min(day) FILTER (WHERE action = 'insert') AS inserted_on"),
            expr("min(day) FILTER (WHERE action = 'delete') AS deleted_on"),
        )
    )


def merge_daily_snapshot(
    zones_df: DataFrame, store: Store, snapshot_date: date
) -> None:
    """Sync the working copy to the versions valid on ``snapshot_date`` and log the changes."""
    txn = store.begin()
    if snapshot_date.isoformat() <= txn.notes.get("merged_until", ""):
        return
    txn.create("legacy_zone", zones_df.schema)
    snapshot_df = zones_df.filter(
        f"(new_date IS NULL OR new_date <= DATE '{snapshot_date}') "
        f"AND (archive_date IS NULL OR archive_date > DATE '{snapshot_date}')"
    )
    source_df = snapshot_df.selectExpr("ogc_fid", "zone AS new_zone", "true AS wanted")
    target_df = txn["legacy_zone"].selectExpr("ogc_fid", "zone", "true AS held")
    diff_df = (
        source_df.join(target_df, "ogc_fid", "full")
        .filter("wanted IS NULL OR held IS NULL")
        .selectExpr(
            f"DATE '{snapshot_date}' AS day",
            "if(wanted, 'insert', 'delete') AS action",
            "ogc_fid",
            "coalesce(new_zone, zone) AS zone",
        )
    )
    txn.append("change_log", diff_df)
    change_log_df = (
        txn["change_log"]
        .filter(f"day = DATE '{snapshot_date}'")
        .select("ogc_fid", "action")
    )
    deletes_df = change_log_df.filter("action = 'delete'")
    changes_df = snapshot_df.join(change_log_df, "ogc_fid").unionByName(
        deletes_df, allowMissingColumns=True
    )
    txn.merge("legacy_zone", changes_df, ["ogc_fid"], delete="action = 'delete'")
    txn.notes["merged_until"] = snapshot_date.isoformat()
    txn.commit()


def load_deliveries(
    spark: SparkSession,
    deliveries: Iterable[str],
    table: str,
    target: str | None = None,
    load_date: date | None = None,
) -> DataFrame:
    """Load CSV deliveries of a legacy table into one table, and return it.

    Missing columns get the defaults of a newly created row. A null or duplicate key fails the load
    and leaves the target unchanged.
    """
    defaults = {
        "archive": 0,
        "archive_date": OPEN_END_DATE,
        "new_date": load_date or date.today(),
    }
    deliveries_df = union_all(
        read_csv_delivery(spark, path, SCHEMAS[table], defaults) for path in deliveries
    )
    with Store(spark, target).transaction() as txn:
        txn.replace(table, deliveries_df)
        invalid_keys = (
            txn[table]
            .groupBy("ogc_fid")
            .count()
            .filter("ogc_fid IS NULL OR count > 1")
            .take(5)
        )
        if invalid_keys:
            raise ValueError(
                f"null or repeated ogc_fid in {table}: {[row[0] for row in invalid_keys]}"
            )
    return txn[table]
