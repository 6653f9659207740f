"""Migrate the legacy tables into the seven model tables, one stage per layer."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from wellfield import model
from wellfield.functions import rings, wkb
from wellfield.operators.frames import checksum, create_literal_df, started, union_all
from wellfield.operators.lookup import lookup
from wellfield.plans.migration.features import SOURCE_FILTERS, features
from wellfield.plans.migration.push import next_free_key
from wellfield.plans.migration.rows import (
    NEXT_KEY,
    ORIGINS,
    LayerDraft,
    KeySequence,
    build_layer_rows,
)
from wellfield.sources.scratch import checkpoint
from wellfield.sources.store import Snapshot, Store, Transaction
from wellfield.sources.tables import Source, Tables, read_declared_tables

log = logging.getLogger(__name__)

# stage -> target layer, in load order
STAGE_LAYERS = {
    "sectors": "protection_sector",
    "zones": "protection_zone",
    "sites": "protection_site",
}

# Store metadata key for the per-table row counts of each completed stage.
AUDIT = "migration_audit"
AUDIT_MESSAGE = "{stage}: {count} Zeilen in [{table}] eingefuegt."


def migrate_all(
    spark: SparkSession, source: Source, target: str | None = None, resume: bool = False
) -> DataFrame:
    """Rebuild the model from the legacy tables and return the row counts per stage and table.

    With ``resume``, stages completed by an earlier run are skipped. Resuming raises ``ValueError``
    if the source of a completed stage has changed.
    """
    legacy_tables = read_declared_tables(spark, source, model.LEGACY_TABLES)
    return build_audit_report(
        run_stages(legacy_tables, Store(spark, target), resume=resume)
    )


def migrate_sectors(
    spark: SparkSession, source: Source, target: str | None = None, resume: bool = False
) -> DataFrame:
    """Migrate the current sectors and the canton's inflow areas, one sector per polygon.

    Only the target's sectors are replaced. With ``resume``, the stage is skipped if complete.
    """
    sectors_df = _run_single_stage(spark, source, target, "sectors", resume)[
        "protection_sector"
    ]
    return sectors_df.select(
        "bemerkungen", "t_id", "typ", "bemerkungen_lang", "geometrie"
    )


def migrate_zones(
    spark: SparkSession, source: Source, target: str | None = None, resume: bool = False
) -> DataFrame:
    """Migrate the current zones, one per polygon, with their statuses, documents and links.

    Each decision gets one status and three documents, even if none of its rows has geometry.
    Unmapped codes get a fallback type that describes the problem. Only the target's zones and the
    rows migrated with them are replaced. With ``resume``, the stage is skipped if complete.
    """
    return _with_decision(
        _run_single_stage(spark, source, target, "zones", resume), "protection_zone"
    )


def migrate_sites(
    spark: SparkSession, source: Source, target: str | None = None, resume: bool = False
) -> DataFrame:
    """Migrate the current sites using the same logic as `migrate_zones`.

    Sites get their own statuses and documents, even if they share a decision with a zone.
    """
    return _with_decision(
        _run_single_stage(spark, source, target, "sites", resume), "protection_site"
    )


def migrate_valid_only(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rebuild the model from the features whose geometry is valid, and quarantine the others.

    A single invalid ring rejects the entire feature. Returns each feature's validation error, if
    any, and the number of objects written for it.
    """
    legacy_tables = read_declared_tables(spark, source, model.LEGACY_TABLES)
    source_df = union_all(
        (_filter_source_rows(name, df) for name, df in legacy_tables.items()), pad=True
    )
    validated_df = checkpoint(
        source_df.withColumn("decoded", wkb.decode("wkb_geometry"))
        .selectExpr(
            *source_df.columns, "decoded.members", "flatten(decoded.polygons) AS rings"
        )
        .withColumn("fault", rings.fault("rings"))
        .drop("rings")
    )
    valid_tables = {
        name: validated_df.filter(f"source_table = '{name}' AND fault IS NULL")
        for name in legacy_tables
    }
    rejected_df = validated_df.filter("fault IS NOT NULL").drop("members")
    run_stages(
        valid_tables, Store(spark, target), beside={"rejected_feature": rejected_df}
    )
    object_count_sql = "bigint(if(fault IS NULL, members, 0)) AS objects"
    return validated_df.selectExpr("source_table", "ogc_fid", "fault", object_count_sql)


def run_stages(
    legacy_tables: Tables,
    store: Store,
    stages: Iterable[str] = tuple(STAGE_LAYERS),
    resume: bool = False,
    beside: Mapping[str, DataFrame] | None = None,
) -> Snapshot:
    """Run ``stages`` in order, overwriting their previous output; stop at the first failure.

    Each stage commits its rows, its audit counts and the key sequence atomically. An interrupted
    stage therefore leaves only uncommitted folders, which a restart discards.
    A full run of all stages clears the model in its first commit, which also writes the extra
    tables in ``beside``, so the previous state is preserved if the first stage fails.
    All stages are prepared concurrently; only their writes and commits run sequentially.
    """
    stage_features = {
        stage: features(legacy_tables, STAGE_LAYERS[stage]) for stage in stages
    }
    completed = store.snapshot().notes.get(ORIGINS, {}) if resume else {}
    for stage in completed.keys() & stage_features.keys():
        if _source_checksum(stage_features[stage]) != completed[stage]["source"]:
            raise ValueError(
                f"cannot resume: the {stage} were migrated from another source"
            )
        log.info("keeping the finished stage %s", stage)
    pending = [stage for stage in stage_features if stage not in completed]
    draft_tasks = {
        stage: partial(LayerDraft.of_layer, STAGE_LAYERS[stage], stage_features[stage])
        for stage in pending
    }
    checksum_tasks = {
        stage: partial(_source_checksum, stage_features[stage]) for stage in pending
    }
    with started(draft_tasks) as draft_futures, started(
        checksum_tasks
    ) as checksum_futures:
        for stage in pending:
            with store.transaction() as txn:
                if len(pending) < len(STAGE_LAYERS):
                    _clear_stage(txn, stage)
                elif stage == pending[0]:
                    _clear_model(txn)
                    txn.replace_all(beside or {})
                first_key = txn.notes[NEXT_KEY]
                layer_tables = build_layer_rows(
                    STAGE_LAYERS[stage], draft_futures[stage].result(), KeySequence(txn)
                )
                row_counts = txn.notes.setdefault(AUDIT, {})[stage] = txn.append_all(
                    layer_tables
                )
                stage_metadata = {"keys": [first_key, txn.notes[NEXT_KEY] - 1]}
                stage_metadata["source"] = checksum_futures[stage].result()
                txn.notes.setdefault(ORIGINS, {})[stage] = stage_metadata
            for table, count in row_counts.items():
                log.info(AUDIT_MESSAGE.format(stage=stage, count=count, table=table))
    return store.snapshot()


def build_audit_report(snapshot: Snapshot) -> DataFrame:
    """Return the number of rows that each completed stage wrote to each table."""
    rows = [
        (
            stage,
            table,
            count,
            AUDIT_MESSAGE.format(stage=stage, count=count, table=table),
        )
        for stage, row_counts in snapshot.notes[AUDIT].items()
        for table, count in row_counts.items()
    ]
    text_type, bigint_type = model.TEXT, model.BIGINT
    schema = model.struct(
        stage=text_type, table_name=text_type, row_count=bigint_type, msg=text_type
    )
    return create_literal_df(snapshot.store.spark, rows, schema)


def _filter_source_rows(name: str, df: DataFrame) -> DataFrame:
    """Return the rows of a legacy table that match any layer's source filter, values unchanged."""
    predicates = (
        f"({filters[name]})" for filters in SOURCE_FILTERS.values() if name in filters
    )
    return df.filter(" OR ".join(predicates)).selectExpr(
        f"'{name}' AS source_table", "*"
    )


def _source_checksum(selected: DataFrame) -> str:
    """Checksum the rows without geometry, as a geometry change creates a version with a new key."""
    return checksum(selected.drop("wkb_geometry"))


def _clear_model(txn: Transaction) -> None:
    for table in reversed(model.MODEL_TABLES):
        txn.clear(table, model.SCHEMAS[table])
    txn.notes.update({NEXT_KEY: 1, AUDIT: {}, ORIGINS: {}})


def _clear_stage(txn: Transaction, stage: str) -> None:
    """Truncate a layer and its links, and delete the statuses and documents of its last migration."""
    is_new, layer = not txn, STAGE_LAYERS[stage]
    for table in model.MODEL_TABLES:
        txn.create(table, model.SCHEMAS[table])
    if NEXT_KEY not in txn.notes:
        txn.notes[NEXT_KEY] = 1 if is_new else next_free_key(txn) or 1
    txn.clear(layer, model.SCHEMAS[layer])
    if link := model.LINK_TABLES.get(layer):
        txn.clear(link.name, model.SCHEMAS[link.name])
        if stage_metadata := txn.notes.get(ORIGINS, {}).get(stage):
            outside_key_range = ~col("t_id").between(*stage_metadata["keys"])
            shared_tables = ("legal_status", "legal_document")
            txn.replace_all(
                {table: txn[table].filter(outside_key_range) for table in shared_tables}
            )


def _run_single_stage(
    spark: SparkSession, source: Source, target: str | None, stage: str, resume: bool
) -> Snapshot:
    legacy_tables = read_declared_tables(
        spark, source, SOURCE_FILTERS[STAGE_LAYERS[stage]]
    )
    return run_stages(legacy_tables, Store(spark, target), [stage], resume)


def _with_decision(snapshot: Snapshot, layer: str) -> DataFrame:
    link = model.LINK_TABLES[layer]
    document_numbers_df = snapshot["legal_document"].selectExpr(
        "t_id AS rechtsvorschrift", "offiziellenr"
    )
    link_summary_df = (
        lookup(snapshot[link.name], document_numbers_df, "rechtsvorschrift")
        .groupBy(col(link.object_column).alias("t_id"))
        .agg(
            expr("string(max(int(offiziellenr))) AS offiziellenr"),
            expr("count(*) AS links"),
        )
    )
    effective_dates_df = snapshot["legal_status"].selectExpr(
        "t_id AS astatus", "rechtskraftdatum"
    )
    return (
        lookup(snapshot[layer], effective_dates_df, "astatus")
        .join(link_summary_df, "t_id")
        .select(
            "bemerkungen",
            "t_id",
            "astatus",
            "typ",
            "istaltrechtlich",
            "rechtskraftdatum",
            "offiziellenr",
            "links",
            "geometrie",
        )
    )
