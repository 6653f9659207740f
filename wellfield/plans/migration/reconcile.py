"""Reconcile the edited model with the current legacy source and merge in the differences."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, regexp_substr

from wellfield.model import MODEL_TABLES, conform_to_schema
from wellfield.operators.frames import run_concurrently
from wellfield.operators.lookup import lookup
from wellfield.plans.migration import rows
from wellfield.plans.migration.features import (
    SOURCE_FILTERS,
    LINEAGE_PREFIXES,
    decisions,
    features,
    polygons_with_lineage,
)
from wellfield.plans.migration.push import next_free_key
from wellfield.sources.scratch import checkpoint
from wellfield.sources.store import Store
from wellfield.sources.tables import Source, Tables, open_tables


def _with_lineage(tables: Tables, layer: str) -> DataFrame:
    """Extract the lineage key from the start of the remark, since editors may append text to it."""
    prefix_pattern = "|".join(
        re.escape(LINEAGE_PREFIXES[table]) for table in SOURCE_FILTERS[layer]
    )
    lineage_key = regexp_substr(
        "bemerkungen", lit(f"^(?:{prefix_pattern})[0-9]+-[0-9]+")
    )
    return tables[layer].withColumn("trace", lineage_key)


def _source_polygons(features_df: DataFrame) -> DataFrame:
    """Return the source polygons with their lineage keys.

    A plain polygon is member 1 because the edited model was migrated after a pull, which
    normalizes geometry to multipolygons.
    """
    return polygons_with_lineage(features_df, plain_member=1).withColumn(
        "trace", col("bemerkungen")
    )


def _alias_source_columns(polygons_df: DataFrame) -> DataFrame:
    return polygons_df.selectExpr(
        "trace", "typ AS source_typ", "geometrie AS source_geometrie"
    )


def reconcile_migration(spark: SparkSession, source: Source) -> DataFrame:
    """Report how the edited zones differ from the source for each lineage key.

    The outcome is the first match among not_migrated, no_source, several, type_differs,
    geometry_differs and same.
    """
    reconciled_df = _reconcile_layer(open_tables(spark, source), "protection_zone")
    return reconciled_df.selectExpr(
        "trace", "outcome", "objects AS zones", "object_id AS zone_id"
    )


def reconcile_sites_and_sectors(spark: SparkSession, source: Source) -> DataFrame:
    """Report how the edited sites and sectors differ from the source for each lineage key.

    See `reconcile_migration` for the possible outcomes.
    """
    tables = open_tables(spark, source)
    sites_df = _reconcile_layer(tables, "protection_site")
    return sites_df.unionByName(_reconcile_layer(tables, "protection_sector"))


def _reconcile_layer(tables: Tables, layer: str) -> DataFrame:
    edited_df = (
        _with_lineage(tables, layer)
        .filter("trace IS NOT NULL")
        .groupBy("trace")
        .agg(
            expr("count(*) AS objects"),
            expr("min(t_id) AS object_id"),
            expr("any_value(typ) AS typ"),
            expr("any_value(geometrie) AS geometrie"),
        )
    )
    legacy_df = _alias_source_columns(_source_polygons(features(tables, layer)))
    outcome_sql = """
        CASE WHEN objects IS NULL THEN 'not_migrated'
             WHEN source_typ IS NULL THEN 'no_source'
             WHEN objects > 1 THEN 'several'
             WHEN NOT typ <=> source_typ THEN 'type_differs'
             WHEN NOT geometrie <=> source_geometrie THEN 'geometry_differs'
             ELSE 'same' END"""
    return edited_df.join(legacy_df, "trace", "full").selectExpr(
        f"'{layer}' AS layer",
        "trace",
        f"{outcome_sql} AS outcome",
        "coalesce(objects, 0) AS objects",
        "object_id",
    )


def upsert_migrated_zones(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert freshly migrated zones into the edited model, preserving manual edits.

    For zones that match a source polygon, only the type and geometry are updated. Zones whose
    source no longer exists are deleted with their links, and new source polygons are migrated in
    full. The merged model is written in one commit. Returns the merge outcome for each zone.
    """
    tables = open_tables(spark, source)
    zones_df = _with_lineage(tables, "protection_zone")
    features_df = features(tables, "protection_zone")
    polygons_df = checkpoint(_source_polygons(features_df))
    new_polygons_df = polygons_df.join(
        zones_df.select("trace").distinct(), "trace", "left_anti"
    )
    required_decisions_df = decisions(features_df).join(
        new_polygons_df.select("decision").distinct(), "decision"
    )

    with Store(spark, target).transaction() as txn:
        txn.notes[rows.NEXT_KEY] = max(next_free_key(tables) or 1, 1)
        key_sequence = rows.KeySequence(txn)
        results = run_concurrently(
            {
                "old": lambda: checkpoint(_merge_zones(zones_df, polygons_df)),
                "new": lambda: rows.LayerDraft.of(
                    new_polygons_df.orderBy("trace"), required_decisions_df
                ).with_keys(key_sequence),
            }
        )
        existing_df, (decisions_df, inserted_df) = results["old"], results["new"]
        deleted_ids_df = existing_df.filter("outcome = 'deleted'").selectExpr(
            "t_id AS zone_id"
        )
        merged_tables = {name: tables[name] for name in MODEL_TABLES}
        merged_tables["protection_zone"] = existing_df.filter("outcome != 'deleted'")
        merged_tables["zone_document"] = lookup(
            merged_tables["zone_document"], deleted_ids_df, "zone_id", "left_anti"
        )
        inserts_by_table = rows.build_decision_rows(
            decisions_df
        ) | rows.build_object_rows("protection_zone", inserted_df, decisions_df)
        for name, new_rows_df in inserts_by_table.items():
            merged_tables[name] = conform_to_schema(
                merged_tables[name], name
            ).unionByName(new_rows_df)
        txn.replace_all(merged_tables)

    result_columns = ("t_id", "typ", "geometrie")
    return existing_df.selectExpr(
        "t_id AS old_id", "trace", "outcome", *result_columns
    ).unionByName(
        inserted_df.selectExpr(
            "NULL AS old_id", "trace", "'inserted' AS outcome", *result_columns
        )
    )


def _merge_zones(zones_df: DataFrame, polygons_df: DataFrame) -> DataFrame:
    """Return the existing zones with their ``outcome`` and post-merge values."""
    outcome_sql = """
        CASE WHEN trace IS NULL THEN 'kept'
             WHEN source_typ IS NULL THEN 'deleted'
             WHEN typ <=> source_typ AND geometrie <=> source_geometrie THEN 'kept'
             ELSE 'updated' END"""
    return lookup(
        zones_df, _alias_source_columns(polygons_df), "trace", "left"
    ).selectExpr(
        "* EXCEPT (typ, geometrie, source_typ, source_geometrie)",
        f"{outcome_sql} AS outcome",
        "if(trace IS NULL, typ, source_typ) AS typ",
        "if(trace IS NULL, geometrie, source_geometrie) AS geometrie",
    )
