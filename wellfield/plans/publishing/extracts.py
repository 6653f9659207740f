"""Write and read self-contained model extracts per municipality."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wellfield.model import LINK_TABLES, MODEL_TABLES, conform_to_schema
from wellfield.operators.frames import count_by_key
from wellfield.operators.lookup import lookup
from wellfield.plans.links import OBJECT_KEY_COLUMNS, documents, links, objects
from wellfield.plans.spatial.parishes import join_parishes, fill_missing_parish_counts
from wellfield.sources.scratch import checkpoint
from wellfield.sources.store import Snapshot, Store
from wellfield.sources.tables import Source, Tables, open_tables

# Partition by shard, since partitioning by municipality would create millions of small files.
PARISHES_PER_SHARD = 500

EXTRACT_TABLES = tuple(name for name in MODEL_TABLES if name != "protection_sector")


def write_parish_extracts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write each municipality's zones and sites with their statuses, links and documents.

    Objects are not clipped, so one that crosses a boundary appears in both extracts. Returns the
    manifest of row counts per extract. Use `read_extract` to read a single extract.
    """
    tables = open_tables(spark, source)
    num_shards = math.ceil(tables["parish"].count() / PARISHES_PER_SHARD) + 1
    sharded_tables = {
        name: df.withColumn("shard", expr(_shard_sql("parish_id", num_shards)))
        .hint("rebalance", "shard")
        .sortWithinPartitions("shard", "parish_id")
        for name, df in _build_extract_tables(tables).items()
    }
    with Store(spark, target).transaction() as txn:
        txn.replace_all(sharded_tables, partition_by=["shard"])
        count_inputs = {
            "zones": txn["protection_zone"],
            "sites": txn["protection_site"],
            "statuses": txn["legal_status"],
            "links": links(txn, "parish_id"),
            "documents": txn["legal_document"],
        }
        txn.replace(
            "extract_manifest",
            fill_missing_parish_counts(tables, count_by_key("parish_id", count_inputs)),
        )
        txn.notes["shards"] = num_shards
    return txn["extract_manifest"]


def read_extract(extracts: Snapshot, parish_id: int) -> Tables:
    """Read one municipality's model tables, scanning only its shard's partitions."""
    shard_sql = _shard_sql(f"{parish_id}L", extracts.notes["shards"])
    parish_filter = f"shard = {shard_sql} AND parish_id = {parish_id}"
    return {
        name: conform_to_schema(extracts[name].filter(parish_filter), name)
        for name in EXTRACT_TABLES
    }


def _shard_sql(parish_id_sql: str, num_shards: int) -> str:
    return f"pmod(xxhash64({parish_id_sql}), {num_shards})"


def _build_extract_tables(tables: Tables) -> dict[str, DataFrame]:
    """Return each table's rows, repeated for every municipality whose extract includes them."""
    parish_objects_df = checkpoint(
        join_parishes(tables, objects(tables, "astatus", "geometrie"))
    )
    parish_links_df = checkpoint(
        lookup(links(tables, "t_id"), documents(tables), "document_id")
        .groupBy(*OBJECT_KEY_COLUMNS, "document_id")
        .agg(F.min("t_id").alias("t_id"))
        .join(parish_objects_df.drop("astatus"), OBJECT_KEY_COLUMNS)
    )
    keys_by_table = {
        "legal_status": parish_objects_df.selectExpr(
            "parish_id", "astatus AS t_id"
        ).distinct(),
        "legal_document": parish_links_df.selectExpr(
            "parish_id", "document_id AS t_id"
        ).distinct(),
    }
    link_extracts = {}
    for layer, link_table in LINK_TABLES.items():
        layer_filter = f"layer = '{layer}'"
        renames = {
            "document_id": "rechtsvorschrift",
            "object_id": link_table.object_column,
        }
        keys_by_table[layer] = parish_objects_df.filter(layer_filter).selectExpr(
            "parish_id", "object_id AS t_id"
        )
        link_extracts[link_table.name] = (
            parish_links_df.filter(layer_filter)
            .drop("layer")
            .withColumnsRenamed(renames)
        )
    return link_extracts | {
        name: lookup(keys_df, tables[name], "t_id")
        for name, keys_df in keys_by_table.items()
    }
