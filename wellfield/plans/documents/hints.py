"""Graph analysis of hints, the directed references from one document to another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from wellfield.operators.lookup import lookup
from wellfield.operators.reachability import (
    find_cycles,
    find_linear_chains,
    transitive_closure,
)
from wellfield.plans.links import OBJECT_KEY_COLUMNS, documents, links, objects
from wellfield.sources.scratch import checkpoint
from wellfield.sources.tables import Source, Tables, open_tables

_COUNT_COLUMNS = ("zones", "sites")

# Sentinel for the hops to the end of a chain: precedes the first node of a chain of any length.
_CHAIN_START_HOPS = 2**31 - 1

# Maximum number of chain nodes per window partition when computing running totals.
NODES_PER_PART = 65_536


def hint_edges(tables: Tables) -> DataFrame:
    """Return the hints whose documents both exist, as edges from ``origin`` to ``target``."""
    edges = raw_edges = tables["document_hint"].selectExpr(
        "ursprung AS origin", "hinweis AS target"
    )
    for endpoint in raw_edges.columns:
        edges = lookup(
            edges, documents(tables).toDF(endpoint), endpoint, keys_like=raw_edges
        )
    return edges


def document_hints(spark: SparkSession, source: Source) -> DataFrame:
    """List the documents that each document references directly."""
    tables = open_tables(spark, source)
    hints = tables["document_hint"]
    legal_documents = tables["legal_document"]
    hint_columns = [
        f"{name} AS hint_{name}"
        for name in ("art", "titel", "offiziellertitel", "textimweb")
    ]
    origins = legal_documents.selectExpr("t_id AS ursprung", "titel AS origin_titel")
    targets = legal_documents.selectExpr("t_id AS hinweis", *hint_columns)
    pairs = hints.groupBy("ursprung", "hinweis").agg(expr("count(*) AS hint_rows"))
    pairs = lookup(pairs, origins, "ursprung", keys_like=hints)
    pairs = lookup(pairs, targets, "hinweis", keys_like=hints)
    return pairs.select(
        "ursprung", "hinweis", "origin_titel", *targets.columns[1:], "hint_rows"
    )


def hint_closure(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the transitive closure of the hint graph, with the minimum hop count per pair."""
    tables = open_tables(spark, source)
    paths = transitive_closure(hint_edges(tables))
    document_types = documents(tables, "art").toDF("target", "reached_art")
    return lookup(paths, document_types, "target").selectExpr(
        "origin AS origin_id", "target AS reached_id", "hops", "reached_art"
    )


def hint_cycles(spark: SparkSession, source: Source) -> DataFrame:
    """Find the groups of documents that form reference cycles."""
    members = checkpoint(find_cycles(hint_edges(open_tables(spark, source))))
    cycles = members.groupBy("cycle").agg(
        expr("min(node) AS cycle_id"), expr("count(*) AS members")
    )
    return lookup(members, cycles, "cycle").selectExpr(
        "node AS document_id", "cycle_id", "members"
    )


def document_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Count the zones and sites that depend on each document, directly or transitively via hints.

    All documents in a cycle have the same dependants, so each cycle is contracted to one node.
    Dependants only accumulate along a linear chain, so each chain (``strand``) is traversed as a
    unit. Objects linked to the same nodes are processed as one equivalence class.
    """
    tables = open_tables(spark, source)
    edges = checkpoint(hint_edges(tables))
    document_nodes = checkpoint(
        edges.selectExpr("explode(array(origin, target)) AS node")
        .distinct()
        .join(find_cycles(edges), "node", "left")
        .selectExpr("node AS document_id", "coalesce(cycle, node) AS node")
    )
    dag_edges = checkpoint(_contract_edges(edges, document_nodes))
    chain_positions = checkpoint(
        document_nodes.select("node")
        .distinct()
        .join(find_linear_chains(dag_edges), "node", "left")
        .selectExpr(
            "node", "coalesce(strand, node) AS strand", "coalesce(hops, 0) AS hops"
        )
    )

    direct_links = checkpoint(
        links(tables).dropna().distinct().join(objects(tables), OBJECT_KEY_COLUMNS)
    )
    direct_counts = direct_links.groupBy("document_id").agg(*_object_counts("linked_"))
    entry_counts = _count_chain_entries(
        lookup(direct_links, document_nodes, "document_id"), dag_edges, chain_positions
    )
    transitive_counts = checkpoint(
        _accumulate_along_chains(entry_counts, chain_positions)
    )
    return (
        documents(tables)
        .join(direct_counts, "document_id", "left")
        .join(lookup(document_nodes, transitive_counts, "node"), "document_id", "left")
        .selectExpr(
            "document_id",
            "coalesce(linked_zones + linked_sites, 0) AS direct_objects",
            *(
                f"coalesce({name}, linked_{name}, 0) AS {name}"
                for name in _COUNT_COLUMNS
            ),
        )
    )


def _object_counts(prefix: str = "") -> list[Column]:
    kinds = ("zone", "site")
    return [
        expr(f"count_if(layer = 'protection_{kind}') AS {prefix}{kind}s")
        for kind in kinds
    ]


def _contract_edges(edges: DataFrame, node_groups: DataFrame) -> DataFrame:
    """Return the distinct edges between different groups, given a node-to-group mapping."""
    contracted = edges
    for endpoint in edges.columns:
        contracted = lookup(
            contracted, node_groups.toDF(endpoint, "group"), endpoint, keys_like=edges
        )
        contracted = contracted.withColumn(endpoint, col("group")).drop("group")
    return contracted.filter("origin != target").distinct()


def _count_chain_entries(
    object_links: DataFrame, edges: DataFrame, chain_positions: DataFrame
) -> DataFrame:
    """Count the zones and sites that first enter a chain at each ``(strand, hops)`` position."""
    object_classes = checkpoint(
        object_links.groupBy(OBJECT_KEY_COLUMNS)
        .agg(expr("sort_array(collect_set(node)) AS nodes"))
        .groupBy("nodes")
        .agg(*_object_counts())
        .withColumn("class", monotonically_increasing_id())
        .selectExpr("class", "zones", "sites", "explode(nodes) AS node")
    )
    direct_entries = lookup(object_classes, chain_positions, "node").drop("node")
    paths = transitive_closure(
        _contract_edges(edges, chain_positions.select("node", "strand"))
    )
    downstream_entries = lookup(
        direct_entries, paths.selectExpr("origin AS strand", "target"), "strand"
    ).selectExpr(
        "class", *_COUNT_COLUMNS, "target AS strand", f"{_CHAIN_START_HOPS} AS hops"
    )
    return checkpoint(
        direct_entries.unionByName(downstream_entries)
        .groupBy("class", *_COUNT_COLUMNS, "strand")
        .agg(F.max("hops").alias("hops"))
        .groupBy("strand", "hops")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )


def _accumulate_along_chains(
    entry_counts: DataFrame, chain_positions: DataFrame
) -> DataFrame:
    """Sum the entry counts at and upstream of each ``node`` in its chain; null if there are none."""
    df = chain_positions.unionByName(entry_counts, allowMissingColumns=True)
    df = df.withColumn("part", expr(f"hops DIV {NODES_PER_PART}"))
    offset_window = "PARTITION BY strand ORDER BY -part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    partition_offsets = df.groupBy("strand", "part").agg(
        lit(_CHAIN_START_HOPS).alias("hops"),
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
    )
    partition_offsets = partition_offsets.withColumns(
        {n: expr(f"sum({n}) OVER ({offset_window})") for n in _COUNT_COLUMNS}
    )
    running_window = "PARTITION BY strand, part ORDER BY hops DESC"
    return (
        df.unionByName(partition_offsets, allowMissingColumns=True)
        .selectExpr(
            "node",
            *(
                f"sum({name}) OVER ({running_window}) AS {name}"
                for name in _COUNT_COLUMNS
            ),
        )
        .filter("node IS NOT NULL")
    )
