"""Reachability in directed graphs with edges from ``origin`` to ``target``.

Paths may have any length. The algorithms use path doubling instead of following one edge per
iteration, and replace their checkpoint after each iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from wellfield.operators.frames import union_all
from wellfield.operators.lookup import lookup
from wellfield.sources.scratch import checkpoint_with_aggregate, release_checkpoints

# Fan-out counts as low while no later hop joins more than this multiple of the first hop's rows.
MAX_BRANCHING_FACTOR = 1.5


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return all pairs of distinct nodes connected by a path, with the shortest path's ``hops``.

    Once all paths of up to n hops are known, each longer shortest path of up to 2n hops is a path
    of exactly n hops followed by a known one. With low fan-out, one iteration adds all of these.
    With high fan-out most would not be shortest paths, so paths are extended by only one edge.
    """
    first_hops = edges.filter("origin != target").selectExpr(
        "origin", "target", "1 AS hops"
    )
    paths, max_hops = checkpoint_with_aggregate(first_hops.distinct(), "max(hops)")
    depth = 1
    while max_hops == depth:
        prefixes = paths.filter(f"hops = {depth}").selectExpr(
            "origin", "target AS middle"
        )
        suffixes = paths.withColumnRenamed("origin", "middle")
        stride = (
            min(_count_low_fanout_hops(prefixes, suffixes), depth) if depth > 1 else 1
        )
        if not stride:
            break
        extended_paths = lookup(
            prefixes, suffixes.filter(f"hops <= {stride}"), "middle"
        ).filter("origin != target")
        previous_paths, (paths, max_hops) = paths, checkpoint_with_aggregate(
            paths.unionByName(
                extended_paths.selectExpr("origin", "target", f"hops + {depth} AS hops")
            )
            .groupBy("origin", "target")
            .agg(F.min("hops").alias("hops")),
            "max(hops)",
        )
        release_checkpoints(previous_paths)
        depth += stride
    return paths


def _count_low_fanout_hops(prefixes: DataFrame, suffixes: DataFrame) -> int:
    """Return how many hops ``prefixes`` can extend with low fan-out, or 0 if none can extend."""
    by_level = suffixes.groupBy("middle", expr("ceil(log2(hops)) AS level"))
    suffix_counts = by_level.agg(count("*").alias("ways"))
    joined_df = prefixes.groupBy("middle").count().join(suffix_counts, "middle")
    join_sizes = dict(
        joined_df.groupBy("level").agg(expr("sum(double(count) * ways)")).collect()
    )
    level = 0
    while (
        level + 1 in join_sizes
        and join_sizes[level + 1] <= MAX_BRANCHING_FACTOR * join_sizes[0] * 2**level
    ):
        level += 1
    return 2**level if join_sizes else 0


def find_chain_ends(edges: DataFrame) -> DataFrame:
    """Return each origin's terminal node as ``target``, with the number of ``hops`` to it.

    Each origin must have exactly one outgoing edge, and the graph must be acyclic.
    """
    paths, max_hops = checkpoint_with_aggregate(
        edges.selectExpr("origin", "target", "1 AS hops"), "max(hops)"
    )
    depth = 1
    while max_hops == depth:
        suffixes = paths.selectExpr(
            "origin AS target", "target AS beyond", "hops AS more"
        )
        previous_paths, (paths, max_hops) = paths, checkpoint_with_aggregate(
            lookup(paths, suffixes, "target", "left").selectExpr(
                "origin",
                "coalesce(beyond, target) AS target",
                "hops + coalesce(more, 0) AS hops",
            ),
            "max(hops)",
        )
        release_checkpoints(previous_paths)
        depth *= 2
    return paths


def find_linear_chains(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a linear chain to its terminal node ``strand`` and the ``hops`` to it.

    Terminal nodes get no row of their own. The edges must be distinct and the graph acyclic.
    """
    out_degrees = edges.groupBy("origin").agg(
        expr("count(*) AS n"), expr("max(target) AS target")
    )
    in_degrees = edges.groupBy("target").count()
    chain_edges = out_degrees.filter("n = 1").join(
        in_degrees.filter("count = 1"), "target"
    )
    return find_chain_ends(chain_edges).selectExpr(
        "origin AS node", "target AS strand", "hops"
    )


def find_cycles(edges: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle, with its strongly connected component ID as ``cycle``.

    Each node is labelled with the minimum node (in hash order) it can reach and the minimum node
    that can reach it. Nodes in a component share both labels, and the component is complete when
    the two are equal. Edges between differently labelled nodes cannot be on a cycle and are dropped
    before the next iteration. Each iteration stores only the edges and two labels per node,
    regardless of cycle size.
    """
    cycle_dfs = [
        edges.filter("origin = target").selectExpr("origin AS node", "NULL AS cycle")
    ]
    remaining, edge_count = _trim_dangling_edges(edges.filter("origin != target"))
    while edge_count:
        labels = _min_reachable_nodes(remaining, seed=len(cycle_dfs))
        candidate_edges = remaining
        for endpoint in ("origin", "target"):
            candidate_edges = lookup(
                candidate_edges,
                labels.toDF(endpoint, f"{endpoint}_colour"),
                endpoint,
                keys_like=remaining,
            )
        candidate_edges = candidate_edges.filter(
            "origin_colour = target_colour"
        ).select(*edges.columns, "origin_colour.*")
        cycle_dfs.append(
            candidate_edges.filter("ahead = behind").selectExpr(
                "origin AS node", "ahead AS cycle"
            )
        )
        remaining, edge_count = _trim_dangling_edges(
            candidate_edges.filter("ahead != behind")
        )
    return (
        union_all(cycle_dfs)
        .groupBy("node")
        .agg(expr("coalesce(max(cycle), node) AS cycle"))
    )


def _trim_dangling_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop edges with no predecessor or no successor until an iteration removes at most 25%."""
    edges, edge_count = checkpoint_with_aggregate(
        edges.select("origin", "target"), "count(*)"
    )
    previous_count = None
    while edge_count and (previous_count is None or edge_count < 0.75 * previous_count):
        nodes_with_incoming = edges.selectExpr("target AS origin").distinct()
        nodes_with_outgoing = edges.selectExpr("origin AS target").distinct()
        trimmed = lookup(edges, nodes_with_incoming, "origin", "left_semi")
        trimmed = lookup(
            trimmed, nodes_with_outgoing, "target", "left_semi", keys_like=edges
        )
        previous_edges, previous_count, (edges, edge_count) = (
            edges,
            edge_count,
            checkpoint_with_aggregate(trimmed, "count(*)"),
        )
        release_checkpoints(previous_edges)
    return edges, edge_count


def _min_reachable_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Return a struct per node of its minimum descendant (``ahead``) and ancestor (``behind``).

    Nodes are ordered by hash, and each counts as its own descendant and ancestor.
    """
    adjacency = edges.selectExpr(
        """stack(6, true, origin, target,  true, origin, origin,  true, target, target,
                    false, target, origin, false, origin, origin, false, target, target)
           AS (forward, node, next)"""
    )
    min_label = expr(f"min_by(next, xxhash64(next, {seed})) AS next")
    # Label hashes never increase, so an unchanged sum means the labels have converged.
    checksum_sql = f"sum(CAST(xxhash64(next, {seed}) AS decimal(28, 0)))"
    labels, checksum = checkpoint_with_aggregate(
        adjacency.groupBy("forward", "node").agg(min_label), checksum_sql
    )
    previous_checksum = None
    while checksum != previous_checksum:
        neighbour_labels = labels.selectExpr(
            "forward", "node AS next", "next AS beyond"
        )
        candidates = lookup(
            adjacency.unionByName(labels), neighbour_labels, ["forward", "next"]
        )
        candidates = candidates.selectExpr("forward", "node", "beyond AS next")
        previous_labels = labels
        previous_checksum = checksum
        labels, checksum = checkpoint_with_aggregate(
            candidates.groupBy("forward", "node").agg(min_label), checksum_sql
        )
        release_checkpoints(previous_labels)
    label_pair = "struct(max(if(forward, next, NULL)) AS ahead, max(if(forward, NULL, next)) AS behind)"
    return labels.groupBy("node").agg(expr(label_pair))
