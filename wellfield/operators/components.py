"""Connected components of undirected graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from wellfield.functions.contraction import CONTRACTED_SCHEMA, contract
from wellfield.operators.lookup import lookup
from wellfield.sources.scratch import checkpoint, checkpoint_with_aggregate

# A graph with at most this many edges is coalesced into one task instead of being reshuffled.
EDGES_PER_TASK = 250_000


def connected_components(edges: DataFrame, count: int | None = None) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with a representative node as its ``component``.

    In each pass, every task contracts its own edges to root nodes. A node seen by several tasks
    then links their roots in the next, smaller graph. Roots are chosen by a different hash in every
    pass, so even a long chain shrinks by a constant factor, and a high-degree node produces one row
    per task. Pass the number of edges as ``count`` if ``edges`` is a checkpoint of known size.
    """
    levels, n_edges = [], count
    while n_edges or not levels:
        fits_one_task = n_edges is not None and n_edges <= EDGES_PER_TASK
        ranked_edges = (
            edges.coalesce(1) if fits_one_task else edges.hint("rebalance", "a")
        ).selectExpr(
            "a",
            "b",
            *(
                f"xxhash64({endpoint}, {len(levels)}) AS {endpoint}_rank"
                for endpoint in "ab"
            ),
        )
        roots, n_edges = checkpoint_with_aggregate(
            ranked_edges.mapInArrow(contract, CONTRACTED_SCHEMA)
            .groupBy("node")
            .agg(expr("sort_array(collect_set(struct(rank, root))).root AS roots")),
            "sum(size(roots) - 1)",
        )
        levels.append(roots.selectExpr("node", "roots[0] AS component"))
        edges = roots.selectExpr(
            "roots[0] AS a", "explode(slice(roots, 2, size(roots))) AS b"
        )

    labels = levels.pop()
    for level in reversed(levels):
        parent_labels = labels.selectExpr("node AS component", "component AS coarser")
        labels = lookup(level, parent_labels, "component", "left").selectExpr(
            "node", "coalesce(coarser, component) AS component"
        )
    return labels


def with_component(df: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each ``key`` and checkpoint. An isolated key is its own component."""
    labels = connected_components(edges).withColumnRenamed("node", key)
    labelled_df = df.join(labels, key, "left")
    return checkpoint(labelled_df.withColumn("component", coalesce("component", key)))


def build_star_edges(pairs: DataFrame, member: str, group_key: str) -> DataFrame:
    """Build edges connecting all members with the same ``group_key`` as a star, not a clique."""
    centres = pairs.groupBy(group_key).agg(F.min(member).alias("b"))
    return (
        lookup(pairs, centres, group_key)
        .selectExpr(f"{member} AS a", "b")
        .filter("a != b")
    )
