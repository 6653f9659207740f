"""Cluster near-duplicate documents using MinHash LSH with tensored banding.

Standard banding needs separate minhashes for every hash table. Tensoring computes two small
collections of *half keys* and uses each pair in their Cartesian product as a table key, so ``2 m``
half keys give ``m * m`` tables (Christiani, 2019). Every match is verified on the full shingle sets.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
)

from wellfield.llm.blocks import ROW_BITS, Block, Blocks, Columns, write_blocks
from wellfield.llm.kernels.arrays import (
    to_binary_array,
    run_start_mask,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from wellfield.llm.kernels.shingles import (
    PARITY_WORDS,
    intersection_sizes,
    build_shingle_sets,
    deserialise_sets,
)
from wellfield.llm.kernels.words import STEP_BYTES
from wellfield.llm.staging import stage_dataframe, stage_with_aggregate, select_texts
from wellfield.operators.components import connected_components
from wellfield.operators.lookup import lookup
from wellfield.sources.scratch import release_checkpoints


class LSHConfig(NamedTuple):
    """Similarity threshold and LSH candidate generation settings.

    Documents are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent``. There are ``tensors`` independent pairs of collections, and
    each collection has ``half_keys`` keys of ``minhashes`` values. The defaults build 100 tables
    from 80 minhashes instead of 400, with a one-in-a-million false negative rate at the threshold.
    """

    shingle_words: int = 5
    percent: int = 75
    minhashes: int = 2
    half_keys: int = 5
    tensors: int = 4

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no LSH bucket."""
        collision_prob = 1 - (1 - similarity**self.minhashes) ** self.half_keys
        return (1 - collision_prob**2) ** self.tensors


def near_copies(
    docs: DataFrame, banding: LSHConfig = LSHConfig(), block_bytes: int = STEP_BYTES
) -> DataFrame:
    """Assign each row to a connected component of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``. Texts are split on whitespace
    and ASCII letters are lowercased. A text shorter than the shingle size forms a single shingle;
    a text that is null or has no words matches nothing. ``component_id`` is the smallest ``doc_id``
    in the component, and is null only if all its IDs are null. ``kept`` is true for every row with
    that ID, including duplicate rows.
    """
    blocks = write_blocks(select_texts(docs), block_bytes=block_bytes)
    return _assign_components(blocks, banding).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "leader.doc_id AS component_id",
        "doc_id <=> leader.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, banding: LSHConfig = LSHConfig(), block_bytes: int = STEP_BYTES
) -> DataFrame:
    """Keep exactly one row, unchanged, with the smallest ``doc_id`` per `near_copies` component."""
    packed_docs = docs.select(
        expr("bigint(doc_id) AS doc_id"),
        expr("string(text) AS text"),
        struct("*").withField("text", lit("")).alias("document"),
    )
    blocks = write_blocks(packed_docs, block_bytes=block_bytes)
    representatives = _assign_components(blocks, banding).filter("row = leader.row")
    deduplicated = blocks.visit(
        _get_requested_rows,
        packed_docs.schema,
        _route_to_blocks(representatives, "row"),
    )
    return deduplicated.select(
        col("document").withField("text", col("text")).alias("d")
    ).select("d.*")


def _assign_components(blocks: Blocks, banding: LSHConfig) -> DataFrame:
    """Return each ``row`` with its ``doc_id``, set ``size`` and component representative (``leader``)."""
    sketch_schema = (
        "row bigint, doc_id bigint, size bigint, digest binary, halves array<bigint>"
    )
    sketches = stage_dataframe(
        blocks.visit(partial(_compute_sketches, banding), sketch_schema)
    )
    # Deduplicate identical shingle sets into one node, so they cost no more than one document.
    node_aggs = F.min("row").alias("node"), any_value("halves").alias("halves")
    nodes = stage_dataframe(
        sketches.filter("size > 0").groupBy("digest").agg(*node_aggs)
    )
    labels = _link_nodes(blocks, nodes.select("node", "halves"), banding)
    labelled = stage_dataframe(
        lookup(
            sketches, nodes.join(labels, "node", "left"), "digest", "left"
        ).selectExpr(
            "row", "doc_id", "size", "coalesce(component, node, row) AS component"
        )
    )
    release_checkpoints(sketches, nodes)
    representative = expr("min(struct(doc_id IS NULL, doc_id, row)) AS leader")
    return lookup(
        labelled,
        stage_dataframe(labelled.groupBy("component").agg(representative)),
        "component",
    )


def _link_nodes(blocks: Blocks, nodes: DataFrame, banding: LSHConfig) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has at least one edge.

    To avoid all-pairs comparisons, bucket members are compared with a single pivot, which connects
    almost all near duplicates. Members of buckets that still span multiple components then go
    through an exact prefix filter, which finds all remaining edges between those components.
    """
    collisions = _find_bucket_collisions(nodes, banding)
    weights = stage_dataframe(
        collisions.groupBy("node").agg(F.sum("members").alias("weight"))
    )
    set_schema = "node bigint, size bigint, parity array<bigint>, shingles binary"
    requests = _route_to_blocks(weights, "node")
    sets = stage_dataframe(
        blocks.visit(partial(_build_full_sets, banding), set_schema, requests)
    )

    # Use the member with the most collisions as the pivot: it is closest to the original document.
    pivot = expr("max(struct(weight, node)).node AS b")
    pivots = stage_dataframe(collisions.join(weights, "node").groupBy("key").agg(pivot))
    pairs = (
        lookup(collisions, pivots, "key").selectExpr("node AS a", "b").filter("a != b")
    )
    candidates = _join_sets_to_pairs(
        stage_dataframe(pairs.distinct()), sets, "size", "parity"
    )
    edges, num_edges = stage_with_aggregate(
        _verify_candidate_pairs(
            candidates.filter(_passes_overlap_bound(banding)), sets, banding
        )
    )
    labels = stage_dataframe(connected_components(edges, num_edges))

    members = _join_component_labels(collisions.filter("members > 2"), labels)
    bucket_status = members.groupBy("key").agg(
        expr("min(component) < max(component) AS divided")
    )
    unresolved_nodes = lookup(
        collisions, stage_dataframe(bucket_status.filter("divided")), "key"
    ).select("node")
    unresolved_sets = _join_component_labels(unresolved_nodes.distinct(), labels).join(
        sets.hint("merge"), "node"
    )
    new_edges, num_new_edges = stage_with_aggregate(
        _verify_candidate_pairs(
            _generate_prefix_candidates(unresolved_sets, banding), sets, banding
        )
    )
    release_checkpoints(collisions, sets, pivots)
    return (
        connected_components(edges.union(new_edges), num_edges + num_new_edges)
        if num_new_edges
        else labels
    )


def _find_bucket_collisions(nodes: DataFrame, banding: LSHConfig) -> DataFrame:
    """Return ``(key, node)`` rows for buckets with multiple nodes, with the count in ``members``."""
    m = banding.half_keys
    offset = f"table DIV {m * m} * {2 * m}"
    left = f"{offset} + table DIV {m} % {m}"
    right = f"{offset} + {m} + table % {m}"
    keys = nodes.selectExpr(
        "*", f"explode(sequence(0, {banding.tensors * m * m - 1})) AS table"
    )
    keys = keys.selectExpr(
        "node", f"xxhash64(table, halves[int({left})], halves[int({right})]) AS key"
    )
    bucket_sizes = keys.groupBy("key").agg(count("*").alias("members"))
    return stage_dataframe(
        lookup(keys, stage_dataframe(bucket_sizes.filter("members > 1")), "key")
    )


def _generate_prefix_candidates(sets: DataFrame, banding: LSHConfig) -> DataFrame:
    """Generate candidate pairs covering every cross-component edge in ``sets`` by prefix filtering.

    With shingles sorted by ascending frequency, matching sets must share one early enough for the
    remaining shingles to meet the threshold. Frequencies count each component once, so shingles
    shared only within a component sort first, while boilerplate common to all sorts last and
    generates no pairs.
    """
    blocks = write_blocks(sets.sortWithinPartitions("component"), by="shingles")
    counts, _ = blocks.census(_shingles_per_component)
    prefix_schema = (
        "shingle bigint, node bigint, component bigint, size bigint, rest bigint"
    )
    prefixes = stage_dataframe(
        blocks.visit(partial(_extract_prefixes, banding.percent), prefix_schema, counts)
    )
    release_checkpoints(blocks.table, counts)

    # At least one side of each pair is outside the largest component containing that shingle.
    shared_shingles = stage_dataframe(
        prefixes.groupBy("shingle", "component")
        .agg(count("*").alias("count"), F.min("size").alias("size"))
        .groupBy("shingle")
        .agg(
            expr("max(struct(count, component)).component AS largest"),
            F.min("size").alias("smallest"),
            count("*").alias("components"),
        )
        .filter("components > 1")
    )
    postings = stage_dataframe(
        lookup(prefixes, shared_shingles, "shingle")
        .filter(_meets_jaccard_threshold("rest", "size + smallest", banding))
        .join(sets.select("node", "parity"), "node")
    )
    columns = ("component", "size", "rest", "parity")
    a, b = (
        postings.filter(predicate).selectExpr(
            "shingle",
            f"node AS {side}",
            *(f"{name} AS {side}_{name}" for name in columns),
        )
        for side, predicate in (("a", "component != largest"), ("b", "true"))
    )
    return (
        lookup(b, a, "shingle")
        .filter("a_component != b_component")
        .filter(
            _meets_jaccard_threshold(
                "least(a_rest, b_rest)", "a_size + b_size", banding
            )
        )
        .filter(_passes_overlap_bound(banding))
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, banding: LSHConfig
) -> DataFrame:
    """Return the pairs ``(a, b)`` whose full shingle sets meet the Jaccard threshold."""
    joined = _join_sets_to_pairs(
        stage_dataframe(pairs.select("a", "b")), sets, "size", "shingles"
    )
    overlap_udf = arrow_udf(
        lambda left, right: intersection_sizes(left, right), "bigint"
    )
    overlaps = joined.withColumn("overlap", overlap_udf("a_shingles", "b_shingles"))
    return overlaps.filter(
        _meets_jaccard_threshold("overlap", "a_size + b_size", banding)
    ).select("a", "b")


def _meets_jaccard_threshold(overlap: str, size_sum: str, banding: LSHConfig) -> str:
    return f"100 * {overlap} >= {banding.percent} * ({size_sum} - {overlap})"


def _passes_overlap_bound(banding: LSHConfig) -> str:
    """Build a SQL predicate that prunes candidate pairs with no false negatives.

    Set sizes and parity bitmaps give an upper bound on the overlap.
    """
    min_distance = " + ".join(
        f"bit_count(a_parity[{i}] ^ b_parity[{i}])" for i in range(PARITY_WORDS)
    )
    min_distance = f"greatest({min_distance}, abs(a_size - b_size))"
    return f"{100 + banding.percent} * {min_distance} <= {100 - banding.percent} * (a_size + b_size)"


def _join_sets_to_pairs(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    joined = pairs
    for side in "ab":
        aliased_cols = (f"{name} AS {side}_{name}" for name in columns)
        side_sets = sets.selectExpr(f"node AS {side}", *aliased_cols)
        joined = lookup(joined, side_sets, side, keys_like=pairs, may_broadcast=False)
    return joined


def _join_component_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = df.join(labels, "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _route_to_blocks(df: DataFrame, row_number_col: str) -> DataFrame:
    """Split global row numbers into a block ``address`` and an offset in that block (``place``)."""
    stride = 1 << ROW_BITS
    return df.selectExpr(
        f"{row_number_col} DIV {stride} AS address",
        f"{row_number_col} % {stride} AS place",
    )


def _get_requested_rows(block: Block) -> Columns:
    rows = block.rows.take(np.sort(block.mail["place"].to_numpy()))
    return dict(zip(rows.schema.names, rows.columns))


def _compute_sketches(banding: LSHConfig, block: Block) -> Columns:
    sets = build_shingle_sets(block.rows["text"], banding.shingle_words)
    half_keys = sets.half_keys(
        2 * banding.tensors * banding.half_keys, banding.minhashes
    )
    return {
        "row": block.row_numbers(),
        "doc_id": block.rows["doc_id"],
        "size": np.diff(sets.offsets),
        "digest": sets.digests(),
        "halves": _matrix_to_list_array(half_keys.view(np.int64)),
    }


def _build_full_sets(banding: LSHConfig, block: Block) -> Columns:
    row_indices = block.mail["place"].to_numpy()
    sets = build_shingle_sets(
        block.rows["text"].take(row_indices), banding.shingle_words
    )
    return {
        "node": block.row_numbers()[row_indices],
        "size": np.diff(sets.offsets),
        "parity": _matrix_to_list_array(sets.parities()),
        "shingles": to_binary_array(*sets),
    }


def _shingles_per_component(block: Block) -> np.ndarray:
    sets = deserialise_sets(block.rows["shingles"])
    order = np.argsort(sets.values, kind="stable")
    components = block.rows["component"].to_numpy()[
        offsets_to_segment_ids(sets.offsets)
    ]
    return sets.values[order[run_start_mask(sets.values[order], components[order])]]


def _extract_prefixes(percent: int, block: Block) -> Columns:
    """Return the non-unique shingles that could be the first one shared by a matching pair.

    ``rest`` is the length of the set's suffix starting at that shingle.
    """
    sets = deserialise_sets(block.rows["shingles"])
    sizes = np.diff(sets.offsets)
    counts = block.counts(sets.values)
    num_repeated = np.diff(lengths_to_offsets(counts > 1)[sets.offsets])
    prefix_lengths = np.maximum(num_repeated + (-sizes * percent // 100) + 1, 0)
    set_ids = offsets_to_segment_ids(sets.offsets)
    candidates = np.flatnonzero((counts > 1) & (prefix_lengths > 0)[set_ids])
    candidates = candidates[
        np.lexsort((sets.values[candidates], counts[candidates], set_ids[candidates]))
    ]
    offsets = lengths_to_offsets(num_repeated * (prefix_lengths > 0))
    prefix_indices = concat_ranges(offsets[:-1], prefix_lengths)
    set_ids = set_ids[candidates[prefix_indices]]
    return {
        "shingle": sets.values[candidates[prefix_indices]].view(np.int64),
        "node": block.rows["node"].take(set_ids),
        "component": block.rows["component"].take(set_ids),
        "size": sizes[set_ids],
        "rest": offsets[set_ids + 1] - prefix_indices,
    }


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())
