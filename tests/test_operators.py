"""Tests for row numbering, skewed joins and graph operators on multi-partition inputs."""

import random
from functools import partial
from itertools import pairwise
from threading import Barrier

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tests.support import exact
from tests.support.dataset import assert_rows_equal, group_by_key
from wellfield.model import BIGINT, struct
from wellfield.operators import components, reachability
from wellfield.operators import lookup as lookup_module
from wellfield.operators.components import connected_components
from wellfield.operators.frames import run_concurrently, create_literal_df
from wellfield.operators.lookup import lookup
from wellfield.operators.numbering import number_rows
from wellfield.operators.reachability import (
    find_chain_ends,
    find_cycles,
    transitive_closure,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def group_nodes_by_label(labels_df) -> set[frozenset]:
    rows_by_label = group_by_key(labels_df.collect(), lambda row: row[1])
    return {frozenset(row[0] for row in rows) for rows in rows_by_label.values()}


def create_edges_df(spark, edges):
    return create_literal_df(spark, edges, struct(origin=BIGINT, target=BIGINT))


def test_concurrent_actions_have_isolated_local_properties(spark):
    sc, barrier = spark.sparkContext, Barrier(2)

    def set_and_read_label(name):
        sc.setLocalProperty("label", name)
        barrier.wait(timeout=60)
        return sc.getLocalProperty("label")

    assert run_concurrently(
        {name: partial(set_and_read_label, name) for name in "ab"}
    ) == {"a": "a", "b": "b"}


def test_row_numbers_follow_sort_order_across_partitions(spark):
    numbered = number_rows(spark.range(5000).orderBy(desc("id")), "number")
    assert numbered.total == 5000
    assert_rows_equal(numbered.rows, [(key, 4999 - key) for key in range(5000)])


@pytest.fixture
def skewed(spark, monkeypatch):
    """Return a skewed DataFrame (50% key 0, 10% null keys) and a lookup table."""
    monkeypatch.setattr(lookup_module, "ROWS_PER_PART", 1000)
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 5 != 0 THEN id END AS key"
    return spark.range(120_000).selectExpr("id", key_expr), spark.range(
        0, 90_000, 3
    ).toDF("key")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(skewed, how):
    skewed_df = skewed[0]
    lookup_df = skewed[1].selectExpr("key", "key + 1 AS value")
    checksum_exprs = "count(*)", "bit_xor(xxhash64(*))"
    salted_df = lookup(skewed_df, lookup_df, "key", how)
    unsalted_df = skewed_df.join(lookup_df, "key", how)
    assert_rows_equal(
        salted_df.selectExpr(*checksum_exprs), unsalted_df.selectExpr(*checksum_exprs)
    )


def test_hot_key_is_distributed_across_partitions(skewed):
    joined_df = lookup(*skewed, "key", "left")
    partition_sizes = [
        row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_all_hot_keys_are_salted_regardless_of_count(spark, monkeypatch):
    monkeypatch.setattr(lookup_module, "ROWS_PER_PART", 500)
    df = spark.range(600_000).selectExpr("id % 200 AS key")
    assert lookup_module.find_hot_keys(df, ["key"]).filter("_parts > 1").count() == 200


def test_connected_components_on_chain_star_and_random_graphs(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 20)
    rng = random.Random(1)
    edges = [*pairwise(range(600)), *((leaf, -1) for leaf in range(1000, 1500))]
    edges += [
        (rng.randrange(2000, 2600), rng.randrange(2000, 2600)) for _ in range(330)
    ]
    labels_df = connected_components(
        create_literal_df(spark, edges, struct(a=BIGINT, b=BIGINT))
    )
    expected_components = exact.components(
        {node for edge in edges for node in edge}, edges
    )
    assert group_nodes_by_label(labels_df) == set(
        map(frozenset, expected_components.values())
    )


def test_transitive_closure_finds_shortest_paths(spark):
    cycle_with_shortcut = [*pairwise([*range(20), 0]), (0, 12), (3, 3)]
    hops = {(a, b): (b - a) % 20 for a in range(20) for b in range(20)}
    expected_rows = [
        (a, b, min(n, hops[a, 0] + 1 + hops[12, b]))
        for (a, b), n in hops.items()
        if a != b
    ]
    assert_rows_equal(
        transitive_closure(create_edges_df(spark, cycle_with_shortcut)), expected_rows
    )


def test_transitive_closure_avoids_join_explosion_on_branching_graph(
    spark, monkeypatch
):
    join_row_counts = []

    def lookup_spy(*args):
        join_row_counts.append(lookup(*args).count())
        return lookup(*args)

    monkeypatch.setattr(reachability, "lookup", lookup_spy)
    edges = [
        (node, (3 * node + step) % 243) for node in range(243) for step in range(3)
    ]
    assert transitive_closure(create_edges_df(spark, edges)).count() == 243 * 242
    assert sum(join_row_counts) <= 3 * 243 * 242


def test_chains_of_any_length_resolve_to_terminal_node(spark):
    expected_rows = [(node, 64, 64 - node) for node in range(64)] + [(-1, 64, 5)]
    assert_rows_equal(
        find_chain_ends(create_edges_df(spark, [*pairwise(range(65)), (-1, 60)])),
        expected_rows,
    )


def test_cycles_linked_in_one_direction_remain_separate_components(spark):
    cycles = [range(40), range(50, 52), range(60, 63), range(70, 71)]
    edges = [edge for cycle in cycles for edge in pairwise([*cycle, cycle[0]])]
    edges += [(5, 90), (90, 50), (51, 60), (62, 70), (70, 91), (92, 0), (7, 7)]
    assert group_nodes_by_label(find_cycles(create_edges_df(spark, edges))) == set(
        map(frozenset, cycles)
    )
