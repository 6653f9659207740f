"""Tests for document jobs whose results cannot be expressed in SQL."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.support import exact, expected
from tests.support.dataset import Dataset, assert_rows_equal
from wellfield.model import conform_to_schema
from wellfield.operators import lookup
from wellfield.plans.documents import decisions, hints
from wellfield.plans.documents.decisions import (
    export_documents_by_decision,
    group_zones_into_dossiers,
)
from wellfield.plans.documents.statistics import approx_link_cardinalities
from wellfield.sources.store import Store


def test_export_files_are_sorted_by_decision_and_title(
    spark, data, target, like_a_cluster
):
    export_documents_by_decision(spark, data.folder, target)
    (folder,) = Store(spark, target).snapshot().locations("decision_document")
    sort_keys = [
        (row["rrb_nr"], row["titel"] is None, row["titel"])
        for part_file in sorted(Path(urlparse(folder).path).glob("part-*"))
        for row in pq.read_table(part_file).to_pylist()
    ]
    assert sort_keys == sorted(sort_keys)


def test_dossiers_are_connected_components_of_zones_and_provisions(spark, data):
    zones = [("protection_zone", zone.t_id) for zone in data["protection_zone"]]
    edges = [
        (zone, ("document", document.t_id))
        for zone in zones
        for document in expected.linked_documents(data)[zone]
        if document.art == "Rechtsvorschrift"
    ]
    dossiers = exact.components(zones + [document for _, document in edges], edges)
    expected_rows = []
    for zone in zones:
        zone_ids = [key for node_type, key in dossiers[zone] if node_type != "document"]
        expected_rows.append(
            (zone[1], min(zone_ids), len(zone_ids), len(dossiers[zone]) - len(zone_ids))
        )
    assert_rows_equal(group_zones_into_dossiers(spark, data.folder), expected_rows)


def test_links_to_missing_zone_do_not_merge_dossiers(spark, tmp_path):
    links = [(10, 1), (10, 2), (11, 1), (11, 3)]
    tables = {
        "protection_zone": [{"t_id": 2}, {"t_id": 3}],
        "legal_document": [
            {"t_id": key, "art": "Rechtsvorschrift"} for key in (10, 11)
        ],
        "zone_document": [
            {"t_id": key, "rechtsvorschrift": document_id, "zone_id": zone_id}
            for key, (document_id, zone_id) in enumerate(links)
        ],
    }
    dossiers_df = group_zones_into_dossiers(
        spark, Dataset.write(tmp_path, tables).folder
    )
    assert_rows_equal(dossiers_df, [(2, 2, 1, 1), (3, 3, 1, 1)])


def test_approx_cardinalities_are_within_tolerance(spark, data):
    _, expected_rows = data.sql(
        """SELECT year(publiziertab), art, count(*),
                  count(DISTINCT zone_id), count(DISTINCT textimweb)
           FROM zone_document JOIN legal_document d ON d.t_id = rechtsvorschrift GROUP BY ALL"""
    )
    result = approx_link_cardinalities(spark, data.folder).collect()
    estimates = {row[:3]: row[3:] for row in result}
    assert estimates == {
        row[:3]: pytest.approx(row[3:], rel=0.03) for row in expected_rows
    }


def test_document_shared_by_all_decisions_does_not_skew_partitions(
    spark, monkeypatch, like_a_cluster
):
    joined_dfs = []
    zones_df = spark.range(1, 40_001).toDF("zone_id")

    def lookup_spy(*args, **kwargs):
        joined_dfs.append(lookup.lookup(*args, **kwargs))
        return joined_dfs[-1]

    monkeypatch.setattr(lookup, "ROWS_PER_PART", 1000)
    monkeypatch.setattr(decisions, "lookup", lookup_spy)
    title_expr = "if(id > 0, 'Regierungsratsbeschluss', NULL) AS titel"
    documents_df = spark.range(40_001).selectExpr(
        "id AS t_id", "id AS offiziellenr", title_expr
    )
    tables = {
        "legal_document": conform_to_schema(documents_df, "legal_document"),
        "zone_document": zones_df.selectExpr(
            "*", "explode(array(0, zone_id)) AS rechtsvorschrift"
        ),
    }
    assert export_documents_by_decision(spark, tables).count() == 80_000
    assert (
        joined_dfs[-1]
        .groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 20_000
    )


def test_document_impact_avoids_full_transitive_closure_of_chain(
    spark, tmp_path, monkeypatch
):
    original_closure = hints.transitive_closure
    closure_sizes = []

    def closure_spy(edges):
        paths_df = original_closure(edges)
        closure_sizes.append(paths_df.count())
        return paths_df

    monkeypatch.setattr(hints, "transitive_closure", closure_spy)
    monkeypatch.setattr(hints, "NODES_PER_PART", 7)
    # A chain that branches at node 40, merges at node 43 and then continues.
    edges = [(key, key + 1) for key in range(60) if key != 41] + [(40, 42), (41, 43)]
    links = [(3, 1), (20, 1), (20, 2), (41, 3), (42, 4), (50, 4), (55, 5)]
    tables = {
        "legal_document": [{"t_id": key} for key in range(61)],
        "protection_zone": [{"t_id": key} for key in range(1, 6)],
        "document_hint": [
            {"t_id": key, "ursprung": src, "hinweis": dst}
            for key, (src, dst) in enumerate(edges)
        ],
        "zone_document": [
            {"t_id": key, "rechtsvorschrift": document_id, "zone_id": zone_id}
            for key, (document_id, zone_id) in enumerate(links)
        ],
    }
    zone_counts = [0] * 3 + [1] * 17 + [2] * 21 + [3] * 2 + [4] * 12 + [5] * 6
    expected_rows = [
        (key, sum(link[0] == key for link in links), n, 0)
        for key, n in enumerate(zone_counts)
    ]
    assert_rows_equal(
        hints.document_impact(spark, Dataset.write(tmp_path, tables).folder),
        expected_rows,
    )
    assert closure_sizes == [5]
