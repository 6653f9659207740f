"""Tests for physical plan properties that run times on small inputs would not reveal."""

import re

from wellfield.operators.numbering import number_rows
from wellfield.plans.migration.features import decisions, features
from wellfield.plans.progress.completeness import document_completeness
from wellfield.plans.quality.structure import check_polygon_validity
from wellfield.plans.spatial.parishes import parish_object_pairs
from wellfield.sources.tables import open_tables


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def parse_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_decisions_push_down_filters_and_prune_geometry(spark, sample, capsys):
    sites_df = features(open_tables(spark, sample.folder), "protection_site")
    plan = get_query_plan(decisions(sites_df), capsys)
    assert "EqualTo(archive,0), EqualTo(zone,SARE)" in plan
    assert "wkb_geometry" not in plan


def test_completeness_prunes_geometry_and_attachment_columns(spark, sample, capsys):
    plan = get_query_plan(document_completeness(spark, sample.folder), capsys)
    assert not re.search(r"geometrie|dokument\b", plan)


def test_spatial_join_is_one_equi_join_without_a_broadcast(spark, sample, capsys):
    operators = parse_operators(
        get_query_plan(parish_object_pairs(spark, sample.folder), capsys)
    )
    assert [op for op in operators if re.search("Join|Product", op)] == [
        "SortMergeJoin"
    ]
    assert operators.count("Exchange") == 3


def test_filter_on_arrow_udf_evaluates_it_once(spark, sample, capsys):
    operators = parse_operators(
        get_query_plan(check_polygon_validity(spark, sample.folder), capsys)
    )
    assert operators.count("ArrowEvalPython") == 1
    assert "Exchange" not in operators


def test_partition_offsets_are_constant_folded(spark, capsys):
    numbered_df = number_rows(spark.range(100), "number").rows
    assert "from_json" not in get_query_plan(numbered_df, capsys)
