"""Tests for stratified sampling, label prediction and outlier detection."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from tests.support import expected
from tests.support.dataset import Dataset, assert_rows_equal
from tests.support.made_up import rectangle
from wellfield.model import DOCUMENT_KINDS
from wellfield.plans.review.suggestions import predict_document_kind, predict_zone_type
from wellfield.plans.review.zones import sample_zones_for_review, find_shape_outliers
from wellfield.sources.store import Store
from wellfield.sources.tables import open_tables


def test_sample_has_the_exact_size_in_every_stratum(spark, data):
    stratum_sizes = Counter(zone.typ for zone in data["protection_zone"])
    sampled = sample_zones_for_review(spark, data.folder).collect()
    expected_sizes = {
        typ: min(n, max(10, math.ceil(n / 100))) for typ, n in stratum_sizes.items()
    }
    assert (
        Counter(row.typ for row in set(sampled))
        == Counter(row.typ for row in sampled)
        == expected_sizes
    )
    zones = {
        (z.t_id, z.typ, z.bemerkungen, stratum_sizes[z.typ])
        for z in data["protection_zone"]
    }
    assert set(sampled) <= zones


def test_sample_is_uniform_and_depends_only_on_the_seed(spark):
    zones_df = spark.range(50_001).selectExpr(
        "id AS t_id", "'S1' AS typ", "'' AS bemerkungen"
    )

    def get_sampled_ids(df, seed):
        return {
            row.t_id
            for row in sample_zones_for_review(
                spark, {"protection_zone": df}, seed
            ).collect()
        }

    sampled_ids = get_sampled_ids(zones_df, 1)
    assert len(sampled_ids) == 501
    assert 200 < sum(key < 25_000 for key in sampled_ids) < 300
    assert (
        get_sampled_ids(zones_df.repartition(5), 1)
        == sampled_ids
        != get_sampled_ids(zones_df, 2)
    )


def build_labelled_row(key: int, label: str | None) -> tuple:
    return key, label, "apply" if label is None else "train" if key % 5 else "test"


def test_predicts_type_for_every_zone_with_geometry(spark, data):
    result = predict_zone_type(spark, data.folder).collect()
    rows = [
        build_labelled_row(
            row.ogc_fid,
            expected.TYPE_MAPPINGS["legacy_zone"].get((row.zone or "").strip(" ")),
        )
        for row in data["legacy_zone"]
        if row.archive == 0 and row.zone != "SARE" and expected.parse_polygons(row)
    ]
    assert_rows_equal([row[:3] for row in result], rows)
    assert {row.predicted_typ for row in result} <= {"S1", "S2", "S3"}
    assert all(0 <= row.confidence <= 1 for row in result)


def test_predicts_kind_for_every_document_with_a_title(spark, data):
    result = predict_document_kind(spark, data.folder).collect()
    rows = [
        build_labelled_row(row.t_id, row.titel if row.titel in DOCUMENT_KINDS else None)
        for row in data["legal_document"]
        if row.offiziellertitel is not None
    ]
    assert_rows_equal([row[:3] for row in result], rows)
    assert all(
        row.predicted_kind in DOCUMENT_KINDS and 0 <= row.confidence <= 1
        for row in result
    )


@pytest.mark.parametrize(
    ("job", "table", "harmless_changes", "least_accuracy"),
    [
        (
            predict_zone_type,
            "legacy_zone",
            {"zone": "if(ogc_fid % 5 = 0 AND zone = 'GZ1', 'GZ3', zone)"},
            0.75,
        ),
        (
            predict_document_kind,
            "legal_document",
            {
                "titel": "if(t_id % 5 = 0, 'Schutzzonenplan', titel)",
                "offiziellertitel": "translate(offiziellertitel, 'aelnPR', 'AELNpr')",
            },
            0.7,
        ),
    ],
)
def test_predictions_are_accurate_on_held_out_rows(
    spark, sample, target, job, table, harmless_changes, least_accuracy
):
    result = job(spark, sample.folder, target).collect()
    correct = [row[1] == row[3] for row in result if row.split == "test"]
    (metrics,) = Store(spark, target).snapshot().notes.values()
    assert metrics == {
        "test_rows": len(correct),
        "accuracy": pytest.approx(sum(correct) / len(correct)),
    }
    assert metrics["accuracy"] >= least_accuracy

    changes = {column: expr(value) for column, value in harmless_changes.items()}
    rerun_df = job(
        spark, {table: open_tables(spark, sample.folder)[table].withColumns(changes)}
    )
    assert {row[0]: row[3] for row in rerun_df.collect()} == {
        row[0]: row[3] for row in result
    }


def test_injected_outliers_are_detected_with_reasons(spark, tmp_path):
    sizes = {key: ("S1", 10 + key % 9, 12 + key % 5) for key in range(60)}
    sizes |= {key: ("S3", 500 + 5 * key, 600) for key in range(60, 100)}
    sizes |= {100: ("S1", 700, 600), 101: ("S1", 400, 0.5), 102: ("S3", 12, 12)}
    zones = [
        {"t_id": key, "typ": typ, "geometrie": [rectangle(0, 0, width, height)]}
        for key, (typ, width, height) in sizes.items()
    ]
    source = Dataset.write(tmp_path, {"protection_zone": zones}).folder
    ranked = sorted(find_shape_outliers(spark, source).collect())
    assert {row.t_id: row.reason for row in ranked} == {
        100: "large",
        101: "ragged",
        102: "small",
    }


def test_outliers_are_ranked_by_descending_score(spark, data):
    ranked = sorted(find_shape_outliers(spark, data.folder).collect())
    assert [row.place for row in ranked] == list(range(1, len(ranked) + 1))
    scores = [row.score for row in ranked]
    assert scores == sorted(scores, reverse=True)
    assert all(3.5 < score < math.inf for score in scores)
