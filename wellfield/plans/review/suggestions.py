"""Train classifiers on rows with valid labels and suggest values for the remaining rows."""

from __future__ import annotations

import logging

from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wellfield.functions import wkb
from wellfield.functions.geometry import perimeter, signed_area
from wellfield.functions.text import is_one_of, literal
from wellfield.model import DECISION, DOCUMENT_KINDS
from wellfield.operators.learning import classify, dataset_split_sql
from wellfield.plans.migration.features import (
    IS_CURRENT,
    IS_SITE,
    TYPE_MAPPING,
    model_type_sql,
)
from wellfield.sources.scratch import checkpoint
from wellfield.sources.store import Store
from wellfield.sources.tables import Source, open_tables

log = logging.getLogger(__name__)

TERM_BUCKETS = 1 << 16


def predict_zone_type(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Predict S1, S2 or S3 for each legacy zone from its geometry, to help resolve unmapped codes.

    Zones get larger away from the catchment, so member polygon size is the best predictor of type.
    """
    zones = open_tables(spark, source)["legacy_zone"]
    is_mapped = is_one_of("trim(zone)", TYPE_MAPPING["legacy_zone"])
    label_sql = f"if({is_mapped}, {model_type_sql('legacy_zone')}, NULL)"
    max_ring_area = f"array_max(transform(rings, ring -> abs({signed_area('ring')})))"
    zone_metrics = checkpoint(
        zones.filter(f"{IS_CURRENT} AND ({IS_SITE}) IS NOT TRUE")
        .withColumn("decoded", wkb.decode("wkb_geometry"))
        .filter("decoded.state = 'present'")
        .selectExpr("*", "decoded.members", "flatten(decoded.polygons) AS rings")
        .selectExpr(
            "ogc_fid",
            f"{label_sql} AS known_typ",
            f"array(log1p({max_ring_area}), log1p({perimeter('rings')} / members)) AS measures",
        )
    )
    dataset = zone_metrics.withColumn("features", array_to_vector("measures"))
    return _write_suggestions(
        dataset, target, "ogc_fid", "typ", "gaussian", fallback="S1"
    )


def predict_document_kind(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Predict the kind of each document from the tokens in its official title.

    A title names its own kind before the documents that it mentions ("plan to the regulation"), so
    each token is prefixed with its position.
    """
    documents = open_tables(spark, source)["legal_document"].filter(
        "offiziellertitel IS NOT NULL"
    )
    token_pattern = literal(r"[\p{L}\p{M}]+")
    tokens = f"regexp_extract_all(lower(offiziellertitel), {token_pattern}, 0)"
    dataset = documents.selectExpr(
        "t_id",
        f"if({is_one_of('titel', DOCUMENT_KINDS)}, titel, NULL) AS known_kind",
        f"transform({tokens}, (word, place) -> concat(least(place, 3), word)) AS terms",
    )
    hashing_tf = HashingTF(numFeatures=TERM_BUCKETS, binary=True)
    dataset = (
        hashing_tf.setInputCol("terms").setOutputCol("features").transform(dataset)
    )
    return _write_suggestions(
        dataset, target, "t_id", "kind", "multinomial", fallback=DECISION
    )


def _write_suggestions(
    dataset: DataFrame,
    target: str | None,
    key: str,
    attribute: str,
    model_type: str,
    fallback: str,
) -> DataFrame:
    """Write the predictions, then record their test accuracy in the store metadata and the log."""
    label = f"known_{attribute}"
    prediction = f"predicted_{attribute}"
    table = f"suggested_{attribute}"
    dataset = dataset.withColumn("split", expr(dataset_split_sql(label, key)))
    suggestions = classify(dataset, label, model_type, fallback).selectExpr(
        key, label, "split", f"predicted AS {prediction}", "confidence"
    )
    with Store(dataset.sparkSession, target).transaction() as txn:
        txn.replace(table, suggestions)
        test_df = txn[table].filter("split = 'test'")
        test_count, accuracy = test_df.selectExpr(
            "count(*)", f"avg(int({label} = {prediction}))"
        ).first()
        txn.notes[table] = {"test_rows": test_count, "accuracy": accuracy}
    log.info("%s: accuracy %s on %d held-out rows", table, accuracy, test_count)
    return txn[table]
