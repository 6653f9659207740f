"""Select zones for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, expr, percentile_approx

from wellfield.functions.geometry import is_present, perimeter, ring_area
from wellfield.functions.text import is_one_of
from wellfield.model import CODE_LISTS
from wellfield.operators.numbering import number_rows
from wellfield.operators.sampling import stratified_sample
from wellfield.sources.scratch import checkpoint
from wellfield.sources.tables import Source, open_tables

# One percent of each type, but at least ten zones.
SAMPLE_SIZE = "greatest(10, (stratum_size + 99) DIV 100)"

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349

# Log scale. Even in a low-variance type, a zone must differ by some percent to be an outlier.
MIN_SPREAD = 0.05


def sample_zones_for_review(
    spark: SparkSession, source: Source, seed: int = 1
) -> DataFrame:
    """Draw a reproducible sample of zones, stratified by type, for manual review of a migration."""
    zones = open_tables(spark, source)["protection_zone"].select(
        "t_id", "typ", "bemerkungen"
    )
    return stratified_sample(zones, "typ", "t_id", SAMPLE_SIZE, seed)


def find_shape_outliers(
    spark: SparkSession, source: Source, threshold: float = 3.5
) -> DataFrame:
    """Rank the zones that are unusually large, small or irregular for their type.

    Size is the area within the outer ring; compactness is that area over the area of a circle with
    the same perimeter. Both are converted to robust z-scores around the type's median, on a log
    scale. A zone is listed if its size deviates, or its compactness falls short, by more than
    ``threshold``. Types that are not in the code list form a single group.
    """
    zones = open_tables(spark, source)["protection_zone"].filter(
        is_present("geometrie")
    )
    outer_ring = "slice(geometrie, 1, 1)"
    zone_metrics = checkpoint(
        zones.selectExpr(
            "t_id",
            "typ",
            f"if({is_one_of('typ', CODE_LISTS['protection_zone', 'typ'])}, typ, '') AS peers",
            f"{ring_area(outer_ring)} AS area",
            f"{perimeter(outer_ring)} AS perimeter",
        )
    ).selectExpr(
        "*",
        "coalesce(try_divide(4 * pi() * area, pow(perimeter, 2)), 0) AS compactness",
    )
    log_metrics = {"size": "log1p(area)", "shape": "log(compactness + 1e-6)"}
    quartiles_by_type = zone_metrics.groupBy("peers").agg(
        *(
            percentile_approx(expr(v), [0.25, 0.5, 0.75]).alias(k)
            for k, v in log_metrics.items()
        )
    )
    z_scores = (
        f"({v} - {k}[1]) / greatest(({k}[2] - {k}[0]) / {NORMAL_IQR}, {MIN_SPREAD}D) "
        f"AS {k}_score"
        for k, v in log_metrics.items()
    )
    reason = """
        CASE WHEN -shape_score >= abs(size_score) THEN 'ragged'
             WHEN size_score > 0 THEN 'large'
             ELSE 'small' END"""
    outliers = (
        zone_metrics.join(broadcast(quartiles_by_type), "peers")
        .selectExpr("t_id", "typ", "area", "compactness", *z_scores)
        .selectExpr(
            "*",
            "greatest(abs(size_score), -shape_score) AS score",
            f"{reason} AS reason",
        )
        .filter(f"score > {threshold}")
    )
    ranked = number_rows(outliers.orderBy(desc("score"), "t_id"), "ahead").rows
    return ranked.selectExpr("ahead + 1 AS place", *outliers.columns)
