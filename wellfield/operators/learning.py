"""Classification and clustering with Spark MLlib, safe for tiny and empty inputs."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_max, collect_set, expr, lit, nanvl

from wellfield.functions.text import literal

# Every fifth labelled row is held out to measure accuracy.
HOLDOUT_MODULUS = 5

# Centres have converged once an update would cut the squared error by at most this fraction.
CONVERGENCE_TOLERANCE = 0.005


def dataset_split_sql(label: str, key: str) -> str:
    """Return SQL for a row's split: ``apply`` if unlabelled, else ``test`` or ``train`` by key."""
    return f"""
        CASE WHEN {label} IS NULL THEN 'apply'
             WHEN {key} % {HOLDOUT_MODULUS} = 0 THEN 'test'
             ELSE 'train' END"""


def classify(df: DataFrame, label: str, model_type: str, fallback: str) -> DataFrame:
    """Fit Naive Bayes on the train split and add ``predicted`` and ``confidence`` to all rows.

    Training aggregates the vector column ``features`` in one pass. With fewer than two training
    classes, every row gets the only class, or ``fallback`` if there is none, with confidence 0.
    """
    train_df = df.filter("split = 'train'")
    classes = sorted(train_df.agg(collect_set(label)).first()[0])
    if len(classes) < 2:
        default_class = literal((classes or [fallback])[0])
        return df.selectExpr("*", f"{default_class} AS predicted", "0D AS confidence")
    class_names = f"array({', '.join(map(literal, classes))})"
    indexed_df = train_df.selectExpr(
        "features", f"array_position({class_names}, {label}) - 1 AS label"
    )
    scored_df = NaiveBayes(modelType=model_type).fit(indexed_df).transform(df)
    return scored_df.select(
        *df.columns,
        expr(f"{class_names}[int(prediction)] AS predicted"),
        nanvl(array_max(vector_to_array("probability")), lit(0.0)).alias("confidence"),
    )


def k_means(points: DataFrame, k: int, seed: int) -> DataFrame:
    """Cluster points by ``x`` and ``y``, assigning each to the nearest of at most ``k`` centres.

    Adds ``cluster``, ``centre_x`` and ``centre_y``. ``points`` is scanned many times.
    """
    centres = [(0.0, 0.0)]
    if not points.isEmpty():
        vectors = points.select(array_to_vector(array("x", "y")).alias("features"))
        model = KMeans(k=k, seed=seed, maxIter=15).fit(vectors)
        centres = _refine_centres(
            points, [tuple(centre.tolist()) for centre in model.clusterCenters()]
        )
    return _assign_clusters(points, centres).drop("squared")


def _assign_clusters(
    points: DataFrame, centres: list[tuple[float, float]]
) -> DataFrame:
    candidates = ", ".join(
        f"""struct(pow(x - ({x!r}D), 2) + pow(y - ({y!r}D), 2) AS squared,
                   {index} AS cluster, {x!r}D AS centre_x, {y!r}D AS centre_y)"""
        for index, (x, y) in enumerate(sorted(centres))
    )
    return points.selectExpr("*", f"inline(array(array_min(array({candidates}))))")


def _refine_centres(
    points: DataFrame, centres: list[tuple[float, float]]
) -> list[tuple[float, float]]:
    """Run Lloyd's algorithm to convergence, since MLlib stops at a fixed iteration limit."""
    while True:
        clusters = (
            _assign_clusters(points, centres)
            .groupBy("centre_x", "centre_y")
            .agg(
                expr("avg(x - centre_x) AS dx"),
                expr("avg(y - centre_y) AS dy"),
                expr("count(*) AS members"),
                expr("sum(squared) AS cost"),
            )
            .collect()
        )
        cost_reduction = sum(row.members * (row.dx**2 + row.dy**2) for row in clusters)
        new_centres = [
            (row.centre_x + row.dx, row.centre_y + row.dy) for row in clusters
        ]
        if cost_reduction <= CONVERGENCE_TOLERANCE * sum(
            row.cost for row in clusters
        ) or set(new_centres) <= set(centres):
            return centres
        centres = new_centres
