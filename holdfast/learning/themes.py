"""Discover call themes by clustering normalized summary embeddings."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from holdfast.functions.expressions import case_when, literal, lookup, named
from holdfast.functions.vectors import DIMENSIONS, mean_vector, squared_distance
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import create_small_table

CENTROID_COLUMNS = {"theme": "int", "calls": "bigint", "centre": "array<double>"}


def cluster_themes(
    calls: DataFrame, num_themes: int = 10, seed: int = 7, dimensions: int = DIMENSIONS
) -> tuple[DataFrame, DataFrame]:
    """Run k-means on ``build_call_vectors`` output and return theme assignments and centroids.

    Themes are numbered from 0 in descending order of size. Each centroid is the exact mean of its
    cluster, and each assignment includes the call's ``squared_distance`` to that centroid.
    """
    calls = materialize(calls)
    if calls.isEmpty():
        clustered = calls.selectExpr("*", "0 AS cluster")
    else:
        features_df = calls.withColumn("features", array_to_vector("unit"))
        kmeans = KMeans(
            k=num_themes, maxIter=40, tol=1e-3, seed=seed, predictionCol="cluster"
        )
        clustered = kmeans.fit(features_df).transform(features_df)

    aggregations = {"calls": "count(*)", "centre": mean_vector("unit", dimensions)}
    clusters = clustered.groupBy("cluster").agg(*named(aggregations)).collect()
    clusters.sort(key=lambda row: (-row.calls, row.cluster))
    theme_expr = lookup(
        "cluster", {row.cluster: theme for theme, row in enumerate(clusters)}
    )
    centroid_expr = case_when(
        (f"cluster = {row.cluster}", literal(row.centre)) for row in clusters
    )

    assignments = clustered.selectExpr(
        "*",
        f"CAST({theme_expr} AS int) AS theme",
        f"CAST({centroid_expr} AS array<double>) AS centre",
    ).selectExpr(
        "interaction_id",
        "party_id",
        "theme",
        f"{squared_distance('unit', 'centre', dimensions)} AS squared_distance",
    )
    centroids = [{**row.asDict(), "theme": theme} for theme, row in enumerate(clusters)]
    return assignments, create_small_table(
        calls.sparkSession, centroids, CENTROID_COLUMNS
    )


def assign_themes(
    calls: DataFrame, centroids: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Assign new calls from ``build_call_vectors`` to the nearest existing theme centroid."""
    centroid_array = centroids.agg(expr("collect_list(struct(theme, centre))")).scalar()
    distance = squared_distance("unit", "c.centre", dimensions)
    nearest = f"array_min(transform(known, c -> struct({distance} AS squared_distance, c.theme)))"
    return (
        calls.withColumn("known", centroid_array)
        .selectExpr("interaction_id", "party_id", f"{nearest} AS nearest")
        .select(
            "interaction_id", "party_id", "nearest.theme", "nearest.squared_distance"
        )
    )
