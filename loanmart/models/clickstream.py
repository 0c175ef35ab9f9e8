"""Customer segmentation and principal component analysis (PCA) on the twenty anonymous clickstream measures."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from loanmart.functions.numbers import sql_double
from loanmart.operators.moments import compute_pairwise_moments
from loanmart.schemas import MEASURES, Schema
from loanmart.sources.scratch import materialise, create_local_df
from loanmart.sources.tables import UnpartitionedTable

SEGMENT_MEANS_SCHEMA: Schema = {
    "segment": "INT",
    "customers": "BIGINT",
    **dict.fromkeys(MEASURES, "DOUBLE"),
}

_SEGMENTS_SCHEMA = {
    "customer_id": "STRING",
    "click_rows": "BIGINT",
    "segment": "INT",
    "distance": "DOUBLE",
}

_COMPONENTS_SCHEMA = {
    "component": "INT",
    "feature": "STRING",
    "loading": "DOUBLE",
    "variance": "DOUBLE",
    "variance_share": "DOUBLE",
}

# K-means has converged once at most this fraction of customers is closer to another segment's centroid.
_CONVERGENCE_TOLERANCE = 0.005
_MAX_REFINEMENT_ITERATIONS = 300

_CLUSTERS_PER_SEGMENT = 6
_CLUSTERING_PASSES = 4

Centroids = Sequence[Sequence[float]]


def build_customer_profiles(clickstream: DataFrame) -> DataFrame:
    """Materialize each customer's row count and mean measures, imputing nulls with the mean across customers."""
    means = [F.expr(f"avg({name}) AS {name}") for name in MEASURES]
    customers = clickstream.filter("customer_id IS NOT NULL").groupBy("customer_id")
    profiles = materialise(customers.agg(F.count("*").alias("click_rows"), *means))
    return profiles.fillna(
        {
            name: mean or 0.0
            for name, mean in profiles.agg(*means).first().asDict().items()
        }
    )


def _squared_distances(centroids: Centroids) -> Column:
    """Return an array column of squared Euclidean distances to each centroid."""
    distances = (
        " + ".join(
            f"pow({name} - {sql_double(value)}, 2D)"
            for name, value in zip(MEASURES, centroid, strict=True)
        )
        for centroid in centroids
    )
    return F.array(*map(F.expr, distances))


def _with_nearest_centroid(
    profiles: DataFrame, centroids: Centroids, output_col: str
) -> DataFrame:
    """Add the squared ``distances`` to the centroids, and the nearest centroid's index as ``output_col``."""
    nearest = F.array_position("distances", F.array_min("distances")).cast("int") - 1
    return profiles.withColumn("distances", _squared_distances(centroids)).withColumn(
        output_col, nearest
    )


def _init_centroids(profiles: DataFrame, num_segments: int) -> Centroids:
    """Choose initial centroids by over-clustering with k-means, then merging to ``num_segments`` by Ward linkage.

    With a k as small as five, k-means often splits one natural cluster and merges two others.
    """
    vectors = profiles.select(array_to_vector(F.array(*MEASURES)).alias("features"))
    model = KMeans(
        k=_CLUSTERS_PER_SEGMENT * num_segments, maxIter=_CLUSTERING_PASSES, seed=0
    ).fit(vectors)
    candidates = zip(model.summary.clusterSizes, model.clusterCenters(), strict=False)
    clusters = [(size, centroid) for size, centroid in candidates if size]

    def compute_ward_cost(pair: tuple[int, int]) -> float:
        (size, centroid), (other_size, other_centroid) = (
            clusters[index] for index in pair
        )
        return (
            size
            * other_size
            / (size + other_size)
            * np.sum((centroid - other_centroid) ** 2)
        )

    while len(clusters) > num_segments:
        first, second = min(
            combinations(range(len(clusters)), 2), key=compute_ward_cost
        )
        sizes, centroids = zip(clusters.pop(second), clusters[first], strict=True)
        clusters[first] = sum(sizes), np.average(centroids, axis=0, weights=sizes)
    return [centroid.tolist() for _, centroid in clusters]


def _run_kmeans(profiles: DataFrame, num_segments: int) -> tuple[DataFrame, list[Row]]:
    """Run Lloyd's algorithm until no segment is empty and the assignments converge within tolerance.

    Returns the customers with their ``segment`` and squared ``distances`` to the centroids, and the segment means.
    """
    centroids = _init_centroids(profiles, num_segments)
    for _ in range(_MAX_REFINEMENT_ITERATIONS):
        assigned = _with_nearest_centroid(profiles, centroids, "segment")
        means = sorted(
            assigned.groupBy("segment")
            .agg(F.count("*"), *map(F.avg, MEASURES))
            .collect()
        )
        centroids = [centroid for _segment, _customers, *centroid in means]
        if len(centroids) < num_segments:
            farthest = (
                assigned.orderBy(F.array_min("distances").desc(), *MEASURES)
                .select(*MEASURES)
                .first()
            )
            centroids.append(list(farthest))
            continue
        with_distances = _with_nearest_centroid(assigned, centroids, "nearest")
        if (
            with_distances.selectExpr("avg(int(nearest <> segment))").first()[0]
            <= _CONVERGENCE_TOLERANCE
        ):
            return with_distances, means
    raise RuntimeError(
        f"The segments did not settle within {_MAX_REFINEMENT_ITERATIONS} passes"
    )


def segment_customers(
    profiles: DataFrame, num_segments: int, means_table: UnpartitionedTable
) -> DataFrame:
    """Cluster the output of :func:`build_customer_profiles` with k-means and store the segment means.

    Returns each customer's segment and distance to its centroid.
    """
    spark = profiles.sparkSession
    if effective_k := profiles.select(*MEASURES).distinct().limit(num_segments).count():
        assigned, means = _run_kmeans(profiles, effective_k)
        customers = assigned.withColumn(
            "distance", F.sqrt(F.get("distances", "segment"))
        ).select(*_SEGMENTS_SCHEMA)
    else:
        customers = create_local_df(spark, [], _SEGMENTS_SCHEMA)
        means = []
    means_table.replace(create_local_df(spark, means, SEGMENT_MEANS_SCHEMA).coalesce(1))
    return customers


def principal_components(clickstream: DataFrame, num_components: int) -> DataFrame:
    """Return the leading eigenvectors of the covariance matrix, computed over rows with no missing measures.

    Each is oriented so that its largest-magnitude loading is positive. The result is empty if the total variance is zero.
    """
    covariance = np.zeros((len(MEASURES), len(MEASURES)))
    for pair in (
        compute_pairwise_moments(clickstream, MEASURES, complete_rows=True)
        .filter("n > 1")
        .collect()
    ):
        covariance[pair.a, pair.b] = covariance[pair.b, pair.a] = pair.ab / (pair.n - 1)
    rows = []
    if total_variance := float(np.trace(covariance)):
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        for component in range(1, num_components + 1):
            variance, vector = (
                max(float(eigenvalues[-component]), 0.0),
                eigenvectors[:, -component],
            )
            sign = np.sign(vector[np.abs(vector).round(12).argmax()])
            loadings = zip(MEASURES, (sign * vector).tolist(), strict=True)
            rows += [
                (component, name, loading, variance, variance / total_variance)
                for name, loading in loadings
            ]
    return create_local_df(clickstream.sparkSession, rows, _COMPONENTS_SCHEMA)
