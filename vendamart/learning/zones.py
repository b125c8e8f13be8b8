"""Cluster customer locations into delivery zones with k-means, treating coordinates as planar."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendamart.runtime import materialize, materialize_with_metrics, map_concurrently

NUM_RESTARTS = 3
MAX_ATTEMPTS = 10
CONVERGENCE_TOLERANCE_DEGREES = 0.005


def assign_delivery_zones(dim_customer: DataFrame, num_zones: int = 12) -> DataFrame:
    """Assign each zip prefix with geolocated customers to the nearest of `num_zones` centroids.

    Customers are counted per prefix first, and the clustering runs on those weighted points.
    """
    zip_prefixes = materialize(
        dim_customer.selectExpr(
            "customer_zip_code_prefix AS zip_code_prefix",
            "customer_latitude AS latitude",
            "customer_longitude AS longitude",
        )
        .dropna()
        .groupBy("zip_code_prefix", "latitude", "longitude")
        .agg(F.count("*").alias("customers"))
    )
    points, metrics = materialize_with_metrics(
        zip_prefixes.groupBy("latitude", "longitude").agg(
            F.sum("customers").alias("weight")
        )
    )
    candidates_sql = ", ".join(
        f"named_struct('gap', pow(latitude - {lat!r}D, 2) + pow(longitude - {lng!r}D, 2),"
        f" 'zone', {zone}, 'centre_latitude', {lat!r}D, 'centre_longitude', {lng!r}D)"
        for zone, (lat, lng) in enumerate(
            sorted(_fit_centroids(points, metrics["rows"], num_zones))
        )
    )
    assignments = zip_prefixes.withColumn(
        "nearest", F.expr(f"array_min(array({candidates_sql}))")
    )
    return assignments.select(*zip_prefixes.columns, "nearest.*").drop("gap")


def _fit_centroids(
    points: DataFrame, point_count: int, num_zones: int
) -> list[tuple[float, float]]:
    coords = F.expr("array(double(latitude), double(longitude))")
    if point_count <= num_zones:
        return [tuple(row[0]) for row in points.select(coords).take(num_zones)] or [
            (0.0, 0.0)
        ]
    training_df = points.select(array_to_vector(coords).alias("features"), "weight")

    def fit(seed: int) -> KMeansModel:
        # With very few points, k-means|| can yield too few centroids; random initialization cannot.
        init_mode = "k-means||" if seed < NUM_RESTARTS else "random"
        kmeans = KMeans(k=num_zones, weightCol="weight", initMode=init_mode, seed=seed)
        return (
            kmeans.setMaxIter(300)
            .setTol(CONVERGENCE_TOLERANCE_DEGREES)
            .fit(training_df)
        )

    # A fit can reach a poor local optimum or leave a cluster empty, so run restarts concurrently.
    for attempt in range(MAX_ATTEMPTS):
        seeds = range(attempt * NUM_RESTARTS, (attempt + 1) * NUM_RESTARTS)
        models = map_concurrently(points.sparkSession, fit, seeds).values()
        valid_models = [
            model
            for model in models
            if sum(map(bool, model.summary.clusterSizes)) == num_zones
        ]
        if valid_models:
            best_model = min(valid_models, key=lambda model: model.summary.trainingCost)
            return [
                (float(lat), float(lng)) for lat, lng in best_model.clusterCenters()
            ]
    raise ArithmeticError(f"No clustering filled all {num_zones} zones")
